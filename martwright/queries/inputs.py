"""Input loaders for the built-in queries. Tables are opened in parallel because file listing is slow."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics.distances import compute_zip_centroids
from martwright.models.catalog import MODELS, WarehouseView
from martwright.operators.combine import union_with_label
from martwright.runtime.parallel import run_in_parallel
from martwright.runtime.paths import list_visible_names
from martwright.schema import ENTITIES, GEOLOCATION, Entity
from martwright.sources.export import Export
from martwright.sources.tables import Store

type Measure = Callable[[DataFrame, Entity], DataFrame]


def current(spark: SparkSession, data_dir: str, *entities: Entity) -> list[DataFrame]:
    """Return the current rows of each entity. Geolocation has no key, so it yields zip prefix centroids instead."""
    export = Export(spark, data_dir)

    def read_entity(entity: Entity) -> DataFrame:
        return (
            compute_zip_centroids(export.staged(entity))
            if entity == GEOLOCATION
            else export.current(entity)
        )

    return run_in_parallel(spark, read_entity, entities)


def get_warehouse_view(spark: SparkSession, data_dir: str) -> WarehouseView:
    """Return a warehouse view that reads tables materialized in `data_dir` and derives the rest from the export."""
    view = WarehouseView.of(Export(spark, data_dir))
    stored_names = [
        name for name in list_visible_names(spark, data_dir) if name in MODELS
    ]
    view.update(
        zip(
            stored_names,
            run_in_parallel(
                spark,
                lambda name: Store(spark, data_dir).table(name).read(),
                stored_names,
            ),
        )
    )
    return view


def measure_raw_tables(
    spark: SparkSession, data_dir: str, metric_fn: Measure
) -> DataFrame:
    """Apply `metric_fn` to each raw table and union the results, labelled by `table_name`."""
    export = Export(spark, data_dir)
    results = run_in_parallel(
        spark,
        lambda entity: (entity.raw_table, metric_fn(export.raw(entity), entity)),
        ENTITIES,
    )
    return union_with_label(dict(results))


def measure_staged_tables(
    spark: SparkSession,
    data_dir: str,
    metric_fn: Measure,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Apply `metric_fn` to each entity's staged rows and union the results, labelled by `table_name`."""
    export = Export(spark, data_dir)
    results = run_in_parallel(
        spark,
        lambda entity: (entity.staging_table, metric_fn(export.staged(entity), entity)),
        entities,
    )
    return union_with_label(dict(results))
