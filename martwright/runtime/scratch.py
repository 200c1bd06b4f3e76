"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.runtime.paths import TemporaryFolder, child

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on the cluster's shared storage and return its path. It is deleted on application exit."""
    return _create_temp_folder(spark).location


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    A Parquet table is used rather than an RDD checkpoint: it is compressed, supports column pruning,
    and gives the planner accurate size statistics. `compression` defaults to the session's codec.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), compression
    )


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the aggregate metrics observed during the write."""
    return _write_and_measure(rows, create_scratch_folder(rows.sparkSession), metrics)


class IterationCheckpointer:
    """Checkpoint a loop in which each iteration reads only the previous one, storing at most two results at a time."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_and_measure`, but delete the previous checkpoint, making its DataFrame unreadable."""
        previous_folder, self._latest = self._latest, _create_temp_folder(
            rows.sparkSession
        )
        result = _write_and_measure(rows, self._latest.location, metrics)
        if previous_folder:
            previous_folder.remove()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _write_and_measure(
    rows: DataFrame, folder: str, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_df = _write_and_reload(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        folder,
    )
    return materialized_df, observation.get


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        spark, child(_get_checkpoint_dir(spark), f"martwright-{uuid.uuid4().hex}")
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()
