"""Publish the warehouse to the catalog so that downstream tools can query its tables by name."""

from collections.abc import Mapping

from martwright.models.catalog import MODELS, Model
from martwright.plans.staging import load_staging
from martwright.plans.warehouse import Build, build_warehouse
from martwright.sources.export import Export
from martwright.sources.tables import Store


def release_warehouse(
    export: Export,
    staging: Store,
    warehouse: Store,
    namespace: str,
    models: Mapping[str, Model] = MODELS,
) -> Build:
    """Stage the export, rebuild the warehouse, and publish its tables in the catalog as `namespace.name`.

    If a table fails to build, it and all later tables keep serving the previous release. If a source cannot be staged,
    nothing is rebuilt. A session that has already read a table must run REFRESH TABLE to see the new files.
    """
    unloaded_tables = [
        row.table_name
        for row in load_staging(export, staging).collect()
        if row.status != "loaded"
    ]
    if unloaded_tables:
        raise RuntimeError(
            f"Nothing was released, because {', '.join(unloaded_tables)} could not be staged."
        )
    result = build_warehouse(staging, warehouse, models)
    warehouse.register(
        namespace,
        [table.table_name for table in result.outcomes if table.outcome == "built"],
    )
    return result
