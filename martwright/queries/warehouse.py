"""Warehouse queries: full builds, and individual tables derived directly from the export."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.models.catalog import MODELS, Model
from martwright.operators.combine import union_with_label, union_all
from martwright.plans import erasure, warehouse
from martwright.plans.nightly import run_nightly
from martwright.plans.publish import publish_as_csv
from martwright.plans.refresh import refresh_staging
from martwright.plans.release import release_warehouse
from martwright.plans.staging import load_staging
from martwright.quality.reconciliation import compute_control_totals
from martwright.queries.inputs import get_warehouse_view
from martwright.queries.timeline import END_OF_HISTORY, MID_2022, MID_2023
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.parallel import run_in_parallel
from martwright.runtime.scratch import materialize, create_scratch_folder
from martwright.schema import ENTITIES
from martwright.sources.export import Export
from martwright.sources.tables import Store


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export, build all eleven tables, and report the row counts against their minimum thresholds."""
    return warehouse.build_warehouse(
        _prepare_staging(spark, data_dir), Store.scratch(spark)
    ).validation


def build_warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by failing a build at mart_payments, then rerunning it on the same warehouse."""

    def fail_build() -> DataFrame:
        raise RuntimeError("stopped on purpose by the recovery drill")

    staging = _prepare_staging(spark, data_dir)
    target = Store.scratch(spark)
    reports = []
    for attempt, models in enumerate(
        [{**MODELS, "mart_payments": Model(fail_build, inputs=())}, MODELS], start=1
    ):
        validation_df = warehouse.build_warehouse(staging, target, models).validation
        reports.append(
            materialize(validation_df.select(lit(attempt).alias("attempt"), "*"))
        )
    return union_all(reports)


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on the latest export in CSV format, with staging last refreshed in mid-2023."""
    export = Export(spark, data_dir)
    staging = Store.scratch(spark)
    refresh_staging(export.at(MID_2023), staging, MID_2023)
    latest_export = publish_as_csv(
        export.at(END_OF_HISTORY), create_scratch_folder(spark)
    )
    return run_nightly(latest_export, staging, Store.scratch(spark), END_OF_HISTORY)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog tables visible to another session after a successful release, a failed one and a retry."""
    fact_model = MODELS["fact_order_items"]

    def build_failing_fact(*inputs: DataFrame) -> DataFrame:
        error_df = spark.range(1).selectExpr(
            "string(raise_error('stopped on purpose by the release drill')) AS order_id"
        )
        return fact_model.build(*inputs).unionByName(error_df, allowMissingColumns=True)

    export = Export(spark, data_dir)
    stores = (Store.scratch(spark), Store.scratch(spark))
    failing_models = MODELS | {
        "fact_order_items": Model(build_failing_fact, fact_model.inputs)
    }
    releases = {
        1: (export.at(MID_2023), MODELS),
        2: (export, failing_models),
        3: (export, MODELS),
    }
    namespace = f"warehouse_{uuid.uuid4().hex}"
    report_rows = []
    for release_no, (source, models) in releases.items():
        release_warehouse(source, *stores, namespace, models)
        report_rows += [
            (release_no, *summary)
            for summary in _describe_published_tables(spark.newSession(), namespace)
        ]
    ddl_schema = "release_no int, table_name string, row_count bigint, column_names string, amount decimal(28,2)"
    return create_local_dataframe(spark, report_rows, ddl_schema)


def erase_expired_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts with no purchases since mid-2022 and report what remains in each stored table."""
    staging = _prepare_staging(spark, data_dir)
    target = Store.scratch(spark)
    tables = [
        *(staging.table(entity.staging_table) for entity in ENTITIES),
        *map(target.table, MODELS),
    ]

    def compute_table_counts() -> DataFrame:
        return union_with_label(
            dict(
                run_in_parallel(
                    spark,
                    lambda table: (
                        table.name,
                        erasure.count_personal_data(table.read()),
                    ),
                    tables,
                )
            )
        )

    warehouse.build_warehouse(staging, target)
    before_df = materialize(
        compute_table_counts().selectExpr("table_name", "row_count AS rows_before")
    )
    erasure.erase_expired_accounts(staging, target, inactive_since=MID_2022)
    return before_df.join(
        compute_table_counts().toDF(
            "table_name", "rows_after", "accounts_after", "comments_after"
        ),
        "table_name",
    )


def int_customers_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer address with the mean coordinates of its zip prefix."""
    return _build_table(spark, data_dir, "int_customers_geo")


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its delivery time, slack against the estimated date and delivery status."""
    return _build_table(spark, data_dir, "int_orders_enriched")


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its total and its product and seller attributes."""
    return _build_table(spark, data_dir, "int_order_items_enriched")


def int_payments_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the payments and reviews for each order."""
    return _build_table(spark, data_dir, "int_payments_reviews")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-level fact table with delivery, review and calendar fields."""
    return _build_table(spark, data_dir, "fact_order_items")


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its date, status and revenue. This is the main table for dashboards."""
    return _build_table(spark, data_dir, "mart_orders")


def mart_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its location, order count, lifetime value and late deliveries."""
    return _build_table(spark, data_dir, "mart_customer")


def mart_delivery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery outcome and review sentiment."""
    return _build_table(spark, data_dir, "mart_delivery_reviews")


def mart_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment total, payment types and installment segment."""
    return _build_table(spark, data_dir, "mart_payments")


def mart_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product, ranked by revenue across all products and months."""
    return _build_table(spark, data_dir, "mart_product")


def mart_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and delivery performance per seller."""
    return _build_table(spark, data_dir, "mart_seller")


def _build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Store.scratch(spark).save(name, get_warehouse_view(spark, data_dir)[name])


def _describe_published_tables(spark: SparkSession, namespace: str) -> list[tuple]:
    def describe_table(name: str) -> tuple:
        df = spark.table(f"{namespace}.{name}")
        row_count, amount = compute_control_totals(name, df)
        return name, row_count, ",".join(sorted(df.columns)), amount

    tables = (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").collect()
    )
    return run_in_parallel(spark, describe_table, [table.tableName for table in tables])


def _prepare_staging(spark: SparkSession, data_dir: str) -> Store:
    staging = Store.scratch(spark)
    load_staging(Export(spark, data_dir), staging)
    return staging
