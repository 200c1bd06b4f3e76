"""Tests for warehouse models and build jobs, using a small shop dataset with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from martwright.cli import main
from martwright.models.catalog import MODELS, MIN_ROW_COUNTS, Model, WarehouseView
from martwright.models.intermediate import int_payments_reviews
from martwright.models.layout import SKEW_SAFE_LAYOUT, Layout
from martwright.plans.corrections import _filter_by_order_ids
from martwright.plans.erasure import _nullify_for_keys, find_expired_accounts
from martwright.plans.staging import load_staging
from martwright.plans.warehouse import (
    BUILD_STAGES,
    build_warehouse,
    check_min_row_counts,
)
from martwright.queries import reports
from martwright.queries.catalog import QUERIES
from martwright.runtime.scratch import materialize
from martwright.schema import (
    CUSTOMERS,
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.csv_files import read_csv
from martwright.sources.export import Export
from martwright.sources.tables import Store
from tests.comparison import assert_same_rows, data_files, get_shuffle_sizes

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FILE_NAME_TEMPLATE = "shop_{}.csv"
SHOP_CSV_LINES = {
    ORDERS: [
        "O1,C1,delivered,2018-01-01 23:00:00,,2018-01-05 01:00:00,2018-01-10 00:00:00",
        "O2,C1,delivered,2018-01-15 10:00:00,,2018-01-25 09:00:00,2018-01-25 00:00:00",
        "O3,C2,canceled,2018-02-01 08:00:00,,,2018-02-20 00:00:00",
    ],
    ITEMS: [
        "O1,1,P1,S1,,100.00,10.00",
        "O2,1,P2,S1,,50.00,5.00",
        "O2,2,P2,S1,,50.00,5.00",
        "O9,1,P9,S9,,20.00,2.00",
    ],
    PAYMENTS: ["O1,1,card,1,110.00", "O2,1,card,3,80.00", "O2,2,voucher,1,30.00"],
    REVIEWS: [
        "R1,O1,5,,2018-01-06 00:00:00,2018-01-07 12:00:00",
        "R2,O2,2,,2018-01-26 00:00:00,2018-01-27 08:00:00",
        "R3,O2,4,,2018-01-28 00:00:00,2018-01-30 08:00:00",
    ],
    CUSTOMERS: ["C1,U1,100,alpha,AA", "C2,U2,200,beta,BB", "C3,U3,100,alpha,AA"],
    GEOLOCATION: ["100,-10.0,-40.0", "100,-12.0,-42.0"],
    PRODUCTS: ["P1,books,300", "P2,toys,500"],
    SELLERS: ["S1,100,alpha,AA"],
}
EXPECTED_TABLES = {
    "int_customers_geo": (
        "customer_id lat lng",
        [("C1", -11.0, -41.0), ("C2", None, None), ("C3", -11.0, -41.0)],
    ),
    "int_orders_enriched": (
        "order_id actual_delivery_days early_vs_late_days delivery_status",
        [
            ("O1", 4, 5, "on_time"),
            ("O2", 10, 0, "late"),
            ("O3", None, None, "not_delivered"),
        ],
    ),
    "int_order_items_enriched": (
        "order_id item_total product_category_name seller_city",
        [
            ("O1", 110, "books", "alpha"),
            *[("O2", 55, "toys", "alpha")] * 2,
            ("O9", 22, None, None),
        ],
    ),
    "int_payments_reviews": (
        "order_id total_paid max_installments payment_types_used avg_review_score review_response_days",
        [
            ("O1", 110, 1, "card", 5.0, 1),
            ("O2", 220, 3, "card,voucher", 3.0, 4),
            ("O3", *[None] * 5),
        ],
    ),
    "fact_order_items": (
        "order_id order_item_id avg_review_score order_date",
        [
            ("O1", 1, 5.0, date(2018, 1, 1)),
            ("O2", 1, 3.0, date(2018, 1, 15)),
            ("O2", 2, 3.0, date(2018, 1, 15)),
        ],
    ),
    "mart_orders": ("order_id total_revenue", [("O1", 110), ("O2", 110), ("O3", 0)]),
    "mart_customer": (
        "customer_id total_orders lifetime_value avg_order_value late_deliveries",
        [
            ("C1", 2, 220, Decimal("73.33"), 2),
            ("C2", 1, None, None, 0),
            ("C3", 0, None, None, 0),
        ],
    ),
    "mart_delivery_reviews": (
        "order_id sentiment",
        [("O1", "positive"), ("O2", "neutral"), ("O3", "negative")],
    ),
    "mart_payments": (
        "order_id payment_segment",
        [("O1", "full_payment"), ("O2", "short_emi"), ("O3", "long_emi")],
    ),
    "mart_product": (
        "product_id order_month total_orders total_revenue avg_price revenue_rank",
        [
            ("P1", "2018-01", 1, 110, 100, 1),
            ("P2", "2018-01", 1, 110, 50, 1),
            ("P9", None, 1, 22, 20, 3),
        ],
    ),
    "mart_seller": (
        "seller_id order_month total_orders total_gmv avg_item_price avg_delivery_days late_orders",
        [
            ("S1", "2018-01", 2, 220, Decimal("66.67"), 8, 2),
            ("S9", None, 1, 22, 20, None, 0),
        ],
    ),
}
LOW_MIN_ROW_COUNTS = dict.fromkeys(MIN_ROW_COUNTS, 2)


def write_shop_export(spark, folder: Path, lines_by_entity=SHOP_CSV_LINES) -> Export:
    for entity, lines in lines_by_entity.items():
        (folder / FILE_NAME_TEMPLATE.format(entity.name)).write_text(
            "\n".join([",".join(entity.fields).upper(), *lines])
        )
    return Export(spark, str(folder), FILE_NAME_TEMPLATE)


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    staging = Store.scratch(spark)
    load_staging(write_shop_export(spark, tmp_path_factory.mktemp("shop")), staging)
    return staging


@pytest.fixture(scope="module")
def warehouse(spark, staging):
    warehouse = Store.scratch(spark)
    build_warehouse(staging, warehouse, floors=LOW_MIN_ROW_COUNTS)
    return warehouse


@pytest.mark.parametrize("name", MODELS)
def test_table_matches_expected_rows(warehouse, name):
    columns, expected = EXPECTED_TABLES[name]
    assert_same_rows(warehouse.table(name).read().select(*columns.split()), expected)


def test_count_payments_once_avoids_double_counting(staging):
    input_dfs = (
        staging.table(name).read() for name in MODELS["int_payments_reviews"].inputs
    )
    totals_df = int_payments_reviews(*input_dfs, count_payments_once=True).select(
        "order_id", "total_paid"
    )
    assert_same_rows(totals_df, [("O1", 110), ("O2", 110), ("O3", None)])


def test_build_stages_follow_dependency_order():
    available = {entity.staging_table for entity in ENTITIES}
    for stage in BUILD_STAGES:
        assert all(available.issuperset(MODELS[name].inputs) for name in stage)
        available.update(stage)
    assert available.issuperset(MODELS)


def test_build_records_outcomes_and_validation_result(warehouse):
    assert_same_rows(
        warehouse.table("build_outcomes").read(),
        [(name, "built", None) for name in MODELS],
    )
    assert_same_rows(
        warehouse.table("build_validation").read().select("verdict").distinct(),
        [("ALL PASSED",)],
    )


def test_min_row_count_checks_report_pass_warn_or_error(warehouse):
    checks = check_min_row_counts(
        warehouse, {"mart_orders": 3, "mart_seller": 3, "absent": 0}
    )
    assert checks == [
        ("mart_orders", 3, 3, "PASS"),
        ("mart_seller", 2, 3, "WARN"),
        ("absent", None, 0, "ERROR"),
    ]


def test_model_failure_stops_build_but_still_runs_validation(spark, staging, store):
    store.save("fact_order_items", spark.range(7))
    failing_model = Model(
        lambda orders_df: orders_df.selectExpr("string(raise_error('made up')) AS x"),
        ("stg_orders",),
    )
    result = build_warehouse(
        staging, store, {**MODELS, "fact_order_items": failing_model}
    )
    (failure,) = [table for table in result.outcomes if table.outcome == "failed"]
    assert (result.verdict, failure.table_name) == ("FAILED", "fact_order_items")
    assert "made up" in failure.error
    marts = [name for name in MODELS if name.startswith("mart_")]
    assert [
        table.table_name for table in result.outcomes if table.outcome == "skipped"
    ] == marts
    expected = [
        ("fact_order_items", 7, "WARN"),
        *((name, None, "ERROR") for name in marts),
    ]
    assert_same_rows(
        result.validation.select("table_name", "row_count", "status"), expected
    )


def test_mart_reports_read_from_stored_warehouse(spark, warehouse):
    top_products_df = reports.top_products_by_category(spark, warehouse.folder)
    assert all("/mart_product/" in file for file in top_products_df.inputFiles())
    assert {"P1", "P2"} <= {row.product_id for row in top_products_df.collect()}


@pytest.mark.parametrize(
    "name",
    [
        "fact_order_items",
        "mart_delivery_reviews",
        "sales_cube",
        "lateness_vs_sentiment",
        "revenue_reconciliation",
        "fact_month_backfill",
    ],
)
def test_review_queries_do_not_require_payments(spark, export_of, name):
    folder = export_of(
        {
            entity: [line.split(",") for line in lines]
            for entity, lines in SHOP_CSV_LINES.items()
        }
    ).folder
    Path(folder, "raw_order_payments.parquet").unlink()
    assert not QUERIES[name](spark, folder).isEmpty()


def test_erasure_removes_personal_data_and_preserves_sales(spark, tmp_path):
    lines_by_entity = SHOP_CSV_LINES | {
        REVIEWS: ["R1,O1,5,private,,", "R2,O3,2,public,,"]
    }
    staging, warehouse = (
        Store(spark, str(tmp_path / name)) for name in ("staging", "warehouse")
    )
    export_args = [
        write_shop_export(spark, tmp_path, lines_by_entity).folder,
        "--files",
        FILE_NAME_TEMPLATE,
    ]
    assert (
        main(["release", *export_args, staging.folder, warehouse.folder, "erasing"])
        == 0
    )
    assert main(["erase", staging.folder, warehouse.folder, "2018-02-01"]) == 0

    stored_text = repr(
        [pq.read_table(file).to_pylist() for file in data_files(tmp_path)]
    )
    assert not any(f"'{value}'" in stored_text for value in ("C1", "U1", "private"))
    assert all(f"'{value}'" in stored_text for value in ("C2", "C3", "public"))
    sales_df = (
        spark.newSession()
        .table("erasing.mart_orders")
        .select("order_id", "customer_id", "total_revenue")
    )
    assert_same_rows(sales_df, [("O1", None, 110), ("O2", None, 110), ("O3", "C2", 0)])
    assert find_expired_accounts(
        staging.table("stg_orders").read(), datetime(2018, 2, 1)
    ).isEmpty()


def test_missing_or_failing_source_does_not_block_other_tables(spark, tmp_path, store):
    lines_by_entity = {
        PRODUCTS: ["P1,books,300", "P1,books,300.0", ",,", "P2,NA,x"],
        SELLERS: ["S1,100,alpha,AA,surplus"],
    }
    report = load_staging(
        write_shop_export(spark, tmp_path, lines_by_entity),
        store,
        [ORDERS, SELLERS, PRODUCTS],
    )
    expected = [
        ("stg_orders", "missing", None, None, None, None),
        ("stg_sellers", "failed", None, None, None, None),
        ("stg_products", "loaded", 4, 2, 3, 2),
    ]
    assert_same_rows(report, expected)


def test_cli_reports_null_counts_per_column(spark, tmp_path, capsys):
    export = write_shop_export(
        spark,
        tmp_path,
        {PRODUCTS: ["A,NA,1", "B,x,2", "B,,3"], SELLERS: ["S1,1,a,AA,surplus"]},
    )
    assert (
        main(
            [
                "grade",
                export.folder,
                str(tmp_path / "reports"),
                "--files",
                FILE_NAME_TEMPLATE,
            ]
        )
        == 1
    )
    assert "product_category_name" in capsys.readouterr().out
    quality_df = (
        Store(spark, str(tmp_path / "reports")).table("raw_quality_columns").read()
    )
    expected = [
        (
            "product_id",
            3,
            0,
            Decimal("0.0"),
            Decimal("22.22"),
            1,
            "PASS",
            "WARN",
            "FAILED",
        ),
        (
            "product_category_name",
            3,
            2,
            Decimal("66.7"),
            Decimal("22.22"),
            None,
            None,
            None,
            "FAILED",
        ),
        ("seller_id", *[None] * 7, "FAILED"),
    ]
    assert_same_rows(
        quality_df.filter("table_name IN ('raw_products', 'raw_sellers')").drop(
            "table_name"
        ),
        expected,
    )


@pytest.mark.parametrize("command", ["profile", "inbox"])
def test_cli_lists_every_file_in_folder(spark, tmp_path, capsys, command):
    for index in range(60):
        (tmp_path / f"{index}.csv").write_text("a,b\n1,2\n")
    assert main([command, str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("a|b") == 60


@pytest.mark.parametrize("command", ["stage", "refresh"])
def test_cli_parses_custom_timestamp_format(spark, tmp_path, store, command):
    timestamps = [
        "03/02/2023 10:00:00",
        "2023-02-03 10:00:00",
        "27/03/2023 16:40",
        "01/01/1500 00:00:00",
    ]
    export = write_shop_export(
        spark,
        tmp_path,
        SHOP_CSV_LINES | {ORDERS: [f"O1,C1,x,{ts},,," for ts in timestamps]},
    )
    assert (
        main(
            [
                command,
                export.folder,
                store.folder,
                "--files",
                FILE_NAME_TEMPLATE,
                "--time-format",
                "dd/MM/yyyy HH:mm:ss",
            ]
        )
        == 0
    )
    purchases_df = store.table("stg_orders").read().select("order_purchase_timestamp")
    assert_same_rows(purchases_df, [(datetime(2023, 2, 3, 10),), (None,)] * 2)


def test_cli_builds_marts_from_csv_and_parses_each_file_once(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(
        "martwright.sources.export.read_csv", read_csv_spy := Mock(wraps=read_csv)
    )
    export_args = [
        write_shop_export(spark, tmp_path).folder,
        "--files",
        FILE_NAME_TEMPLATE,
    ]
    staging = str(tmp_path / "staging")
    warehouse = str(tmp_path / "warehouse")
    assert main(["build", staging, warehouse]) == 1
    assert (
        main(["nightly", *export_args, staging, warehouse, "--now", "2018-03-01"]) == 0
    )
    assert "COMPLETED WITH WARNINGS" in capsys.readouterr().out
    assert len(read_csv_spy.call_args_list) == len(ENTITIES)
    columns, expected = EXPECTED_TABLES["mart_seller"]
    statement = f"SELECT {', '.join(columns.split())} FROM mart_seller"
    output_path = str(tmp_path / "answer")
    assert main(["sql", warehouse, statement, "--output", output_path]) == 0
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_erasure_does_not_shuffle_unaffected_rows(spark, settings):
    df = spark.range(5_000).selectExpr("string(nullif(id, 7)) AS key", "id AS note")
    with settings(NO_BROADCAST_CONF):
        nullified_df = _nullify_for_keys(
            df, "note", df.filter("note < 10").select("key")
        )
        assert sum(get_shuffle_sizes(nullified_df)) < 100
    assert_same_rows(
        nullified_df,
        df.selectExpr("key", "IF(note < 10 AND key IS NOT NULL, NULL, note)"),
    )


@pytest.fixture(scope="module")
def awkward_view(spark, awkward_tables):
    view = WarehouseView.of(Export(spark, awkward_tables))
    scratch_store = Store.scratch(spark)
    view.update(
        {name: scratch_store.save(name, view[name]) for name in BUILD_STAGES[0]}
    )
    return view


@pytest.mark.parametrize(
    "name",
    [
        "int_payments_reviews",
        "fact_order_items",
        "mart_orders",
        "mart_customer",
        "mart_seller",
    ],
)
def test_no_skew_layout_returns_same_rows_with_fewer_shuffles(
    awkward_view, settings, name
):
    input_dfs = [awkward_view[table] for table in MODELS[name].inputs]
    with settings(NO_BROADCAST_CONF):
        no_skew_df, skew_safe_df = (
            MODELS[name].build(*input_dfs, layout=layout)
            for layout in (Layout(hot_keys=False), SKEW_SAFE_LAYOUT)
        )
        assert len(get_shuffle_sizes(no_skew_df)) < len(get_shuffle_sizes(skew_safe_df))
    assert_same_rows(no_skew_df, skew_safe_df)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("int_payments_reviews", 3),
        ("mart_customer", 4),
        ("mart_delivery_reviews", 2),
        ("mart_payments", 2),
    ],
)
def test_no_skew_layout_avoids_redundant_shuffles(
    awkward_view, settings, name, shuffles
):
    input_dfs = [materialize(awkward_view[table]) for table in MODELS[name].inputs]
    with settings(NO_BROADCAST_CONF):
        no_skew_df, skew_safe_df = (
            MODELS[name].build(*input_dfs, layout=layout)
            for layout in (Layout(hot_keys=False), SKEW_SAFE_LAYOUT)
        )
        assert len(get_shuffle_sizes(no_skew_df)) == shuffles
    assert_same_rows(no_skew_df, skew_safe_df)


@pytest.mark.parametrize(
    ("key", "is_hot"),
    [("id", False), ("least(id, 9)", True), ("IF(id < 9, id, NULL)", True)],
)
def test_layout_detects_skewed_order_ids(spark, settings, key, is_hot):
    with settings(NO_BROADCAST_CONF):
        layout = Layout.of(
            spark, {ITEMS: spark.range(300_000).selectExpr(f"{key} AS order_id")}.get
        )
    assert layout.hot_keys == is_hot


def test_parsed_export_uses_zstd_compression(spark, tmp_path):
    (file,) = write_shop_export(spark, tmp_path).parsed_once().raw(ORDERS).inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_backfill_does_not_shuffle_unaffected_orders(spark, settings):
    raw_df = spark.range(5_000).selectExpr("' o' || nullif(id, 0) AS order_id")
    with settings(NO_BROADCAST_CONF):
        filtered_df = _filter_by_order_ids(
            raw_df, spark.range(3).selectExpr("'O' || nullif(id, 0)")
        )
        assert sum(get_shuffle_sizes(filtered_df)) < 100
    assert_same_rows(filtered_df, [(None,), (" o1",), (" o2",)])


def test_large_build_joins_copartitioned_inputs_without_shuffle(
    spark, awkward_tables, awkward_view, settings
):
    staging = Store.scratch(spark)
    warehouse = Store.scratch(spark)
    load_staging(Export(spark, awkward_tables), staging)
    shuffles, captured_dfs = {}, []

    def instrument_model(name: str) -> Model:
        def build(*input_dfs, layout):
            captured_dfs.extend(input_dfs)
            shuffles[name] = get_shuffle_sizes(
                MODELS[name].apply(input_dfs, lambda: layout)
            )
            return MODELS[name].apply(input_dfs, lambda: layout)

        return Model(build, MODELS[name].inputs)

    names = ["fact_order_items", "mart_delivery_reviews", "mart_payments"]
    with settings(NO_BROADCAST_CONF):
        build_warehouse(
            staging,
            warehouse,
            MODELS | {name: instrument_model(name) for name in names},
        )
    assert shuffles == {name: [] for name in names}
    assert not any(df.storageLevel.useMemory for df in captured_dfs)
    for name in MODELS:
        # mart_customer rounds coordinates to five decimals, so floating-point summation order can flip a rounding tie.
        tolerance = 1.1e-5 if name == "mart_customer" else 1e-7
        assert_same_rows(warehouse.table(name).read(), awkward_view[name], tolerance)
