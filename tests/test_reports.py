"""Tests for reports on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from martwright.analytics.sales import cube
from martwright.quality.reconciliation import find_stale_months
from martwright.queries import (
    changes,
    drilldowns,
    predictions,
    quality,
    refresh,
    reports,
)
from martwright.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.comparison import assert_same_rows, get_executed_plan, get_shuffle_sizes


@pytest.fixture
def run(spark, export_of):
    return lambda query, source_rows: query(spark, export_of(source_rows).folder)


def order(
    order_id,
    customer_id,
    purchased_at,
    delivered=None,
    promised=None,
    status="delivered",
    approved=None,
) -> tuple:
    return order_id, customer_id, status, purchased_at, approved, delivered, promised


def make_item(
    order_id, price, item_id=1, product_id="P", seller_id="S", freight=0
) -> tuple:
    return order_id, str(item_id), product_id, seller_id, None, str(price), str(freight)


def make_customer(customer_id, customer_unique_id, state="AA") -> tuple:
    return customer_id, customer_unique_id, "1", "town", state


def make_payment(order_id, sequence_no, value) -> tuple:
    return order_id, str(sequence_no), "card", "1", str(value)


def make_review(review_id, order_id, created_at=None) -> tuple:
    return review_id, order_id, "5", None, created_at, None


def add_ingestion_metadata(*timestamped_rows: tuple[tuple, str]) -> list[tuple]:
    return [
        (*row, line_no, datetime.fromisoformat(ingested_at))
        for line_no, (row, ingested_at) in enumerate(timestamped_rows)
    ]


def test_backlog_counts_order_until_day_before_delivery(run):
    orders = [
        order(
            "A",
            "C1",
            "2023-01-01 23:00:00",
            delivered="2023-01-04 01:00:00",
            promised="2023-01-02",
        ),
        order("B", "C1", "2023-01-02", delivered="2023-01-02 12:00:00"),
        order("C", "unknown", "2023-01-04", status=None),
        order("D", "C1", "2023-01-05", promised="2023-01-01"),
        order("E", "C1", "2023-01-09", status="canceled"),
    ]
    expected_counts = [
        (1, "AA", 1, 0),
        (2, "AA", 1, 0),
        (3, "AA", 1, 1),
        (4, None, 1, 0),
        (5, None, 1, 0),
        (5, "AA", 1, 1),
    ]
    result_df = run(
        reports.open_order_backlog,
        {ORDERS: orders, CUSTOMERS: [make_customer("C1", "U1")]},
    )
    assert_same_rows(
        result_df, [(date(2023, 1, day), *rest) for day, *rest in expected_counts]
    )


BUYER_ROWS = {
    CUSTOMERS: [
        make_customer("C1", "U1"),
        make_customer("C2", "U1"),
        make_customer("C3", "U2"),
        make_customer("C4", "U3"),
    ],
    ORDERS: [
        order("A", "C1", "2023-01-31"),
        order("B", "C2", "2023-03-01"),
        order("C", "C2", "2023-03-11"),
        order("D", "C3", "2023-01-10"),
        order("E", "C4", "2023-03-01"),
        order("undated", "C4", None),
    ],
    ITEMS: [
        make_item("A", 10, freight=1),
        make_item("B", 5),
        make_item("D", 100),
        make_item("undated", 999),
    ],
}


def test_rfm_scores_use_count_of_strictly_lower_ranked_customers(run):
    expected = [
        ("U1", 0, 3, 16, 4, 4, 2),
        ("U2", 60, 1, 100, 1, 1, 4),
        ("U3", 10, 1, 0, 2, 1, 1),
    ]
    assert_same_rows(run(reports.customer_rfm_scores, BUYER_ROWS), expected)


def test_cohort_retention_tracks_unique_customers_across_accounts(run):
    expected = [
        ("2023-01", 0, 2, 2, 1.0),
        ("2023-01", 2, 1, 2, 0.5),
        ("2023-03", 0, 1, 1, 1.0),
    ]
    assert_same_rows(run(reports.cohort_retention, BUYER_ROWS), expected)


def test_freight_model_recovers_known_coefficients(run):
    # Customers are 100 and 200 km north of the sellers. Noise is +1 for half of each weight/distance group, else -1.
    points = [
        (str(distance_100km), f"{math.degrees(100 * distance_100km / 6371):.12f}", "10")
        for distance_100km in range(3)
    ]
    shipments = [
        (kg, distance_100km, noise)
        for kg in (1, 3)
        for distance_100km in (1, 2)
        for noise in (-1, 1)
    ] * 4
    items = [
        make_item(
            f"O{distance_100km}",
            1,
            item_id,
            f"P{kg}",
            "S",
            freight=5 + 2 * kg + 3 * distance_100km + noise,
        )
        for item_id, (kg, distance_100km, noise) in enumerate(shipments)
    ]
    source_rows = {
        ITEMS: [*items, make_item("O1", 1, 99, "P1", "too few")],
        ORDERS: [
            order(f"O{distance_100km}", f"C{distance_100km}", None)
            for distance_100km in (1, 2)
        ],
        CUSTOMERS: [
            (f"C{distance_100km}", "U", str(distance_100km), "town", "AA")
            for distance_100km in (1, 2)
        ],
        SELLERS: [("S", "0", "town", "SP"), ("too few", "0", "town", "RJ")],
        PRODUCTS: [(f"P{kg}", "kind", str(1000 * kg)) for kg in (1, 3)],
        GEOLOCATION: points,
    }
    assert_same_rows(
        run(predictions.freight_cost_model, source_rows),
        [("SP", 32, 5.0, 2.0, 3.0, 1.0)],
    )


ADDRESS_CHANGE_ROWS = add_ingestion_metadata(
    (("s", "1", "old", "AA"), "2023-01-01"),
    (("S ", "01", "old", "AA"), "2023-02-01"),
    (("s", "1", "old", "AA"), "2023-04-01"),
    (("s", "2", "new", None), "2023-03-01"),
    ((None, "3", "nowhere", "AA"), "2023-01-01"),
)


def test_address_history_orders_by_ingestion_time_and_versions_reverted_address(run):
    january, march, april = (datetime(2023, month, 1) for month in (1, 3, 4))
    expected = [
        ("S", 1, 1, "old", "AA", january, march),
        ("S", 2, 2, "new", None, march, april),
        ("S", 3, 1, "old", "AA", april, None),
    ]
    assert_same_rows(
        run(changes.seller_address_history, {SELLERS: ADDRESS_CHANGE_ROWS}), expected
    )


def test_items_join_seller_address_as_of_purchase_time(run):
    purchase_times = {
        "A": "2022-12-31",
        "B": "2023-02-28 23:59:59",
        "C": "2023-03-01",
        "D": "2024-01-01",
        "E": None,
    }
    source_rows = {
        SELLERS: ADDRESS_CHANGE_ROWS,
        ORDERS: [
            order(order_id, "C", purchased_at)
            for order_id, purchased_at in purchase_times.items()
        ],
    }
    result_df = run(
        changes.items_with_seller_at_purchase,
        source_rows | {ITEMS: [make_item(order_id, 1) for order_id in purchase_times]},
    )
    expected = [("A", None, None), ("B", 1, "old"), ("C", 2, "new"), ("D", 3, "old")]
    assert_same_rows(
        result_df.select("order_id", "version_no", "seller_city"), expected
    )


def test_arrival_lags_are_days_since_purchase(run):
    timestamped_items = [
        (make_item("A", 1, day), f"2023-01-{day + 1:02}") for day in range(1, 11)
    ] + [(make_item("Z", 1), "2024-01-01")]
    source_rows = {
        ORDERS: add_ingestion_metadata(
            (order("A", "C", "2023-01-01 23:00:00"), "2023-01-02")
        ),
        ITEMS: add_ingestion_metadata(*timestamped_items),
    }
    expected = [("raw_orders", 1, 1, 1, 1, 1), ("raw_order_items", 10, 5, 9, 10, 10)]
    assert_same_rows(run(quality.arrival_lags, source_rows), expected)


def test_timeline_faults_report_each_violation(run):
    orders = [
        order(
            "sound",
            "C",
            "2023-01-05 12:00:00",
            delivered="2023-01-06",
            promised="2023-01-05",
        ),
        order(
            "early",
            "C",
            "2023-01-05",
            delivered="2023-01-04",
            approved="2023-01-03 00:00:00",
        ),
        order("vague", "C", None),
    ]
    reviews = [
        make_review("R1", "sound", "2023-01-05"),
        make_review("R2", "early", "2023-01-04"),
    ]
    expected = [
        ("EARLY", f"{event}_before_purchase")
        for event in ("approved", "delivered", "reviewed")
    ]
    expected += [
        ("EARLY", "delivered_without_promise"),
        ("VAGUE", "undated"),
        ("VAGUE", "delivered_without_time"),
    ]
    assert_same_rows(
        run(quality.order_timeline_faults, {ORDERS: orders, REVIEWS: reviews}), expected
    )


FAN_OUT_ROWS = {
    ORDERS: [order("A", "C", "2023-01-05"), order("B", "C", "2023-02-05")],
    PAYMENTS: [make_payment("A", 1, 10), make_payment("A", 2, 5)],
    REVIEWS: [make_review(review_id, "A") for review_id in ("R1", "R2", "R3")],
}


def test_order_fans_out_to_one_row_per_payment_review_pair(run):
    result_df = run(drilldowns.orders_with_payments_and_reviews, FAN_OUT_ROWS)
    expected = [
        ("B", None, None),
        *(
            ("A", sequence_no, review_id)
            for sequence_no in (1, 2)
            for review_id in ("R1", "R2", "R3")
        ),
    ]
    assert_same_rows(
        result_df.select("order_id", "payment_sequential", "review_id"), expected
    )


def test_review_fan_out_inflates_payment_mart_total(run):
    assert_same_rows(
        run(quality.payment_mart_overcount, FAN_OUT_ROWS),
        [("2023-01", 45, 15, 2.0), ("2023-02", 0, 0, None)],
    )


def test_backfill_adds_late_and_undated_reviews_but_skips_those_after_watermark(run):
    reviews = add_ingestion_metadata(
        (make_review("first", "A", "2023-06-01"), "2023-06-02"),
        (make_review("second", "A", "2023-08-01"), "2023-08-02"),
        (make_review("late", "A", "2023-06-15"), "2023-07-10"),
        (make_review("undated", "A"), "2023-09-01"),
        (make_review("due", "A", "2024-04-01 12:00:00"), "2024-04-01 13:00:00"),
    )
    result_df = run(refresh.backfill_late_reviews, {REVIEWS: reviews}).select(
        "review_id", "run_number"
    )
    assert_same_rows(
        result_df, [("first", 1), ("second", 2), ("late", None), ("undated", None)]
    )


def test_months_with_new_or_changed_rows_are_stale(run):
    source_rows = {
        ORDERS: [
            order("A", "C", "2023-04-05"),
            order("B", "C", "2023-05-05"),
            order("C", "C", "2023-06-05"),
        ],
        ITEMS: add_ingestion_metadata(
            *((make_item(order_id, 10), "2023-06-30") for order_id in "ABC"),
            (make_item("C", 7, 2), "2023-07-02"),
        ),
        REVIEWS: add_ingestion_metadata((make_review("R", "B"), "2023-08-01")),
    }
    assert_same_rows(
        run(changes.stale_fact_months, source_rows),
        [("2023-05", 1, 1, 0), ("2023-06", 1, 0, 7)],
    )


def test_cube_counts_distinct_orders_exactly_without_expanding_per_grouping_set(spark):
    fact_df = spark.range(3_000).selectExpr(
        "nullif(id % 700, 0) AS order_id",
        "nullif(pmod(hash(id, 1), 3), 0) AS order_year",
        "nullif(pmod(hash(id, 2), 4), 0) AS product_category_name",
        "nullif(pmod(hash(id, 3), 3), 0) AS delivery_status",
        "CAST(id AS DECIMAL(18, 2)) AS item_total",
    )
    dimensions = "order_year, product_category_name, delivery_status"
    measures = "count(*), count(DISTINCT order_id), sum(item_total)"
    expected_sql = f"SELECT grouping_id(), {dimensions}, {measures} FROM {{fact}} GROUP BY CUBE ({dimensions})"
    assert_same_rows(cube(fact_df), spark.sql(expected_sql, fact=fact_df))
    assert max(get_shuffle_sizes(cube(fact_df))) <= 3_000


def test_revenue_reconciliation_does_not_restage_items_per_table(run):
    report_df = run(
        quality.revenue_reconciliation,
        {ORDERS: [order("A", "C", "2023-01-05")], ITEMS: [make_item("A", 7)]},
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("2023-01", 7, 7, 7, 7, True)
    ]
    assert not any(ITEMS.raw_table in file for file in report_df.inputFiles())


def test_find_stale_months_detects_change_in_any_column_without_shuffling_it(spark):
    columns = ["string(id % 2) AS order_month", "id AS item_total"]
    stored_df = spark.range(2_000).selectExpr(
        *columns, "repeat(sha(string(id)), 10) AS note"
    )
    current_df = spark.range(2_000).selectExpr(
        *columns, "repeat(sha(string(nullif(id, 3))), 10) AS note"
    )
    stale_df = find_stale_months(stored_df, current_df)
    assert sum(get_shuffle_sizes(stale_df, "dataSize")) < 100 * 4_000
    assert [tuple(row) for row in stale_df.collect()] == [("1", 1, 1, 0)]


def test_cube_shuffles_between_aggregation_and_window_sort(spark):
    columns = [
        "2020 AS order_year",
        "string(id % 2) AS product_category_name",
        "'late' AS delivery_status",
    ]
    fact_df = spark.range(12).selectExpr(
        *columns, "string(id % 3) AS order_id", "1.00 AS item_total"
    )
    totals_df = cube(fact_df.repartition("order_id"))
    plan_below_windows = get_executed_plan(totals_df).rpartition("Window")[2]
    assert plan_below_windows.index("Exchange") < plan_below_windows.index(
        "HashAggregate"
    )
    assert_same_rows(
        totals_df.filter("rollup_level = 7").select("item_rows", "total_orders"),
        [(12, 3)],
    )
