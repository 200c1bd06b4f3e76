"""Test sketches and samples against exact results, and check the output of the sample, quarantine and upsert jobs."""

import math

import pytest

from martwright.plans.corrections import upsert_batch
from martwright.plans.extracts import (
    SAMPLE_COUNT_COLUMNS,
    quarantine_items,
    sample_orders,
)
from martwright.queries import estimates
from martwright.schema import ITEMS, ORDERS
from martwright.sources.export import Export
from martwright.sources.tables import Store
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, tables, awkward_tables, empty_tables):
    return {
        "generated": tables("sf0.1"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }[request.param]


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the distinct count in the last column to differ by the greater of 5% or 2."""
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimated.collect(), exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_column_cardinality(spark, folder):
    exact_sql = """SELECT table_name, column_name, count(cell), max(length(cell)), count(DISTINCT cell)
               FROM {raw_cells} GROUP BY ALL"""
    assert_close_counts(
        estimates.approx_column_cardinality(spark, folder),
        fetch_sql_rows(folder, exact_sql),
    )


def test_buyers_rollup(spark, folder):
    exact_sql = """
        SELECT ['state_month', 'state', 'month', 'all'][grouping(customer_state, order_month) + 1],
               customer_state, order_month, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM {person_orders} WHERE order_date IS NOT NULL)
        GROUP BY CUBE (customer_state, order_month) HAVING count(*) > 0"""
    assert_close_counts(
        estimates.approx_buyers_rollup(spark, folder), fetch_sql_rows(folder, exact_sql)
    )


def assert_price_quantiles(spark, folder):
    prices_sql = """SELECT product_category_name, list(price) FROM {current_order_items}
                     LEFT JOIN {current_products} USING (product_id) WHERE price IS NOT NULL GROUP BY ALL"""
    prices_by_category = dict(fetch_sql_rows(folder, prices_sql))
    actual = estimates.approx_price_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in actual} == {
        category: len(prices) for category, prices in prices_by_category.items()
    }
    for category, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert quantile in prices_by_category[category]
            assert (
                sum(price < quantile for price in prices_by_category[category]) / count
                <= probability + 0.005
            )
            assert (
                sum(price <= quantile for price in prices_by_category[category]) / count
                >= probability - 0.005
            )


def test_price_quantiles(spark, folder):
    assert_price_quantiles(spark, folder)


def test_price_quantiles_beyond_double_precision(spark, export_of):
    prices = ["1.01", "999999999999999.97", "999999999999999.98", "999999999999999.99"]
    export = export_of(
        {
            ITEMS: [
                ("o1", str(n), "p", "s", None, price, "0")
                for n, price in enumerate(prices)
            ]
        }
    )
    assert_price_quantiles(spark, export.folder)


def test_dominant_keys(spark, folder):
    exact_sql = """
        SELECT name, id, count(*)
        FROM (UNPIVOT {read_order_items} ON order_id, product_id, seller_id INTO NAME name VALUE id)
        GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM raw_order_items)"""
    assert_same_rows(
        estimates.approx_dominant_keys(spark, folder), fetch_sql_rows(folder, exact_sql)
    )


def test_sample_has_expected_size_and_all_child_rows(spark, folder, store):
    report = sample_orders(Export(spark, folder), store).collect()
    sampled_ids = {row["order_id"] for row in report}
    monthly_ids_sql = """SELECT list(DISTINCT order_id) FROM {dated_orders} WHERE order_id IS NOT NULL
                GROUP BY ROLLUP (order_month) HAVING count(*) > 0"""
    for (ids,) in fetch_sql_rows(folder, monthly_ids_sql):
        assert (
            abs(len(sampled_ids.intersection(ids)) - 0.05 * len(ids))
            <= math.sqrt(len(ids)) + 1
        )
    assert all(row["order_rows"] > 0 for row in report)
    for entity, count_column in SAMPLE_COUNT_COLUMNS.items():
        staged_rows = fetch_sql_rows(folder, f"SELECT * FROM {{staged_{entity.name}}}")
        expected = [
            row
            for row in staged_rows
            if row[entity.fields.index("order_id")] in sampled_ids
        ]
        assert_same_rows(store.table(entity.staging_table).read(), expected)
        assert sum(row[count_column] for row in report) == len(expected)


def test_sampling_depends_only_on_order_id(spark, export_of):
    def get_sampled_ids(order_ids) -> set[str]:
        folder = export_of(
            {ORDERS: [(order_id, *[None] * 6) for order_id in order_ids]}
        ).folder
        return {
            row["order_id"]
            for row in estimates.sample_orders_with_children(spark, folder).collect()
        }

    small_sample = get_sampled_ids(f"o{n}" for n in range(400))
    large_sample = get_sampled_ids(f" O{n}" for n in reversed(range(800)))
    assert small_sample and small_sample == large_sample & {f"O{n}" for n in range(400)}


def test_every_item_row_is_accepted_or_rejected(spark, awkward_tables, store):
    rejected_df = quarantine_items(Export(spark, awkward_tables), store)
    accepted_df = store.table("accepted_order_items").read()
    sql_template = "SELECT DISTINCT * FROM {%s_order_items} %s JOIN {quarantine_order_items} USING (line_no)"
    assert_same_rows(
        rejected_df.drop("reasons"),
        fetch_sql_rows(awkward_tables, sql_template % ("raw", "SEMI")),
    )
    assert_same_rows(
        accepted_df, fetch_sql_rows(awkward_tables, sql_template % ("read", "ANTI"))
    )


def test_upserts_are_order_independent_and_idempotent(spark, awkward_tables):
    raw_df = Export(spark, awkward_tables).raw(ITEMS)
    store = Store.scratch(spark)
    for batch_id in (1, 0, 1):
        table = upsert_batch(
            raw_df.filter(f"int(line_no > 1000) = {batch_id}"), ITEMS, batch_id, store
        )
    assert_same_rows(
        table.read().drop("batch_id"),
        fetch_sql_rows(awkward_tables, "SELECT * FROM {upsert_order_items}"),
    )
    null_key_sql = "SELECT line_no FROM {read_order_items} WHERE order_id IS NULL OR order_item_id IS NULL"
    quarantined_df = store.partitioned("quarantined_order_items", by="batch_id").read()
    assert_same_rows(
        quarantined_df.select("line_no"), fetch_sql_rows(awkward_tables, null_key_sql)
    )
