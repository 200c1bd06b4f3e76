"""Tests comparing the distributed operators with brute-force results on skewed data."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import median

from martwright.analytics import baskets
from martwright.models.intermediate import int_order_items_enriched
from martwright.operators.changes import diff_snapshots
from martwright.operators.components import find_connected_components
from martwright.operators.joins import left_join_children, skew_join
from martwright.operators.keyed import first_per_key, first_per_new_key, filter_new_keys
from martwright.operators.nearest import find_nearest_sites
from martwright.operators.ordered import (
    RANGE_COLUMN,
    RangePartitionedWindow,
    compute_medians,
    with_descending_rank,
)
from martwright.runtime.literals import create_local_dataframe
from martwright.schema import SELLERS
from tests.comparison import assert_same_rows, get_executed_plan, get_shuffle_sizes

# Scale down the thresholds so Spark plans kilobytes of test data as it would gigabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def lopsided(spark, dice):
    def make_row(n: int) -> tuple:
        group = dice.choice(["hot", "hot", None, f"g{dice.randrange(20)}"])
        return group, n, dice.choice([None, 5, dice.randrange(-50, 50)])

    rows = map(make_row, dice.sample(range(10_000), 600))
    return create_local_dataframe(spark, rows, "g string, n bigint, v bigint")


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS payload"
    )


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(hot_rows, settings):
    counts_df = hot_rows.groupBy("key").count()
    with settings(LARGE_TABLE_CONF):
        assert "skew=true" not in get_executed_plan(
            hot_rows.join(counts_df, "key", "left")
        )
        joined_df = skew_join(
            skew_join(hot_rows, counts_df, "key"), counts_df.toDF("key", "again"), "key"
        )
        assert get_executed_plan(joined_df).count("skew=true") == 2


def test_left_join_children_enables_aqe_skew_handling_for_hot_key(
    spark, hot_rows, settings
):
    with settings(LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            left_join_children(spark.range(100).toDF("key"), (hot_rows, "key"))
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_left_join_children_matches_chained_left_joins(
    spark, lopsided, settings, broadcast_limit
):
    by_group_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("g1", None), ("unused", 5)],
        "g string, a int",
    )
    by_value_df = create_local_dataframe(
        spark, [(5, 1), (5, 1), (None, 2)], "v bigint, b int"
    )
    expected_df = (
        lopsided.join(by_group_df, "g", "left")
        .join(by_value_df, "v", "left")
        .select("g", "n", "v", "a", "b")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            left_join_children(lopsided, (by_group_df, "g"), (by_value_df, "v")),
            expected_df,
        )


def test_item_enrichment_uses_skew_join_for_hot_product_key(spark, hot_rows, settings):
    id_exprs = (
        f"id AS {name}"
        for name in ("order_id", "order_item_id", "product_id", "seller_id")
    )
    items_df = spark.range(100).selectExpr(
        *id_exprs, "1 AS price", "1 AS freight_value"
    )
    products_df = hot_rows.selectExpr(
        "key AS product_id", "payload AS product_category_name", "1 AS product_weight_g"
    )
    sellers_df = spark.range(3).selectExpr("id", "id", "id", "id").toDF(*SELLERS.fields)
    with settings(LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            int_order_items_enriched(items_df, products_df, sellers_df)
        )


def test_count_neighbours_handles_overlapping_bulk_orders_without_materializing_pairs(
    spark,
):
    # Materializing the product pairs would produce 600 million rows.
    first_df, second_df = (
        spark.range(20_000).selectExpr(f"'{order_id}'", "id")
        for order_id in ("first", "second")
    )
    shifted_df = spark.range(15_000, 30_000).selectExpr("'shifted'", "id")
    small_df = create_local_dataframe(
        spark,
        [("small", n) for n in (0, 1, 29_999, 50_000)],
        "order_id string, product_id bigint",
    )
    counts_df = (
        baskets.count_neighbours(
            small_df.union(first_df).union(second_df).union(shifted_df)
        )
        .groupBy("neighbours")
        .count()
    )
    expected = {
        19_999: 14_998,
        20_001: 2,
        29_999: 5_000,
        14_999: 9_999,
        15_002: 1,
        3: 1,
    }
    assert dict(counts_df.collect()) == expected


@pytest.mark.parametrize(("nulls_match", "of_null"), [(False, None), (True, 0)])
def test_skew_join_is_null_safe_only_when_requested(spark, nulls_match, of_null):
    left_df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "k string")
    right_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), (None, 0)], "k string, v int"
    )
    expected = [("a", 1), ("a", 2), ("b", None), (None, of_null)]
    assert_same_rows(
        skew_join(left_df, right_df, "k", nulls_match=nulls_match), expected
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_range_partitioned_window_matches_native_window(
    lopsided, many_partitions, groups
):
    window = RangePartitionedWindow(["n"], groups)
    df = lopsided.fillna(0)
    result_df = window.split(df)
    assert result_df.filter("g = 'hot'").select(RANGE_COLUMN).distinct().count() > 2
    result_df = window.with_running_sum(
        window.with_row_number(result_df, "place"), "v", "so_far", "in_all"
    )
    result_df = window.with_next(
        window.with_previous(result_df, "v", "before"), "v", "after"
    )

    partition_clause = "PARTITION BY g" if groups else ""
    window_exprs = [
        f"{call} OVER ({partition_clause} ORDER BY n)"
        for call in ("row_number()", "sum(v)", "lag(v)", "lead(v)")
    ]
    expected_df = df.selectExpr("n", *window_exprs, f"sum(v) OVER ({partition_clause})")
    assert_same_rows(
        result_df.select("n", "place", "so_far", "before", "after", "in_all"),
        expected_df,
    )


def test_rank_with_ties_and_nulls(lopsided, many_partitions):
    expected_df = lopsided.selectExpr("*", "rank() OVER (ORDER BY v DESC NULLS LAST)")
    assert_same_rows(with_descending_rank(lopsided, "v", "rank"), expected_df)


def test_medians_are_exact(lopsided, many_partitions):
    assert_same_rows(
        compute_medians(lopsided, ["n", "v"], ["g"]),
        lopsided.groupBy("g").agg(median("n"), median("v")),
    )


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    schema = "k int, b string, a string"
    old_df = create_local_dataframe(
        spark, [(1, None, None), (2, "x", None), (3, None, None)], schema
    )
    new_df = create_local_dataframe(
        spark, [(1, None, None), (2, "y", "y"), (4, None, None)], schema
    )
    changes_df = diff_snapshots(old_df, new_df, ["k"]).select(
        "k", "change_type", "changed_fields"
    )
    assert_same_rows(
        changes_df, [(2, "updated", "a,b"), (3, "deleted", None), (4, "inserted", None)]
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{n:04}" for n in range(1500)]
    star = [f"s{n}" for n in range(300)]
    edges = [*itertools.pairwise(chain), *(("hub", leaf) for leaf in star)]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    nodes_by_component = defaultdict(list)
    for node, component in find_connected_components(
        create_local_dataframe(spark, edges, "a string, b string")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        sorted(["hub", *star]),
        ["x", "y"],
    ]


def haversine_km(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return round(2 * 6371 * math.asin(math.sqrt(haversine)), 3)


def test_nearest_sites_match_brute_force_search(spark, dice):
    def sample_point() -> tuple[float, float]:
        lat, lng, spread = dice.choice(
            [(-23, -46, 0.01), (-23, -46, 1.0), (0, 180, 1.0), (88.9, 0, 1.0)]
        )
        return (
            lat + dice.uniform(-spread, spread),
            (lng + dice.uniform(-spread, spread) + 180) % 360 - 180,
        )

    points = [sample_point() for _ in range(1500)]
    sites = [
        (site_id, *coords, dice.randint(1, 3))
        for site_id, coords in enumerate(points + points[:50])
    ]
    query_points = [
        (query_id, *coords)
        for query_id, coords in enumerate(
            [*(sample_point() for _ in range(150)), *points[:9], (23.0, 134.0)]
        )
    ]
    expected = []
    for query_id, *coords in query_points:
        distances = [
            (haversine_km(coords, (lat, lng)), site_id, weight)
            for site_id, lat, lng, weight in sites
        ]
        km, site_id, _ = min(distances)
        expected.append(
            (
                query_id,
                site_id,
                km,
                sum(weight for km, _, weight in distances if km <= 100),
            )
        )
    result_df = find_nearest_sites(
        create_local_dataframe(
            spark, query_points, "place long, lat double, lng double"
        ),
        create_local_dataframe(
            spark, sites, "site long, lat double, lng double, weight long"
        ),
        radius_km=100,
    )
    assert_same_rows(result_df, expected)


@pytest.fixture
def orders(dice):
    """Return small baskets sharing a hot product, overlapping bulk orders, a pair, a singleton and a chain."""
    small_orders = [
        {"hit", *(f"p{dice.randrange(60)}" for _ in range(dice.randrange(3)))}
        for _ in range(300)
    ]
    bulk_orders = [
        {f"p{n}" for n in dice.sample(range(400), size)}
        for size in (300, 150, 150, 90, 70)
    ]
    return [
        *small_orders,
        *bulk_orders,
        {"left", "right"},
        {"alone"},
        *({f"q{n}", f"q{n + 1}"} for n in range(30)),
    ]


def make_order_items_df(spark, orders):
    rows = [
        (f"o{index}", product)
        for index, basket in enumerate(orders)
        for product in [*basket, *basket, None]
    ]
    return create_local_dataframe(spark, rows, "order_id string, product_id string")


def count_product_pairs(orders) -> Counter:
    return Counter(
        pair for basket in orders for pair in itertools.combinations(sorted(basket), 2)
    )


def test_frequent_pair_counts_are_exact_with_bulk_orders(spark, orders):
    order_counts = Counter(itertools.chain(*orders))
    expected = [
        (
            a,
            b,
            pair_count,
            order_counts[a],
            order_counts[b],
            pair_count * len(orders) / order_counts[a] / order_counts[b],
        )
        for (a, b), pair_count in count_product_pairs(orders).items()
        if pair_count >= 3
    ]
    assert_same_rows(
        baskets.find_frequent_pairs(make_order_items_df(spark, orders)), expected
    )


def test_copurchase_pagerank_matches_exact_solution(spark, orders):
    pair_counts = count_product_pairs(orders)
    node_index = {
        product: index
        for index, product in enumerate(set(itertools.chain(*pair_counts)))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), pair_count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = pair_count
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(0), teleport
    )

    ranked = baskets.compute_copurchase_pagerank(
        make_order_items_df(spark, orders)
    ).collect()
    assert sorted(product for product, _, _ in ranked) == sorted(node_index)
    for product, degree, score in ranked:
        assert degree == np.count_nonzero(weights[node_index[product]])
        assert score == pytest.approx(exact_scores[node_index[product]], rel=5e-4)


@pytest.mark.parametrize("known", [["hot", "hot", "unused"], [None, "g1"]])
def test_first_per_new_key_uses_single_shuffle(spark, lopsided, settings, known):
    existing_keys_df = create_local_dataframe(spark, zip(known), "g string")
    with settings(LARGE_TABLE_CONF):
        result_df = first_per_new_key(lopsided, existing_keys_df, ["g"], "n")
        assert len(get_shuffle_sizes(result_df)) == 1
    assert_same_rows(
        result_df,
        first_per_key(filter_new_keys(lopsided, existing_keys_df, ["g"]), ["g"], "n"),
    )


def test_left_join_children_shuffles_parents_once_without_skew(spark, settings):
    parents_df = spark.range(5_000).toDF("key")
    children_df = spark.range(100).selectExpr("id AS key", "id AS child")
    with settings(LARGE_TABLE_CONF):
        assert sorted(
            get_shuffle_sizes(left_join_children(parents_df, (children_df, "key")))
        ) == [100, 5_000]
