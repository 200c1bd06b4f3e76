"""Tests for the ML models: holdout accuracy, target leakage, and sparse or edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from martwright.learning.linear import fit_logistic_regression
from martwright.learning.recommendations import _generate_candidates
from martwright.learning.zones import cluster_delivery_zones
from martwright.queries import predictions
from martwright.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from tests.comparison import assert_same_rows, fetch_sql_rows

COMPLETE_ORDERS = "{order_outcomes} WHERE delivery_days IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
HELD_OUT_ORDERS = f"{COMPLETE_ORDERS} AND order_purchase_timestamp >= '2023-10-01'"
PURCHASES = """
    SELECT DISTINCT customer_unique_id, product_id FROM {person_orders} JOIN {current_order_items} USING (order_id)
    WHERE product_id IS NOT NULL AND order_date %s '2023-10-01'"""


def compute_roc_auc(rows) -> float:
    """Compute ROC AUC from rows whose last two fields are the label and the score."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def order(order_id: str, order_date: date, delivery_days: int) -> tuple:
    return (
        order_id,
        "c",
        "delivered",
        str(order_date),
        None,
        str(order_date + timedelta(delivery_days)),
        str(order_date + timedelta(10)),
    )


def test_late_risk_ranks_held_out_orders(spark, tables):
    scored = predictions.late_delivery_risk(spark, tables("sf0.01")).collect()
    expected = fetch_sql_rows(
        tables("sf0.01"), f"SELECT order_id, late FROM {HELD_OUT_ORDERS}"
    )
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= row["late_risk"] <= 1 for row in scored)
    assert compute_roc_auc(scored) > 0.78


def test_delivery_estimate_beats_median_baseline(spark, tables):
    scored = predictions.delivery_days_estimate(spark, tables("sf0.01")).collect()
    median_sql = f"SELECT median(delivery_days) FROM {COMPLETE_ORDERS} AND order_delivered_customer_date < '2023-10-01'"
    [(median,)] = fetch_sql_rows(tables("sf0.01"), median_sql)
    error = sum(abs(actual - predicted) for _, actual, predicted in scored)
    assert error < 0.75 * sum(abs(actual - median) for _, actual, _ in scored)


def test_delivery_estimate_covers_all_held_out_orders_on_edge_case_data(
    spark, awkward_tables
):
    scored = predictions.delivery_days_estimate(spark, awkward_tables).collect()
    expected = fetch_sql_rows(
        awkward_tables, f"SELECT order_id, delivery_days FROM {HELD_OUT_ORDERS}"
    )
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= row["predicted_days"] < math.inf for row in scored)


def test_delivery_estimate_has_no_target_leakage(spark, export_of):
    train_orders = [
        order(f"past{n}", date(2023, 1 + n % 8, 1), 3 + n % 8) for n in range(24)
    ]
    held_out_orders = [
        order("quick", date(2023, 10, 5), 1),
        order("slow", date(2023, 10, 5), 60),
    ]
    items = [
        (row[0], "1", "p", "s", None, "1", "1")
        for row in train_orders + held_out_orders
    ]
    data_dir = export_of({ORDERS: train_orders + held_out_orders, ITEMS: items}).folder
    quick, slow = predictions.delivery_days_estimate(spark, data_dir).collect()
    assert quick["predicted_days"] == slow["predicted_days"]


@pytest.mark.parametrize(
    ("past", "risk"), [([], None), ([order("past", date(2023, 1, 1), 2)], 0.0)]
)
def test_late_risk_handles_empty_or_single_class_training_data(
    spark, export_of, past, risk
):
    data_dir = export_of({ORDERS: [*past, order("new", date(2023, 10, 1), 20)]}).folder
    assert_same_rows(
        predictions.late_delivery_risk(spark, data_dir), [("NEW", True, risk)]
    )


def test_sentiment_ranks_held_out_reviews(spark, tables):
    scored = predictions.review_text_sentiment(spark, tables("sf0.1")).collect()
    held_out_sql = """SELECT review_id, review_score < 3 FROM {current_order_reviews} WHERE review_score IS NOT NULL
                  AND review_creation_date >= '2023-10-01' AND {trim(review_comment_message)} <> ''"""
    assert_same_rows(
        [row[:2] for row in scored], fetch_sql_rows(tables("sf0.1"), held_out_sql)
    )
    assert compute_roc_auc(scored) > 0.9


def test_sentiment_is_case_insensitive_and_does_not_truncate_comments(spark, export_of):
    # Synthetic review comments.
    train_reviews = [
        ("a", "o", "1", "ruim", "2023-01-01", None),
        ("b", "o", "5", "bom", "2023-01-01", None),
    ]
    comments = {
        "lower": "ruim",
        "upper": "RUIM",
        "buried": "nada " * 20_000 + "ruim",
        "good": "bom",
        "wordless": "...",
    }
    held_out_reviews = [
        (review_id, "o", "3", comment, "2023-10-01", None)
        for review_id, comment in comments.items()
    ]

    def score_reviews(reviews) -> dict:
        scored_df = predictions.review_text_sentiment(
            spark, export_of({REVIEWS: reviews}).folder
        )
        return dict(scored_df.drop("is_negative").collect())

    scores = score_reviews(train_reviews + held_out_reviews)
    assert (
        scores["lower"]
        == scores["upper"]
        == scores["buried"]
        > scores["wordless"]
        > scores["good"]
    )
    assert score_reviews(held_out_reviews) == dict.fromkeys(comments)


@pytest.mark.parametrize("data", ["generated", "awkward"])
def test_delivery_zones_converge_to_weighted_kmeans_solution(
    spark, tables, awkward_tables, data
):
    data_dir = tables("sf0.01") if data == "generated" else awkward_tables
    assignments = predictions.delivery_zone_clusters(spark, data_dir).collect()
    customers_per_zip_sql = """SELECT prefix, lat, lng, count(*)
               FROM {current_customers} JOIN {zip_centres} ON prefix = customer_zip_code_prefix GROUP BY ALL"""
    assert_same_rows(
        [row[:4] for row in assignments],
        fetch_sql_rows(data_dir, customers_per_zip_sql),
    )

    matrix = np.array(assignments)
    points = matrix[:, 1:3]
    weights = matrix[:, 3]
    zone_ids = matrix[:, 4]
    centroids = matrix[:, 5:]
    assert set(zone_ids) <= set(range(8))
    for zone_mask in (zone_ids == zone_id for zone_id in set(zone_ids)):
        assert np.allclose(
            centroids[zone_mask], np.average(points[zone_mask], 0, weights[zone_mask])
        )
    cost = weights @ ((points - centroids) ** 2).sum(1)
    assert weights @ ((points[:, None] - centroids) ** 2).sum(2).min(1) >= 0.99 * cost
    assert cost < 0.2 * weights @ ((points - np.average(points, 0, weights)) ** 2).sum(
        1
    )


@pytest.mark.parametrize("areas", [1, 3])
def test_each_zip_prefix_gets_own_zone_when_fewer_prefixes_than_clusters(
    spark, export_of, areas
):
    customers = [(f"c{n}", "u", str(n), None, None) for n in range(areas)]
    data_dir = export_of(
        {
            CUSTOMERS: customers,
            GEOLOCATION: [(str(n), "1", str(n)) for n in range(areas)],
        }
    ).folder
    centroids_df = predictions.delivery_zone_clusters(spark, data_dir).select(
        "zone_lat", "zone_lng"
    )
    assert_same_rows(centroids_df, [(1.0, float(n)) for n in range(areas)])


def collect_validated_recommendations(spark, data_dir) -> tuple[dict, dict]:
    """Validate each recommendation list and return recommendations and past purchases, keyed by customer."""
    purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product in fetch_sql_rows(data_dir, PURCHASES % "<"):
        purchases[customer].add(product)
    for customer, rank, product in sorted(
        predictions.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    catalogue = set().union(*purchases.values())
    assert recommendations.keys() <= purchases.keys()
    for customer, products in purchases.items():
        eligible = catalogue - products
        assert (
            len(eligible.intersection(recommendations[customer]))
            == len(recommendations[customer])
            == min(5, len(eligible))
        )
    return recommendations, purchases


def test_recommendations_beat_popularity_baseline(spark, tables):
    recommendations, purchases = collect_validated_recommendations(
        spark, tables("sf0.01")
    )
    held_out = set(fetch_sql_rows(tables("sf0.01"), PURCHASES % ">="))
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in ranking if product not in purchased][:5]
        for customer, purchased in purchases.items()
    }

    def count_hits(recommended: dict) -> int:
        return sum(
            any((customer, product) in held_out for product in products)
            for customer, products in recommended.items()
        )

    assert count_hits(recommendations) > 1.3 * count_hits(baseline)


def test_recommendations_are_valid_on_edge_case_data(spark, awkward_tables):
    recommendations, _ = collect_validated_recommendations(spark, awkward_tables)
    assert recommendations


def test_recommends_remaining_products_when_customer_bought_most_of_catalogue(
    spark, export_of
):
    baskets = {"reseller": range(100), "other": range(98, 103)}
    rows = {
        CUSTOMERS: [(customer, customer, None, None, None) for customer in baskets],
        ORDERS: [
            (customer, customer, None, "2023-01-01", None, None, None)
            for customer in baskets
        ],
        ITEMS: [
            (customer, str(n), f"p{n}", None, None, None, None)
            for customer in baskets
            for n in baskets[customer]
        ],
    }
    recommendations, _ = collect_validated_recommendations(
        spark, export_of(rows).folder
    )
    assert recommendations["reseller"] == ["P100", "P101", "P102"]


def test_forecast_is_accurate_on_held_out_weeks(spark, tables):
    forecasts = predictions.category_demand_forecast(spark, tables("sf0.1")).collect()
    weekly_sales_sql = """
        SELECT product_category_name, week_start, count(*) FILTER (date_trunc('week', bought) = week_start)
        FROM (SELECT product_category_name, order_purchase_timestamp::DATE AS bought FROM {current_order_items}
              JOIN {current_orders} USING (order_id) JOIN {current_products} USING (product_id)),
             (SELECT DATE '2023-10-02' + 7 * unnest([0, 1, 2, 3]) AS week_start)
        WHERE product_category_name IS NOT NULL
        GROUP BY 1, 2 HAVING bool_or(bought BETWEEN '2022-10-03' AND '2023-10-01')"""
    assert_same_rows(
        [row[:3] for row in forecasts],
        fetch_sql_rows(tables("sf0.1"), weekly_sales_sql),
    )
    assert sum(
        abs(actual - forecast) for *_, actual, forecast in forecasts
    ) < 0.22 * sum(row[2] for row in forecasts)


def test_forecast_extrapolates_linear_trend(spark, export_of):
    orders = [
        order(f"o{week}", date(2022, 10, 3) + timedelta(weeks=week), 1)
        for week in range(52)
    ]
    items = [
        (f"o{week}", str(unit), "p", "s", None, "1", "1")
        for week in range(52)
        for unit in range(week)
    ]
    data_dir = export_of(
        {ORDERS: orders, ITEMS: items, PRODUCTS: [("p", "toys", "1")]}
    ).folder
    forecast_df = predictions.category_demand_forecast(spark, data_dir).select(
        "forecast_units"
    )
    assert_same_rows(forecast_df, [(52.0,), (53.0,), (54.0,), (55.0,)])


def test_injected_anomalies_get_highest_suspicion_scores(spark, export_of):
    orders = [order(f"o{n}", date(2023, 1, 1), 5) for n in range(200)]
    items = [(f"o{n}", "1", "p", "s", None, "90", "10") for n in range(200)]
    payments = [(f"o{n}", "1", "card", "1", "100") for n in range(2, 200)]
    payments += [
        ("o0", "1", "card", "1", "1"),
        *(("o1", str(n), "card", "1", "5") for n in range(20)),
    ]
    data_dir = export_of({ORDERS: orders, ITEMS: items, PAYMENTS: payments}).folder
    scored_df = predictions.suspicious_order_scores(spark, data_dir)
    anomalies_df = scored_df.where("suspicion_rank = 1").select(
        "order_id", "suspicion_score", "main_reason"
    )
    expected_score = round(math.log(200), 4)
    assert_same_rows(
        anomalies_df,
        [
            ("O0", expected_score, "payment_gap"),
            ("O1", expected_score, "split_payments"),
        ],
    )


def test_supervised_and_unsupervised_scores_rank_fraud_high(spark, tables):
    data_dir = tables("sf0.1")
    scored = predictions.order_fraud_risk(spark, data_dir).collect()
    latest_audits_sql = """SELECT {id(order_id)} AS order_id, arg_max(coalesce(outcome, ''), audit_no) AS outcome
                  FROM order_audits GROUP BY 1"""
    expected_sql = f"""SELECT order_id, CASE outcome WHEN 'fraud' THEN true WHEN 'cleared' THEN false END
                   FROM {{current_orders}} LEFT JOIN ({latest_audits_sql}) USING (order_id)
                   WHERE order_purchase_timestamp >= '2023-10-01'"""
    assert_same_rows(
        [row[:2] for row in scored], fetch_sql_rows(data_dir, expected_sql)
    )
    audited = [row for row in scored if row.is_fraud is not None]
    suspicion_scores = dict(
        predictions.suspicious_order_scores(spark, data_dir)
        .select("order_id", "suspicion_score")
        .collect()
    )
    assert compute_roc_auc(audited) > 0.8
    assert (
        compute_roc_auc(
            [(row.is_fraud, suspicion_scores[row.order_id]) for row in audited]
        )
        > 0.7
    )


def test_fit_raises_when_not_converged_within_max_steps(spark):
    points_df = spark.range(300).selectExpr(
        "sin(id) AS lat", "cos(id * id) AS lng", "1 AS weight", "id % 2 AS label"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_delivery_zones(points_df, max_steps=1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic_regression(points_df, ["lat", "lng"], max_steps=1)


def test_all_orders_get_finite_suspicion_score_on_edge_case_data(spark, awkward_tables):
    scored = predictions.suspicious_order_scores(spark, awkward_tables).collect()
    assert_same_rows(
        [row[:1] for row in scored],
        fetch_sql_rows(awkward_tables, "SELECT order_id FROM {current_orders}"),
    )
    assert all(0 <= row["suspicion_score"] < math.inf for row in scored)


@pytest.mark.parametrize(
    "query",
    [
        predictions.category_demand_forecast,
        predictions.delivery_zone_clusters,
        predictions.product_recommendations,
        predictions.suspicious_order_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_global_candidate_generation_avoids_partition_skew(
    spark, settings, many_partitions
):
    join_key_exprs = ["string(NULL) AS shelf", "0 AS section"]
    interests_df = spark.range(4_000).selectExpr(
        "id AS customer_unique_id", *join_key_exprs
    )
    products_df = spark.range(5).selectExpr("id AS product_id", *join_key_exprs)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = Counter(
            _generate_candidates(interests_df, products_df)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 5_000
