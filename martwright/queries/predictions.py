"""Machine learning queries. Predictive models are trained on data before autumn 2023 and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics.distances import count_by_centroid, build_item_routes
from martwright.learning import (
    anomalies,
    delivery,
    demand,
    fraud,
    freight,
    recommendations,
    sentiment,
    zones,
)
from martwright.queries.inputs import current
from martwright.queries.timeline import AUTUMN_2023
from martwright.runtime.paths import child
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

AUTUMN_FIRST_MONDAY = date(2023, 10, 2)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's predicted late-delivery probability as of purchase time, with the actual outcome."""
    return delivery.predict_lateness(_build_delivery_features(spark, data_dir))


def delivery_days_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's predicted delivery days as of purchase time, with the actual duration."""
    return delivery.predict_delivery_days(_build_delivery_features(spark, data_dir))


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each review is negative based only on its comment, with its score-based label."""
    return sentiment.score_comments(*current(spark, data_dir, REVIEWS), AUTUMN_2023)


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a freight tariff per seller state: a base fee, a rate per kilogram and a rate per 100 km."""
    products, *tables = current(
        spark, data_dir, PRODUCTS, ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return freight.fit_tariffs(build_item_routes(*tables), products)


def delivery_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer zip prefixes into eight delivery zones, weighted by customer count."""
    customer_locations = count_by_centroid(
        *current(spark, data_dir, CUSTOMERS, GEOLOCATION), "customer"
    )
    column_mapping = {
        "zip_code_prefix": "customer_zip_code_prefix",
        "weight": "accounts",
    }
    return zones.cluster_delivery_zones(customer_locations).withColumnsRenamed(
        column_mapping
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five products that each past buyer has not yet purchased, in rank order."""
    products, *tables = current(spark, data_dir, PRODUCTS, ITEMS, ORDERS, CUSTOMERS)
    return recommendations.recommend(
        recommendations.get_purchase_history(*tables, AUTUMN_2023), products
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual unit sales per category over a four-week horizon."""
    tables = current(spark, data_dir, ITEMS, ORDERS, PRODUCTS)
    return demand.forecast_units(*tables, AUTUMN_FIRST_MONDAY)


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score over basket, payment and shipping features, with the top contributing factor."""
    tables = current(spark, data_dir, ORDERS, ITEMS, PAYMENTS, CUSTOMERS, SELLERS)
    return anomalies.rank_by_anomaly_score(anomalies.build_anomaly_features(*tables))


def order_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's fraud probability from earlier audits, and include its own audit result if available."""
    orders, *tables = current(
        spark, data_dir, ORDERS, ITEMS, PAYMENTS, CUSTOMERS, SELLERS
    )
    audits = spark.read.parquet(child(data_dir, "order_audits.parquet"))
    return fraud.predict_fraud(
        orders, anomalies.build_anomaly_features(orders, *tables), audits, AUTUMN_2023
    )


def _build_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = current(
        spark, data_dir, ORDERS, ITEMS, PRODUCTS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return delivery.build_order_features(*tables, AUTUMN_2023)
