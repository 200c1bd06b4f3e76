"""Business reports.

Reports built on a mart keep its duplicate rows and accept either an export directory or a built warehouse
directory. The other reports use the latest record for each key.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import baskets, customers, delivery, distances, sales
from martwright.queries.inputs import current, get_warehouse_view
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
from martwright.sources.export import Export


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, customers and revenue, with month-over-month and year-over-year growth."""
    return sales.compute_monthly_kpis(
        get_warehouse_view(spark, data_dir)["mart_orders"]
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with rolling 7-day and year-to-date figures."""
    return sales.compute_daily_revenue_trend(
        get_warehouse_view(spark, data_dir)["mart_orders"]
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by every combination of year, category and delivery status."""
    return sales.cube(get_warehouse_view(spark, data_dir)["fact_order_items"])


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category and month, with their revenue share in that group."""
    return sales.get_top_products(get_warehouse_view(spark, data_dir).product_months())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue."""
    return sales.assign_abc_classes(*current(spark, data_dir, ITEMS))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volume, share and installments of each payment type."""
    return sales.compute_payment_mix(*current(spark, data_dir, ORDERS, PAYMENTS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_frequent_pairs(*current(spark, data_dir, ITEMS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(*current(spark, data_dir, ITEMS))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets, of any size, of categories ordered together."""
    return baskets.find_frequent_category_sets(
        *current(spark, data_dir, ITEMS, PRODUCTS)
    )


def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value and repeat purchase metrics per person, across all their accounts."""
    return customers.compute_lifetime_values(
        *current(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new buyers who order again in each later month."""
    return customers.compute_cohort_retention(
        *current(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        *current(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared person IDs."""
    return customers.resolve_identities(Export(spark, data_dir).staged(CUSTOMERS))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, late delivery and review score metrics per seller, counting orders rather than items."""
    return delivery.build_seller_scorecard(
        *current(spark, data_dir, ITEMS, ORDERS, REVIEWS)
    )


def lateness_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review sentiment by delivery status and month."""
    return delivery.summarize_sentiment_by_status(
        get_warehouse_view(spark, data_dir)["mart_delivery_reviews"]
    )


def delivery_lane_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delivery time percentiles for each pair of seller state and customer state."""
    return delivery.compute_lane_percentiles(
        *current(spark, data_dir, ORDERS, ITEMS, SELLERS, CUSTOMERS)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of open and overdue orders per customer state."""
    return delivery.compute_daily_backlog(*current(spark, data_dir, ORDERS, CUSTOMERS))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost and delivery time by seller-to-customer distance."""
    routes_df = distances.build_item_routes(
        *current(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION)
    )
    return distances.summarize_freight_by_distance(routes_df)


def nearest_seller_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer area, return the nearest seller location and the sellers within 100 km."""
    return distances.find_nearest_sellers(
        *current(spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION)
    )
