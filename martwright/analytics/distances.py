"""Shipping distance reports, measured between zip code prefix centroids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from martwright.functions.dates import delivery_days
from martwright.functions.geo import distance_km, is_valid_point
from martwright.models.intermediate import average_coordinates_by_zip
from martwright.operators.joins import skew_join
from martwright.operators.nearest import find_nearest_sites
from martwright.runtime.scratch import materialize


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the valid staged coordinates of each zip prefix.

    The result is materialized because it is joined to both ends of a route and is much smaller than the input.
    """
    return materialize(
        average_coordinates_by_zip(
            geolocation.filter(is_valid_point("geolocation_lat", "geolocation_lng"))
        )
    )


def add_coordinates(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` to customers or sellers. Both are null if no centroid matches."""
    join_key = f"{role}_zip_code_prefix"
    return skew_join(
        df, centroids.toDF(join_key, f"{role}_lat", f"{role}_lng"), join_key
    )


def count_by_centroid(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Count customers or sellers per centroid as `weight`, omitting centroids that have none."""
    grouped = df.groupBy(col(f"{role}_zip_code_prefix").alias("zip_code_prefix"))
    return centroids.join(grouped.agg(count("*").alias("weight")), "zip_code_prefix")


def build_item_routes(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Enrich each current item with its order, customer, seller and `distance_km`, where available."""
    destinations = skew_join(
        orders, add_coordinates(customers, centroids, "customer"), "customer_id"
    )
    origins = skew_join(
        items, add_coordinates(sellers, centroids, "seller"), "seller_id"
    )
    distance = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return skew_join(origins, destinations, "order_id").withColumn(
        "distance_km", distance
    )


def summarize_freight_by_distance(routes: DataFrame, band_km: int = 250) -> DataFrame:
    """Compute the average distance, freight and delivery days of item routes per distance band."""
    band = expr(f"int(floor(distance_km / {band_km}) * {band_km}) AS band_km")
    return (
        routes.select(band, "distance_km", "freight_value", delivery_days())
        .groupBy("band_km")
        .agg(
            count("*").alias("item_rows"),
            avg("distance_km").alias("avg_distance_km"),
            avg(col("freight_value").cast("double")).alias("avg_freight"),
            avg("actual_delivery_days").alias("avg_delivery_days"),
        )
    )


def find_nearest_sellers(
    customers: DataFrame, sellers: DataFrame, centroids: DataFrame, radius_km: int = 100
) -> DataFrame:
    """For each customer zip prefix, find the nearest seller prefix and count the sellers within `radius_km`."""
    customer_locations = count_by_centroid(
        customers, centroids, "customer"
    ).withColumnRenamed("zip_code_prefix", "place")
    seller_locations = count_by_centroid(
        sellers, centroids, "seller"
    ).withColumnRenamed("zip_code_prefix", "site")
    customer_locations = materialize(customer_locations)
    return customer_locations.join(
        find_nearest_sites(customer_locations, seller_locations, radius_km),
        "place",
        "left",
    ).selectExpr(
        "place AS customer_zip_code_prefix",
        "weight AS accounts",
        "site AS seller_zip_code_prefix",
        "distance_km",
        f"coalesce(weight_within, 0) AS sellers_within_{radius_km}km",
    )
