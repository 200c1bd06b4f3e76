"""Location data quality checks: coordinate outliers and inconsistent city spellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, when

from martwright.functions.geo import distance_km, is_valid_point
from martwright.functions.parsing import is_not_blank
from martwright.functions.text import normalize_text
from martwright.operators.joins import skew_join
from martwright.operators.ordered import compute_medians
from martwright.runtime.scratch import materialize
from martwright.schema import GEOLOCATION

PREFIX, LAT, LNG = GEOLOCATION.fields


def find_location_outliers(
    geolocation: DataFrame, max_distance_km: float = 50
) -> DataFrame:
    """Return the points that are 'invalid', or 'far' from the median point of their zip prefix.

    Uses the median because the outliers themselves would skew the mean.
    """
    points = materialize(geolocation.select(PREFIX, LAT, LNG).dropna())
    is_valid = is_valid_point(LAT, LNG)
    medians = compute_medians(points.filter(is_valid), [LAT, LNG], [PREFIX]).toDF(
        PREFIX, "middle_lat", "middle_lng"
    )
    return (
        skew_join(points, medians, PREFIX)
        .select(
            PREFIX,
            LAT,
            LNG,
            when(is_valid, "far").otherwise("invalid").alias("reason"),
            when(is_valid, distance_km(LAT, LNG, "middle_lat", "middle_lng")).alias(
                "distance_km"
            ),
        )
        .filter(f"reason = 'invalid' OR distance_km > {max_distance_km}")
    )


def canonicalize_cities(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant in the state, ignoring case, accents and padding."""
    spellings = (
        customers.selectExpr("customer_state AS state", "customer_city AS city")
        .union(sellers.select("seller_state", "seller_city"))
        .filter(is_not_blank("city"))
        .groupBy("state", "city")
        .agg(count("*").alias("row_count"))
        .withColumn("folded_city", normalize_text("city"))
    )
    city_key = ["state", "folded_city"]
    canonical_cities = spellings.groupBy(*city_key).agg(
        expr("min_by(city, struct(-row_count, city)) AS canonical_city")
    )
    return skew_join(spellings, canonical_cities, city_key, nulls_match=True).drop(
        "folded_city"
    )
