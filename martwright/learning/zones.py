"""Cluster customer areas into delivery zones with weighted k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from martwright.runtime.scratch import materialize_and_measure


def cluster_delivery_zones(
    areas: DataFrame, num_zones: int = 8, seed: int = 1, max_steps: int = 1000
) -> DataFrame:
    """Assign each area a `zone_id` and add that zone's weighted centroid.

    Each area is one point whose `weight` is its customer count, so training cost is independent of the number
    of customers. Iterates until cluster assignments converge, and raises if it reaches `max_steps` iterations.
    """
    position = struct("lat", "lng")
    areas, stats = materialize_and_measure(
        areas, scattered=F.min(position) != F.max(position)
    )
    if not stats["scattered"]:
        return areas.withColumns(
            {"zone_id": lit(0), "zone_lat": col("lat"), "zone_lng": col("lng")}
        )
    points = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        areas
    )
    kmeans = KMeans(
        k=num_zones,
        weightCol="weight",
        predictionCol="zone_id",
        seed=seed,
        tol=1e-12,
        maxIter=max_steps,
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= max_steps:
        raise RuntimeError(f"The zones did not settle in {max_steps} steps.")
    clustered = model.transform(points)
    centroids = clustered.groupBy("zone_id").agg(
        expr("sum(weight * lat) / sum(weight) AS zone_lat"),
        expr("sum(weight * lng) / sum(weight) AS zone_lng"),
    )
    # The centroids table has one row per zone, so it is safe to broadcast.
    return clustered.join(broadcast(centroids), "zone_id").select(
        *areas.columns, "zone_id", "zone_lat", "zone_lng"
    )
