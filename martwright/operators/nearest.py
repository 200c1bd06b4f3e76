"""Exact geospatial nearest-neighbour search and radius counts, without cross-joining places and sites.

Sites are aggregated into a hierarchical grid of cubic cells. The search for each place starts at the coarsest level
and expands only cells that could contain its nearest site or that intersect the radius boundary. Cells fully
inside the radius are counted without expansion, which keeps both dense cities and remote places cheap.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, when

from martwright.functions.geo import to_cartesian, chord_km, distance_km
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

AXES = ("x", "y", "z")
# Distances are rounded to whole metres, so every bound is widened by slightly more than one metre.
DISTANCE_DECIMALS = 3
TOLERANCE_KM = 0.002
# Cell edge lengths. The first divides the globe into octants; each is a quarter of the previous one.
CELL_SIZES_KM = (8192, 2048, 512, 128, 32, 8, 2)
# Cells with at most this many sites are searched by brute force.
MAX_SITES_PER_CELL = 64


def find_nearest_sites(
    places: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return each place's nearest `site`, its `distance_km`, and the total site weight in the radius (`weight_within`).

    `places` has a unique `place` with `lat` and `lng`; `sites` has a unique `site` with `lat`, `lng` and
    `weight`. Distance ties are broken by the lowest `site`. The result is empty if there are no sites.
    """
    sites = materialize(
        sites.select("site", "lat", "lng", "weight").withColumns(
            to_cartesian("lat", "lng")
        )
    )
    cell_sizes = _select_cell_sizes(sites)

    octants = ", ".join(
        _cell_id_sql(*corner) for corner in itertools.product(("-1", "0"), repeat=3)
    )
    frontier = places.withColumns(to_cartesian("lat", "lng")).selectExpr(
        "place",
        "lat",
        "lng",
        *AXES,
        f"explode(array({octants})) AS cube",
        "false AS counted",
        "0L AS settled",
    )
    for parent_size_km, child_size_km in itertools.pairwise(cell_sizes):
        frontier = _expand_frontier(
            frontier,
            _summaries(sites, parent_size_km, child_size_km),
            chord_km(radius_km),
        )

    leaf_sites = sites.select(
        _cell_id(cell_sizes[-1]).alias("cube"),
        "site",
        "weight",
        expr("lat AS site_lat"),
        expr("lng AS site_lng"),
    )
    return (
        skew_join(frontier, leaf_sites, "cube", "inner")
        .withColumn(
            "distance_km",
            F.round(
                distance_km("lat", "lng", "site_lat", "site_lng"), DISTANCE_DECIMALS
            ),
        )
        .groupBy("place")
        .agg(
            expr("min_by(site, struct(distance_km, site)) AS site"),
            expr("min(distance_km) AS distance_km"),
            expr(
                f"max(settled) + sum(IF(counted OR distance_km > {radius_km}, 0, weight)) AS weight_within"
            ),
        )
    )


def _select_cell_sizes(sites: DataFrame) -> tuple[int, ...]:
    """Return the cell sizes down to the first level where no cell exceeds `MAX_SITES_PER_CELL`."""
    cells = sites.select(
        posexplode(array(*map(_cell_id, CELL_SIZES_KM))).alias("level", "cube")
    )
    dense_cells = (
        cells.groupBy("level", "cube").count().filter(f"count > {MAX_SITES_PER_CELL}")
    )
    (max_dense_level,) = dense_cells.agg(F.max("level")).first()
    return CELL_SIZES_KM[: 1 if max_dense_level is None else max_dense_level + 2]


def _summaries(sites: DataFrame, parent_size_km: int, child_size_km: int) -> DataFrame:
    """Aggregate the sites' total weight and bounding box by parent cell (`cube`) and child cell (`inner`)."""
    return sites.groupBy(
        _cell_id(parent_size_km).alias("cube"), _cell_id(child_size_km).alias("inner")
    ).agg(
        F.sum("weight").alias("weight"),
        *(
            expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in AXES
            for bound in ("min", "max")
        ),
    )


def _expand_frontier(
    frontier: DataFrame, cell_summaries: DataFrame, chord_radius_km: float
) -> DataFrame:
    """Expand each place's cells into child cells and prune them by distance bounds. Distances are chord lengths."""
    min_distance_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in AXES
    )
    max_distance_sq = " + ".join(
        f"pow(greatest(max_{axis} - {axis}, {axis} - min_{axis}), 2)" for axis in AXES
    )
    is_within_radius = expr(f"far <= {chord_radius_km}")
    # A place's frontier cells lie along two circles, so their number depends on the grid, not on the site count.
    place_window = Window.partitionBy("place")
    added_weight = F.sum(
        when(is_within_radius & ~col("counted"), col("weight")).otherwise(0)
    ).over(place_window)
    return (
        skew_join(frontier, cell_summaries, "cube", "inner")
        .selectExpr(
            "*",
            f"sqrt({min_distance_sq}) - {TOLERANCE_KM} AS near",
            f"sqrt({max_distance_sq}) + {TOLERANCE_KM} AS far",
        )
        .withColumns(
            {
                "nearest_within": F.min("far").over(place_window),
                "settled": col("settled") + added_weight,
                "counted": is_within_radius,
                "cube": col("inner"),
            }
        )
        .filter(
            f"near <= nearest_within OR (near <= {chord_radius_km} AND NOT counted)"
        )
        .select(*frontier.columns)
    )


def _cell_id(edge_km: int) -> Column:
    return expr(_cell_id_sql(*(f"floor({axis} / {edge_km}D)" for axis in AXES)))


def _cell_id_sql(x: str, y: str, z: str) -> str:
    """Return SQL that packs a cell's three grid coordinates, each well below 2^15 in magnitude, into one id."""
    return f"(({x}) * 65536L + ({y})) * 65536L + ({z})"
