"""Geospatial expressions. Coordinates are passed as the names of latitude and longitude columns in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def is_valid_point(lat: str, lng: str) -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder for an unknown location."""
    return expr(
        f"abs({lat}) <= 90 AND abs({lng}) <= 180 AND NOT ({lat} = 0 AND {lng} = 0)"
    )


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # Unlike asin, atan2 stays defined when rounding error pushes the haversine of antipodal points above 1.
    return expr(
        f"{2 * EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
    )


def to_cartesian(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to Cartesian x, y and z in km, avoiding edge cases at the poles and the antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lng}))"),
        "y": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lng}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
