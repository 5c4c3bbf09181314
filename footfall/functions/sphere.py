"""Geospatial expressions. A point is a struct of `latitude` and `longitude` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from footfall.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def _radians(point: ColumnOrName) -> tuple[Column, Column]:
    return radians(as_column(point)["latitude"]), radians(as_column(point)["longitude"])


def distance_km(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the haversine great-circle distance, which is exactly 0 for identical points."""
    (lat_a, lon_a), (lat_b, lon_b) = _radians(point_a), _radians(point_b)
    lat_term = sin((lat_b - lat_a) / 2)
    lon_term = sin((lon_b - lon_a) / 2)
    half_chord = sqrt(
        lat_term * lat_term + cos(lat_a) * cos(lat_b) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian(point: ColumnOrName) -> list[Column]:
    """Return non-negative x, y and z in km, continuous across the poles and the antimeridian."""
    lat, lon = _radians(point)
    axes = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [(axis + 1) * EARTH_RADIUS_KM for axis in axes]
