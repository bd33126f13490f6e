"""Positions and distances on a spherical Earth.

Locations are compared in 3D Cartesian coordinates, where chord length increases monotonically with
great-circle distance. This avoids special handling for the poles and the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in km."""
    lat_rad = F.radians(F.col(latitude).cast("double"))
    lon_rad = F.radians(F.col(longitude).cast("double"))
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {
        axis: EARTH_RADIUS_KM * component for axis, component in zip(AXES, unit_vector)
    }


def length(*sides: Column) -> Column:
    """Return the Euclidean norm of the vector with the given components."""
    first_square, *other_squares = (component * component for component in sides)
    return F.sqrt(sum(other_squares, first_square))


def chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc / (2 * EARTH_RADIUS_KM))


def arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord / (2 * EARTH_RADIUS_KM))


def inverse_distance_mean(value: Column, distance_km: Column) -> Column:
    """Aggregate to a mean weighted by inverse squared distance, clamping distances to at least 1 km."""
    weight = F.pow(F.greatest(distance_km, F.lit(1.0)), -2)
    return F.sum(weight * value) / F.sum(F.when(value.isNotNull(), weight))
