"""Spherical geometry on 3D Cartesian points, in metres from the Earth's centre.

A cubic grid over these points has no discontinuity at the antimeridian and no singularity at the
poles, and the chord (straight-line) distance between two points increases with great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Coordinates have four decimal places.
_STEPS_PER_DEGREE = 10_000


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def normalize_longitude(latitude: Column, longitude: Column) -> Column:
    """Return a canonical longitude where it is ambiguous: at the poles and on the antimeridian."""
    return (
        when(F.abs(latitude) == 90, 0).when(longitude == 180, -180).otherwise(longitude)
    )


def z_order_code(latitude: Column, longitude: Column) -> Column:
    """Return the unique Z-order (Morton) code of a coordinate pair. Close codes indicate nearby locations."""
    lat_steps = ((latitude + 90) * _STEPS_PER_DEGREE).cast("bigint")
    lon_steps = ((longitude + 180) * _STEPS_PER_DEGREE).cast("bigint")

    def spread_bits(steps: Column) -> Column:
        # Parsing binary digits as base 4 moves them to every second bit, ready for interleaving.
        return conv(F.bin(steps), 4, 10).cast("bigint")

    return spread_bits(lat_steps) * 2 + spread_bits(lon_steps)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to a Cartesian point, as a struct with the fields in `AXES`."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def vector_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(F.pow(component, 2) for component in components))


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return vector_norm(*[a[axis] - b[axis] for axis in AXES])


def may_intersect_surface(cell: Column, cell_size: Column | float) -> Column:
    """Return false if a grid cell (a struct of indices) is too far above or below the surface to intersect it."""
    centre_altitude = (
        vector_norm(*[cell[axis] + 0.5 for axis in AXES]) * cell_size - EARTH_RADIUS_M
    )
    # Half a cube's diagonal is just under 0.87 times its side length.
    return F.abs(centre_altitude) <= 0.87 * cell_size


def chord_to_surface_metres(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to whole metres."""
    half_angle = asin(least(chord_length / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def surface_metres_to_chord(surface_distance: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(surface_distance / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
