"""Geospatial expressions on 3D Cartesian points, in metres from the Earth's centre.

Chord length (the straight-line distance between two points) is monotonic in great-circle distance, and needs no
special handling at the antimeridian or the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def site_id(latitude: Column, longitude: Column) -> Column:
    """Return a unique integer key for each distinct position, given in degrees to five decimal places."""
    scale = 100_000
    lat_index = (latitude * scale).cast("long")
    lon_index = F.pmod((longitude * scale).cast("long"), F.lit(360 * scale))
    return lat_index * (360 * scale) + F.when(F.abs(latitude) == 90, 0).otherwise(
        lon_index
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    lat_rad = F.radians(latitude.cast("double"))
    lon_rad = F.radians(longitude.cast("double"))
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def chord_length(point_a: Column, point_b: Column) -> Column:
    return _euclidean_norm([point_a[axis] - point_b[axis] for axis in AXES])


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    half_angle = F.asin(
        F.least(chord_length(point_a, point_b) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    )
    return F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5).cast("int")


def max_chord_length(max_distance_m: int) -> float:
    """Return the chord length below which ``distance_m`` is at most ``max_distance_m``."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min((max_distance_m + 0.5) / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into their axis-aligned bounding box."""
    low = F.struct(*(F.min(point[axis]).alias(axis) for axis in AXES))
    high = F.struct(*(F.max(point[axis]).alias(axis) for axis in AXES))
    return F.struct(low.alias("low"), high.alias("high"))


def min_chord_to_box(point: Column, box: Column) -> Column:
    """Return a lower bound on the chord length from ``point`` to any point in the box."""
    low, high = box["low"], box["high"]
    return _euclidean_norm(
        [F.greatest(low[a] - point[a], point[a] - high[a], F.lit(0.0)) for a in AXES]
    )


def max_chord_to_box(point: Column, box: Column) -> Column:
    """Return an upper bound on the chord length from ``point`` to any point in the box."""
    low, high = box["low"], box["high"]
    return _euclidean_norm(
        [F.greatest(point[a] - low[a], high[a] - point[a]) for a in AXES]
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the cell containing the point, in a cubic grid with edge length ``cell_size``."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def grid_cells_within_radius(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return an array of all grid cells that may contain points within chord length ``radius`` of ``point``."""
    xs, ys, zs = (
        F.sequence(
            F.floor((point[axis] - radius) / cell_size),
            F.floor((point[axis] + radius) / cell_size),
        )
        for axis in AXES
    )

    def cells_along_z(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    return F.flatten(
        F.transform(
            xs, lambda x: F.flatten(F.transform(ys, lambda y: cells_along_z(x, y)))
        )
    )


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
