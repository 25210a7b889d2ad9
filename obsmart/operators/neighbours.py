"""Exact k-nearest-neighbour search over cities, without an all-pairs comparison within an area.

Cities with identical coordinates form one site and share a single search. The cities adjacent to a
site in Z-order give an upper bound on its search radius. The site then probes only the grid cells
within that radius, on a grid whose cell size scales with the radius, so dense areas cost no more
per city than sparse ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

from obsmart.functions import sphere
from obsmart.functions.sphere import AXES
from obsmart.operators.relational import salted_join
from obsmart.sources.scratch import materialize

# Roughly the resolution of coordinates with four decimal places.
_MIN_CELL_SIZE_M = 10.0
# Distances that round to the same metre are ties, so the search radius is padded to include them.
_TIE_TOLERANCE_M = 1.001
# Each city in a cell joins with up to a few hundred query sites.
_CITIES_PER_SHARD = 2_000
# Cities sorted in Z-order are processed in range buckets of 4,096.
_RANGE_BUCKET_BITS = 12


def geolocate_cities(cities_df: DataFrame) -> DataFrame:
    """Return cities with valid coordinates, each with its Z-order `site` code and Cartesian `point`."""
    latitude = col("latitude")
    longitude = sphere.normalize_longitude(latitude, col("longitude"))
    return cities_df.filter(
        sphere.has_valid_coordinates(latitude, col("longitude"))
    ).select(
        "city_id",
        sphere.z_order_code(latitude, longitude).alias("site"),
        sphere.to_cartesian(latitude, longitude).alias("point"),
    )


def find_nearest_cities(
    cities_df: DataFrame, k: int = 5, max_distance_m: int = 50_000
) -> DataFrame:
    """Return up to `k` nearest neighbours within `max_distance_m` for each city with valid coordinates.

    `place` is the 1-based rank, ordered by `distance_m` in whole metres and then by `neighbour_id`.
    """
    if k < 1 or max_distance_m < 0:
        raise ValueError("count must be positive and within_m must not be negative")
    # Keep one extra neighbour per site, because each city is later removed from its own list.
    list_size = k + 1
    max_radius = max_distance_m + _TIE_TOLERANCE_M
    finest_level = max(math.floor(math.log2(max_radius / _MIN_CELL_SIZE_M)), 0)

    geolocated_df = geolocate_cities(cities_df)
    candidates_df = materialize(
        _with_search_radius(
            _keep_lowest_ids_per_site(geolocated_df, list_size), k, max_radius
        ),
        "neighbour-candidates",
    )
    level = least(floor(log2(max_radius / col("radius"))), lit(finest_level)).cast(
        "int"
    )
    sites_df = candidates_df.filter("rank_at_site = 1").withColumn("level", level)
    search_cells_df = _get_search_cells(sites_df, max_radius)
    occupied_cells_df = _get_occupied_cells(
        candidates_df, max_radius, sites_df.agg(collect_set("level")).first()[0]
    )

    chord = sphere.chord_distance(col("point"), col("origin"))
    matches_df = (
        salted_join(
            occupied_cells_df,
            search_cells_df,
            "cube",
            "neighbour_id",
            rows_per_shard=_CITIES_PER_SHARD,
        )
        .filter(chord <= col("radius"))
        .select(
            "site",
            sphere.chord_to_surface_metres(chord).alias("distance_m"),
            "neighbour_id",
        )
        .filter(col("distance_m") <= max_distance_m)
    )
    distance_rank = row_number().over(
        Window.partitionBy("site").orderBy("distance_m", "neighbour_id")
    )
    site_neighbours_df = (
        matches_df.withColumn("closeness", distance_rank)
        .filter(col("closeness") <= list_size)
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )

    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour_id"] != col("city_id")), 1, k
    )
    return (
        salted_join(
            geolocated_df.select("city_id", "site"),
            site_neighbours_df,
            "site",
            "city_id",
        )
        .select("city_id", posexplode(neighbours).alias("index", "entry"))
        .select(
            "city_id",
            (col("index") + 1).alias("place"),
            "entry.neighbour_id",
            "entry.distance_m",
        )
    )


def _keep_lowest_ids_per_site(geolocated_df: DataFrame, limit: int) -> DataFrame:
    """Keep the `limit` lowest city ids per site. Ties go to the lowest id, so the rest can never be neighbours."""
    rank = row_number().over(Window.partitionBy("site").orderBy("city_id"))
    return geolocated_df.withColumn("rank_at_site", rank).filter(
        col("rank_at_site") <= limit
    )


def _with_search_radius(
    candidates_df: DataFrame, k: int, max_radius: float
) -> DataFrame:
    """Add a search `radius` that contains `k` other cities, falling back to `max_radius`.

    Any `k` cities give a valid upper bound, so the search result does not depend on bucket boundaries.
    """
    sorted_df = candidates_df.orderBy("site", "city_id")
    bucketed_df = sorted_df.withColumn(
        "stretch", shiftright(monotonically_increasing_id(), _RANGE_BUCKET_BITS)
    )
    z_order_window = (
        Window.partitionBy("stretch").orderBy("site", "city_id").rowsBetween(-k, k)
    )
    chords = sort_array(
        transform("alongside", lambda other: sphere.chord_distance(other, col("point")))
    )
    radius = least(get(chords, k) + _TIE_TOLERANCE_M, lit(max_radius))
    return bucketed_df.withColumn(
        "alongside", collect_list("point").over(z_order_window)
    ).select(*candidates_df.columns, radius.alias("radius"))


def _cell_size(max_radius: float) -> Column:
    return max_radius / F.pow(2.0, col("level"))


def _get_occupied_cells(
    candidates_df: DataFrame, max_radius: float, search_levels: list[int]
) -> DataFrame:
    exploded_df = candidates_df.withColumn(
        "level", explode(lit(sorted(search_levels)).cast("array<int>"))
    )
    cell = struct(
        "level",
        *[
            floor(col("point")[axis] / _cell_size(max_radius)).alias(axis)
            for axis in AXES
        ],
    )
    return exploded_df.select(
        cell.alias("cube"), col("city_id").alias("neighbour_id"), "point"
    )


def _get_search_cells(sites_df: DataFrame, max_radius: float) -> DataFrame:
    """Return the cells within each site's radius (at most three per axis) that may intersect the Earth's surface."""
    origin = col("origin")
    radius = col("radius")
    cell_size = _cell_size(max_radius)
    cells_df = sites_df.select("site", col("point").alias("origin"), "radius", "level")
    for axis in AXES:
        min_index = floor((origin[axis] - radius) / cell_size)
        max_index = floor((origin[axis] + radius) / cell_size)
        cells_df = cells_df.withColumn(axis, explode(sequence(min_index, max_index)))
    cell = struct("level", *AXES)
    return cells_df.filter(sphere.may_intersect_surface(cell, cell_size)).select(
        cell.alias("cube"), "site", "origin", "radius"
    )
