"""Cluster cities into regions: the connected components of cities linked by a distance threshold.

Space is divided into cubic grid cells small enough that all cities in a cell are linked, giving a
graph of cells whose size is bounded by the Earth's surface area. Two nearby cells are linked if any
of their sampled sites are within range, and ruled out if their bounding boxes are too far apart.
Unresolved pairs are subdivided into smaller cells and tested again, so the result is exact without
an all-pairs comparison of the cities in dense cells.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from obsmart.functions import sphere
from obsmart.functions.sphere import AXES
from obsmart.operators.components import connected_components
from obsmart.operators.neighbours import geolocate_cities
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

# Number of sites sampled per cell. A cell with more sites is subdivided if the sample is inconclusive.
_NUM_SAMPLE_POINTS = 16
# Each split divides a cell in four along each axis. The finest cells are too small to hold two sites.
_BITS_PER_SPLIT = 2
_MIN_CELL_SIZE_M = 1e-5


def assign_city_regions(
    cities_df: DataFrame, max_distance_m: int = 30_000
) -> DataFrame:
    """Return each city's `region_id` (the lowest city id in its region) and region size, `region_cities`.

    Two cities are linked if their distance in whole metres is at most `max_distance_m`. A city without
    valid coordinates forms its own region.
    """
    if max_distance_m < 0:
        raise ValueError("link_m must not be negative")
    cell_size = _cell_size(max_distance_m)
    shift_bits = _BITS_PER_SPLIT * math.ceil(
        math.log2(cell_size / _MIN_CELL_SIZE_M) / _BITS_PER_SPLIT
    )
    finest_cell = struct(
        *[
            floor(col("point")[axis] / (cell_size / 2**shift_bits)).alias(axis)
            for axis in AXES
        ]
    )
    geolocated_df = materialize(
        geolocate_cities(cities_df).withColumn("finest", finest_cell), "region-cities"
    )

    city_cells_df = geolocated_df.select(
        "city_id", _parent_cell(col("finest"), shift_bits).alias("cube")
    )
    cells_df = city_cells_df.groupBy("cube").agg(
        F.min("city_id").alias("node"), count("*").alias("cities")
    )
    components_df = connected_components(
        _find_linked_cells(geolocated_df, shift_bits, max_distance_m)
    )
    cell_components_df = materialize(
        cells_df.join(components_df, "node", "left").withColumn(
            "component", coalesce("component", "node")
        ),
        "region-cubes",
    )
    regions_df = cell_components_df.groupBy("component").agg(
        F.min("node").alias("region_id"), F.sum("cities").alias("region_cities")
    )

    city_components_df = join_dimension(
        city_cells_df, cell_components_df.select("cube", "component"), "cube", "city_id"
    )
    city_regions_df = join_dimension(
        city_components_df, regions_df, "component", "city_id"
    )
    invalid_coordinates_df = cities_df.filter(
        ~sphere.has_valid_coordinates(col("latitude"), col("longitude"))
    )
    return city_regions_df.select("city_id", "region_id", "region_cities").union(
        invalid_coordinates_df.select("city_id", "city_id", lit(1).cast("bigint"))
    )


def _find_linked_cells(
    geolocated_df: DataFrame, shift_bits: int, max_distance_m: int
) -> DataFrame:
    """Return the edges `(a, b)` between linked top-level cells, each identified by its lowest city id."""
    sites_df = geolocated_df.groupBy("finest", "point").agg(
        F.min("city_id").alias("city_id")
    )
    pairs_df = _find_candidate_pairs(
        materialize(_summarize_cells(sites_df, shift_bits), "region-outlines"),
        _cell_size(max_distance_m),
    )
    edge_dfs = []
    while True:
        classified_df = materialize(
            _classify_pairs(pairs_df, max_distance_m), "region-verdicts"
        )
        edge_dfs.append(classified_df.filter("linked").select("a", "b"))
        unresolved_df = classified_df.filter("not linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        shift_bits -= _BITS_PER_SPLIT
        pairs_df = _split_pairs(
            unresolved_df,
            materialize(_summarize_cells(sites_df, shift_bits), "region-outlines"),
        )


def _cell_size(max_distance_m: int) -> float:
    """Return the side length of a cell whose diagonal still rounds to `max_distance_m`."""
    return sphere.surface_metres_to_chord(max_distance_m + 0.49) / math.sqrt(3)


def _parent_cell(cell: Column, shift_bits: int) -> Column:
    return struct(*[shiftright(cell[axis], shift_bits).alias(axis) for axis in AXES])


def _summarize_cells(sites_df: DataFrame, shift_bits: int) -> DataFrame:
    """Return each occupied cell's lowest city id, site count, bounding box and sample points (`witnesses`)."""
    site_cells_df = sites_df.withColumn("cube", _parent_cell(col("finest"), shift_bits))
    bounding_boxes_df = site_cells_df.groupBy("cube").agg(
        F.min("city_id").alias("node"),
        count("*").alias("sites"),
        struct(*[F.min(col("point")[axis]).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(col("point")[axis]).alias(axis) for axis in AXES]).alias("high"),
    )
    sample_rank = row_number().over(
        Window.partitionBy("cube").orderBy(xxhash64("city_id"))
    )
    sampled_df = site_cells_df.withColumn("draw", sample_rank).filter(
        col("draw") <= _NUM_SAMPLE_POINTS
    )
    return bounding_boxes_df.join(
        sampled_df.groupBy("cube").agg(collect_list("point").alias("witnesses")), "cube"
    )


def _find_candidate_pairs(cells_df: DataFrame, cell_size: float) -> DataFrame:
    """Return each unordered pair of cells at most two apart on every axis. A link spans less than two cell widths."""
    offsets_sql = ", ".join(
        f"array{offset}"
        for offset in product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    exploded_df = cells_df.select(
        struct("*").alias("first"), explode(expr(f"array({offsets_sql})")).alias("step")
    )
    target_cell = struct(
        *[
            (col("first.cube")[axis] + col("step")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        ]
    )
    probes_df = exploded_df.withColumn("cube", target_cell).filter(
        sphere.may_intersect_surface(col("cube"), cell_size)
    )
    pairs_df = probes_df.join(
        cells_df.select("cube", struct("*").alias("second")), "cube"
    )
    return pairs_df.select(
        col("first.node").alias("a"), col("second.node").alias("b"), "first", "second"
    )


def _split_pairs(unresolved_df: DataFrame, child_cells_df: DataFrame) -> DataFrame:
    def select_child_cells(side: str) -> DataFrame:
        parent_cell = _parent_cell(col("cube"), _BITS_PER_SPLIT)
        return child_cells_df.select(
            parent_cell.alias(f"{side}_cube"), struct("*").alias(side)
        )

    pairs_df = unresolved_df.join(select_child_cells("first"), "first_cube").join(
        select_child_cells("second"), "second_cube"
    )
    return pairs_df.select("a", "b", "first", "second")


def _classify_pairs(pairs_df: DataFrame, max_distance_m: int) -> DataFrame:
    """Return the cell pairs that are `linked` or still unresolved, dropping those that are ruled out."""
    first, second = col("first"), col("second")
    max_chord = sphere.surface_metres_to_chord(max_distance_m + 0.5)
    gaps = [
        greatest(
            first["low"][axis] - second["high"][axis],
            second["low"][axis] - first["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    is_linked = exists(
        first["witnesses"],
        lambda p: exists(
            second["witnesses"], lambda q: sphere.chord_distance(p, q) < max_chord
        ),
    )
    classified_df = pairs_df.filter(sphere.vector_norm(*gaps) < max_chord).select(
        "a",
        "b",
        first["cube"].alias("first_cube"),
        second["cube"].alias("second_cube"),
        is_linked.alias("linked"),
        (greatest(first["sites"], second["sites"]) > _NUM_SAMPLE_POINTS).alias(
            "has_more_sites"
        ),
    )
    return classified_df.filter("has_more_sites or linked").drop("has_more_sites")
