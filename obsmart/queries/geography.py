"""Spatial queries over cities. The reference SQL compares all pairs, so it is only suitable for small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import CITIES
from obsmart.operators import neighbours, regions
from obsmart.sources.exports import scan_table

_DISTANCES_SQL = """(
    with located as (
        select city_id, radians(latitude) as north, radians(longitude) as east from dds_cities
        where latitude between -90 and 90 and longitude between -180 and 180
    )
    select a.city_id, b.city_id as neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
           ))))::bigint as distance_m
    from located as a join located as b on a.city_id != b.city_id
)"""


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours within 50 km, for imputing and validating its readings."""
    return neighbours.find_nearest_cities(scan_table(spark, data_dir, CITIES))


NEAREST_CITIES_SQL = f"""
    select city_id, (row_number() over (partition by city_id order by distance_m, neighbour_id))::int as place,
           neighbour_id, distance_m
    from {_DISTANCES_SQL} where distance_m <= 50000 qualify place <= 5
"""


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's region: its connected component in the graph linking cities at most 30 km apart."""
    return regions.assign_city_regions(scan_table(spark, data_dir, CITIES))


CITY_REGIONS_SQL = f"""
    with recursive links as materialized (select * from {_DISTANCES_SQL} where distance_m <= 30000),
    reached(city_id, source_id) as (
        select city_id, city_id from dds_cities
        union
        select neighbour_id, source_id from reached join links using (city_id) where source_id < neighbour_id
    )
    select city_id, min(source_id) as region_id, count(*) over (partition by region_id) as region_cities
    from reached group by city_id
"""
