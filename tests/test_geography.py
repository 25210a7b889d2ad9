"""Tests of nearest neighbours and regions for synthetic cities, checked against brute-force pairwise distances."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from obsmart.model import CITIES
from obsmart.operators.components import connected_components
from obsmart.operators.neighbours import find_nearest_cities
from obsmart.operators.regions import assign_city_regions
from tests.support import to_multiset, make_df


def generate_nearby_points(rng, num_points, latitude, longitude, max_offset_deg):
    return [
        (
            max(-90, min(90, latitude + rng.uniform(-max_offset_deg, max_offset_deg))),
            (longitude + rng.uniform(-max_offset_deg, max_offset_deg) + 180) % 360
            - 180,
        )
        for _ in range(num_points)
    ]


def odd_places(rng):
    return [
        *generate_nearby_points(rng, 150, 48, 11, 2),
        *generate_nearby_points(rng, 400, 48, 11, 0.002),
        *[(48.0001, 11.0001)] * 300,
        *generate_nearby_points(rng, 80, -17, 180, 1),
        *[(-17, 180), (-17, -180), (0, 0), (0, 0)],
        *[(90, longitude) for longitude in range(-180, 181, 40)],
        *[(-89.9999, longitude) for longitude in range(-180, 180, 7)],
        *[(90 - rng.uniform(0, 0.9), rng.uniform(-180, 180)) for _ in range(60)],
        *[(0, 60 + 0.2698 * n) for n in range(60)],
        *[
            (None, 11),
            (48, None),
            (None, None),
            (90.0001, 0),
            (48, 371),
            (48, -180.0001),
        ],
    ]


def crowded_lines(rng):
    """Generate pairs of dense diagonal lines about 30 km apart, where sample points and bounding boxes are inconclusive."""
    points = []
    for pair_index, gap in enumerate(
        [0.37, 0.381, 0.3815, 0.3816, 0.3817, 0.383, 0.39]
    ):
        for lon_offset in (0, gap):
            points += [
                (lat, 5 * pair_index + lon_offset + lat)
                for lat in (rng.randrange(2500) / 10_000 for _ in range(150))
            ]
    return points


def make_city_rows(points, rng):
    def to_decimal(value):
        return None if value is None else round(Decimal(value), 4)

    city_ids = rng.sample(range(-1000, 100_000), len(points))
    return [
        {"city_id": city_id, "latitude": to_decimal(lat), "longitude": to_decimal(lon)}
        for city_id, (lat, lon) in zip(city_ids, points)
    ]


def compute_pairwise_distances(cities) -> dict[int, list[tuple[int, int]]]:
    """Map each city with valid coordinates to `(metres, id)` for all others, sorted by haversine distance."""
    valid_cities = [
        city
        for city in cities
        if None not in city.values()
        and abs(city["latitude"]) <= 90
        and abs(city["longitude"]) <= 180
    ]
    city_ids = [city["city_id"] for city in valid_cities]
    lat, lon = [
        np.radians([float(city[column]) for city in valid_cities])
        for column in ("latitude", "longitude")
    ]
    distances = {}
    for n, city_id in enumerate(city_ids):
        lon_term = np.cos(lat) * np.cos(lat[n]) * np.sin((lon - lon[n]) / 2) ** 2
        haversine = np.sin((lat - lat[n]) / 2) ** 2 + lon_term
        metres = (
            np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5)
            .astype(int)
            .tolist()
        )
        distances[city_id] = sorted(
            (m, other_id)
            for m, other_id in zip(metres, city_ids)
            if other_id != city_id
        )
    return distances


@pytest.mark.parametrize("count, within_m", [(5, 50_000), (1, 12), (9, 30_000_000)])
def test_nearest_cities_match_brute_force(spark, count, within_m):
    rng = random.Random(count)
    cities = make_city_rows(odd_places(rng), rng)
    expected = Counter(
        (city_id, rank, neighbour_id, metres)
        for city_id, neighbours in compute_pairwise_distances(cities).items()
        for rank, (metres, neighbour_id) in enumerate(neighbours[:count], 1)
        if metres <= within_m
    )
    assert (
        to_multiset(
            find_nearest_cities(make_df(spark, CITIES, cities), count, within_m)
        )
        == expected
    )


@pytest.mark.parametrize(
    "places, link_m",
    [(odd_places, 30_000), (odd_places, 15), (odd_places, 1), (crowded_lines, 30_000)],
)
def test_regions_match_brute_force(spark, places, link_m):
    rng = random.Random(link_m)
    cities = make_city_rows(places(rng), rng)
    adjacency = {
        city_id: [neighbour_id for m, neighbour_id in neighbours if m <= link_m]
        for city_id, neighbours in compute_pairwise_distances(cities).items()
    }
    expected = Counter()
    unvisited = {city["city_id"] for city in cities}
    while unvisited:
        region = [unvisited.pop()]
        for city_id in region:
            new_neighbours = unvisited.intersection(adjacency.get(city_id, []))
            unvisited -= new_neighbours
            region += new_neighbours
        expected.update((city_id, min(region), len(region)) for city_id in region)

    assert (
        to_multiset(assign_city_regions(make_df(spark, CITIES, cities), link_m))
        == expected
    )


def test_city_without_coordinates_has_no_neighbours_and_forms_singleton_region(spark):
    cities_df = make_df(spark, CITIES, [{"city_id": 7}])
    assert find_nearest_cities(cities_df).collect() == []
    assert assign_city_regions(cities_df).collect() == [(7, 7, 1)]


def test_connected_components_of_long_chain_and_star(spark):
    chain_df = spark.range(0, 300).selectExpr("id as a", "id + 1 as b")
    star_df = spark.range(1000, 1200).selectExpr("id as a", "1000L as b")
    labels = dict(connected_components(chain_df.union(star_df)).collect())
    assert (
        len({labels[node] for node in range(301)})
        == len({labels[node] for node in range(1000, 1200)})
        == 1
    )
    assert labels[0] <= 300 < labels[1000]
