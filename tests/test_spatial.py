"""Check neighbour searches against brute-force pairwise distances, and level shift detection against injected shifts."""

import math
import random
from datetime import date

import numpy as np
import pytest

from skyledger import schemas
from skyledger.operators import spatial
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import LevelShiftConfig, find_level_shifts
from tests.support import (
    make_date_range,
    make_fact_row,
    make_df,
    location,
    make_star,
    collect_sorted_rows,
)

LARGE_DISTANCE = 10**9


@pytest.fixture(scope="module")
def places():
    """Return location rows that cover spatial edge cases.

    Includes dense clusters, duplicate coordinates, a grid with tied distances, a chain of points,
    the antimeridian, the North Pole and out-of-range coordinates.
    """
    rng = random.Random(5)

    def make_cluster(count, latitude, longitude, stddev):
        points = [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    coordinates = (
        make_cluster(300, 45, 7, 0.06)
        + make_cluster(100, 45.1, 7, 0.0003)
        + make_cluster(60, -17, 180, 0.3)
        + make_cluster(60, 0, 0, 2)
        + [(45.05, 7.05)] * 250
        + [
            (30 + row / 1e5, 60 + column / 1e5)
            for row in range(6)
            for column in range(6)
        ]
        + [(-60 + 0.089 * step, 100) for step in range(120)]
        + [
            (rng.choice([90, 89.99999, 89.93]), rng.uniform(-180, 180))
            for _ in range(20)
        ]
        + [(5, 180), (5, -180), (95, 7), (95, 7), (45, 187)]
    )
    rng.shuffle(coordinates)
    return [
        location(location_id, f"Place {location_id}", "Arvo", *point)
        for location_id, point in enumerate(coordinates)
    ]


@pytest.fixture(scope="module")
def distances(places):
    """Return the pairwise haversine distance matrix, rounded to whole metres.

    The diagonal and any pairs with out-of-range coordinates are set to ``LARGE_DISTANCE``.
    """
    coords_deg = np.array([row[3:5] for row in places], dtype=float)
    lat, lon = np.radians(coords_deg).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_m = np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)
    is_out_of_range = (np.abs(coords_deg) > [90, 180]).any(axis=1)
    distances_m[is_out_of_range] = distances_m[:, is_out_of_range] = LARGE_DISTANCE
    np.fill_diagonal(distances_m, LARGE_DISTANCE)
    return distances_m


@pytest.mark.parametrize(
    ("neighbours", "within_m"), [(3, 50_000), (1, 40), (7, 900_000)]
)
def test_nearest_neighbours_match_brute_force(
    spark, places, distances, neighbours, within_m
):
    expected = [
        (location_id, rank, neighbour_id, row[neighbour_id])
        for location_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(
            np.argsort(row, kind="stable")[:neighbours], 1
        )
        if row[neighbour_id] <= within_m
    ]

    neighbours_df = spatial.find_nearest_neighbours(
        make_df(spark, places, schemas.DIM_LOCATION), neighbours, within_m
    )

    assert collect_sorted_rows(neighbours_df) == expected


@pytest.mark.parametrize("link_m", [10_000, 700])
def test_linked_groups_match_brute_force(spark, places, distances, link_m, monkeypatch):
    monkeypatch.setattr(spatial, "SMALL_CELL_SITES", 4)
    adjacency = distances <= link_m
    labels, previous_labels = np.arange(len(places)), None
    while not np.array_equal(labels, previous_labels):
        previous_labels, labels = labels, np.minimum(
            labels, np.where(adjacency, labels, LARGE_DISTANCE).min(axis=1)
        )
    expected = [
        (location_id, label, (labels == label).sum(), adjacency[location_id].sum())
        for location_id, label in enumerate(labels)
    ]

    groups_df = spatial.group_linked_locations(
        make_df(spark, places, schemas.DIM_LOCATION), link_m
    )

    assert collect_sorted_rows(groups_df) == expected


def test_connected_components_handles_long_chains(spark):
    edges = [(node, node + 1) for node in range(3000) if node % 1000 != 999]
    edges_df = make_df(
        spark, edges + [edge[::-1] for edge in edges], "a BIGINT, b BIGINT"
    )

    labels = collect_sorted_rows(connected_components(edges_df))

    assert [node for node, _ in labels] == list(range(3000))
    assert (
        len({label for _, label in labels})
        == len({(node // 1000, label) for node, label in labels})
        == 3
    )


def test_only_persistent_shifts_are_detected_and_attributed_to_correct_location(spark):
    rng = random.Random(11)
    days = make_date_range(date(2023, 1, 1), 700)
    bias_fns = {
        1: lambda day: 2.0 * (day >= 300),
        2: lambda day: -3.0 * (day >= 150) - 2.5 * (day >= 550),
        3: lambda day: 4.0 * (400 <= day < 470),
        4: lambda day: 60.0 * (day in (200, 201, 640)),
        5: lambda day: 15.0 * (day >= 480),
        6: lambda day: 8.0 * (day >= 100) + 8.0 * (day >= 190) - 40.0 * (day == 195),
        20: lambda day: 2.5 * (day >= 350),
    }
    town_locations = [
        location(location_id, f"Town {location_id}", latitude=10 + location_id / 100)
        for location_id in range(8)
    ]
    island_locations = [
        location(location_id, f"Island {location_id}", latitude=-40 + location_id / 100)
        for location_id in (20, 21)
    ]
    base_temperatures = [
        10 * math.sin(day / 58) + rng.gauss(0, 3) for day in range(len(days))
    ]
    facts = [
        make_fact_row(
            location_id,
            day,
            "temperature_2m_mean",
            base_temperatures[day_index]
            + location_id
            + rng.gauss(0, 0.5)
            + bias_fn(day_index),
        )
        for location_id, *_ in town_locations + island_locations
        for bias_fn in [bias_fns.get(location_id, lambda _: 0.0)]
        for day_index, day in enumerate(days)
        if rng.random() < 0.97
    ]

    ineligible_locations = [
        location(30, "New", latitude=10),
        location(31, "Remote", latitude=70),
    ]
    facts += [make_fact_row(31, day, "temperature_2m_mean", 1.0) for day in days]

    shifts_df = find_level_shifts(
        make_star(
            spark, town_locations + island_locations + ineligible_locations, facts
        ),
        LevelShiftConfig(),
    )

    skip_reasons = collect_sorted_rows(
        shifts_df.where("finding <> 'shift'"), "location_id", "finding"
    )
    assert skip_reasons == [(30, "too_few_readings"), (31, "no_neighbour")]
    detected = collect_sorted_rows(
        shifts_df.where("finding = 'shift'"),
        "location_id",
        "date",
        "shift",
        "confirmed",
    )
    expected = [(1, 300, 2.0, True), (2, 150, -3.0, True), (2, 550, -2.5, True)]
    expected += [(5, 480, 15.0, True), (6, 100, 8.0, True), (6, 190, 8.0, True)]
    expected += [(20, 350, 2.5, False), (21, 350, -2.5, False)]
    assert [(row[0], row[3]) for row in detected] == [
        (row[0], row[3]) for row in expected
    ]
    for (_, day, shift, _), (_, day_index, expected_shift, _) in zip(
        detected, expected, strict=True
    ):
        assert abs((day - days[day_index]).days) <= 3
        assert shift == pytest.approx(expected_shift, abs=0.5)
