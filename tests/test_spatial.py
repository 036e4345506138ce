import math
from random import Random

import numpy as np
import pytest

from starloom.session import create_local_dataframe
from starloom.spatial import queries
from starloom.spatial.grid import find_dense_zones, build_weighted_points
from starloom.spatial.hubs import assign_catchment_areas
from starloom.spatial.radius import counts_within
from starloom.spatial.sites import choose_sites
from tests.support import list_data_files, collect_sorted_rows, count_rows_written


def make_points_df(spark, wkt_points):
    return build_weighted_points(
        create_local_dataframe(spark, zip(wkt_points), "vehicle_location string")
    )


def make_cells_df(spark, vehicle_counts):
    rows = [(*cell, count) for cell, count in vehicle_counts.items()]
    return create_local_dataframe(
        spark, rows, "cell_x int, cell_y int, vehicles bigint"
    )


def haversine_km(a, b):
    (lon1, lat1), (lon2, lat2) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def test_point_parsing_requires_strict_wkt_format(spark):
    # Synthetic malformed and out-of-range values.
    invalid_points = [
        None,
        "POINT (1 91)",
        "POINT(1 2)",
        "POINT (1  2)",
        "POINT (1e1 2)",
        "POINT (1 2)\n",
    ]
    points_df = make_points_df(spark, ["POINT (-180 0.5)"] * 2 + invalid_points)
    assert collect_sorted_rows(points_df) == [("POINT (-180 0.5)", 2, -180.0, 0.5)]


@pytest.mark.parametrize("block_points", [256, 70, 3])
def test_radius_counts_match_brute_force(spark, block_points):
    rng = Random(9)
    cluster = [(rng.gauss(10, 0.08), rng.gauss(50, 0.05)) for _ in range(150)]
    near_antimeridian = [
        (rng.choice([-1, 1]) * rng.uniform(179.9, 180), 0) for _ in range(25)
    ]
    near_pole = [(rng.uniform(-180, 180), rng.uniform(89.85, 90)) for _ in range(25)]
    points = {
        f"POINT ({x:.12f} {y:.12f})": (x, y)
        for x, y in cluster + near_antimeridian + near_pole
    }
    points |= {f"POINT (10.{'0' * zeros} 50)": (10, 50) for zeros in range(1, 7)}
    vehicle_counts = {wkt: rng.randint(1, 3) for wkt in points}

    expected = []
    for wkt, point in points.items():
        nearby_counts = [
            vehicle_counts[other]
            for other in points
            if haversine_km(point, points[other]) <= 10
        ]
        expected.append(
            (wkt, vehicle_counts[wkt], sum(nearby_counts), len(nearby_counts))
        )
    wkt_points = [wkt for wkt, count in vehicle_counts.items() for _ in range(count)]
    assert collect_sorted_rows(
        counts_within(make_points_df(spark, wkt_points), 10, block_points)
    ) == sorted(expected)


def test_dense_cluster_writes_few_intermediate_rows_per_point(spark):
    rng = Random(3)
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    cluster = [
        (round(rng.gauss(10, 0.1), 9), round(rng.gauss(50, 0.06), 9))
        for _ in range(20_000)
    ]
    wkt_points = [f"POINT ({x} {y})" for x, y in cluster]
    files_before = list_data_files(scratch_dir)
    nearby_counts = dict(
        collect_sorted_rows(
            counts_within(make_points_df(spark, wkt_points), 10),
            "vehicle_location",
            "nearby_points",
        )
    )
    for wkt, point in zip(wkt_points[:20], cluster):
        assert nearby_counts[wkt] == sum(
            haversine_km(point, other) <= 10 for other in cluster
        )
    assert count_rows_written(scratch_dir, since=files_before) < 1.5 * len(cluster)


def test_dense_zones_connect_diagonally_but_not_through_sparse_cells(spark):
    cells_df = make_cells_df(spark, {(-1, 1): 5, (0, 0): 4, (1, 0): 1, (2, 0): 6})
    assert collect_sorted_rows(find_dense_zones(cells_df)) == [
        (-1, 1, 5, -1, 1, 2, 9),
        (0, 0, 4, -1, 1, 2, 9),
        (2, 0, 6, 2, 0, 1, 6),
    ]


@pytest.mark.parametrize("side", [3, 30])
def test_site_selection_matches_greedy_search_over_all_cells(spark, side):
    rng = Random(10)
    unserved = {
        (rng.randrange(side), rng.randrange(side)): rng.randint(1, 3)
        for _ in range(700)
    }
    cells_df = make_cells_df(spark, unserved)
    candidates = sorted(unserved)

    def get_covered_cells(site):
        return [cell for cell in unserved if math.dist(cell, site) < 2]

    expected = []
    while unserved and len(expected) < 6:
        best_site = max(
            candidates,
            key=lambda site: sum(unserved[cell] for cell in get_covered_cells(site)),
        )
        expected.append(
            (
                len(expected) + 1,
                *best_site,
                sum(unserved.pop(cell) for cell in get_covered_cells(best_site)),
            )
        )
    assert (
        collect_sorted_rows(choose_sites(cells_df, 6).drop("served_vehicles"))
        == expected
    )


def test_hub_clusters_are_converged_compact_and_deterministic(
    spark, sample_dir, configure
):
    rows = collect_sorted_rows(queries.charging_hub_centres(spark, sample_dir))
    points = np.array([wkt[7:-1].split() for wkt, *_ in rows], dtype=float)
    weights, hub_ids = np.array([row[1:3] for row in rows]).T
    hubs = np.array(sorted({row[2:] for row in rows}))
    assert hubs[:, 0].tolist() == list(range(1, 21))

    sq_distances = ((points[:, None] - hubs[:, 1:]) ** 2).sum(axis=2)
    assert np.allclose(
        sq_distances[np.arange(len(rows)), hub_ids - 1], sq_distances.min(axis=1)
    )
    for hub_id, *centroid in hubs:
        assert (
            math.dist(centroid, np.average(points, 0, weights * (hub_ids == hub_id)))
            <= 0.02
        )
    sq_distances_to_mean = ((points - np.average(points, 0, weights)) ** 2).sum(axis=1)
    assert weights @ sq_distances.min(axis=1) <= 0.1 * (weights @ sq_distances_to_mean)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(queries.charging_hub_centres(spark, sample_dir)) == rows


def test_each_distinct_point_is_a_hub_when_fewer_points_than_hubs(spark):
    points_df = make_points_df(spark, ["POINT (1 2)", "POINT (1.0 2)", "POINT (0 5)"])
    assert collect_sorted_rows(assign_catchment_areas(points_df, hubs=20)) == [
        ("POINT (0 5)", 1, 1, 0.0, 5.0),
        ("POINT (1 2)", 1, 2, 1.0, 2.0),
        ("POINT (1.0 2)", 1, 2, 1.0, 2.0),
    ]
