from bisect import bisect_left, bisect_right
from random import Random

import pytest

from starloom import derive_star, write_star
from starloom.analytics import dashboard, queries
from starloom.analytics.emissions import (
    EmissionsAssumptions,
    avoided_emissions,
    get_latest_intensities,
)
from starloom.analytics.providers import find_provider_networks
from starloom.plans.refresh import reload_warehouse
from starloom.registry import GRID_REPORTS_SCHEMA, VEHICLE_STAR, Registry
from starloom.session import create_local_dataframe
from starloom.warehouse.catalog import Warehouse
from starloom.warehouse.tables import read_warehouse_star
from tests.support import (
    make_extract_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    vehicle,
)


def test_dashboard_reports_match_between_warehouse_and_star(spark, dirty_dir, tmp_path):
    stored_star = write_star(
        Registry(spark, dirty_dir).extract(), VEHICLE_STAR, str(tmp_path)
    )
    warehouse = Warehouse.in_scratch(spark)
    reload_warehouse(str(tmp_path), warehouse)
    warehouse_star = read_warehouse_star(warehouse)
    for report in (dashboard.overview, dashboard.filter_cube, dashboard.district_mix):
        assert collect_sorted_rows(report(warehouse_star)) == collect_sorted_rows(
            report(stored_star)
        )
    assert dict(dashboard.filter_cube(warehouse_star).dtypes)["range_sum"] == "bigint"


def test_report_prunes_unused_fact_columns(spark, dirty_dir):
    plan = get_query_plan(queries.make_share_by_year(spark, dirty_dir))
    assert "ReadSchema: struct<vehicletype_id:bigint>" in plan
    assert "stage_locations" not in plan


def test_avoided_emissions_use_assumptions_and_provider_grid_intensity(spark):
    vehicles = [
        vehicle(electric_utility="CLEAN"),
        vehicle(electric_utility="USUAL", vehicle_type=" bev"),
        vehicle(electric_utility="USUAL", vehicle_type="steam"),
        vehicle(electric_utility="HYBRID", vehicle_type="PHEV", electric_range=10),
        vehicle(electric_utility="Clean || other"),
    ]
    assumptions = EmissionsAssumptions(
        3650, 36.5, co2_kg_per_gallon=10, kwh_per_mile=0.2, co2_kg_per_kwh=1
    )
    reports = [(1, "CLEAN", 2024, 500), (2, " clean", 2024, 0), (3, "CLEAN", 2023, 900)]
    intensities_df = get_latest_intensities(
        create_local_dataframe(
            spark, [*reports, (4, "CLEAN", 2024, -1)], GRID_REPORTS_SCHEMA
        )
    )
    star = derive_star(make_extract_df(spark, vehicles), VEHICLE_STAR)
    emissions_df = avoided_emissions(star, assumptions, intensities_df)
    assert collect_sorted_rows(
        emissions_df, "provider", "estimated_vehicles", "net_co2_tonnes_avoided"
    ) == [
        ("CLEAN", 1.5, pytest.approx(1.5)),
        ("HYBRID", 1, pytest.approx(0.27 * 0.6321206)),
        ("OTHER", 0.5, pytest.approx(0.135)),
        ("USUAL", 1, pytest.approx(0.27)),
    ]


@pytest.mark.parametrize("longest", [5, 14])
def test_partners_are_deduplicated_across_provider_lists(spark, longest):
    rng = Random(8)
    names = [f"P{number}" for number in range(60)]
    provider_lists = [
        names[:25],
        *(rng.sample(names, rng.randint(1, longest)) for _ in range(40)),
    ]
    expected = {
        name: len(
            {
                other
                for providers in provider_lists
                if name in providers
                for other in providers
            }
        )
        - 1
        for name in set().union(*provider_lists)
    }
    extract_df = make_extract_df(
        spark,
        [vehicle(electric_utility="|".join(providers)) for providers in provider_lists],
    )
    assert (
        dict(
            collect_sorted_rows(
                find_provider_networks(extract_df), "provider", "partners"
            )
        )
        == expected
    )


def test_partner_counts_avoid_pairwise_expansion_of_long_lists(spark):
    size = 30_000
    shared, left, right = (
        [f"{prefix}{number}" for number in range(size)] for prefix in "SLR"
    )
    provider_lists = [
        shared + left,
        shared + right,
        *([name, f"OWN {name}"] for name in shared),
    ]
    extract_df = create_local_dataframe(
        spark,
        [("|".join(names),) for names in provider_lists],
        "electric_utility string",
    )
    assert collect_sorted_rows(
        find_provider_networks(extract_df).groupBy("partners").count()
    ) == [
        (1, size),
        (2 * size - 1, 2 * size),
        (3 * size, size),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, groups = run_sql(
        data_dir,
        """SELECT (vehicle_type, model_year), list(electric_range ORDER BY electric_range)
           FROM registrations WHERE electric_range > 0 GROUP BY vehicle_type, model_year""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_range_quantiles(spark, data_dir))
    }
    assert actual.keys() == dict(groups).keys()
    for group, ranges in groups:
        count, *estimates = actual[group]
        assert count == len(ranges)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in ranges
            assert bisect_left(ranges, estimate) <= (quantile + 0.01) * count + 1
            assert bisect_right(ranges, estimate) >= (quantile - 0.01) * count - 1


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_approx_changed_vehicles_error_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact_counts = run_sql(
        data_dir,
        """WITH changed AS (
               SELECT state, changed_at::DATE AS day, vehicle_id
               FROM registration_changes WHERE vehicle_id IS NOT NULL
           )
           SELECT d.state, d.day, count(DISTINCT vehicle_id) FILTER (c.day = d.day),
                  count(DISTINCT vehicle_id)
           FROM (SELECT DISTINCT state, day FROM changed) d JOIN changed c
               ON c.state IS NOT DISTINCT FROM d.state AND c.day BETWEEN d.day - 27 AND d.day
           GROUP BY d.state, d.day""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_changed_vehicles(spark, data_dir))
    }
    assert actual == {row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact_counts}
