from datetime import date, datetime

import pytest
from pyspark.sql.functions import length

from starloom import Dimension, Star, StarSpec, derive_star, flatten, read_star
from starloom.operators import codes
from starloom.quality.keys import StarIntegrityError, verify_star
from starloom.registry import (
    EXTRACT_SCHEMA,
    EXTRACT_COLUMNS,
    UTILITY,
    VEHICLE_STAR,
    dimension_schema,
)
from starloom.session import create_local_dataframe
from starloom.upkeep import growing, queries
from starloom.upkeep.comparison import diff_extracts
from starloom.upkeep.growing import IncrementalDimension, IncrementalStar
from starloom.upkeep.history import count_vehicles_at_month_end, build_scd2_history
from starloom.upkeep.merging import MergedExtract
from starloom.upkeep.repair import repair_star
from starloom.upkeep.summary import StoredSummary, summarize
from tests.support import (
    change,
    list_data_files,
    make_extract_df,
    make_change_feed_df,
    get_query_plan,
    collect_sorted_rows,
    count_rows_written,
    run_sql,
    get_shuffled_columns,
    vehicle,
)


def test_dimension_extend_is_idempotent(spark, tmp_path):
    dimension = IncrementalDimension(spark, str(tmp_path), UTILITY, EXTRACT_SCHEMA)
    dimension.seed(
        create_local_dataframe(spark, [("WEST", 5)], dimension_schema(UTILITY))
    )
    extract_df = make_extract_df(
        spark, [vehicle(electric_utility=name) for name in ("WEST", "EAST", None)]
    )
    dimension.extend(extract_df)
    files_before = list_data_files(tmp_path)
    dimension.extend(extract_df)
    assert collect_sorted_rows(dimension.read()) == [
        (None, 6),
        ("EAST", 7),
        ("WEST", 5),
    ]
    assert list_data_files(tmp_path) == files_before


def test_interrupted_star_append_can_be_retried(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise OSError("a failure made up for the test")

    changes = [
        change(8, "add", "2025-01-01", city="Later"),
        *[change(3, "add", "2025-01-02")] * 2,
        change(5, "add", "2025-01-03", city="Never", make=None),
    ]
    adds_df = make_change_feed_df(spark, changes).select("change_id", *EXTRACT_COLUMNS)
    star = IncrementalStar(
        spark, str(tmp_path), VEHICLE_STAR, adds_df.schema, "change_id"
    )
    star.seed(derive_star(make_extract_df(spark, [vehicle()]), VEHICLE_STAR))
    seed_files = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(growing, "swap_keys", crash)
        star.append(adds_df)

    assert star.append(adds_df).count() == 2
    assert star.append(adds_df).isEmpty()
    star.append(adds_df.replace(3, 1, "change_id"))
    flattened_df = flatten(star.read(), keep_ids=True)
    assert collect_sorted_rows(
        flattened_df, "vehicle_id", "change_id", "city", "location_id"
    ) == [
        (1, None, "Brook", 1),
        (2, 3, "Brook", 1),
        (3, 8, "Later", 2),
        (4, 1, "Brook", 1),
    ]
    assert seed_files.items() < list_data_files(tmp_path).items()


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    table = MergedExtract(spark, str(tmp_path))
    table.reset(
        make_extract_df(
            spark, [vehicle(vehicle_id=vehicle_id) for vehicle_id in (None, *"11233")]
        )
    )
    newer_changes = [
        change(3, "update", "2025-02-01", city="New"),
        change(4, "remove", "2025-02-01", vehicle_id="2"),
        change(5, "remove", "2025-02-01", vehicle_id=None),
    ]
    older_changes = [
        change(9, "update", "2025-01-01"),
        change(1, "add", "2025-02-01", vehicle_id="2"),
    ]
    for changes in (newer_changes, older_changes, older_changes):
        table.merge(make_change_feed_df(spark, changes))
        assert collect_sorted_rows(
            table.read(), "vehicle_id", "city", "last_change_id"
        ) == [
            (None, "Brook", None),
            ("1", "New", 3),
            *[("3", "Brook", None)] * 2,
        ]


def test_small_merge_writes_only_changed_rows(spark, tmp_path):
    table = MergedExtract(spark, str(tmp_path))
    table.reset(
        make_extract_df(spark, [vehicle(vehicle_id=str(n)) for n in range(9000)])
    )
    files_before = list_data_files(tmp_path)
    for n in range(3):
        table.merge(
            make_change_feed_df(
                spark, [change(n, "remove", "2025-01-01", vehicle_id=str(n))]
            )
        )
    assert count_rows_written(tmp_path, since=files_before) == 3
    assert table.read().count() == 8997


def test_repair_merges_duplicates_resolves_orphans_and_is_idempotent(spark, tmp_path):
    spec = StarSpec("use", (UTILITY,))
    members = [
        ("West", 1),
        (" WEST ", 2),
        ("West", 3),
        (None, 4),
        ("", 5),
        ("unused", 6),
    ]
    fact_df = create_local_dataframe(
        spark, zip([1, 2, 2, 3, 3, 4, 9, 9]), "electric_utility_id long"
    )
    invalid_star = Star(
        fact_df,
        {UTILITY: create_local_dataframe(spark, members, dimension_schema(UTILITY))},
    )
    with pytest.raises(StarIntegrityError, match="natural keys"):
        verify_star(Star(fact_df.limit(0), invalid_star.members), spec)

    repaired_star = repair_star(invalid_star, spec, f"{tmp_path}/once")
    assert collect_sorted_rows(repaired_star.members[UTILITY]) == [
        (None, 9),
        ("", 5),
        (" WEST ", 2),
        ("unused", 6),
    ]
    assert collect_sorted_rows(repaired_star.fact) == [(2, 0)] * 2 + [(2, 1)] * 3 + [
        (9, 0)
    ] * 2 + [(9, 1)]
    id_map_df = spark.read.parquet(f"{tmp_path}/once/id_map")
    assert collect_sorted_rows(id_map_df.drop("dimension")) == [(1, 2), (3, 2), (4, 9)]
    twice_repaired_star = repair_star(
        read_star(spark, spec, f"{tmp_path}/once"), spec, f"{tmp_path}/twice"
    )
    assert collect_sorted_rows(twice_repaired_star.fact, "ids_changed") == [(0,)] * 8
    with pytest.raises(FileExistsError):
        repair_star(repaired_star, spec, f"{tmp_path}/once")


def test_compaction_preserves_changes_and_writes_one_file_per_month(spark, dirty_dir):
    _, expected = run_sql(
        dirty_dir,
        """SELECT date_trunc('month', changed_at)::DATE, count(*), count(DISTINCT change_id),
                  count(DISTINCT date_trunc('month', published_at))
           FROM registration_changes GROUP BY 1 ORDER BY 1""",
    )
    monthly_stats = sorted(queries.table_compaction(spark, dirty_dir).collect())
    assert [row[:4] for row in monthly_stats] == expected
    assert all(
        row.files_before >= row.deliveries and row.files_after == 1 < row.bytes_after
        for row in monthly_stats
    )


def test_diff_compares_first_row_per_vehicle(spark):
    old_rows = [
        vehicle(),
        vehicle(city="Zed"),
        vehicle(vehicle_id="2"),
        vehicle(vehicle_id="3"),
    ]
    new_rows = [
        vehicle(),
        vehicle(vehicle_id="2", make=None, city=""),
        vehicle(vehicle_id="4"),
    ]
    diff_df = diff_extracts(
        make_extract_df(spark, old_rows),
        make_extract_df(spark, new_rows),
        "vehicle_id",
        "make",
    )
    assert collect_sorted_rows(diff_df) == [
        ("2", "changed", "city,make", None),
        ("3", "removed", None, "VOLTA"),
        ("4", "added", None, "VOLTA"),
    ]


def diff_with_codebooks(
    spark, old_rows, new_rows, encoded_dimensions=queries.RECURRING_COLUMNS
):
    extracts = make_extract_df(spark, old_rows), make_extract_df(spark, new_rows)
    return diff_extracts(*extracts, "vehicle_id", "make", encoded_dimensions)


def test_diff_excludes_dictionary_encoded_columns_from_shuffle(spark, dirty_dir):
    diff_df = queries.extract_diff(spark, dirty_dir)
    partial_agg_lines = [
        line for line in get_query_plan(diff_df).splitlines() if "partial_min" in line
    ]
    assert len(partial_agg_lines) == len(get_shuffled_columns(diff_df)) == 2
    assert not any(
        name in line
        for line in partial_agg_lines
        for name in ("city", "make", "electric_utility")
    )


def test_encoded_diff_handles_nulls_duplicates_and_string_ordering(spark):
    old_rows = [
        *[vehicle(city="b"), vehicle(city="Z"), vehicle(city="Z")],
        *[
            vehicle(vehicle_id="2", county=None, make="Z"),
            vehicle(vehicle_id="2", make="A"),
        ],
        vehicle(vehicle_id="3", county="Alder", city=None),
        *[
            vehicle(vehicle_id="4", model_year=2020, make="Z"),
            vehicle(vehicle_id="4", make="A"),
        ],
        vehicle(vehicle_id="5"),
        vehicle(vehicle_id=None),
    ]
    new_rows = [
        *[vehicle(city="Z"), vehicle(city="É")],
        vehicle(vehicle_id="2", county="", make=None),
        vehicle(vehicle_id="3", county=None, city="Alder"),
        vehicle(
            vehicle_id="5", legislative_district="07", electric_utility="NORTH POWER "
        ),
        dict.fromkeys(vehicle()) | {"vehicle_id": ""},
        vehicle(vehicle_id=None, make="OHM"),
    ]
    assert collect_sorted_rows(diff_with_codebooks(spark, old_rows, new_rows)) == [
        ("", "added", None, None),
        ("2", "changed", "county,make", None),
        ("3", "changed", "county,city", "VOLTA"),
        ("4", "removed", None, "Z"),
        ("5", "changed", "legislative_district,electric_utility", "VOLTA"),
    ]


def test_diff_does_not_broadcast_above_threshold(spark, as_large_tables):
    diff_df = diff_with_codebooks(spark, [], [vehicle()])
    assert "Broadcast" not in get_query_plan(diff_df)
    assert collect_sorted_rows(diff_df) == [("1", "added", None, "VOLTA")]


def test_diff_detects_changes_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(codes, "row_hash", lambda columns: length(columns[0]))
    city_dimension = Dimension("city", ("city",), "city_id")
    diff_df = diff_with_codebooks(
        spark, [vehicle(city="Ash")], [vehicle(city="Elm")], [city_dimension]
    )
    assert collect_sorted_rows(diff_df) == [("1", "changed", "city", "VOLTA")]


def test_diff_rejects_column_group_that_changes_sort_order(spark):
    reordered_dimension = Dimension("place", ("city", "county"), "place_id")
    with pytest.raises(ValueError, match="must follow each other"):
        diff_with_codebooks(spark, [vehicle()], [vehicle()], [reordered_dimension])


def test_scd2_period_closes_on_tracked_column_change_or_removal(spark):
    changes = [
        change(1, "remove", "2025-01-01"),
        *[change(2, "add", "2025-01-02")] * 2,
        change(3, "update", "2025-01-03", make="OHM"),
        change(4, "update", "2025-01-04", city="Overruled"),
        change(5, "update", "2025-01-04", city=None),
        change(6, "remove", "2025-01-05", city=None),
        change(7, "add", "2025-01-06", city=None),
    ]
    assert collect_sorted_rows(
        build_scd2_history(make_change_feed_df(spark, changes[::-1]), ["city"])
    ) == [
        ("1", 1, "Brook", datetime(2025, 1, 2), datetime(2025, 1, 4), False),
        ("1", 2, None, datetime(2025, 1, 4), datetime(2025, 1, 5), False),
        ("1", 3, None, datetime(2025, 1, 6), None, True),
    ]


def test_counts_vehicles_by_month_end_location_for_months_with_changes(spark):
    extract_df = make_extract_df(
        spark, [vehicle(), vehicle(state="XZ"), vehicle(vehicle_id="2")]
    )
    changes = [
        change(1, "update", "2025-01-31T23:59:59", state=None),
        change(2, "remove", "2025-03-01", vehicle_id="2"),
        change(3, "add", "2025-05-01", vehicle_id=None),
    ]
    assert collect_sorted_rows(
        count_vehicles_at_month_end(
            extract_df, make_change_feed_df(spark, changes), ["state"]
        )
    ) == [
        (date(2025, 1, 1), None, 1),
        (date(2025, 1, 1), "XA", 1),
        (date(2025, 3, 1), None, 1),
    ]


def test_updated_summary_matches_full_recompute(spark, tmp_path):
    old_rows = [vehicle(make=make) for make in ("same", "gone", None)]
    new_rows = [
        vehicle(make="same"),
        vehicle(make="new"),
        vehicle(make=None, electric_range=-1),
    ]
    summary = StoredSummary(spark, str(tmp_path))
    summary.update(make_extract_df(spark, old_rows))
    changes_df = summary.update(make_extract_df(spark, new_rows))

    assert collect_sorted_rows(changes_df.drop("state", "county")) == [
        (None, "update", 1, 0, 0, -200),
        ("gone", "delete", 0, 0, -1, -200),
        ("new", "insert", 1, 200, 1, 200),
    ]
    assert summary.update(make_extract_df(spark, new_rows)).isEmpty()
    assert collect_sorted_rows(summary.read()) == collect_sorted_rows(
        summarize(make_extract_df(spark, new_rows))
    )
