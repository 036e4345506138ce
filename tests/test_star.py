"""Tests for building dimension and fact DataFrames."""

from dataclasses import replace
from random import Random

import pytest

from starloom import (
    Dimension,
    Star,
    StarSpec,
    build_dimension,
    derive_star,
    flatten,
    swap_keys,
)
from starloom.modelling.bridge import write_provider_bridge
from starloom.modelling.losses import find_dropped_rows
from starloom.operators.dimensions import build_new_members
from starloom.operators.facts import resolve_members
from starloom.registry import (
    LOCATION,
    UTILITY,
    VEHICLE_FACT_SCHEMA,
    VEHICLE_STAR,
    dimension_schema,
)
from starloom.session import create_local_dataframe
from starloom.sources.scratch import spool
from tests.support import make_extract_df, sort_rows, collect_sorted_rows, vehicle

SHAPE = Dimension("shape", ("size", "form"), "shape_id")
OWNER = Dimension("owner", ("owner",), "owner_id")
THINGS = StarSpec("thing", (SHAPE, OWNER), row_id="row_id", row_order=("name",))


@pytest.fixture(scope="module")
def things(spark):
    rows = [
        ("a", 10, "x", "u1"),
        ("b", 10, "x", "u1"),
        ("c", None, "x", "u2"),
        ("d", 10, "x", None),
        ("e", 20, "y", "u2"),
        ("f", None, "x", "u2"),
    ]
    return create_local_dataframe(
        spark, rows, "name string, size int, form string, owner string"
    )


@pytest.fixture(scope="module")
def star(things):
    return derive_star(things, THINGS)


def test_single_vehicle_yields_one_member_per_dimension_and_one_fact_row(spark):
    row = vehicle(vehicle_id="4711")
    star = derive_star(make_extract_df(spark, [row]), VEHICLE_STAR)
    for dimension, dimension_df in star.members.items():
        assert (
            dimension_df.schema.simpleString()
            == dimension_schema(dimension).simpleString()
        )
        assert collect_sorted_rows(dimension_df) == [
            (*(row[column] for column in dimension.columns), 1)
        ]
    assert star.fact.schema.simpleString() == VEHICLE_FACT_SCHEMA.simpleString()
    assert collect_sorted_rows(star.fact) == [
        ("0AAA000001", 30000, "7", 1, "POINT (10.5 20.5)", 70001000001, 1, 1, 1)
    ]


def test_dimension_distinguishes_null_empty_string_case_and_whitespace(spark):
    names = ["b", "B", "b ", "", None, "b", None]
    extract_df = make_extract_df(
        spark, [vehicle(electric_utility=name) for name in names]
    )
    dimension_df = build_dimension(extract_df, UTILITY)
    assert collect_sorted_rows(dimension_df) == [
        (None, 1),
        ("", 2),
        ("B", 3),
        ("b", 4),
        ("b ", 5),
    ]


def test_build_dimension_prunes_unused_columns(spark, written_plans):
    build_dimension(spool(make_extract_df(spark, [vehicle()])), LOCATION)
    columns = "county:string,city:string,state:string,postal_code:int"
    assert f"ReadSchema: struct<{columns}>" in "".join(written_plans)


def test_null_key_rows_leave_gaps_in_row_ids(star):
    assert collect_sorted_rows(star.members[SHAPE]) == [
        (None, "x", 1),
        (10, "x", 2),
        (20, "y", 3),
    ]
    assert collect_sorted_rows(star.fact) == [
        ("a", 1, 2, 2),
        ("b", 2, 2, 2),
        ("e", 5, 3, 3),
    ]


def test_find_dropped_rows_returns_source_rows_missing_from_fact(things):
    dropped_df = find_dropped_rows(things, THINGS)
    assert collect_sorted_rows(
        dropped_df, "name", "lost_by_shape", "lost_by_owner", "null_columns"
    ) == [
        ("c", True, False, "size"),
        ("d", False, True, "owner"),
        ("f", True, False, "size"),
    ]


def test_null_safe_matching_preserves_all_source_rows(things, either_size):
    star = derive_star(things, replace(THINGS, null_keys="match"))
    assert collect_sorted_rows(flatten(star), *things.columns) == collect_sorted_rows(
        things
    )


@pytest.mark.parametrize(
    "columns, row_order",
    [
        ("abcde", ""),
        ("edcba", ""),
        ("adbec", ""),
        ("bacde", "e"),
        ("abcde", "c"),
        ("cabed", "d"),
    ],
)
def test_row_ids_follow_source_column_order_regardless_of_key_positions(
    spark, columns, row_order
):
    rng = Random(5)
    rows = [tuple(rng.choice([None, 1, 2]) for _ in columns) for _ in range(150)]
    source_df = create_local_dataframe(
        spark, rows, ", ".join(f"{column} int" for column in columns)
    )
    dimensions = (Dimension("x", tuple("abc"), "x_id"), Dimension("y", ("d",), "y_id"))
    spec = StarSpec("fact", dimensions, "row_id", tuple(row_order), null_keys="match")

    sort_columns = dict.fromkeys(row_order + columns)
    actual = collect_sorted_rows(
        flatten(derive_star(source_df, spec)), "row_id", *sort_columns
    )
    expected = sort_rows(
        tuple(row[columns.index(column)] for column in sort_columns) for row in rows
    )
    assert actual == [(row_id, *row) for row_id, row in enumerate(expected, start=1)]


def test_column_names_need_not_be_sql_identifiers(spark):
    source_df = create_local_dataframe(
        spark, [(7, "x")], "`2020 Tract` int, `Price (list)` string"
    )
    spec = StarSpec(
        "fact", (Dimension("tract", ("2020 Tract",), "tract id"),), "row id"
    )
    assert collect_sorted_rows(derive_star(source_df, spec).fact) == [("x", 1, 1)]


def test_dimension_lookup_drops_or_flags_unmatched_rows(spark, things, star):
    incoming_df = create_local_dataframe(
        spark, [("g", 20, "y", "u1"), ("h", None, "x", "u9")], things.schema
    )
    assert collect_sorted_rows(swap_keys(incoming_df, star.members)) == [("g", 3, 2)]
    resolved_df = resolve_members(incoming_df, star.members)
    assert collect_sorted_rows(resolved_df, "name", "unresolved") == [
        ("g", 0),
        ("h", 2),
    ]


def test_new_member_ids_start_after_max_existing_id(spark, things):
    existing_df = create_local_dataframe(
        spark, [("u2", 7), ("gone", 40)], "owner string, owner_id bigint"
    )
    assert collect_sorted_rows(build_new_members(things, OWNER, existing_df)) == [
        (None, 41),
        ("u1", 42),
    ]


def test_flatten_keeps_or_drops_orphan_rows_by_join_type(star):
    star_with_orphans = Star(
        star.fact, {OWNER: star.members[OWNER].where("owner = 'u2'")}
    )
    assert collect_sorted_rows(flatten(star_with_orphans), "name", "owner") == [
        ("a", None),
        ("b", None),
        ("e", "u2"),
    ]
    assert collect_sorted_rows(flatten(star_with_orphans, "inner"), "name") == [("e",)]


def test_bridge_table_splits_utility_weight_across_providers(spark, tmp_path):
    members = [(None, 1), ("b||A | a", 2), ("B", 3), ("|", 4)]
    utilities_df = create_local_dataframe(spark, members, dimension_schema(UTILITY))
    bridge_df = write_provider_bridge(utilities_df, str(tmp_path))
    assert collect_sorted_rows(bridge_df) == [
        (2, 1, "A", 0.5),
        (2, 2, "B", 0.5),
        (3, 2, "B", 1.0),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/provider_details")) == [
        ("A", 1),
        ("B", 2),
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"null_keys": "keep"},
        {"dimensions": (SHAPE, Dimension("other", ("size",), "other_id"))},
        {"dimensions": (SHAPE, replace(OWNER, name="shape"))},
        {"dimensions": (SHAPE, replace(OWNER, id_column="shape_id"))},
        {"dimensions": (replace(OWNER, columns=()),)},
        {"fact_name": "owner"},
        {"row_id": "size"},
    ],
)
def test_invalid_star_spec_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(THINGS, **fault)
