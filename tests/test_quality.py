import pytest
from pyspark.sql.functions import length

from starloom import Dimension, Star, StarSpec
from starloom.quality import queries, reconciliation
from starloom.quality.estimates import estimate_cardinalities
from starloom.quality.feed import find_unexpected_changes
from starloom.quality.keys import (
    StarIntegrityError,
    find_id_gaps,
    summarize_key_violations,
    find_key_violations,
    verify_star,
)
from starloom.quality.profiling import measure_distribution_drift, profile_columns
from starloom.quality.reconciliation import reconcile
from starloom.quality.rules import EXTRACT_RULES, build_rule_report
from starloom.registry import VEHICLE_STAR
from starloom.session import create_local_dataframe
from tests.support import (
    change,
    make_extract_df,
    make_change_feed_df,
    collect_sorted_rows,
    run_sql,
    get_shuffled_columns,
    vehicle,
)

COLOUR = Dimension("colour", ("colour",), "colour_id")
SALES = StarSpec("sale", (COLOUR,), row_id="sale_id")


def make_sales_star(spark, facts, colours=(("blue", 1), ("red", 2))):
    return Star(
        create_local_dataframe(
            spark, facts, "price int, sale_id bigint, colour_id bigint"
        ),
        {
            COLOUR: create_local_dataframe(
                spark, colours, "colour string, colour_id bigint"
            )
        },
    )


def test_composite_key_check_flags_duplicates_and_null_components(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (1, "a"), (1, "A"), (1, ""), (2, None)], "n int, t string"
    )
    assert collect_sorted_rows(find_key_violations(df, ["n", "t"])) == [
        (1, "a", "repeated", 2),
        (2, None, "null", 1),
    ]
    assert collect_sorted_rows(summarize_key_violations(df, "rows", ["n", "t"])) == [
        ("rows", "n,t", 5, 1, 3, 1, 2, False)
    ]


def test_verify_star_returns_row_counts_when_valid(spark):
    assert verify_star(make_sales_star(spark, [(5, 1, 1)]), SALES) == {
        "colour": 2,
        "sale": 1,
    }


@pytest.mark.parametrize(
    "facts, colours, complaint",
    [
        ([(5, 1, 1), (6, 1, 1)], [("blue", 1)], "sale"),
        ([(5, 1, 1)], [("blue", 1), ("red", 1)], "colour"),
        ([(5, 1, 9)], [("blue", 1)], "no member 9"),
    ],
)
def test_verify_star_raises_on_integrity_violations(spark, facts, colours, complaint):
    with pytest.raises(StarIntegrityError, match=complaint):
        verify_star(make_sales_star(spark, facts, colours), SALES)


def test_reconciliation_detects_wrong_foreign_key_when_totals_match(spark):
    source_df = create_local_dataframe(
        spark, [(5, "blue"), (5, "blue"), (7, "red")], "price int, colour string"
    )
    star = make_sales_star(spark, [(5, 1, 1), (5, 2, 2), (7, 3, 2)])
    assert collect_sorted_rows(reconcile(source_df, star, SALES, [], "price")) == [
        (3, 3, 1, 1, 17, 17)
    ]


def test_reconciliation_does_not_shuffle_natural_keys(spark):
    source_df = create_local_dataframe(spark, [(5, "blue")], "price int, colour string")
    totals_df = reconcile(
        source_df, make_sales_star(spark, [(5, 1, 1)]), SALES, [], "price"
    )
    shuffled_columns = set().union(*get_shuffled_columns(totals_df))
    assert "colour_id" in shuffled_columns and "colour" not in shuffled_columns


def test_reconciliation_does_not_shuffle_source_for_surrogate_key_lookup(
    spark, as_large_tables
):
    source_df = create_local_dataframe(spark, [(5, "blue")], "price int, colour string")
    totals_df = reconcile(
        source_df, make_sales_star(spark, [(5, 1, 1)]), SALES, [], "price"
    )
    assert {"price", "colour"} not in get_shuffled_columns(totals_df)
    assert collect_sorted_rows(totals_df) == [(1, 1, 0, 0, 5, 5)]


def test_reconciliation_counts_nulls_duplicates_and_unmatched_rows(spark, either_size):
    sales = [(5, None), (5, None), (None, "blue"), (None, "blue"), (7, "Blue"), (7, "")]
    source_df = create_local_dataframe(spark, sales, "price int, colour string")
    facts = [(5, 1, 1), (None, 2, 2), (None, 3, 2), (7, 4, 2), (7, 5, None), (7, 6, 9)]
    star = make_sales_star(spark, facts, [(None, 1), ("blue", 2)])
    assert collect_sorted_rows(reconcile(source_df, star, SALES, [], "price")) == [
        (6, 4, 3, 1, 24, 12)
    ]
    assert collect_sorted_rows(
        reconcile(source_df, star, SALES, ["colour"], "price")
    ) == [
        (None, 2, 1, 1, 0, 10, 5),
        ("", 1, 0, 1, 0, 7, 0),
        ("Blue", 1, 0, 1, 0, 7, 0),
        ("blue", 2, 3, 0, 1, 0, 7),
    ]


@pytest.mark.parametrize(
    "ids, colours, expected",
    [
        ([1, 2], [("blue", 1), ("blue", 2)], (3, 2, 1, 0, 15, 10)),
        ([1, 1], [("blue", 1), ("green", 1)], (3, 4, 1, 2, 15, 20)),
        ([1, None], [("blue", 1), ("red", None)], (3, 1, 2, 0, 15, 5)),
        ([1], [], (3, 0, 3, 0, 15, 0)),
    ],
    ids=["repeated key", "repeated id", "null id", "no members"],
)
def test_reconciliation_compares_natural_keys_for_invalid_dimension(
    spark, ids, colours, expected
):
    source_df = create_local_dataframe(
        spark, [(5, "blue"), (5, "blue"), (5, "red")], "price int, colour string"
    )
    star = make_sales_star(
        spark, [(5, n, colour_id) for n, colour_id in enumerate(ids)], colours
    )
    assert collect_sorted_rows(reconcile(source_df, star, SALES, [], "price")) == [
        expected
    ]


@pytest.mark.parametrize("colours", [[("blue", 1)], [("blue", 1), ("grey", 2)]])
def test_reconciliation_handles_hash_collisions(spark, monkeypatch, colours):
    monkeypatch.setattr(reconciliation, "row_hash", lambda columns: length(columns[0]))
    source_df = create_local_dataframe(
        spark, [(5, "blue"), (5, "grey")], "price int, colour string"
    )
    star = make_sales_star(spark, [(5, 1, 1), (5, 2, 1)], colours)
    assert collect_sorted_rows(reconcile(source_df, star, SALES, [], "price")) == [
        (2, 2, 1, 1, 10, 10)
    ]


def test_reconciliation_matches_keys_with_widened_types(spark):
    source_df = create_local_dataframe(spark, [(5, 255)], "price int, colour int")
    dimension_df = create_local_dataframe(
        spark, [(255, 1)], "colour bigint, colour_id bigint"
    )
    star = Star(make_sales_star(spark, [(5, 1, 1)]).fact, {COLOUR: dimension_df})
    assert collect_sorted_rows(reconcile(source_df, star, SALES, [], "price")) == [
        (1, 1, 0, 0, 5, 5)
    ]


def test_finds_id_gaps_within_and_across_blocks(spark, either_size):
    ids = [-9, -1, 0, 3, 4, 5, 7, 2**40]
    df = create_local_dataframe(
        spark, [(n, None if n == 0 else str(n)) for n in ids], "n long, name string"
    )
    assert collect_sorted_rows(find_id_gaps(df, "n", "name", block_bits=2)) == [
        (-8, -2, 7, "-9", "-1"),
        (1, 2, 2, None, "3"),
        (6, 6, 1, "5", "7"),
        (8, 2**40 - 1, 2**40 - 8, "7", str(2**40)),
    ]


@pytest.mark.parametrize("together", [(), [("text", "number")]])
def test_profile_compares_values_as_strings(spark, together):
    rows = [(" ", 9, None), ("\U0001f697\U0001f697", 10, None), (None, None, None)]
    df = create_local_dataframe(spark, rows, "text string, number int, nothing int")
    assert collect_sorted_rows(profile_columns(df, together)) == [
        ("nothing", 3, 3, 0, 0, None, None, 0),
        ("number", 3, 1, 0, 2, 2, "10", 1),
        ("text", 3, 1, 1, 2, 2, " ", 1),
    ]


def test_drift_compares_proportions_and_is_null_for_empty_baseline(spark):
    baseline_df = create_local_dataframe(spark, [("a",), (None,)], "text string")
    current_df = create_local_dataframe(
        spark, [("a",), ("b",), ("b",), ("b",)], "text string"
    )
    assert collect_sorted_rows(
        measure_distribution_drift(baseline_df, current_df, [["text"]])
    ) == [("text", 1, 1, 3, 0.75)]
    empty_baseline_drift_df = measure_distribution_drift(
        baseline_df.limit(0), current_df, [["text"]]
    )
    assert collect_sorted_rows(empty_baseline_drift_df) == [("text", 2, 0, 4, None)]


def test_rules_count_invalid_values_and_ignore_nulls(spark):
    invalid_values = {
        "city": "Old  Town",
        "model_year": 9999,
        "vehicle_location": "POINT (0.0 -0)",
    }
    vehicles = [vehicle(**invalid_values)] * 2 + [
        vehicle(**dict.fromkeys(invalid_values)),
        vehicle(base_msrp=0),
    ]
    report_df = build_rule_report(
        make_extract_df(spark, vehicles), EXTRACT_RULES, queries.RELATED_COLUMNS
    )
    assert collect_sorted_rows(report_df.where("failing_rows > 0")) == [
        ("city", "tidy_name", 3, 2, "Old  Town"),
        ("model_year", "plausible", 3, 2, "9999"),
        ("vehicle_location", "real_point", 3, 2, "POINT (0.0 -0)"),
    ]


def test_changes_are_validated_against_prior_vehicle_state(spark):
    changes = [
        change(1, "add", "2025-01-01"),
        *[change(2, "remove", "2025-01-02")] * 2,
        change(3, "update", "2025-01-02"),
        change(4, "remove", "2025-01-01", vehicle_id="stranger"),
        change(5, "add", "2025-01-02", vehicle_id="stranger"),
    ]
    unexpected_df = find_unexpected_changes(
        make_extract_df(spark, [vehicle()] * 2), make_change_feed_df(spark, changes)
    )
    assert collect_sorted_rows(unexpected_df, "change_id", "problem") == [
        (1, "already_registered"),
        (3, "already_removed"),
        (4, "never_registered"),
    ]


def test_cardinality_estimates_distinguish_null_positions(spark):
    rows = [("a", None), (None, "a"), (None, None), ("", None), ("", "")]
    df = create_local_dataframe(spark, rows * 2, "x string, y string")
    assert collect_sorted_rows(estimate_cardinalities(df, {"key": ["x", "y"]})) == [
        ("key", 10, 5)
    ]


def test_cardinality_estimates_are_within_five_percent(spark, sample_dir):
    keys = {
        dimension.name: ", ".join(dimension.columns)
        for dimension in VEHICLE_STAR.dimensions
    }
    estimates = collect_sorted_rows(queries.approx_dimension_sizes(spark, sample_dir))
    assert len(estimates) == 5
    for name, _, estimate in estimates:
        columns = keys.get(name, name)
        _, distinct_rows = run_sql(
            sample_dir, f"SELECT DISTINCT {columns} FROM registrations"
        )
        assert estimate == pytest.approx(len(distinct_rows), rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_hot_keys_include_all_above_two_percent_and_none_below_one(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, [(total_rows,)] = run_sql(data_dir, "SELECT count(*) FROM registrations")
    _, counts = run_sql(
        data_dir,
        f"""SELECT name, value, count(*)
            FROM (UNPIVOT registrations ON {", ".join(queries.ORDER_AND_JOIN_COLUMNS)})
            GROUP BY ALL HAVING count(*) >= 0.01 * {total_rows}""",
    )
    exact_counts = {(column, value): count for column, value, count in counts}
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * total_rows
    } <= approx_counts.keys()
    assert approx_counts == pytest.approx(
        {key: exact_counts[key] for key in approx_counts}, abs=0.005 * total_rows
    )
