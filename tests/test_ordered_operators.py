"""Tests for timeline, row selection and histogram operators against plain Python results."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.operators.histograms import build_histogram, quantile, rank_descending
from starloom.operators.numbering import SLICE_COLUMN
from starloom.operators.selection import (
    first_per_key,
    last_per_key,
    deduplicate_new_rows,
)
from starloom.operators.timeline import (
    NextNonNull,
    PreviousNonNull,
    SumBefore,
    Timeline,
    add_row_number_per_key,
)
from starloom.session import create_local_dataframe
from starloom.sources.scratch import spool
from tests.support import (
    sort_rows,
    get_max_partition_share,
    get_query_plan,
    collect_sorted_rows,
)

EVENT_SCHEMA = "key string, time int, value int"


def events():
    """Return events with two hot keys (one null) and mostly null values, so some slices are all null."""
    rng = Random(2)
    keys = rng.choices(["hot", None, "a", "b", ""], [20, 10, 1, 1, 1], k=250)
    return [
        (key, time, rng.choice([None] * 15 + [time])) for time, key in enumerate(keys)
    ]


def test_scans_cross_hot_key_slice_boundaries(spark, either_size):
    expected = []
    for _, group in groupby(sort_rows(events()), key=lambda row: row[0]):
        rows = list(group)
        for index, row in enumerate(rows):
            preceding = [value for *_, value in rows[:index] if value is not None]
            following = [value for *_, value in rows[index + 1 :] if value is not None]
            expected.append(
                (
                    *row,
                    (preceding or [None])[-1],
                    (following or [None])[0],
                    sum(preceding),
                )
            )

    value_col = col("value")
    timeline = Timeline.of(
        create_local_dataframe(spark, events(), EVENT_SCHEMA), ["key"], ["time"]
    )
    scanned = timeline.scan(
        before=PreviousNonNull(value_col),
        after=NextNonNull(value_col),
        so_far=SumBefore(value_col),
    )
    assert collect_sorted_rows(scanned.rows()) == expected


def test_hot_key_slices_are_not_coalesced(spark, configure):
    configure({"spark.starloom.hotKeyRows": "20"})
    timeline = Timeline.of(
        create_local_dataframe(spark, events(), EVENT_SCHEMA), ["key"], ["time"]
    )
    assert get_max_partition_share(timeline.hot, col(SLICE_COLUMN)) < 0.25


def test_scan_skips_filtered_out_rows(spark, as_large_tables):
    df = create_local_dataframe(
        spark, [("hot", time, time) for time in range(100)], EVENT_SCHEMA
    )
    filtered_timeline = Timeline.of(df, ["key"], ["time"]).where(
        col("time").isin(3, 50, 98)
    )
    scanned_df = filtered_timeline.scan(before=PreviousNonNull(col("value"))).rows()
    assert collect_sorted_rows(scanned_df, "time", "before") == [
        (3, None),
        (50, 3),
        (98, 50),
    ]


def test_duplicate_rows_get_distinct_row_numbers(spark, as_large_tables):
    df = create_local_dataframe(
        spark, [("hot", 1, 1)] * 50 + [("cold", 1, 1)] * 2, EVENT_SCHEMA
    )
    numbered_df = add_row_number_per_key(df, ["key"], ["time"], "number")
    expected = [("cold", 1), ("cold", 2), *(("hot", number) for number in range(1, 51))]
    assert collect_sorted_rows(numbered_df, "key", "number") == expected


def test_first_and_last_per_key_select_whole_rows(spark):
    df = create_local_dataframe(
        spark, [("a", 2, 1), ("a", None, 9), ("a", 2, 5), (None, 1, None)], EVENT_SCHEMA
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["time"])) == [
        (None, 1, None),
        ("a", None, 9),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["time"])) == [
        (None, 1, None),
        ("a", 2, 5),
    ]


def test_deduplicate_new_rows_pushes_down_id_range_filter(spark):
    incoming_df = create_local_dataframe(spark, [(8,), (12,), (12,)], "id bigint")
    new_df = deduplicate_new_rows(incoming_df, spool(spark.range(10)), "id")
    assert collect_sorted_rows(new_df) == [(12,)]
    assert "GreaterThanOrEqual(id,8)" in get_query_plan(new_df)


def test_histogram_quantiles_are_exact(spark):
    rng = Random(3)
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    values = [-5000, -1, 1, 2, 7, 50, 4095, 4096, 2**31 - 1]
    groups = {size: rng.choices(values, k=size) for size in (1, 2, 11, 100)}
    rows = [
        (size, value) for size, group_values in groups.items() for value in group_values
    ]
    histogram_df = build_histogram(
        create_local_dataframe(spark, rows, "size int, value int"), ["size"], "value"
    )
    quantiles_df = histogram_df.groupBy("size").agg(
        *(quantile(col("value"), p) for p in probabilities)
    )
    for size, *quantiles in quantiles_df.collect():
        assert quantiles == pytest.approx(np.quantile(groups[size], probabilities))


def test_ties_share_a_rank(spark):
    df = create_local_dataframe(
        spark, [(None, n, value) for n, value in enumerate([5, 9, 5, -1])], EVENT_SCHEMA
    )
    ranked_df = rank_descending(df, ["key"], "value", "rank")
    assert collect_sorted_rows(ranked_df, "value", "rank") == [
        (-1, 4),
        (5, 2),
        (5, 2),
        (9, 1),
    ]
