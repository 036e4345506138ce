from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when, xxhash64

from starloom.operators.numbering import (
    SLICE_COLUMN,
    assign_dense_id,
    split_into_sorted_slices,
)
from starloom.operators.slicing import number_stored_rows
from starloom.session import create_local_dataframe
from tests.support import (
    sort_rows,
    get_max_partition_share,
    get_query_plan,
    collect_sorted_rows,
)

# U+FF5E sorts before U+1F697 by code point, but after it in UTF-16.
TEXTS = [None, "", " ", "A", "a", "\xe9", "\N{FULLWIDTH TILDE}", "\U0001f697"]


def generate_random_rows(count):
    rng = Random(1)
    return [(rng.choice(TEXTS), rng.choice([None, -1, 0, 2, 10])) for _ in range(count)]


@pytest.mark.parametrize("partitions", [1, 2, 5, 16])
def test_ids_follow_sort_order_regardless_of_partitioning(
    spark, as_large_tables, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rows = generate_random_rows(300)
    df = create_local_dataframe(spark, rows, "text string, number int").repartition(
        partitions + 2
    )
    expected = [
        (*row, row_number) for row_number, row in enumerate(sort_rows(rows), start=1)
    ]
    assert collect_sorted_rows(assign_dense_id(df, "id")) == expected


def test_order_columns_take_precedence_and_other_columns_break_ties(spark):
    df = create_local_dataframe(
        spark, [("b", 1), ("a", 2), ("a", 1)], "text string, number int"
    )
    numbered_df = assign_dense_id(df, "id", ["number"])
    assert collect_sorted_rows(numbered_df, "id", "text", "number") == [
        (1, "a", 1),
        (2, "b", 1),
        (3, "a", 2),
    ]


def test_ids_can_exceed_32_bits(spark, either_size):
    numbered_df = assign_dense_id(spark.range(20), "next", first_id=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (number, 2**40 + number) for number in range(20)
    ]


def test_replaced_column_keeps_position_and_is_used_as_sort_key(spark):
    df = create_local_dataframe(
        spark, [("a", "9", 1), ("a", "10", 2)], "k string, id string, v int"
    )
    numbered_df = assign_dense_id(df, "id", ["k"], on_conflict="replace")
    assert numbered_df.dtypes == [("k", "string"), ("id", "bigint"), ("v", "int")]
    assert collect_sorted_rows(numbered_df) == [("a", 1, 2), ("a", 2, 1)]


def test_existing_id_column_raises_by_default(spark):
    with pytest.raises(ValueError, match="already"):
        assign_dense_id(spark.range(1), "id")


def test_id_column_is_added_to_empty_dataframe(spark):
    numbered_df = assign_dense_id(
        create_local_dataframe(spark, [], "text string"), "id"
    )
    assert numbered_df.dtypes == [("text", "string"), ("id", "bigint")]
    assert numbered_df.isEmpty()


@pytest.mark.parametrize("partitions", [1, 16])
def test_duplicate_rows_are_spread_across_partitions_regardless_of_compression(
    spark, partitions
):
    value = when(col("id") % 2 == 0, xxhash64("id")).alias("value")
    df = spark.range(0, 160_000, numPartitions=partitions).select(value)
    assert get_max_partition_share(number_stored_rows(df, ["value"], "id")) < 0.25


def test_duplicate_rows_are_spread_across_sorted_slices(spark):
    value = when(col("id") % 2 == 0, xxhash64("id")).alias("value")
    sliced_df = split_into_sorted_slices(
        spark.range(0, 16_000, numPartitions=16).select(value), ["value"], 8
    )
    assert get_max_partition_share(sliced_df, col(SLICE_COLUMN)) < 0.25


@pytest.mark.parametrize("slice_rows", [1, 7, 25, 100, 1000])
def test_stored_rows_are_numbered_in_size_bounded_slices(
    spark, configure, written_plans, slice_rows
):
    configure(
        {
            "spark.starloom.sliceRows": str(slice_rows),
            "spark.sql.shuffle.partitions": "1",
        }
    )
    rows = generate_random_rows(300)
    df = create_local_dataframe(spark, rows, "text string, number int")
    numbered_df = number_stored_rows(df, df.columns, "id")
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sort_rows(rows), 1)
    ]
    assert get_max_partition_share(numbered_df) * len(rows) <= 2 * slice_rows
    assert not written_plans


def test_slice_boundaries_support_any_orderable_type(spark, configure):
    configure({"spark.starloom.sliceRows": "5"})
    distinct_rows = [
        (datetime(2025, 1, 1, microsecond=n), Decimal(n) / 7, bytes([n]))
        for n in range(4)
    ]
    rows = [
        (timestamp, round(share, 20), code) for timestamp, share, code in distinct_rows
    ] * 12
    df = create_local_dataframe(
        spark, rows, "`a b` timestamp_ntz, share decimal(30, 20), code binary"
    )
    numbered_df = number_stored_rows(df, df.columns, "id")
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted(rows), 1)
    ]


def test_numbering_avoids_single_partition_shuffle(spark, written_plans):
    numbered_df = assign_dense_id(spark.range(100), "number")
    plans = "".join([*written_plans, get_query_plan(numbered_df)])
    assert "rangepartitioning" in plans
    assert "SinglePartition" not in plans


def test_ids_are_deterministic_across_task_retries(spark, as_large_tables, configure):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("a failure made up for the test")

    rows = generate_random_rows(200)
    df = create_local_dataframe(spark, rows, "text string, number int").coalesce(3)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    expected = [(*row, row_number) for row_number, row in enumerate(sort_rows(rows), 1)]
    assert collect_sorted_rows(assign_dense_id(flaky_df, "id")) == expected

    configure({"spark.starloom.sliceRows": "40"})
    numbered_df = number_stored_rows(flaky_df, df.columns, "id")
    assert (
        collect_sorted_rows(
            numbered_df.mapInArrow(fail_on_first_attempt, numbered_df.schema)
        )
        == expected
    )
