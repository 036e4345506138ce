"""Tests for corpus operators under data skew and task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length, spark_partition_id, when

from starloom.llm import (
    dedup_lines,
    dedup_substrings,
    pack_documents,
    runtime,
    simhash_groups,
)
from starloom.sources.parquet import write_table
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def test_skewed_join_key_is_split_even_if_partitioning_is_reusable_downstream(
    spark, as_large_tables, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    skewed_df = spark.range(0, 20_000, numPartitions=4).withColumn("key", join_key)
    joined_df = skewed_df.join(spark.range(-1, 20_000).toDF("key"), "key")
    materialized_df = runtime.materialize(
        joined_df.withColumn("task", spark_partition_id()).distinct()
    )
    assert materialized_df.count() == 20_000
    assert materialized_df.where("key = -1").select("task").distinct().count() > 1


def test_skewed_line_bucket_is_salted_before_sorting(
    spark, as_large_tables, written_plans
):
    lines = [
        f"This made-up page was visited {number:04} times so far."
        for number in range(150)
    ]
    dedup_lines(documents(spark, lines), crowded_bucket=2)
    (window_plan,) = (plan for plan in written_plans if "Window" in plan)
    assert re.search(r"hashpartitioning\(bucket#\w+, salt#", window_plan)


@pytest.mark.parametrize(
    "operator", [dedup_lines, dedup_substrings, simhash_groups, pack_documents]
)
def test_task_failures_after_writing_do_not_change_result(spark, monkeypatch, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == task_context.partitionId() == 0:
            raise OSError("a failure made up for the test")

    def write_with_failures(df, path):
        return write_table(df.mapInArrow(fail_on_first_attempt, df.schema), path)

    texts = [
        f"{generate_text(n % 7, 40)}\n{generate_text(n % 3, 30)}{'!' * (n % 2)}"
        for n in range(60)
    ]
    docs = documents(spark, texts).withColumn("n_tokens", length("text"))
    expected = collect_sorted_rows(operator(docs))
    monkeypatch.setattr(runtime, "write_table", write_with_failures)
    assert collect_sorted_rows(operator(docs)) == expected
