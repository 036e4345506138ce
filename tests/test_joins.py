import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from starloom.operators.joins import fits_in_bytes, lookup_join
from starloom.operators.skew import SALT_BUCKETS_COLUMN, find_hot_keys
from starloom.session import create_local_dataframe
from starloom.sources.scratch import spool
from tests.support import (
    sort_rows,
    get_max_partition_share,
    get_query_plan,
    collect_sorted_rows,
)

KEYS = ["hot"] * 60 + [None] * 40 + ["absent"] * 25 + ["cold", "", "other"]
LABELS = {"hot": "h", None: "n", "cold": "c", "": "e", "unused": "u"}


@pytest.mark.parametrize("null_safe", [False, True])
def test_all_join_strategies_match_standard_join(spark, either_size, null_safe):
    df = create_local_dataframe(spark, [(key,) for key in KEYS], "key string")
    lookup_df = create_local_dataframe(
        spark, LABELS.items(), "key string, label string"
    )
    label_by_key = {
        key: label for key, label in LABELS.items() if null_safe or key is not None
    }
    expected = {
        "inner": [(key, label_by_key[key]) for key in KEYS if key in label_by_key],
        "left": [(key, label_by_key.get(key)) for key in KEYS],
        "left_semi": [(key,) for key in KEYS if key in label_by_key],
        "left_anti": [(key,) for key in KEYS if key not in label_by_key],
    }
    for how, expected_rows in expected.items():
        assert collect_sorted_rows(
            lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
        ) == sort_rows(expected_rows)


def test_salted_join_matches_int_and_bigint_keys(spark, as_large_tables):
    df = spark.range(100).select(lit(7).cast("int").alias("key"))
    lookup_df = create_local_dataframe(
        spark, [(7, "found"), (2**40, "too wide")], "key bigint, label string"
    )
    assert (
        collect_sorted_rows(lookup_join(spool(df), lookup_df, ["key"]))
        == [(7, "found")] * 100
    )


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (1_000, False)])
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, configure, limit, broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.starloom.broadcastBytes": str(limit),
        }
    )
    joined_df = lookup_join(spark.range(1000), spark.range(100), ["id"])
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == broadcast


def test_fits_in_bytes_uses_uncompressed_size(spark):
    compressible_df = spool(
        spark.range(100).select(repeat(lit("x"), 10_000).alias("text"))
    )
    assert not fits_in_bytes(compressible_df, 900_000)
    assert fits_in_bytes(compressible_df, 1_100_000)


def test_join_distributes_hot_key_across_partitions(spark, as_large_tables, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("id")
    skewed_df = spark.range(0, 6400, numPartitions=32).select(join_key)
    assert (
        get_max_partition_share(lookup_join(skewed_df, spark.range(6400), ["id"]))
        < 0.15
    )


def test_salt_buckets_scale_with_key_frequency(spark, as_large_tables):
    row_counts = {"cold": 19, "warm": 30, "hot": 100, "hottest": 2000}
    skewed_df = create_local_dataframe(
        spark, [(key,) for key, n in row_counts.items() for _ in range(n)], "key string"
    )
    salt_buckets = dict(
        collect_sorted_rows(
            find_hot_keys(skewed_df, ["key"]).mark(skewed_df.distinct()),
            "key",
            SALT_BUCKETS_COLUMN,
        )
    )
    assert salt_buckets == {"cold": 1, "warm": 4, "hot": 16, "hottest": 256}


def test_sampling_detects_hot_key_in_high_cardinality_column(spark, configure):
    configure({"spark.starloom.hotKeyRows": "10000"})
    df = spark.range(90_000).withColumn("key", greatest("id", lit(30_000)))
    assert find_hot_keys(df, ["id"]) is None
    assert [part_df.count() for part_df in find_hot_keys(df, ["key"]).split(df)] == [
        59_999,
        30_001,
    ]


def test_all_hot_keys_are_salted_even_when_too_many_to_broadcast(
    spark, as_large_tables
):
    hot_key = when(col("id") < 60_000, col("id") % 3000).when(col("id") < 90_000, -1)
    skewed_df = spark.range(0, 90_050, numPartitions=8).select(
        coalesce(hot_key, "id").alias("id")
    )
    cold_df, hot_df = find_hot_keys(skewed_df, ["id"]).split(skewed_df)
    assert (cold_df.count(), hot_df.distinct().count()) == (50, 3001)

    joined_df = lookup_join(skewed_df, spark.range(-1, 3000), ["id"]).withColumn(
        "task", spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("id").agg(
        count("*").alias("n"), count_distinct("task").alias("tasks")
    )
    assert key_stats_df.agg(F.sum("n"), avg("tasks") > 3).first() == (90_000, True)
