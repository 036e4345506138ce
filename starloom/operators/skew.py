"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnull,
    log2,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.session import get_broadcast_bytes, get_hot_key_rows
from starloom.sources.scratch import spool

SALT_BUCKETS_COLUMN = "_parts"
SOURCE_PARTITION_COLUMN = "_origin"

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_HOT_KEY = 32
_ALWAYS_BROADCAST_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """A materialized ``table`` of hot key hashes, with salt bucket counts scaled to key frequency.

    It applies to any DataFrame with the key columns and affects only data distribution, never
    results. Bucket counts (``parts``) are powers of four, so ``keys_by_parts`` stays small.
    """

    key_hash: Column
    table: DataFrame
    keys_by_parts: Mapping[int, int]

    def mark(self, df: DataFrame) -> DataFrame:
        """Add each row's salt bucket count (1 unless its key is hot) and source partition id.

        The hottest keys are broadcast, up to the size limit. Any remaining hot keys use a shuffle
        join, in which rows already matched are distributed by source partition id to avoid skew.
        """
        min_buckets = self._least_parts_to_broadcast()
        hottest_df = self.table.where(col("parts") >= min_buckets).toDF(
            "_hottest", SALT_BUCKETS_COLUMN
        )
        marked_df = df.withColumn(SOURCE_PARTITION_COLUMN, spark_partition_id()).join(
            broadcast(hottest_df), self.key_hash == col("_hottest"), "left"
        )
        if min_buckets > min(self.keys_by_parts):
            remaining_df = self.table.where(col("parts") < min_buckets).toDF(
                "_other", "_other_parts"
            )
            join_key = when(isnull(SALT_BUCKETS_COLUMN), self.key_hash).otherwise(
                col(SOURCE_PARTITION_COLUMN)
            )
            marked_df = marked_df.join(remaining_df, join_key == col("_other"), "left")
            marked_df = marked_df.withColumn(
                SALT_BUCKETS_COLUMN, coalesce(SALT_BUCKETS_COLUMN, "_other_parts")
            )
        return marked_df.fillna({SALT_BUCKETS_COLUMN: 1}).drop(
            "_hottest", "_other", "_other_parts"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        marked_df = self.mark(df).drop(SOURCE_PARTITION_COLUMN)
        is_hot = col(SALT_BUCKETS_COLUMN) > 1
        return marked_df.where(~is_hot).drop(SALT_BUCKETS_COLUMN), marked_df.where(
            is_hot
        ).drop(SALT_BUCKETS_COLUMN)

    def parts_in_all(self, most: int) -> int:
        return min(
            sum(buckets * num_keys for buckets, num_keys in self.keys_by_parts.items()),
            most,
        )

    def _least_parts_to_broadcast(self) -> int:
        max_keys = get_broadcast_bytes(self.table.sparkSession) // _BYTES_PER_HOT_KEY
        bucket_counts = sorted(self.keys_by_parts, reverse=True)
        cumulative_keys = accumulate(
            self.keys_by_parts[buckets] for buckets in bucket_counts
        )
        broadcastable = (
            buckets
            for buckets, num_keys in zip(bucket_counts, cumulative_keys)
            if num_keys <= max(max_keys, _ALWAYS_BROADCAST_KEYS)
        )
        return min(broadcastable, default=bucket_counts[0] + 1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """All keys that a sample puts at ``spark.starloom.hotKeyRows`` rows or more, if any."""
    threshold = get_hot_key_rows(df.sparkSession)
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    num_buckets = F.pow(4, floor(log2(col("count") / sample_threshold) / 2) + 1).cast(
        "long"
    )
    hot_keys_df = spool(
        df.select(*keys)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .where(col("count") >= sample_threshold)
        .select("key_hash", num_buckets.alias("parts"))
    )
    keys_by_parts = dict(hot_keys_df.groupBy("parts").count().collect())
    return HotKeys(key_hash, hot_keys_df, keys_by_parts) if keys_by_parts else None
