"""Join a large, possibly skewed table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starloom.functions.rows import total
from starloom.operators.skew import (
    SOURCE_PARTITION_COLUMN,
    SALT_BUCKETS_COLUMN,
    HotKeys,
    find_hot_keys,
)
from starloom.session import get_broadcast_bytes, get_shuffle_partitions

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, adding the lookup table's non-key columns.

    If Spark estimates the lookup table to be small, it is broadcast automatically. Otherwise its
    size is measured, so it should be materialized or cheap to compute, and it is broadcast if it
    fits in ``spark.starloom.broadcastBytes``. Larger tables use a shuffle join with the hot keys of
    ``df`` salted. ``skewed_like`` can supply a cheaper DataFrame to sample with the same hot keys.

    ``how`` is inner, left, left_semi or left_anti. ``null_safe`` enables null-safe key equality.
    """
    left_df = df
    right_df = lookup_df
    join_keys = list(keys)
    skew_source_df = df if skewed_like is None else skewed_like
    if not _is_below_broadcast_threshold(lookup_df):
        if fits_in_bytes(lookup_df, get_broadcast_bytes(lookup_df.sparkSession)):
            right_df = broadcast(lookup_df)
        elif hot_keys := find_hot_keys(skew_source_df, keys):
            left_df, right_df = _salt_hot_keys(df, lookup_df, hot_keys)
            join_keys.append("_salt")
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop("_salt", *right_aliases.values())


def fits_in_bytes(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is at most ``limit_bytes``.

    The size on disk may be much smaller. Counting rows reads no columns, so a table with too many
    rows is rejected without a full scan.
    """
    size_bytes = df.count() * (_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    length_sums = [
        total(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    if length_sums and size_bytes <= limit_bytes:
        size_bytes += sum(df.agg(*length_sums).first())
    return size_bytes <= limit_bytes


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the size that ``explain("cost")`` shows is within autoBroadcastJoinThreshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key across salt buckets and replicate its lookup row to every bucket.

    The salt is derived from the source partition id. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    num_buckets = least(
        SALT_BUCKETS_COLUMN, lit(get_shuffle_partitions(df.sparkSession))
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        hot_keys.mark(df)
        .withColumn("_salt", col(SOURCE_PARTITION_COLUMN) % num_buckets)
        .drop(SALT_BUCKETS_COLUMN, SOURCE_PARTITION_COLUMN),
        hot_keys.mark(lookup_df)
        .withColumn("_salt", all_salts)
        .drop(SALT_BUCKETS_COLUMN, SOURCE_PARTITION_COLUMN),
    )
