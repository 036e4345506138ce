"""Exact-size stratified sampling that is deterministic for a given input and seed.

Every row, including each duplicate, is hashed to a pseudorandom draw between 0 and 1, and each
stratum keeps its smallest draws. Only candidate rows are shuffled in full; the rest only as hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from starloom.functions.rows import row_hash, total
from starloom.operators.joins import lookup_join
from starloom.operators.timeline import add_row_number_per_key
from starloom.sources.scratch import spool

_RANDOM_BITS = 53
_DUPLICATE_THRESHOLD = 3


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    seed: int = 0,
    margin: float = 8.0,
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each stratum of size n; add stratum_rows and weight.

    Only the expected fraction of rows, oversampled by ``margin`` standard deviations, is ranked.
    If a stratum still misses its quota, sampling is retried with a wider margin, so the result is
    the same as ranking every row.
    """
    if not strata or one_in < 1 or margin <= 0:
        raise ValueError(
            "a sample needs strata, one_in of at least 1 and a margin above 0"
        )
    stratum_size = col("stratum_rows")
    quota = col("_quota")
    quotas_df = spool(
        df.groupBy(*strata)
        .agg(count("*").alias("stratum_rows"))
        .withColumn("_quota", ceil(stratum_size / one_in))
    )
    target_count = quotas_df.agg(total(quota)).first()[0]
    joined_df = lookup_join(
        _with_row_hashes(df), quotas_df, strata, null_safe=True, skewed_like=df
    )
    while True:
        threshold = (quota + margin * (sqrt(quota) + margin)) / stratum_size
        candidates_df = _filter_draws_below(threshold, joined_df, df.columns, seed)
        ranked_df = add_row_number_per_key(
            candidates_df, strata, ["_draw", "_hash", "_copy"], "_rank"
        )
        selected_df = ranked_df.where(col("_rank") <= quota)
        sample_df = spool(
            selected_df.select(
                *df.columns, stratum_size, (stratum_size / quota).alias("weight")
            )
        )
        if sample_df.count() >= target_count:
            return sample_df
        margin *= 4


def _with_row_hashes(df: DataFrame) -> DataFrame:
    """Add each row's _hash and, above the duplicate threshold, its occurrence count in _copies."""
    hashed_df = df.withColumn("_hash", row_hash(df.columns))
    counts_df = hashed_df.groupBy("_hash").agg(count("*").alias("_copies"))
    return lookup_join(
        hashed_df,
        spool(counts_df.where(col("_copies") > _DUPLICATE_THRESHOLD)),
        ["_hash"],
        "left",
    )


def _filter_draws_below(
    threshold: Column, df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Return the rows whose _draw is below ``threshold``, with their duplicate index in _copy.

    Rows with few duplicates are pruned before the shuffle if all their possible draws are too high.
    """

    def compute_draw(copy_index: Column) -> Column:
        bits = xxhash64(lit(seed), "_hash", copy_index.cast("bigint"))
        return shiftrightunsigned(bits, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS

    min_draw = least(
        *(compute_draw(lit(i)) for i in range(1, _DUPLICATE_THRESHOLD + 1))
    )
    candidates_df = spool(df.where(isnotnull("_copies") | (min_draw < threshold)))
    numbered_df = add_row_number_per_key(candidates_df, ["_hash"], columns, "_copy")
    return spool(
        numbered_df.withColumn("_draw", compute_draw(col("_copy"))).where(
            col("_draw") < threshold
        )
    )
