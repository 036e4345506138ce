"""Estimate a build's size before running it. Tasks shuffle fixed-size sketches, not raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
)

from starloom.functions.rows import row_hash


def estimate_cardinalities(
    df: DataFrame, keys: Mapping[str, Sequence[str]], precision: int = 14
) -> DataFrame:
    """Estimate each key's distinct count with HyperLogLog, counting null as a value.

    The result has one row per key_name, with the table's row_count and the key's approx_members.
    The relative standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """

    def estimate_key(key_name: str) -> Column:
        sketch = hll_sketch_agg(row_hash(keys[key_name]), precision)
        return struct(
            lit(key_name).alias("key_name"),
            count("*").alias("row_count"),
            hll_sketch_estimate(sketch).alias("approx_members"),
        )

    return df.agg(array(*map(estimate_key, keys)).alias("keys")).select(inline("keys"))


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find each column's non-null values estimated to occur in at least ``min_fraction`` of rows.

    The result has column_name, hot_value and approx_rows. A frequent-items sketch with m counters
    has an error of at most 3.5 / m of the row count, so m is chosen to keep the error within a
    tenth of ``min_fraction``.
    """
    k = lit(ceil(2 / min_fraction))
    num_counters = lit(ceil(35 / min_fraction))

    def estimate_top_k(column: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(column).cast("string"), k, num_counters
        )
        return struct(lit(column).alias("column_name"), top_k.alias("top"))

    return (
        df.agg(
            count("*").alias("row_count"),
            array(*map(estimate_top_k, columns)).alias("columns"),
        )
        .select("row_count", inline("columns"))
        .select(
            "row_count", "column_name", inline("top").alias("hot_value", "approx_rows")
        )
        .where(
            isnotnull("hot_value")
            & (col("approx_rows") >= min_fraction * col("row_count"))
        )
        .drop("row_count")
    )
