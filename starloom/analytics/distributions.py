"""Distributions of electric range and list price, excluding sentinel values for missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from starloom.functions.rows import positive_or_null, total
from starloom.operators.histograms import build_histogram, quantile


def range_and_price_stats(extract: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, mean, max and exact quantiles per group from one range/price histogram."""
    metrics = extract.select(
        *group_cols,
        lit(0).alias("vehicle"),
        positive_or_null("electric_range").alias("range"),
        positive_or_null("base_msrp").alias("price"),
    )
    metric_cols = ["vehicle", "range", "price"]
    unpivoted = metrics.unpivot(list(group_cols), metric_cols, "figure", "value")
    is_vehicle, is_range, is_price = (col("figure") == metric for metric in metric_cols)
    miles, price = (when(condition, col("value")) for condition in (is_range, is_price))
    rated_count = total("value_rows", where=is_range)
    total_miles = F.sum(miles.cast("double") * col("value_rows"))
    return (
        build_histogram(
            unpivoted.where(isnotnull("value")), [*group_cols, "figure"], "value"
        )
        .groupBy(*group_cols)
        .agg(
            total("value_rows", where=is_vehicle).alias("vehicles"),
            rated_count.alias("rated_vehicles"),
            try_divide(total_miles, rated_count).alias("mean_range"),
            F.max(miles).alias("max_range"),
            quantile(miles, 0.5).alias("median_range"),
            quantile(miles, 0.9).alias("p90_range"),
            total("value_rows", where=is_price).alias("priced_vehicles"),
            quantile(price, 0.5).alias("median_msrp"),
        )
    )


def range_deciles(
    extract: DataFrame, group_cols: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 range per group, with rank error at most 1 / ``accuracy``."""
    percentiles = percentile_approx("electric_range", [0.1, 0.5, 0.9], accuracy)
    return (
        extract.where(col("electric_range") > 0)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rated_vehicles"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )
