"""Fit an exponential adoption trend per area in closed form with a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expm1, log1p, when

from starloom.functions.rows import any_null

_NEGLIGIBLE_VEHICLES = 0.001


def forecast_adoption(
    extract: DataFrame,
    area_cols: Sequence[str],
    first_year: int,
    last_year: int,
    years_ahead: int,
) -> DataFrame:
    """Fit an adoption trend per area over the given model years and project it forward.

    Returns ``vehicles`` (the total for those years), ``yearly_factor`` and ``forecast_<year>``.

    The trend is a least-squares fit of ln(1 + vehicles) against year. A year with no vehicles
    contributes 0 to both regression sums, so missing years don't need zero-filled rows.
    """
    if last_year <= first_year:
        raise ValueError("a trend needs at least two model years")
    years = range(first_year, last_year + 1)
    mean_year = fmean(years)
    log_count = log1p("count")
    intercept = F.sum(log_count) / len(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    slope = F.sum((col("model_year") - mean_year) * log_count) / sum_of_squares

    def forecast(year: int) -> Column:
        vehicles = expm1(intercept + slope * (year - mean_year))
        clamped = when(vehicles < _NEGLIGIBLE_VEHICLES, 0.0).otherwise(vehicles)
        return clamped.alias(f"forecast_{year}")

    return (
        extract.where(
            ~any_null(area_cols) & col("model_year").between(first_year, last_year)
        )
        .groupBy(*area_cols, "model_year")
        .count()
        .groupBy(*area_cols)
        .agg(
            F.sum("count").alias("vehicles"),
            exp(slope).alias("yearly_factor"),
            *(forecast(last_year + horizon) for horizon in range(1, years_ahead + 1)),
        )
    )
