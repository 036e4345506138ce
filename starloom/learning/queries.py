"""Queries that train and apply each model on the extract in a registry directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.forecast import forecast_adoption
from starloom.learning.utility_model import impute_utility
from starloom.learning.vehicle_models import impute_eligibility, impute_range
from starloom.registry import Registry


def range_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the electric range for every make, model, year and drive type, rated or not."""
    return impute_range(Registry(spark, data_dir).extract())


def eligibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of incentive eligibility per make, model, year and drive type."""
    return impute_eligibility(Registry(spark, data_dir).extract())


def utility_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the utility for every address, to recover rows dropped for a missing utility."""
    return impute_utility(Registry(spark, data_dir).extract())


def adoption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each county's trend over model years 2015 to 2024 and forecast two years ahead."""
    extract = Registry(spark, data_dir).extract()
    return forecast_adoption(extract, ["state", "county"], 2015, 2024, years_ahead=2)
