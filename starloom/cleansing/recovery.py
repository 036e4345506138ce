"""Impute missing or invalid values from vehicles with the same VIN prefix or census tract.

A value is imputed only if a strict majority of the group has it. Without a majority, the row is
left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from starloom.functions.geo import is_real_point, with_axes_swapped
from starloom.functions.rows import (
    any_null,
    weighted_mode,
    first_name_where,
    names_where,
)
from starloom.model import Dimension
from starloom.operators.joins import lookup_join
from starloom.registry import LOCATION, UTILITY, VEHICLE_TYPE
from starloom.sources.scratch import spool

TRACT = "census_tract_2020"

# The lookup key for each dimension: a column that almost always determines the member.
LOOKUP_KEYS = {VEHICLE_TYPE: "vin_number", LOCATION: TRACT, UTILITY: TRACT}


def impute_natural_keys(
    extract_df: DataFrame, lookup_keys: Mapping[Dimension, str] = LOOKUP_KEYS
) -> DataFrame:
    """Return rows that have nulls in a natural key, with the nulls imputed where it is safe.

    A row is filled from the majority member for its lookup key only if that member matches all its
    non-null key values, so no new dimension member is created. ``filled_columns`` lists the imputed
    columns, and ``recovered`` flags rows that now qualify for the fact table.
    """
    key_columns = [column for dimension in lookup_keys for column in dimension.columns]
    incomplete_df = extract_df.where(any_null(key_columns))
    imputed_df = incomplete_df.withColumn("_before", struct(*key_columns))
    for dimension, lookup_key in lookup_keys.items():
        grouped = extract_df.where(~any_null(dimension.columns)).groupBy(
            lookup_key, *dimension.columns
        )
        majority_df = _majority_values(grouped.count(), lookup_key, dimension.columns)
        imputed_columns = {
            name: coalesce(name, f"usual.{name}") for name in dimension.columns
        }
        matches_majority = struct(
            *(value.alias(name) for name, value in imputed_columns.items())
        ) == col("usual")
        imputed_df = (
            lookup_join(
                imputed_df, majority_df, [lookup_key], "left", skewed_like=incomplete_df
            )
            .withColumn("usual", when(matches_majority, col("usual")))
            .withColumns(imputed_columns)
            .drop("usual")
        )
    was_imputed = {
        name: isnull(f"_before.{name}") & isnotnull(name) for name in key_columns
    }
    status_columns = {
        "filled_columns": names_where(was_imputed),
        "recovered": ~any_null(key_columns),
    }
    return imputed_df.withColumns(status_columns).drop("_before")


def repair_points(extract_df: DataFrame) -> DataFrame:
    """Find and classify each vehicle_location that differs from its tract's majority point.

    The registry geocodes vehicles to their tract centroid, so the majority point is used as
    ``repaired_location``. Tracts without a majority report only missing or invalid points.
    """
    point = col("vehicle_location")
    majority_point = col("usual.vehicle_location")
    counts_df = spool(extract_df.groupBy(TRACT, "vehicle_location").count())
    centroids_df = _majority_values(
        counts_df.where(is_real_point(point)), TRACT, ["vehicle_location"]
    )
    problem_conditions = {
        "missing": point.isNull(),
        "swapped": (point != majority_point)
        & (with_axes_swapped(point) == majority_point),
        "no_real_point": ~is_real_point(point),
        "elsewhere": point != majority_point,
    }
    classified_df = lookup_join(counts_df, centroids_df, [TRACT], "left").select(
        TRACT,
        point,
        col("count").alias("vehicles"),
        first_name_where(problem_conditions).alias("problem"),
        majority_point.alias("repaired_location"),
    )
    return classified_df.where(isnotnull("problem"))


def _majority_values(
    counts_df: DataFrame, lookup_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return, as ``usual``, the values shared by over half the rows of each ``lookup_key``."""
    modes_df = counts_df.groupBy(lookup_key).agg(
        weighted_mode(struct(*columns), "count").alias("usual"),
        (2 * F.max("count") > F.sum("count")).alias("is_clear"),
    )
    return spool(modes_df.where("is_clear").drop("is_clear"))
