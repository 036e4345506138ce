"""Impute an address's electric utility as the mode of the smallest area with training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnotnull,
    min_by,
    posexplode,
    when,
)

from starloom.functions.rows import any_null, weighted_mode, total
from starloom.functions.text import normalize_text
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import spool

ADDRESS = ("state", "county", "city", "postal_code", "census_tract_2020")

# Grouping levels in fallback order, from the most specific to the whole registry.
AREAS = (
    ("census_tract_2020",),
    ("state", "county", "city", "postal_code"),
    ("state", "postal_code"),
    ("state", "county", "city"),
    ("postal_code",),
    ("state", "county"),
    ("state",),
    (),
)


def impute_utility(extract: DataFrame) -> DataFrame:
    """Predict the electric utility for each ``ADDRESS`` group.

    Returns ``labelled_rows``, ``missing_rows``, ``held_out`` and ``predicted_utility`` per group.

    Census tracts divisible by five are held out. They get predictions but are excluded from
    training, so their rows measure accuracy on unseen tracts.
    """
    counts = spool(extract.groupBy(*ADDRESS, "electric_utility").count())
    is_labelled = isnotnull("electric_utility")
    is_held_out = (col("census_tract_2020") % 5).eqNullSafe(0)
    area_modes = spool(
        _explode_area_levels(counts.where(is_labelled & ~is_held_out))
        .groupBy("level", "area", "electric_utility")
        .agg(F.sum("count").alias("votes"))
        .groupBy("level", "area")
        .agg(weighted_mode("electric_utility", "votes").alias("winner"))
    )
    addresses = counts.groupBy(*ADDRESS).agg(
        total("count", where=is_labelled).alias("labelled_rows"),
        total("count", where=~is_labelled).alias("missing_rows"),
        is_held_out.alias("held_out"),
    )
    most_specific_mode = min_by("winner", when(isnotnull("winner"), col("level")))
    return (
        lookup_join(
            _explode_area_levels(addresses), area_modes, ["level", "area"], "left"
        )
        .groupBy(*addresses.columns)
        .agg(most_specific_mode.alias("predicted_utility"))
    )


def _explode_area_levels(addresses: DataFrame) -> DataFrame:
    """Explode each address into one row per ``AREAS`` level whose columns are all non-null.

    Adds the ``level`` index and the ``area`` join key.
    """
    normalized = {
        f"_{column}": normalize_text(col(column).cast("string")) for column in ADDRESS
    }
    area_keys = [
        when(~any_null(key_cols), concat_ws("\t", *key_cols))
        for key_cols in ([f"_{column}" for column in area] for area in AREAS)
    ]
    areas = posexplode(array(*area_keys)).alias("level", "area")
    return (
        addresses.withColumns(normalized)
        .select(*addresses.columns, areas)
        .where(isnotnull("area"))
    )
