"""Bridge table between the multi-valued utility dimension and individual providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, size

from starloom.functions.text import parse_name_list
from starloom.model import Dimension
from starloom.operators.facts import attach_dimension_ids
from starloom.plans.star_build import write_dimensions
from starloom.registry import UTILITY
from starloom.sources.filesystem import join_path
from starloom.sources.parquet import write_table
from starloom.sources.scratch import scratch_scope

PROVIDER = Dimension("provider", ("provider",), "provider_id")


def explode_providers(df: DataFrame) -> DataFrame:
    """Explode electric_utility into one row per provider, with the list size in provider_count."""
    parsed_df = df.withColumn("_providers", parse_name_list(col("electric_utility")))
    counted_df = parsed_df.withColumn("provider_count", size("_providers")).drop(
        "electric_utility"
    )
    return counted_df.withColumn("provider", explode("_providers")).drop("_providers")


def write_provider_bridge(utilities_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``provider_details`` and ``utility_provider_bridge``, and return the bridge table.

    Each utility's weights sum to 1, so weighted aggregation across the bridge preserves totals.
    """
    with scratch_scope():
        exploded_df = explode_providers(utilities_df)
        bridge_df = attach_dimension_ids(
            exploded_df, write_dimensions(exploded_df, [PROVIDER], output_dir)
        ).select(
            UTILITY.id_column,
            PROVIDER.id_column,
            "provider",
            (1 / col("provider_count")).alias("weight"),
        )
        return write_table(bridge_df, join_path(output_dir, "utility_provider_bridge"))
