"""Audit source rows that are silently dropped from a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from starloom.functions.rows import any_null, names_where
from starloom.model import StarSpec


def find_dropped_rows(source_df: DataFrame, spec: StarSpec) -> DataFrame:
    """Return the rows with a null in a natural key, which ``null_keys="drop"`` excludes.

    ``lost_by_<dimension>`` flags each affected key, and null_columns lists the null key columns.
    No join is needed.
    """
    null_key_flags = {
        f"lost_by_{dimension.name}": any_null(dimension.columns)
        for dimension in spec.dimensions
    }
    null_columns = names_where({column: isnull(column) for column in spec.key_columns})
    dropped_df = source_df.where(any_null(spec.key_columns))
    return dropped_df.withColumns({**null_key_flags, "null_columns": null_columns})
