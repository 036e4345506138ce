"""Normalise case and whitespace so that variants don't create duplicate dimension members."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from starloom.functions.text import normalize_text


def standardize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Uppercase, trim and collapse spaces in the string-typed ``columns``; blanks become null."""
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: normalize_text(col(name)) for name in string_columns})
