"""String normalisation and type conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

_INTEGER = r"\A[+-]?[0-9]+\z"
_SPACING = "[ \t\u00a0]+"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid.

    Integers must be ASCII digits with an optional sign and must fit the type. This is stricter than
    Spark's cast, which accepts whitespace, and its CSV reader, which accepts non-ASCII digits.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    return text.try_cast(data_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to ``target_type``, or to null on failure. Strings are trimmed before parsing.

    Numeric casts must round-trip losslessly, so casting 7.9 to an integer returns null.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse(trim(value), target_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, NumericType) and not isinstance(target_type, StringType):
        return when(converted.try_cast(source_type) == value, converted)
    return converted


def normalize_text(text: Column) -> Column:
    """Uppercase, trim and collapse spaces, returning null if the result is empty."""
    return nullif(upper(trim(regexp_replace(text, _SPACING, " "))), lit(""))


def parse_name_list(text: Column) -> Column:
    """Split a pipe-delimited list into distinct, trimmed, uppercase names."""
    names = transform(split(text, r"\|"), lambda name: upper(trim(name)))
    return array_distinct(array_remove(names, ""))
