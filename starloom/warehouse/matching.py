"""Map staged columns to a declared schema by name, and detect failed conversions and drift."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from starloom.functions.text import convert
from starloom.warehouse.catalog import quoted


@dataclass(frozen=True)
class ColumnMapping:
    """Expressions that project staged rows onto the declared ``columns``.

    ``failure`` is null if all of a row's values convert. Otherwise it is a struct of the first
    failing_column and its failing_value, and each column that fails conversion is null.
    """

    columns: list[Column]
    failure: Column


def match_columns(
    source_schema: StructType,
    target_schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> ColumnMapping:
    """Map source columns to target columns by name, ignoring case and position.

    Unmatched target columns are null, and extra source columns are ignored. ``renames`` maps source
    names to target names; if the source has both, the renamed column takes precedence.
    """
    source_fields = _index_fields_by_name(source_schema)
    renames = {old.lower(): new.lower() for old, new in (renames or {}).items()}
    if undeclared := set(renames.values()) - set(_index_fields_by_name(target_schema)):
        raise ValueError(f"renames lead to undeclared columns: {sorted(undeclared)}")

    columns, failures = [], []
    for name, target in _index_fields_by_name(target_schema).items():
        source_names = [old for old, new in renames.items() if new == name]
        if name not in renames:
            source_names.append(name)
        sources = [source_fields[old] for old in source_names if old in source_fields]
        values = [_convert_column(source, target) for source in sources]
        value = coalesce(*values) if values else lit(None).cast(target.dataType)
        columns.append(value.alias(target.name))
        failures += [
            _failure(source, target)
            for source in sources
            if source.dataType != target.dataType
        ]
    no_failure = lit(None).cast("struct<failing_column: string, failing_value: string>")
    return ColumnMapping(columns, coalesce(*failures, no_failure))


def detect_schema_drift(staged_df: DataFrame, target_schema: StructType) -> DataFrame:
    """For each column in either schema, report both types and how many values a load would lose."""
    sources = _index_fields_by_name(staged_df.schema)
    targets = _index_fields_by_name(target_schema)
    findings = [
        _describe_column_drift(name, sources.get(name), targets.get(name))
        for name in targets | sources
    ]
    return staged_df.agg(array(*findings).alias("findings")).select(inline("findings"))


def _describe_column_drift(
    name: str, source: StructField | None, target: StructField | None
) -> Column:
    staged_count = count(quoted(source.name)) if source else lit(0)
    if source is None:
        status, lost_count = "not_staged", lit(0)
    elif target is None:
        status, lost_count = "not_declared", staged_count
    else:
        status = "same" if source.dataType == target.dataType else "converted"
        lost_count = count_if(_conversion_fails(source, target))
    return struct(
        lit(name).alias("column_name"),
        _type_name(source).alias("staged_type"),
        _type_name(target).alias("declared_type"),
        lit(status).alias("verdict"),
        staged_count.cast("bigint").alias("values_staged"),
        lost_count.cast("bigint").alias("values_lost"),
    )


def _type_name(field: StructField | None) -> Column:
    return lit(field.dataType.simpleString() if field else None).cast("string")


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise ValueError(f"some of the columns {schema.names} differ in case only")
    return fields


def _convert_column(source: StructField, target: StructField) -> Column:
    return convert(col(quoted(source.name)), source.dataType, target.dataType)


def _conversion_fails(source: StructField, target: StructField) -> Column:
    if source.dataType == target.dataType:
        return lit(False)
    return isnotnull(quoted(source.name)) & _convert_column(source, target).isNull()


def _failure(source: StructField, target: StructField) -> Column:
    column = lit(target.name).alias("failing_column")
    value = col(quoted(source.name)).cast("string").alias("failing_value")
    return when(_conversion_fails(source, target), struct(column, value))
