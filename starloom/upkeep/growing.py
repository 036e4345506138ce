"""Append-only incremental loads for dimension tables and star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from starloom.functions.rows import any_null
from starloom.model import Dimension, Star, StarSpec
from starloom.operators.dimensions import build_new_members, get_next_id
from starloom.operators.facts import Members, swap_keys
from starloom.operators.numbering import assign_dense_id
from starloom.operators.selection import deduplicate_new_rows
from starloom.plans.star_build import table_folder
from starloom.session import concurrently
from starloom.sources.scratch import scratch_scope, spool
from starloom.sources.versioned import AppendTable


class IncrementalDimension:
    """An append-only dimension table under ``root``, with column types from ``source_schema``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimension: Dimension,
        source_schema: StructType,
    ):
        schema = StructType([source_schema[column] for column in dimension.columns])
        self._dimension = dimension
        self.table = AppendTable(
            spark,
            table_folder(root, dimension.name),
            schema.add(dimension.id_column, LongType()),
        )

    def seed(self, members: DataFrame) -> None:
        """Load existing members with their surrogate keys, unless the table is already populated."""
        self.table.append(members, version=0)

    def extend(self, df: DataFrame) -> None:
        """Insert the new natural keys in ``df``, assigning them the next surrogate keys."""
        with scratch_scope():
            new_members = build_new_members(df, self._dimension, self.read())
            if not new_members.isEmpty():
                self.table.append(new_members)

    def read(self) -> DataFrame:
        return self.table.read()


class IncrementalStar:
    """A star schema under ``root``, for ``source_schema`` rows keyed by ``event_id_column``.

    The fact table stores each row's event id, and dimension members are written before the fact
    rows that reference them. Appends are therefore idempotent and safe to retry after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: StarSpec,
        source_schema: StructType,
        event_id_column: str,
    ):
        self._spark = spark
        self._spec = spec
        self._event_id = event_id_column
        self._dimensions = {
            dimension: IncrementalDimension(spark, root, dimension, source_schema)
            for dimension in spec.dimensions
        }
        self._fact = AppendTable(
            spark,
            table_folder(root, spec.fact_name),
            _build_fact_schema(spec, source_schema),
        )

    def seed(self, star: Star) -> None:
        """Initialize the tables from an existing star. Its fact rows get a null event id."""
        concurrently(
            self._spark,
            lambda dimension: self._dimensions[dimension].seed(star.members[dimension]),
            self._dimensions,
        )
        self._fact.append(star.fact.withColumn(self._event_id, lit(None)), version=0)

    def append(self, events: DataFrame) -> DataFrame:
        """Append events that are not yet in the fact table, and return the new fact rows.

        If the spec defines a row id, the existing sequence is continued in event id order.
        """
        spec = self._spec
        existing_fact = self._fact.read()
        with scratch_scope():
            valid_events = events.where(~any_null(spec.required_columns))
            new_events = spool(
                deduplicate_new_rows(valid_events, existing_fact, self._event_id)
            )
            if new_events.isEmpty():
                return existing_fact.limit(0)
            concurrently(
                self._spark,
                lambda table: table.extend(new_events),
                self._dimensions.values(),
            )
            fact = swap_keys(new_events, self._members(), spec.null_keys)
            if spec.row_id:
                # Appends are never empty, so the latest one contains the maximum id.
                first_id = get_next_id(self._fact.last_append(), spec.row_id)
                fact = assign_dense_id(
                    fact,
                    spec.row_id,
                    [self._event_id],
                    first_id=first_id,
                    on_conflict="replace",
                )
            return self._fact.append(fact)

    def read(self) -> Star:
        return Star(self._fact.read(), self._members())

    def tables(self) -> list[AppendTable]:
        return [
            self._fact,
            *(dimension.table for dimension in self._dimensions.values()),
        ]

    def _members(self) -> Members:
        return {
            dimension: table.read() for dimension, table in self._dimensions.items()
        }


def _build_fact_schema(spec: StarSpec, source_schema: StructType) -> StructType:
    types = {
        field.name: field.dataType
        for field in source_schema
        if field.name not in spec.key_columns
    }
    types |= {
        column: LongType() for column in (spec.row_id, *spec.id_columns) if column
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
