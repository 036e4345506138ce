"""Domain-agnostic star schema definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

NullKeys = Literal["drop", "match"]


@dataclass(frozen=True)
class Dimension:
    """A dimension with the natural key ``columns`` and the surrogate key ``id_column``.

    ``small`` marks a dimension with low cardinality relative to the source. When a star schema is
    written, all such dimensions are built in one source scan. This affects performance only.
    """

    name: str
    columns: tuple[str, ...]
    id_column: str
    small: bool = False


@dataclass(frozen=True)
class StarSpec:
    """Specification for splitting a flat table into a fact table and its dimensions.

    ``row_id`` names the generated row id column, which replaces any source column of that name.
    Ids are ordered by ``row_order``, then by all other columns from left to right.

    ``null_keys`` controls how rows with a null in a natural key are handled: ``"drop"`` excludes
    them from the fact table, and ``"match"`` joins them to the dimension with null-safe equality.
    """

    fact_name: str
    dimensions: tuple[Dimension, ...]
    row_id: str | None = None
    row_order: tuple[str, ...] = ()
    null_keys: NullKeys = "drop"

    def __post_init__(self) -> None:
        if self.null_keys not in ("drop", "match"):
            raise ValueError(
                f"null_keys must be 'drop' or 'match', not {self.null_keys!r}"
            )
        if not all(dimension.columns for dimension in self.dimensions):
            raise ValueError("a dimension needs at least one column")
        for names in (
            self.table_names,
            [*self.key_columns, *self.id_columns, self.row_id],
        ):
            if duplicates := {name for name in names if names.count(name) > 1}:
                raise ValueError(
                    f"a star can use each name once only: {sorted(duplicates)}"
                )

    @property
    def table_names(self) -> list[str]:
        """The table names in build order: dimensions first, then the fact table."""
        return [*(dimension.name for dimension in self.dimensions), self.fact_name]

    @property
    def key_columns(self) -> list[str]:
        """The natural key columns of all dimensions."""
        return [column for dimension in self.dimensions for column in dimension.columns]

    @property
    def required_columns(self) -> list[str]:
        """The columns that must be non-null for a row to be included in the fact table."""
        return self.key_columns if self.null_keys == "drop" else []

    @property
    def id_columns(self) -> list[str]:
        """The foreign key columns of the fact table."""
        return [dimension.id_column for dimension in self.dimensions]

    def check_source(self, source_df: DataFrame) -> None:
        """Raise ``ValueError`` if a source column is missing or collides with an id column."""
        if missing := {*self.key_columns, *self.row_order} - {*source_df.columns}:
            raise ValueError(f"the source lacks the columns {sorted(missing)}")
        if conflicts := {*self.id_columns} & {*source_df.columns}:
            raise ValueError(
                f"the source has the id columns {sorted(conflicts)} already"
            )


@dataclass(frozen=True)
class Star:
    """A fact table and its dimension tables."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]
