"""Window functions over each key's ordered rows that don't need a key to fit one task.

Ordinary keys get an ordinary window. The rows of hot keys are cut into consecutive slices of the
order. The window runs within each slice, and a second one over one summary row per slice carries
the result across the cuts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from starloom.operators.joins import lookup_join
from starloom.operators.numbering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    split_into_sorted_slices,
)
from starloom.operators.skew import find_hot_keys
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import spool


@dataclass(frozen=True)
class Scan(ABC):
    """What a row learns about ``value`` from the key's rows on one side of it."""

    value: Column
    backwards: ClassVar[bool] = False

    @abstractmethod
    def fold(self, value: Column) -> Column:
        """The window aggregate over the rows passed so far, or over the summaries of slices."""

    @abstractmethod
    def summary(self) -> Column:
        """The aggregate that gives what ``fold`` would at the end of a slice, in any row order."""

    @abstractmethod
    def combine(self, within: Column, carried: Column) -> Column:
        """The result, from the folds within the row's own slice and over the slices passed."""


class _NearestNonNull(Scan):
    def fold(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def summary(self) -> Column:
        outermost = min_by if self.backwards else max_by
        return outermost(self.value, when(self.value.isNotNull(), col(POSITION_COLUMN)))

    def combine(self, within: Column, carried: Column) -> Column:
        return coalesce(within, carried)


class PreviousNonNull(_NearestNonNull):
    """The nearest non-null value among the key's earlier rows."""


class NextNonNull(_NearestNonNull):
    """The nearest non-null value among the key's later rows."""

    backwards = True


class SumBefore(Scan):
    """The sum of a value over the key's earlier rows, 0 if there are none."""

    def fold(self, value: Column) -> Column:
        return F.sum(value)

    def summary(self) -> Column:
        return F.sum(self.value)

    def combine(self, within: Column, carried: Column) -> Column:
        return zeroifnull(within) + zeroifnull(carried)


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within each of their ``keys``. Make one with ``Timeline.of``."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """``rows`` is read more than once, so it should be stored or cheap to compute."""
        hot_keys = find_hot_keys(rows, keys)
        if hot_keys is None:
            return cls(keys, order, rows)
        ordinary, hot = hot_keys.split(rows)
        slices = hot_keys.parts_in_all(most=get_shuffle_partitions(rows.sparkSession))
        return cls(
            keys,
            order,
            ordinary,
            split_into_sorted_slices(hot, [*keys, *order], slices),
            slices,
        )

    def scan(self, **scans: Scan) -> Timeline:
        """Add a column for each ``Previous``, ``Next`` or ``SumBefore``."""
        ordinary = self.ordinary.withColumns(
            {
                name: scan.combine(
                    _scan_over_window(scan, scan.value, self.keys, self.order),
                    lit(None),
                )
                for name, scan in scans.items()
            }
        )
        hot = None if self.hot is None else self._scan_slices(scans)
        return replace(self, ordinary=ordinary, hot=hot)

    def where(self, condition: Column) -> Timeline:
        """Keep some rows. Later scans don't see the others."""
        hot = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot)

    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN, POSITION_COLUMN))

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        piece = [*self.keys, SLICE_COLUMN]
        summaries = self.hot.groupBy(*piece).agg(
            *(scan.summary().alias(name) for name, scan in scans.items())
        )
        carried = summaries.withColumns(
            {
                name: _scan_over_window(scan, col(name), self.keys, [SLICE_COLUMN])
                for name, scan in scans.items()
            }
        )
        combined = {
            name: scan.combine(
                _scan_over_window(scan, scan.value, piece, [POSITION_COLUMN]), col(name)
            )
            for name, scan in scans.items()
        }
        joined = lookup_join(self.hot, spool(carried), piece, null_safe=True)
        return spool(
            joined.repartitionById(self.slices, SLICE_COLUMN).withColumns(combined)
        )


def add_row_number_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """``row_number()`` within each key, as a bigint from 1."""
    counted = Timeline.of(rows, keys, order).scan(**{name: SumBefore(lit(1))}).rows()
    return counted.withColumn(name, col(name) + 1)


def _scan_over_window(
    scan: Scan, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Later rows are reached by reversing the order: a frame that grows is computed in one pass."""
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if scan.backwards else asc, order)
    )
    return scan.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
