"""Assign dense ids to a stored table without first writing a sorted copy.

Slice boundaries are computed once from a sample, and a column-pruned pass counts the rows in each
slice. Assigning ids then takes a single shuffle and sort, whose output can be written directly to
its destination. Each pass rereads the table, so it must not change between passes.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from starloom.functions.rows import nested_literal
from starloom.operators.numbering import row_index_in_partition
from starloom.session import create_local_dataframe, get_shuffle_partitions, slice_rows

_MIN_ROWS_PER_TASK = 20_000
_SAMPLES_PER_SLICE = 50


def number_stored_rows(
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    *,
    count: int | None = None,
    slim: Callable[[DataFrame], DataFrame] = lambda df: df,
    slim_order: Sequence[str] | None = None,
) -> DataFrame:
    """Assign ids from 1 in ``order_by`` order, nulls first. ``order_by`` must list every column.

    ``slim`` is an optional one-to-one row transform applied before the shuffle. It must pass
    unknown columns through, and ``slim_order`` must sort its output the way ``order_by`` sorts the
    input. An existing ``id_column`` is overwritten. Passing the row ``count`` saves a scan.
    """
    count = df.count() if count is None else count
    num_slices = _choose_slice_count(df, count)
    if num_slices == 1:
        sorted_df = slim(df).coalesce(1).sortWithinPartitions(*(slim_order or order_by))
        return sorted_df.withColumn(id_column, row_index_in_partition() + 1)

    bounds = _SliceBoundaries.from_sample(df.select(*order_by), count, num_slices)
    sliced_df = bounds.with_slice(df)
    slice_sizes = Counter(dict(sliced_df.groupBy("_slice").count().collect()))
    first_ids = list(
        accumulate((slice_sizes[n] for n in range(2 * len(bounds.values))), initial=1)
    )

    ranges_df = (
        sliced_df.where(col("_slice") % 2 == 0)
        if bounds.sets_copies_apart
        else sliced_df
    )
    first_id = get(nested_literal(first_ids, "array<bigint>"), "_slice")
    numbered_df = (
        slim(ranges_df)
        .repartitionById(len(bounds.values) + 1, shiftright("_slice", 1))
        .sortWithinPartitions(*(slim_order or order_by))
        .withColumn("_id", first_id + row_index_in_partition())
    )
    if bounds.sets_copies_apart:
        duplicates_df = bounds.copies(
            df, first_ids, per_task=math.ceil(count / num_slices)
        )
        numbered_df = numbered_df.unionByName(slim(duplicates_df))
    return numbered_df.withColumn(id_column, col("_id")).drop("_slice", "_id")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Ascending ``values`` of the leading sort ``columns``. Boundary n starts slice 2n + 2.

    Duplicates of one row can exceed the slice size, and no boundary can split them. In that case
    the boundaries include every column, and rows equal to boundary n are isolated in slice 2n + 1.
    Those rows are only counted, then regenerated across as many tasks as needed.
    """

    columns: StructType
    values: list[dict]
    sets_copies_apart: bool = False

    @classmethod
    def from_sample(
        cls, df: DataFrame, count: int, num_slices: int
    ) -> _SliceBoundaries:
        sample_df = df.sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / count), seed=0)
        step = min(_SAMPLES_PER_SLICE, math.ceil(count / num_slices))
        sorted_df = sample_df.repartition(1).sortWithinPartitions(*df.columns)
        quantiles_df = sorted_df.where((row_index_in_partition() + 1) % step == 0)
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        quantiles = [
            json.loads(text) for (text,) in quantiles_df.select(row_json).collect()
        ]

        def get_distinct_prefixes(width: int) -> list[dict]:
            prefixes = (
                json.dumps(dict(list(row.items())[:width])) for row in quantiles
            )
            return [json.loads(prefix) for prefix in dict.fromkeys(prefixes)]

        for width in range(1, len(df.columns) + 1):
            if len(values := get_distinct_prefixes(width)) == len(quantiles):
                return cls(df.schema[:width], values)
        return cls(df.schema, values, sets_copies_apart=True)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` using a binary search, unrolled so that Spark can generate code for it.

        A boundary such as a timestamp may lose precision in JSON, but the slices stay ordered.
        """
        sort_key = struct(*self.columns.names)
        search_index = col("_slice")
        df = df.withColumn("_slice", lit(0))
        for level in reversed(range(len(self.values).bit_length())):
            step = 1 << level
            pivot = get(self._array(self.values[step - 1 :: 2 * step]), search_index)
            df = df.withColumn(
                "_slice", 2 * search_index + when(pivot <= sort_key, 1).otherwise(0)
            )
        if not self.sets_copies_apart:
            return df.withColumn("_slice", 2 * search_index)
        equals_boundary = sort_key.eqNullSafe(
            get(self._array(self.values), search_index - 1)
        )
        return df.withColumn("_slice", 2 * search_index - equals_boundary.cast("int"))

    def copies(
        self, df: DataFrame, first_ids: Sequence[int], per_task: int
    ) -> DataFrame:
        """Regenerate the rows equal to a boundary (the odd slices), with their ids."""
        id_ranges = [
            (slice_id, first_id, min(first_id + per_task, first_ids[slice_id + 1]) - 1)
            for slice_id in range(1, len(first_ids), 2)
            for first_id in range(
                first_ids[slice_id], first_ids[slice_id + 1], per_task
            )
        ]
        id_ranges_df = create_local_dataframe(
            df.sparkSession, id_ranges, "_slice int, first bigint, last bigint"
        )
        return (
            id_ranges_df.repartitionByRange(max(1, len(id_ranges)), "first")
            .withColumn("row", get(self._array(self.values), shiftright("_slice", 1)))
            .select("row.*", "_slice", explode(sequence("first", "last")).alias("_id"))
        )

    def _array(self, values: list[dict]) -> Column:
        return nested_literal(values, ArrayType(self.columns))


def _choose_slice_count(df: DataFrame, count: int) -> int:
    """Enough to bound each task by ``spark.starloom.sliceRows``, and to keep the cluster busy."""
    parallelism = min(
        count // _MIN_ROWS_PER_TASK, get_shuffle_partitions(df.sparkSession)
    )
    return max(1, parallelism, math.ceil(count / slice_rows(df.sparkSession)))
