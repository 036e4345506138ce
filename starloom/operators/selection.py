"""Deduplicate to one complete row per key.

Uses aggregates rather than window functions: with map-side partial aggregation, a hot key shuffles
only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starloom.operators.numbering import total_order


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` then the other columns, nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` then the other columns, nulls first."""
    return _select_row_per_key(df, keys, order_by, F.max)


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate ``df`` and drop ids found in ``existing_df``. Rows sharing an id must be equal.

    Only the id range covered by ``df`` is read from ``existing_df``. When ids increase over time,
    Parquet predicate pushdown can then skip most of the history.
    """
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    existing_ids_df = existing_df.select(id_column).where(
        col(id_column).between(min_id, max_id)
    )
    return (
        df.distinct().join(existing_ids_df, id_column, "left_anti").select(*df.columns)
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_columns = [
        column for column in total_order(order_by, df.columns) if column not in keys
    ]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*sort_columns)).alias("_chosen")
    )
    return selected_df.select(*keys, "_chosen.*").select(*df.columns)
