"""Row-wise column expressions and aggregate helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal of ``data_type``, sent as one JSON string instead of per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns), lit(False))


def null_count(columns: Iterable[str]) -> Column:
    return reduce(add, (isnull(column).cast("int") for column in columns), lit(0))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the order given."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_name_where(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*names, lit(None).cast("string"))


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*(part for name in columns for part in (isnull(name), col(name))))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def weighted_mode(value: Column | str, weight: str) -> Column:
    """Aggregate to the non-null value with the highest ``weight``; ties pick the smallest value."""
    value = col(value) if isinstance(value, str) else value
    return min_by(value, when(value.isNotNull(), struct(-col(weight), value)))


def positive_or_null(column: str) -> Column:
    """Replace non-positive values with null, for columns where 0 or -1 means unknown."""
    return when(col(column) > 0, col(column))
