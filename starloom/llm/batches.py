"""Working on many texts at once with Arrow and numpy, a bounded portion at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.llm.runtime import prepare_workers

_CHUNK_SIZE = 1 << 20


def batch_function(compute: Callable[..., Any], returns: str) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into one of columns, with the SQL type ``returns``.

    The first argument holds texts, bytes or lists. ``compute`` gets rows with about a million of
    their bytes or elements at a time, so its memory follows the longest row, not the batch. It
    returns a value per row, or for a struct a mapping from each field to its values.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def in_portions(*arguments: pa.Array) -> pa.Array:
        measure = (
            pc.list_value_length
            if pa.types.is_list(arguments[0].type)
            else pc.binary_length
        )
        sizes = measure(arguments[0]).fill_null(0).to_numpy()
        results = [
            _as_array(compute(*(argument[rows] for argument in arguments)), arrow_type)
            for rows in chunk_slices(sizes, _CHUNK_SIZE)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    in_portions.__name__ = getattr(compute, "func", compute).__name__.lstrip("_")
    return arrow_udf(in_portions, spark_type)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to less than ``limit``, not counting the last one."""
    firsts = np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts if all are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All the numbers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the offsets of the texts in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``: the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space in order, and the number of the text that has each."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
    owners = pc.list_parent_indices(pieces).filter(is_word)
    return pieces.flatten().filter(is_word), owners.to_numpy()


def _as_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        fields = [_as_array(values[field.name], field.type) for field in kind]
        return pa.StructArray.from_arrays(fields, fields=list(kind))
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
