"""Exact substring deduplication: remove every long passage that occurs earlier in the corpus.

The index is a log-structured set of suffix arrays (``suffix_levels``), sharded by seed (``seeds``)
so that equal substrings are co-located. Each shard indexes its passages in batches, in corpus
order, to determine which substrings are first occurrences.

Two optimizations reduce shuffle volume. A passage with a unique seed can't match anything, so its
bytes are not sent to the index. Identical passages are deduplicated to the earliest occurrence
before indexing. Hashes are only used for routing; equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from starloom.functions.rows import total
from starloom.llm.batches import (
    batch_function,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_slices,
    expand_ranges,
)
from starloom.llm.documents import (
    join_findings,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from starloom.llm.runtime import materialize, materialize_steps
from starloom.llm.seeds import GRAM_BYTES, MAX_WINDOW_BYTES, RUNS_SCHEMA, seeded_runs
from starloom.llm.suffix_levels import SuffixLevels
from starloom.operators.selection import first_per_key
from starloom.session import get_shuffle_partitions

_BYTES_PER_BATCH = 1 << 20
_BATCHES_PER_SHARD = 16


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_suffixes: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document, where the two may overlap. Substrings don't cross document boundaries and are
    matched against the original input, not the deduplicated output. ``shard_suffixes`` limits the
    size of the index shards and does not affect the result.

    Adds ``removed_spans``, the maximal removed byte ranges (start inclusive, end exclusive), and
    ``kept_bytes``. A span boundary may split a multi-byte character; use ``make_valid_utf8`` to
    convert the bytes back to text.

    Null texts are treated as empty, and texts are never truncated. See ``document_key`` for how
    null and duplicate ids are handled. The output has one row per input row. Existing columns with
    the output names are overwritten; all others are preserved.
    """
    if not GRAM_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from {GRAM_BYTES} to {MAX_WINDOW_BYTES}")
    key = document_key(id_column, text_column)
    content = coalesce(text_column, lit("")).cast("binary")
    texts = docs.select(key.alias("doc"), content.alias("content"))

    spark = docs.sparkSession
    candidates = materialize_steps(
        spark, lambda: _runs_with_shared_seeds(texts, min_bytes)
    )
    passages = materialize_steps(
        spark,
        lambda: _deduplicate_passages(_extract_passages(texts, candidates, min_bytes)),
    )
    first_seen = _first_occurrences(passages, min_bytes, shard_suffixes)
    first_seen = first_seen.groupBy("doc").agg(
        collect_list(struct("start", "windows")).alias("firsts")
    )
    runs = transform("runs", lambda run: run.dropFields("seed"))
    runs_by_doc = candidates.join(first_seen, "doc", "left").select(
        "doc", concat(runs, coalesce("firsts", array())).alias("runs")
    )

    temp_column = unique_column_name(docs, "verdict")
    dedup_udf = batch_function(
        partial(_remove_repeats, min_bytes=min_bytes),
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    joined = join_findings(docs, key, materialize(runs_by_doc), temp_column)
    return with_struct_fields(
        joined, dedup_udf(content, col(temp_column)["runs"])
    ).drop(temp_column)


def _runs_with_shared_seeds(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``runs`` of candidate duplicate windows. All others are unique."""
    seeded_runs_udf = batch_function(
        partial(seeded_runs, window_bytes=min_bytes), RUNS_SCHEMA
    )
    seeded = materialize(
        texts.select(
            "doc",
            monotonically_increasing_id().alias("row"),
            seeded_runs_udf("content").alias("runs"),
        )
    )
    runs = seeded.select("row", inline("runs"))
    shared_seeds = materialize(
        runs.groupBy("seed").count().where(col("count") > 1).select("seed")
    )
    candidates = runs.join(shared_seeds, "seed", "left_semi").unionByName(
        runs.where(isnull("seed"))
    )
    runs_by_row = candidates.groupBy("row").agg(
        collect_list(struct("seed", "start", "windows")).alias("runs")
    )
    return (
        seeded.groupBy("doc")
        .agg(F.min("row").alias("row"))
        .join(runs_by_row, "row")
        .drop("row")
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per run with a non-null seed, with the bytes it covers as ``passage``.

    The result is materialized so the text shuffle is released before the passage shuffle starts.
    """

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            runs = runs.append_column(
                "text", pc.list_parent_indices(batch["runs"])
            ).drop_null()
            starts = offsets[runs["text"].to_numpy()] + runs["start"].to_numpy()
            sizes = runs["windows"].to_numpy() + (min_bytes - 1)
            for chunk in chunk_slices(sizes, _BYTES_PER_BATCH):
                byte_indices = expand_ranges(starts[chunk], sizes[chunk])
                passages = unflatten_bytes(
                    data[byte_indices], sizes_to_offsets(sizes[chunk])
                )
                columns = [
                    batch["doc"].take(runs["text"][chunk]),
                    *runs[chunk].columns[:-1],
                ]
                yield pa.record_batch(
                    [*columns, passages.cast(batch["content"].type)], names
                )

    joined = texts.join(candidates, "doc")
    schema = joined.select(
        "doc", inline("runs"), col("content").alias("passage")
    ).schema
    names = schema.names
    return materialize(joined.mapInArrow(slice_passages, schema))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return first_per_key(passages, ["seed", "passage"], ["doc", "start"])


def _first_occurrences(
    passages: DataFrame, min_bytes: int, shard_suffixes: int
) -> DataFrame:
    """Return the runs (``doc``, ``start``, ``windows``) of windows with no earlier occurrence."""
    num_suffixes = passages.agg(total("windows")).first()[0]
    min_shards = math.ceil(num_suffixes / shard_suffixes)
    num_shards = max(min_shards, get_shuffle_partitions(passages.sparkSession))
    suffixes_per_batch = 1 + num_suffixes // num_shards // _BATCHES_PER_SHARD

    def index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixLevels(min_bytes)
        for input_batch in batches:
            for chunk in chunk_slices(
                input_batch["windows"].to_numpy(), suffixes_per_batch
            ):
                batch = input_batch[chunk]
                text, offsets = flatten_bytes(batch["passage"])
                window_starts = expand_ranges(offsets[:-1], batch["windows"].to_numpy())
                new_starts = window_starts[index.add(text, window_starts)]
                starts, ends = _merge_ranges(new_starts, new_starts + 1)
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                doc_offsets = (
                    batch["start"].to_numpy()[row_indices]
                    + starts
                    - offsets[row_indices]
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(row_indices),
                        "start": doc_offsets.astype(np.int32),
                        "windows": (ends - starts).astype(np.int32),
                    }
                )

    return (
        _split_hot_seeds(
            passages, min_bytes, max(min_bytes, num_suffixes // num_shards // 2)
        )
        .repartition(num_shards, "seed")
        .sortWithinPartitions("doc", "start")
        .mapInArrow(index_shard, passages.select("doc", "start", "windows").schema)
    )


def _split_hot_seeds(
    passages: DataFrame, min_bytes: int, max_windows: int
) -> DataFrame:
    """Explode passages with hot seeds into single windows, each re-keyed by its own hash.

    This prevents shard skew from a phrase that appears in many different contexts.
    """
    seed_sizes = passages.groupBy("seed").agg(F.sum("windows").alias("windows"))
    hot_seeds = materialize(
        seed_sizes.where(col("windows") > max_windows).select("seed")
    )
    exploded = passages.join(hot_seeds, "seed", "left_semi").withColumn(
        "shift", explode(sequence(lit(0), col("windows") - 1))
    )
    window = substring("passage", col("shift") + 1, min_bytes)
    rekeyed = exploded.select(
        "doc",
        xxhash64(window).alias("seed"),
        (col("start") + col("shift")).alias("start"),
        lit(1).alias("windows"),
        window.alias("passage"),
    )
    return passages.join(hot_seeds, "seed", "left_anti").unionByName(
        _deduplicate_passages(rekeyed)
    )


def _remove_repeats(
    texts: pa.Array, runs: pa.ListArray, min_bytes: int
) -> dict[str, pa.Array]:
    """Remove duplicate windows from each text, returning the removed spans and remaining bytes.

    ``runs`` lists all candidate windows, then the first occurrences a second time, so the
    duplicates are the windows that appear exactly once.
    """
    data, offsets = flatten_bytes(texts)
    starts, window_counts = (field.to_numpy() for field in runs.flatten().flatten())
    starts = starts + offsets[pc.list_parent_indices(runs).to_numpy()]
    bounds, counts = np.unique(
        np.concatenate([starts, starts + window_counts]), return_counts=True
    )
    starts, ends = bounds[counts % 2 == 1].reshape(-1, 2).T
    starts, ends = _merge_ranges(starts, ends + min_bytes - 1, np.isin(starts, offsets))

    splits = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    kept_bytes = data[np.repeat(np.arange(len(splits) - 1) % 2 == 0, np.diff(splits))]
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept_bytes": unflatten_bytes(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, force_split: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that overlap or are adjacent.

    A range flagged in ``force_split`` is never merged with the previous one.
    """
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    is_group_start |= force_split
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
