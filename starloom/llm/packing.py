"""Pack documents into training sequences of several allowed lengths, with little padding.

Only documents that exceed the maximum sequence length are split. Pieces are distributed round-robin
by size to bounded shards, so each shard gets a similar size distribution. Each shard is packed with
best-fit decreasing across open sequences of all lengths. If a piece fits in none, a new sequence is
opened at the length with the lowest cost per token still available to fill it. Finally, each
sequence is shrunk to the cheapest length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from starloom.llm.runtime import materialize, prepare_workers
from starloom.operators.numbering import assign_dense_id

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


class Placement(NamedTuple):
    sequence_id: int
    sequence_length: int
    sequence_offset: int


def sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 256,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    Each sequence has a fixed ``overhead``, which favours long ones. Attention adds length / (12 x
    width) to every token (Kaplan et al., 2020), which favours short ones.
    """
    return {
        length: overhead + length * (1 + length / (12 * model_width))
        for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 4096,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
) -> DataFrame:
    """Assign all document tokens to sequences. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, ``piece_no`` (zero-based), ``token_start`` (offset in the
    document), ``n_tokens``, ``sequence_id``, ``sequence_length`` and ``sequence_offset``. The
    result depends only on the ids and sizes, with ties broken by id.

    A document with a null or non-positive size produces one empty piece with no sequence. Rows with
    null or duplicate ids are packed like any other. No other columns are read or returned, and
    empty input produces no rows.
    """
    costs = sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or pieces_per_shard < 1:
        raise ValueError(
            "there must be a length, and lengths and shard size must be positive"
        )
    prepare_workers(docs.sparkSession)
    doc_sizes = docs.select(
        col(id_column).alias("doc_id"),
        greatest(col(size_column).cast("long"), lit(0)).alias("size"),
    )
    pieces = _split_into_pieces(materialize(doc_sizes), max(costs))
    non_empty_pieces = pieces.where(col("n_tokens") > 0)
    num_shards = max(1, math.ceil(non_empty_pieces.count() / pieces_per_shard))
    empty_pieces = pieces.where(col("n_tokens") == 0).withColumns(
        dict.fromkeys(Placement._fields, lit(None).cast("long"))
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n_tokens", "descending"), ("number", "ascending")])
        placements = best_fit(
            shard["n_tokens"].to_pylist(), costs, key[0].as_py() * pieces_per_shard
        )
        for name, values in zip(Placement._fields, zip(*placements)):
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard.drop_columns(["number", "shard"])

    numbered = assign_dense_id(non_empty_pieces, "number", ["n_tokens"])
    sharded = numbered.withColumn("shard", col("number") % num_shards)
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, empty_pieces.schema)
        .unionByName(empty_pieces)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], first_id: int = 0
) -> list[Placement]:
    """Apply best-fit bin packing in input order. ``sizes`` should be sorted descending."""
    token_counts = []
    assignments = []
    open_sequences = []
    remaining_tokens, open_capacity = sum(sizes), 0
    for size in sizes:
        best_index = bisect_left(open_sequences, (size, 0))
        if best_index < len(open_sequences):
            capacity, sequence = open_sequences.pop(best_index)
        else:
            # Later pieces fill open sequences first, so size the new one for the overflow only.
            capacity, sequence = _cheapest_sequence_length(
                costs, size, max(size, remaining_tokens - open_capacity)
            ), len(token_counts)
            token_counts.append(0)
            open_capacity += capacity
        assignments.append((sequence, token_counts[sequence]))
        token_counts[sequence] += size
        remaining_tokens -= size
        if capacity - size >= sizes[-1]:
            insort(open_sequences, (capacity - size, sequence))
            open_capacity -= size
        else:
            open_capacity -= capacity
    lengths = [
        _cheapest_sequence_length(costs, n_tokens, n_tokens)
        for n_tokens in token_counts
    ]
    return [
        Placement(first_id + sequence, lengths[sequence], offset)
        for sequence, offset in assignments
    ]


def assemble_sequences(
    layout: DataFrame,
    tokenized_docs: DataFrame,
    padding_id: int,
    id_column: str = "doc_id",
) -> DataFrame:
    """Build sequences from a ``pack_documents`` layout and documents with ``token_ids``.

    Returns one row per ``sequence_id`` with its padded ``token_ids``, plus ``doc_ids`` and
    ``piece_ends`` for building an attention mask. Document ids must be unique for this step.
    """
    tokens = tokenized_docs.select(col(id_column).alias("encoded_id"), "token_ids")
    piece = struct(
        (col("sequence_offset") + col("n_tokens")).alias("end"),
        "doc_id",
        F.slice("token_ids", col("token_start") + 1, col("n_tokens")).alias("ids"),
    )
    sequences = (
        layout.where(col("n_tokens") > 0)
        .join(tokens, col("doc_id").eqNullSafe(col("encoded_id")))
        .groupBy("sequence_id", "sequence_length")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
    )
    padding = array_repeat(
        lit(padding_id), (col("sequence_length") - col("used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.end").alias("piece_ends"),
    )


def _split_into_pieces(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    last_piece_no = floor(greatest(col("size") - 1, lit(0)) / max_length)
    start = col("piece_no") * max_length
    return doc_sizes.withColumn(
        "piece_no", explode(F.sequence(lit(0), last_piece_no))
    ).select(
        "doc_id",
        "piece_no",
        start.alias("token_start"),
        least(col("size") - start, lit(max_length)).alias("n_tokens"),
    )


def _cheapest_sequence_length(
    costs: Mapping[int, float], min_length: int, available_tokens: int
) -> int:
    """Return the length of at least ``min_length`` with the lowest cost per token it would pack."""
    eligible_lengths = (length for length in costs if length >= min_length)
    return min(
        eligible_lengths,
        key=lambda length: (costs[length] / min(length, available_tokens), length),
    )
