"""Near-duplicate document clustering with 64-bit SimHash fingerprints.

Two fingerprints within a given Hamming distance share a variant within half that distance (rounded
up) of each. Every distinct fingerprint emits those variants, and fingerprints whose variants
collide are verified and linked.

A distance of 3 yields 2,081 variants, so they are shuffled in packed form. Only their low bytes are
expanded, forming a partition key called a *cell*. One row represents all of a fingerprint's
variants in that cell, and the task processing the cell expands the remaining bits. An oversized
cell is split by expanding one more byte, which bounds task size regardless of data volume or skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    get,
    lit,
    shiftleft,
    shiftright,
)
from xxhash import xxh64_intdigest

from starloom.functions.rows import nested_literal
from starloom.llm.batches import (
    batch_function,
    flatten_bytes,
    sizes_to_offsets,
    run_starts,
    expand_ranges,
    split_words,
)
from starloom.llm.documents import document_key, sanitize_text, unique_column_name
from starloom.llm.runtime import materialize, prepare_workers
from starloom.operators.components import (
    label_connected_components,
    find_component_roots,
)
from starloom.operators.joins import lookup_join, union_all

HASH_SEED = 42
MAX_DISTANCE = 6

_BITS = 64
_VALUES_PER_BATCH = (1 << 16) - 1
_PREFILTER_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a bigint: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. The words of a shingle are joined
    by a space, and shingles are weighted by frequency. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words return zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_udf = batch_function(
        partial(_fingerprints, shingle_words=shingle_words), "long"
    )
    return fingerprint_udf(sanitize_text(text))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The component id
    is the smallest document id in the connected component, or null if all its ids are null. Null
    and empty texts have fingerprint zero, which is linked like any other. Texts are never
    truncated. The output has one row per input row, including duplicates. No other column is read
    or returned.
    """
    fingerprints = _materialize_fingerprints(
        docs, shingle_words, id_column, text_column
    )
    components = _fingerprint_components(fingerprints, max_distance)
    groups = lookup_join(
        components, _component_representatives(components), ["component"]
    ).select("fingerprint", col("leader.id").alias("component_id"))
    members = fingerprints.select(col("doc.id").alias("doc_id"), "fingerprint")
    return lookup_join(members, materialize(groups), ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row by ``document_key`` from each ``simhash_groups`` component.

    Null and empty texts are deduplicated to a single row, as are copies of the same row. A row with
    a null id is kept only if its component has no non-null id. Columns are unchanged, and an empty
    input gives an empty result.
    """
    fingerprints = _materialize_fingerprints(
        docs, shingle_words, id_column, text_column
    )
    key_column = unique_column_name(docs, "leader")
    representatives = _component_representatives(
        _fingerprint_components(fingerprints, max_distance)
    ).select(col("leader").alias(key_column))
    # Duplicate rows are combined before the shuffle. The join avoids a second shuffle only if the
    # key already has the materialized type, in which every field is nullable.
    key = document_key(id_column, text_column).cast(
        representatives.schema[key_column].dataType
    )
    return (
        docs.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .join(representatives, key_column)
        .drop(key_column)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, variants_per_cell: int = 1 << 23
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all fingerprints within ``max_distance``.

    The ``fingerprint`` values must be distinct and materialized. Each cell reduces its verified
    pairs to a forest, so a dense cluster yields few edges but the same connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    prepare_workers(fingerprints.sparkSession)
    radius = math.ceil(max_distance / 2)
    members = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("cell"), lit(0).alias("flips")
    )
    edges = []
    for cell_bits in range(8, _BITS + 1, 8):
        members = _expand_cells_by_byte(members, cell_bits - 8, radius)
        variant_counts = [
            _hamming_ball_size(_BITS - cell_bits, radius - flips)
            for flips in range(radius + 1)
        ]
        cell_size = F.sum(get(nested_literal(variant_counts, "array<bigint>"), "flips"))
        cells = members.groupBy("cell").agg(
            (cell_size > variants_per_cell).alias("is_crowded")
        )
        oversized = materialize(
            cells.where(col("is_crowded") & (cell_bits < _BITS)).select("cell")
        )
        ready_members = lookup_join(members, oversized, ["cell"], "left_anti")
        edges.append(_link_within_cells(ready_members, cell_bits, max_distance))
        if oversized.isEmpty():
            break
        members = lookup_join(members, oversized, ["cell"], "left_semi")
    return union_all(edges)


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    return materialize(
        docs.select(
            document_key(id_column, text_column).alias("doc"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )


def _fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``doc`` key and its ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    edges = link_fingerprints(distinct, max_distance)
    return materialize(
        label_connected_components(distinct, "fingerprint", edges, "component")
    )


def _component_representatives(components: DataFrame) -> DataFrame:
    """Return the smallest document key of each component as ``leader``."""
    return materialize(
        components.groupBy("component").agg(F.min("doc").alias("leader"))
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_rows = split_words(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    data, word_offsets = flatten_bytes(pc.binary_join_element_wise(words, space, empty))
    data = data.tobytes()
    word_counts = np.bincount(word_rows, minlength=len(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = expand_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    for batch_start in range(0, len(first_words), _VALUES_PER_BATCH):
        word_indices = first_words[batch_start : batch_start + _VALUES_PER_BATCH]
        rows = word_rows[word_indices]
        starts = word_offsets[word_indices]
        ends = word_offsets[word_indices + widths[rows]] - 1
        bounds = zip(starts.tolist(), ends.tolist())
        hashes = np.array(
            [xxh64_intdigest(data[a:b], HASH_SEED) for a, b in bounds], "<u8"
        )
        # Pack four 16-bit counters into each 64-bit word to sum them in one operation.
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16).view(np.uint64)
        row_starts = np.flatnonzero(run_starts(rows))
        bit_counts[rows[row_starts]] += np.add.reduceat(
            bits.reshape(len(hashes), -1), row_starts
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")


def _expand_cells_by_byte(members: DataFrame, start_bit: int, radius: int) -> DataFrame:
    """Extend each member's cell key with every next-byte value within its remaining bit flips."""
    masks = [_flip_masks(0, 8, radius - flips).tolist() for flips in range(radius + 1)]
    exploded = members.withColumn(
        "mask", explode(get(nested_literal(masks, "array<array<bigint>>"), "flips"))
    )
    byte = shiftright("fingerprint", start_bit).bitwiseAND(0xFF).bitwiseXOR(col("mask"))
    return exploded.select(
        "fingerprint",
        col("cell").bitwiseOR(shiftleft(byte, start_bit)).alias("cell"),
        (col("flips") + bit_count("mask")).alias("flips"),
    )


def _link_within_cells(
    members: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    def find_cell_edges(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        fingerprints = cell["fingerprint"].to_numpy()
        cell_mask = np.uint64((1 << cell_bits) - 1)
        centres = fingerprints.view(np.uint64) & ~cell_mask | np.int64(
            key[0].as_py()
        ).view(np.uint64)
        roots = np.arange(len(fingerprints))
        for left, right in _find_colliding_pairs(
            centres, cell["flips"].to_numpy(), cell_bits, max_distance
        ):
            left, right = np.divmod(
                np.unique(left * len(fingerprints) + right), len(fingerprints)
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = find_component_roots(
                len(fingerprints), roots[left[is_match]], roots[right[is_match]]
            )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.table(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )

    return members.groupBy("cell").applyInArrow(find_cell_edges, "one long, other long")


def _find_colliding_pairs(
    centres: np.ndarray, flips: np.ndarray, cell_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of distinct members that share a variant, in bounded batches.

    For an odd distance, the build side only needs half the distance rounded down. This smaller set
    of variants is sorted, and a hash prefilter rejects most probes before the binary search.
    """
    build_batches = _generate_variants(centres, max_distance // 2 - flips, cell_bits)
    build_variants, build_members = map(np.concatenate, zip(*build_batches))
    order = np.argsort(build_variants)
    build_variants = build_variants[order]
    build_members = build_members[order]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(build_variants)] = True
    for probe_variants, probe_members in _generate_variants(
        centres, (max_distance + 1) // 2 - flips, cell_bits
    ):
        candidates = np.flatnonzero(prefilter.take(_prefilter_slots(probe_variants)))
        starts = np.searchsorted(build_variants, probe_variants[candidates])
        match_counts = (
            np.searchsorted(build_variants, probe_variants[candidates], "right")
            - starts
        )
        left = np.repeat(probe_members[candidates], match_counts)
        right = build_members[expand_ranges(starts, match_counts)]
        if (is_distinct := left != right).any():
            yield left[is_distinct], right[is_distinct]


def _generate_variants(
    centres: np.ndarray, remaining_flips: np.ndarray, cell_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (variants, member indices), flipping only bits outside the cell key."""
    yield centres[remaining_flips == 0], np.flatnonzero(remaining_flips == 0)
    for flips in range(1, remaining_flips.max() + 1):
        masks = _flip_masks(cell_bits, _BITS, flips)
        members = np.flatnonzero(remaining_flips == flips)
        batch_size = max(1, _VALUES_PER_BATCH // len(masks))
        for batch_start in range(0, len(members), batch_size):
            batch = members[batch_start : batch_start + batch_size]
            yield (centres[batch, None] ^ masks).ravel(), np.repeat(batch, len(masks))


def _prefilter_slots(variants: np.ndarray) -> np.ndarray:
    return (variants * _GOLDEN_RATIO >> (_BITS - _PREFILTER_BITS)).view(np.int64)


@cache
def _flip_masks(start_bit: int, end_bit: int, max_flips: int) -> np.ndarray:
    bits = [1 << bit for bit in range(start_bit, end_bit)]
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(subset) for subset in subsets], np.uint64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))
