"""Bounded edit distance check as a native column expression, with no Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    bitwise_not,
    call_function,
    concat,
    get,
    length,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    when,
)

from starloom.functions.rows import let

MAX_EDITS = 30


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance, in code points, is at most ``max_edits``.

    The common prefix and suffix are stripped first, since they don't affect the distance. The
    inputs must not be null.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"the band must fit in a word, which allows 0 to {MAX_EDITS} edits"
        )
    texts = struct(left.alias("a"), right.alias("b"))
    trimmed = let(let(texts, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    chars = let(
        trimmed, lambda pair: struct(*(split(pair[n], "").alias(n) for n in "ab"))
    )
    distance = let(
        chars, lambda pair: _banded_distance(pair["a"], pair["b"], max_edits)
    )
    return (F.abs(length(left) - length(right)) <= max_edits) & (distance <= max_edits)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, reverse both strings and append a space so neither is empty."""
    a, b = pair["a"], pair["b"]

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        step = call_function("shiftleft", lit(1), exponent)
        is_match = substring(a, prefix_length + 1, step) == substring(
            b, prefix_length + 1, step
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    def reverse_suffixes(prefix_length: Column) -> Column:
        reversed_suffixes = (reverse(substr(pair[n], prefix_length + 1)) for n in "ab")
        return struct(
            *(
                concat(suffix, lit(" ")).alias(n)
                for suffix, n in zip(reversed_suffixes, "ab")
            )
        )

    exponents = sequence(log2(octet_length(a) + 1).cast("int"), lit(0))
    return aggregate(exponents, lit(0), extend_prefix, reverse_suffixes)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return two character arrays' edit distance if within ``max_edits``, else a larger value.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). Two bit vectors hold the
    positive and negative vertical deltas, one bit per row of the band. The band moves down one row
    per column, and the distance is tracked along the diagonal that ends in the last cell.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    top_padding_mask = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(column_chars)

    def build_state(
        column_index: Column,
        vertical_pos: Column,
        vertical_neg: Column,
        distance: Column,
    ) -> Column:
        return struct(
            column_index.alias("done"),
            vertical_pos.cast("long").alias("rises"),
            vertical_neg.cast("long").alias("falls"),
            distance.alias("distance"),
        )

    def process_column(state: Column, char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        match_bits = (
            when(
                get(row_chars, state["done"] + (bit - max_edits)) == char, 1 << bit
            ).otherwise(0)
            for bit in range(band_width)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_zero = shiftright(diagonal_zero, 1)
            non_positive = shifted_zero.bitwiseOR(horizontal_pos)
            return build_state(
                state["done"] + 1,
                horizontal_neg.bitwiseOR(bitwise_not(non_positive)).bitwiseAND(
                    band_mask
                ),
                shifted_zero.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - bit_get(diagonal_zero, max_edits + length_diff),
            )

        next_state = let(
            let(sum(match_bits).cast("long"), compute_diagonal_zero), advance_state
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = build_state(
        lit(0),
        lit(band_mask ^ top_padding_mask),
        lit(top_padding_mask),
        F.abs(length_diff),
    )
    return aggregate(column_chars, initial_state, process_column)["distance"]
