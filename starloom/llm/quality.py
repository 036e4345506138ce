"""Quality rules that reject short or repetitive documents.

Repetition is measured with a suffix array over each document's words. Suffixes with a common prefix
form an LCP interval, and the depth of the innermost interval containing a suffix is the length of
the longest repeat starting there. One sort therefore finds repeats of every length, whereas n-gram
counting needs a pass for each n. Documents are processed independently, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from starloom.functions.rows import first_name_where
from starloom.llm.batches import batch_function, run_starts, split_words
from starloom.llm.documents import sanitize_text, with_struct_fields

_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " covered_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. In addition, maximal repeats of at least ``min_repeat_words`` words may
    cover at most ``max_covered_fraction`` of the word characters, and no repeat may exceed
    ``max_repeat_words``. Coverage includes the first occurrence of each repeat.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("a repeat has at least one word")


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and rule results to each document.

    - ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the document.
    - ``n_repeat_words``: words in trigrams that occur at least twice.
    - ``covered_chars``, ``covered_fraction``: word characters in the union of maximal repeats.
    - ``longest_repeat``: length of the longest repeated word sequence; occurrences may overlap.
    - ``base_failed``, ``failed_rule`` (the first rule violated, or null) and ``kept``.

    Null text is treated as empty and fails. Text is never truncated, and rows are evaluated
    independently, including duplicates. Columns with these names are replaced; others are preserved.
    """
    metrics_udf = batch_function(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    covered_fraction = col("covered_chars") / greatest("word_chars", lit(1))
    too_short = n_words < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed_rule = first_name_where(
        {
            "too_short": too_short,
            "repeated_windows": too_repetitive,
            "covered_fraction": covered_fraction > rules.max_covered_fraction,
            "longest_repeat": col("longest_repeat") > rules.max_repeat_words,
        }
    )
    rule_results = struct(
        covered_fraction.alias("covered_fraction"),
        (too_short | too_repetitive).alias("base_failed"),
        failed_rule.alias("failed_rule"),
        failed_rule.isNull().alias("kept"),
    )
    return with_struct_fields(
        with_struct_fields(docs, metrics_udf(sanitize_text(text_column))), rule_results
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied, keys, width = np.arange(size), symbols, 1
    while tied.size:
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        is_group_start = run_starts(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + width]
        width = 2 * width
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    If the same symbol precedes both, their match ends where that of the longer suffixes does. Only
    the irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009), in doubling steps.
    """
    positions = np.arange(len(order))
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    active = np.flatnonzero(
        (symbols == symbols[predecessor])
        & (np.roll(symbols, 1) != symbols[predecessor - 1])
    )
    match_end, step = positions.copy(), 1
    match_end[active] += 1
    while active.size:
        suffix_idx = match_end[active, None] + np.arange(step)
        predecessor_idx = suffix_idx + (predecessor[active] - active)[:, None]
        mismatches = symbols.take(suffix_idx, mode="clip") != symbols.take(
            predecessor_idx, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_end[active] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        active, step = active[~has_mismatch], 2 * step
    return (np.maximum.accumulate(match_end) - positions)[order]


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated spans that are not contained in a longer one."""
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    depth = np.empty_like(order)
    depth[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth > 0) & (depth >= np.roll(depth, 1)))
    return starts, depth[starts]


def _compute_metrics(
    texts: pa.Array, min_repeat_words: int
) -> dict[str, np.ndarray | pa.Array]:
    words, text_indices = split_words(texts)
    word_lengths = pc.utf8_length(words).to_numpy()
    starts, lengths = _repeats_within_texts(words, text_indices, len(texts))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        repeat_ends = np.zeros(len(words), np.int64)
        repeat_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(words))

    return {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_per_text(build_repeat_mask(_WINDOW_WORDS)),
        "covered_chars": sum_per_text(
            word_lengths * build_repeat_mask(min_repeat_words)
        ),
        "longest_repeat": longest_repeat,
    }


def _repeats_within_texts(
    words: pa.Array, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats with one suffix array, giving each text its own symbols and end sentinel."""
    symbols = -1 - np.arange(len(words) + n_texts)
    symbols[np.arange(len(words)) + text_indices] = _codes_per_text(words, text_indices)
    starts, lengths = maximal_repeats(symbols)
    return starts - (symbols[starts] >> 32), lengths


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = np.sort(_codes_per_text(lines.flatten().filter(has_word), text_indices))
    return np.bincount(codes[~run_starts(codes)] >> 32, minlength=len(texts))


def _codes_per_text(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Dictionary-encode values, scoping the codes by putting the text index in the high 32 bits."""
    return text_indices << 32 | pc.dictionary_encode(values).indices.to_numpy()
