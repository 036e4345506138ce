"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

If a line is split into ``max_edits + 1`` segments, at least one is unchanged by the edits
(Li et al., "Pass-Join", 2011). Each distinct line is therefore indexed by its segments and length,
and probes the index for each compatible length with the few substrings that could match a segment.
Lines that share a bucket are then verified. Exact duplicates are dropped first, and only hashes are
shuffled until a line becomes a candidate. Only built-in functions are used, so no Python runs on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    arrays_overlap,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starloom.functions.rows import let
from starloom.llm.documents import (
    WHITE_SPACE,
    join_findings,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from starloom.llm.edit_distance import MAX_EDITS, within_edits
from starloom.llm.runtime import materialize
from starloom.operators.joins import lookup_join
from starloom.operators.selection import first_per_key
from starloom.session import get_shuffle_partitions

_DIGEST_BYTES = 16
_HOT_BUCKETS_PER_TASK = 16


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_length: int = 20,
    crowded_bucket: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the input.

    Lines are split on ``\\n`` and ordered by document id, then line number. Two lines are near
    duplicates if both have at least ``min_near_length`` code points and their edit distance is at
    most ``max_edits``. Exact duplicates are matched on 128 bits of SHA-256. ``crowded_bucket`` is
    the size above which a bucket is considered hot and split; it doesn't affect the result.

    Adds ``n_lines`` (non-blank lines), ``n_copied_lines`` (exact duplicates removed) and
    ``n_near_lines`` (near duplicates removed). Blank lines are kept, so null, empty and blank texts
    are unchanged. Lines are compared in full regardless of length. See ``document_key`` for how
    null and duplicate ids are handled. Returns one row per input row. Existing columns with the
    output names are replaced; all others are preserved.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_near_length - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_near_length"
        )
    key = document_key(id_column, text_column)
    lines = _explode_lines(docs, key, text_column)
    distinct_lines = materialize(_first_occurrences(lines, max_edits, min_near_length))
    collisions = _with_hot_bucket_size(
        materialize(_find_bucket_collisions(distinct_lines, max_edits)), crowded_bucket
    )
    entries = materialize(
        _split_hot_buckets(
            _get_candidate_lines(collisions, distinct_lines, lines), max_edits
        )
    )
    near_duplicate_ids = _find_near_duplicate_ids(entries, max_edits, crowded_bucket)
    flagged_lines = distinct_lines.join(
        near_duplicate_ids.withColumn("is_near", lit(True)), "line_id", "left"
    )
    dedup_results = flagged_lines.groupBy("doc").agg(
        collect_list(when(isnull("is_near"), col("line_no"))).alias("kept"),
        count("is_near").alias("n_near"),
    )
    result_column = unique_column_name(docs, "verdict")
    joined_docs = join_findings(docs, key, materialize(dedup_results), result_column)
    return with_struct_fields(
        joined_docs, _rewrite_text(text_column, col(result_column))
    ).drop(result_column)


def _explode_lines(docs: DataFrame, key: Column, text_column: str) -> DataFrame:
    texts = docs.select(key.alias("doc"), col(text_column).alias("text"))
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(~_is_blank(col("line")))


def _is_blank(line: Column) -> Column:
    return octet_length(ltrim(line, lit(WHITE_SPACE))) == 0


def _first_occurrences(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return each distinct line's first occurrence, with a ``line_id`` and bucket ``probes``."""
    num_segments = max_edits + 1

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length").cast("long") - length_diff
        start, end = (
            (length * bound / num_segments).cast("int")
            for bound in (segment, segment + 1)
        )
        substring = F.substring("line", start + shift + 1, end - start)
        return when(length >= min_length, xxhash64(length, lit(segment), substring))

    hashed = lines.withColumn("length", F.length("line")).select(
        unhex(F.substring(sha2("line", 256), 1, 2 * _DIGEST_BYTES)).alias("digest"),
        "doc",
        "line_no",
        array(*(hash_segment(*probe) for probe in _probes(max_edits))).alias("probes"),
    )
    distinct_lines = first_per_key(hashed, ["digest"]).drop("digest")
    return distinct_lines.withColumn("line_id", monotonically_increasing_id())


def _probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (length difference, segment index, shift) probes for equal-length or shorter matches.

    Some unchanged segment i (zero-based) has at most i edits before it and ``max_edits`` - i
    after it, which bounds its shift from both ends. The line's own segments are yielded first.
    """
    segments = range(max_edits + 1)
    yield from ((0, segment, 0) for segment in segments)
    for length_diff in range(max_edits + 1):
        for segment in segments:
            for shift in range(-segment, segment + 1):
                if (length_diff or shift) and abs(
                    length_diff - shift
                ) <= max_edits - segment:
                    yield length_diff, segment, shift


def _find_bucket_collisions(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``bucket`` a line shares with another, and whether it is ``indexed`` there."""
    probes = distinct_lines.select(
        "line_id", posexplode("probes").alias("number", "bucket")
    )
    probes = probes.where(isnotnull("bucket")).select(
        "bucket", "line_id", (col("number") <= max_edits).alias("indexed")
    )
    singleton_id = when(F.min("line_id") == F.max("line_id"), F.min("line_id"))
    index = materialize(
        probes.where("indexed").groupBy("bucket").agg(singleton_id.alias("only_line"))
    )
    hits = probes.join(index, "bucket").where(
        ~col("line_id").eqNullSafe(col("only_line"))
    )
    # Lines indexed in the same bucket each produce their own hit. A singleton's self-match is
    # filtered out above, so it must be emitted explicitly.
    sides = array(
        struct("line_id", "indexed"),
        struct(col("only_line").alias("line_id"), lit(True).alias("indexed")),
    )
    return hits.select("bucket", inline(sides)).where(isnotnull("line_id")).distinct()


def _get_candidate_lines(
    collisions: DataFrame, distinct_lines: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each candidate's corpus position (``place``), text and collisions (``meetings``)."""
    collision_list = collect_list(struct("bucket", "indexed", "crowd")).alias(
        "meetings"
    )
    collisions_by_line = collisions.groupBy("line_id").agg(collision_list)
    candidate_positions = materialize(
        collisions_by_line.join(distinct_lines.drop("probes"), "line_id")
    )
    candidates = lines.join(candidate_positions, ["doc", "line_no"]).dropDuplicates(
        ["line_id"]
    )
    return candidates.select(
        "line_id", struct("doc", "line_no").alias("place"), "line", "meetings"
    )


def _find_near_duplicate_ids(
    entries: DataFrame, max_edits: int, crowded_bucket: int
) -> DataFrame:
    """Return the ids of lines that have an earlier near duplicate in one of their buckets.

    A semi-join avoids materializing pairs and stops at a line's first match. Buckets that are still
    large after splitting are salted to spread their earlier lines across several tasks.
    """
    entries = _with_hot_bucket_size(entries, crowded_bucket)
    num_salts = least(
        ceil(coalesce("crowd", lit(1)) / (crowded_bucket * _HOT_BUCKETS_PER_TASK)),
        lit(get_shuffle_partitions(entries.sparkSession)),
    )
    earlier = entries.withColumn("salt", pmod(xxhash64("place"), num_salts))
    adjacent_duplicate_ids = materialize(
        _find_adjacent_near_duplicates(earlier.where(isnotnull("crowd")), max_edits)
    )
    remaining = entries.join(adjacent_duplicate_ids, "line_id", "left_anti")
    later = remaining.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    join_condition = [
        col("later.bucket") == col("earlier.bucket"),
        col("later.salt") == col("earlier.salt"),
        _passes_parity_filter(col("later.parity"), col("earlier.parity"), max_edits),
        col("later.indexed") | col("earlier.indexed"),
        col("later.place") > col("earlier.place"),
        ~arrays_overlap("later.buckets_before", "earlier.buckets_before"),
        within_edits(col("later.line"), col("earlier.line"), max_edits),
    ]
    matches = later.alias("later").join(
        earlier.alias("earlier"), join_condition, "left_semi"
    )
    return matches.select("line_id").distinct().union(adjacent_duplicate_ids)


def _find_adjacent_near_duplicates(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find near duplicates adjacent in sort order and return the id of the one later in the corpus.

    In buckets dominated by near duplicates, such as dates, this resolves most lines in linear time.
    """
    current = struct("place", "line_id", "line", "parity")
    window = Window.partitionBy("bucket", "salt").orderBy("line")
    pairs = entries.select(
        current.alias("own"), lag(current).over(window).alias("other")
    )
    matches = pairs.where(
        (col("own.line_id") != col("other.line_id"))
        & _passes_parity_filter(col("own.parity"), col("other.parity"), max_edits)
        & within_edits(col("own.line"), col("other.line"), max_edits)
    )
    return matches.select(
        greatest("own", "other")["line_id"].alias("line_id")
    ).distinct()


def _passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    return bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def _split_hot_buckets(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and bucket, splitting hot buckets without separating near duplicates.

    An edit affects at most two characters, so with the alphabet partitioned into
    ``2 * max_edits + 1`` classes, near duplicates match on all characters of at least one class.
    ``buckets_before`` identifies pairs that were already compared under an earlier class.

    Lines in hot buckets also get a ``parity`` signature, in which each character bigram flips one
    bit. An edit changes at most four bits, so most remaining pairs are pruned before verification.
    """
    num_classes = 2 * max_edits + 1

    def compute_class_hashes(chars: Column) -> Column:
        def hash_class(class_id: Column) -> Column:
            class_chars = F.filter(
                chars, lambda char: F.ascii(char) % num_classes == class_id
            )
            return xxhash64(class_id, class_chars)

        return transform(sequence(lit(0), lit(num_classes - 1)), hash_class)

    def compute_parity(chars: Column) -> Column:
        def get_bigram_bit(char: Column, index: Column) -> Column:
            bigram_hash = F.hash(char, get(chars, index + 1))
            return call_function(
                "shiftleft", lit(1).cast("long"), bigram_hash.bitwiseAND(63)
            )

        bits = transform(chars, get_bigram_bit)
        return aggregate(
            bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
        )

    def compute_signatures(chars: Column) -> Column:
        return struct(
            compute_class_hashes(chars).alias("classes"),
            compute_parity(chars).alias("parity"),
        )

    has_hot_bucket = exists(
        "meetings", lambda collision: collision["crowd"].isNotNull()
    )
    with_signatures = with_struct_fields(
        candidates, when(has_hot_bucket, let(split("line", ""), compute_signatures))
    )
    is_hot = isnotnull("crowd")
    sub_buckets = transform(
        "classes", lambda class_hash: xxhash64("bucket", class_hash)
    )
    entries = with_signatures.select("*", inline("meetings")).withColumns(
        {
            "parts": when(is_hot, sub_buckets).otherwise(array("bucket")),
            "parity": when(is_hot, col("parity")).otherwise(0),
        }
    )
    passthrough_columns = ("line_id", "place", "line", "indexed", "parity")
    exploded = entries.select(
        *passthrough_columns, "parts", posexplode("parts").alias("n", "bucket")
    )
    return exploded.select(
        *passthrough_columns,
        "bucket",
        F.slice("parts", 1, col("n")).alias("buckets_before"),
    )


def _with_hot_bucket_size(entries: DataFrame, crowded_bucket: int) -> DataFrame:
    """Add ``crowd``: the size of the entry's bucket if it exceeds ``crowded_bucket``, else null."""
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("crowd"))
    hot_buckets = materialize(bucket_sizes.where(col("crowd") > crowded_bucket))
    return lookup_join(entries, hot_buckets, ["bucket"], "left")


def _rewrite_text(text_column: str, dedup_result: Column) -> Column:
    retained_indices = coalesce(dedup_result["kept"], array())
    n_near = coalesce(dedup_result["n_near"], lit(0))

    def build_result(lines: Column, blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
        )
        n_lines = coalesce(array_size(lines) - array_size(blank_indices), lit(0)).cast(
            "long"
        )
        return struct(
            array_join(output_lines, "\n").alias(text_column),
            n_lines.alias("n_lines"),
            (n_lines - array_size(retained_indices) - n_near).alias("n_copied_lines"),
            n_near.alias("n_near_lines"),
        )

    def rewrite_preserving_blanks(lines: Column) -> Column:
        indices = transform(lines, lambda line, i: when(_is_blank(line), i))
        return let(
            array_compact(indices),
            lambda blank_indices: build_result(lines, blank_indices),
        )

    return let(split(text_column, "\n"), rewrite_preserving_blanks)
