import random

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from starloom.llm import dedup_lines, queries
from starloom.llm.documents import WHITE_SPACE
from starloom.llm.edit_distance import within_edits
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_query_plan, collect_sorted_rows


def apply_random_edits(rng, line, num_edits, alphabet="abé😀 "):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left, right, max_edits):
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    offsets = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in offsets
    )


def brute_force_line_dedup(texts, max_edits, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        n_lines = 0
        n_exact_duplicates = 0
        n_near_duplicates = 0
        for line in (text or "").split("\n"):
            if not line.strip(WHITE_SPACE):
                retained_lines.append(line)
                continue
            candidates = (
                previous
                for previous in seen
                if min(len(previous), len(line)) >= min_length
            )
            if line in seen:
                n_exact_duplicates += 1
            elif any(
                is_within_edit_distance(line, previous, max_edits)
                for previous in candidates
            ):
                n_near_duplicates += 1
            else:
                retained_lines.append(line)
            seen.add(line)
            n_lines += 1
        results[doc_id] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            n_exact_duplicates,
            n_near_duplicates,
        )
    return results


def test_within_edits_matches_levenshtein(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("abé😀 ", k=rng.choice([0, 1, 3, 8, 40, 150])))
        for _ in range(2500)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.choice([0, 1, 2, 3, 4, 9, 45])))
        for line in lines
    ]
    limits = (0, 1, 2, 3, 7, 30)
    predicates = [within_edits(col("a"), col("b"), limit) for limit in limits]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string").repartition(4)
    for distance, *actual in pairs_df.select(
        levenshtein("a", "b"), *predicates
    ).collect():
        assert actual == [distance <= limit for limit in limits]


@pytest.mark.parametrize(
    ("max_edits", "crowded_bucket"), [(0, 64), (1, 64), (2, 2), (3, 4)]
)
def test_dedup_lines_matches_brute_force(
    spark, as_large_tables, max_edits, crowded_bucket
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=size)) for size in (4, 7, 8, 9, 13, 20, 33, 70)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(360)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)),
    ]
    result = dedup_lines(documents(spark, texts), max_edits, 8, crowded_bucket)
    assert collect_by_id(result) == brute_force_line_dedup(
        dict(enumerate(texts)), max_edits, 8
    )


def test_templated_lines_in_skewed_bucket_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        f"Posted by a member of the forum, number {rng.randrange(10**6)}"
        for _ in range(700)
    ]
    result = dedup_lines(documents(spark, texts), crowded_bucket=2)
    assert collect_by_id(result) == brute_force_line_dedup(
        dict(enumerate(texts)), 2, 20
    )


def test_query_deduplicates_corpus_without_python_udfs_or_cross_joins(
    spark, corpus_dir, written_plans
):
    result = queries.line_dedup(spark, corpus_dir)
    assert collect_by_id(result) == brute_force_line_dedup(
        read_document_texts(corpus_dir), 2, 20
    )
    for plan in [*written_plans, get_query_plan(result)]:
        assert not any(
            node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )


def test_handles_long_lines_null_ids_duplicate_rows_and_column_collisions(spark):
    long_line = generate_text(1, 40_000)
    rows = [
        (None, "b\nc"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, long_line),
        (4, f"x{long_line}y\n\na"),
        (4, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"verdict": lit(1), "doc": lit(2), "N_Lines": lit("old")}
    )
    assert collect_sorted_rows(
        dedup_lines(docs), "doc_id", "text", "n_lines", "verdict", "doc"
    ) == [
        (None, "c", 2, 1, 2),
        (2, "a\nb", 2, 1, 2),
        (2, "a\nb", 2, 1, 2),
        (3, long_line, 1, 1, 2),
        (4, None, 0, 1, 2),
        (4, "", 2, 1, 2),
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_near_length"):
        dedup_lines(documents(spark, []), max_edits=3, min_near_length=3)
