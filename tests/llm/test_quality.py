import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from starloom.llm import QualityRules, assess_quality, queries
from starloom.llm.quality import lcp_array, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_query_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def compute_expected_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n_repeat_words = len(find_repeated_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        "covered_fraction": sum(
            len(words[i]) for i in find_repeated_positions(words, 5)
        )
        / max(1, sum(map(len, words))),
    }


def assert_metrics_match(result, texts):
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, expected, words = (
            result[doc_id],
            compute_expected_metrics(text),
            WORD.findall(text or ""),
        )
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)
        assert row.longest_repeat == 0 or find_repeated_positions(
            words, row.longest_repeat
        )
        assert not find_repeated_positions(words, row.longest_repeat + 1)


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_order = suffix_array(np.array(symbols))
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == [0, *expected_lcp]


def test_metrics_match_brute_force_ngram_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a | b\n \n \na | b\na | b\r",
        *(generate_text(n, 40 * n, n + 1) for n in range(12)),
    ]
    assert_metrics_match(
        collect_by_id(assess_quality(documents(spark, texts))), dict(enumerate(texts))
    )


def test_query_computes_metrics_for_entire_corpus(spark, corpus_dir):
    assert_metrics_match(
        collect_by_id(queries.quality_rules(spark, corpus_dir)),
        read_document_texts(corpus_dir),
    )


def test_each_rule_rejects_violating_documents(spark):
    repeated_phrase = generate_text(1, 22)
    texts = [
        generate_text(2, 50),
        generate_text(2, 49),
        f"{repeated_phrase} {repeated_phrase} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 50)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(4, 500)} {repeated_phrase}",
    ]
    result = collect_by_id(
        assess_quality(documents(spark, texts), QualityRules(max_repeat_words=21))
    )
    assert [
        (result[doc_id].kept, result[doc_id].failed_rule) for doc_id in range(5)
    ] == [
        (True, None),
        (False, "too_short"),
        (False, "repeated_windows"),
        (False, "covered_fraction"),
        (False, "longest_repeat"),
    ]


def test_long_texts_are_assessed_without_truncation(spark):
    texts = [
        "x " * 600_000,
        f"{generate_text(1, 300)} {generate_text(2, 300_000, 10**9)} {generate_text(1, 300)}",
    ]
    result = collect_by_id(assess_quality(documents(spark, texts, 1)).drop("text"))
    assert (result[0].longest_repeat, result[1].longest_repeat) == (599_999, 300)


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [(None, generate_text(1, 60))] * 2).withColumns(
        {"KEPT": lit("old"), "result": lit(1), "a.b": lit(2)}
    )
    rows = assess_quality(docs).collect()
    actual = [(row.doc_id, row.kept, row.result, row["a.b"]) for row in rows]
    assert actual == [(None, True, 1, 2)] * 2
    assert assess_quality(docs.limit(0)).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.range(1).select(unhex(lit("61FF2062")).cast("string").alias("text"))
    assert assess_quality(docs).select("n_words", "word_chars").first() == (2, 3)


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, corpus_dir):
    plan = get_query_plan(queries.quality_rules(spark, corpus_dir).where("kept"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
