import hashlib
import random
import re
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import dedup_substrings, queries
from starloom.llm.seeds import seeded_runs
from starloom.llm.suffix_levels import SuffixLevels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(texts, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
            seen.add(data[start : start + window_size])
        results[doc_id] = (
            [m.span() for m in re.finditer(b"\0+", keep_mask)],
            bytes(compress(data, keep_mask)),
        )
    return results


def test_suffix_index_detects_duplicates_and_bounds_level_count():
    rng = np.random.default_rng(1)
    index = SuffixLevels(9)
    seen = set()
    for _ in range(45):
        text = rng.choice(np.array([0, 1, 200, 255], np.uint8), 4000)
        starts = rng.permutation(len(text) - 8)[:3000]
        expected = []
        for start in starts:
            expected.append(text[start : start + 9].tobytes() not in seen)
            seen.add(text[start : start + 9].tobytes())
        assert index.add(text, starts).tolist() == expected
        assert sum(index.level_sizes) == len(seen)
        assert all(older >= 1.5 * newer for older, newer in pairwise(index.level_sizes))


@given(
    st.lists(st.text("ab", max_size=90), max_size=5), st.sampled_from([8, 9, 12, 20])
)
def test_runs_cover_each_window_once_and_equal_windows_share_seed(texts, window_size):
    seed_by_window = {}
    for text, runs in zip(
        texts, seeded_runs(pa.array(texts, pa.string()), window_size).to_pylist()
    ):
        seeded_offsets = [
            (run["start"] + n, run["seed"])
            for run in runs
            for n in range(run["windows"])
        ]
        assert [start for start, _ in seeded_offsets] == list(
            range(len(text) - window_size + 1)
        )
        for start, seed in seeded_offsets:
            window = text[start : start + window_size]
            if seed is None:
                assert text.find(window) < start
            else:
                assert seed_by_window.setdefault(window, seed) == seed


@pytest.mark.parametrize(
    ("size", "shard_suffixes"), [(8, 1 << 22), (24, 200), (100, 1000)]
)
def test_dedup_substrings_matches_brute_force(
    spark, as_large_tables, size, shard_suffixes
):
    rng = random.Random(size)
    source_texts = [generate_text(n, 60, 9) for n in range(4)] + [
        "é😀\0" * 50,
        "ab" * 120,
        "z" * 230,
    ]

    def sample_substring():
        source = rng.choice(source_texts)
        start = rng.randrange(len(source) // 2)
        return source[start : start + rng.choice([size - 1, size, size + 1, 3 * size])]

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(sample_substring() for _ in range(rng.randint(1, 4)))
            for _ in range(120)
        ),
    ]
    result = collect_by_id(
        dedup_substrings(documents(spark, texts), size, shard_suffixes)
    )
    actual = {
        doc_id: (row.removed_spans, row.kept_bytes) for doc_id, row in result.items()
    }
    assert actual == brute_force_substring_dedup(dict(enumerate(texts)), size)


def test_query_hashes_retained_bytes(spark, corpus_dir):
    texts = read_document_texts(corpus_dir)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_substring_dedup(
            texts, 100
        ).items()
        for n_bytes in [len(texts[doc_id].encode())]
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(queries.substring_dedup(spark, corpus_dir)) == expected


def test_handles_long_texts_null_ids_duplicate_rows_and_column_collisions(spark):
    long_text = generate_text(1, 30_000, 10**9)
    short_text = generate_text(2, 40)
    rows = [
        (None, short_text),
        (1, short_text),
        (1, short_text),
        (2, long_text + long_text),
        (3, "a" * 2_000_000),
    ]
    docs = documents(spark, rows).withColumns({"verdict": lit(1), "Kept_Bytes": lit(2)})
    assert collect_sorted_rows(
        dedup_substrings(docs), "doc_id", "kept_bytes", "verdict"
    ) == [
        (None, b"", 1),
        (1, short_text.encode(), 1),
        (1, short_text.encode(), 1),
        (2, long_text.encode(), 1),
        (3, b"a", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
