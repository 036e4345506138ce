import random
import re

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from starloom.llm import drop_near_duplicates, queries, simhash_groups
from starloom.llm.simhash import link_fingerprints
from starloom.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import collect_sorted_rows


def simhash(text, shingle_words=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(words[i : i + shingle_words]), 42):064b}"
        for i in starts
    ]
    return sum(
        (2 * votes.count("1") > len(hash_bits)) << 63 - bit
        for bit, votes in enumerate(zip(*hash_bits))
    )


def compute_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_simhash(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords ",
        "ÉA éa b c",
        generate_text(1, 70_000),
    ]
    result = collect_by_id(
        simhash_groups(documents(spark, texts, 1), shingle_words=width)
    )
    actual = [result[doc_id].fingerprint for doc_id in range(len(texts))]
    assert actual == [to_signed_int64(simhash(text, width)) for text in texts]
    assert [result[doc_id].component_id for doc_id in (1, 2, 7, 9)] == [0, 0, 6, 8]


@pytest.mark.parametrize(
    ("distance", "variants_per_cell"),
    [(0, 10**6), (1, 10**6), (2, 10**6), (3, 20_000), (4, 10**6)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, variants_per_cell
):
    rng, values = random.Random(distance), {0, 2**64 - 1}
    for num_flips, num_variants in [
        (1, 40),
        *((rng.randint(1, 5), 2) for _ in range(60)),
    ]:
        base_hash = rng.getrandbits(64)
        variants = (
            base_hash ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for _ in range(num_variants)
        )
        values |= {base_hash, *variants}
    fingerprints = {to_signed_int64(value): value for value in values}
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(df, distance, variants_per_cell).collect()
    assert compute_component_labels(fingerprints, edges) == compute_component_labels(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_query_groups_near_duplicates_across_corpus(spark, corpus_dir):
    fingerprints = {
        doc_id: simhash(text)
        for doc_id, text in read_document_texts(corpus_dir).items()
    }
    component_ids = compute_component_labels(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    assert len(set(component_ids.values())) < len(component_ids)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert (
        collect_sorted_rows(queries.simhash_near_duplicates(spark, corpus_dir))
        == expected
    )


def test_keeps_one_row_per_group_with_null_ids_duplicate_rows_and_column_collisions(
    spark,
):
    a = generate_text(1, 4000)
    b = generate_text(2, 50)
    c = generate_text(3, 50)
    rows = [
        (9, a),
        (5, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows).withColumns({"leader": lit(1), "fingerprint": lit(2)})
    expected = [(None, c), (3, None), (5, a + " more"), (7, b)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, 1, 2) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
