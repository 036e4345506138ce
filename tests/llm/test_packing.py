import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql.functions import lit, size

from starloom.llm import (
    assemble_sequences,
    encode_documents,
    pack_documents,
    queries,
    sequence_costs,
)
from starloom.llm.packing import SEQUENCE_LENGTHS, best_fit
from starloom.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def make_token_counts_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, n_tokens long")


def assert_valid_packing(layout, token_counts, sequence_lengths):
    """Validate a packing layout and return its fill ratio.

    Each token must occupy exactly one slot, with no gaps or overlaps, and each sequence must
    use the shortest length that fits its tokens.
    """
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for row in layout:
        spans_by_doc[row.doc_id].append((row.token_start, row.n_tokens))
        if row.n_tokens:
            sequence_key = (row.sequence_id, row.sequence_length)
            spans_by_sequence[sequence_key].append((row.sequence_offset, row.n_tokens))

    def sum_contiguous_spans(spans):
        starts, counts = zip(*sorted(spans))
        assert list(starts) == list(accumulate(counts, initial=0))[:-1]
        return sum(counts)

    assert {
        doc_id: sum_contiguous_spans(spans) for doc_id, spans in spans_by_doc.items()
    } == token_counts
    assert all(
        len(spans_by_doc[doc_id]) == 1
        for doc_id in token_counts
        if token_counts[doc_id] <= max(sequence_lengths)
    )
    assert len({sequence_id for sequence_id, _ in spans_by_sequence}) == len(
        spans_by_sequence
    )
    for (_, length), spans in spans_by_sequence.items():
        assert length == min(
            candidate
            for candidate in sequence_lengths
            if candidate >= sum_contiguous_spans(spans)
        )
    return sum(token_counts.values()) / sum(length for _, length in spans_by_sequence)


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit([7, 5, 4, 1], {10: 1}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 5),
        (1, 10, 9),
    ]


def test_best_fit_selects_sequence_length_by_cost():
    assert best_fit([4, 4, 4, 4], {4: 4, 16: 15}) == [
        (0, 16, offset) for offset in (0, 4, 8, 12)
    ]
    assert best_fit([4, 4, 4, 4], {4: 4, 16: 17}) == [
        (sequence_id, 4, 0) for sequence_id in range(4)
    ]
    assert best_fit([4, 4], {4: 4, 16: 15}) == [(0, 4, 0), (1, 4, 0)]


def test_best_fit_shrinks_underfilled_sequences():
    assert best_fit([6, 6], {6: 6, 10: 7}) == [(0, 6, 0), (1, 6, 0)]


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    token_counts = {
        doc_id: int(rng.lognormvariate(6.3, 1.2)) for doc_id in range(3000)
    } | {-1: 1_000_000}
    docs = make_token_counts_df(spark, token_counts.items())
    layout = pack_documents(docs.repartition(5), pieces_per_shard=500).collect()
    assert assert_valid_packing(layout, token_counts, SEQUENCE_LENGTHS) > 0.99
    assert set(pack_documents(docs.coalesce(1), pieces_per_shard=500).collect()) == set(
        layout
    )


def test_handles_edge_case_token_counts_and_ids_column_collisions_and_empty_input(
    spark,
):
    docs = make_token_counts_df(
        spark, [(1, None), (2, 0), (3, -5), (None, 3), (4, 4), (4, 4)]
    )
    docs = docs.withColumns(
        {name: lit("old") for name in ("size", "shard", "sequence_id")}
    )
    assert collect_sorted_rows(pack_documents(docs, {8: 1})) == [
        (None, 0, 0, 3, 1, 8, 0),
        *((doc_id, 0, 0, 0, None, None, None) for doc_id in (1, 2, 3)),
        (4, 0, 0, 4, 0, 8, 0),
        (4, 0, 0, 4, 0, 8, 4),
    ]
    assert pack_documents(docs.limit(0)).collect() == []


def test_documents_round_trip_through_assembled_sequences(spark, tokenizer):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n, 4 * n) for n in range(15))]
    )
    encoded = encode_documents(docs, tokenizer).withColumn(
        "n_tokens", size("token_ids")
    )
    layout = pack_documents(encoded, sequence_costs((32, 64)))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(layout, encoded, -1).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in sorted(layout.where("n_tokens > 0").collect()):
        sequence = sequences[chunk.sequence_id]
        end = chunk.sequence_offset + chunk.n_tokens
        assert (chunk.doc_id, end) in zip(sequence.doc_ids, sequence.piece_ends)
        assert (
            sequence.token_ids.count(-1)
            == chunk.sequence_length - sequence.piece_ends[-1]
        )
        reconstructed[chunk.doc_id] += sequence.token_ids[chunk.sequence_offset : end]
    assert reconstructed == {
        row.doc_id: row.token_ids for row in encoded.collect() if row.token_ids
    }


def test_query_packs_every_token_in_corpus(spark, corpus_dir, tokenizer):
    encoded = encode_documents(
        queries.corpus_table(spark, corpus_dir, "documents"), tokenizer
    )
    token_counts = dict(encoded.select("doc_id", size("token_ids")).collect())
    layout = queries.sequence_packing(spark, corpus_dir).collect()
    assert assert_valid_packing(layout, token_counts, SEQUENCE_LENGTHS) > 0.98
