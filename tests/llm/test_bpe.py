import base64
import hashlib
import os
import random
import struct
import sys
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import Tokenizer, encode_documents, pair_merging, queries
from starloom.llm.batches import unflatten_bytes, flatten_bytes
from starloom.llm.bpe import DEFAULT_RANKS
from starloom.llm.pretokenizer import piece_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  \n\t\xa0\x1cstrevmldS7½.é😀"


def build_reference_encoding(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return (
        tiktoken.Encoding(
            name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ),
        ranks,
    )


@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=25), max_size=6))
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert unflatten_bytes(data, piece_offsets(data, offsets)).to_pylist() == expected


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng, (reference, _) = random.Random(1), build_reference_encoding(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 64,
        "a" * 65,
        "=" * 5000,
        generate_text(1, 250_000),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(300)]
    texts += ["".join(rng.choices("etaoinsh", k=size)) for size in range(1, 150)]
    tokenizer = Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], name))
    encoded_df = encode_documents(documents(spark, texts), tokenizer)
    for row in (
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
        .toArrow()
        .to_pylist()
    ):
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        token_lengths = map(len, reference.decode_tokens_bytes(row["token_ids"]))
        assert row["token_offsets"] == list(accumulate(token_lengths, initial=0))[:-1]


def test_character_classes_match_tiktoken_for_all_code_points():
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        reference = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        data, offsets = flatten_bytes(pa.array([prefix + char for char in chars]))
        boundaries = set(piece_offsets(data, offsets).tolist())
        same_class = [
            char
            for char, start in zip(chars, offsets.tolist())
            if start + 1 not in boundaries
        ]
        assert (
            "".join(same_class)
            == bytes(reference.encode_ordinary("".join(chars))).decode()
        )


def test_cache_overflow_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pair_merging, "_CACHED_PIECES", 5)
    reference, ranks = build_reference_encoding(DEFAULT_RANKS)
    merger = pair_merging.PairMerger(ranks)
    rng = random.Random(2)
    for _ in range(20):
        words = ["".join(rng.choices("the", k=3)) for _ in range(30)]
        ids = merger.encode(pa.array(words, pa.large_binary())).to_pylist()
        assert ids == [reference.encode_ordinary(word) for word in words]


def test_whole_piece_matches_token_unreachable_by_merges():
    merger = pair_merging.PairMerger(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    pieces = pa.array([b"abc", b"abcd"], pa.large_binary())
    assert merger.encode(pieces).to_pylist() == [[256], list(b"abcd")]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(b"YQ== 0\n")


def test_handles_column_collisions_duplicates_null_arrays_and_empty_input(
    spark, tokenizer
):
    docs_df = documents(spark, [(None, "hello world")] * 2).withColumn(
        "Token_IDs", lit("old")
    )
    encoded_df = encode_documents(docs_df, tokenizer)
    decoded_null = tokenizer.decode(lit(None).cast("array<int>"))
    rows = encoded_df.select(
        "token_offsets", tokenizer.count("text"), decoded_null
    ).collect()
    assert rows == [([0, 5], 2, b"")] * 2
    assert encode_documents(docs_df.limit(0), tokenizer).collect() == []


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, corpus_dir):
    reference = build_reference_encoding(DEFAULT_RANKS)[0]
    texts = read_document_texts(corpus_dir)
    result = collect_by_id(queries.bpe_round_trip(spark, corpus_dir))
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = reference.encode_ordinary(text)
        contents = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        assert result[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )
