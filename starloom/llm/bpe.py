"""Byte-level byte-pair encoding and decoding by a given table of ranks.

The pieces of many texts are found at once. Only the distinct ones are looked up, in a cache that
lives as long as the Python worker, and only those new to it are merged. There is no shuffle.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from starloom.llm.batches import (
    batch_function,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
)
from starloom.llm.documents import sanitize_text, with_struct_fields
from starloom.llm.pair_merging import PairMerger
from starloom.llm.pretokenizer import piece_offsets

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"


class Tokenizer:
    """Column functions for one vocabulary. There are no special tokens: all text is ordinary.

    ``ranks`` is the content of a rank file, whose lines hold a token in base64 and its rank, which
    is also its id. It is sent along with the tasks, so the executors don't need the file.
    """

    def __init__(self, ranks: bytes):
        _load_vocabulary(ranks)
        self._ranks = ranks

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Tokenizer:
        """Read a rank file, by default ``DEFAULT_RANKS`` in the folder ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a rank file, or set TOKENIZER_DIR to the folder that has one"
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """A struct of ``token_ids`` and ``token_offsets``, the byte at which each token starts."""
        returns = "token_ids array<int>, token_offsets array<int>"
        return batch_function(partial(_encode, self._ranks), returns)(
            sanitize_text(text)
        )

    def count(self, text: Column | str) -> Column:
        """The number of tokens, without sending them back from the workers."""
        return batch_function(partial(_count_tokens, self._ranks), "long")(
            sanitize_text(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """The bytes of the tokens. A null list is empty, and an unknown id is an error."""
        return batch_function(partial(_decode, self._ranks), "binary")(token_ids)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte at which each token starts.

    So any run of tokens decodes to the text's bytes between two offsets. A null or empty text has
    no tokens. Texts and words of any length are encoded whole. Each row is encoded alone, repeated
    or not. Columns with these names are replaced; others stay.
    """
    return with_struct_fields(docs, tokenizer.encode(text_column))


def ids_as_bytes(token_ids: Column | str) -> Column:
    """Ids as little-endian unsigned 32-bit integers, as trainers read them. Null is empty."""
    return batch_function(_ids_as_bytes, "binary")(token_ids)


class _Vocabulary:
    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._merger = PairMerger(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary())
        self.token_sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts laid end to end, and the offsets of the texts in them."""
        cuts = piece_offsets(data, text_offsets)
        ids = self._merger.encode(unflatten_bytes(data, cuts))
        return (
            ids.flatten().to_numpy(),
            _list_offsets(ids)[np.searchsorted(cuts, text_offsets)],
        )


@lru_cache(maxsize=2)
def _load_vocabulary(rank_file: bytes) -> _Vocabulary:
    return _Vocabulary(rank_file)


def _encode(rank_file: bytes, texts: pa.Array) -> dict[str, pa.Array]:
    vocabulary, (data, text_offsets) = _load_vocabulary(rank_file), flatten_bytes(texts)
    ids, offsets = vocabulary.encode(data, text_offsets)
    places = sizes_to_offsets(vocabulary.token_sizes.take(ids))[:-1]
    places -= np.repeat(text_offsets[:-1], np.diff(offsets))
    return {
        "token_ids": pa.ListArray.from_arrays(offsets, ids),
        "token_offsets": pa.ListArray.from_arrays(offsets, places.astype(np.int32)),
    }


def _count_tokens(rank_file: bytes, texts: pa.Array) -> np.ndarray:
    return np.diff(_load_vocabulary(rank_file).encode(*flatten_bytes(texts))[1])


def _decode(rank_file: bytes, token_ids: pa.Array) -> pa.Array:
    tokens = _load_vocabulary(rank_file).tokens.take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    data, offsets = flatten_bytes(tokens)
    return unflatten_bytes(data, offsets[_list_offsets(token_ids)])


def _ids_as_bytes(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().to_numpy().astype("<u4")
    return unflatten_bytes(ids.view(np.uint8), ids.itemsize * _list_offsets(token_ids))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
