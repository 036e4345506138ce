"""Byte pair encoding of pre-tokenized pieces: repeatedly merge the lowest-ranked adjacent pair."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import flatten_bytes, sizes_to_offsets

_NO_RANK = 2**31 - 1
_CACHED_PIECES = 1 << 16
_LONGEST_SHORT_PIECE = 64
_ID_LISTS = pa.list_(pa.int32())


class PairMerger:
    """Batch BPE encoder that caches the token ids of the most frequent pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._byte_pair_ranks = np.array(
            [ranks.get(n.to_bytes(2), _NO_RANK) for n in range(1 << 16)]
        )
        merge_rules = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merge_rules, (2**63 - 1, _NO_RANK)]
        ).T.copy()

        # A piece in the vocabulary must encode to one token, so pin those that merging can't reach.
        tokens = pa.array(ranks, pa.large_binary())
        self._cached = tokens.filter(pc.greater(self._merge(tokens).value_lengths(), 1))
        self._cached_ids = pa.array(
            [[ranks[t]] for t in self._cached.to_pylist()], _ID_LISTS
        )
        self._recent_uses = np.full(len(self._cached), np.inf)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, merging only distinct, uncached pieces."""
        encoded = pc.dictionary_encode(pa.concat_arrays([self._cached, pieces]))
        codes = encoded.indices[len(self._cached) :]
        unique_pieces = encoded.dictionary
        ids = pa.concat_arrays(
            [self._cached_ids, self._merge(unique_pieces[len(self._cached) :])]
        )

        frequencies = np.bincount(codes, minlength=len(unique_pieces)).astype(float)
        frequencies[: len(self._cached)] += 0.9 * self._recent_uses
        to_cache = np.flatnonzero(_is_short(unique_pieces) | np.isinf(frequencies))
        if len(to_cache) > _CACHED_PIECES:
            to_cache = to_cache[
                np.argpartition(frequencies[to_cache], -_CACHED_PIECES)[
                    -_CACHED_PIECES:
                ]
            ]
        self._cached, self._cached_ids = unique_pieces.take(to_cache), ids.take(
            to_cache
        )
        self._recent_uses = frequencies[to_cache]
        return ids.take(codes)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_short = _is_short(pieces)
        short_ids = self._merge_together(pieces.filter(is_short))
        long_ids = pa.array(
            map(self._merge_alone, pieces.filter(~is_short).to_pylist()), _ID_LISTS
        )
        indices = (
            np.where(
                is_short, np.cumsum(is_short), len(short_ids) + np.cumsum(~is_short)
            )
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def _merge_together(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in vectorized passes, each applying one merge per unfinished piece.

        ``ids`` holds each token's id and ``ranks`` its merge rank with the next token, both indexed
        by the token's start offset. ``active`` lists those offsets for the unfinished pieces.
        """
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids.take(data)
        ranks = self._byte_pair_ranks.take(
            data.astype(np.uint16) << 8 | np.roll(data, -1)
        )
        ranks[offsets[1:] - 1] = _NO_RANK
        active = np.arange(len(data))
        sizes = np.diff(offsets)
        while sizes.size:
            bounds = sizes_to_offsets(sizes)
            best_pairs = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), bounds[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_RANK
            idx = best_pairs[has_merge] & 0xFFFFFFFF
            merged = active[idx]
            ids[merged], ids[active[idx + 1]], ranks[merged] = (
                ranks[merged],
                -1,
                _NO_RANK,
            )
            with_prev = idx[idx > bounds[:-1][has_merge]]
            with_next = idx[idx + 2 < bounds[1:][has_merge]]
            left = active[np.concatenate([with_prev - 1, with_next])]
            right = active[np.concatenate([with_prev, with_next + 2])]
            ranks[left] = self._rank_of(ids[left], ids[right])
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[idx + 1] = False
            active = active[keep_mask]
            sizes = sizes[has_merge] - 1
        is_token = ids >= 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], ids[is_token].astype(np.int32)
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Encode one long piece in O(n log n) time using a heap of candidate pairs.

        ``ends`` maps each current token's start offset to its end, and ``starts`` is the inverse.
        """
        ranks, size = self._ranks, len(piece)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = (
            (ranks.get(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if (
                start > 0
                and (rank := ranks.get(piece[starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def _is_short(pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(pieces).to_numpy() <= _LONGEST_SHORT_PIECE
