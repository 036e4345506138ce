"""An incremental index of byte strings, stored as a log-structured set of suffix arrays.

Appending text to a suffix array is expensive, so each batch gets its own array and arrays of
similar size are merged (the logarithmic method of Bentley and Saxe, 1980). There are O(log n)
levels to scan, and each suffix is moved O(log n) times in total.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.batches import run_starts

_SCAN_BATCH_SIZE = 2048


class _Level(NamedTuple):
    text: np.ndarray
    suffixes: np.ndarray


class SuffixLevels:
    """A set of ``depth``-byte strings, stored as suffixes sorted by their first ``depth`` bytes.

    Each string is stored once, in a single level, as an offset into that level's text.
    """

    def __init__(self, depth: int):
        self._depth = depth
        self._levels: list[_Level] = []

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes in each level, from the oldest to the newest."""
        return [len(level.suffixes) for level in self._levels]

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Insert the strings at ``starts`` in order and return a mask of the first occurrences."""
        prefixes = self._prefixes(text)[starts]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        is_new = run_starts(prefixes)
        for level in self._levels:
            is_new &= ~self._merge_scan(level, prefixes)[1]
        self._push(_Level(text, starts[order[is_new]]))
        is_new_in_input_order = np.empty_like(is_new)
        is_new_in_input_order[order] = is_new
        return is_new_in_input_order

    def _prefixes(self, text: np.ndarray) -> np.ndarray:
        """Return a view of the first ``depth`` bytes of every suffix that is at least that long."""
        return np.ndarray(
            len(text) - self._depth + 1, f"S{self._depth}", text, strides=(1,)
        )

    def _merge_scan(
        self, level: _Level, sorted_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted key's insertion index in ``level`` and whether it is already there."""
        ranks = np.full(len(sorted_keys), len(level.suffixes))
        found = np.zeros(len(sorted_keys), bool)
        prefixes, cursor = self._prefixes(level.text), 0
        for block_start in range(0, len(level.suffixes), _SCAN_BATCH_SIZE):
            if cursor == len(sorted_keys):
                break
            block = prefixes[
                level.suffixes[block_start : block_start + _SCAN_BATCH_SIZE]
            ]
            key_slice = slice(
                cursor, np.searchsorted(sorted_keys, block[-1:], "right")[0]
            )
            positions = np.searchsorted(block, sorted_keys[key_slice])
            ranks[key_slice], found[key_slice] = (
                block_start + positions,
                block[positions] == sorted_keys[key_slice],
            )
            cursor = key_slice.stop
        return ranks, found

    def _push(self, level: _Level) -> None:
        if len(level.suffixes):
            while self._levels and len(self._levels[-1].suffixes) < 1.5 * len(
                level.suffixes
            ):
                level = self._merged(self._levels.pop(), level)
            self._levels.append(level)

    def _merged(self, older: _Level, newer: _Level) -> _Level:
        ranks = []
        cursor = 0
        batch_size = 16 * _SCAN_BATCH_SIZE
        for start in range(0, len(newer.suffixes), batch_size):
            sorted_keys = self._prefixes(newer.text)[
                newer.suffixes[start : start + batch_size]
            ]
            remaining = _Level(older.text, older.suffixes[cursor:])
            ranks.append(cursor + self._merge_scan(remaining, sorted_keys)[0])
            cursor = ranks[-1][-1]
        suffixes = np.insert(
            older.suffixes, np.concatenate(ranks), newer.suffixes + len(older.text)
        )
        return _Level(np.concatenate([older.text, newer.text]), suffixes)
