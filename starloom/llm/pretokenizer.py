r"""Pre-tokenize text into pieces for BPE merging, without a regex engine.

The pieces are the matches of the standard byte-level BPE pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that accounts for the pattern's lookahead. Each class
defines a transition function of a small finite automaton. Function composition is associative, so a
prefix scan computes the state at every position in a few dozen array operations, with no
per-character loop.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import unflatten_bytes

# The code points with Unicode's White_Space property, as inclusive ranges.
_WHITE_SPACE = (
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
# Suffixes that form a separate piece together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LAST_SPACE = 4  # U+0020 followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_CONTRACTION = 6  # apostrophe before a one-letter contraction suffix
    LONG_CONTRACTION = 7  # apostrophe before a two-letter contraction suffix


class _State(IntEnum):
    CLOSED = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    BLANKS = 4
    LEADING_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATE_BY_CLASS = {
    _CharClass.LETTER: _State.LETTERS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.OTHER: _State.OTHERS,
    _CharClass.BLANK: _State.BLANKS,
    _CharClass.LAST_SPACE: _State.LEADING_SPACE,
    _CharClass.LAST_BLANK: _State.CLOSED,
    _CharClass.SHORT_CONTRACTION: _State.ONE_TO_GO,
    _CharClass.LONG_CONTRACTION: _State.TWO_TO_GO,
}


class _Automaton(NamedTuple):
    """Lookup tables over the ids of all transition functions that class sequences can produce."""

    of_class: np.ndarray
    of_first_class: (
        np.ndarray
    )  # transition at the start of a text, ignoring the previous state
    composed: np.ndarray  # indexed by [earlier transition, later transition]
    opens_piece: np.ndarray  # indexed by [prefix transition, next class]


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each piece's byte offset in concatenated UTF-8 texts, plus the final end offset."""
    if not len(data):
        return np.zeros(1, np.int64)
    automaton = _build_automaton()
    char_offsets = _char_offsets(data)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = _classify(code_points, is_text_start)

    transitions = automaton.of_class.take(classes)
    text_starts = np.flatnonzero(is_text_start[:-1])
    transitions[text_starts] = automaton.of_first_class[classes[text_starts]]
    prefixes = _prefix_scan(transitions, automaton.composed)

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= _look_up(automaton.opens_piece, prefixes[:-1], classes[1:])
    return char_offsets[np.flatnonzero(is_piece_start)]


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    classes = _base_char_classes().take(code_points)
    is_whitespace = classes == _CharClass.BLANK.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _CharClass.LAST_SPACE, _CharClass.LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
    return classes


def _prefix_scan(transitions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compose every prefix of transitions in linear time by recursing on adjacent pairs."""
    if len(transitions) < 2:
        return transitions
    pairs = _prefix_scan(
        _look_up(composed, transitions[:-1:2], transitions[1::2]), composed
    )
    prefixes = transitions.copy()
    prefixes[1::2] = pairs
    prefixes[2::2] = _look_up(
        composed, pairs[: (len(transitions) - 1) // 2], transitions[2::2]
    )
    return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]``, several times faster than advanced indexing."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _step(state: _State, symbol: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if (state, symbol) == (_State.TWO_TO_GO, _CharClass.LETTER):
        return _State.ONE_TO_GO, False
    if (state, symbol) == (_State.ONE_TO_GO, _CharClass.LETTER):
        return _State.CLOSED, False
    if symbol in (_CharClass.BLANK, _CharClass.LAST_SPACE, _CharClass.LAST_BLANK):
        return _START_STATE_BY_CLASS[symbol], (state, symbol) != (
            _State.BLANKS,
            _CharClass.BLANK,
        )
    run_state = (
        _START_STATE_BY_CLASS[symbol]
        if symbol in (_CharClass.LETTER, _CharClass.NUMBER)
        else _State.OTHERS
    )
    return (
        (run_state, False)
        if state in (run_state, _State.LEADING_SPACE)
        else (_START_STATE_BY_CLASS[symbol], True)
    )


@cache
def _build_automaton() -> _Automaton:
    def compose(
        earlier: tuple[_State, ...], later: tuple[_State, ...]
    ) -> tuple[_State, ...]:
        return tuple(later[state] for state in earlier)

    transitions = [
        tuple(_step(state, symbol)[0] for state in _State) for symbol in _CharClass
    ]
    start_transitions = [
        (_START_STATE_BY_CLASS[symbol],) * len(_State) for symbol in _CharClass
    ]
    closure = {*transitions, *start_transitions}
    while (
        new_transitions := {compose(a, b) for a in closure for b in closure} - closure
    ):
        closure |= new_transitions
    ids = {transition: index for index, transition in enumerate(sorted(closure))}
    return _Automaton(
        np.array([ids[transition] for transition in transitions], np.uint8),
        np.array([ids[transition] for transition in start_transitions], np.uint8),
        np.array([[ids[compose(a, b)] for b in ids] for a in ids], np.uint8),
        np.array(
            [[_step(f[_State.CLOSED], symbol)[1] for symbol in _CharClass] for f in ids]
        ),
    )


@cache
def _base_char_classes() -> np.ndarray:
    """Classify all code points without lookahead. Arrow has newer Unicode tables than Python."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    chars = unflatten_bytes(data, _char_offsets(data)).cast(pa.large_string())
    classes = np.full(len(chars), _CharClass.OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(chars))] = _CharClass.LETTER
    classes[np.asarray(pc.utf8_is_numeric(chars))] = _CharClass.NUMBER
    for first, last in _WHITE_SPACE:
        classes[first : last + 1] = _CharClass.BLANK
    return classes


def _char_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
