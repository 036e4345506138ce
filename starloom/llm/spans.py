"""Prefiltering and span masking helpers shared by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc

Result = TypeVar("Result")


def scan_with_prefilter(
    texts: pa.Array, pattern: str, scan: Callable[[str], Result], default: Result
) -> list[Result]:
    """Apply ``scan`` to texts whose bytes match ``pattern``, and return ``default`` for the rest.

    The pattern must match every text that contains a finding. Arrow evaluates it in one linear
    pass, so non-matching texts (the majority) are never converted to Python objects.
    """
    results = [default] * len(texts)
    is_candidate = pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        results[row] = scan(texts[row].as_py())
    return results


def mask(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace each (start, end, kind) span with ``[KIND]``.

    Overlapping spans are merged and use the kind of the first span.
    """
    parts, cursor = [], 0
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
