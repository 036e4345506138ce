"""Detect and redact credentials, including those inside nested encodings.

Each text is scanned breadth-first. After a layer is scanned, any encoded segments in it (URL,
Unicode and quote escapes, UTF-16, base64, compressed streams) are decoded and queued, until no new
layers remain. Findings are mapped back through the layers to spans of the original text. No shuffle
is required.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starloom.llm.batches import batch_function
from starloom.llm.decoding import ENCODING_HINT, DecodedSegment, unwrap
from starloom.llm.documents import sanitize_text
from starloom.llm.spans import mask, scan_with_prefilter

OPAQUE = "opaque"

# Maps each kind to a regex whose capture group is the secret, and that group's minimum length.
DETECTORS = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
    "private_key": (
        rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\\\r\n ]+)",
        32,
    ),
    "url_password": (
        rb"://[A-Za-z0-9._%-]{1,64}:([!$%&*+,.0-9;=A-Z^_a-z~-]{1,256})@",
        6,
    ),
}
KINDS = (*DETECTORS, OPAQUE)

_HINT = "|".join(
    [*(pattern.decode() for pattern, _ in DETECTORS.values()), ENCODING_HINT]
)
_FINDINGS = (
    "array<struct<kind: string, start: int, end: int, value_start: int, value_end: int,"
    " encodings: array<string>>>"
)


class Secret(NamedTuple):
    """The spans of a match and its secret value, as code point offsets (end exclusive).

    ``encodings`` lists the enclosing encodings, outermost first, and is empty for plaintext.
    """

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    encodings: tuple[str, ...]


@dataclass(frozen=True)
class _Layer:
    content: bytes
    steps: tuple[DecodedSegment, ...] = ()

    def to_text(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.steps):
            start, end = step.to_outer(start, end)
        return start, end

    def finding(
        self, kind: str, match: tuple[int, int], value: tuple[int, int]
    ) -> Secret:
        encodings = tuple(step.encoding for step in self.steps)
        return Secret(kind, *self.to_text(*match), *self.to_text(*value), encodings)


def find_secrets(
    docs: DataFrame, max_expansion: int = 64, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of ``Secret`` structs, sorted by start and then in ``KINDS`` order.

    Reports the leftmost non-overlapping matches per kind and layer, excluding those below the
    minimum length. Nesting depth is unlimited, but to guard against decompression bombs, the total
    decoded size is capped at ``max_expansion`` times the larger of the text size and 64 kB. Content
    over the limit is reported as ``opaque``, so it is never mistaken for clean.

    Null or empty text yields no secrets. Text is never truncated, and rows are scanned independently,
    including duplicates. An existing ``secrets`` column is replaced; other columns are preserved.
    """

    def find_secrets_batch(texts: pa.Array) -> list[list[Secret]]:
        return scan_with_prefilter(
            texts, _HINT, lambda text: scan_text(text, max_expansion), []
        )

    return docs.withColumn(
        "secrets",
        batch_function(find_secrets_batch, _FINDINGS)(sanitize_text(text_column)),
    )


def redact_secrets(
    docs: DataFrame, max_expansion: int = 64, text_column: str = "text"
) -> DataFrame:
    """Replace each value reported by ``find_secrets`` with ``[KIND]``.

    Null texts and texts without secrets are unchanged.
    """

    def redact(text: str) -> str | None:
        secrets = scan_text(text, max_expansion)
        value_spans = [
            (secret.value_start, secret.value_end, secret.kind) for secret in secrets
        ]
        return mask(text, value_spans) if value_spans else None

    def redact_secrets_batch(texts: pa.Array) -> list[str | None]:
        return scan_with_prefilter(texts, _HINT, redact, None)

    redacted = batch_function(redact_secrets_batch, "string")(
        sanitize_text(text_column)
    )
    return docs.withColumn(text_column, coalesce(redacted, text_column))


def scan_text(text: str, max_expansion: int = 64) -> list[Secret]:
    """Return the secrets in a text, deduplicated across layers by keeping the outermost match."""
    data, findings = text.encode(), {}
    for secret in _scan_layers(data, max_expansion * max(len(data), 1 << 16)):
        findings.setdefault(
            (secret.start, KINDS.index(secret.kind), secret.end), secret
        )
    secrets = [findings[key] for key in sorted(findings)]
    char_offsets = _byte_to_char_offsets(
        data, (offset for secret in secrets for offset in secret[1:-1])
    )
    return [
        Secret(kind, *map(char_offsets.get, offsets), encodings)
        for kind, *offsets, encodings in secrets
    ]


def _scan_layers(data: bytes, byte_budget: int) -> Iterator[Secret]:
    """Yield findings with byte offsets, outermost layers first.

    Each (content, source span) pair is visited once. This breaks cycles, such as an archive that
    contains itself, and avoids decoding the same escapes in every possible order.
    """
    queue = deque([_Layer(data)])
    seen = {(data, 0, len(data))}
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in DETECTORS.items():
            for match in re.finditer(pattern, layer.content):
                if len(match[1]) >= min_length:
                    yield layer.finding(kind, match.span(), match.span(1))
        for step in unwrap(layer.content, lambda: byte_budget):
            inner_layer = _Layer(step.content, (*layer.steps, step))
            full_span = (0, len(step.content))
            if (
                not step.content
                or (key := (step.content, *inner_layer.to_text(*full_span))) in seen
            ):
                continue
            if len(step.content) > byte_budget:
                yield inner_layer.finding(OPAQUE, full_span, full_span)
            else:
                byte_budget -= len(step.content)
                seen.add(key)
                queue.append(inner_layer)


def _byte_to_char_offsets(data: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    char_offsets = {0: 0}
    for start, end in pairwise(sorted({0, *byte_offsets})):
        char_offsets[end] = char_offsets[start] + len(
            data[start:end].translate(None, bytes(range(0x80, 0xC0)))
        )
    return char_offsets
