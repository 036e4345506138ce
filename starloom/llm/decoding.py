"""Decode one layer of encoding from bytes, mapping decoded offsets back to the source."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import Any, NamedTuple

import zstandard

_PERCENT_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
# Form encoding uses "+" for a space. Only decode it next to %3A or %3D; elsewhere it may be data.
_URL_ESCAPE = re.compile(
    _PERCENT_ESCAPE.pattern + rb"|\+(?:(?=%3[ADad])|(?<=%3[ADad]\+))"
)
_UNICODE_ESCAPE = re.compile(
    rb"(?:\\u|%u)([0-9A-Fa-f]{4})|\\U000([0-9A-Fa-f]{5})|&#[xX]([0-9A-Fa-f]{1,5});"
    rb"|&#(?P<decimal>[0-9]{1,6});|\\x(?P<byte>[0-9A-Fa-f]{2})"
    rb"""|\\(?P<quoted>["'/\\])|(?P<named>&(?:amp|apos|colon|equals|quot);)"""
    # UTF-8 byte sequences for full-width ASCII forms and zero-width characters.
    rb"|(?P<wide>\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e])"
    rb"|(?P<invisible>\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf)"
)
_BASE64_RUN = re.compile(rb"[A-Za-z0-9+/_-]{20,}")
_WRAPPED_BASE64 = re.compile(
    rb"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,}+\r?\n)++[A-Za-z0-9+/]*"
)
_LINE_END = re.compile(rb"\r?\n")
# In either byte order, UTF-16 has a zero byte between any two ASCII characters.
_UTF16_RUN = re.compile(rb"(?:[\t-~]\x00){8,}+[\t-~]?")
_ZERO_BYTE = re.compile(rb"\x00")
_WINDOW_BYTES = 1 << 27


class _ZstdDecompressor:
    """Zstandard adapter that accepts ``max_length`` like the standard library decompressors."""

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor(
            max_window_size=_WINDOW_BYTES
        ).decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, max_length: int) -> bytes:
        content = self._stream.decompress(chunk)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return content[:max_length]


# Magic bytes and decompressor factory for each format. A zip entry's stream starts after its
# header instead; the two groups capture the lengths of the file name and extra fields.
_COMPRESSIONS = {
    "gzip": (
        re.compile(rb"\x1f\x8b\x08"),
        partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    ),
    "zlib": (re.compile(rb"\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    "xz": (
        re.compile(rb"\xfd7zXZ\x00"),
        partial(lzma.LZMADecompressor, memlimit=_WINDOW_BYTES),
    ),
    "zstd": (re.compile(rb"\x28\xb5\x2f\xfd"), _ZstdDecompressor),
    "zip": (
        re.compile(rb"(?s)PK\x03\x04.{4}\x08\x00.{16}(..)(..)"),
        partial(zlib.decompressobj, -zlib.MAX_WBITS),
    ),
}
_DECOMPRESS_CHUNK_BYTES = 1024

ENCODING_HINT = b"|".join(
    pattern.pattern
    for pattern in (_PERCENT_ESCAPE, _UNICODE_ESCAPE, _BASE64_RUN, _ZERO_BYTE)
).decode()


class DecodedSegment(NamedTuple):
    """A decoded part of the input. ``to_outer`` maps a span of ``content`` to its source span."""

    encoding: str
    content: bytes
    to_outer: Callable[[int, int], tuple[int, int]]


def unwrap(data: bytes, get_byte_budget: Callable[[], int]) -> Iterator[DecodedSegment]:
    """Yield every candidate single-layer decoding of a segment of ``data``.

    Each compressed stream's output is capped at the current ``get_byte_budget()`` plus one byte.
    """
    for encoding, escape_pattern, decode in (
        ("url", _URL_ESCAPE, _decode_url_escape),
        ("unicode", _UNICODE_ESCAPE, _decode_unicode_escape),
    ):
        for start, end in _matching_line_spans(escape_pattern, data):
            escapes = escape_pattern.finditer(data, start, end)
            yield _decode_escapes(encoding, escapes, decode, data, start, end)
    for encoding, run, separator in (
        ("line_wrap", _WRAPPED_BASE64, _LINE_END),
        ("utf16", _UTF16_RUN, _ZERO_BYTE),
    ):
        for block in run.finditer(data) if separator.search(data) else ():
            separators = separator.finditer(data, *block.span())
            yield _decode_escapes(
                encoding, separators, lambda _: b"", data, *block.span()
            )
    for run in _BASE64_RUN.finditer(data):
        # Try all four alignments, since other text, such as a path, may precede the base64 payload.
        for start in range(run.start(), run.start() + 4):
            yield _decode_base64(data, start, run.end())
    yield from _decompress_streams(data, get_byte_budget)


def _matching_line_spans(
    pattern: re.Pattern[bytes], data: bytes
) -> Iterator[tuple[int, int]]:
    """Yield each matching line's full span, since a plaintext key may precede an escaped value."""
    end = 0
    while match := pattern.search(data, end):
        line_end = data.find(b"\n", match.end())
        end = len(data) if line_end < 0 else line_end
        yield data.rfind(b"\n", 0, match.start()) + 1, end


def _decode_url_escape(escape: re.Match[bytes]) -> bytes:
    return bytes([int(escape[1], 16)]) if escape[1] else b" "


def _decode_unicode_escape(escape: re.Match[bytes]) -> bytes:
    value = escape[escape.lastindex]
    match escape.lastgroup:
        case "invisible":
            return b""
        case "quoted":
            return value
        case "named":
            return html.unescape(value.decode()).encode()
        case "wide":
            return unicodedata.normalize("NFKC", value.decode()).encode()
        case "byte":
            return bytes([int(value, 16)])
    code_point = int(value, 10 if escape.lastgroup == "decimal" else 16)
    return chr(code_point).encode(errors="surrogatepass")


def _decode_escapes(
    encoding: str,
    escapes: Iterator[re.Match[bytes]],
    decode: Callable[[re.Match[bytes]], bytes],
    data: bytes,
    start: int,
    end: int,
) -> DecodedSegment:
    """Return ``data[start:end]`` with its escape sequences decoded."""
    # Track each escape's decoded end offset and source span, starting with an empty sentinel.
    content = bytearray()
    decoded_ends = array("q", [0])
    starts = array("q", [start])
    ends = array("q", [start])
    for escape in escapes:
        content += data[ends[-1] : escape.start()] + decode(escape)
        decoded_ends.append(len(content))
        starts.append(escape.start())
        ends.append(escape.end())
    content += data[ends[-1] : end]

    def to_source_span(offset: int) -> tuple[int, int]:
        next_index = bisect_right(decoded_ends, offset)
        literal_offset = ends[next_index - 1] + offset - decoded_ends[next_index - 1]
        if next_index < len(starts) and literal_offset >= starts[next_index]:
            return starts[next_index], ends[next_index]
        return literal_offset, literal_offset + 1

    return DecodedSegment(
        encoding,
        bytes(content),
        lambda a, b: (to_source_span(a)[0], to_source_span(b - 1)[1]),
    )


def _decode_base64(data: bytes, start: int, end: int) -> DecodedSegment:
    """Decode standard or URL-safe base64, padded or not. Spans map to whole 4-character groups."""
    end -= (end - start) % 4 == 1
    content = base64.urlsafe_b64decode(data[start:end] + b"=" * ((start - end) % 4))
    return DecodedSegment(
        "base64",
        content,
        lambda a, b: (start + a // 3 * 4, min(end, start + (b + 2) // 3 * 4)),
    )


def _decompress_streams(
    data: bytes, get_byte_budget: Callable[[], int]
) -> Iterator[DecodedSegment]:
    """Decompress each embedded stream. Any output span maps to the whole compressed stream."""
    for encoding, (magic, new_decompressor) in _COMPRESSIONS.items():
        end = 0
        while header := magic.search(data, end):
            field_sizes = [int.from_bytes(size, "little") for size in header.groups()]
            start = header.end() + sum(field_sizes) if field_sizes else header.start()
            content, end = _decompress_stream(
                new_decompressor(), data, start, get_byte_budget()
            )
            end = end if content else header.end()
            yield DecodedSegment(
                encoding, content, lambda *_, span=(header.start(), end): span
            )


def _decompress_stream(
    decompressor: Any, data: bytes, start: int, byte_budget: int
) -> tuple[bytes, int]:
    """Return a stream's content and end offset, with partial output if corrupt or truncated."""
    content, end = bytearray(), start
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        while end < len(data) and len(content) <= byte_budget and not decompressor.eof:
            chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
            content += decompressor.decompress(chunk, byte_budget + 1 - len(content))
            end += len(chunk) - len(decompressor.unused_data)
    return bytes(content), end
