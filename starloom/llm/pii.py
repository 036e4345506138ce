"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator checks them (by checksum where available), and nearby
context words raise or lower their scores. Documents are processed independently, with no shuffle.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starloom.llm.batches import batch_function
from starloom.llm.documents import sanitize_text
from starloom.llm.spans import mask, scan_with_prefilter

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    {"build", "invoice", "isbn", "order", "serial", "tracking", "version"}
)
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
_WORD = regex.compile(r"\p{L}+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A PII match with code point offsets (end exclusive) and a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``hint`` is a prefilter regex without lookaround that must match within every valid value; texts
    that match no hint are skipped. ``score`` is the base score, raised when any of the lowercase
    ``context`` words is nearby. Set ``retries`` for values written in groups, where the pattern may
    capture an adjacent word or number: an invalid match is retried without its trailing groups, and
    the next match may start inside it.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[str], bool] = bool
    retries: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        end = 0
        for match in regex.finditer(self.pattern, text, overlapped=self.retries):
            if (start := match.start()) >= end and (value := self._confirmed(match[0])):
                end = start + len(value)
                yield Span(
                    self.kind, start, end, self._score_in_context(text, start, end)
                )

    def _confirmed(self, value: str) -> str:
        while value and not self.is_valid(value):
            value = value.rpartition(" ")[0] if self.retries else ""
        return value

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - _CONTEXT_CHARS) : start]
        words = set(
            _WORD.findall(f"{left_context} {text[end : end + _CONTEXT_CHARS]}".lower())
        )
        adjustment = words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) - words.isdisjoint(
            self.context
        )
        return round(min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * adjustment)), 2)


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value has its country's IBAN length and passes the mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return (
        compact[:2] in _IBAN_COUNTRIES.get(len(compact), "").split()
        and int(number) % 97 == 1
    )


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_international_number(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
# A card number in its printed format, with digits grouped 4-4-4-4 or 4-6-5.
_FORMATTED_CARD_PATTERN = (
    r"[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"
)

# A match that fails at the start of a run also fails later in it. The first two patterns therefore
# anchor to a run's start or the previous match's end (\G), staying linear on long words or numbers.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        hint=r"@[A-Za-z0-9-]+\.",
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]+\.",
        score=0.7,
        context=("address", "adresse", "client", "host", "ip", "login", "server"),
        is_valid=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.7,
        context=_CARD_CONTEXT_WORDS,
        is_valid=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9][ ().0-9-]{8}",
        score=0.7,
        context=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        ),
        is_valid=_is_international_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
        is_valid=is_iban,
        retries=True,
    ),
    # A card number next to other digits, such as an expiry date, that "card" would capture with it.
    Recognizer(
        "embedded_card",
        rf"(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}(?![0-9])|(?<![0-9]){_FORMATTED_CARD_PATTERN}(?=[ -][0-9])",
        hint=_FORMATTED_CARD_PATTERN,
        score=0.3,
        context=(*_CARD_CONTEXT_WORDS, "cvc", "cvv", "exp", "expires", "expiry"),
        is_valid=is_card_number,
        retries=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        score=0.6,
        context=(
            "address",
            "adresse",
            "client",
            "host",
            "ip",
            "ipv",
            "login",
            "server",
        ),
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.3,
        context=("security", "social", "ssn", "taxpayer"),
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        context=("call", "fax", "mobile", "phone", "tel"),
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = 0.4,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``pii`` column of spans (kind, start, end, score) that score at least ``min_score``.

    Spans are ordered by recognizer, then by start, and different kinds may overlap. By default,
    every valid email address, IPv4 address, card number, international phone number and IBAN is
    reported regardless of context, while lower-confidence kinds depend on context.

    Null or empty text yields no spans. Text is never truncated, and rows are scanned independently,
    including duplicates. An existing ``pii`` column is replaced; other columns are preserved.
    """

    def scan(text: str) -> list[Span]:
        return _find_spans(text, recognizers, min_score)

    def find_pii_batch(texts: pa.Array) -> list[list[Span]]:
        return scan_with_prefilter(texts, _combine_hints(recognizers), scan, [])

    return docs.withColumn(
        "pii", batch_function(find_pii_batch, _SPANS_SCHEMA)(sanitize_text(text_column))
    )


def redact_pii(
    docs: DataFrame,
    min_score: float = 0.4,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_column: str = "text",
) -> DataFrame:
    """Replace each ``find_pii`` span with ``[KIND]``. Null and PII-free texts are unchanged."""

    def redact(text: str) -> str | None:
        spans = [
            (start, end, kind)
            for kind, start, end, _ in _find_spans(text, recognizers, min_score)
        ]
        return mask(text, spans) if spans else None

    def redact_pii_batch(texts: pa.Array) -> list[str | None]:
        return scan_with_prefilter(texts, _combine_hints(recognizers), redact, None)

    redacted = batch_function(redact_pii_batch, "string")(sanitize_text(text_column))
    return docs.withColumn(text_column, coalesce(redacted, text_column))


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    candidates = (span for recognizer in recognizers for span in recognizer.find(text))
    return [span for span in candidates if span.score >= min_score]


def _combine_hints(recognizers: Sequence[Recognizer]) -> str:
    return "|".join(f"(?:{recognizer.hint})" for recognizer in recognizers)
