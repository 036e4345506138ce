"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from starloom.llm import find_pii, queries, redact_pii
from starloom.llm.pii import is_card_number, is_iban
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_document_texts,
)


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    terms = (
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, **options):
    rows = collect_by_id(find_pii(documents(spark, texts), **options).drop("text"))
    return [rows[doc_id].pii for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    ("check", "sound", "mistyped"),
    [
        (is_card_number, "4111 1111 1111 1111", "4111 1111 1111 1112"),
        (is_iban, "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 23"),
    ],
)
def test_checksums_reject_mistyped_digits(check, sound, mistyped):
    assert check(sound) and not check(mistyped)


def test_base_pii_types_match_reference_detectors_in_any_context(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "10.0.0.1",
        "300",
        "007",
        "4111111111111111",
        "+1 (555) 010",
    ]
    parts += [" ", "-", "é😀", "9", " version ", " order "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=12)) for _ in range(1500)),
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == find_reference_spans(text)


def test_context_raises_and_lowers_scores(spark):
    texts = [
        "10.1.2.3",
        "the Server at 10.1.2.3",
        "version 10.1.2.3",
        "078-05-1120",
        "SSN 078-05-1120",
    ]
    scores = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert scores == [[("ip", 0.7)], [("ip", 1.0)], [("ip", 0.4)], [], [("ssn", 0.6)]]
    assert collect_pii_spans(spark, texts[2:3], min_score=0.5) == [[]]


def test_redaction_masks_pii_and_preserves_other_text(spark):
    text = "é ann@example.org, GB82WEST12345698765432, 2001:db8::1, call (555) 010-9999 at 12:30:45"
    rows = collect_by_id(redact_pii(documents(spark, [text, *EDGE_CASE_TEXTS])))
    assert (
        rows.pop(0).text == "é [EMAIL], [IBAN], [IPV6], call [LOCAL_PHONE] at 12:30:45"
    )
    assert [rows[doc_id].text for doc_id in sorted(rows)] == EDGE_CASE_TEXTS


def test_redacting_grouped_numbers_preserves_adjacent_words_and_digits(spark):
    redactions = {
        "BE68 5390 0754 7034 BIC MADEUPXX": "[IBAN] BIC MADEUPXX",
        "ES91 2100 0418 4502 0005 1332 100 EUR": "[IBAN] 100 EUR",
        "AB12 BE68 5390 0754 7034 BE68 5390 0754 7034": "AB12 [IBAN] [IBAN]",
        "card 4111 1111 1111 1111 12/29": "card [EMBEDDED_CARD] 12/29",
        "visa 2024 4111-1111-1111-1111": "visa 2024 [EMBEDDED_CARD]",
        "3782 822463 10005 1234 cvv": "[EMBEDDED_CARD] 1234 cvv",
    }
    unchanged = ["card 4111 1111 1111 1112 13/29", "rows 4111 1111 1111 1111 2024"]
    rows = collect_by_id(redact_pii(documents(spark, [*redactions, *unchanged])))
    assert [rows[doc_id].text for doc_id in sorted(rows)] == [
        *redactions.values(),
        *unchanged,
    ]


def test_long_words_and_numbers_are_scanned_without_truncation(spark):
    texts = ["a" * 1_500_000 + " x@y.z", "1" * 300_000 + " " + "0" * 9000 + "1.2.3.4"]
    email_spans, ip_spans = collect_pii_spans(spark, texts)
    assert [span[:3] for span in email_spans] == [("email", 1_500_001, 1_500_006)]
    assert [span[:3] for span in ip_spans] == [("ip", 300_001, len(texts[1]))]


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [(None, "a@b.c")] * 2).withColumn("PII", lit("old"))
    assert [len(row.pii) for row in find_pii(docs).collect()] == [1, 1]
    assert (
        find_pii(docs.limit(0)).collect() == redact_pii(docs.limit(0)).collect() == []
    )


def test_query_hashes_and_counts_base_spans(spark, corpus_dir):
    result = collect_by_id(queries.personal_data(spark, corpus_dir))
    texts = read_document_texts(corpus_dir)
    assert result.keys() == texts.keys() and any(row.spans for row in result.values())
    for doc_id, row in result.items():
        spans = find_reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
