"""All credentials here are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import html
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote_plus

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import find_secrets, queries, redact_secrets, secret_scan
from starloom.llm.decoding import DecodedSegment
from starloom.llm.secret_scan import scan_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
)

SECRET = b"password = MadeUpForTheTest42"
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "backslash": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "entity": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "wide": lambda data: "".join(
        chr(byte + 0xFEE0 * (byte > 32)) for byte in data
    ).encode(),
    "invisible": lambda data: "\u200b".join(data.decode()).encode(),
    "base64": base64.b64encode,
    "unpadded": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mime": lambda data: base64.encodebytes(b" " * 50 + data),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data)),
    "zstd": lambda data: base64.b64encode(
        zstandard.compress(data + b" " + generate_text(1, 99).encode())
    ),
    "zip": lambda data: base64.b64encode(make_zip(b"nothing to see", data)),
    "utf16le": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "utf16be": lambda data: base64.b64encode(data.decode().encode("utf-16-be")),
}


def make_zip(*contents):
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for index, content in enumerate(contents):
            archive.writestr(
                zipfile.ZipInfo(f"{index}.txt"), content, zipfile.ZIP_DEFLATED
            )
    return stream.getvalue()


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = collect_by_id(find_secrets(documents(spark, texts)).drop("text"))
    return [rows[doc_id].secrets for doc_id in range(len(texts))]


def test_plaintext_secrets_match_reference_detectors(spark):
    rng = random.Random(1)
    parts = [
        "ToKen",
        "ſecret",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "MADEUP0",
        "abc01234",
        "é😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=14)) for _ in range(2000)),
    ]
    for text, secrets in zip(texts, collect_secret_spans(spark, texts)):
        assert [
            secret[:3] for secret in secrets if not secret.encodings
        ] == find_reference_spans(text)


def test_find_secrets_detects_every_encoding(spark):
    texts = [f"é {encoder(SECRET).decode()} end" for encoder in ENCODERS.values()]
    for text, secrets in zip(texts, collect_secret_spans(spark, texts)):
        assert {secret.kind for secret in secrets} == {"assign"}
        assert all(
            secret.encodings and 2 <= secret.start < secret.end <= len(text) - 4
            for secret in secrets
        )


@given(
    st.lists(
        st.sampled_from(sorted(ENCODERS.keys() - {"wide", "invisible"})), max_size=3
    )
)
def test_nested_encodings_map_back_to_source_offsets(encodings):
    data = SECRET
    for encoding in encodings:
        data = ENCODERS[encoding](data)
    secrets = [
        secret
        for secret in scan_text(f"😀 {data.decode()} end")
        if secret.kind == "assign"
    ]
    assert secrets and all(
        2 <= secret.start < secret.end <= 2 + len(data) for secret in secrets
    )


def test_escaped_secrets_report_exact_offsets_and_encodings():
    text = "é ?next=%2Fhome%253Ftoken%253DMadeUp%252BValue42&x=1"
    (secret,) = scan_text(text)
    assert text[secret.start : secret.end] == "token%253DMadeUp%252BValue42"
    assert text[secret.value_start : secret.value_end] == "MadeUp%252BValue42"
    assert secret.encodings == ("url", "url")


@pytest.mark.parametrize(
    "quote",
    [
        json.dumps,
        lambda text: json.dumps(json.dumps(text)),
        html.escape,
        lambda text: html.escape(html.escape(text)),
        quote_plus,
        "\0".join,
    ],
)
def test_detects_value_between_escaped_quotes_and_spaces(spark, quote):
    text = quote('{"password" : "MadeUpValue42"}')
    ((secret,),) = collect_secret_spans(spark, [text])
    assert (
        text[secret.value_start : secret.value_end].replace("\0", "") == "MadeUpValue42"
    )


@pytest.mark.parametrize("path", ["a/", "ab/", "abc/", "abcd/"])
def test_detects_base64_secret_after_path_prefix(path):
    kinds = [
        secret.kind for secret in scan_text(path + base64.b64encode(SECRET).decode())
    ]
    assert kinds == ["assign"]


def test_decoding_depth_is_unlimited():
    secrets = scan_text("token%" + "25" * 200 + "3DMadeUpValue42")
    assert [len(secret.encodings) for secret in secrets if secret.kind == "assign"] == [
        201
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse(data, max_bytes):
        yield DecodedSegment(
            "reverse",
            data[::-1],
            lambda start, end: (len(data) - end, len(data) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse)
    assert [secret.encodings for secret in scan_text(SECRET[::-1].decode())] == [
        ("reverse",)
    ]


def test_detects_secret_in_truncated_compressed_stream():
    stream = gzip.compress(SECRET + b" " + generate_text(1, 5000).encode(), mtime=0)
    (secret,) = scan_text(base64.b64encode(stream[:3000]).decode())
    assert (secret.kind, secret.encodings) == ("assign", ("base64", "gzip"))


@pytest.mark.parametrize("compression", ["gzip", "zip", "zstd"])
def test_decompression_bomb_is_reported_as_opaque(compression):
    bomb = ENCODERS[compression](b" " * 20_000_000).decode()
    assert {secret.kind for secret in scan_text(bomb)} == {"opaque"}


def test_redaction_masks_all_secrets_and_preserves_other_text(spark):
    texts = [
        f'Token: "0123456789abcdef00" {ENCODERS["gzip"](SECRET).decode()}',
        *EDGE_CASE_TEXTS,
    ]
    redacted = redact_secrets(documents(spark, texts))
    rows = collect_by_id(find_secrets(redacted))
    assert not any(row.secrets for row in rows.values())
    assert rows.pop(0).text.rstrip("=") == 'Token: "[ASSIGN]" [ASSIGN]'
    assert [rows[doc_id].text for doc_id in sorted(rows)] == EDGE_CASE_TEXTS


def test_detects_url_passwords_and_private_keys():
    text = f"db://ann:MadeUp42@host\n-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END"
    assert [secret.kind for secret in scan_text(text)] == [
        "url_password",
        "private_key",
    ]


def test_handles_long_texts_column_collisions_duplicate_rows_and_empty_input(spark):
    text = "z" * 1_200_000 + " " + SECRET.decode()
    docs = documents(spark, [(None, text)] * 2).withColumn("Secrets", lit(0))
    end_offsets = [[s.end for s in row.secrets] for row in find_secrets(docs).collect()]
    assert end_offsets == [[len(text)]] * 2
    assert find_secrets(docs.limit(0)).collect() == []


def test_query_hashes_and_counts_base_spans(spark, corpus_dir):
    result = collect_by_id(queries.secret_scan(spark, corpus_dir))
    texts = read_document_texts(corpus_dir)
    assert result.keys() == texts.keys() and any(row.spans for row in result.values())
    for doc_id, row in result.items():
        spans = find_reference_spans(texts[doc_id])
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_query_reports_encoded_secrets_separately_from_base_secrets(spark, tmp_path):
    documents(spark, ["token%3DMadeUpValue42"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_scan(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.spans) == (0, "encoded_assign:0:21")
