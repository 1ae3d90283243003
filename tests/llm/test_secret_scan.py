"""Tests for secret detection in nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product
from urllib.parse import quote_plus

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import by_hand
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm.decoding import DECODERS, DecodedChunk
from tillcast.llm.secret_scan import find_secrets, scan_secrets
from tillcast.llm.spans import redact

FAKE_AWS_KEY = "AKIA" + "MADEUP" * 2 + "TEST"


def make_byte_encoder(byte_format):
    return lambda data: b"".join(byte_format % byte for byte in data)


ENCODINGS = {
    "url": make_byte_encoder(b"%%%02X"),
    "unicode": make_byte_encoder(b"\\u%04x"),
    "entity": make_byte_encoder(b"&#%d;"),
    "hex": make_byte_encoder(b"%02X"),
    "base64": base64.b64encode,
    "wrapped": base64.encodebytes,
    "utf16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "gzip": lambda data: base64.urlsafe_b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: make_byte_encoder(b"%%%02X")(zlib.compress(data)),
    "deflate": lambda data: base64.b64encode(zlib.compress(data, wbits=-15)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
}


def extract_secrets(text):
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"'\" :=é\n",
                "Token",
                "api_KEY",
                "ſecret",
                "AKIA",
                "ABCDEFG",
                "abc123",
                "0" * 9,
            ]
        )
    )
)
def test_plaintext_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [span[:3] for span in find_secrets(text) if span.found_by == "pattern"]
    assert sorted(actual) == sorted(
        by_hand.find_pattern_spans(text, by_hand.SECRET_PATTERNS)
    )


@pytest.mark.parametrize("outer", ENCODINGS)
def test_detects_double_encoded_key_at_source_offsets(outer):
    for inner in ENCODINGS.values():
        encoded = ENCODINGS[outer](inner(FAKE_AWS_KEY.encode())).decode()
        spans = [
            span for span in find_secrets(f"é😀 {encoded} !") if span.kind == "access"
        ]
        assert (
            len(spans) == 1
            and spans[0].start == 3
            and 0.8 * len(encoded) <= spans[0].end - 3 <= len(encoded)
        )


def test_span_covers_only_the_secret_within_encoded_text():
    encoded = base64.b64encode(f"{'.' * 30}{FAKE_AWS_KEY}{'.' * 31}".encode()).decode()
    assert find_secrets(f"path/{encoded}") == [("access", 5 + 40, 5 + 67, "base64")]


@pytest.mark.parametrize(
    ("kind", "hidden"),
    [
        ("assign", quote_plus("password = madeUpForTheTest")),
        ("assign", 'token\\": \\"madeUpForTheTest'),
        ("access", "%" + "25" * 6 + "41" + FAKE_AWS_KEY[1:]),
        ("access", "&" + "amp;" * 200 + "#65;" + FAKE_AWS_KEY[1:]),
        ("access", "ＡＫ\u200bＩＡ" + FAKE_AWS_KEY[4:]),
    ],
)
def test_detects_partially_escaped_secrets(kind, hidden):
    assert extract_secrets(f"first line\n({hidden})") == [(kind, hidden)]


def test_benign_encoded_text_adds_no_false_positives_or_duplicates():
    encoder_pairs = product([ENCODINGS["base64"], ENCODINGS["gzip"]], repeat=2)
    benign_payloads = [
        outer(inner(b"Nothing to see here.")) for outer, inner in encoder_pairs
    ]
    assert extract_secrets(
        f"{FAKE_AWS_KEY} 100%25 &amp; \\u00e9 {b' '.join(benign_payloads).decode()}"
    ) == [("access", FAKE_AWS_KEY)]


@pytest.mark.parametrize("separator", [" ", ","])
def test_fully_decodes_long_line_with_mixed_escapes(separator):
    filler = LONG_TEXT[:40_000].replace(" ", separator)
    encoded_secret = "%2541" + FAKE_AWS_KEY[1:]
    escapes = ["a+b%252520c", "&amp;amp;lt;", '\\\\\\"', "\u00a0", encoded_secret]
    assert extract_secrets(
        separator.join(part for escape in escapes for part in (filler, escape))
    ) == [("access", encoded_secret)]


def test_detects_assignment_across_tokens_with_mixed_escapes():
    encoded_secret = "p%61ssword %20 &#61; &#32; m\\u0061deUpForTheTest"
    assert extract_secrets(f"{LONG_TEXT[:500]} {encoded_secret} {LONG_TEXT[:500]}") == [
        ("assign", encoded_secret)
    ]


@pytest.mark.parametrize("packing", ["gzip", "deflate", "bzip2", "xz"])
def test_fully_scans_long_compressed_text_in_chunks(monkeypatch, packing):
    monkeypatch.setattr("tillcast.llm.decoding.MAX_INFLATED_BYTES", 1000)
    for num_lines in range(300, 400, 7):
        content = (
            b"a log line\n" * num_lines
            + base64.encodebytes(b"." * 160 + FAKE_AWS_KEY.encode())
            + b"a log line\n" * 100
        )
        assert [
            kind for kind, _ in extract_secrets(ENCODINGS[packing](content).decode())
        ] == ["access"]


def test_stops_decompressing_bomb_with_identical_chunks(monkeypatch):
    monkeypatch.setattr("tillcast.llm.decoding.MAX_INFLATED_BYTES", 1 << 20)
    bomb = base64.b64encode(
        gzip.compress(gzip.compress(b"\n" * 30_000_000 + FAKE_AWS_KEY.encode()))
    ).decode()
    assert {kind for kind, _ in extract_secrets(bomb)} == {"unscanned"}


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_bytes(data):
        yield DecodedChunk(
            data[::-1], np.zeros(len(data), int), np.full(len(data), len(data))
        )

    monkeypatch.setitem(DECODERS, "mirror", reverse_bytes)
    assert find_secrets(FAKE_AWS_KEY[::-1]) == [("access", 0, 20, "mirror")]


def test_reports_decompression_bomb_as_unscanned():
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 17_000_000))).decode()
    assert {kind for kind, _ in extract_secrets(bomb)} == {"unscanned"}


def test_scans_and_redacts_edge_case_rows(spark):
    wrapped_base64 = base64.encodebytes(b"." * 43 + FAKE_AWS_KEY.encode()).decode()
    redaction_cases = {
        1: (
            f"😀\n\nsecret: {'0a' * 10}\nno\nno\n{FAKE_AWS_KEY}",
            "😀\n\n[ASSIGN]\nno\nno\n[ACCESS]",
        ),
        2: (
            f"{LONG_TEXT}\n{ENCODINGS['url'](FAKE_AWS_KEY.encode()).decode()}",
            f"{LONG_TEXT}\n[ACCESS]",
        ),
        3: (wrapped_base64, f"{wrapped_base64[:57]}[ACCESS]\n"),
    }
    input_df, expected_df = (
        with_conflicting_columns(
            create_documents_df(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    *((doc_id, texts[i]) for doc_id, texts in redaction_cases.items()),
                ],
            )
        )
        for i in (0, 1)
    )
    assert values(
        redact(scan_secrets(input_df.withColumn("spans", lit("replaced"))))
    ) == values(expected_df)


def test_scans_text_with_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.range(1).selectExpr(
        f"concat(string(X'FF'), ' {FAKE_AWS_KEY}') AS text"
    )
    assert values(redact(scan_secrets(docs_df))) == [
        ("\N{REPLACEMENT CHARACTER} [ACCESS]",)
    ]
