"""Shared scanner utilities for finding, summarizing and redacting spans in text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tillcast.llm.corpus import doc_id
from tillcast.llm.texts import make_arrow_udf, sanitize_utf8

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, found_by: string>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "found_by": pa.string(),
    }
)

PATTERN = "pattern"


class Span(NamedTuple):
    """A match over code points [`start`, `end`). `found_by` is `PATTERN` (plain regex) or a scanner-specific method."""

    kind: str
    start: int
    end: int
    found_by: str


SpanFinder = Callable[[list[str]], list[list[Span]]]


def _scan_batch(
    find: SpanFinder, hint: str, kinds: Sequence[str], texts: pa.Array
) -> pa.Array:
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, hint).fill_null(False)
    )
    spans: list[list[Span]] = [[]] * len(texts)
    for row_index, matches in zip(
        candidate_indices,
        find(sanitize_utf8(texts.take(candidate_indices)).to_pylist()),
    ):
        spans[row_index] = sorted(
            matches, key=lambda span: (span.start, kinds.index(span.kind), span.end)
        )
    return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))


def scan_text_column(find: SpanFinder, hint: str, kinds: Sequence[str]) -> Column:
    """Apply `find` to the `text` column and return each row's spans, sorted by start and then by kind.

    `hint` is an RE2 prefilter pattern. Texts that do not match it get no spans.
    """
    return make_arrow_udf(partial(_scan_batch, find, hint, kinds), _SPANS_TYPE)(
        col("text").cast("string")
    )


def summarize_spans(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return `doc_id`, pattern match counts per kind, a digest of those matches and all `spans` as "kind:start:end,...".

    The digest covers only plain pattern matches, so two runs can be compared regardless of what their models add.
    """

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.found_by == PATTERN)
    digest = sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    return docs.select(
        doc_id(),
        *map(count_matches, kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked = []
    for text, text_spans in zip(sanitize_utf8(texts).to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for span in text_spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        masked.append("".join(parts) + text[cursor:] if parts else text)
    return pa.array(masked, pa.string())


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of a row's `spans` in `text` with its kind, e.g. "[EMAIL]". Overlapping spans share a placeholder."""
    mask_udf = make_arrow_udf(_mask_batch, "string")
    return docs.withColumn("text", mask_udf(col("text").cast("string"), "spans")).drop(
        "spans"
    )
