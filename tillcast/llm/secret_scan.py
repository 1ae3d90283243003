"""Detect credentials in text, including under nested layers of URL, Unicode, base64 and compressed encoding.

A stack holds the layers still to be decoded. Each new layer is scanned and passed to every decoder. Layers are
deduplicated by content and position, which also breaks decoding cycles. Every decoded byte maps back to its span in
the original text, so a match can be redacted in place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.arrays import offsets_of, parent_indices, run_start_mask
from tillcast.llm.decoding import DECODERS, ENCODING_HINT_PATTERN
from tillcast.llm.spans import PATTERN, Span, scan_text_column
from tillcast.llm.texts import code_point_offsets
from tillcast.models.batches import list_lengths

_ASSIGNMENT_PATTERN = rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (pattern, capture group to length-check, minimum length of that group).
_DETECTORS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 2, 12),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(rb"[0-9a-f]{16,}"), 0, 16),
}
SECRET_KINDS = tuple(_DETECTORS)
UNSCANNED = "unscanned"
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern.pattern.decode() for pattern, _, _ in _DETECTORS.values()),
        ENCODING_HINT_PATTERN,
    ]
)

_MIN_LAYER_BYTES = 8
# The fixed cost charged per layer, and the base decoding budget that every text gets regardless of its size.
_LAYER_OVERHEAD_BYTES = 64
_BASE_BUDGET_BYTES = 1 << 22


class _DecodedLayer(NamedTuple):
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]
    whole: bool = True
    piece: int = 0

    def span(self, kind: str, start: int, end: int) -> Span:
        return Span(
            kind,
            int(self.starts[start]),
            int(self.ends[end - 1]),
            ">".join(self.encodings) or PATTERN,
        )


def _scan_layer(layer: _DecodedLayer) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in _DETECTORS.items():
        for match in pattern.finditer(layer.data):
            if len(match[group]) >= min_length:
                yield layer.span(kind, *match.span())


def _decode_nested_layers(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    for encoding, decode in DECODERS.items():
        for decoded in decode(layer.data):
            if len(decoded.data) >= _MIN_LAYER_BYTES:
                starts = np.broadcast_to(
                    layer.starts[decoded.starts], len(decoded.data)
                )
                ends = np.broadcast_to(layer.ends[decoded.ends - 1], len(decoded.data))
                yield _DecodedLayer(
                    decoded.data,
                    starts,
                    ends,
                    (*layer.encodings, encoding),
                    decoded.whole,
                    decoded.piece,
                )


def _deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Drop decoded matches already covered by a span of the same kind. Plain-text matches are always kept."""
    unique_spans, max_end_by_kind = [], {}
    spans_by_depth = sorted(
        spans, key=lambda span: (span.found_by != PATTERN, span.found_by.count(">"))
    )
    for span in sorted(spans_by_depth, key=lambda span: (span.start, -span.end)):
        if span.found_by == PATTERN or span.end > max_end_by_kind.get(span.kind, 0):
            unique_spans.append(span)
            max_end_by_kind[span.kind] = max(
                span.end, max_end_by_kind.get(span.kind, 0)
            )
    return unique_spans


def find_secrets(text: str, max_expansion: int = 64) -> list[Span]:
    """Find secrets in a text and its decoded layers, with a decoding budget of `max_expansion` times its size."""
    data = text.encode()
    ends = code_point_offsets(data)[1:].astype(np.int32)
    stack = [iter([_DecodedLayer(data, ends - 1, ends, ())] if data else [])]
    spans = []
    seen = set()
    budget = _BASE_BUDGET_BYTES + (1 + max_expansion) * len(data)
    while stack:
        layer = next(stack[-1], None)
        if layer is None:
            stack.pop()
            continue
        layer_span = layer.span(UNSCANNED, 0, len(layer.data))
        dedup_key = (
            hashlib.blake2b(layer.data, digest_size=16).digest(),
            layer.piece,
            layer_span.start,
            layer_span.end,
        )
        if dedup_key in seen:
            continue
        seen.add(dedup_key)
        spans += _scan_layer(layer)
        budget -= _LAYER_OVERHEAD_BYTES + len(layer.data)
        if budget >= 0:
            stack.append(_decode_nested_layers(layer))
        elif layer.piece:
            stack.pop()
        if budget < 0 or not layer.whole:
            spans.append(layer_span)
    return _deduplicate_spans(spans)


def _find_secrets_in_batch(max_expansion: int, texts: list[str]) -> list[list[Span]]:
    """Scan only runs of lines that match the prefilter, plus the next line, where line-wrapped base64 may end."""
    split_texts = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    lines = split_texts.flatten()
    line_counts = list_lengths(split_texts)
    text_indices = parent_indices(line_counts)
    scan_mask = np.array(pc.match_substring_regex(lines, _PREFILTER_PATTERN))
    scan_mask[1:] |= scan_mask[:-1] & (text_indices[1:] == text_indices[:-1])
    offsets = offsets_of(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = offsets_of(line_counts)
    run_bounds = [
        *np.flatnonzero(run_start_mask(scan_mask) | run_start_mask(text_indices)),
        len(lines),
    ]
    spans: list[list[Span]] = [[] for _ in texts]
    for start_line, end_line in zip(run_bounds, run_bounds[1:]):
        if scan_mask[start_line]:
            text_index = text_indices[start_line]
            start, end = (
                offsets[[start_line, end_line]] - offsets[text_starts[text_index]]
            ).tolist()
            matches = find_secrets(texts[text_index][start:end], max_expansion)
            spans[text_index] += [
                span._replace(start=start + span.start, end=start + span.end)
                for span in matches
            ]
    return spans


def scan_secrets(docs: DataFrame, max_expansion: int = 64) -> DataFrame:
    """Add a `spans` column of detected secrets: `kind`, `start`, `end` and `found_by` (encodings, e.g. "base64>url").

    The kinds are `assign` (a long value assigned to a password, token or key), `access` (a cloud access key) and `hex`.
    A text that expands to more than `max_expansion` times its size, such as a decompression bomb, is not reported as
    clean: anything left undecoded gets a span of kind `unscanned`. Runs in a single pass without a shuffle.

    Null and empty texts have no spans. Each row is scanned independently and in full, regardless of its id or length.
    Spans with the same start are sorted by kind, in the order above. An existing `spans` column is overwritten and
    all other columns are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "spans",
        scan_text_column(
            partial(_find_secrets_in_batch, max_expansion),
            _PREFILTER_PATTERN,
            (*SECRET_KINDS, UNSCANNED),
        ),
    )
