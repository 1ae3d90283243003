"""PII detection using validated regex patterns, plus a semi-Markov CRF for entities that patterns cannot match.

The patterns detect email addresses, IPv4 addresses, card numbers and international phone numbers. The tagger adds
names, street addresses, birth dates, ID and account numbers, local phone numbers and spelled-out email
addresses. It processes each text in full and predicts entity boundaries and types jointly. Scanning takes a single
pass with no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.llm.arrays import offsets_of, run_start_mask
from tillcast.llm.corpus import sample_excerpts
from tillcast.llm.semi_crf import (
    Batch,
    Weights,
    viterbi_decode,
    score_segments,
    train,
    prune_candidates,
)
from tillcast.llm.span_features import (
    MAX_ENTITY_TOKENS,
    TOKENS_AFTER,
    TOKENS_BEFORE,
    Tokens,
    find_offset_after_tokens,
    find_candidate_segments,
    hash_contexts,
    make_cached_token_encoder,
    features,
    tokenize,
)
from tillcast.llm.spans import PATTERN, Span, scan_text_column
from tillcast.llm.tagger_examples import (
    TAGGED_KINDS,
    Example,
    generate_synthetic_examples,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGER = "tagger"

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_MATCH_ALL_PATTERN = ""
_BATCH_CHARACTERS = 1 << 14
_CONTEXT_SLOT_BITS = 20

_TRAINING_BATCH_SIZE = 32


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(int("0" + octet.lstrip("0")[:4]) <= 255 for octet in text.split("."))


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping matches per kind in linear time. Email local parts are scanned back from the @."""
    previous_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end, PATTERN)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span(), PATTERN)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _build_training_batch(examples: Sequence[Example]) -> Batch:
    tokens = tokenize([example.text for example in examples])
    first, end = find_candidate_segments(tokens)
    sequence_ids = tokens.text[first]
    starts = tokens.start[first]
    ends = tokens.end[end - 1]
    labels = np.full(len(first), -1)
    for example_idx, example in enumerate(examples):
        for kind, start, stop in example.entities:
            labels[
                (sequence_ids == example_idx) & (starts == start) & (ends == stop)
            ] = TAGGED_KINDS.index(kind)
    text_starts = np.flatnonzero(tokens.text < 0) + 1
    return Batch(
        sequence_ids,
        first - text_starts[sequence_ids],
        end - first,
        features(tokens, first, end),
        labels,
    )


def fit_tagger(examples: Sequence[Example], epochs: int = 2) -> Weights:
    """Train on short labelled examples in input order. Entities must be of `TAGGED_KINDS` and at most 16 tokens long."""
    starts = range(0, len(examples), _TRAINING_BATCH_SIZE)
    batches = [
        _build_training_batch(examples[start : start + _TRAINING_BATCH_SIZE])
        for start in starts
    ]
    return train(
        [batch for batch in batches if len(batch.truth)], len(TAGGED_KINDS), epochs
    )


def bootstrap_tagger(
    docs: DataFrame, max_docs: int = 500, num_examples: int = 5000, seed: int = 0
) -> Weights:
    """Train on synthetic examples generated from excerpts of at most `max_docs` hash-sampled documents."""
    sample = sample_excerpts(
        docs, lit("prose"), lit(max_docs / max(docs.count(), 1)), max_docs, seed
    )
    excerpts = [excerpt.decode(errors="ignore") for _, excerpt in sample]
    return fit_tagger(generate_synthetic_examples(excerpts, num_examples, seed))


def _chunk_text(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Yield the start and end of each overlapping chunk, followed by the range in which its entities may start."""
    start = low = 0
    while low < len(text):
        # A chunk boundary may split a token, which then does not count as context.
        boundary = low + _BATCH_CHARACTERS
        high = find_offset_after_tokens(text, boundary, TOKENS_BEFORE + 1)
        yield start, find_offset_after_tokens(
            text, high, MAX_ENTITY_TOKENS + TOKENS_AFTER
        ), low, high
        start, low = boundary, high


def _find_candidate_segments(
    tokens: Tokens, weights: Weights, pruned_cache: np.ndarray
) -> Iterator[tuple]:
    """Return (first token, end token, kind, score) for each segment retained by `prune_candidates`.

    The same few contexts recur throughout prose, so the context hashes of pruned segments are stored in the
    direct-mapped `pruned_cache`. A cached context is rescored only after it is evicted.
    """
    first, end = find_candidate_segments(tokens)
    context_hashes = hash_contexts(tokens, first, end)
    slots = (context_hashes >> (64 - _CONTEXT_SLOT_BITS)).view(np.int64)
    cache_misses = np.flatnonzero(pruned_cache[slots] != context_hashes)
    scores = score_segments(
        weights, features(tokens, first[cache_misses], end[cache_misses])
    )
    retained, kinds = prune_candidates(scores, weights.transitions)
    pruned = np.delete(cache_misses, retained)
    pruned_cache[slots[pruned]] = context_hashes[pruned]
    return zip(
        first[cache_misses[retained]],
        end[cache_misses[retained]],
        kinds,
        scores[retained, kinds],
    )


def tag_entities(texts: Sequence[str], weights: Weights) -> list[list[Span]]:
    """Return the entities in the highest-scoring segmentation of each text."""
    chunk_rows = [
        (text_idx, *bounds)
        for text_idx, text in enumerate(texts)
        for bounds in _chunk_text(text)
    ]
    chunks = np.array(chunk_rows, int).reshape(-1, 5)
    batch_starts = np.flatnonzero(
        run_start_mask(
            offsets_of(chunks[:, 2] - chunks[:, 1])[:-1] // _BATCH_CHARACTERS
        )
    )
    entities: list[list[tuple]] = [[] for _ in texts]
    token_encoder = make_cached_token_encoder()
    pruned_cache = np.zeros(1 << _CONTEXT_SLOT_BITS, np.uint64)
    for batch in np.split(chunks, batch_starts[1:]):
        tokens = tokenize(
            [
                texts[text_idx][start:end]
                for text_idx, start, end, _, _ in batch.tolist()
            ],
            token_encoder,
        )
        for first, end, kind, score in _find_candidate_segments(
            tokens, weights, pruned_cache
        ):
            text_idx, offset, _, low, high = batch[tokens.text[first]]
            start, stop = int(offset + tokens.start[first]), int(
                offset + tokens.end[end - 1]
            )
            if low <= start < high:
                entities[text_idx].append((start, stop, kind, score))
    paths = (viterbi_decode(candidates, weights.transitions) for candidates in entities)
    return [
        [Span(TAGGED_KINDS[kind], start, end, TAGGER) for start, end, kind in path]
        for path in paths
    ]


def find_personal_data(texts: Sequence[str], weights: Weights) -> list[list[Span]]:
    """Return each text's pattern matches, plus the tagged entities that do not overlap them."""
    results = []
    for text, tagged_spans in zip(texts, tag_entities(texts, weights)):
        spans, is_covered = list(_find_pattern_spans(text)), np.zeros(len(text), bool)
        for span in spans:
            is_covered[span.start : span.end] = True
        results.append(
            spans
            + [
                span
                for span in tagged_spans
                if not is_covered[span.start : span.end].any()
            ]
        )
    return results


def _find_with_broadcast_weights(
    weights: Broadcast, texts: list[str]
) -> list[list[Span]]:
    return find_personal_data(texts, Weights(*weights.value))


def scan_personal_data(docs: DataFrame, tagger: Weights) -> DataFrame:
    """Add a `spans` column of detected PII, with fields `kind`, `start`, `end` and `found_by` (`pattern` or `tagger`).

    Null and empty texts have no spans. Each row is scanned independently and in full, regardless of ID or length.
    Spans with the same start follow the order of `TAGGED_KINDS`. Other columns pass through, but an existing `spans`
    column is overwritten. Empty input returns an empty DataFrame.
    """
    weights = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    return docs.withColumn(
        "spans",
        scan_text_column(
            partial(_find_with_broadcast_weights, weights),
            _MATCH_ALL_PATTERN,
            TAGGED_KINDS,
        ),
    )
