"""Tokenization, candidate segments and span-level features for the PII tagger."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import GOLDEN_GAMMA, mix64, offsets_of, concat_ranges
from tillcast.llm.semi_crf import FEATURE_BUCKETS

MAX_ENTITY_TOKENS = 16

# Gazetteers of capitalized words by class: common given names, titles, street suffixes and months.
WORD_CLASSES = {
    "given": """
        Ahmed Alice Ana Andrew Anna Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
        Emily Emma Fatima George Hans Ivan Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
        Karen Klaus Laura Linda Lisa Lucas Luis Maria Marie Mark Mary Michael Miguel Mohammed Olivia Patricia Paul
        Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Wei William Wolfgang
        Yuki
    """.split(),
    "title": "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split(),
    "street": "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Court Square Terrace".split(),
    "month": "January February March April May June July August September October November December".split(),
}
# Case-insensitive cue words that indicate the type of a value within the next few tokens.
CUES = {
    "name": "name named contact dear signed regards sincerely patient author".split(),
    "phone": "call phone tel telephone telefon téléphone teléfono fax mobile".split(),
    "birthdate": "born birth birthday dob geboren".split(),
    "id": "ssn passport".split(),
    "other": "version release section order invoice isbn page serial build ticket".split(),
}
# Words used in obfuscated (spelled-out) email addresses.
EMAIL_WORDS = {
    "at": "at",
    "dot": "dot",
    "com": "domain",
    "org": "domain",
    "net": "domain",
    "edu": "domain",
}

_TOKEN = re.compile(r"(\w+|\S|\n)")
_SHORT_HEX = re.compile("[0-9a-f]{1,4}")
_WORD_TO_CLASS = {word: name for name, words in WORD_CLASSES.items() for word in words}
_WORD_TO_CUE_ID = {
    word: cue_id for cue_id, words in enumerate(CUES.values(), 1) for word in words
}
_CUE_WINDOW_SIZE = 3
_NUM_TOKEN_FIELDS = 10
_TOKEN_CACHE_SIZE = 1 << 18

# A segment's features depend on this many tokens before and after it.
TOKENS_BEFORE = _CUE_WINDOW_SIZE
TOKENS_AFTER = 2


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts, with a newline token before and after each text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    outline: np.ndarray
    cue: np.ndarray
    digits: np.ndarray
    above_byte: np.ndarray
    plain_word: np.ndarray
    notable: np.ndarray
    opens: np.ndarray
    closes: np.ndarray
    breaks: np.ndarray


def _get_token_shapes(token: str) -> tuple[str, str]:
    """Return a token's fine-grained shape and its coarse shape (stored as `Tokens.outline`)."""
    if token.isdecimal():
        return f"digits{min(len(token), 20)}", "number"
    if token in _WORD_TO_CLASS:
        return _WORD_TO_CLASS[token], "Word"
    if token.lower() in EMAIL_WORDS:
        return EMAIL_WORDS[token.lower()], EMAIL_WORDS[token.lower()]
    if token.isalpha():
        case = "WORD" if token.isupper() else "Word" if token[0].isupper() else "word"
        return ("initial" if case == "WORD" and len(token) == 1 else case), case
    if _SHORT_HEX.fullmatch(token):
        return "hex", "number"
    if len(token) > 1:
        return (
            f"{'CODE' if token.isupper() else 'code'}{min(len(token) // 5, 7)}",
            "code",
        )
    return token, token


def _encode_token(token: str) -> bytes:
    shape, coarse_shape = _get_token_shapes(token)
    num_digits = sum(map(str.isdecimal, token))
    is_word = len(token) > 1 or token.isalnum()
    return struct.pack(
        f"{_NUM_TOKEN_FIELDS}q",
        zlib.crc32(shape.encode()),
        zlib.crc32(coarse_shape.encode()),
        _WORD_TO_CUE_ID.get(token.lower(), 0),
        num_digits,
        token.isdecimal() and (len(token) > 3 or int(token) > 255),
        coarse_shape == "word",
        num_digits > 0 or coarse_shape in ("Word", "@", "dot"),
        is_word or token in "+(",
        is_word,
        token == "\n",
    )


def make_cached_token_encoder() -> Callable[[str], bytes]:
    """Create a token encoder with an LRU cache that can be shared across `tokenize` calls."""
    plain_word_encoding = _encode_token("word")
    special_words = {*_WORD_TO_CUE_ID, *EMAIL_WORDS}

    @lru_cache(_TOKEN_CACHE_SIZE)
    def encode(token: str) -> bytes:
        return (
            plain_word_encoding
            if token.islower() and token.isalpha() and token not in special_words
            else _encode_token(token)
        )

    return encode


def tokenize(
    texts: Sequence[str], encode: Callable[[str], bytes] = _encode_token
) -> Tokens:
    newline_row = np.array([(-1, -1, -1, *np.frombuffer(encode("\n"), np.int64))])
    rows = [newline_row]
    for text_index, text in enumerate(texts):
        parts = _TOKEN.split(text)
        bounds = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[
            :-1
        ].reshape(-1, 2)
        encoded = np.frombuffer(b"".join(map(encode, parts[1::2])), np.int64).reshape(
            -1, _NUM_TOKEN_FIELDS
        )
        rows += [
            np.column_stack([np.full(len(bounds), text_index), bounds, encoded]),
            newline_row,
        ]
    return Tokens(*np.concatenate(rows).T.copy())


def find_offset_after_tokens(text: str, start: int, num_tokens: int) -> int:
    """Return the end offset of the next `num_tokens` tokens from `start`, or the text length if fewer remain."""
    last_match = next(islice(_TOKEN.finditer(text, start), num_tokens - 1, None), None)
    return last_match.end() if last_match else len(text)


def find_candidate_segments(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end token indices of candidate entities: single-line segments that are not all plain words."""
    starts = np.flatnonzero(tokens.opens)
    ends = np.flatnonzero(tokens.closes) + 1
    next_break, next_notable = (
        np.append(np.flatnonzero(mask), len(mask))[offsets_of(mask)[starts]]
        for mask in (tokens.breaks, tokens.notable)
    )
    num_ends_before = offsets_of(tokens.closes)
    counts = np.maximum(
        num_ends_before[np.minimum(starts + MAX_ENTITY_TOKENS, next_break)]
        - num_ends_before[next_notable],
        0,
    )
    return (
        np.repeat(starts, counts),
        ends[concat_ranges(num_ends_before[next_notable], counts)],
    )


def hash_contexts(tokens: Tokens, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash everything `features` reads from each segment and its context, so equal hashes imply equal features."""
    values = (tokens.start == np.roll(tokens.end, 1)).astype(np.uint64)
    for field in (
        tokens.shape,
        tokens.outline,
        tokens.cue,
        tokens.digits,
        tokens.above_byte,
    ):
        values = values * GOLDEN_GAMMA + field.view(np.uint64)
    values = np.pad(mix64(values), (TOKENS_BEFORE, TOKENS_AFTER), "wrap")
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(values * powers, include_initial=True)
    return (
        prefix_sums[TOKENS_BEFORE + TOKENS_AFTER :][end] - prefix_sums[start]
    ) * inverse_powers[start]


def _hash_sequences(
    values: np.ndarray, no_space_before: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Hash each segment's token values, including whether whitespace separates consecutive tokens."""
    hashes = np.empty((MAX_ENTITY_TOKENS, len(values)), np.uint64)
    hashes[0], values_with_spacing = values, (2 * values + no_space_before).astype(
        np.uint64
    )
    for offset in range(1, MAX_ENTITY_TOKENS):
        hashes[offset] = hashes[offset - 1] * GOLDEN_GAMMA + np.roll(
            values_with_spacing, -offset
        )
    return hashes[end - start - 1, start]


def features(tokens: Tokens, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a features x candidates matrix of hash bucket indices.

    Most features describe the whole segment, which a token-level tagger cannot do.
    """
    no_space_before = (tokens.start == np.roll(tokens.end, 1)).astype(np.int64)
    last = end - 1
    length = end - start
    shapes, coarse_shapes = (
        _hash_sequences(values, no_space_before, start, end)
        for values in (tokens.shape, tokens.outline)
    )
    num_digits, num_above_byte, num_plain_words = (
        prefix_sums[end] - prefix_sums[start]
        for prefix_sums in map(
            offsets_of, (tokens.digits, tokens.above_byte, tokens.plain_word)
        )
    )
    num_spaces = (
        length
        - 1
        - (offsets_of(no_space_before)[end] - offsets_of(no_space_before)[start + 1])
    )
    cue = np.zeros_like(tokens.cue)
    for distance in reversed(range(1, _CUE_WINDOW_SIZE + 1)):
        lagged_cue = np.roll(tokens.cue, distance)
        cue = np.where(
            (lagged_cue > 0) | np.roll(tokens.breaks == 1, distance), lagged_cue, cue
        )
    templates = [
        (length,),
        (shapes,),
        (coarse_shapes,),
        (shapes, cue[start]),
        (coarse_shapes, cue[start]),
        (coarse_shapes, num_digits),
        (coarse_shapes, num_above_byte > 0),
        (num_digits, cue[start]),
        (num_plain_words, np.minimum(num_spaces, 3)),
        (tokens.shape[start], no_space_before[start]),
        (tokens.shape[last], num_digits > 0),
        (
            tokens.shape[start],
            tokens.outline[last],
            np.minimum(length, 4),
            num_plain_words > 0,
        ),
        (tokens.outline[start], tokens.shape[last], num_spaces > 0),
        (tokens.shape[start - 1], no_space_before[start], tokens.outline[start]),
        (tokens.shape[start - 2], tokens.shape[start - 1], no_space_before[start]),
        (
            tokens.outline[last],
            tokens.shape[end],
            no_space_before[end],
            np.roll(no_space_before, -1)[end],
        ),
    ]
    buckets = np.empty((len(templates), len(start)), np.int32)
    for template_index, template in enumerate(templates):
        hashes = np.full(len(start), template_index + 1, np.uint64)
        for component in template:
            hashes = hashes * GOLDEN_GAMMA + component.astype(np.uint64)
        buckets[template_index] = mix64(hashes) & (FEATURE_BUCKETS - 1)
    return buckets
