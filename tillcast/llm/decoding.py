"""Decoders that each remove one layer of encoding and map every decoded byte back to its source offsets."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import parent_indices

# Longer streams are decompressed in chunks of at most this size.
MAX_INFLATED_BYTES = 1 << 24
# Twice the memory required by the highest xz preset.
_XZ_MEMORY_LIMIT_BYTES = 1 << 27


class DecodedChunk(NamedTuple):
    """Decoded bytes and their spans in the encoded input, either one span per byte or one for the whole chunk.

    `whole` is false if decompression was truncated. `piece` numbers the non-final chunks of a stream from 1, and
    their span extends to the end of the encoded input.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    whole: bool = True
    piece: int = 0


_PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
_PERCENT_OR_PLUS = re.compile(rb"%[0-9A-Fa-f]{2}|\+")
_ESCAPE = re.compile(
    rb"""\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\[\\"'/]"""
)
_ENTITY = re.compile(rb"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[a-z]{2,8});")
_BASE64 = re.compile(
    rb"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]*|[A-Za-z0-9+/_-]{20,}"
)
_HEX = re.compile(rb"[0-9A-Fa-f]{32,}")
_UTF16 = re.compile(rb"(?:[\x09-\x7E]\x00){8,}[\x09-\x7E]?")

# The rest of a word and up to four more on its line. A secret has at most three words, but escaped spaces may add more.
_NEARBY_WORDS = re.compile(
    rb"([^\s,<>()\[\]]*)(?:[\x20\t,<>()\[\]]+[^\s,<>()\[\]]+){0,4}"
)
# Applied to reversed data, matches the end of a line that is not wrapped base64.
_LINE_END_REVERSED = re.compile(rb"\n(?!\r?[A-Za-z0-9+/_-]{60})")

# Invisible characters and ASCII homoglyphs: no-break space, full-width forms and mathematical letters.
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_LOOKALIKE_CLASS = f"[{_INVISIBLE_CHARACTERS}\u00a0\uff01-\uff5e\U0001d400-\U0001d7ff]"
_LOOKALIKE = re.compile(
    rb"\xC2[\xA0\xAD]|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF"
    rb"|\xEF[\xBC\xBD][\x80-\xBF]|\xF0\x9D[\x90-\x9F][\x80-\xBF]"
)

# Magic bytes of gzip, zlib, bzip2 and xz streams.
_COMPRESSED = re.compile(
    rb"(?P<zlib>\x1F\x8B\x08|\x78[\x01\x5E\x9C\xDA])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xFD7zXZ\x00)"
)
_DECOMPRESSORS = {
    "deflate": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
    "zlib": lambda: zlib.decompressobj(zlib.MAX_WBITS | 32),
    "bzip2": lambda: bz2.BZ2Decompressor(),
    "xz": lambda: lzma.LZMADecompressor(memlimit=_XZ_MEMORY_LIMIT_BYTES),
}

# RE2 prefilter for texts that may contain encoded data. Compressed data is never valid text, so it needs no hint.
_ESCAPE_HINTS = [pattern.pattern.decode() for pattern in (_PERCENT, _ESCAPE, _ENTITY)]
ENCODING_HINT_PATTERN = "|".join(
    [*_ESCAPE_HINTS, r"[\w+/-]{20}", r"\x00", _LOOKALIKE_CLASS]
)


def _decode_percent(escape: bytes) -> bytes:
    return b" " if escape == b"+" else bytes([int(escape[1:], 16)])


def _decode_escape(escape: bytes) -> bytes:
    if len(escape) == 2:
        return escape[1:]
    value = int(escape[2:].strip(b"{}"), 16)
    return (
        bytes([value])
        if escape[1:2] == b"x"
        else chr(min(value, 0x10FFFF)).encode(errors="replace")
    )


def _decode_entity(entity: bytes) -> bytes:
    return html.unescape(entity.decode()).encode()


def _normalize_lookalike(character: bytes) -> bytes:
    return (
        b""
        if character.decode() in _INVISIBLE_CHARACTERS
        else unicodedata.normalize("NFKC", character.decode()).encode()
    )


def _find_context_spans(pattern: re.Pattern, data: bytes) -> list[tuple[int, int]]:
    """Return spans covering each match and its surrounding words, merging any that overlap."""
    match, spans = pattern.search(data), []
    reversed_data = data[::-1] if match else b""
    while match:
        start = (
            len(data)
            - _NEARBY_WORDS.match(reversed_data, len(data) - match.start()).end()
        )
        right_context = _NEARBY_WORDS.match(data, match.end())
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, right_context.end()))
        match = pattern.search(data, right_context.end(1))
    return spans


def _decode_escaped_spans(
    trigger: re.Pattern, escapes: re.Pattern, replace: Callable, data: bytes
) -> Iterator[DecodedChunk]:
    """Yield each `trigger` match, unescaped and with its context, since a secret may be only partly escaped.

    Using whole lines as context would copy the entire line for every combination of unrelated escapes in it.
    """
    for start, end in _find_context_spans(trigger, data):
        segment, parts, cursor = data[start:end], [], 0
        output_sizes = np.ones(len(segment), np.int8)
        ends = np.arange(1, len(segment) + 1)
        for escape in escapes.finditer(segment):
            decoded, (low, high) = replace(escape[0]), escape.span()
            parts += [segment[cursor:low], decoded]
            output_sizes[low], output_sizes[low + 1 : high], ends[low], cursor = (
                len(decoded),
                0,
                high,
                high,
            )
        source_offsets = parent_indices(output_sizes)
        yield DecodedChunk(
            b"".join(parts) + segment[cursor:],
            start + source_offsets,
            start + ends[source_offsets],
        )


def _decode_base64(data: bytes) -> Iterator[DecodedChunk]:
    """Decode runs of standard or URL-safe base64, including line-wrapped ones.

    All four alignments are tried because a run may begin with unrelated text.
    """
    for match in _BASE64.finditer(data):
        positions = match.start() + np.flatnonzero(
            np.frombuffer(match[0], np.uint8) > ord(" ")
        )
        encoded = match[0].translate(bytes.maketrans(b"-_", b"+/"), b"\r\n")
        for offset in range(4):
            size = (len(encoded) - offset) * 3 // 4
            decoded = base64.b64decode(
                encoded[offset:] + b"A" * ((offset - len(encoded)) % 4)
            )[:size]
            char_idx = offset + np.arange(size) * 4 // 3
            yield DecodedChunk(
                decoded, positions[char_idx], positions[char_idx + 1] + 1
            )


def _decode_hex(data: bytes) -> Iterator[DecodedChunk]:
    for match in _HEX.finditer(data):
        for start in (match.start(), match.start() + 1):
            starts = np.arange(start, match.end() - 1, 2)
            yield DecodedChunk(
                bytes.fromhex(data[start : starts[-1] + 2].decode()), starts, starts + 2
            )


def _decode_utf16(data: bytes) -> Iterator[DecodedChunk]:
    for match in _UTF16.finditer(data):
        starts = np.arange(*match.span(), 2)
        yield DecodedChunk(match[0][::2], starts, starts + 1)


def _find_last_line_end(decompressed: bytes) -> int:
    """Return the last line end that does not split a nested encoding, or 0 if there is none or the data is not text."""
    match = _LINE_END_REVERSED.search(decompressed[::-1])
    end = len(decompressed) - match.start() if match else 0
    try:
        decompressed[:end].decode()
    except UnicodeDecodeError:
        return 0
    return end


def _decompress_chunks(codec: str, data: bytes, start: int) -> Iterator[DecodedChunk]:
    decompressor = _DECOMPRESSORS[codec]()
    starts = np.array([start])
    ends = np.array([len(data)])
    buffer = decompressor.decompress(memoryview(data)[start:], MAX_INFLATED_BYTES)
    chunk_number = 0
    while len(buffer) == MAX_INFLATED_BYTES and not decompressor.eof:
        split_at = _find_last_line_end(buffer)
        chunk_number = chunk_number + 1
        if not split_at:
            yield DecodedChunk(buffer, starts, ends, whole=False)
            return
        yield DecodedChunk(buffer[:split_at], starts, ends, piece=chunk_number)
        buffer = buffer[split_at:] + decompressor.decompress(
            getattr(decompressor, "unconsumed_tail", b""), split_at
        )
    if decompressor.eof or chunk_number or codec != "deflate":
        yield DecodedChunk(buffer, starts, ends - len(decompressor.unused_data))


def _decompress_streams(data: bytes) -> Iterator[DecodedChunk]:
    """Try the input as a raw deflate stream, then decompress every stream found in it by its magic bytes."""
    for codec, start in [
        ("deflate", 0),
        *((match.lastgroup, match.start()) for match in _COMPRESSED.finditer(data)),
    ]:
        with suppress(zlib.error, lzma.LZMAError, OSError):
            yield from _decompress_chunks(codec, data, start)


DECODERS: dict[str, Callable[[bytes], Iterator[DecodedChunk]]] = {
    "url": partial(_decode_escaped_spans, _PERCENT, _PERCENT, _decode_percent),
    "form": partial(_decode_escaped_spans, _PERCENT, _PERCENT_OR_PLUS, _decode_percent),
    "escape": partial(_decode_escaped_spans, _ESCAPE, _ESCAPE, _decode_escape),
    "entity": partial(_decode_escaped_spans, _ENTITY, _ENTITY, _decode_entity),
    "lookalike": partial(
        _decode_escaped_spans, _LOOKALIKE, _LOOKALIKE, _normalize_lookalike
    ),
    "base64": _decode_base64,
    "hex": _decode_hex,
    "utf16": _decode_utf16,
    "compressed": _decompress_streams,
}
