"""Utilities for processing text with NumPy in size-bounded Arrow batches, including tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_of,
    concat_ranges,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a slice and its intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = 0x20
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class HashedWords(NamedTuple):
    """Flattened token hashes for a batch of texts, and the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def _get_byte_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return np.diff(column.offsets) * column.type.value_type.byte_width
    return pc.binary_length(column).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of similar byte size, measured on the `sized_by` column.

    Batches without that column are not split.
    """
    for batch in batches:
        sizes = (
            _get_byte_lengths(batch[sized_by])
            if sized_by in batch.schema.names
            else np.zeros(len(batch), int)
        )
        boundaries = [
            *np.flatnonzero(run_start_mask(offsets_of(sizes)[:-1] // _SLICE_BYTES)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets a limit.

    Spark's default allows 64 MB of text per batch, and several copies of a batch are held in memory.
    """
    spark.conf.set(_BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, "4m"))


def map_batches(
    df: DataFrame, func: Callable[..., Sequence], schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply `func` to the columns of each slice of `df` produced by `slice_batches`.

    `func` must return the columns of `schema` as lists, Arrow arrays or NumPy arrays. It may change the row count.
    """
    _set_default_batch_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by):
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as a vectorized UDF that operates on Arrow arrays."""
    _set_default_batch_limit(SparkSession.active())

    def run(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(run, return_type)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with U+FFFD, since Spark does not validate strings on read."""
    try:
        return texts.cast(pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in raw_texts],
            pa.large_string(),
        )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text. Nulls are treated as empty."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span of `data` in 8-byte chunks. At least 8 bytes of padding must follow the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tails - byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        offsets_of(tail_counts)[:-1],
    )
    return hashes


def _tokenize_and_hash(texts: pa.Array, translation_table: bytes) -> HashedWords:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, sizes = flatten_text_bytes(
        pc.binary_join_element_wise(empty, texts.fill_null(""), space)
    )
    data = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(run_start_mask(data == _SPACE))
    starts, ends = boundaries[1::2], boundaries[2::2]
    return HashedWords(
        _hash_spans(data, starts, ends - starts),
        np.diff(np.searchsorted(starts, offsets_of(sizes))),
    )


def hash_whitespace_tokens(texts: pa.Array) -> HashedWords:
    """Hash whitespace-delimited tokens (matches of `WORD_PATTERN`), lowercasing only ASCII letters."""
    return _tokenize_and_hash(texts, _WHITESPACE_TRANSLATION)


def hash_alphanumeric_tokens(texts: pa.Array) -> HashedWords:
    """Hash lowercased alphanumeric tokens, so the result is insensitive to case and punctuation."""
    without_symbols = pc.replace_substring_regex(
        sanitize_utf8(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _tokenize_and_hash(pc.utf8_lower(without_symbols), _PUNCTUATION_TRANSLATION)


def find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, tokenized as in `hash_whitespace_tokens`."""
    data = np.frombuffer(
        b" " + text.translate(_WHITESPACE_TRANSLATION) + b" ", np.uint8
    )
    boundaries = np.flatnonzero(run_start_mask(data == _SPACE)) - 1
    return boundaries[1::2], boundaries[2::2]


def code_point_offsets(text: bytes) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end offset, to the number of code points that start before it."""
    return offsets_of((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
