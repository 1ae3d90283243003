"""Helpers for document ids, sampling, and filtering by id without shuffling the text of unmatched documents."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tillcast.functions.arithmetic import deterministic_uniform
from tillcast.session import materialize

# A Bloom filter is sized for at most this many keys and 64-bit blocks, regardless of how many keys it contains.
_MAX_KEYS = 4_000_000
_MAX_CELLS = 1 << 22
# Offsets of the six-bit hash fields that select which bits a key sets.
_BIT_FIELD_OFFSETS = (58, 52, 46, 40)

_EXCERPT_BYTES = 512


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, the two columns that most operators read."""
    return docs.select(doc_id(), col("text").cast("string").alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row with the greatest text. All rows with a null id are retained.

    The duplicate check reads only the ids, so no text is shuffled if they are already unique.
    """
    duplicate_ids = materialize(
        docs.groupBy(doc_id()).count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids.count() == 0:
        return docs
    candidates, unique_docs = split_by_ids(
        docs.filter("doc_id IS NOT NULL"), duplicate_ids
    )
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    deduplicated = (
        candidates.groupBy("doc_id").agg(max_row.alias("chosen")).select("chosen.*")
    )
    return unique_docs.union(deduplicated).union(docs.filter("doc_id IS NULL"))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Return one `text` per non-null `doc_id`, keeping the greatest text for duplicate ids."""
    return deduplicate_by_id(select_id_and_text(docs).filter("doc_id IS NOT NULL"))


def sample_excerpts(
    docs: DataFrame, label: Column, rate: Column, max_samples: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample up to `max_samples` (label, excerpt) training pairs, each a few hundred bytes from a random offset.

    Texts are sampled by hash at the given rate, so ids and partitioning have no effect and duplicates count once.
    """
    data = col("text").cast("string").cast("binary")
    max_offset = greatest(length(data) - _EXCERPT_BYTES, lit(0))
    excerpt = substring(
        data, pmod(xxhash64(data), max_offset + 1).cast("int") + 1, _EXCERPT_BYTES
    )
    candidates = docs.filter("text IS NOT NULL").select(
        (deterministic_uniform(seed, "text") / rate).alias("lot"), label, excerpt
    )
    sampled = candidates.filter("lot < 1").distinct().orderBy(1, 2).limit(max_samples)
    return [
        (label_value, bytes(content)) for _, label_value, content in sampled.collect()
    ]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, built by Spark and small enough to broadcast.

    It is only a prefilter that removes non-matching rows before an exact join. Beyond about 10 million keys the
    false positive rate keeps rising, which affects performance but not results.
    """

    def __init__(self, keys: DataFrame, key_hash: Column, bits_per_key: int = 16):
        (n_distinct,) = keys.agg(approx_count_distinct(key_hash, rsd=0.2)).first()
        self._size = min(
            _MAX_CELLS,
            1 << (min(n_distinct, _MAX_KEYS) * bits_per_key // 64).bit_length(),
        )
        self._cells = keys.groupBy(self._cell(key_hash).alias("cell")).agg(
            bit_or(_bloom_bit_mask(key_hash)).alias("bits")
        )

    def _cell(self, key_hash: Column) -> Column:
        return key_hash.bitwiseAND(self._size - 1)

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose hash may be in the filter and rows whose hash definitely is not."""
        cells = broadcast(self._cells)
        mask = _bloom_bit_mask(key_hash)
        might_contain = (cells["cell"] == self._cell(key_hash)) & (
            cells["bits"].bitwiseAND(mask) == mask
        )
        return df.join(cells, might_contain, "left_semi"), df.join(
            cells, might_contain, "left_anti"
        )

    def to_numpy(self) -> np.ndarray:
        """Collect the filter into a dense array for `probe_bloom_filter`."""
        nonzero_cells = self._cells.toArrow()
        cells = np.zeros(self._size, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cells.view(np.uint64)


def _bloom_bit_mask(key_hash: Column) -> Column:
    positions = [
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELD_OFFSETS
    ]
    return reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions],
    )


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that a `BloomFilter` may contain."""
    bits = cells[hashes.view(np.int64) & (len(cells) - 1)]
    indices = np.flatnonzero((bits >> (hashes >> _BIT_FIELD_OFFSETS[0])) & 1 == 1)
    for offset in _BIT_FIELD_OFFSETS[1:]:
        indices = indices[
            (bits[indices] >> ((hashes[indices] >> offset) & 63)) & 1 == 1
        ]
    return indices


def split_by_ids(docs: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` by `doc_id` into possible matches and definite non-matches of the materialized `ids_df`."""
    id_hash = xxhash64(col("doc_id").cast("long"))
    return BloomFilter(ids_df, id_hash).split(docs, id_hash)


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop the documents whose `doc_id` is in the materialized `ids_df`, preserving all columns."""
    candidates, unmatched = split_by_ids(docs, ids_df)
    excluded_ids = ids_df.select(
        col("doc_id").alias(unused_column_name(docs, "listed_id"))
    )
    return unmatched.union(
        candidates.join(
            excluded_ids, col("doc_id").eqNullSafe(excluded_ids[0]), "left_anti"
        )
    )
