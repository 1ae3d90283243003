"""Exact deduplication using deterministic block ids, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, and sorting assigns every distinct block an integer id. Adjacent ids are
then paired and assigned ids in the same way, level by level, until each document has a single id. Two documents end
with the same id on the same level if and only if their texts are equal: hashes are used only for partitioning,
never to test blocks for equality. The texts are shuffled once, in rows no larger than a block.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillcast.llm.arrays import as_binary_array, parent_indices, concat_ranges
from tillcast.llm.corpus import select_unique_texts
from tillcast.llm.texts import map_batches, flatten_text_bytes
from tillcast.operators.joins import find_hot_keys, join_lookup
from tillcast.session import Stager, stage_as_parquet, staging

_BLOCK_ID_BITS = 63


def normalize_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` normalized for comparison: ASCII-lowercased, with nulls as empty strings."""
    return map_batches(
        select_unique_texts(docs),
        lambda ids, texts: (ids, _normalize_text_array(texts)),
        "doc_id long, text string",
    )


def _normalize_text_array(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null(""))


def _split_into_blocks(block_bytes: int, ids: pa.Array, texts: pa.Array) -> tuple:
    data, sizes = flatten_text_bytes(_normalize_text_array(texts))
    counts = np.maximum(1, -(-sizes // block_bytes))
    doc_idx = parent_indices(counts)
    block_idx = concat_ranges(0, counts)
    blocks = as_binary_array(
        data, np.minimum(block_bytes, sizes[doc_idx] - block_idx * block_bytes)
    )
    return ids.take(doc_idx), block_idx, counts[doc_idx], blocks


def _assign_block_ids(blocks: DataFrame, bucket_bits: int) -> DataFrame:
    """Replace each `block` with an id (`name`): its hash bucket, then its rank among the bucket's distinct blocks.

    Skewed buckets are salted across several window partitions. Each partition also gets one copy of all the
    bucket's distinct blocks, so that ranks are consistent across salts.
    """
    bucket = shiftrightunsigned(xxhash64("block"), 64 - bucket_bits)
    hot_keys = find_hot_keys(blocks, bucket)
    bucketed = blocks.withColumn("key_hash", bucket).join(
        broadcast(hot_keys), "key_hash", "left"
    )
    salted = bucketed.withColumn(
        "salt", expr("pmod(xxhash64(doc_id, place), coalesce(salts, 1))")
    )
    if hot_keys.count():
        hot_blocks = (
            bucketed.filter("salts IS NOT NULL")
            .select("key_hash", "salts", "block")
            .distinct()
        )
        replicated = hot_blocks.withColumn(
            "salt", expr("explode(sequence(0, salts - 1))")
        )
        salted = salted.unionByName(replicated, allowMissingColumns=True)

    rank_limit = 1 << (_BLOCK_ID_BITS - bucket_bits)
    ranked = salted.withColumn(
        "rank",
        dense_rank().over(Window.partitionBy("key_hash", "salt").orderBy("block")),
    )
    overflow = raise_error(
        "A bucket holds more distinct blocks than it has names. Lower bucket_bits."
    )
    block_id = when(
        col("rank") < rank_limit, col("key_hash") * rank_limit + col("rank")
    ).otherwise(overflow)
    return ranked.filter("doc_id IS NOT NULL").select(
        "doc_id", "place", "blocks", block_id.alias("name")
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent block ids to form the next level's blocks. A trailing unpaired id is padded with -1."""
    left = "max(if(place % 2 = 0, name, -1))"
    right = "max(if(place % 2 = 1, name, -1))"
    pairs = block_ids.groupBy(
        "doc_id", expr("place div 2 AS pair"), expr("(blocks + 1) div 2 AS pairs")
    )
    return pairs.agg(expr(f"array({left}, {right})")).toDF(
        "doc_id", "place", "blocks", "block"
    )


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, bucket_bits: int, keep: Stager
) -> DataFrame:
    """Return each `doc_id` with its final `level` and block id (`name`), which together identify its content."""
    blocks = map_batches(
        texts,
        partial(_split_into_blocks, block_bytes),
        "doc_id long, place long, blocks long, block binary",
    )
    finished = []
    while True:
        block_ids = keep(_assign_block_ids(blocks, bucket_bits))
        finished.append(
            block_ids.filter("blocks = 1").select(
                "doc_id", lit(len(finished)).alias("level"), "name"
            )
        )
        unfinished = block_ids.filter("blocks > 1")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, finished)
        blocks = keep(_pair_adjacent_blocks(unfinished))


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 4096, bucket_bits: int = 40
) -> DataFrame:
    """Return each `doc_id` with `keep_id` (the largest id in its duplicate group), `group_size` and a `kept` flag.

    Texts are duplicates if they are identical after ASCII lowercasing. Null and empty texts form one group, and
    texts of any length are compared in full. Rows with a null id are dropped, rows that share an id count once (see
    `select_unique_texts`), other columns are ignored and empty input gives an empty result. Neither `block_bytes`
    nor `bucket_bits` affects the result.
    """
    if block_bytes < 1 or not 0 < bucket_bits < _BLOCK_ID_BITS:
        raise ValueError(
            f"block_bytes must be positive, and bucket_bits between 1 and {_BLOCK_ID_BITS - 1}."
        )
    with staging(docs.sparkSession) as stage:
        content_ids = _compute_content_ids(
            select_unique_texts(docs), block_bytes, bucket_bits, stage
        )
        key = ["level", "name"]
        groups = content_ids.groupBy(*key).agg(
            F.max("doc_id").alias("largest"), count("*").alias("members")
        )
        joined = join_lookup(
            content_ids,
            groups.filter("members > 1"),
            key,
            ["doc_id"],
            "left",
            fact_count="members",
        )
        return stage_as_parquet(
            joined.selectExpr(
                "doc_id",
                "coalesce(largest, doc_id) AS keep_id",
                "coalesce(members, 1) AS group_size",
                "coalesce(largest = doc_id, true) AS kept",
            )
        )
