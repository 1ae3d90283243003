"""Size-balanced sharding by sample-based range partitioning, using only DataFrame operations.

Documents are ordered by text hash and then id hash, which randomizes the corpus order and makes duplicate texts
adjacent. A size-weighted sample of those keys gives quantile boundaries for many small ranges. Range sizes are
computed exactly, oversized ranges are resampled and split, and consecutive ranges are packed into shards. Only
per-range boundaries and totals reach the driver, and no task holds more than a few ranges regardless of shard size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.corpus import unused_column_name
from tillcast.session import staging, get_target_partition_count

_KEY_TYPE = "struct<text_hash: long, id_hash: long>"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
# Duplicate texts stay in one shard unless their size exceeds both this fraction of a shard and the largest document.
_WHOLE_GROUP_SHARE = 1 / 16


def _size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _build_shard_key() -> Column:
    return struct(
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        xxhash64("doc_id").alias("id_hash"),
    )


def _array_literal(values: Sequence, kind: str) -> Column:
    """Build an array literal that is sent to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")


def _find_range_index(key: Column, splitters: Sequence[Row]) -> Column:
    """Return the number of splitters less than or equal to `key`, using binary search."""
    bounds = _array_literal([splitter.asDict() for splitter in splitters], _KEY_TYPE)
    steps = _array_literal(
        [1 << power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


def _collect_range_stats(key_stats: DataFrame, splitters: Sequence[Row]) -> list[Row]:
    """Collect statistics for each non-empty range, ordered by range index."""
    range_stats = key_stats.groupBy(
        _find_range_index(col("key"), splitters).alias("number")
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(range_stats.collect())


def _sample_splitters(
    key_stats: DataFrame,
    splitters: Sequence[Row],
    oversized: set[int],
    target_bytes: float,
    seed: int,
) -> list[Row]:
    """Keys that cut the overfull ranges into pieces of about `target` bytes.

    A key is drawn with a probability in proportion to its bytes, and then stands for at least `step` of them.
    """
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / float(1 << 53)
    sample = key_stats.filter(
        uniform_hash * bytes_per_sample < col("bytes")
    ).withColumn("number", _find_range_index(col("key"), splitters))
    weight = greatest("bytes", lit(bytes_per_sample))
    byte_offset = (
        F.sum(weight).over(Window.partitionBy("number").orderBy("key")) - weight
    )
    is_oversized = get(
        _array_literal(
            [index in oversized for index in range(len(splitters) + 1)], "boolean"
        ),
        "number",
    )
    subranges = (
        sample.filter(is_oversized)
        .withColumn("piece", floor(byte_offset / target_bytes))
        .filter("piece > 0")
    )
    return [
        row.key
        for row in subranges.groupBy("number", "piece")
        .agg(F.min("key").alias("key"))
        .collect()
    ]


def _compute_balanced_ranges(key_stats: DataFrame, num_ranges: int) -> list[Row]:
    """Compute about `num_ranges` ranges, each at most twice the target size when its largest key is excluded."""
    splitters: list[Row] = []
    for attempt in count():
        ranges = _collect_range_stats(key_stats, splitters)
        target_bytes = sum(key_range.bytes for key_range in ranges) / num_ranges
        oversized = {
            key_range.number
            for key_range in ranges
            if key_range.bytes - key_range.largest > 2 * target_bytes
        }
        if not oversized:
            return ranges
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(
                    key_stats, splitters, oversized, target_bytes, attempt
                ),
            }
        )


def _group_ranges(ranges: Sequence[Row], max_group_bytes: float) -> list[list[Row]]:
    """Group consecutive ranges that share a text hash to colocate duplicates, unless they exceed `max_group_bytes`."""
    runs: list[list[Row]] = []
    for key_range in ranges:
        if runs and runs[-1][-1].last.text_hash == key_range.first.text_hash:
            runs[-1].append(key_range)
        else:
            runs.append([key_range])
    groups = []
    for run in runs:
        groups += (
            [run]
            if sum(key_range.bytes for key_range in run) <= max_group_bytes
            else [[key_range] for key_range in run]
        )
    return groups


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> list[dict[str, int]]:
    """Return each range's shard, chosen by the byte midpoint of its group, and its first slot in that shard."""
    total_bytes = sum(key_range.bytes for key_range in ranges)
    max_group_bytes = max(
        [
            _WHOLE_GROUP_SHARE * total_bytes / num_shards,
            *(key_range.largest for key_range in ranges),
        ]
    )
    assignments = []
    shard_row_counts = [0] * num_shards
    byte_offset = 0
    for group in _group_ranges(ranges, max_group_bytes):
        group_bytes = sum(key_range.bytes for key_range in group)
        shard = (2 * byte_offset + group_bytes) * num_shards // (2 * total_bytes)
        byte_offset += group_bytes
        for key_range in group:
            assignments.append({"shard": shard, "slot": shard_row_counts[shard]})
            shard_row_counts[shard] += key_range.rows
    return assignments


def assign_shards(
    docs: DataFrame, num_shards: int = 8, ranges_per_shard: int = 128
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text, plus 1), `shard` and `slot` (contiguous 0-based index within the shard).

    A shard's size deviates from the mean by at most about one range, one document or one small group of colocated
    duplicates. Large duplicate groups are spread across shards. Each partition holds consecutive slots in order.

    Null texts are treated as empty. Long texts are never split, so a shard may be empty. Rows with a null id are
    assigned like any other, and rows with the same id and text get consecutive slots. Existing `size`, `shard` and
    `slot` columns are overwritten and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError(
            "There must be at least one shard, and at least one range per shard."
        )
    num_partitions = get_target_partition_count(docs.sparkSession)
    with staging(docs.sparkSession) as stage:
        key_stats = docs.groupBy(_build_shard_key().alias("key")).agg(
            F.count("*").alias("rows"), F.sum(_size()).alias("bytes")
        )
        ranges = _compute_balanced_ranges(
            stage(key_stats),
            max(num_shards * ranges_per_shard, num_partitions * _RANGES_PER_TASK),
        )

    key_col, range_col, partition_col = (
        unused_column_name(docs, name) for name in ("key", "number", "task")
    )
    assignment = get(
        _array_literal(
            _assign_ranges_to_shards(ranges, num_shards),
            "struct<shard: int, slot: long>",
        ),
        range_col,
    )
    slot = (
        assignment["slot"]
        + row_number().over(
            Window.partitionBy(partition_col, range_col).orderBy(key_col)
        )
        - 1
    )
    return (
        docs.withColumns({key_col: _build_shard_key(), "size": _size()})
        .withColumn(
            range_col,
            _find_range_index(
                col(key_col), [key_range.first for key_range in ranges[1:]]
            ),
        )
        .withColumn(
            partition_col,
            floor(col(range_col) * (num_partitions / max(1, len(ranges)))).cast("int"),
        )
        .repartitionById(num_partitions, partition_col)
        .withColumns({"shard": assignment["shard"], "slot": slot})
        .drop(key_col, range_col, partition_col)
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int = 8) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)
