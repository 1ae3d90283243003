"""Skew-aware joins between fact and lookup tables."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillcast.session import materialize, get_target_partition_count

# Hot keys are split into chunks sized to fit this many per task, so hash partitioning balances the load.
_CHUNKS_PER_TASK = 16

_BYTE_UNITS = "bkmgtp"
_ROW_OVERHEAD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_BYTE_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit or "b")


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8L * coalesce(array_size(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L", *string_sizes, *array_sizes]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _compute_salt_counts(key_counts: DataFrame) -> DataFrame:
    (total_rows,) = key_counts.agg(F.sum("count")).first()
    chunk_size = math.ceil(
        (total_rows or 1)
        / (_CHUNKS_PER_TASK * get_target_partition_count(key_counts.sparkSession))
    )
    salt_counts = key_counts.select(
        "key_hash", ceil(col("count") / chunk_size).alias("salts")
    )
    return salt_counts.filter("salts > 1")


def find_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Return each `key_hash` with more than one chunk of fact rows, and the number of `salts` needed to split it.

    The number of hot keys is bounded by the number of chunks, so the result is safe to broadcast.
    """
    return _compute_salt_counts(
        materialize(facts.groupBy(key_hash.alias("key_hash")).count())
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted sort-merge join. `hot_keys` must come from `find_hot_keys` on the `xxhash64` of the join keys."""
    salt_count = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("key_hash", xxhash64(*join_keys)).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    salted_facts = with_salt(facts, pmod(xxhash64(*salt_cols), salt_count))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    fact_count: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join facts to a lookup of scalar and numeric array columns. Supports inner, left, semi and anti joins.

    The lookup is materialised, unless it is already `stored`, and its size is estimated. If it fits the broadcast
    threshold, the facts are not shuffled. Otherwise, the facts are counted per key, hot keys are salted using
    `salt_cols`, and only their lookup rows are replicated. If the lookup already contains those counts, pass the
    column name as `fact_count` to save a pass over the facts.
    """
    lookup = lookup if stored else materialize(lookup)
    if _estimate_size_bytes(lookup) <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(broadcast(lookup), list(join_keys), how)
    # Identify keys by hash so that skewed null keys are detected and salted like any other key.
    key_hash = xxhash64(*join_keys)
    if fact_count is None:
        hot_keys = find_hot_keys(facts, key_hash)
    else:
        key_counts = lookup.select(
            key_hash.alias("key_hash"), col(fact_count).alias("count")
        )
        hot_keys = (
            _compute_salt_counts(key_counts)
            .groupBy("key_hash")
            .agg(F.max("salts").alias("salts"))
        )
    return salted_join(facts, lookup, hot_keys, join_keys, salt_cols, how)
