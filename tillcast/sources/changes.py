"""Merge-on-read support: changes are stored separately from a table's base rows and merged at read time.

A stream's write volume therefore depends on the size of the micro-batch, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from tillcast.schemas import conform_to_schema

# Once a partition has this many folders, the next append compacts its small, recent ones.
MOST_FOLDERS = 16


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows with the same `key`. In a partitioned table, the key includes the date column.

    `totals` maps non-key columns to SQL aggregates; without it, the last write wins. A merged row that fails
    the `holds` predicate acts as a tombstone for its key.
    """

    key: Sequence[str]
    totals: Mapping[str, str] = field(default_factory=dict)
    holds: str = "true"

    def combine(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge both scans into one row per key. Only changed keys are shuffled; file paths give the write order."""
        key_columns = list(self.key)
        write_order = col("_metadata.file_path").alias("written")
        versions_df = changes_df.select("*", write_order)
        if self.totals:
            versions_df = changes_df.union(
                base_df.join(changes_df, key_columns, "left_semi").select(
                    *changes_df.columns
                )
            )
        value_columns = [name for name in changes_df.columns if name not in key_columns]
        merged_df = versions_df.groupBy(*key_columns).agg(
            *[
                expr(self.totals.get(name, f"max_by(`{name}`, written)")).alias(name)
                for name in value_columns
            ]
        )
        return conform_to_schema(merged_df, changes_df.schema).unionByName(
            base_df.join(changes_df, key_columns, "left_anti")
        )


def count_rows_per_folder(df: DataFrame) -> dict[str, int]:
    """Return the row count of each data folder in a table scan, using Parquet metadata."""
    folder = regexp_extract(
        "_metadata.file_path", r"/(rows-[^/]+(?:/period=[^/]+)?)/[^/]+$", 1
    )
    return dict(df.groupBy(folder).count().collect())


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest folder no larger than all newer ones combined, or `len(sizes)` if none.

    A row is rewritten about once each time its folder doubles in size, so large folders are rarely compacted.
    """
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes),
    )
