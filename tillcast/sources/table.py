"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder loses data if the job fails midway, and a job cannot overwrite its own
input. Each write therefore goes to a new folder, and a manifest in `_versions` then lists the
folders that make up the table. Unaffected partitions are not rewritten, and no files are ever
deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from itertools import count
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, to_date, trunc
from pyspark.sql.types import StructField, StructType

from tillcast.functions.dates import in_date_range
from tillcast.schemas import conform_to_schema, create_empty_df
from tillcast.session import materialize
from tillcast.sources import changes, versions
from tillcast.sources.changes import MergeRule
from tillcast.sources.files import Folder

CommitMetadata = Mapping[str, Any]

# Partition name for unpartitioned tables. All other partitions are named after their start date.
_UNPARTITIONED = "all"

# Write tasks per table partition, before AQE splits or coalesces them.
_WRITE_SALT_BUCKETS = 8

# Suffix for folders of change records, which are merged with older rows on read.
_CHANGES_SUFFIX = "-changes"


def is_table(spark: SparkSession, location: str) -> bool:
    return versions.has_version(Folder(spark, location), 1)


class Table:
    """A snapshot of a table as of when it was opened, plus any commits made through this instance.

    Commits are atomic and fail if another writer has committed in the meantime. Commit metadata (`notes`)
    is committed with the data, so a job can record its progress without a second write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self.version, self._state = versions.read_latest_version(self._folder)
        self._writes = count()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        dated_by: str | None = None,
        period: Literal["month", "day"] = "month",
    ) -> Table:
        """Open a table, creating it if needed, optionally partitioned by the month or day of the `dated_by` column."""
        if not is_table(spark, location):
            folder = Folder(spark, location)
            if folder.exists() and set(folder.names()) - {versions.VERSIONS_DIR}:
                raise FileExistsError(
                    f"{location} already holds other files, which a new table would hide."
                )
            table_spec = {
                "schema": schema.jsonValue(),
                "dated_by": dated_by,
                "period": period,
                "rule": None,
            }
            versions.commit_version(
                folder, 1, table_spec | {"folders": {}, "notes": {}, "appended": []}
            )
        return cls(spark, location)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def notes(self) -> CommitMetadata:
        return self._state["notes"]

    @property
    def was_written(self) -> bool:
        """Whether the table has had any commit since creation, including an empty one."""
        return self.version > 1

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read all rows or, for a partitioned table, those dated `first` to `last`, with partition pruning."""
        df = self.read_partitions(self.partitions_between(first, last))
        return (
            df.filter(in_date_range(self._state["dated_by"], first, last))
            if first or last
            else df
        )

    def read_partitions(self, partition_names: Iterable[str]) -> DataFrame:
        partitions = [self._state["folders"].get(name, []) for name in partition_names]
        folders_to_merge = [
            folder
            for folders in partitions
            if _CHANGES_SUFFIX in "".join(folders)
            for folder in folders
        ]
        df = self.scan(
            [
                folder
                for folders in partitions
                if _CHANGES_SUFFIX not in "".join(folders)
                for folder in folders
            ]
        )
        return (
            df.union(
                self._combined(folders_to_merge).filter(self._state["rule"]["holds"])
            )
            if folders_to_merge
            else df
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders without applying the merge rule."""
        paths = [f"{self.location}/{name}" for name in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def partitions_between(self, first: date | None, last: date | None) -> list[str]:
        """Return the existing partitions that may contain rows in the date range."""
        if first and self._state["period"] == "month":
            first = first.replace(day=1)
        start = first.isoformat() if first else ""
        end = (last or date.max).isoformat()
        return [
            name
            for name in self._state["folders"]
            if name == _UNPARTITIONED or start <= name <= end
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` belong to. Collects at most one name per calendar day."""
        if not self._state["dated_by"]:
            return [] if df.isEmpty() else [_UNPARTITIONED]
        periods_df = df.select(self._period_start().alias("period")).distinct()
        return [name for (name,) in periods_df.selectExpr("string(period)").collect()]

    def add_columns(self, columns: Iterable[StructField]) -> list[str]:
        """Add any missing columns to the schema and return their names. They are null for existing rows."""
        current_schema = self.schema
        missing = [
            StructField(field.name, field.dataType)
            for field in columns
            if field.name not in current_schema.names
        ]
        if missing:
            self._publish(
                appended=[], schema=StructType([*current_schema, *missing]).jsonValue()
            )
        return [field.name for field in missing]

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        rule: MergeRule | None = None,
    ) -> None:
        """Append rows, to be merged by key on read if a `rule` is given. Large folders are not rewritten."""
        folders = self._state["folders"] | self._tidied()
        new_folders = self._write(
            conform_to_schema(df, self.schema), amends=bool(rule and folders)
        )
        self._publish(
            folders=folders
            | {
                name: folders.get(name, []) + added
                for name, added in new_folders.items()
            },
            notes={**self.notes, **(metadata or {})},
            rule=asdict(rule) if rule else self._state.get("rule"),
            appended=None if rule else [folder for (folder,) in new_folders.values()],
        )

    def append_new_rows(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Append rows whose key is not yet in the table. In a partitioned table, the key must include the date column."""
        if self.was_written:
            df = materialize(df)
            df = df.join(
                self.read_partitions(self.partitions_of(df)),
                list(key_columns),
                "left_anti",
            )
        self.append(df, metadata)

    def replace_partitions(
        self,
        partition_names: Iterable[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and add the rows of `df` in a single commit."""
        replaced_partitions = set(partition_names)
        folders = {
            name: paths
            for name, paths in self._state["folders"].items()
            if name not in replaced_partitions
        }
        for name, new_folders in self._write(
            conform_to_schema(df, self.schema)
        ).items():
            folders[name] = folders.get(name, []) + new_folders
        self._publish(folders=folders, notes={**self.notes, **(metadata or {})})

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return the materialized input.

        In a partitioned table, the key must include the date column.
        """
        df = materialize(df)
        affected_partitions = self.partitions_of(df)
        if affected_partitions or metadata:
            unchanged_df = self.read_partitions(affected_partitions).join(
                df, list(key_columns), "left_anti"
            )
            self.replace_partitions(
                affected_partitions,
                unchanged_df.unionByName(conform_to_schema(df, self.schema)),
                metadata,
            )
        return df

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table's data, schema and commit metadata."""
        self._publish(
            schema=df.schema.jsonValue(),
            folders=self._write(df),
            notes=dict(metadata or {}),
        )

    def superseded_folders(self) -> list[str]:
        """Return data folders not referenced by this version. A retention job may delete them while no job is running."""
        referenced = {
            folder.split("/")[0]
            for folders in self._state["folders"].values()
            for folder in folders
        }
        unreferenced = [
            name
            for name in self._folder.names()
            if name.startswith("rows-") and name not in referenced
        ]
        return [f"{self.location}/{name}" for name in unreferenced]

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        change_folders = [folder for folder in folders if _CHANGES_SUFFIX in folder]
        base_df = self.scan(
            [folder for folder in folders if _CHANGES_SUFFIX not in folder]
        )
        return (
            MergeRule(**self._state["rule"]).combine(base_df, self.scan(change_folders))
            if change_folders
            else base_df
        )

    def _tidied(self) -> dict[str, list[str]]:
        """Compact small folders in fragmented partitions and return those partitions' updated folder lists."""
        fragmented = {
            name: paths
            for name, paths in self._state["folders"].items()
            if len(paths) >= changes.MOST_FOLDERS
        }
        row_counts = (
            changes.count_rows_per_folder(self.scan(sum(fragmented.values(), [])))
            if fragmented
            else {}
        )
        for name, folders in fragmented.items():
            start_index = changes.find_compaction_start(
                [row_counts.get(folder, 0) for folder in folders]
            )
            if start_index < len(folders):
                df = (
                    self._combined(folders[start_index:])
                    if start_index
                    else self.read_partitions([name])
                )
                compacted = self._write(
                    df,
                    amends=start_index > 0
                    and _CHANGES_SUFFIX in "".join(folders[start_index:]),
                )
                fragmented[name] = folders[:start_index] + compacted.get(name, [])
        return fragmented

    def _period_start(self) -> Column:
        day = to_date(self._state["dated_by"])
        return trunc(day, "month") if self._state["period"] == "month" else day

    def _write(self, df: DataFrame, amends: bool = False) -> dict[str, list[str]]:
        """Write `df` to a new folder and return the relative paths by partition. Folder names sort in write order."""
        folder = f"rows-{self.version:010d}-{next(self._writes):06d}-{uuid.uuid4().hex}{_CHANGES_SUFFIX if amends else ''}"
        output_path = f"{self.location}/{folder}"
        if not self._state["dated_by"]:
            df.write.parquet(output_path)
            return {_UNPARTITIONED: [folder]}
        # Rebalancing coalesces small partitions into few files and splits skewed ones further than salting alone.
        salt = pmod(F.hash(*df.columns[:2]), lit(_WRITE_SALT_BUCKETS))
        rebalanced_df = df.withColumns(
            {"period": self._period_start(), "salt": salt}
        ).hint("rebalance", "period", "salt")
        rebalanced_df.drop("salt").write.partitionBy("period").parquet(output_path)
        partition_folders = [
            name for name in self._folder.names(folder) if name.startswith("period=")
        ]
        return {
            name.removeprefix("period="): [f"{folder}/{name}"]
            for name in partition_folders
        }

    def _publish(self, appended: Sequence[str] | None = None, **updates: Any) -> None:
        """Commit the next version. For append-only commits, `appended` lists the new folders for streaming readers."""
        if self.was_written and self._state | updates == self._state:
            return
        manifest = self._state | updates | {"appended": appended}
        versions.commit_version(self._folder, self.version + 1, manifest)
        self._state, self.version = manifest, self.version + 1


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Create or overwrite the table at `location` with `df` and return the saved data."""
    table = Table.create(df.sparkSession, location, df.schema)
    table.replace(df)
    return table.read()
