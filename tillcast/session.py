"""Spark session setup and helpers for checkpointing, staging, caching and repartitioning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tillcast.sources.files import own_folder

Stager = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Daily rows compress well, so even a small shuffle partition is expensive for a window function.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches repeat the same plans. These settings reuse generated code and speed up planning.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/tillcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def _round_trip_parquet(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which is smaller than a checkpoint and supports column pruning."""
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like `stage_as_parquet` whose staged files are deleted on exit."""
    with own_folder(spark, get_shared_dir(spark)) as staging_dir:
        yield lambda rows: _round_trip_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound model stages, which AQE would size by bytes rather than cost.

    Uses the larger of the shuffle partition count and the core count. Spark's default of 200 is ignored in local mode.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", shuffle_partitions
    )
    return max(spark.sparkContext.defaultParallelism, int(initial_partitions))


def repartition_by_hash(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Hash-partition a DataFrame into `get_target_partition_count` partitions.

    The key is hashed explicitly because Spark optimizes away a repartition on the same columns as the previous shuffle.
    """
    return rows.repartition(
        get_target_partition_count(rows.sparkSession), xxhash64(*key_columns)
    )


def ensure_min_parallelism(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan if parsing it would leave at least half the cores idle. Larger scans are not shuffled.

    A streaming DataFrame has no partition count, so pass a batch scan of the same files as `reference_df`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        df if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, *df.columns)
        if 0 < num_partitions <= num_cores // 2
        else df
    )
