"""From raw documents to training shards: language ID, near-deduplication, decontamination, mixing and sharding.

Every stage takes a session, the previous stage's output, and the data directory. Unused columns pass through
regardless of their names, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.language import fit_language_model, filter_by_language_score
from tillcast.llm.mixing import mix_documents, assign_cyclic_weights
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)
from tillcast.llm.sharding import assign_shards
from tillcast.session import new_scratch_path
from tillcast.sources.files import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below 0.5 for every language in the corpus.

    Documents without a `lang` and duplicate rows do not contribute to training, but are still scored and filtered.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one row per cluster, with the smallest id.

    Rows with a null id or no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the `benchmark` table.

    Rows with the same id, including null, are kept or dropped together. Null and blank texts never match an item.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that the source proportions match their weights.

    Null counts as its own source, a null text has size zero, and rows that share an id get the same number of copies.
    """
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns for every row, including duplicates and nulls."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each output as Parquet for the next stage to read.

    Pass the `work_dir` of an interrupted run to resume after its last completed stage.
    """
    checkpoints = Folder(spark, work_dir or new_scratch_path(spark))
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not checkpoints.exists(f"{name}.done"):
            output_name = (
                f"{name}-{len(checkpoints.names()) if checkpoints.exists() else 0}"
            )
            stage(spark, docs, sf_dir).write.parquet(
                f"{checkpoints.location}/{output_name}"
            )
            checkpoints.publish_text(f"{name}.done", output_name)
        docs = spark.read.parquet(
            f"{checkpoints.location}/{checkpoints.read_text(f'{name}.done')}"
        )
    return docs
