"""Tests for splitting documents into shards balanced by byte size."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pytest import approx

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm import sharding
from tillcast.llm.sharding import assign_shards, write_shards


def create_skewed_documents_df(spark):
    """Create documents where a third share one text and the rest are duplicate pairs varying about 100x in size."""
    text_expr = "if(id % 3 = 0, repeat('h', 400), concat(id div 3, repeat('é', int(pow(id div 3 % 30, 2)))))"
    return spark.range(9000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def assert_slots_are_contiguous(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    "samples_per_range", [16, 1], ids=["ample sample", "overfull ranges"]
)
def test_shards_are_balanced_and_only_hot_key_is_split(
    spark, monkeypatch, samples_per_range
):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", samples_per_range)
    rows = (
        assign_shards(create_skewed_documents_df(spark))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(9000))
    assert_slots_are_contiguous(rows)
    shard_bytes = Counter()
    partition_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_bytes[row.shard] += len(row.text.encode()) + 1
        partition_bytes[row.task] += row.size
        shards_by_text[row.text].add(row.shard)
    assert [shard_bytes[shard] for shard in range(8)] == approx(
        [shard_bytes.total() / 8] * 8, rel=0.03
    )
    assert max(partition_bytes.values()) < shard_bytes.total() / 6
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "h" * 400
    ]


def test_shard_assignment_is_spark_native_and_independent_of_partitioning(
    spark, capsys
):
    docs_df = create_skewed_documents_df(spark).where("doc_id < 600")
    sharded_df = assign_shards(docs_df, 3)
    sharded_df.explain()
    assert values(sharded_df) == values(assign_shards(docs_df.repartition(5), 3))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Join")
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs_df.withColumn("slot", lit("replaced")))
    assert values(sharded_df.drop("size", "shard", "slot")) == values(docs_df)
    rows = sharded_df.collect()
    assert all(
        row.size == len((row.text or "").encode()) + 1 and 0 <= row.shard < 8
        for row in rows
    )
    assert_slots_are_contiguous(rows)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs_df = create_skewed_documents_df(spark).where("doc_id < 600")
    write_shards(docs_df, f"{tmp_path}/shards", 2)
    assert values(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text") == values(
        docs_df
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []
