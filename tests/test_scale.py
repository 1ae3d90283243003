"""Scalability tests: pushdown, shuffle counts, data skew and resilience to executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.samples import assign_ids, make_daily_series, values, write_rows
from tillcast.operators import joins
from tillcast.operators.features import build_anomaly_inputs
from tillcast.operators.joins import get_broadcast_threshold, join_lookup
from tillcast.operators.rows import with_running_offset
from tillcast.operators.sequences import get_latest_sequence
from tillcast.plans import daily, features, forecasts, inputs, inventory, reports
from tillcast.schemas import AGGREGATED_SALES_SCHEMA
from tillcast.session import (
    materialize,
    new_scratch_path,
    get_shared_dir,
    stage_as_parquet,
    staging,
)
from tillcast.sources import datasets
from tillcast.sources.datasets import read_daily_sales, read_sales


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_pushes_down_date_filters_and_prunes_columns(spark, small_dir, plan_of):
    actuals_plan = plan_of(reports.actuals_between(spark, small_dir))
    assert (
        "GreaterThanOrEqual(sale_date,2015-05-01)" in actuals_plan
        and "total_revenue" not in actuals_plan
    )
    sales_path = inputs.location(small_dir, "pos_transactions")
    day_plan = plan_of(read_sales(spark, sales_path, inputs.RUN_DATE, inputs.RUN_DATE))
    assert (
        "GreaterThanOrEqual(sold_at,2015-08-05T00:00)" in day_plan
        and "LessThan(sold_at,2015-08-06T00:00)" in day_plan
    )
    assert "avg_price" not in plan_of(inventory.inventory_kpis(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (daily.daily_sales, 1),
        (features.anomaly_inputs, 2),
        (features.latest_sequence, 2),
        (features.training_sequences, 2),
        (inventory.inventory_kpis, 2),
        (forecasts.trend_seasonal_forecast, 2),
    ],
)
def test_plan_has_expected_shuffles_and_map_side_aggregation(
    spark, small_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == shuffles
    assert "- HashAggregate" in plan.split("Exchange")[-1]
    assert "BatchEvalPython" not in plan


@pytest.fixture
def many_days(monkeypatch):
    """Return enough daily rows to fill 40 tasks."""
    monkeypatch.setattr("tillcast.operators.rows._TASK_ROWS", 100, raising=False)
    return [
        row | {"store_id": store_id}
        for store_id in range(400)
        for row in make_daily_series(range(10))
    ]


def test_sequence_parallelism_scales_with_table_size(
    spark, tmp_path, many_days, plan_of
):
    path = write_rows(
        tmp_path / "daily.parquet",
        assign_ids(many_days, "daily_id"),
        AGGREGATED_SALES_SCHEMA,
    )
    sequences_df = get_latest_sequence(read_daily_sales(spark, path))
    assert plan_of(sequences_df).count("Exchange") == 1
    assert (
        sequences_df.count() == 400 and get_max_partition_fraction(sequences_df) < 0.06
    )


def test_deduplicates_hot_keys_across_many_tasks(spark, tmp_path, many_days):
    path = write_rows(
        tmp_path / "daily.parquet",
        assign_ids(many_days[:2] * 2000, "daily_id"),
        AGGREGATED_SALES_SCHEMA,
    )
    assert (
        get_max_partition_fraction(datasets.read_daily_with_duplicates(spark, path))
        < 0.06
    )
    assert (
        values(read_daily_sales(spark, path), "daily_id")
        == values(spark.read.parquet(path), "daily_id")[-2:]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, set_conf, plan_of, how
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS store_id"
    )
    lookup_df = spark.range(0, 200, 2).selectExpr(
        "id AS store_id", "repeat('x', 100) AS name"
    )
    expected = values(facts_df.join(lookup_df, "store_id", how))

    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    broadcast_df = join_lookup(facts_df, lookup_df, ["store_id"], ["id"], how)
    assert (
        "BroadcastHashJoin" in plan_of(broadcast_df)
        and values(broadcast_df) == expected
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    salted_df = join_lookup(facts_df, lookup_df, ["store_id"], ["id"], how)
    assert (
        "SortMergeJoin [store_id" in plan_of(salted_df)
        and values(salted_df) == expected
    )
    assert get_max_partition_fraction(salted_df) < 0.25


def test_only_hot_keys_are_salted(spark):
    facts_df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS store_id")
    ((key, num_salts),) = values(joins.find_hot_keys(facts_df, col("store_id")))
    assert key == -1 and num_salts > 8


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("123", 123), ("4096b", 4096), ("64MB", 64 * 2**20)],
)
def test_broadcast_threshold_parses_size_units(spark, set_conf, setting, size):
    set_conf("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == size


def test_running_offsets_are_exact_across_partitions_and_avoid_skew(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        spark.range(5000)
        .selectExpr("if(id < 4500, 0, id) AS batch", "id", "id % 4 AS size")
        .repartition(3)
    )
    offsets_df = with_running_offset(df, ["batch", "id"], col("size"))
    expected = [(i, 6 * (i // 4) + sum(range(i % 4)), 7500) for i in range(5000)]
    assert values(offsets_df, "id", "offset", "total") == expected
    assert get_max_partition_fraction(offsets_df.filter("offset >= 0")) < 0.25

    per_batch_df = with_running_offset(df, ["id"], lit(1), within=["batch"])
    expected = [(i, i, 4500) if i < 4500 else (i, 0, 1) for i in range(5000)]
    assert values(per_batch_df, "id", "offset", "total") == expected
    assert get_max_partition_fraction(per_batch_df.filter("offset >= 0")) < 0.25


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        new_scratch_path(spark).startswith(checkpoint_dir)
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_staging_context_cleans_up_only_its_own_tables(spark):
    existing_df = stage_as_parquet(spark.range(3))
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with pytest.raises(ConnectionError), staging(spark) as stage:
        assert values(stage(existing_df)) == values(existing_df)
        raise ConnectionError
    assert (
        set(Path(get_shared_dir(spark)).iterdir()) == paths_before
        and existing_df.count() == 3
    )


def test_cluster_session_requires_checkpoint_dir():
    # Stub of a cluster session.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    # Stub of a local session with no spark.checkpoint.dir configured.
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_dir(local_session) == get_shared_dir(local_session) == dirs[1]
    assert dirs[1].startswith(str(tmp_path))
