"""Queries that aggregate sales by day and maintain and replicate the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import daily as jobs
from tillcast.jobs import replication
from tillcast.operators import daily
from tillcast.plans import inputs
from tillcast.session import new_scratch_path


def _get_sales_and_daily_paths(data_dir: str) -> tuple[str, str]:
    return inputs.location(data_dir, "pos_transactions"), inputs.location(
        data_dir, "aggregated_sales"
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into units, revenue and average price per store, product and day."""
    return daily.daily_sales(inputs.read(spark, data_dir, "pos_transactions"))


def reconcile_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose stored totals do not match the source transactions."""
    stored_df = inputs.read(spark, data_dir, "aggregated_sales")
    sales_df = inputs.read(spark, data_dir, "pos_transactions")
    return daily.reconcile_daily_sales(stored_df, sales_df)


def refresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a copy of the daily table, adding all new days and the stored features."""
    sales_path, daily_path = _get_sales_and_daily_paths(data_dir)
    return jobs.refresh_daily(
        spark, [sales_path], new_scratch_path(spark), start_from=daily_path
    )


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one missed run date into a copy of the daily table and return the changed rows."""
    sales_path, daily_path = _get_sales_and_daily_paths(data_dir)
    return jobs.merge_features(
        spark,
        [sales_path],
        new_scratch_path(spark),
        inputs.MISSED_RUN_DATE,
        start_from=daily_path,
    )


def restate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed daily aggregates into a copy of the daily table and return it."""
    sales_path, daily_path = _get_sales_and_daily_paths(data_dir)
    return jobs.restate_daily_sales(
        spark, [sales_path], new_scratch_path(spark), start_from=daily_path
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the daily table for every date with sales and return the run log."""
    sales_path, daily_path = _get_sales_and_daily_paths(data_dir)
    output_dir = new_scratch_path(spark)
    return jobs.backfill_daily_runs(
        spark,
        [sales_path],
        f"{output_dir}/daily",
        f"{output_dir}/log",
        start_from=daily_path,
    )


def compact_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows retained by compaction, flagging those with conflicting duplicates."""
    return jobs.compact_daily_table(
        spark, inputs.location(data_dir, "aggregated_sales"), new_scratch_path(spark)
    )


def evolve_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows after a schema evolution that adds columns at the end of the history."""
    source_path = inputs.location(data_dir, "aggregated_sales")
    return jobs.evolve_daily_table(
        spark, source_path, new_scratch_path(spark), inputs.HISTORY_END
    )


def replicate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the daily rows and the top anomalies, and return the replica's daily table."""
    daily_path = inputs.location(data_dir, "aggregated_sales")
    anomalies_path = inputs.location(data_dir, "saved_anomalies")
    return replication.replicate_database(
        spark, daily_path, anomalies_path, new_scratch_path(spark)
    )
