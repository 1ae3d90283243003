"""Queries that run a stream until all available input is processed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.jobs import exports
from tillcast.operators.messages import decode_messages
from tillcast.plans import inputs
from tillcast.schemas import MESSAGES_SCHEMA, SALES_SCHEMA
from tillcast.session import new_scratch_path
from tillcast.sources.datasets import read_dataset
from tillcast.sources.table import Table
from tillcast.streaming import ingest, series, totals
from tillcast.streaming.feed import Feed


class _StreamRun:
    """A streaming source over one input table, with fresh output, checkpoint and state paths."""

    def __init__(self, spark: SparkSession, data_dir: str, source: str):
        scratch_dir = new_scratch_path(spark)
        self.spark = spark
        self.feed = Feed(
            inputs.location(data_dir, source),
            f"{scratch_dir}/checkpoint",
            typed=source == "pos_transactions",
        )
        self.table = f"{scratch_dir}/table"
        self.state = f"{scratch_dir}/state"

    def table_after(self, query: StreamingQuery) -> DataFrame:
        query.awaitTermination()
        return Table(self.spark, self.table).read()


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored transactions as messages and return each payload with its decoded fields."""
    output_dir = new_scratch_path(spark)
    exports.publish_transactions(
        spark, [inputs.location(data_dir, "pos_transactions")], output_dir
    )
    return decode_messages(read_dataset(spark, output_dir, MESSAGES_SCHEMA)).select(
        "payload", *SALES_SCHEMA.names
    )


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all POS messages and return the transactions table."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    return run.table_after(
        ingest.ingest_transactions(spark, run.feed, run.table, f"{run.state}/rejects")
    )


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS messages rejected during ingestion, with the rejection reason."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    return run.table_after(ingest.stream_rejected_messages(spark, run.feed, run.table))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS messages into running totals per store, product and day."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    return run.table_after(totals.stream_daily_sales(spark, run.feed, run.table))


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and maximum delay of POS messages received after their sale date, per store and day."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    return run.table_after(totals.stream_late_sales(spark, run.feed, run.table))


def stream_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge POS messages into a copy of the daily table and return its totals and features."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    history_path = inputs.location(data_dir, "aggregated_sales")
    daily_df = run.table_after(
        totals.stream_daily_table(spark, run.feed, run.table, start_from=history_path)
    )
    return daily_df.drop("avg_price", "promo_flag", "day_of_week")


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-score alerts for daily POS quantities that are outliers relative to the store's history."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    history_path = inputs.location(data_dir, "aggregated_sales")
    return run.table_after(
        totals.stream_zscore_alerts(spark, run.feed, history_path, run.table, run.state)
    )


def stream_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the ranking of the five best-selling stores."""
    run = _StreamRun(spark, data_dir, "pos_transactions")
    return run.table_after(
        totals.stream_top_stores(spark, run.feed, run.table, run.state)
    )


def stream_reorder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the safety stock, reorder point and status of each series."""
    run = _StreamRun(spark, data_dir, "pos_transactions")
    return run.table_after(
        series.stream_reorder_status(spark, run.feed, run.table, run.state)
    )


def stream_ingest_to_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the ingestion and reorder streams and return the reorder status and sale count of each series."""
    run = _StreamRun(spark, data_dir, "pos_messages")
    table_paths = f"{run.state}/transactions", f"{run.state}/rejects", run.table
    _, reorder_query = series.stream_ingest_to_reorder(
        spark, run.feed, *table_paths, run.state
    )
    return run.table_after(reorder_query)


def stream_next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the next-day demand forecast for each series."""
    run = _StreamRun(spark, data_dir, "pos_transactions")
    model_path = inputs.location(data_dir, "demand_model")
    return run.table_after(
        series.stream_next_day_demand(spark, run.feed, model_path, run.table, run.state)
    )
