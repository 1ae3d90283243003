"""Streaming jobs that maintain one row per series, updated whenever the series has new sales.

The results depend only on each series' most recent days with sales. A day that falls out of this window
can never re-enter it, so it is evicted, which keeps the state bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.arithmetic import wide_rounded_ratio
from tillcast.models.demand_model import load_model
from tillcast.models.serving import predict_demand_with_status
from tillcast.operators.daily import wide_totals
from tillcast.operators.inventory import PLAN_ROWS, StockPolicy, reorder_status
from tillcast.operators.sequences import HISTORY_ROWS
from tillcast.schemas import DAY_KEY, SALES_SCHEMA, SERIES_KEY, create_empty_df
from tillcast.sources.changes import MergeRule
from tillcast.sources.table import CommitMetadata, Table
from tillcast.streaming.feed import Feed, Reduce
from tillcast.streaming.ingest import ingest_transactions
from tillcast.streaming.totals import sum_by_key

_LATEST_SERIES_RULE = MergeRule(SERIES_KEY)


def _aggregate_daily_units(sales: DataFrame) -> DataFrame:
    return wide_totals(sales).drop("total_revenue")


def _build_series_state(totals_df: DataFrame, num_days: int) -> DataFrame:
    """Return each series' `sale_count` and totals for its latest `num_days`. Null dates only add to the count."""
    day_struct = struct(*totals_df.drop(*SERIES_KEY, "sale_count").columns)
    newest_first = sort_array(
        collect_list(when(isnotnull("sale_date"), day_struct)), asc=False
    )
    sale_count = F.sum("sale_count").alias("sale_count")
    return totals_df.groupBy(*SERIES_KEY).agg(
        sale_count, F.slice(newest_first, 1, num_days).alias("days")
    )


def _explode_days(series: DataFrame) -> DataFrame:
    return series.select(*SERIES_KEY, inline("days"))


def _start_series_stream(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    state: str,
    num_days: int,
    aggregate: Reduce,
    compute_output: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a stream that stores series state under `state` and upserts `compute_output` results to `output_path`."""
    state_table = Table.create(
        spark,
        f"{state}/recent_days",
        _build_series_state(
            aggregate(create_empty_df(spark, SALES_SCHEMA)), num_days
        ).schema,
    )
    output_table = Table.create(
        spark, output_path, compute_output(state_table.read()).schema
    )

    def read_affected_series(batch_df: DataFrame) -> DataFrame:
        return state_table.read().join(batch_df, list(SERIES_KEY), "left_semi")

    def update_state(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        existing_df = read_affected_series(batch_df)
        for part_df in (_explode_days(existing_df), existing_df.drop("days")):
            batch_df = batch_df.unionByName(part_df, allowMissingColumns=True)
        state_table.append(
            _build_series_state(sum_by_key(batch_df, *DAY_KEY), num_days),
            metadata,
            _LATEST_SERIES_RULE,
        )

    def upsert_output(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        output_table.append(
            compute_output(read_affected_series(batch_df)),
            metadata,
            _LATEST_SERIES_RULE,
        )

    return feed.follow_sales(
        spark, aggregate, (state_table, update_state), (output_table, upsert_output)
    )


def _compute_reorder_status(series: DataFrame, policy: StockPolicy) -> DataFrame:
    return reorder_status(_explode_days(series), policy)


def stream_reorder_status(
    spark: SparkSession,
    feed: Feed,
    status_table: str,
    state: str,
    policy: StockPolicy = StockPolicy(),
) -> StreamingQuery:
    """Maintain the latest safety stock, reorder point and reorder status for each series."""
    return _start_series_stream(
        spark,
        feed,
        status_table,
        state,
        PLAN_ROWS,
        _aggregate_daily_units,
        partial(_compute_reorder_status, policy=policy),
    )


def stream_next_day_demand(
    spark: SparkSession, feed: Feed, model: str, demand_table: str, state: str
) -> StreamingQuery:
    """Maintain a next-day demand forecast for each series. The model is loaded once, when the stream starts."""
    demand_model = load_model(spark, model)
    avg_price = wide_rounded_ratio(col("total_revenue"), col("total_quantity"))

    def forecast_demand(series: DataFrame) -> DataFrame:
        return predict_demand_with_status(
            _explode_days(series).withColumn("avg_price", avg_price), demand_model
        )

    return _start_series_stream(
        spark, feed, demand_table, state, HISTORY_ROWS, wide_totals, forecast_demand
    )


def stream_ingest_to_reorder(
    spark: SparkSession,
    feed: Feed,
    transactions_table: str,
    rejects_table: str,
    status_table: str,
    state: str,
    policy: StockPolicy = StockPolicy(),
) -> list[StreamingQuery]:
    """Ingest till messages and stream from the transactions table to maintain each series' reorder status.

    The status includes the series' sale count. Returns both queries, which resume independently. If the feed
    only processes its backlog, the second query starts after the first has terminated.
    """

    def compute_status_with_count(series: DataFrame) -> DataFrame:
        return series.drop("days").join(
            _compute_reorder_status(series, policy), list(SERIES_KEY)
        )

    ingest_query = ingest_transactions(spark, feed, transactions_table, rejects_table)
    if not feed.every:
        ingest_query.awaitTermination()
    transactions_feed = Feed(
        transactions_table, f"{state}/progress", typed=True, every=feed.every
    )
    return [
        ingest_query,
        _start_series_stream(
            spark,
            transactions_feed,
            status_table,
            state,
            PLAN_ROWS,
            _aggregate_daily_units,
            compute_status_with_count,
        ),
    ]
