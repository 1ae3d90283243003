"""Streaming daily aggregates and the outputs derived from them: the daily table, alerts and the store ranking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.jobs.daily_table import merge_days, open_daily_table
from tillcast.operators.daily import accumulated_days, daily_sales, find_new_days
from tillcast.operators.messages import accepted_sales, no_messages
from tillcast.operators.rows import rank_top_n
from tillcast.operators.zscores import store_baselines, unusual_days
from tillcast.schemas import AMOUNT_TYPE, DAY_KEY, SALES_SCHEMA, create_empty_df
from tillcast.sources.changes import MergeRule
from tillcast.sources.datasets import read_daily_sales
from tillcast.sources.table import CommitMetadata, Table
from tillcast.streaming.feed import Feed, Sink


def _build_sum_exprs(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


_AVG_PRICE_EXPR = f"try_divide(CAST(sum(total_revenue) AS {AMOUNT_TYPE.simpleString()}), CAST(sum(total_quantity) AS decimal(19,0)))"
_DAILY_TOTALS_RULE = MergeRule(
    DAY_KEY,
    _build_sum_exprs("sale_count", "total_quantity", "total_revenue")
    | {"avg_price": _AVG_PRICE_EXPR},
)
_DAILY_UNITS_RULE = MergeRule(DAY_KEY, _build_sum_exprs("total_quantity"))
_STORE_TOTALS_RULE = MergeRule(
    ["store_id"], _build_sum_exprs("total_sales", "total_days")
)
_LATENESS_RULE = MergeRule(
    ["store_id", "sale_date"],
    _build_sum_exprs("sale_count", "late_count", "late_units")
    | {"max_days_late": "max(max_days_late)"},
)
_ALERTS_RULE = MergeRule(DAY_KEY, holds="severity IS NOT NULL")


def _make_additive_sink(table: Table, rule: MergeRule) -> Sink:
    """Create a sink that appends each batch's totals without reading the table. Totals are merged on read."""
    return table, partial(table.append, rule=rule)


def sum_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by `key_cols` and sum every other column."""
    return df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key_cols]
    )


def _aggregate_daily_units(sales: DataFrame) -> DataFrame:
    return daily_sales(sales).select(*DAY_KEY, "total_quantity")


def _create_day_partitioned_table(
    spark: SparkSession, path: str, template_df: DataFrame
) -> Table:
    return Table.create(
        spark, path, template_df.schema, dated_by="sale_date", period="day"
    )


def stream_daily_sales(
    spark: SparkSession, feed: Feed, totals_table: str
) -> StreamingQuery:
    """Maintain the sale count, units, revenue and average price per store, product and day."""
    table = _create_day_partitioned_table(
        spark, totals_table, daily_sales(create_empty_df(spark, SALES_SCHEMA))
    )
    return feed.follow_sales(
        spark, daily_sales, _make_additive_sink(table, _DAILY_TOTALS_RULE)
    )


def _aggregate_lateness(messages: DataFrame) -> DataFrame:
    days_late = greatest(datediff("received_at", "sold_at"), lit(0))
    return (
        accepted_sales(messages)
        .groupBy("store_id", to_date("sold_at").alias("sale_date"))
        .agg(
            count("*").alias("sale_count"),
            count_if(days_late > 0).alias("late_count"),
            F.sum(when(days_late > 0, col("quantity")).otherwise(0)).alias(
                "late_units"
            ),
            F.max(days_late).alias("max_days_late"),
        )
    )


def stream_late_sales(
    spark: SparkSession, feed: Feed, lateness_table: str
) -> StreamingQuery:
    """Track, per store and day, sales that arrive after their sale date and that a daily batch job would miss."""
    table = _create_day_partitioned_table(
        spark, lateness_table, _aggregate_lateness(no_messages(spark))
    )
    return feed.follow_messages(
        spark, _aggregate_lateness, _make_additive_sink(table, _LATENESS_RULE)
    )


def stream_daily_table(
    spark: SparkSession, feed: Feed, daily_table: str, start_from: str | None = None
) -> StreamingQuery:
    """Add incoming sales to the daily table's totals and recompute the features of all affected rows."""
    table = open_daily_table(spark, daily_table, start_from, features=True)
    sink = (
        table,
        lambda batch_df, metadata: merge_days(
            table, batch_df, accumulated_days, metadata, rewrite=False
        ),
    )
    return feed.follow_sales(spark, daily_sales, sink)


def stream_zscore_alerts(
    spark: SparkSession, feed: Feed, history: str, alerts_table: str, state: str
) -> StreamingQuery:
    """Raise an alert when a day's running unit total is an outlier for its store, and clear it when it no longer is.

    Store baselines are computed from `history` on the first run and then stay fixed. The baselines and
    running unit totals are stored under `state`.
    """
    empty_sales_df = create_empty_df(spark, SALES_SCHEMA)
    units_table = _create_day_partitioned_table(
        spark, f"{state}/units", _aggregate_daily_units(empty_sales_df)
    )
    baselines_df = store_baselines(read_daily_sales(spark, history))
    baselines_table = Table.create(spark, f"{state}/baselines", baselines_df.schema)
    if not baselines_table.was_written:
        baselines_table.replace(baselines_df)
    template_df = units_table.read().selectExpr(
        "*", "double(NULL) AS z_score", "string(NULL) AS severity"
    )
    output_table = _create_day_partitioned_table(spark, alerts_table, template_df)

    def update_alerts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        affected_partitions = units_table.partitions_of(batch_df)
        join_keys = list(DAY_KEY)
        units_df, active_alerts_df = (
            table.read_partitions(affected_partitions).join(
                batch_df, join_keys, "left_semi"
            )
            for table in (units_table, output_table)
        )
        # The full join gives resolved alerts a null severity, so the merge rule removes them.
        output_table.append(
            unusual_days(units_df, baselines_table.read()).join(
                active_alerts_df.select(*join_keys), join_keys, "full"
            ),
            metadata,
            _ALERTS_RULE,
        )

    return feed.follow_sales(
        spark,
        _aggregate_daily_units,
        _make_additive_sink(units_table, _DAILY_UNITS_RULE),
        (output_table, update_alerts),
    )


def stream_top_stores(
    spark: SparkSession, feed: Feed, ranking_table: str, state: str, stores: int = 5
) -> StreamingQuery:
    """Maintain a ranking of the top stores by units sold, with their average units per product and day.

    `state` holds the per-store totals and the days already counted, which prevents double counting in `total_days`.
    """
    empty_sales_df = create_empty_df(spark, SALES_SCHEMA)
    counted_days_table = _create_day_partitioned_table(
        spark,
        f"{state}/counted_days",
        _aggregate_daily_units(empty_sales_df).select(*DAY_KEY),
    )

    def find_uncounted_days(batch_df: DataFrame) -> DataFrame:
        return find_new_days(
            batch_df,
            counted_days_table.read_partitions(
                counted_days_table.partitions_of(batch_df)
            ),
        )

    def build_increments(units_df: DataFrame, new_days_df: DataFrame) -> DataFrame:
        sales_increments_df = units_df.selectExpr(
            "store_id", "total_quantity AS total_sales", "0L AS total_days"
        )
        return sales_increments_df.unionByName(
            new_days_df.selectExpr("store_id", "0L AS total_sales", "1L AS total_days")
        )

    totals_table = Table.create(
        spark,
        f"{state}/store_totals",
        build_increments(_aggregate_daily_units(empty_sales_df), empty_sales_df).schema,
    )

    def update_totals(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        totals_table.append(
            sum_by_key(
                build_increments(batch_df, find_uncounted_days(batch_df)), "store_id"
            ),
            metadata,
            _STORE_TOTALS_RULE,
        )

    def rank_stores() -> DataFrame:
        store_stats_df = totals_table.read().withColumn(
            "avg_daily_sales", expr("total_sales / total_days")
        )
        return rank_top_n(store_stats_df, [desc("total_sales"), "store_id"], stores)

    output_table = Table.create(spark, ranking_table, rank_stores().schema)
    # Write the totals first: if that write is retried, the batch's new days must not yet be marked as counted.
    return feed.follow_sales(
        spark,
        _aggregate_daily_units,
        (totals_table, update_totals),
        (
            counted_days_table,
            lambda batch_df, metadata: counted_days_table.append(
                find_uncounted_days(batch_df), metadata
            ),
        ),
        (
            output_table,
            lambda _, metadata: output_table.replace(rank_stores(), metadata),
        ),
    )
