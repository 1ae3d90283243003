"""Aggregate transactions into daily totals, deduplicate them and reconcile them with stored data."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from tillcast.functions.arithmetic import rounded_ratio
from tillcast.functions.dates import in_date_range
from tillcast.operators.rows import get_latest_rows
from tillcast.schemas import AMOUNT_TYPE, DAY_KEY, SERIES_KEY
from tillcast.session import stage_as_parquet, get_target_partition_count


@dataclass(frozen=True)
class SeriesFilter:
    """Filter rows by store, product or both. Matches all rows by default."""

    store_id: int | None = None
    product_id: int | None = None

    def of(self, df: DataFrame) -> DataFrame:
        for column, value in asdict(self).items():
            if value is not None:
                df = df.filter(col(column) == value)
        return df


def with_avg_price(totals: DataFrame) -> DataFrame:
    """Set `avg_price` to revenue per unit. It is null when returns bring the day's net quantity to zero."""
    return totals.withColumn(
        "avg_price",
        rounded_ratio(col("total_revenue").cast(AMOUNT_TYPE), col("total_quantity")),
    )


def wide_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sale count, units and revenue per store, product and day, using wide types to avoid overflow."""
    return sales.groupBy(*SERIES_KEY, to_date("sold_at").alias("sale_date")).agg(
        count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        expr("sum(quantity * price)").alias("total_revenue"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate transactions into sale count, units, revenue and average price per store, product and day."""
    return with_avg_price(
        wide_totals(sales).withColumn(
            "total_revenue", col("total_revenue").cast(AMOUNT_TYPE)
        )
    )


def aggregate_to_store_level(daily: DataFrame) -> DataFrame:
    """Aggregate to one series per store, with total units and the unweighted mean of non-null prices per date.

    `product_id` is set to the store ID, matching the store-day history.
    """
    totals = daily.groupBy("store_id", "sale_date").agg(
        F.sum("total_quantity").alias("total_quantity"),
        try_divide(F.sum("avg_price").cast("double"), count("avg_price")).alias(
            "avg_price"
        ),
    )
    return totals.withColumn("product_id", col("store_id"))


def deduplicate_days(stored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the latest row per store, product and date, even if an older row has fewer nulls.

    If the table has no `daily_id`, the column reads as null and an arbitrary row is kept for each key.
    """
    return get_latest_rows(
        stored.fillna({"daily_id": 0}), DAY_KEY, "daily_id", *extra_aggs
    )


def compact_days(stored: DataFrame) -> DataFrame:
    """Deduplicate daily rows, adding the row count per key (`copies`) and whether totals differ (`conflicting`)."""

    def has_conflict(name: str) -> Column:
        return expr(
            f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
        )

    conflicting = has_conflict("total_quantity") | has_conflict("total_revenue")
    return deduplicate_days(
        stored, count("*").alias("copies"), conflicting.alias("conflicting")
    )


def repartition_by_series(daily: DataFrame) -> DataFrame:
    """Repartition by series key explicitly so that the shuffle required by series windows uses all cores."""
    return daily.repartition(
        get_target_partition_count(daily.sparkSession), *SERIES_KEY
    )


def get_latest_days(daily: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows per series, ranked by `recency` (1 is the latest)."""
    recency = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("sale_date"))
    )
    return daily.withColumn("recency", recency).filter(col("recency") <= limit)


def find_new_days(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the rollup rows whose keys are not yet in `daily`."""
    return rollup.join(daily, list(DAY_KEY), "left_anti")


def restate_days(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Build replacement rows from the rollup totals, preserving the stored promotion flag and weekday."""
    return rollup.join(
        daily.select(*DAY_KEY, "promo_flag", "day_of_week"), list(DAY_KEY), "left"
    )


def accumulated_days(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the rollup totals to the stored totals, treating missing or null stored totals as 0."""
    total_cols = ("total_quantity", "total_revenue")
    existing = daily.selectExpr(
        *DAY_KEY,
        "promo_flag",
        "day_of_week",
        *[f"{name} AS stored_{name}" for name in total_cols],
    )
    accumulated = rollup.join(existing, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "promo_flag",
        "day_of_week",
        *[f"{name} + coalesce(stored_{name}, 0) AS {name}" for name in total_cols],
    )
    return with_avg_price(accumulated)


def reconcile_daily_sales(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Return mismatches between stored totals and transactions, for the dates present in both.

    `finding` is 'not_stored', 'no_sales' or 'differs'. The transaction date range is computed first to avoid
    reading stored history outside it.
    """
    sales_totals = stage_as_parquet(
        daily_sales(sales).selectExpr(
            *DAY_KEY, "total_quantity AS sold_quantity", "total_revenue AS sold_revenue"
        )
    )
    start_date, end_date = sales_totals.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    in_range = stored.filter(in_date_range("sale_date", start_date, end_date))
    stored_totals = deduplicate_days(in_range).selectExpr(
        *DAY_KEY,
        "daily_id",
        "total_quantity AS stored_quantity",
        "total_revenue AS stored_revenue",
    )

    def keep_shared_dates(df: DataFrame, other: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per calendar day, regardless of table size.
        return df.join(
            broadcast(other.select("sale_date").distinct()), "sale_date", "left_semi"
        )

    finding = (
        when(isnull("daily_id"), "not_stored")
        .when(isnull("sold_quantity"), "no_sales")
        .when(
            expr(
                "NOT (stored_quantity <=> sold_quantity AND stored_revenue <=> sold_revenue)"
            ),
            "differs",
        )
    )
    joined = keep_shared_dates(stored_totals, sales_totals).join(
        keep_shared_dates(sales_totals, in_range), list(DAY_KEY), "full"
    )
    amount_cols = ["stored_quantity", "sold_quantity", "stored_revenue", "sold_revenue"]
    return joined.select(*DAY_KEY, finding.alias("finding"), *amount_cols).filter(
        "finding IS NOT NULL"
    )


def build_run_log(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Summarize a rollup by date: sale count, rows that would be inserted or skipped, and inserted units."""
    joined = rollup.join(
        daily.select(*DAY_KEY, lit(True).alias("stored")), list(DAY_KEY), "left"
    )
    is_new = isnull("stored")
    return joined.groupBy(col("sale_date").alias("run_date")).agg(
        F.sum("sale_count").alias("sale_count"),
        count_if(is_new).alias("inserted"),
        count("stored").alias("skipped"),
        F.sum(when(is_new, col("total_quantity")).otherwise(0)).alias("inserted_units"),
    )
