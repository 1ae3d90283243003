"""Approximate monitoring metrics. Tasks shuffle compact summaries instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    xxhash64,
)

from tillcast.operators.rows import rank_top_n
from tillcast.operators.zscores import store_baselines, with_z_scores
from tillcast.schemas import SERIES_KEY

# A theta sketch of 2^14 hashes is exact up to that many distinct values, with a 0.8% standard error above that.
_THETA_LOG_SIZE = 14

# Limits the quantile rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1_000


def approx_sales_summary(sales: DataFrame) -> DataFrame:
    """Return exact sale and unit totals per day, with approximate distinct counts of stores, products and series.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect the estimates.
    """

    def estimate_distinct(column: Column | str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _THETA_LOG_SIZE))

    return sales.groupBy(to_date("sold_at").alias("sale_date")).agg(
        count("*").alias("sale_count"),
        F.sum("quantity").alias("total_units"),
        estimate_distinct("store_id").alias("stores"),
        estimate_distinct("product_id").alias("products"),
        estimate_distinct(xxhash64(*SERIES_KEY)).alias("series"),
    )


def approx_busiest_stores(sales: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top `limit` stores, ranked by transaction count.

    The counts are exact: each task shuffles one partial count per store, which is no more than a sketch would
    hold, and the final aggregation is distributed across all tasks.
    """
    counts = sales.groupBy("store_id").agg(count("*").alias("estimated_sales"))
    return rank_top_n(counts, [desc("estimated_sales"), "store_id"], limit)


def approx_anomaly_cutoff(
    daily: DataFrame, anomaly_fraction: float = 0.05
) -> DataFrame:
    """Estimate the absolute z-score cutoff that flags `anomaly_fraction` of each store's rows. Reads `daily` twice."""
    scored = with_z_scores(daily, store_baselines(daily)).filter("z_score IS NOT NULL")
    cutoff = percentile_approx(
        F.abs("z_score"), 1 - anomaly_fraction, _QUANTILE_ACCURACY
    )
    return scored.groupBy("store_id").agg(
        count("*").alias("scored_rows"), cutoff.alias("cutoff")
    )
