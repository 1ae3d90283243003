"""Sales reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import exports
from tillcast.jobs import reports as jobs
from tillcast.operators import reports, sketches
from tillcast.plans import inputs
from tillcast.session import new_scratch_path


def _read_aggregated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "aggregated_sales")


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and date range of the stored daily table."""
    return reports.sales_summary(_read_aggregated_sales(spark, data_dir))


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics across all stores, with the anomaly status."""
    return reports.overview_report(
        _read_aggregated_sales(spark, data_dir),
        inputs.read(spark, data_dir, "saved_anomalies"),
    )


def last_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date per series, which marks the forecast origin and identifies inactive series."""
    return reports.last_sale_date(_read_aggregated_sales(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily units sold per store for the last calendar year of the history."""
    source_path = inputs.location(data_dir, "aggregated_sales")
    return exports.export_sales_trend(
        spark,
        source_path,
        new_scratch_path(spark),
        inputs.TREND_START,
        inputs.HISTORY_END,
    )


def actuals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily rows for the last three months of the history."""
    return reports.actuals_between(
        _read_aggregated_sales(spark, data_dir),
        inputs.ACTUALS_START,
        inputs.HISTORY_END,
    )


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by units sold."""
    return reports.top_stores(_read_aggregated_sales(spark, data_dir))


def refresh_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, build the four standard reports from its output and return their displayed metrics."""
    tables = ("pos_transactions", "aggregated_sales", "saved_anomalies", "demand_model")
    sales_path, stored_path, anomalies_path, model_path = (
        inputs.location(data_dir, table) for table in tables
    )
    scratch_dir = new_scratch_path(spark)
    date_range = (inputs.ACTUALS_START, inputs.HISTORY_END)
    daily_path = f"{scratch_dir}/daily"
    reports_path = f"{scratch_dir}/reports"
    return jobs.refresh_to_reports(
        spark,
        [sales_path],
        daily_path,
        anomalies_path,
        model_path,
        reports_path,
        *date_range,
        start_from=stored_path,
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data remaining at each stage from the daily table to the training samples."""
    return reports.dataset_profile(_read_aggregated_sales(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, anomaly and reorder metrics for each store."""
    return reports.store_scorecard(inputs.materialize_daily(spark, data_dir))


def approx_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales volume with approximate distinct counts of stores, products and series."""
    return sketches.approx_sales_summary(
        inputs.read(spark, data_dir, "pos_transactions")
    )


def approx_busiest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 stores by approximate transaction count."""
    return sketches.approx_busiest_stores(
        inputs.read(spark, data_dir, "pos_transactions")
    )
