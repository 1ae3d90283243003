"""Queries on safety stock and reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import exports
from tillcast.models import serving
from tillcast.operators import inventory
from tillcast.operators.daily import daily_sales
from tillcast.plans import inputs
from tillcast.session import new_scratch_path


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the safety stock, reorder point and status for the latest 20 days of each series."""
    return exports.export_reorder_plan(
        spark, inputs.location(data_dir, "aggregated_sales"), new_scratch_path(spark)
    )


def store_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store-level safety stock, reorder point and status for the latest 20 days of each store."""
    daily_path = inputs.location(data_dir, "aggregated_sales")
    return exports.export_store_reorder_plan(spark, daily_path, new_scratch_path(spark))


def transactions_to_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reorder plan directly from transactions, without a stored daily table."""
    return inventory.reorder_plan(
        daily_sales(inputs.read(spark, data_dir, "pos_transactions"))
    )


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reorder plan into one row of KPIs per series."""
    return inventory.inventory_kpis(
        inventory.reorder_plan(inputs.daily(spark, data_dir))
    )


def forecast_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast-based and history-based reorder points for each series."""
    return serving.forecast_reorder_points(
        inputs.daily(spark, data_dir), inputs.load_demand_model(spark, data_dir)
    )
