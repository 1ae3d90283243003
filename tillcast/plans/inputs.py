"""Readers for the input tables in a data directory, and the standard reporting dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.models.demand_model import DemandModel, load_model
from tillcast.operators.daily import repartition_by_series
from tillcast.session import stage_as_parquet
from tillcast.sources.datasets import read_daily_sales, read_dataset

RUN_DATE = date(2015, 8, 5)
MISSED_RUN_DATE = date(2015, 8, 1)
HISTORY_END = date(2015, 7, 31)
TREND_START = date(2015, 1, 1)
ACTUALS_START = date(2015, 5, 1)

TABLES = {
    "pos_messages": schemas.MESSAGES_SCHEMA,
    "pos_transactions": schemas.SALES_SCHEMA,
    "aggregated_sales": schemas.AGGREGATED_SALES_SCHEMA,
    "store_day_lines": schemas.STORE_DAY_LINES_SCHEMA,
    "store_profiles": schemas.STORE_PROFILES_SCHEMA,
    "saved_forecasts": schemas.SAVED_FORECASTS_SCHEMA,
    "saved_anomalies": schemas.SAVED_ANOMALIES_SCHEMA,
    "forecast_requests": schemas.FORECAST_REQUESTS_SCHEMA,
    "demand_model": schemas.DEMAND_MODEL_SCHEMA,
}


def location(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_dataset(spark, location(data_dir, table), TABLES[table])


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the stored daily rows."""
    return read_daily_sales(spark, location(data_dir, "aggregated_sales"))


def read_daily_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `daily` repartitioned by series, for queries that process whole series."""
    return repartition_by_series(daily(spark, data_dir))


def materialize_daily(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stage the key, quantity and extra `columns` of `daily` as Parquet to avoid recomputing them on reuse."""
    return stage_as_parquet(
        daily(spark, data_dir).select(*schemas.DAY_KEY, "total_quantity", *columns)
    )


def load_demand_model(spark: SparkSession, data_dir: str) -> DemandModel:
    return load_model(spark, location(data_dir, "demand_model"))
