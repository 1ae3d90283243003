"""Queries on the raw lines of the store-day export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import history as jobs
from tillcast.models.serving import predict_demand_with_status
from tillcast.operators import history
from tillcast.operators.zscores import store_baselines, unusual_days
from tillcast.plans import inputs
from tillcast.schemas import DAY_KEY
from tillcast.session import materialize, ensure_min_parallelism, new_scratch_path


def _read_parsed_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parse_store_days(
        ensure_min_parallelism(inputs.read(spark, data_dir, "store_day_lines"))
    )


def read_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines into typed rows and quarantine malformed lines with their raw text."""
    return jobs.read_store_days(
        spark, inputs.location(data_dir, "store_day_lines"), new_scratch_path(spark)
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open store-days with positive sales and their customer counts, using the latest line for each."""
    return history.trading_days(
        history.well_formed_days(_read_parsed_store_days(spark, data_dir))
    )


def attach_store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join store attributes onto each store-day, keeping stores that have no profile."""
    store_days_df = history.well_formed_days(
        _read_parsed_store_days(spark, data_dir)
    ).select("line_id", "store_id", "sale_date", "units")
    return history.attach_store_attributes(
        store_days_df, inputs.read(spark, data_dir, "store_profiles")
    )


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load would accept, and those it would exclude by reason."""
    return history.history_load_audit(_read_parsed_store_days(spark, data_dir))


def history_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous trading days for each store and classify them by severity."""
    daily_df = materialize(
        history.daily_history(_read_parsed_store_days(spark, data_dir)).select(
            *DAY_KEY, "total_quantity", "promo_flag"
        )
    )
    return unusual_days(daily_df, store_baselines(daily_df)).drop("product_id")


def history_to_next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each store's demand after its last trading day using the saved sequence model, or report why not."""
    model = inputs.load_demand_model(spark, data_dir)
    return predict_demand_with_status(
        history.daily_history(_read_parsed_store_days(spark, data_dir)), model
    ).drop("product_id")
