"""Queries that forecast demand, and that summarise and evaluate stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.labels import format_with_thousands
from tillcast.jobs import forecasts as jobs
from tillcast.models import evaluation, fallback, serving, trend
from tillcast.operators import forecasts
from tillcast.operators.requests import requested_pairs
from tillcast.plans import inputs
from tillcast.session import new_scratch_path, stage_as_parquet


def _read_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return requested_pairs(inputs.read(spark, data_dir, "forecast_requests"))


def _read_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.stored_runs(inputs.read(spark, data_dir, "saved_forecasts"))


def _get_table_paths(data_dir: str, *tables: str) -> list[str]:
    return [inputs.location(data_dir, table) for table in tables]


def next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day demand for each series using the saved sequence model."""
    return serving.predict_next_day_demand(
        inputs.daily(spark, data_dir), inputs.load_demand_model(spark, data_dir)
    )


def forecast_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 7 days using the saved sequence model, returning one row per series."""
    return serving.build_forecast_records(
        inputs.daily(spark, data_dir),
        inputs.load_demand_model(spark, data_dir),
        horizon=7,
    )


def forecast_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90-day forecast per series from the saved sequence model. Also export and summarise it."""
    daily_path, model_path = _get_table_paths(
        data_dir, "aggregated_sales", "demand_model"
    )
    return jobs.forecast_demand(
        spark, daily_path, model_path, new_scratch_path(spark), horizon=90
    )


def _summarize_new_forecast(
    spark: SparkSession, data_dir: str, stretch: str, as_text: bool = False
) -> DataFrame:
    forecast_df = serving.recursive_forecast(
        inputs.daily(spark, data_dir),
        inputs.load_demand_model(spark, data_dir),
        horizon=90,
    )
    metric_names = ("avg_demand", "total_demand")
    formatted_cols = [
        format_with_thousands(name, decimals=2) for name in metric_names if as_text
    ]
    summary_df = forecasts.horizon_summary(forecast_df, stretch).select(
        "*", *formatted_cols
    )
    return summary_df.withColumns(
        {name: summary_df[name].cast("double") for name in metric_names}
    )


def forecast_90_days_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 90-day forecast per series and summarise it by 7-day period."""
    return _summarize_new_forecast(spark, data_dir, "week")


def forecast_90_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 90-day forecast per series and summarise it by 30-day period, as numbers and formatted text."""
    return _summarize_new_forecast(spark, data_dir, "month", as_text=True)


def store_forecast_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a store-level 90-day forecast from the saved sequence model. Also export and summarise it."""
    daily_path, model_path = _get_table_paths(
        data_dir, "aggregated_sales", "demand_model"
    )
    return jobs.forecast_stores(
        spark, daily_path, model_path, new_scratch_path(spark), horizon=90
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine recent actuals and the 90-day forecast with its band into one timeline per series."""
    daily_df = inputs.daily(spark, data_dir)
    forecast_df = stage_as_parquet(
        serving.recursive_forecast(daily_df, inputs.load_demand_model(spark, data_dir))
    )
    return forecasts.forecast_timeline(
        forecast_df, daily_df, inputs.ACTUALS_START, inputs.HISTORY_END
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-day demand prediction for each request, or the reason none is available."""
    requests_path, daily_path, model_path = _get_table_paths(
        data_dir, "forecast_requests", "aggregated_sales", "demand_model"
    )
    return jobs.predict_requests(
        spark, requests_path, daily_path, model_path, new_scratch_path(spark)
    )


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 7 days per series from its trend and weekly seasonality, with an 80% prediction interval."""
    return trend.trend_seasonal_forecast(inputs.daily(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 7-day placeholder forecast for stored or requested pairs with fewer than two days of history."""
    return fallback.cold_start_forecast(
        inputs.daily(spark, data_dir),
        _read_requested_pairs(spark, data_dir),
        inputs.RUN_DATE,
    )


def forecast_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 7-day forecast for each stored or requested store-product pair to a new predictions table."""
    daily_path, requests_path = _get_table_paths(
        data_dir, "aggregated_sales", "forecast_requests"
    )
    return jobs.forecast_all_pairs(
        spark, daily_path, requests_path, new_scratch_path(spark), inputs.RUN_DATE
    )


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day demand for each stored or requested pair using the best model its history supports."""
    model = inputs.load_demand_model(spark, data_dir)
    daily_df = inputs.materialize_daily(spark, data_dir, "avg_price")
    return fallback.forecast_with_fallback(
        daily_df, _read_requested_pairs(spark, data_dir), model, inputs.RUN_DATE
    )


def rollout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved model and naive baseline errors per horizon day, holding out each series' last week."""
    return evaluation.rollout_backtest(
        inputs.daily(spark, data_dir), inputs.load_demand_model(spark, data_dir)
    )


def trend_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trend model's forecast and interval with actuals, holding out each series' last week."""
    return evaluation.trend_forecast_backtest(inputs.daily(spark, data_dir))


def save_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a predictions table from two overlapping loads: the earlier half of the stored forecasts, then all."""
    source_path = inputs.location(data_dir, "saved_forecasts")
    table_path = new_scratch_path(spark)
    forecasts_df = inputs.read(spark, data_dir, "saved_forecasts")
    (median_id,) = forecasts_df.selectExpr(
        "percentile_approx(forecast_id, 0.5, 100)"
    ).first()
    jobs.save_predictions(spark, source_path, table_path, up_to_id=median_id)
    return jobs.save_predictions(spark, source_path, table_path)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecast runs with day numbers and a band that widens over the horizon."""
    return forecasts.forecast_band(_read_stored_runs(spark, data_dir))


def forecast_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored forecast run by 7-day period."""
    return forecasts.horizon_summary(_read_stored_runs(spark, data_dir), "week")


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored forecast run by 30-day period."""
    return forecasts.horizon_summary(_read_stored_runs(spark, data_dir), "month")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store error metrics for the stored forecasts against actual sales."""
    return forecasts.forecast_errors(
        inputs.read(spark, data_dir, "saved_forecasts"), inputs.daily(spark, data_dir)
    )


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and band coverage for the stored forecasts by horizon week."""
    return forecasts.forecast_accuracy_by_horizon(
        _read_stored_runs(spark, data_dir), inputs.daily(spark, data_dir)
    )
