"""Jobs that publish the standard reports from any stored daily table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.daily import refresh_daily
from tillcast.models.demand_model import load_model
from tillcast.models.serving import recursive_forecast
from tillcast.operators.daily import SeriesFilter
from tillcast.operators.forecasts import forecast_timeline
from tillcast.operators.inventory import inventory_kpis, reorder_plan
from tillcast.operators.reports import displayed_figures, overview_report, top_stores
from tillcast.schemas import AGGREGATED_SALES_SCHEMA, SAVED_ANOMALIES_SCHEMA
from tillcast.session import staging
from tillcast.sources.datasets import read_daily_sales, read_dataset
from tillcast.sources.table import save_table


def publish_reports(
    spark: SparkSession,
    daily: str,
    anomalies: str,
    model: str,
    output: str,
    first: date,
    last: date,
    selection: SeriesFilter = SeriesFilter(),
) -> DataFrame:
    """Write the overview, top stores, forecast timeline and inventory KPIs, and return them formatted for display.

    Each report overwrites the table of the same name under `output`. The timeline shows actuals from `first`
    to `last`, followed by the 90-day forecast. `selection` filters all four reports.
    """
    demand_model = load_model(spark, model)
    daily_df = selection.of(read_daily_sales(spark, daily))
    raw_daily_df = selection.of(read_dataset(spark, daily, AGGREGATED_SALES_SCHEMA))
    anomalies_df = selection.of(read_dataset(spark, anomalies, SAVED_ANOMALIES_SCHEMA))
    with staging(spark) as stage:
        reports = {
            "overview": overview_report(raw_daily_df, anomalies_df),
            "top_stores": top_stores(raw_daily_df),
            "forecast_timeline": forecast_timeline(
                stage(recursive_forecast(daily_df, demand_model)), daily_df, first, last
            ),
            "inventory": inventory_kpis(reorder_plan(daily_df)),
        }
        return displayed_figures(
            *[save_table(df, f"{output}/{name}") for name, df in reports.items()]
        )


def refresh_to_reports(
    spark: SparkSession,
    sales: Sequence[str],
    daily_table: str,
    anomalies: str,
    model: str,
    output: str,
    first: date,
    last: date,
    start_from: str | None = None,
    selection: SeriesFilter = SeriesFilter(),
) -> DataFrame:
    """Refresh the daily table and publish the reports from it. The job is idempotent."""
    refresh_daily(spark, sales, daily_table, start_from)
    return publish_reports(
        spark, daily_table, anomalies, model, output, first, last, selection
    )
