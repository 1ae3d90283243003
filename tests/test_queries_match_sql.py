"""Tests that every SQL-expressible query matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillcast.plans import (
    anomalies,
    anomalies_sql,
    daily,
    daily_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    history,
    history_sql,
    inventory,
    inventory_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    history.read_store_days: history_sql.WELL_FORMED_DAYS,
    history.trading_days: history_sql.TRADING_DAYS,
    history.attach_store_attributes: history_sql.DAYS_WITH_STORE_ATTRIBUTES,
    history.history_load_audit: history_sql.HISTORY_LOAD_AUDIT,
    history.history_to_anomalies: history_sql.ANOMALOUS_TRADING_DAYS,
    daily.daily_sales: daily_sql.DAILY_SALES,
    daily.reconcile_daily_sales: daily_sql.MISMATCHED_DAYS,
    daily.refresh_daily: daily_sql.REFRESHED_DAILY_TABLE,
    daily.merge_features: daily_sql.FEATURE_CHANGES,
    daily.restate_daily_sales: daily_sql.RESTATED_DAILY_TABLE,
    daily.backfill_daily_runs: daily_sql.RUN_LOG,
    daily.compact_daily_table: daily_sql.COMPACTED_DAYS,
    daily.evolve_daily_table: daily_sql.EVOLVED_DAILY_TABLE,
    daily.replicate_database: daily_sql.REPLICA_DAILY_TABLE,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.calendar_lags: features_sql.CALENDAR_LAGS,
    features.trailing_mean: features_sql.TRAILING_MEAN,
    features.row_lags: features_sql.ROW_LAGS,
    features.prior_rolling_stats: features_sql.PRIOR_ROLLING_STATS,
    features.anomaly_inputs: features_sql.ANOMALY_INPUTS,
    features.model_features: features_sql.MODEL_FEATURES,
    features.product_series: features_sql.PRODUCT_SERIES,
    features.keep_busiest_stores: features_sql.DAYS_OF_BUSIEST_STORES,
    features.latest_sequence: features_sql.LATEST_SEQUENCE,
    features.training_sequences: features_sql.TRAINING_SEQUENCES,
    features.train_validation_split: features_sql.TRAIN_VALIDATION_SPLIT,
    features.fit_scalers: features_sql.SCALERS,
    features.standardize_sequences: features_sql.STANDARDIZED_SEQUENCES,
    anomalies.zscore_anomalies: anomalies_sql.ZSCORE_ANOMALIES,
    anomalies.anomaly_report: anomalies_sql.TOP_ANOMALIES,
    anomalies.anomaly_report_by_store: anomalies_sql.TOP_ANOMALIES_BY_STORE,
    anomalies.anomaly_report_by_severity: anomalies_sql.SEVERITY_ALERTS,
    anomalies.anomaly_kpi: anomalies_sql.ANOMALY_INDICATOR,
    anomalies.anomaly_map: anomalies_sql.ANOMALY_MAP,
    anomalies.severity_counts: anomalies_sql.SEVERITY_COUNTS,
    anomalies.anomaly_store_summary: anomalies_sql.ANOMALY_STORE_SUMMARY,
    anomalies.stores_by_anomaly_count: anomalies_sql.STORES_BY_ANOMALY_COUNT,
    forecasts.save_predictions: forecasts_sql.FIRST_PREDICTIONS,
    forecasts.forecast_band: forecasts_sql.FORECAST_BAND,
    forecasts.forecast_weekly: forecasts_sql.WEEKLY_SUMMARY,
    forecasts.forecast_monthly: forecasts_sql.MONTHLY_SUMMARY,
    forecasts.forecast_errors: forecasts_sql.ERRORS_BY_STORE,
    forecasts.forecast_accuracy_by_horizon: forecasts_sql.ACCURACY_BY_HORIZON,
    inventory.reorder_plan: inventory_sql.REORDER_PLAN,
    inventory.transactions_to_reorder_plan: inventory_sql.REORDER_PLAN_FROM_SALES,
    inventory.store_reorder_plan: inventory_sql.STORE_REORDER_PLAN,
    inventory.inventory_kpis: inventory_sql.INVENTORY_KPIS,
    reports.sales_summary: reports_sql.SALES_SUMMARY,
    reports.overview_report: reports_sql.OVERVIEW,
    reports.last_sale_date: reports_sql.LAST_SALE_DATES,
    reports.sales_trend: reports_sql.SALES_TREND,
    reports.actuals_between: reports_sql.RECENT_ACTUALS,
    reports.top_stores: reports_sql.TOP_STORES,
    reports.dataset_profile: reports_sql.DATASET_PROFILE,
    reports.store_scorecard: reports_sql.STORE_SCORECARD,
    streams.ingest_transactions: streams_sql.INGESTED_SALES,
    streams.stream_rejected_messages: streams_sql.REJECTED_MESSAGES,
    streams.stream_daily_sales: streams_sql.MESSAGE_TOTALS,
    streams.stream_late_sales: streams_sql.LATE_SALES,
    streams.stream_daily_table: streams_sql.DAILY_TABLE_WITH_MESSAGES,
    streams.stream_zscore_alerts: streams_sql.ZSCORE_ALERTS,
    streams.stream_top_stores: streams_sql.STORE_RANKING,
    streams.stream_reorder_status: streams_sql.REORDER_STATUS,
    streams.stream_ingest_to_reorder: streams_sql.REORDER_STATUS_FROM_MESSAGES,
}

LOOKUP_QUERIES = [
    history.attach_store_attributes,
    anomalies.zscore_anomalies,
    features.keep_busiest_stores,
    reports.store_scorecard,
    daily.merge_features,
    streams.stream_zscore_alerts,
]


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because a small query barely uses one core."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    cases = [(params["query"], params["folder"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, folder): pool.submit(
                compare, query, request.getfixturevalue(folder)
            )
            for query, folder in cases
        }


class TestEveryQuery:
    @pytest.mark.parametrize("query", SQL_BY_QUERY)
    @pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
    def test_query_matches_reference_sql(self, comparisons, query, folder):
        comparisons[query, folder].result()


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, set_conf, awkward_dir, query
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize(
    "query", [daily.daily_sales, daily.merge_features, streams.stream_late_sales]
)
def test_sale_date_is_independent_of_session_time_zone(
    spark, set_conf, awkward_dir, query
):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
