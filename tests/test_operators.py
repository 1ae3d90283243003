"""Operator unit tests with hand-computed expected values."""

from decimal import Decimal

import pytest
from pytest import approx

from tests.samples import day, create_df, make_sale, make_daily_series, values
from tillcast.functions.arithmetic import error_metrics
from tillcast.functions.labels import product_code, severity, format_with_thousands
from tillcast.operators import sequences
from tillcast.operators.anomalies import get_top_anomalies
from tillcast.operators.daily import daily_sales
from tillcast.operators.features import (
    build_model_features,
    row_lags,
    with_stored_features,
)
from tillcast.operators.scaling import fit_scalers
from tillcast.schemas import SALES_SCHEMA, SAVED_ANOMALIES_SCHEMA


def get_values_by_date(df, column):
    return [value for _, value in values(df, "sale_date", column)]


def test_avg_price_rounds_half_away_from_zero_and_is_null_for_zero_quantity(spark):
    sales = [
        make_sale(day(0), 1, price="1.00"),
        make_sale(day(0), 1, price="1.01"),
        make_sale(day(1), 2),
        make_sale(day(1), -2),
    ]
    sales += [make_sale(day(2), 3, price="0.00"), make_sale(day(2), -1, price="2.01")]
    assert get_values_by_date(
        daily_sales(create_df(spark, sales, SALES_SCHEMA)), "avg_price"
    ) == [Decimal("1.01"), None, Decimal("-1.01")]


def test_stored_lags_use_calendar_days_and_model_lags_use_row_offsets(spark):
    daily_df = create_df(
        spark, make_daily_series([10, 20, 30, 40, 50], offsets=[0, 1, 3, 7, 8])
    )
    features_df = with_stored_features(daily_df)
    assert get_values_by_date(features_df, "lag_1") == [None, 10, None, None, 40]
    assert get_values_by_date(features_df, "lag_7") == [None, None, None, 10, 20]
    assert get_values_by_date(features_df, "rolling_mean_7") == [10, 15, 20, 25, 30]
    assert get_values_by_date(daily_df.withColumns(row_lags()), "lag_1") == [
        None,
        10,
        20,
        30,
        40,
    ]


def test_22_day_series_yields_one_training_sample(spark):
    daily_df = create_df(spark, make_daily_series(range(1, 23)))
    feature_rows = values(build_model_features(daily_df))
    assert len(feature_rows) == 15
    assert feature_rows[0][3:] == (8, 7, 1, 4, approx(2.1602, abs=1e-4), 2, 0, 0, 1)
    ((x, y),) = values(sequences.build_training_sequences(daily_df), "x", "y")
    assert (x[0], x[-1], y) == (
        [8, 7, 1, 4, 2, 0, 0, 1],
        [21, 20, 14, 17, 2, 6, 1, 1],
        22,
    )


def test_no_samples_are_dropped_or_duplicated_at_block_boundaries(spark):
    counts = [
        sequences.BLOCK_SAMPLES + delta
        for delta in (-14, -13, -1, 0, 1, sequences.BLOCK_SAMPLES + 1)
    ]
    daily_df = create_df(
        spark,
        [
            row
            for count in counts
            for row in make_daily_series(range(count + 21), count)
        ],
    )
    samples = values(
        sequences.build_training_sequences(daily_df).selectExpr(
            "store_id", "y", "transform(x, row -> row[0])"
        )
    )
    assert samples == [
        (count, y, list(range(y - 14, y)))
        for count in counts
        for y in range(21, count + 21)
    ]


def test_latest_sequence_status_depends_on_history_length(spark):
    daily_df = create_df(
        spark,
        [
            row
            for count in (13, 14, 20, 21)
            for row in make_daily_series([5] * count, count)
        ],
    )
    statuses = [
        status
        for _, status in values(
            sequences.get_latest_sequence(daily_df), "store_id", "status"
        )
    ]
    assert statuses == [
        "short_history",
        "incomplete_features",
        "incomplete_features",
        "ok",
    ]


def test_scalers_are_numerically_stable_and_use_unit_scale_for_constants(spark):
    daily_df = create_df(
        spark, make_daily_series([2_000_000_000, 2_000_000_002] * 13, price="0.10")
    )
    scalers = {
        row.feature: row[1:]
        for row in fit_scalers(sequences.split_samples(daily_df)).collect()
    }
    assert scalers["total_quantity"] == (
        4 * 14,
        approx(2_000_000_001, abs=1e-5),
        approx(1),
    )
    assert scalers["target"] == (4, approx(2_000_000_001, abs=1e-5), approx(1))
    assert scalers["avg_price"] == (4 * 14, 0.1, 1)


def test_severity_boundary_values(spark):
    scores_df = spark.createDataFrame(
        [(2.0,), (3.0,), (-3.01,), (0.0,), (None,)], "z_score double"
    )
    severities = [row.severity for row in scores_df.select(severity()).collect()]
    assert severities == ["medium", "high", "critical", "medium", "unknown"]


def test_labels_are_not_truncated(spark):
    ids_df = spark.createDataFrame([(7,), (1234,), (-5,)], "product_id long")
    labels = ids_df.select(
        product_code(), format_with_thousands("product_id")
    ).collect()
    assert labels == [("P007", "7"), ("P1234", "1,234"), ("P-05", "-5")]


def test_mape_divides_by_one_when_actual_is_zero(spark):
    predictions_df = spark.createDataFrame(
        [(0, 1), (10, 8), (20, 23)], "actual int, predicted int"
    )
    assert tuple(
        predictions_df.agg(*error_metrics("actual", "predicted")).first()
    ) == approx((2.1602, 2, 45), abs=1e-4)
