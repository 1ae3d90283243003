"""Lag, rolling and calendar features of a series.

There are two feature sets. The stored features feed the anomaly detector: their lags are in calendar days
and their rolling mean includes the current day. The model features feed the sequence model: their lags are
row-based and their rolling statistics exclude the current day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    lag,
    lit,
    month,
    rint,
    stddev_samp,
    struct,
    when,
)

from tillcast.functions.arithmetic import decimal_literal
from tillcast.operators.daily import find_new_days, get_latest_days
from tillcast.schemas import (
    AMOUNT_TYPE,
    DAY_KEY,
    SERIES_KEY,
    STORED_FEATURE_COLUMNS,
    WINDOW_FEATURES,
)

LAGS = (1, 7)
ROLLING_ROWS = 7

DETECTOR_FEATURES = ("total_quantity", "avg_price", *STORED_FEATURE_COLUMNS)


def series_window() -> WindowSpec:
    """Return the window spec shared by all features, so any combination needs only one shuffle and one sort."""
    return Window.partitionBy(*SERIES_KEY).orderBy("sale_date")


def calendar_lags() -> dict[str, Column]:
    """Return the quantity lagged by 1 and 7 calendar days, or null if the series has no row for that date."""

    def lag_by_days(days: int) -> Column:
        # Only SQL supports a day-range frame on a date column, which preserves the ordering of `series_window`.
        frame = f"RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        window_sql = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY sale_date {frame}"
        return expr(f"max(total_quantity) OVER ({window_sql})").cast(AMOUNT_TYPE)

    return {f"lag_{days}": lag_by_days(days) for days in LAGS}


def trailing_mean() -> dict[str, Column]:
    """Return the mean non-null quantity over the current row and up to six preceding rows, to 2 decimals.

    A mean of at most seven integers is never near a rounding tie, so double and decimal rounding agree.
    """
    mean = avg("total_quantity").over(series_window().rowsBetween(1 - ROLLING_ROWS, 0))
    return {
        "rolling_mean_7": (
            rint(mean * 100).cast("bigint") * decimal_literal(0.01)
        ).cast(AMOUNT_TYPE)
    }


def with_stored_features(daily: DataFrame) -> DataFrame:
    return daily.withColumns(calendar_lags() | trailing_mean())


def compute_feature_changes(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows to upsert so that features remain correct when `incoming` rows are stored.

    For each series, `history` must contain all stored rows from the first incoming date onward and at least the
    seven preceding rows. `change` is 'inserted' for incoming rows and 'updated' for stored rows whose features changed.
    """
    features = struct(*STORED_FEATURE_COLUMNS)
    existing = history.join(incoming, list(DAY_KEY), "left_anti").withColumns(
        {"change": lit("updated"), "was": features}
    )
    merged = existing.unionByName(
        incoming.withColumn("change", lit("inserted")), allowMissingColumns=True
    )
    seen_insert = bool_or(col("change") == "inserted").over(
        series_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    recomputed = with_stored_features(merged.drop(*STORED_FEATURE_COLUMNS)).withColumn(
        "reached", seen_insert
    )
    return recomputed.filter(col("reached") & ~features.eqNullSafe(col("was"))).drop(
        "was", "reached"
    )


def build_anomaly_inputs(daily: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the detector features and `passthrough_cols` per daily row. Quantity is the only nullable feature."""
    fill_exprs = [
        f"CAST(coalesce({name}, 0) AS {AMOUNT_TYPE.simpleString()}) AS {name}"
        for name in DETECTOR_FEATURES[1:]
    ]
    return with_stored_features(daily).selectExpr(
        *DAY_KEY, "total_quantity", *fill_exprs, *passthrough_cols
    )


def build_incremental_anomaly_inputs(rollup: DataFrame, daily: DataFrame) -> DataFrame:
    """Build detector features for the rollup rows not yet stored, as if they had been appended to `daily`.

    Only seven rows per series are shuffled from the history before the rollup. Reads both inputs multiple times.
    """
    (start_date,) = rollup.agg(F.min("sale_date")).first()
    stored = daily.select(*DAY_KEY, "total_quantity")
    is_earlier = col("sale_date") < lit(start_date)
    history = (
        get_latest_days(stored.filter(is_earlier), ROLLING_ROWS)
        .drop("recency")
        .union(stored.filter(~is_earlier))
    )
    new_days = find_new_days(rollup, stored.filter(~is_earlier)).withColumn(
        "is_new", lit(True)
    )
    return (
        build_anomaly_inputs(
            history.unionByName(new_days, allowMissingColumns=True), "is_new"
        )
        .filter("is_new")
        .drop("is_new")
    )


def row_lags() -> dict[str, Column]:
    """Return the quantity lagged by 1 and 7 rows, regardless of date gaps."""
    window = series_window()
    return {
        f"lag_{offset}": lag("total_quantity", offset).over(window) for offset in LAGS
    }


def prior_rolling_stats() -> dict[str, Column]:
    """Return the mean and sample standard deviation of the previous seven rows; null unless all have a quantity."""
    window = series_window().rowsBetween(-ROLLING_ROWS, -1)
    is_full_window = count("total_quantity").over(window) == ROLLING_ROWS
    return {
        "rolling_7": when(is_full_window, avg("total_quantity").over(window)),
        "rolling_std": when(is_full_window, stddev_samp("total_quantity").over(window)),
    }


def calendar_features() -> dict[str, Column]:
    """Derive weekday (Monday is 0), weekend flag and month from `sale_date`, ignoring any stored weekday."""
    weekday = F.weekday("sale_date")
    return {
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "month": month("sale_date"),
    }


def with_model_features(daily: DataFrame) -> DataFrame:
    """Add the model features and a `complete` flag that is true when none of them is null."""
    features = daily.withColumns(
        row_lags() | prior_rolling_stats() | calendar_features()
    )
    # A non-null rolling mean implies that both lags are non-null.
    is_complete = expr(
        "total_quantity IS NOT NULL AND avg_price IS NOT NULL AND rolling_7 IS NOT NULL"
    )
    return features.withColumn("complete", is_complete)


def build_model_features(daily: DataFrame) -> DataFrame:
    """Return the rows with complete features. Incomplete rows contribute to later lags before being dropped."""
    feature_cols = [*WINDOW_FEATURES[:4], "rolling_std", *WINDOW_FEATURES[4:]]
    return with_model_features(daily).filter("complete").select(*DAY_KEY, *feature_cols)
