"""Queries that build features, sequences and training samples from daily rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillcast.jobs import training
from tillcast.operators import features, scaling, sequences
from tillcast.plans import inputs
from tillcast.schemas import DAY_KEY, PRICE_TYPE
from tillcast.session import new_scratch_path


def _read_quantity_with_features(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    return (
        inputs.daily(spark, data_dir)
        .select(*DAY_KEY, "total_quantity")
        .withColumns(columns)
    )


def _cast_avg_price(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_price", df["avg_price"].cast(PRICE_TYPE))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities with the day of week, weekend flag and month."""
    return _read_quantity_with_features(spark, data_dir, features.calendar_features())


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities with lags of 1 and 7 calendar days."""
    return _read_quantity_with_features(spark, data_dir, features.calendar_lags())


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities with a 7-row trailing mean per series."""
    return _read_quantity_with_features(spark, data_dir, features.trailing_mean())


def row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities with lags of 1 and 7 rows, ignoring date gaps."""
    return _read_quantity_with_features(spark, data_dir, features.row_lags())


def prior_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities with the mean and standard deviation of the 7 preceding rows."""
    return _read_quantity_with_features(spark, data_dir, features.prior_rolling_stats())


def anomaly_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the isolation forest features for each daily row."""
    return features.build_anomaly_inputs(inputs.read_daily_by_series(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence model features, dropping rows with any missing feature."""
    return _cast_avg_price(
        features.build_model_features(inputs.read_daily_by_series(spark, data_dir))
    )


def product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each series into one row, with its dates and quantities in date order."""
    return sequences.collect_product_series(
        inputs.read_daily_by_series(spark, data_dir)
    )


def keep_busiest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily rows to the top 50 stores by row count."""
    return _cast_avg_price(
        sequences.keep_busiest_stores(
            inputs.materialize_daily(spark, data_dir, "avg_price")
        )
    )


def latest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest input sequence per series, or a status explaining why its history is insufficient."""
    return sequences.get_latest_sequence(inputs.daily(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 14-row sliding windows, each labelled with the next row's quantity."""
    return sequences.build_training_sequences(inputs.daily(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's global position and its split (train or validation)."""
    return sequences.train_validation_split(inputs.daily(spark, data_dir))


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the training split's mean and standard deviation for each feature and the target."""
    return training.fit_scalers(
        spark, inputs.location(data_dir, "aggregated_sales"), new_scratch_path(spark)
    )


def standardize_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both splits using the training split's means and standard deviations."""
    samples_df = sequences.split_samples(inputs.daily(spark, data_dir))
    return scaling.standardize_sequences(
        samples_df, scaling.Scalers.from_table(scaling.fit_scalers(samples_df))
    )
