"""Queries that detect anomalies in daily sales and report on stored anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import anomalies as jobs
from tillcast.jobs import exports, replication
from tillcast.models import forest
from tillcast.operators import anomalies, sketches, zscores
from tillcast.plans import inputs
from tillcast.schemas import DAY_KEY
from tillcast.session import new_scratch_path


def _read_flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.filter_flagged(inputs.read(spark, data_dir, "saved_anomalies"))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily row's z-score within its store and flag those beyond two standard deviations."""
    return zscores.zscore_anomalies(inputs.materialize_daily(spark, data_dir))


def approx_anomaly_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the absolute z-score cutoff that flags 5% of each store's rows, matching the isolation forest rate."""
    return sketches.approx_anomaly_cutoff(inputs.materialize_daily(spark, data_dir))


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily row with an isolation forest and flag the most anomalous 5%."""
    scored = forest.isolation_forest_anomalies(
        forest.prepared_inputs(inputs.daily(spark, data_dir))
    )
    return scored.select(*DAY_KEY, "score", "if_anomaly")


def score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new daily rows derived from transactions, using an isolation forest fitted on stored history."""
    return forest.score_new_days(
        inputs.daily(spark, data_dir), inputs.read(spark, data_dir, "pos_transactions")
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both detectors' results for each daily row and whether it was saved to the new anomaly table."""
    return jobs.detect_anomalies(
        spark, inputs.location(data_dir, "aggregated_sales"), new_scratch_path(spark)
    )


def save_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rows flagged by either detector, without duplicates, and return the resulting anomaly table."""
    return jobs.save_anomalies(
        forest.run_detectors(inputs.daily(spark, data_dir)), new_scratch_path(spark)
    )


def detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by z-score, by isolation forest and by either detector."""
    return anomalies.count_by_detector(
        forest.run_detectors(inputs.daily(spark, data_dir))
    )


def top_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten new detections by z-score, including each detector's flag."""
    return anomalies.get_top_detections(
        forest.run_detectors(inputs.daily(spark, data_dir))
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the top ten stored anomalies by z-score."""
    return exports.export_anomaly_report(
        spark, inputs.location(data_dir, "saved_anomalies"), new_scratch_path(spark)
    )


def anomaly_report_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the top ten stored anomalies by store, with their count and mean and maximum z-score."""
    return anomalies.summarize_anomalies_by_store(
        anomalies.get_top_anomalies(inputs.read(spark, data_dir, "saved_anomalies"))
    )


def anomaly_report_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top ten stored anomalies by severity, with the alerts shown above the anomaly list."""
    return anomalies.build_severity_alerts(
        inputs.read(spark, data_dir, "saved_anomalies")
    )


def anomaly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored anomaly count exceeds the review threshold."""
    return anomalies.compute_anomaly_kpi(
        inputs.read(spark, data_dir, "saved_anomalies")
    )


def anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored anomaly with its severity and labels for a store-by-product chart."""
    return anomalies.build_anomaly_map(inputs.read(spark, data_dir, "saved_anomalies"))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored anomalies by severity."""
    return anomalies.count_by_severity(_read_flagged_anomalies(spark, data_dir))


def anomaly_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the mean and maximum z-score of stored anomalies per store."""
    return anomalies.summarize_anomalies_by_store(
        _read_flagged_anomalies(spark, data_dir)
    )


def stores_by_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stores with the most stored anomalies."""
    return anomalies.rank_stores_by_anomaly_count(
        _read_flagged_anomalies(spark, data_dir)
    )


def replicate_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the top 50,000 stored anomalies and return the replica's anomaly table."""
    source = inputs.location(data_dir, "saved_anomalies")
    return replication.replicate_top_anomalies(spark, source, new_scratch_path(spark))
