"""Reports on stored anomalies and on new detections from the z-score and isolation forest detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    least,
    lit,
    localtimestamp,
    when,
)
from pyspark.sql.types import DecimalType

from tillcast.functions.arithmetic import rounded_ratio
from tillcast.functions.labels import (
    SEVERITIES,
    product_code,
    product_label,
    severity,
    store_label,
)
from tillcast.operators.ranks import lowest_rows
from tillcast.operators.rows import rank_top_n, pad_with_labels
from tillcast.schemas import DAY_KEY, SERIES_KEY

MAX_LISTED_ANOMALIES = 100
REVIEW_THRESHOLD = 5
MAX_REPLICATED_ANOMALIES = 50_000

DETECTOR_COUNT_EXPRS = (
    "count(*) AS total_rows",
    "count_if(zscore_anomaly) AS zscore_count",
    "count_if(if_anomaly) AS forest_count",
    "count_if(zscore_anomaly OR if_anomaly) AS either_count",
)


def filter_flagged(saved_anomalies: DataFrame) -> DataFrame:
    """Return the stored anomalies whose flag has not been cleared."""
    return saved_anomalies.filter("anomaly_flag")


def get_top_anomalies(saved_anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top stored anomalies by signed z-score, with severity. Sales drops rank low and nulls last."""
    if not 1 <= limit <= MAX_LISTED_ANOMALIES:
        raise ValueError(
            f"The limit must be from 1 to {MAX_LISTED_ANOMALIES}, not {limit}."
        )
    top = rank_top_n(
        filter_flagged(saved_anomalies),
        [desc_nulls_last("z_score"), *SERIES_KEY, "anomaly_id"],
        limit,
    )
    return top.select(
        "rank", "anomaly_id", *SERIES_KEY, "z_score", severity(), "detected_at"
    )


def select_anomalies_for_replica(
    saved_anomalies: DataFrame, limit: int = MAX_REPLICATED_ANOMALIES
) -> DataFrame:
    """Select anomalies to replicate by descending z-score, nulls first, and set `detected_at` to the current time."""
    sort_keys = [
        "int(z_score IS NOT NULL)",
        "coalesce(-z_score, 0)",
        *SERIES_KEY,
        "anomaly_id",
    ]
    top = lowest_rows(
        filter_flagged(saved_anomalies), [expr(key) for key in sort_keys], limit
    )
    return top.select(
        *SERIES_KEY, "anomaly_flag", "z_score", localtimestamp().alias("detected_at")
    )


def build_anomaly_map(saved_anomalies: DataFrame) -> DataFrame:
    """Return each flagged anomaly with its labels, marker size and severity for a store-by-product chart."""
    marker_size = F.abs("z_score").alias("abs_z")
    labels = store_label(), product_label(), product_code()
    return filter_flagged(saved_anomalies).select(
        "anomaly_id", *labels, "z_score", marker_size, severity()
    )


def count_by_severity(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by severity, including severities with a count of 0."""
    padded = pad_with_labels(
        anomalies.select(severity(), "store_id"), "severity", SEVERITIES
    )
    return padded.groupBy("severity").agg(count("store_id").alias("anomaly_count"))


def build_severity_alerts(saved_anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """Count the top anomalies by severity, setting `alert` on nonzero critical and high counts."""
    alert = col("severity").isin("critical", "high") & (col("anomaly_count") > 0)
    return count_by_severity(get_top_anomalies(saved_anomalies, limit)).withColumn(
        "alert", alert
    )


def summarize_anomalies_by_store(anomalies: DataFrame) -> DataFrame:
    """Return each store's count of scored anomalies and their mean and maximum z-score, to 3 decimals."""
    score_type = DecimalType(10, 3)
    return anomalies.groupBy("store_id").agg(
        store_label(),
        count("z_score").alias("anomaly_count"),
        rounded_ratio(F.sum("z_score"), count("z_score"), score_type).alias(
            "avg_z_score"
        ),
        F.max("z_score").cast(score_type).alias("max_z_score"),
    )


def rank_stores_by_anomaly_count(anomalies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` stores, ranked by anomaly count."""
    counts = anomalies.groupBy("store_id").agg(count("*").alias("anomaly_count"))
    return rank_top_n(counts, [desc("anomaly_count"), "store_id"], limit)


def compute_anomaly_kpi(saved_anomalies: DataFrame) -> DataFrame:
    """Return one row with the anomaly count, capped at MAX_LISTED_ANOMALIES, and a 'review' or 'normal' status."""
    capped_count = least(count("*"), lit(MAX_LISTED_ANOMALIES))
    status = when(capped_count > REVIEW_THRESHOLD, "review").otherwise("normal")
    return filter_flagged(saved_anomalies).agg(
        capped_count.alias("anomaly_count"), status.alias("anomaly_status")
    )


def combine_anomalies(detections: DataFrame) -> DataFrame:
    """Return the rows flagged by either detector. A row flagged by both appears once."""
    return detections.filter("zscore_anomaly OR if_anomaly")


def count_by_detector(detections: DataFrame) -> DataFrame:
    """Return one row with the total row count and the counts flagged by z-score, isolation forest and either."""
    return detections.selectExpr(*DETECTOR_COUNT_EXPRS)


def get_top_detections(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the flagged rows with the highest z-scores, including each detector's flag."""
    return rank_top_n(
        combine_anomalies(detections), [desc_nulls_last("z_score"), *DAY_KEY], limit
    )
