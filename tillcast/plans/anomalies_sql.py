"""DuckDB reference SQL for the anomaly queries that do not use the isolation forest."""

from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    DAY_KEY,
    SERIES_KEY,
    SEVERITY,
    rounded_ratio_sql,
)

ZSCORE_ANOMALIES = f"""
SELECT {DAY_KEY}, total_quantity, (total_quantity - mean) / deviation AS z_score,
       coalesce(abs(z_score) > 2, false) AS zscore_anomaly
FROM (SELECT *, avg(total_quantity) OVER store AS mean, stddev_samp(total_quantity) OVER store AS deviation
      FROM ({DEDUPLICATED_DAYS}) WINDOW store AS (PARTITION BY store_id))
WHERE deviation IS DISTINCT FROM 0"""

TOP_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, {SERIES_KEY}, anomaly_id)::INT AS rank,
       anomaly_id, {SERIES_KEY}, z_score, {SEVERITY} AS severity, detected_at
FROM saved_anomalies WHERE anomaly_flag ORDER BY rank LIMIT 10"""

ANOMALY_MAP = f"""
SELECT anomaly_id, 'Store ' || store_id AS store_label, 'Product ' || product_id AS product_label,
       printf('P%03d', product_id) AS product_code, z_score, abs(z_score) AS abs_z, {SEVERITY} AS severity
FROM saved_anomalies WHERE anomaly_flag"""

SEVERITY_COUNTS = f"""
SELECT severity, count(anomaly_id) AS anomaly_count
FROM (VALUES ('critical'), ('high'), ('medium'), ('unknown')) grades(severity)
LEFT JOIN ({ANOMALY_MAP}) USING (severity) GROUP BY severity"""

SEVERITY_ALERTS = f"""
SELECT severity, count(anomaly_id) AS anomaly_count, severity IN ('critical', 'high') AND anomaly_count > 0 AS alert
FROM (VALUES ('critical'), ('high'), ('medium'), ('unknown')) grades(severity)
LEFT JOIN ({TOP_ANOMALIES}) USING (severity) GROUP BY severity"""

_STORE_METRICS_SELECT = f"""
SELECT store_id, 'Store ' || store_id AS store_label, count(z_score) AS anomaly_count,
       {rounded_ratio_sql("sum(z_score)", "count(z_score)", 3)}::DECIMAL(10,3) AS avg_z_score,
       round(max(z_score), 3)::DECIMAL(10,3) AS max_z_score"""

ANOMALY_STORE_SUMMARY = (
    f"{_STORE_METRICS_SELECT} FROM saved_anomalies WHERE anomaly_flag GROUP BY store_id"
)

TOP_ANOMALIES_BY_STORE = (
    f"{_STORE_METRICS_SELECT} FROM ({TOP_ANOMALIES}) GROUP BY store_id"
)

ANOMALY_INDICATOR = """
SELECT least(count(*), 100) AS anomaly_count, if(anomaly_count > 5, 'review', 'normal') AS anomaly_status
FROM saved_anomalies WHERE anomaly_flag"""

STORES_BY_ANOMALY_COUNT = """
SELECT row_number() OVER (ORDER BY count(*) DESC, store_id)::INT AS rank, store_id, count(*) AS anomaly_count
FROM saved_anomalies WHERE anomaly_flag GROUP BY store_id ORDER BY rank LIMIT 10"""

STRONGEST_ANOMALIES = f"""
SELECT {SERIES_KEY}, anomaly_flag, z_score
FROM saved_anomalies WHERE anomaly_flag ORDER BY z_score DESC NULLS FIRST, {SERIES_KEY}, anomaly_id LIMIT 50000"""
