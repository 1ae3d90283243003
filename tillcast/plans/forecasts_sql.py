"""DuckDB SQL for the queries on stored forecasts."""

from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    SERIES_KEY,
    error_metrics_sql,
    rounded_ratio_sql,
)

_STORED_RUNS = f"""
SELECT {SERIES_KEY}, last_actual_date, predicted_date, (predicted_date - last_actual_date)::INT AS day,
       (day + 6) // 7 AS week, (day + 29) // 30 AS month, predicted_demand,
       0.85 * predicted_demand::DECIMAL(20,2) * (1 - 0.002 * (day - 1)) AS lower_bound,
       1.15 * predicted_demand::DECIMAL(20,2) * (1 + 0.002 * (day - 1)) AS upper_bound
FROM saved_forecasts WHERE last_actual_date < predicted_date
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, last_actual_date, predicted_date ORDER BY forecast_id DESC) = 1"""

_JOIN_ACTUALS = f"""
JOIN (SELECT {SERIES_KEY}, sale_date AS predicted_date, total_quantity AS actual FROM ({DEDUPLICATED_DAYS}))
USING ({SERIES_KEY}, predicted_date)
WHERE actual IS NOT NULL AND predicted_demand IS NOT NULL"""


def _horizon_summary_sql(period: str) -> str:
    return f"""
SELECT {SERIES_KEY}, last_actual_date, {period}, min(predicted_date) AS start_date, max(predicted_date) AS end_date,
       {rounded_ratio_sql("sum(predicted_demand)", "count(predicted_demand)")} AS avg_demand,
       sum(predicted_demand)::DECIMAL(18,2) AS total_demand
FROM ({_STORED_RUNS}) GROUP BY 1, 2, 3, 4"""


FIRST_PREDICTIONS = f"""
SELECT {SERIES_KEY}, predicted_date, forecast_id, predicted_demand, created_at FROM saved_forecasts
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, predicted_date ORDER BY forecast_id) = 1"""

FORECAST_BAND = f"""
SELECT * REPLACE (lower_bound::DOUBLE AS lower_bound, upper_bound::DOUBLE AS upper_bound) FROM ({_STORED_RUNS})"""

WEEKLY_SUMMARY = _horizon_summary_sql("week")

MONTHLY_SUMMARY = _horizon_summary_sql("month")

ERRORS_BY_STORE = f"""
SELECT store_id, count(*) AS pairs, {error_metrics_sql("actual", "predicted_demand")}
FROM (SELECT * FROM saved_forecasts
      QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, predicted_date ORDER BY forecast_id DESC) = 1)
{_JOIN_ACTUALS} GROUP BY store_id"""

ACCURACY_BY_HORIZON = f"""
SELECT week, count(*) AS pairs, {error_metrics_sql("actual", "predicted_demand")},
       count(*) FILTER (predicted_demand >= 0 AND actual BETWEEN lower_bound AND upper_bound) AS in_band
FROM ({_STORED_RUNS}) {_JOIN_ACTUALS} GROUP BY week"""
