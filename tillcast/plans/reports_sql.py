"""DuckDB SQL for the sales reports. For approximate reports, the SQL computes the exact values."""

from tillcast.plans.anomalies_sql import ZSCORE_ANOMALIES
from tillcast.plans.features_sql import MODEL_FEATURES, TRAINING_SEQUENCES
from tillcast.plans.inputs import ACTUALS_START, HISTORY_END, TREND_START
from tillcast.plans.inputs_sql import DEDUPLICATED_DAYS, DAY_KEY, SERIES_KEY
from tillcast.plans.inventory_sql import REORDER_PLAN

SALES_SUMMARY = """
SELECT count(*) AS total_records, coalesce(sum(total_quantity), 0)::BIGINT AS total_units,
       min(sale_date) AS earliest_date, max(sale_date) AS latest_date,
       count(DISTINCT store_id) AS total_stores, count(DISTINCT product_id) AS total_products
FROM aggregated_sales"""

OVERVIEW = f"""
SELECT *, if(anomaly_count > 5, 'review', 'normal') AS anomaly_status
FROM (SELECT * EXCLUDE (earliest_date),
             (SELECT least(count(*), 100) FROM saved_anomalies WHERE anomaly_flag) AS anomaly_count
      FROM ({SALES_SUMMARY}))"""

LAST_SALE_DATES = f"SELECT {SERIES_KEY}, max(sale_date) AS last_sale_date FROM aggregated_sales GROUP BY ALL"

SALES_TREND = f"""
SELECT store_id, sale_date, sum(total_quantity)::BIGINT AS total_sales
FROM aggregated_sales WHERE sale_date BETWEEN '{TREND_START}' AND '{HISTORY_END}' GROUP BY ALL"""

RECENT_ACTUALS = f"""
SELECT daily_id, {DAY_KEY}, total_quantity::DOUBLE AS total_quantity
FROM aggregated_sales WHERE sale_date BETWEEN '{ACTUALS_START}' AND '{HISTORY_END}'"""

TOP_STORES = """
SELECT row_number() OVER (ORDER BY sum(total_quantity) DESC NULLS LAST, store_id)::INT AS rank,
       store_id, 'Store ' || store_id AS store_label, sum(total_quantity)::BIGINT AS total_sales,
       format('{:,}', total_sales) AS total_sales_text, avg(total_quantity) AS avg_daily_sales, count(*) AS total_days
FROM aggregated_sales GROUP BY store_id ORDER BY rank LIMIT 5"""

_STAGES = {
    "stored": "SELECT * FROM aggregated_sales",
    "current": DEDUPLICATED_DAYS,
    "features": MODEL_FEATURES,
    "samples": TRAINING_SEQUENCES,
}

DATASET_PROFILE = " UNION ALL ".join(f"""
SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({query})""" for stage, query in _STAGES.items())

STORE_SCORECARD = f"""
SELECT store_id, count(DISTINCT product_id) AS products, coalesce(sum(days.total_quantity), 0)::BIGINT AS total_sales,
       max(sale_date) AS last_sale_date, count(*) FILTER (zscore_anomaly) AS anomaly_days,
       count(*) FILTER (abs(z_score) > 3) AS critical_days, count(*) FILTER (status = 'reorder') AS products_to_reorder
FROM ({DEDUPLICATED_DAYS}) days
LEFT JOIN ({ZSCORE_ANOMALIES}) USING ({DAY_KEY})
LEFT JOIN (SELECT * FROM ({REORDER_PLAN}) QUALIFY sale_date = max(sale_date) OVER (PARTITION BY {SERIES_KEY}))
USING ({DAY_KEY})
GROUP BY store_id"""

DAILY_ACTIVITY = f"""
SELECT sold_at::DATE AS sale_date, count(*) AS sale_count, sum(quantity)::BIGINT AS total_units,
       count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products, count(DISTINCT ({SERIES_KEY})) AS series
FROM pos_transactions GROUP BY 1"""

BUSIEST_STORES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, store_id)::INT AS rank, store_id, count(*) AS estimated_sales
FROM pos_transactions GROUP BY store_id ORDER BY rank LIMIT 50"""
