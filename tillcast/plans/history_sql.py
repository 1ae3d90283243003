"""DuckDB SQL for the queries on the store-day export."""

from tillcast.plans.inputs_sql import SEVERITY, rounded_ratio_sql


def _parse_field_sql(position: int, sql_type: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if sql_type == "DATE" else "[+-]?[0-9]+"
    return f"CASE WHEN regexp_full_match(cells[{position}], '{pattern}') THEN try_cast(cells[{position}] AS {sql_type}) END"


WELL_FORMED_DAYS = rf"""
SELECT * FROM (
    SELECT line_id, {_parse_field_sql(1, "BIGINT")} AS store_id, {_parse_field_sql(2, "DATE")} AS sale_date,
           {_parse_field_sql(3, "INT")} AS day_of_week, {_parse_field_sql(4, "INT")} AS units, {_parse_field_sql(5, "INT")} AS customers,
           {_parse_field_sql(6, "INT")} AS open_flag, {_parse_field_sql(7, "INT")} AS promo_flag
    FROM (SELECT line_id,
                 [regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1') FOR cell IN string_split(line_text, ',')] AS cells
          FROM store_day_lines))
WHERE COLUMNS(*) IS NOT NULL"""

TRADING_DAYS = f"""
SELECT store_id, sale_date, * EXCLUDE (store_id, sale_date) FROM ({WELL_FORMED_DAYS})
QUALIFY line_id = max(line_id) OVER (PARTITION BY store_id, sale_date) AND open_flag = 1 AND units > 0"""

DAILY_HISTORY = f"""
SELECT store_id, store_id AS product_id, sale_date, units::BIGINT AS total_quantity,
       NULL::DECIMAL(18,2) AS total_revenue,
       {rounded_ratio_sql("units::BIGINT", "if(customers = 0, 1, customers)")} AS avg_price, promo_flag, day_of_week
FROM ({TRADING_DAYS})"""

DAYS_WITH_STORE_ATTRIBUTES = f"""
SELECT line_id, d.store_id, sale_date, units, p.store_id IS NOT NULL AS has_profile,
       store_name, store_format, district, floor_area
FROM ({WELL_FORMED_DAYS}) d LEFT JOIN store_profiles p ON p.store_id = d.store_id"""

HISTORY_LOAD_AUDIT = f"""
WITH judged AS (
    SELECT line_id, store_id, sale_date,
           CASE WHEN store_id IS NULL THEN 'malformed'
                WHEN line_id < max(line_id) OVER (PARTITION BY store_id, sale_date) THEN 'superseded'
                WHEN open_flag <> 1 THEN 'closed' WHEN units <= 0 THEN 'no_sales' ELSE 'loaded' END AS outcome
    FROM store_day_lines LEFT JOIN ({WELL_FORMED_DAYS}) USING (line_id))
SELECT outcome, count(line_id) AS line_count, count(DISTINCT store_id) AS stores,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM (VALUES ('malformed'), ('superseded'), ('closed'), ('no_sales'), ('loaded')) outcomes(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

ANOMALOUS_TRADING_DAYS = f"""
SELECT *, {SEVERITY} AS severity FROM (
    SELECT store_id, sale_date, total_quantity, promo_flag,
           (total_quantity - avg(total_quantity) OVER store)
               / nullif(stddev_samp(total_quantity) OVER store, 0) AS z_score
    FROM ({DAILY_HISTORY}) WINDOW store AS (PARTITION BY store_id))
WHERE abs(z_score) > 2"""
