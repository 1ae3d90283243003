"""DuckDB SQL for the expected output of each stream after all input is processed."""

from tillcast.plans.daily_sql import DAILY_SALES
from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    DAY_KEY,
    SERIES_KEY,
    SEVERITY,
    daily_rollup_sql,
    stored_features_sql,
)
from tillcast.plans.inventory_sql import REORDER_PLAN_FROM_SALES, reorder_plan_sql


def _json_number_sql(
    field: str, sql_type: str, json_types: str = "'BIGINT', 'UBIGINT'"
) -> str:
    return f"if(json_type(body, '{field}') IN ({json_types}), try_cast(body ->> '{field}' AS {sql_type}), NULL) AS {field}"


_PRICE = _json_number_sql("price", "DECIMAL(10,2)", "'BIGINT', 'UBIGINT', 'DOUBLE'")
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"

_DECODED_MESSAGES = f"""
SELECT message_id, received_at, payload,
       {_json_number_sql("product_id", "BIGINT")}, {_json_number_sql("store_id", "BIGINT")}, {_json_number_sql("quantity", "INT")}, {_PRICE},
       CASE WHEN regexp_full_match(body ->> 'timestamp', '{_TIMESTAMP_PATTERN}')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMP) END AS sold_at,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_count(json_extract_string(body, ['product_id', 'store_id', 'quantity', 'price', 'timestamp'])) < 5
            THEN 'missing_field'
            WHEN product_id IS NULL OR store_id IS NULL OR quantity IS NULL OR price IS NULL OR sold_at IS NULL
            THEN 'bad_value' END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM pos_messages)"""

INGESTED_SALES = f"""
SELECT message_id, product_id, store_id, quantity, price, sold_at FROM ({_DECODED_MESSAGES}) WHERE reason IS NULL"""

REJECTED_MESSAGES = f"""
SELECT message_id, received_at, payload, reason FROM ({_DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

MESSAGE_TOTALS = daily_rollup_sql(f"({INGESTED_SALES})")

LATE_SALES = f"""
SELECT store_id, sale_date, count(*) AS sale_count, count(*) FILTER (days_late > 0) AS late_count,
       sum(if(days_late > 0, quantity, 0))::BIGINT AS late_units, greatest(max(days_late), 0)::INT AS max_days_late
FROM (SELECT *, sold_at::DATE AS sale_date, received_at::DATE - sold_at::DATE AS days_late
      FROM ({_DECODED_MESSAGES}) WHERE reason IS NULL)
GROUP BY store_id, sale_date"""

DAILY_TABLE_WITH_MESSAGES = stored_features_sql(f"""
SELECT {DAY_KEY}, sum(total_quantity)::BIGINT AS total_quantity, sum(total_revenue)::DECIMAL(18,2) AS total_revenue
FROM (({DEDUPLICATED_DAYS}) UNION ALL BY NAME ({MESSAGE_TOTALS})) GROUP BY ALL""")

ZSCORE_ALERTS = f"""
SELECT {DAY_KEY}, total_quantity, (total_quantity - mean) / deviation AS z_score, {SEVERITY} AS severity
FROM ({MESSAGE_TOTALS})
JOIN (SELECT store_id, avg(total_quantity) AS mean, stddev_samp(total_quantity) AS deviation
      FROM ({DEDUPLICATED_DAYS}) GROUP BY store_id HAVING deviation > 0) USING (store_id)
WHERE abs(z_score) > 2"""

STORE_RANKING = f"""
SELECT row_number() OVER (ORDER BY sum(total_quantity) DESC, store_id)::INT AS rank, store_id,
       sum(total_quantity)::BIGINT AS total_sales, count(*) AS total_days, avg(total_quantity) AS avg_daily_sales
FROM ({DAILY_SALES}) GROUP BY store_id ORDER BY rank LIMIT 5"""

REORDER_STATUS = f"""
SELECT * FROM ({REORDER_PLAN_FROM_SALES}) QUALIFY sale_date = max(sale_date) OVER (PARTITION BY {SERIES_KEY})"""

REORDER_STATUS_FROM_MESSAGES = f"""
FROM (SELECT {SERIES_KEY}, count(*) AS sale_count FROM ({INGESTED_SALES}) GROUP BY ALL)
JOIN ({reorder_plan_sql(MESSAGE_TOTALS)}) USING ({SERIES_KEY})
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY {SERIES_KEY})"""
