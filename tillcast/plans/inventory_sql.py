"""DuckDB SQL for the reorder queries."""

from tillcast.plans.daily_sql import DAILY_SALES
from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    DAY_KEY,
    SERIES_WINDOW,
    SERIES_KEY,
    rounded_ratio_sql,
)


def reorder_plan_sql(daily_query: str) -> str:
    return f"""
SELECT {DAY_KEY}, demand::DECIMAL(18,2) AS current_demand, {rounded_ratio_sql("units", "days")} AS rolling_mean,
       {rounded_ratio_sql("units", "5 * days")} AS safety_stock, {rounded_ratio_sql("16 * units", "5 * days")} AS reorder_point,
       CASE WHEN 4 * demand * count(total_quantity) OVER series < 3 * sum(total_quantity) OVER series
            THEN 'reorder' ELSE 'ok' END AS status
FROM (SELECT *, coalesce(total_quantity, 0) AS demand,
             if(sum(total_quantity) OVER week <> 0, sum(total_quantity) OVER week, demand) AS units,
             if(sum(total_quantity) OVER week <> 0, count(total_quantity) OVER week, 1) AS days
      FROM ({daily_query}) WINDOW week AS ({SERIES_WINDOW} ROWS 6 PRECEDING)
      QUALIFY row_number() OVER ({SERIES_WINDOW} DESC) <= 20)
WINDOW series AS (PARTITION BY {SERIES_KEY})"""


REORDER_PLAN = reorder_plan_sql(DEDUPLICATED_DAYS)

REORDER_PLAN_FROM_SALES = reorder_plan_sql(DAILY_SALES)

STORE_LEVEL_DAILY = f"""
SELECT store_id, store_id AS product_id, sale_date, sum(total_quantity)::BIGINT AS total_quantity,
       avg(avg_price) AS avg_price
FROM ({DEDUPLICATED_DAYS}) GROUP BY store_id, sale_date"""

STORE_REORDER_PLAN = (
    f"SELECT * EXCLUDE (product_id) FROM ({reorder_plan_sql(STORE_LEVEL_DAILY)})"
)

INVENTORY_KPIS = f"""
SELECT {SERIES_KEY}, count(*) AS days, count(*) FILTER (status = 'reorder') AS reorder_days,
       avg(current_demand)::DOUBLE AS avg_demand, avg(safety_stock)::DOUBLE AS avg_safety_stock,
       reorder_days > 0 AS action_needed
FROM ({REORDER_PLAN}) GROUP BY {SERIES_KEY}"""
