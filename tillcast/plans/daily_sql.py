"""DuckDB SQL for the queries on the daily table."""

from tillcast.plans.inputs import HISTORY_END, MISSED_RUN_DATE
from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    DAY_KEY,
    daily_rollup_sql,
    stored_features_sql,
)

DAILY_SALES = daily_rollup_sql("pos_transactions")

_NEW_DAYS = f"SELECT * EXCLUDE (sale_count) FROM ({DAILY_SALES}) ANTI JOIN aggregated_sales USING ({DAY_KEY})"
_NULL_FEATURES = "NULL::DECIMAL(18,2) AS lag_1, NULL::DECIMAL(18,2) AS lag_7, NULL::DECIMAL(18,2) AS rolling_mean_7"

MISMATCHED_DAYS = f"""
SELECT {DAY_KEY},
       CASE WHEN kept.store_id IS NULL THEN 'not_stored' WHEN sold.store_id IS NULL THEN 'no_sales'
            ELSE 'differs' END AS finding,
       kept.total_quantity AS stored_quantity, sold.total_quantity AS sold_quantity,
       kept.total_revenue AS stored_revenue, sold.total_revenue AS sold_revenue
FROM ({DEDUPLICATED_DAYS}) kept FULL JOIN ({DAILY_SALES}) sold USING ({DAY_KEY})
WHERE sale_date IN (SELECT sale_date FROM aggregated_sales INTERSECT SELECT sold_at::DATE FROM pos_transactions)
  AND (stored_quantity = sold_quantity AND stored_revenue = sold_revenue) IS NOT TRUE"""

REFRESHED_DAILY_TABLE = f"""
SELECT {DAY_KEY}, total_quantity, total_revenue, lag_1, lag_7, rolling_mean_7, avg_price, promo_flag, day_of_week
FROM ({stored_features_sql(f"({DEDUPLICATED_DAYS}) UNION ALL BY NAME {_NEW_DAYS}")})"""

_BACKFILLED_DAYS = f"({DEDUPLICATED_DAYS}) UNION ALL BY NAME {_NEW_DAYS} WHERE sale_date = '{MISSED_RUN_DATE}'"

FEATURE_CHANGES = f"""
SELECT {DAY_KEY}, if(was.store_id IS NULL, 'inserted', 'updated') AS change,
       now.total_quantity, now.lag_1, now.lag_7, now.rolling_mean_7
FROM ({stored_features_sql(_BACKFILLED_DAYS)}) now
LEFT JOIN ({stored_features_sql(DEDUPLICATED_DAYS)}) was USING ({DAY_KEY})
WHERE was.store_id IS NULL OR now.lag_1 IS DISTINCT FROM was.lag_1 OR now.lag_7 IS DISTINCT FROM was.lag_7
   OR now.rolling_mean_7 IS DISTINCT FROM was.rolling_mean_7"""

RESTATED_DAILY_TABLE = f"""
SELECT * FROM ({DEDUPLICATED_DAYS}) ANTI JOIN ({DAILY_SALES}) USING ({DAY_KEY})
UNION ALL
SELECT sold.* EXCLUDE (sale_count), promo_flag, day_of_week
FROM ({DAILY_SALES}) sold LEFT JOIN ({DEDUPLICATED_DAYS}) USING ({DAY_KEY})"""

RUN_LOG = f"""
SELECT sale_date AS run_date, sum(sale_count)::BIGINT AS sale_count,
       count(*) - count(kept.store_id) AS inserted, count(kept.store_id) AS skipped,
       sum(if(kept.store_id IS NULL, sold.total_quantity, 0))::BIGINT AS inserted_units
FROM ({DAILY_SALES}) sold LEFT JOIN ({DEDUPLICATED_DAYS}) kept USING ({DAY_KEY}) GROUP BY sale_date"""

COMPACTED_DAYS = f"""
SELECT {DAY_KEY}, daily_id, kept.* EXCLUDE ({DAY_KEY}), copies, conflicting
FROM ({DEDUPLICATED_DAYS}) kept JOIN (
    SELECT {DAY_KEY}, max(daily_id) AS daily_id, count(*) AS copies,
           count(DISTINCT (total_quantity, total_revenue)) > 1 AS conflicting
    FROM aggregated_sales GROUP BY ALL) USING ({DAY_KEY})"""

EVOLVED_DAILY_TABLE = f"""
SELECT daily_id, {DAY_KEY}, total_quantity::BIGINT AS total_quantity, total_revenue::DECIMAL(18,2) AS total_revenue,
       if(wide, avg_price, NULL)::DECIMAL(18,2) AS avg_price, if(wide, promo_flag, NULL) AS promo_flag,
       if(wide, day_of_week, NULL) AS day_of_week, {_NULL_FEATURES}
FROM (SELECT *, sale_date > '{HISTORY_END}' AS wide FROM aggregated_sales)"""

REPLICA_DAILY_TABLE = f"""
SELECT sale_date, store_id, product_id, total_quantity::BIGINT AS total_quantity,
       total_revenue::DECIMAL(18,2) AS total_revenue, {_NULL_FEATURES},
       avg_price::DECIMAL(18,2) AS avg_price, promo_flag, day_of_week
FROM aggregated_sales"""
