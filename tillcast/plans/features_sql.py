"""DuckDB SQL for the feature, sequence and training sample queries."""

from tillcast.plans.inputs_sql import (
    DEDUPLICATED_DAYS,
    DAY_KEY,
    SERIES_WINDOW,
    SERIES_KEY,
    stored_features_sql,
)
from tillcast.schemas import WINDOW_FEATURES

_STORED_FEATURES = stored_features_sql(DEDUPLICATED_DAYS)
_FEATURE_VECTOR = f"[{', '.join(f'{name}::DOUBLE' for name in WINDOW_FEATURES)}]"

CALENDAR_LAGS = (
    f"SELECT {DAY_KEY}, total_quantity, lag_1, lag_7 FROM ({_STORED_FEATURES})"
)

TRAILING_MEAN = (
    f"SELECT {DAY_KEY}, total_quantity, rolling_mean_7 FROM ({_STORED_FEATURES})"
)

ANOMALY_INPUTS = f"""
SELECT {DAY_KEY}, total_quantity, coalesce(avg_price, 0) AS avg_price, coalesce(lag_1, 0) AS lag_1,
       coalesce(lag_7, 0) AS lag_7, coalesce(rolling_mean_7, 0) AS rolling_mean_7
FROM ({_STORED_FEATURES})"""

_ALL_MODEL_FEATURES = f"""
SELECT {DAY_KEY}, total_quantity, lag(total_quantity, 1) OVER w AS lag_1, lag(total_quantity, 7) OVER w AS lag_7,
       if(count(total_quantity) OVER week = 7, avg(total_quantity) OVER week, NULL) AS rolling_7,
       if(count(total_quantity) OVER week = 7, stddev_samp(total_quantity) OVER week, NULL) AS rolling_std,
       avg_price::DECIMAL(10,2) AS avg_price, (isodow(sale_date) - 1)::INT AS day_of_week,
       (isodow(sale_date) > 5)::INT AS is_weekend, month(sale_date)::INT AS month
FROM ({DEDUPLICATED_DAYS})
WINDOW w AS ({SERIES_WINDOW}), week AS ({SERIES_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

CALENDAR_FEATURES = f"SELECT {DAY_KEY}, total_quantity, day_of_week, is_weekend, month FROM ({_ALL_MODEL_FEATURES})"

ROW_LAGS = (
    f"SELECT {DAY_KEY}, total_quantity, lag_1, lag_7 FROM ({_ALL_MODEL_FEATURES})"
)

PRIOR_ROLLING_STATS = f"SELECT {DAY_KEY}, total_quantity, rolling_7, rolling_std FROM ({_ALL_MODEL_FEATURES})"

MODEL_FEATURES = f"SELECT * FROM ({_ALL_MODEL_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"

PRODUCT_SERIES = f"""
SELECT {SERIES_KEY}, count(*)::INT AS days, max(sale_date) AS last_sale_date,
       list(sale_date ORDER BY sale_date) AS ds, list(total_quantity ORDER BY sale_date) AS y
FROM ({DEDUPLICATED_DAYS}) GROUP BY ALL"""

DAYS_OF_BUSIEST_STORES = f"""
WITH days AS ({DEDUPLICATED_DAYS})
SELECT {DAY_KEY}, total_quantity, avg_price::DECIMAL(10,2) AS avg_price, store_rows
FROM days JOIN (SELECT store_id, count(*) AS store_rows FROM days GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 50)
USING (store_id)"""

LATEST_SEQUENCE = f"""
SELECT {SERIES_KEY}, max(sale_date) AS last_sale_date,
       CASE WHEN count(*) < 14 THEN 'short_history'
            WHEN count(total_quantity) FILTER (age <= 21) < 21 OR count(avg_price) FILTER (age <= 14) < 14
            THEN 'incomplete_features' ELSE 'ok' END AS status,
       if(status = 'ok', list({_FEATURE_VECTOR} ORDER BY sale_date) FILTER (age <= 14), NULL) AS x
FROM (SELECT *, row_number() OVER ({SERIES_WINDOW} DESC) AS age FROM ({_ALL_MODEL_FEATURES}))
GROUP BY {SERIES_KEY}"""

TRAINING_SEQUENCES = f"""
SELECT {DAY_KEY}, list({_FEATURE_VECTOR}) OVER ({SERIES_WINDOW} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS x,
       total_quantity::DOUBLE AS y
FROM ({MODEL_FEATURES}) QUALIFY row_number() OVER ({SERIES_WINDOW}) > 14"""

SPLIT_SAMPLES = f"""
SELECT *, row_number() OVER (ORDER BY product_id, store_id, sale_date) AS position,
       if(position <= count(*) OVER () * 4 // 5, 'train', 'validation') AS split
FROM ({TRAINING_SEQUENCES})"""

TRAIN_VALIDATION_SPLIT = f"SELECT {DAY_KEY}, position, split FROM ({SPLIT_SAMPLES})"

SCALERS = f"""
WITH training AS (SELECT x, y FROM ({SPLIT_SAMPLES}) WHERE split = 'train')
SELECT feature, count(*) AS value_count, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM (SELECT unnest({list(WINDOW_FEATURES)}) AS feature, unnest(vector) AS value
      FROM (SELECT unnest(x) AS vector FROM training)
      UNION ALL SELECT 'target', y FROM training)
GROUP BY feature"""

STANDARDIZED_SEQUENCES = f"""
WITH scalers AS (SELECT *, list_position({[*WINDOW_FEATURES, "target"]}, feature) AS place FROM ({SCALERS}))
SELECT {DAY_KEY}, split, [[(vector[i] - means[i]) / scales[i] FOR i IN range(1, 9)] FOR vector IN x] AS x_scaled,
       (y - means[9]) / scales[9] AS y_scaled
FROM (SELECT *, (SELECT list(mean ORDER BY place) FROM scalers) AS means,
             (SELECT list(scale ORDER BY place) FROM scalers) AS scales
      FROM ({SPLIT_SAMPLES}))
WHERE means IS NOT NULL"""
