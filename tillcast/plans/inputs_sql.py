"""Shared DuckDB SQL for cleaned inputs and common expressions."""

SERIES_KEY = "store_id, product_id"
DAY_KEY = "store_id, product_id, sale_date"
SERIES_WINDOW = f"PARTITION BY {SERIES_KEY} ORDER BY sale_date"


def rounded_ratio_sql(total: str, count: str, decimals: int = 2) -> str:
    """Build SQL for `total / count`, rounded half away from zero using integer arithmetic.

    `total` may have up to 4 decimal places, and `count` must be an integer.
    """
    numerator = f"CAST(({total}) * 10000 AS HUGEINT)"
    denominator = f"CAST(nullif({count}, 0) AS HUGEINT) * {10 ** (4 - decimals)}"
    unscaled_value = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"CAST(CAST({unscaled_value} AS DECIMAL(30,0)) * {10**-decimals} AS DECIMAL(18,{decimals}))"


def error_metrics_sql(actual: str, predicted: str) -> str:
    abs_error = f"abs({actual}::DOUBLE - {predicted}::DOUBLE)"
    return f"""sqrt(avg({abs_error} ^ 2)) AS rmse, avg({abs_error}) AS mae,
       100 * avg({abs_error} / if({actual} = 0, 1, abs({actual}))) AS mape"""


def daily_rollup_sql(sales_table: str) -> str:
    return f"""
SELECT {SERIES_KEY}, sold_at::DATE AS sale_date, count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price::DECIMAL(20,2))::DECIMAL(18,2) AS total_revenue,
       {rounded_ratio_sql("sum(quantity * price::DECIMAL(20,2))", "sum(quantity)")} AS avg_price
FROM {sales_table} GROUP BY 1, 2, 3"""


def stored_features_sql(daily_query: str) -> str:
    return f"""
WITH days AS ({daily_query})
SELECT d.*, one.total_quantity::DECIMAL(18,2) AS lag_1, seven.total_quantity::DECIMAL(18,2) AS lag_7,
       {rounded_ratio_sql("sum(d.total_quantity) OVER w", "count(d.total_quantity) OVER w")} AS rolling_mean_7
FROM days d
LEFT JOIN days one
  ON one.store_id = d.store_id AND one.product_id = d.product_id AND one.sale_date = d.sale_date - 1
LEFT JOIN days seven
  ON seven.store_id = d.store_id AND seven.product_id = d.product_id AND seven.sale_date = d.sale_date - 7
WINDOW w AS (PARTITION BY d.store_id, d.product_id ORDER BY d.sale_date ROWS 6 PRECEDING)"""


SEVERITY = """CASE WHEN z_score IS NULL THEN 'unknown' WHEN abs(z_score) > 3 THEN 'critical'
            WHEN abs(z_score) > 2 THEN 'high' ELSE 'medium' END"""

DEDUPLICATED_DAYS = f"""
SELECT {DAY_KEY}, total_quantity::BIGINT AS total_quantity, total_revenue::DECIMAL(18,2) AS total_revenue,
       avg_price::DECIMAL(18,2) AS avg_price, promo_flag, day_of_week
FROM aggregated_sales
QUALIFY row_number() OVER (PARTITION BY {DAY_KEY} ORDER BY daily_id DESC) = 1"""
