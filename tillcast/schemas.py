"""Keys and schemas of the library's tables, with helpers to validate and conform DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A series is the time series of one store and product; a daily row is one date in that series.
SERIES_KEY = ("store_id", "product_id")
DAY_KEY = (*SERIES_KEY, "sale_date")

# Features stored in the daily table. Their lags and windows are measured in calendar days.
STORED_FEATURE_COLUMNS = ("lag_1", "lag_7", "rolling_mean_7")

# Sequence model input: 14 rows of these features, in this order. Its lags are measured in rows.
WINDOW_ROWS = 14
WINDOW_FEATURES = (
    "total_quantity",
    "lag_1",
    "lag_7",
    "rolling_7",
    "avg_price",
    "day_of_week",
    "is_weekend",
    "month",
)

PRICE_TYPE = DecimalType(10, 2)
AMOUNT_TYPE = DecimalType(18, 2)
Z_SCORE_TYPE = DecimalType(10, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES_SCHEMA = _build_schema(
    message_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
)

SALES_SCHEMA = _build_schema(
    product_id=LongType(),
    store_id=LongType(),
    quantity=IntegerType(),
    price=PRICE_TYPE,
    sold_at=TimestampNTZType(),
)

# The daily table that the jobs maintain, with one row per key, before and after features are added.
DAILY_SALES_SCHEMA = _build_schema(
    store_id=LongType(),
    product_id=LongType(),
    sale_date=DateType(),
    total_quantity=LongType(),
    total_revenue=AMOUNT_TYPE,
    avg_price=AMOUNT_TYPE,
    promo_flag=IntegerType(),
    day_of_week=IntegerType(),
)

DAILY_WITH_FEATURES_SCHEMA = _build_schema(
    store_id=LongType(),
    product_id=LongType(),
    sale_date=DateType(),
    total_quantity=LongType(),
    total_revenue=AMOUNT_TYPE,
    lag_1=AMOUNT_TYPE,
    lag_7=AMOUNT_TYPE,
    rolling_mean_7=AMOUNT_TYPE,
    avg_price=AMOUNT_TYPE,
    promo_flag=IntegerType(),
    day_of_week=IntegerType(),
)

# Daily totals from an operational database. Keys may be duplicated; the highest daily_id is the latest.
# Narrower source types are widened on read.
AGGREGATED_SALES_SCHEMA = StructType(
    [StructField("daily_id", LongType()), *DAILY_SALES_SCHEMA]
)

STORE_DAY_LINES_SCHEMA = _build_schema(line_id=LongType(), line_text=StringType())

STORE_DAYS_SCHEMA = _build_schema(
    store_id=LongType(),
    sale_date=DateType(),
    day_of_week=IntegerType(),
    units=IntegerType(),
    customers=IntegerType(),
    open_flag=IntegerType(),
    promo_flag=IntegerType(),
)

# Column headers of the store-day export, in the same order as STORE_DAYS_SCHEMA.
STORE_DAY_HEADER = ("Store", "Date", "DayOfWeek", "Sales", "Customers", "Open", "Promo")

STORE_PROFILES_SCHEMA = _build_schema(
    store_id=LongType(),
    store_name=StringType(),
    store_format=StringType(),
    district=StringType(),
    floor_area=IntegerType(),
)

SAVED_FORECASTS_SCHEMA = _build_schema(
    forecast_id=LongType(),
    store_id=LongType(),
    product_id=LongType(),
    last_actual_date=DateType(),
    predicted_date=DateType(),
    predicted_demand=PRICE_TYPE,
    created_at=TimestampNTZType(),
)

PREDICTIONS_SCHEMA = _build_schema(
    store_id=LongType(),
    product_id=LongType(),
    predicted_date=DateType(),
    method=StringType(),
    predicted_demand=AMOUNT_TYPE,
    created_at=TimestampNTZType(),
)

SAVED_ANOMALIES_SCHEMA = _build_schema(
    anomaly_id=LongType(),
    store_id=LongType(),
    product_id=LongType(),
    anomaly_flag=BooleanType(),
    z_score=Z_SCORE_TYPE,
    detected_at=TimestampNTZType(),
)

FORECAST_REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(),
    batch_id=LongType(),
    store_id=LongType(),
    product_id=LongType(),
    requested_at=TimestampNTZType(),
)

DEMAND_MODEL_SCHEMA = _build_schema(
    tensor_name=StringType(),
    dims=ArrayType(IntegerType()),
    weights=ArrayType(DoubleType()),
)

# These columns are read as null when missing from an input. All other schema columns are required.
OPTIONAL_COLUMNS = frozenset(
    {
        *(
            "daily_id",
            "total_revenue",
            "avg_price",
            "promo_flag",
            "day_of_week",
            *STORED_FEATURE_COLUMNS,
        ),
        *("store_name", "store_format", "district", "floor_area"),
        *("method", "created_at", "detected_at", "requested_at"),
    }
)


def require_columns(columns: Iterable[str], schema: StructType, source: str) -> None:
    """Raise ValueError if required columns are missing, so they are not silently read as null."""
    actual_columns = {name.lower() for name in columns}
    missing = [
        name for name in schema.names if name not in actual_columns | OPTIONAL_COLUMNS
    ]
    if missing:
        raise ValueError(
            f"{source} lacks the columns {', '.join(missing)}. It has {', '.join(sorted(actual_columns))}."
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    actual_columns = {name.lower() for name in df.columns}
    exprs = [
        f"`{name}`" if name.lower() in actual_columns else "NULL"
        for name in schema.names
    ]
    return df.selectExpr(
        *[
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(exprs, schema)
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0), schema).limit(0)
