"""Double-precision batch inference over all series with a trained sequence model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, flatten, posexplode

from tillcast.functions.dates import validate_horizon
from tillcast.models.batches import (
    unflatten_lists,
    flatten_lists,
    list_lengths,
    map_columns,
)
from tillcast.models.demand_model import DemandModel
from tillcast.models.lstm import Predictor
from tillcast.models.windows import BATCH_WIDTH, BlockWindows
from tillcast.operators.features import ROLLING_ROWS
from tillcast.operators.forecasts import forecast_calendar
from tillcast.operators.inventory import StockPolicy
from tillcast.operators.requests import answer_requests, requested_pairs
from tillcast.operators.sequences import get_latest_sequence
from tillcast.schemas import SERIES_KEY, WINDOW_FEATURES, WINDOW_ROWS
from tillcast.session import repartition_by_hash

_QUANTITY_INDEX = WINDOW_FEATURES.index("total_quantity")
_LAG_1_INDEX = WINDOW_FEATURES.index("lag_1")
_TOTAL_DEMAND_EXPR = "aggregate(daily_demand, 0D, (total, units) -> total + units)"

# Batches are padded to a multiple of this many series so that their rows fill whole SIMD registers.
_SIMD_LANES = 8


def _predict_recursively(
    model: DemandModel, windows: np.ndarray, horizon: int
) -> np.ndarray:
    """Predict demand in units per series and forecast day, from unscaled windows of shape (series, row, feature)."""
    num_series = len(windows)
    windows = np.resize(
        windows, (num_series + -num_series % _SIMD_LANES, *windows.shape[1:])
    )
    predictor = Predictor(model.weights, len(windows))
    mean = model.scalers.x_mean[:, None]
    scale = model.scalers.x_scale[:, None]
    sequence = np.empty((WINDOW_ROWS + horizon, len(WINDOW_FEATURES), len(windows)))
    sequence[:WINDOW_ROWS] = (windows.transpose(1, 2, 0) - mean) / scale
    latest_features = windows[:, -1].T.copy()
    demand = np.empty((horizon, len(windows)))
    for day in range(horizon):
        demand[day] = (
            predictor.predict(sequence[day : day + WINDOW_ROWS]) * model.scalers.y_scale
            + model.scalers.y_mean
        )
        latest_features[_LAG_1_INDEX] = latest_features[_QUANTITY_INDEX]
        latest_features[_QUANTITY_INDEX] = demand[day]
        sequence[WINDOW_ROWS + day] = (latest_features - mean) / scale
    return demand.T[:num_series]


def forecast_windows(windows: DataFrame, model: DemandModel, horizon: int) -> DataFrame:
    """Replace each window `x` with `daily_demand`, a `horizon`-day forecast rounded to 2 decimals.

    Forecasting is recursive: each unrounded prediction becomes the quantity of the next input row, and the previous
    quantity becomes its `lag_1`. The other six features, including calendar features, keep their last observed
    values. Predictions are not clipped and may be negative. A null window produces an empty array.
    """
    validate_horizon(horizon)

    def predict_batch(flat_windows: pa.Array) -> list[pa.Array]:
        inputs = flatten_lists(flat_windows).reshape(
            -1, WINDOW_ROWS, len(WINDOW_FEATURES)
        )
        batches = (
            np.array_split(inputs, math.ceil(len(inputs) / BATCH_WIDTH))
            if len(inputs)
            else []
        )
        demand = np.concatenate(
            [
                np.empty((0, horizon)),
                *[_predict_recursively(model, batch, horizon) for batch in batches],
            ]
        )
        return [unflatten_lists(demand, np.sign(list_lengths(flat_windows)) * horizon)]

    flattened = windows.withColumn("x", flatten("x"))
    forecasts = map_columns(
        repartition_by_hash(flattened, *SERIES_KEY),
        ["x"],
        predict_batch,
        {"daily_demand": "array<double>"},
    )
    return forecasts.withColumn(
        "daily_demand", expr("transform(daily_demand, units -> round(units, 2))")
    )


def get_inference_windows(daily: DataFrame) -> DataFrame:
    """Return the `last_actual_date` and latest window `x` for each forecastable series."""
    return (
        get_latest_sequence(daily)
        .filter("status = 'ok'")
        .selectExpr(*SERIES_KEY, "last_sale_date AS last_actual_date", "x")
    )


def predict_demand_with_status(daily: DataFrame, model: DemandModel) -> DataFrame:
    """Predict next-day demand per series. Series that cannot be forecast get a null, with the reason in `status`."""
    return forecast_windows(get_latest_sequence(daily), model, 1).selectExpr(
        *SERIES_KEY,
        "last_sale_date AS last_actual_date",
        "status",
        "get(daily_demand, 0) AS predicted_demand",
    )


def predict_next_day_demand(daily: DataFrame, model: DemandModel) -> DataFrame:
    """Predict demand for the day after the last observation of each forecastable series."""
    return forecast_windows(get_inference_windows(daily), model, 1).selectExpr(
        *SERIES_KEY,
        "last_actual_date",
        "last_actual_date + 1 AS forecast_date",
        "daily_demand[0] AS predicted_demand",
    )


def recursive_forecast(
    daily: DataFrame, model: DemandModel, horizon: int = 90
) -> DataFrame:
    """Return one row per forecastable series and `day` of the horizon. See `forecast_windows` for the method."""
    forecasts = forecast_windows(get_inference_windows(daily), model, horizon)
    exploded = forecasts.select(
        "*", posexplode("daily_demand").alias("ahead", "predicted_demand")
    )
    return exploded.withColumn("day", col("ahead") + 1).select(
        *SERIES_KEY,
        "day",
        "last_actual_date",
        date_add("last_actual_date", "day").alias("forecast_date"),
        *forecast_calendar(),
        "predicted_demand",
    )


def build_forecast_records(
    daily: DataFrame, model: DemandModel, horizon: int = 7
) -> DataFrame:
    """Return one record per series with the rounded `recursive_forecast` predictions and their total and mean."""
    return forecast_windows(get_inference_windows(daily), model, horizon).selectExpr(
        *SERIES_KEY,
        "last_actual_date",
        "last_actual_date + 1 AS start_date",
        f"last_actual_date + {horizon} AS end_date",
        "daily_demand",
        f"round({_TOTAL_DEMAND_EXPR} / {horizon}, 2) AS avg_demand",
        f"round({_TOTAL_DEMAND_EXPR}, 2) AS total_demand",
    )


def forecast_reorder_points(
    daily: DataFrame, model: DemandModel, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Compute two reorder points per series: one from forecast lead-time demand and one from historical demand.

    As in the reorder plan, a trailing mean of 0 falls back to the latest quantity.
    """
    quantity_exprs = [
        f"x[{row}][{_QUANTITY_INDEX}]"
        for row in range(WINDOW_ROWS - ROLLING_ROWS, WINDOW_ROWS)
    ]
    trailing_mean = expr(
        f"coalesce(nullif({' + '.join(quantity_exprs)}, 0) / {ROLLING_ROWS}, {quantity_exprs[-1]})"
    )
    forecasts = forecast_windows(
        get_inference_windows(daily).withColumn("mean", trailing_mean),
        model,
        policy.lead_time,
    )
    lead_time_demand = expr(_TOTAL_DEMAND_EXPR)
    safety_stock = col("mean") * policy.safety_factor
    return forecasts.select(
        *SERIES_KEY,
        "last_actual_date",
        lead_time_demand.alias("lead_time_demand"),
        safety_stock.alias("safety_stock"),
        (lead_time_demand + safety_stock).alias("forecast_reorder_point"),
        (col("mean") * policy.lead_time + safety_stock).alias("history_reorder_point"),
    )


def predict_requests(
    requests: DataFrame, daily: DataFrame, model: DemandModel
) -> DataFrame:
    """Return a response for each request. Only requested series are scored, once each even if requested repeatedly."""
    requested_daily = daily.join(
        requested_pairs(requests), list(SERIES_KEY), "left_semi"
    )
    return answer_requests(requests, predict_demand_with_status(requested_daily, model))


def score_sequences(blocks: DataFrame, model: DemandModel) -> DataFrame:
    """Score the blocks and return one row per sample.

    Each row has its block's scalar columns, `sample`, `sale_date`, and `actual` and `predicted` in original units.
    """

    def predict_batch(vectors: pa.Array) -> list[pa.Array]:
        windows = BlockWindows(vectors, model.scalers)
        scaled_predictions = windows.predict(
            Predictor(model.weights, BATCH_WIDTH), windows.all
        )
        return [
            unflatten_lists(
                scaled_predictions * model.scalers.y_scale + model.scalers.y_mean,
                windows.counts,
            )
        ]

    quantities = expr(f"transform(vectors, vector -> vector[{_QUANTITY_INDEX}])")
    flattened = blocks.withColumns(
        {"quantities": quantities, "vectors": flatten("vectors")}
    )
    return (
        map_columns(
            repartition_by_hash(flattened, *SERIES_KEY, "block"),
            ["vectors"],
            predict_batch,
            {"predictions": "array<double>"},
        )
        .select("*", posexplode("predictions").alias("sample", "predicted"))
        .selectExpr(
            "*",
            f"dates[sample + {WINDOW_ROWS}] AS sale_date",
            f"quantities[sample + {WINDOW_ROWS}] AS actual",
        )
        .drop("dates", "quantities", "predictions")
    )
