"""Save and load the sequence model as a table with one row per tensor."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from tillcast.models.lstm import WEIGHT_SHAPES, Tensors
from tillcast.operators.scaling import Scalers
from tillcast.schemas import DEMAND_MODEL_SCHEMA, WINDOW_FEATURES
from tillcast.session import create_small_df
from tillcast.sources.datasets import read_dataset
from tillcast.sources.table import save_table

SCALER_SHAPES = {
    "x_mean": (len(WINDOW_FEATURES),),
    "x_scale": (len(WINDOW_FEATURES),),
    "y_mean": (1,),
    "y_scale": (1,),
}
TENSOR_SHAPES = WEIGHT_SHAPES | SCALER_SHAPES


class InvalidModelError(ValueError):
    """Raised when the saved model is missing, incomplete or corrupt."""


@dataclass(frozen=True)
class DemandModel:
    """Network weights and the scalers that convert between standardised values and original units."""

    weights: Tensors
    scalers: Scalers


def _find_tensor_error(name: str, rows: list[Row]) -> str | None:
    if len(rows) != 1:
        return f"{name} is repeated" if rows else f"{name} is missing"
    shape = TENSOR_SHAPES[name]
    values = np.array(rows[0].weights or [], float)
    if tuple(rows[0].dims or ()) != shape or values.size != math.prod(shape):
        return f"{name} does not have the shape {shape}"
    if not np.isfinite(values).all():
        return f"{name} has values that are not finite"
    if name.endswith("_scale") and (values <= 0).any():
        return f"{name} is not positive"
    return None


def load_model(spark: SparkSession, location: str) -> DemandModel:
    """Load and validate a saved model, so that jobs fail fast if it is invalid."""
    try:
        model_df = read_dataset(spark, location, DEMAND_MODEL_SCHEMA)
    except AnalysisException as error:
        raise InvalidModelError(
            f"There is no demand model at {location}. Train one first."
        ) from error
    # One extra row is enough to detect duplicate tensors, and the limit protects the driver if the location is wrong.
    rows = model_df.filter(col("tensor_name").isin(*TENSOR_SHAPES)).take(
        len(TENSOR_SHAPES) + 1
    )
    errors = [
        _find_tensor_error(name, [row for row in rows if row.tensor_name == name])
        for name in TENSOR_SHAPES
    ]
    if any(errors):
        raise InvalidModelError(
            f"The demand model at {location} cannot be used: {'; '.join(filter(None, errors))}."
        )
    tensors = {row.tensor_name: np.reshape(row.weights, row.dims) for row in rows}
    scalers = Scalers(**{name: tensors[name] for name in SCALER_SHAPES})
    return DemandModel({name: tensors[name] for name in WEIGHT_SHAPES}, scalers)


def save_model(spark: SparkSession, model: DemandModel, location: str) -> None:
    """Save the model to `location` atomically. Concurrent readers see the complete previous version."""
    tensors = model.weights | asdict(model.scalers)
    rows = [(name, tensor.shape, tensor.ravel()) for name, tensor in tensors.items()]
    save_table(create_small_df(spark, rows, DEMAND_MODEL_SCHEMA), location)
