"""Standardise the sequence model's features and target."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode, transform

from tillcast.operators.sequences import SplitSamples, split_name, unpack_samples
from tillcast.schemas import DAY_KEY, WINDOW_FEATURES, WINDOW_ROWS

TARGET = "target"


@dataclass(frozen=True)
class Scalers:
    """Means and scales for the eight window features and the target."""

    x_mean: np.ndarray
    x_scale: np.ndarray
    y_mean: np.ndarray
    y_scale: np.ndarray

    @classmethod
    def from_table(cls, scaler_stats: DataFrame) -> Scalers:
        """Load the nine rows returned by `fit_scalers`. Missing entries default to mean 0 and scale 1."""
        stats_by_feature = {
            row.feature: (row.mean, row.scale) for row in scaler_stats.collect()
        }
        mean, scale = np.array(
            [
                stats_by_feature.get(name, (0.0, 1.0))
                for name in (*WINDOW_FEATURES, TARGET)
            ]
        ).T
        return cls(mean[:-1], scale[:-1], mean[-1:], scale[-1:])


def fit_scalers(samples: SplitSamples) -> DataFrame:
    """Compute the mean and population standard deviation of each feature and the target on the training split.

    Each day is weighted by the number of windows containing it (0 to 14). To avoid duplicating rows, days are
    grouped by that weight and the groups' weighted moments are combined. Constant features get a scale of 1.
    """
    vectors = samples.blocks.filter("training > 0").select(
        "training", posexplode("vectors").alias("place", "vector")
    )
    weighted = vectors.selectExpr(
        "vector",
        f"greatest(least(place + 1, training) - greatest(place + 1 - {WINDOW_ROWS}, 0), 0) AS windows",
        f"CAST(place - {WINDOW_ROWS} BETWEEN 0 AND training - 1 AS int) AS targets",
    )

    def compute_moments(name: str, index: int, weight_col: str) -> Column:
        value = f"vector[{index}]"
        return expr(
            f"struct('{name}' AS feature, count(*) * {weight_col} AS n, avg({value}) AS centre,"
            f" var_pop({value}) AS variance, min({value}) AS low, max({value}) AS high)"
        )

    feature_moments = [
        compute_moments(name, index, "windows")
        for index, name in enumerate(WINDOW_FEATURES)
    ]
    group_stats = weighted.groupBy("windows", "targets").agg(
        array(*feature_moments, compute_moments(TARGET, 0, "targets")).alias("all")
    )
    feature_window = Window.partitionBy("feature")
    return (
        group_stats.select(inline("all"))
        .filter("n > 0")
        .withColumn(
            "mean",
            expr("sum(n * centre)").over(feature_window)
            / F.sum("n").over(feature_window),
        )
        .groupBy("feature")
        .agg(
            F.sum("n").alias("value_count"),
            expr("if(min(low) = max(high), min(low), max(mean)) AS mean"),
            expr(
                "if(min(low) = max(high), 1, sqrt(sum(n * (variance + pow(centre - mean, 2))) / sum(n))) AS scale"
            ),
        )
    )


def standardize_sequences(samples: SplitSamples, scalers: Scalers) -> DataFrame:
    """Standardise the samples of both splits. Returns no rows if the training split is empty."""

    def standardize_vector(vector: Column) -> Column:
        indexed_stats = enumerate(
            zip(scalers.x_mean.tolist(), scalers.x_scale.tolist())
        )
        return array(
            *[(vector[index] - mean) / scale for index, (mean, scale) in indexed_stats]
        )

    # Scale each day once per block, before the overlapping windows duplicate it.
    scaled = transform("vectors", standardize_vector)
    blocks = samples.blocks.filter(lit(samples.training > 0)).withColumn(
        "scaled", scaled
    )
    return unpack_samples(blocks).select(
        *DAY_KEY,
        split_name(expr("sample < training")),
        expr(f"slice(scaled, sample + 1, {WINDOW_ROWS}) AS x_scaled"),
        ((col("y") - scalers.y_mean.item()) / scalers.y_scale.item()).alias("y_scaled"),
    )
