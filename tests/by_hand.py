"""The sequence model written out plainly, one series at a time, to check the distributed version against."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from typing import NamedTuple

import numpy as np

from tests.comparing import run_sql
from tillcast.plans.inputs_sql import CURRENT_DAYS


class Day(NamedTuple):
    sale_date: date
    quantity: int | None
    price: float | None


def read_tensors(data_dir: str) -> dict[str, np.ndarray]:
    rows = run_sql("FROM demand_model", data_dir).to_pylist()
    return {row["tensor_name"]: np.reshape(row["weights"], row["dims"]) for row in rows}


def read_series(
    data_dir: str, daily: str = CURRENT_DAYS
) -> dict[tuple[int, int], list[Day]]:
    series = defaultdict(list)
    for row in run_sql(f"FROM ({daily}) ORDER BY sale_date", data_dir).to_pylist():
        today = Day(row["sale_date"], row["total_quantity"], row["avg_price"])
        series[row["store_id"], row["product_id"]].append(today)
    return dict(series)


def features(days: list[Day], place: int) -> list[float] | None:
    week = [day.quantity for day in days[max(place - 7, 0) : place]]
    today = days[place]
    if len(week) < 7 or None in (*week, today.quantity, today.price):
        return None
    weekday = today.sale_date.weekday()
    calendar = [weekday, int(weekday >= 5), today.sale_date.month]
    return [
        today.quantity,
        week[-1],
        week[0],
        sum(week) / 7,
        float(today.price),
        *calendar,
    ]


def newest_window(days: list[Day]) -> list[list[float]] | None:
    rows = [features(days, place) for place in range(max(len(days) - 14, 0), len(days))]
    return rows if len(rows) == 14 and None not in rows else None


def status(days: list[Day]) -> str:
    return (
        "ok"
        if newest_window(days)
        else "short_history" if len(days) < 14 else "incomplete_features"
    )


def network_output(
    tensors: dict[str, np.ndarray], scaled: np.ndarray, keep: np.ndarray | float = 1.0
) -> np.ndarray:
    """Standardised predictions for standardised windows of shape (sample, step, feature)."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    def layer(number, inputs):
        h = c = np.zeros((len(inputs), 64))
        outputs = []
        for step in range(14):
            z = (
                inputs[:, step] @ tensors[f"w_input_{number}"].T
                + tensors[f"b_input_{number}"]
            )
            i, f, g, o = np.split(
                z + h @ tensors[f"w_hidden_{number}"].T + tensors[f"b_hidden_{number}"],
                4,
                axis=1,
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        return np.stack(outputs, axis=1)

    return (
        layer(2, layer(1, scaled) * keep)[:, -1] @ tensors["head_weight"]
        + tensors["head_bias"]
    )


def predict(tensors: dict[str, np.ndarray], windows: list) -> np.ndarray:
    scaled = (np.array(windows, float) - tensors["x_mean"]) / tensors["x_scale"]
    return network_output(tensors, scaled) * tensors["y_scale"] + tensors["y_mean"]


def roll_out(
    tensors: dict[str, np.ndarray], days: list[Day], horizon: int
) -> list[float]:
    """The rounded predictions for the next days; none if the series has no window."""
    window, demand = newest_window(days), []
    for _ in range(horizon if window else 0):
        (units,) = predict(tensors, [window])
        demand.append(round(float(units), 2))
        window = [*window[1:], [units, window[-1][0], *window[-1][2:]]]
    return demand


def errors(actual: list[float], predicted: list[float]) -> tuple[float, float, float]:
    misses = [abs(one - other) for one, other in zip(actual, predicted, strict=True)]
    shares = [miss / (abs(one) or 1) for miss, one in zip(misses, actual)]
    return (
        float(np.sqrt(np.mean(np.square(misses)))),
        float(np.mean(misses)),
        float(100 * np.mean(shares)),
    )
