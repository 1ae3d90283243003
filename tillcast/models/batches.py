"""Convert list columns between Spark, Arrow and NumPy without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten an Arrow list array into a single NumPy array."""
    values = lists.flatten()
    return (
        values.view(pa.int32()) if pa.types.is_date32(values.type) else values
    ).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return np.diff(lists.offsets.to_numpy())


def split_lists(lists: pa.Array) -> list[np.ndarray]:
    """Return each list as a NumPy view into the result of `flatten_lists`."""
    return np.split(flatten_lists(lists), np.cumsum(list_lengths(lists)))[:-1]


def unflatten_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Rebuild an Arrow list array from the outputs of `flatten_lists` and `list_lengths`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.ravel()
    )


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array]],
    output_types: dict[str, str],
) -> DataFrame:
    """Replace `input_cols` with the columns that `func` computes from them for each Arrow batch.

    `output_types` maps each output column name to its Spark SQL type. Other columns pass through unchanged.
    """
    passthrough_types = {
        name: dtype for name, dtype in df.dtypes if name not in input_cols
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = func(*[batch[name] for name in input_cols])
            yield pa.record_batch(
                [*[batch[name] for name in passthrough_types], *results],
                names=[*passthrough_types, *output_types],
            )

    return df.mapInArrow(
        process_partition,
        ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (passthrough_types | output_types).items()
        ),
    )
