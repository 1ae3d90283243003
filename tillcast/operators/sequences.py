"""Build sliding-window samples for the sequence model.

A sample has 14 complete rows as input and the next row's quantity as its target. Adjacent samples overlap
by 13 rows, so they are packed into blocks: contiguous segments of a series, stored once, over which the window
slides. This reduces data size about 14-fold and splits long series into evenly sized units of work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tillcast.operators.daily import repartition_by_series, get_latest_days
from tillcast.operators.features import (
    ROLLING_ROWS,
    series_window,
    build_model_features,
    with_model_features,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.rows import get_top_n, with_running_offset
from tillcast.schemas import DAY_KEY, SERIES_KEY, WINDOW_FEATURES, WINDOW_ROWS
from tillcast.session import materialize

# Rows needed for one window, including the lookback for its first row's lags and rolling mean.
HISTORY_ROWS = WINDOW_ROWS + ROLLING_ROWS

BLOCK_SAMPLES = 256
TRAINING_PERCENT = 80

_SAMPLE_ORDER = ("product_id", "store_id", "block")


def _feature_vector() -> Column:
    return expr(
        f"array({', '.join(f'CAST({name} AS double)' for name in WINDOW_FEATURES)}) AS vector"
    )


def keep_busiest_stores(daily: DataFrame, num_stores: int = 50) -> DataFrame:
    """Filter to the top stores by row count, adding that count as `store_rows`. Reads `daily` twice."""
    row_counts = daily.groupBy("store_id").agg(count("*").alias("store_rows"))
    return join_lookup(
        daily,
        get_top_n(row_counts, [desc("store_rows"), "store_id"], num_stores),
        ["store_id"],
        DAY_KEY,
    )


def collect_product_series(daily: DataFrame) -> DataFrame:
    """Return one row per series, with its dates `ds` and quantities `y` in date order. Gaps are not filled."""
    history = sort_array(collect_list(struct("sale_date", "total_quantity")))
    return daily.groupBy(*SERIES_KEY).agg(
        count("*").cast("int").alias("days"),
        F.max("sale_date").alias("last_sale_date"),
        history["sale_date"].alias("ds"),
        history["total_quantity"].alias("y"),
    )


def get_latest_sequence(daily: DataFrame) -> DataFrame:
    """Return the latest input window `x` per series, with a `status` explaining any missing window.

    The status is 'short_history' for fewer than 14 rows, 'incomplete_features' if any of the latest 14 has a
    null feature, and 'ok' otherwise. Older rows are never used as a fallback.
    """
    recent = with_model_features(get_latest_days(daily, HISTORY_ROWS))
    complete_rows = collect_list(
        when(col("complete"), struct("sale_date", _feature_vector()))
    )
    is_full_window = size(complete_rows) == WINDOW_ROWS
    status = (
        when(is_full_window, "ok")
        .when(count("*") < WINDOW_ROWS, "short_history")
        .otherwise("incomplete_features")
    )
    return recent.groupBy(*SERIES_KEY).agg(
        F.max("sale_date").alias("last_sale_date"),
        status.alias("status"),
        when(is_full_window, sort_array(complete_rows)["vector"]).alias("x"),
    )


def build_sample_blocks(daily: DataFrame) -> DataFrame:
    """Pack each series' samples into blocks of at most BLOCK_SAMPLES, numbered by `block`.

    `dates` and `vectors` hold `samples` + 14 consecutive complete rows. Sample k (0-based) uses rows k to
    k + 13 as its window and row k + 14 as its target.
    """
    indexed = build_model_features(repartition_by_series(daily)).withColumn(
        "place", row_number().over(series_window()) - 1
    )
    # The last 14 rows of a block are also the first 14 of the next.
    block_ids = f"sequence(greatest(place - {WINDOW_ROWS}, 0) DIV {BLOCK_SAMPLES}, place DIV {BLOCK_SAMPLES})"
    blocks = (
        indexed.select(
            *DAY_KEY, _feature_vector(), explode(expr(block_ids)).alias("block")
        )
        .groupBy(*SERIES_KEY, "block")
        .agg(
            (count("*") - WINDOW_ROWS).cast("int").alias("samples"),
            sort_array(collect_list("sale_date")).alias("dates"),
            sort_array(collect_list(struct("sale_date", "vector")))["vector"].alias(
                "vectors"
            ),
        )
    )
    return blocks.filter("samples > 0")


def _explode_samples(blocks: DataFrame) -> DataFrame:
    target_dates = F.slice("dates", WINDOW_ROWS + 1, BLOCK_SAMPLES)
    return blocks.select("*", posexplode(target_dates).alias("sample", "sale_date"))


def unpack_samples(blocks: DataFrame) -> DataFrame:
    """Explode blocks to one row per sample, adding `sample` (its index in the block), `sale_date`, `x` and `y`."""
    return _explode_samples(blocks).selectExpr(
        "*",
        f"slice(vectors, sample + 1, {WINDOW_ROWS}) AS x",
        f"vectors[sample + {WINDOW_ROWS}][0] AS y",
    )


def build_training_sequences(daily: DataFrame) -> DataFrame:
    """Return all samples with their target dates. Windows skip gaps and incomplete rows, and never cross series."""
    return unpack_samples(build_sample_blocks(daily)).select(*DAY_KEY, "x", "y")


def _with_training_total(blocks: DataFrame) -> DataFrame:
    with_offsets = with_running_offset(blocks, _SAMPLE_ORDER, col("samples"))
    return with_offsets.withColumn(
        "training_total", expr(f"total * {TRAINING_PERCENT} DIV 100")
    )


def split_name(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("validation").alias("split")


def train_validation_split(daily: DataFrame) -> DataFrame:
    """Split samples 80/20 into training and validation by their `position` in product, store and date order.

    The split is positional, so validation contains the last series rather than the latest dates.
    """
    blocks = _with_training_total(
        materialize(build_sample_blocks(daily).drop("vectors"))
    )
    samples = _explode_samples(blocks).withColumn(
        "position", expr("offset + sample + 1")
    )
    return samples.select(
        *DAY_KEY, "position", split_name(expr("position <= training_total"))
    )


@dataclass(frozen=True)
class SplitSamples:
    """Materialised sample blocks and split sizes. A block's `training` column counts its leading training samples."""

    blocks: DataFrame
    training: int
    validation: int


def split_samples(daily: DataFrame) -> SplitSamples:
    """Build sample blocks with the same split as `train_validation_split`.

    Only block keys and sizes are sorted, to find the boundary block where validation starts. Every other block
    is assigned to a split by comparing its key with the boundary key.
    """
    blocks = materialize(build_sample_blocks(daily))
    block_sizes = _with_training_total(blocks.select(*_SAMPLE_ORDER, "samples"))
    boundary = block_sizes.filter(
        "offset <= training_total AND training_total < offset + samples"
    ).first()
    if boundary is None:
        return SplitSamples(blocks.withColumn("training", lit(0)), 0, 0)
    key = struct(*_SAMPLE_ORDER)
    boundary_key = struct(
        *[lit(boundary[name]).cast("bigint").alias(name) for name in _SAMPLE_ORDER]
    )
    split_index = boundary.training_total - boundary.offset
    training_count = (
        when(key < boundary_key, col("samples"))
        .when(key == boundary_key, split_index)
        .otherwise(0)
    )
    return SplitSamples(
        blocks.withColumn("training", training_count),
        boundary.training_total,
        boundary.total - boundary.training_total,
    )
