"""Select, rank and number rows without sending a large group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline_outer,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from tillcast.session import materialize, get_target_partition_count

# Aggregating on nearly unique keys keeps all of a task's rows in memory, at a few hundred bytes each.
_TASK_ROWS = 400_000
# Expected sample size for a group that fills one task.
_SAMPLES_PER_TASK = 100


def repartition_by_row_count(
    df: DataFrame, group_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Repartition stored data by row count, since Spark splits scans by compressed size.

    Rows are partitioned by `group_cols`, so aggregates and windows on them need no further shuffle. If any group is
    too large for one task, the `within` columns, which distinguish a group's rows, are added to the partition key.
    Small inputs are returned unchanged.
    """
    min_partitions = math.ceil(df.count() / _TASK_ROWS)
    if min_partitions <= 1:
        return df
    sample_counts = (
        df.select(*group_cols)
        .sample(_SAMPLES_PER_TASK / _TASK_ROWS, seed=0)
        .groupBy(*group_cols)
        .count()
    )
    groups_fit = sample_counts.filter(col("count") > _SAMPLES_PER_TASK).isEmpty()
    return df.repartition(
        max(min_partitions, get_target_partition_count(df.sparkSession)),
        *group_cols,
        *([] if groups_fit else within),
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: str,
    order_by: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, `{order_by}`) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs, *extra_aggs)


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row per key with the highest value of the unique column `order_by`, plus any `extra_aggs`.

    Uses an aggregate rather than a window so that partial aggregation removes duplicates before the shuffle.
    """
    return _deduplicate_by_key(df, key_cols, "max_by", order_by, extra_aggs)


def get_earliest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row per key with the lowest value of the unique column `order_by`."""
    return _deduplicate_by_key(df, key_cols, "min_by", order_by, ())


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`. One task merges every partition's top rows; for large `n`, see `ranks`."""
    if n < 1:
        raise ValueError(f"The number of rows to keep must be at least 1, not {n}.")
    return df.orderBy(*order_by).limit(n)


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a 1-based `rank` as the first column."""
    return get_top_n(df, order_by, n).select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def with_running_offset(
    df: DataFrame, order_by: Sequence[str], size: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows, and `total`, the sum over all rows.

    Both are computed over the whole table or `within` each group, and `order_by` must be unique. Rows are range
    partitioned, and each partition's running sum starts from a seed row holding the sum of earlier partitions. This
    way, only one subtotal per partition is sent to a single task for each group. Range boundaries are sampled, so
    the partitioned data is materialised before being read twice.
    """
    num_partitions = get_target_partition_count(df.sparkSession)
    range_key = [*within, "range_id"]
    partitioned = df.repartitionByRange(num_partitions, *within, *order_by)
    with_range_id = materialize(
        partitioned.withColumns({"range_id": spark_partition_id(), "amount": size})
    )

    group_window = Window.partitionBy(*within)
    amount = col("amount")
    subtotals = with_range_id.groupBy(*range_key).agg(F.sum(amount).alias("amount"))
    range_offset = F.sum(amount).over(group_window.orderBy("range_id")) - amount
    seed_rows = subtotals.select(
        *range_key,
        range_offset.alias("amount"),
        F.sum(amount).over(group_window).alias("overall"),
    )

    is_data_row = isnull("overall")
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(is_data_row, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_range_id.unionByName(seed_rows, allowMissingColumns=True)
        .repartitionById(num_partitions, "range_id")
        .withColumns(
            {
                "offset": F.sum(amount).over(running_window) - amount,
                "total": F.max("overall").over(running_window),
            }
        )
        .filter(is_data_row)
        .drop("range_id", "amount", "overall")
    )


def pad_with_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Add one otherwise null row per label, so that grouping by the column includes empty groups."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Uses a generator to block predicate pushdown. Otherwise, every downstream filter on a field would
    re-evaluate the whole struct.
    """
    return df.withColumn("parsed", struct_expr).select(
        *df.columns, inline_outer(array("parsed"))
    )
