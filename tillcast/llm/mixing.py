"""Mix sources to target weights using hash-based threshold sampling.

Each document gets a sampling hash (`draw`). A source is repeated for as many full epochs as fit in its target, and
documents whose hash is below a threshold get one extra copy. The threshold comes from a histogram of word counts
by source and hash bucket. Only the boundary bucket is refined, so documents are never sorted. Hashes do not depend
on the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.corpus import doc_id
from tillcast.llm.texts import WORD_PATTERN
from tillcast.operators.joins import join_lookup
from tillcast.operators.rows import with_running_offset
from tillcast.session import Stager, stage_as_parquet, staging

_DRAW_BITS = 60
_BUCKET_BITS = 12
_COPIES_EXPR = "epochs + if(draw < threshold, 1, 0)"


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _sampling_hash(seed: int) -> Column:
    doc_hash = xxhash64(
        lit(seed), col("doc_id").cast("long"), when(isnull("doc_id"), col("text"))
    )
    return shiftrightunsigned(doc_hash, 64 - _DRAW_BITS).alias("draw")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return docs.select(
        doc_id(),
        "source",
        _source_join_key(),
        _sampling_hash(seed),
        word_count.alias("size"),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return a `weight` per `source`, assigned round-robin from `pattern` in code point order, nulls last."""
    sources = stage_as_parquet(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    pattern_index = (col("offset") % len(pattern)).cast("int")
    weight = get(lit([float(weight) for weight in pattern]), pattern_index)
    return with_running_offset(sources, ["unnamed", "source"], lit(1)).select(
        "source", weight.alias("weight")
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight, after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= col("most")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _compute_targets(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Compute the `target` word count per source and `budget`, split into full `epochs` and a remainder (`rest`)."""
    targets = [
        struct(
            lit(float(budget)).alias("budget"),
            least("most", col("weight") * _words_per_weight(sources, budget)).alias(
                "target"
            ),
        )
        for budget in sorted(set(budgets))
    ]
    return sources.select(
        "source_key", "source_size", inline(array(*targets))
    ).selectExpr(
        "*",
        "floor(target + 0.5) div greatest(source_size, 1) AS epochs",
        "floor(target + 0.5) % greatest(source_size, 1) AS rest",
    )


def _build_histogram(sizes: DataFrame, shift: int) -> DataFrame:
    """Sum word counts by source and hash bucket (`draw >> shift`).

    `before` is the cumulative word count of the preceding buckets within the same `parent` bucket.
    """
    buckets = sizes.groupBy(
        "source_key", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source_key", "parent").orderBy("bucket")
    )
    with_parent = buckets.withColumn("parent", shiftright("bucket", _BUCKET_BITS))
    return with_parent.withColumn("before", running_total - col("words"))


def _find_sampling_thresholds(
    sizes: DataFrame, histogram: DataFrame, targets: DataFrame, keep: Stager
) -> DataFrame:
    """Find the hash threshold for each target's `rest` by refining its boundary bucket down to a single hash value."""
    shift = _DRAW_BITS - _BUCKET_BITS
    remainders = targets.filter("rest > 0").selectExpr(
        "source_key", "budget", "rest", "0L AS parent"
    )
    while True:
        boundary = keep(
            remainders.join(histogram, ["source_key", "parent"])
            .filter("before <= rest AND rest < before + words")
            .withColumns({"rest": col("rest") - col("before"), "parent": col("bucket")})
        )
        if boundary.filter("lowest < highest").isEmpty():
            return boundary.selectExpr(
                "source_key",
                "budget",
                "lowest + if(2 * rest >= words, 1, 0) AS threshold",
            )
        remainders = boundary.select("source_key", "budget", "rest", "parent")
        join_keys = ["source_key", "parent"]
        bucketed = sizes.select(
            "source_key", "draw", "size", shiftright("draw", shift).alias("parent")
        )
        sizes = keep(
            join_lookup(
                bucketed,
                boundary.select(*join_keys),
                join_keys,
                ["draw"],
                "left_semi",
                stored=True,
            )
        )
        shift -= _BUCKET_BITS
        histogram = _build_histogram(sizes, shift)


def _build_sampling_plan(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int,
    keep: Stager,
) -> DataFrame:
    """Compute the `epochs` and hash `threshold` needed to reach the `target` for each source and budget."""
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "Give at least one budget and none below 0, and allow at least one epoch."
        )
    histogram = keep(_build_histogram(sizes, _DRAW_BITS - _BUCKET_BITS))
    valid_weights = weights.filter("weight > 0 AND weight < double('infinity')")
    sources = keep(
        histogram.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .join(
            valid_weights.groupBy(_source_join_key()).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("most", col("source_size") * max_epochs)
    )
    targets = _compute_targets(sources, budgets)
    return targets.join(
        _find_sampling_thresholds(sizes, histogram, targets, keep),
        ["source_key", "budget"],
        "left",
    ).drop("rest")


def compute_mix_counts(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample for each budget.

    Returns `doc_id`, `size` (in words), `source_size`, `target`, `taken` (words sampled), `source`, `budget` and
    `copies`.

    A budget is a multiple of the total word count. It is allocated in proportion to each `source`'s `weight` in
    `weights`. Each source is capped at `max_epochs` times its size, and the excess is redistributed to the others
    by weight. Documents are never truncated, so a source misses its target by at most half a document.

    A null source is treated as a separate source. Sources without a positive weight are not sampled, and a source
    with several weights uses the largest. Null and blank texts have size 0. Rows with the same id share a sampling
    hash, and rows with a null id are hashed by text. Other columns are ignored. Empty input returns an empty result.
    """
    sizes = stage_as_parquet(_compute_document_sizes(docs, seed))
    with staging(docs.sparkSession) as keep:
        joined = join_lookup(
            sizes,
            _build_sampling_plan(sizes, weights, budgets, max_epochs, keep),
            ["source_key"],
            ["draw"],
        )
    return joined.withColumn("copies", expr(_COPIES_EXPR)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "budget",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row `copies` times (see `compute_mix_counts`), preserving all columns."""
    rows = docs.select(
        struct("*").alias("row"), _source_join_key(), _sampling_hash(seed)
    )
    with staging(docs.sparkSession) as keep:
        plan = _build_sampling_plan(
            keep(_compute_document_sizes(docs, seed)),
            weights,
            [budget],
            max_epochs,
            keep,
        )
        joined = join_lookup(rows, plan, ["source_key"], ["draw"])
    return joined.select(
        "row", expr(f"explode(array_repeat(0, int({_COPIES_EXPR})))")
    ).select("row.*")
