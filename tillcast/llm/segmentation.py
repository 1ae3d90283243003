"""Word segmentation of concatenated names such as "freecasinobets", using Viterbi search over a unigram model.

The model is a table of all words in the corpus. Each name is joined to it on its substrings, so neither the
vocabulary nor the set of names has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tillcast.llm.texts import make_arrow_udf
from tillcast.operators.joins import join_lookup
from tillcast.session import create_small_df, stage_as_parquet

LETTERS_PATTERN = r"\p{L}+"
MAX_WORD_LENGTH = 24

# Minimum probability of a known word. Unknown words are far less likely, with a further 10x penalty per letter.
_KNOWN_WORD_FLOOR = 1e-5
_UNKNOWN_WORD_COST = -math.log(1e-7)
_UNKNOWN_LETTER_COST = math.log(10)


def fit_word_costs(texts: DataFrame, known_words: Iterable[str] = ()) -> DataFrame:
    """Return the `cost` (negative log probability) of each lowercased `word` in the `text` column or `known_words`."""
    tokens = texts.select(
        explode(regexp_extract_all("text", lit(LETTERS_PATTERN), 0)).alias("word")
    )
    observed_df = tokens.groupBy("word").count().withColumn("floor", lit(0.0))
    known_df = create_small_df(
        texts.sparkSession,
        [(word, 0, _KNOWN_WORD_FLOOR) for word in known_words],
        observed_df.schema,
    )
    grouped_words = observed_df.union(known_df).groupBy(lower("word").alias("word"))
    word_counts = stage_as_parquet(
        grouped_words.agg(F.sum("count").alias("count"), F.max("floor").alias("floor"))
    )
    (total,) = word_counts.agg(F.sum("count")).first()
    return word_counts.select(
        "word", (-log(greatest(col("count") / (total or 1), "floor"))).alias("cost")
    )


def get_word_cost(word: str, costs: Mapping[str, float]) -> float:
    return costs.get(word, _UNKNOWN_WORD_COST + _UNKNOWN_LETTER_COST * len(word))


def _get_candidate_starts(end: int) -> range:
    return range(max(0, end - MAX_WORD_LENGTH), end)


def segment(name: str, costs: Mapping[str, float]) -> list[str]:
    """Split a name into its most probable word sequence, breaking ties in favor of the longer last word."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + get_word_cost(name[start:end], costs), start)
                for start in _get_candidate_starts(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _list_substrings_batch(names: pa.Array) -> pa.Array:
    def list_substrings(name: str) -> list[str]:
        return sorted(
            {
                name[start:end]
                for end in range(1, len(name) + 1)
                for start in _get_candidate_starts(end)
            }
        )

    return pa.array(map(list_substrings, names.to_pylist()), pa.list_(pa.string()))


def _segment_batch(names: pa.Array, costs: pa.Array) -> pa.Array:
    pairs = zip(names.to_pylist(), costs.to_pylist())
    return pa.array(
        [" ".join(segment(name, dict(word_costs or ()))) for name, word_costs in pairs],
        pa.string(),
    )


def segment_names(names: DataFrame, word_costs: DataFrame) -> DataFrame:
    """Return each `name` with its space-separated `words`. Expects a materialized table of distinct names."""
    hashed_names = names.withColumn("name_hash", xxhash64("name"))
    substrings = hashed_names.select(
        "name_hash",
        explode(make_arrow_udf(_list_substrings_batch, "array<string>")("name")).alias(
            "word"
        ),
    )
    matches = join_lookup(substrings, word_costs, ["word"], ["name_hash"], stored=True)
    costs = matches.groupBy("name_hash").agg(
        map_from_entries(collect_set(struct("word", "cost"))).alias("costs")
    )
    words = make_arrow_udf(_segment_batch, "string")("name", "costs")
    return hashed_names.join(costs, "name_hash", "left").select(
        "name", words.alias("words")
    )
