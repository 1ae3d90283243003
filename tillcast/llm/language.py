"""Language identification with a byte-level convolutional network.

The network is trained on a bounded, class-balanced sample of labelled documents. Inference covers the full text of
each document, in batches of fixed-length windows, in a single pass without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

from tillcast.llm.arrays import offsets_of, parent_indices, concat_ranges
from tillcast.llm.convnet import (
    Architecture,
    Weights,
    extract_windows,
    predict_probabilities,
    train,
)
from tillcast.llm.corpus import unused_column_name, sample_excerpts
from tillcast.llm.texts import make_arrow_udf, flatten_text_bytes, slice_batches

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` is in network output order; if it is empty, so is `weights`."""

    languages: tuple[str, ...]
    shape: Architecture
    weights: Weights


def _sample_by_language(
    docs: DataFrame, max_docs: int, seed: int
) -> list[tuple[str, bytes]]:
    """Return (language, excerpt) pairs for at most `max_docs` documents, sampled evenly across languages."""
    lang = col("lang").cast("string")
    counts = dict(
        docs.filter(lang.isNotNull()).groupBy(lang).count().take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {_MAX_LANGUAGES} values, so it does not name languages."
        )
    rates = {
        language: max_docs / len(counts) / row_count
        for language, row_count in counts.items()
    }
    rate = from_json(lit(json.dumps(rates)), "map<string, double>")[lang]
    return sample_excerpts(
        docs.filter(col("text").rlike(_LETTER_PATTERN)), lang, rate, max_docs, seed
    )


def fit_language_model(
    docs: DataFrame,
    max_docs: int = 8000,
    steps: int = 400,
    shape: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using excerpts of at most `max_docs` documents.

    Other columns are ignored. Rows with no label or no letters are skipped. If none remain, the model is empty.
    """
    sample = _sample_by_language(docs, max_docs, seed)
    if not sample:
        return LanguageModel((), shape, {})
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    return LanguageModel(
        tuple(languages),
        shape,
        train([excerpt for _, excerpt in sample], labels, shape, steps, seed),
    )


def _classify_slice(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    )
    if model.languages and len(valid_rows):
        data, sizes = flatten_text_bytes(texts)
        offsets = offsets_of(sizes)
        stride = model.shape.window
        n_windows = -(-sizes[valid_rows] // stride)
        doc_indices = valid_rows[parent_indices(n_windows)]
        starts = offsets[doc_indices] + stride * concat_ranges(0, n_windows)
        ends = offsets[doc_indices + 1]
        probs = predict_probabilities(
            model.weights, extract_windows(data, starts, ends, model.shape.window_bytes)
        )
        totals = np.add.reduceat(
            probs * np.minimum(ends - starts, stride)[:, None],
            offsets_of(n_windows)[:-1],
        )
        labels[valid_rows], scores[valid_rows] = totals.argmax(axis=1), totals.max(
            axis=1
        ) / totals.sum(axis=1)
    predictions = pa.array([*model.languages, UNDETERMINED]).take(labels)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def _classify(model: LanguageModel, texts: pa.Array) -> pa.Array:
    slices = slice_batches([pa.record_batch([texts], names=["text"])])
    return pa.concat_arrays([_classify_slice(model, batch["text"]) for batch in slices])


def _prediction_column(model: LanguageModel) -> Column:
    classify_udf = make_arrow_udf(
        partial(_classify, model), "lang_pred string, score double"
    )
    return classify_udf(col("text").cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's mean probability over all bytes of the text.

    Null texts and texts with no letters get `und` and 0, as do all texts if the model is empty. Ties go to the
    first language in sorted order. Each row is classified independently on its full text, regardless of id or
    length. Existing `lang_pred` and `score` columns are overwritten and other columns pass through. Empty input
    returns an empty result.
    """
    temp_col = unused_column_name(docs, "prediction")
    fields = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return (
        docs.withColumn(temp_col, _prediction_column(model))
        .withColumns(fields)
        .drop(temp_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows for which `identify_languages` predicts a language with a score of at least `min_score`.

    All columns are preserved. An empty model cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    return docs.filter(
        _prediction_column(model)["score"] >= max(min_score, np.finfo(float).tiny)
    )
