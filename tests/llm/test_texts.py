"""Tests for corpus operator primitives: tokenization, Bloom filters and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.llm import by_hand
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm import corpus
from tillcast.llm.components import connected_components
from tillcast.llm.texts import (
    hash_alphanumeric_tokens,
    code_point_offsets,
    hash_whitespace_tokens,
    slice_batches,
    find_word_offsets,
)
from tillcast.session import create_small_df, staging


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00 \t\n\x0b\x1c\xa0在", max_size=40), min_size=1
    )
)
def test_token_hashes_match_iff_tokens_are_equal(texts):
    actual = hash_whitespace_tokens(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in by_hand.words(text)]
    assert actual.counts.tolist() == [len(by_hand.words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_long_token_hashes_depend_on_every_byte_and_chunk_order():
    tokens = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    tokens += ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8]
    assert len(set(hash_whitespace_tokens(pa.array(tokens)).hashes)) == len(tokens)


def test_alphanumeric_tokens_ignore_case_and_punctuation():
    normalized = hash_alphanumeric_tokens(pa.array(["l été 3 fois"]))
    raw = hash_alphanumeric_tokens(pa.array(["«L’ÉTÉ»,\xa0(3)—fois!"]))
    assert normalized.hashes.tolist() == raw.hashes.tolist()


def test_invalid_utf8_bytes_delimit_alphanumeric_tokens():
    # The text is intentionally invalid UTF-8.
    malformed_texts = pa.array([b"skipped", b"One\xfftwo", None, b""]).view(
        pa.string()
    )[1:]
    assert (
        hash_alphanumeric_tokens(malformed_texts).hashes.tolist()
        == hash_alphanumeric_tokens(pa.array(["one two"])).hashes.tolist()
    )


def test_word_byte_offsets_map_to_code_point_offsets():
    text = " été\t在庫  x"
    char_offsets = code_point_offsets(text.encode())
    assert [
        text[char_offsets[start] : char_offsets[end]]
        for start, end in zip(*find_word_offsets(text.encode()))
    ] == text.split()


def test_batch_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch([pa.array(["x" * 100_000, None] * 20)], names=["text"])
    slices = list(slice_batches([batch, batch.slice(0, 0)]))
    assert sum(map(len, slices)) == 40 and max(map(len, slices)) <= 12


def test_deduplicates_texts_by_id(spark):
    assert dict(
        values(corpus.select_unique_texts(create_documents_df(spark, EDGE_CASE_ROWS)))
    ) == get_texts_by_id(EDGE_CASE_ROWS)


@pytest.mark.parametrize("cells", [1, 1 << 22], ids=["saturated", "roomy"])
def test_excludes_ids_regardless_of_bloom_filter_saturation(spark, monkeypatch, cells):
    monkeypatch.setattr(corpus, "_MAX_CELLS", cells)
    docs_df = with_conflicting_columns(spark.range(900).selectExpr("int(id) AS doc_id"))
    filtered_df = corpus.exclude_ids(docs_df, spark.range(0, 900, 3).toDF("doc_id"))
    assert values(filtered_df) == values(docs_df.filter("doc_id % 3 > 0"))


def test_spark_and_numpy_bloom_filter_probes_match(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = corpus.BloomFilter(hashes_df.filter("id < 1000"), col("hash"))
    candidate_ids = [
        row_id
        for (row_id,) in values(bloom_filter.split(hashes_df, col("hash"))[0], "id")
    ]
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) < 1300
    all_hashes = hashes_df.toArrow().sort_by("id")["hash"].to_numpy().view(np.uint64)
    assert (
        corpus.probe_bloom_filter(bloom_filter.to_numpy(), all_hashes).tolist()
        == candidate_ids
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:200]),
    ]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(50)] * 2
    with staging(spark) as materialize:
        actual = values(
            connected_components(
                create_small_df(spark, edges, "a long, b long"),
                materialize,
                edges_per_task,
            )
        )
    assert actual == sorted(
        (node, root)
        for node, root in by_hand.components(nodes, edges).items()
        if node != root
    )
