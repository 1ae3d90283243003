"""Tests for near-duplicate clustering, validated against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.llm import by_hand
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm import minmax
from tillcast.llm import near_duplicates as module
from tillcast.llm.near_duplicates import drop_near_duplicates, near_duplicates


def generate_variants(seed, num_words, num_variants, max_edits):
    """Generate copies of one text with a few words replaced, giving pairs on both sides of the similarity threshold."""
    rng = random.Random(seed)
    text = generate_text(seed, num_words)
    return [
        replace_words(
            text, rng.sample(range(0, num_words, 6), rng.randint(0, max_edits))
        )
        for _ in range(num_variants)
    ]


def make_mixed_corpus():
    chain_words = generate_text("chain", 400).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += (
        generate_variants(1, 120, 150, 5)
        + generate_variants(2, 262, 20, 8)
        + generate_variants(3, 30, 10, 1)
    )
    texts += [
        generate_text(seed, 40) + " " + generate_text("shared passage", 80)
        for seed in range(40)
    ]
    texts += [
        "one two",
        "ONE\ttwo ",
        "two one",
        "a b c d e",
        "a b c d",
        "la " * 5,
        "la " * 50,
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_minmax_signatures_give_unbiased_jaccard_estimates():
    words = generate_text("estimate", 304).split()
    shingle_sets = minmax.build_shingle_sets(
        pa.array([" ".join(words[:254]), " ".join(words[50:])]), 5
    )
    signature_a, signature_b = minmax.compute_signatures(
        *shingle_sets, permutations=4000
    )
    assert (signature_a == signature_b).mean(axis=0) == approx([2 / 3, 2 / 3], abs=0.03)


def test_parity_bitmaps_prune_most_dissimilar_pairs_without_false_negatives():
    prefixes = [
        " ".join(generate_text("cut", 600).split()[:length])
        for length in range(460, 600, 10)
    ]
    texts = generate_variants(4, 516, 40, 20) + prefixes
    shingles, sizes = minmax.build_shingle_sets(pa.array(texts), 5)
    candidate_mask = minmax.candidate_pair_mask(
        minmax.build_parity_bitmaps(shingles, sizes).to_pylist(),
        sizes,
        Fraction(17, 20),
    )
    shingle_sets = [by_hand.shingles(text) for text in texts]
    exact_jaccard = np.array(
        [[by_hand.jaccard(a, b) for b in shingle_sets] for a in shingle_sets], float
    ) - np.eye(len(shingle_sets))
    assert (
        candidate_mask[exact_jaccard >= 0.85].all()
        and not candidate_mask[exact_jaccard < 0.75].any()
    )


@pytest.mark.parametrize(
    ("similarity", "block_size", "broadcasts"), [(0.85, 8, "-1"), (0.8, 256, "10MB")]
)
def test_clusters_match_brute_force(
    spark, set_conf, similarity, block_size, broadcasts
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    texts = make_mixed_corpus()
    actual = near_duplicates(
        create_documents_df(spark, texts), similarity, block_size=block_size
    )
    assert values(actual) == by_hand.find_near_duplicates(texts, similarity)


def test_second_pass_finds_all_edges_missed_by_first_pass(spark, monkeypatch):
    monkeypatch.setattr(module, "_PARTNERS_DRAWN", 0)
    texts = make_mixed_corpus()
    assert values(
        near_duplicates(create_documents_df(spark, texts), block_size=8)
    ) == by_hand.find_near_duplicates(texts, 0.8)


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, replace_words(LONG_TEXT, {7, 140_000})),
        (2, " ".join(words)),
        (3, " ".join(words[:21])),
    ]
    actual = values(
        near_duplicates(
            with_conflicting_columns(create_documents_df(spark, rows)), 0.85
        )
    )
    assert actual == by_hand.find_near_duplicates(get_texts_by_id(rows), 0.85)
    assert (3, 17, 2, False) in actual and actual[-1][2] == 1


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (1, text), (2, replace_words(text, {50})), (3, text)],
        )
    )
    expected = docs.filter(
        "NOT coalesce(doc_id IN (2, 3) OR text LIKE 'a %', false)"
    ).distinct()
    assert values(drop_near_duplicates(docs)) == values(expected)
