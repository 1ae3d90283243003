"""Tests for source mixing, validated against a full sort of each source by sampling hash."""

from collections import Counter

from pytest import approx

from tests.llm import by_hand
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm import mixing
from tillcast.llm.mixing import compute_mix_counts, mix_documents, assign_cyclic_weights
from tillcast.session import create_small_df


def weights(spark, *rows):
    return create_small_df(spark, rows, "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", chr(0xFFFF), "B", "", "b", "a10", "a9"]
    docs = create_documents_df(spark, [(1, "x", "en", source) for source in sources])
    expected = {"": 3, "B": 1, "a10": 2, "a9": 3, "b": 1, "\uffff": 2, "😀": 3, None: 1}
    assert dict(values(assign_cyclic_weights(docs, (3, 1, 2)))) == expected


def test_thresholds_match_full_sort_and_copies_are_monotonic_in_budget(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    source_expr = "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2600 THEN 'mid' WHEN id < 2700 THEN 'rare' END"
    text_expr = "repeat('word ', int(id % 20) + 1)"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )
    mix_counts = compute_mix_counts(
        docs,
        weights(spark, ("hot", 1.0), ("mid", 1.0), ("rare", 2.0), (None, 1.0)),
        [0.1, 1, 5],
    )
    rows = (
        mix_counts.join(docs.select("doc_id", mixing._sampling_hash(0)), "doc_id")
        .orderBy("draw")
        .collect()
    )

    targets = {
        0.1: {"hot": 630, "mid": 630, "rare": 1260, None: 630},
        1: {"hot": 11550, "mid": 11550, "rare": 2100, None: 6300},
        5: {"hot": 42000, "mid": 12600, "rare": 2100, None: 6300},
    }
    for budget, source_targets in targets.items():
        for source, target in source_targets.items():
            source_rows = [
                row for row in rows if (row.budget, row.source) == (budget, source)
            ]
            epochs, remaining = divmod(target, sum(row.size for row in source_rows))
            for row in source_rows:
                assert (row.target, row.taken) == (
                    approx(target),
                    row.size * (epochs + (2 * remaining >= row.size)),
                )
                remaining -= row.size
    copies = {(row.doc_id, row.budget): row.copies for row in rows}
    assert all(
        copies[doc_id, 0.1] <= copies[doc_id, 1] <= copies[doc_id, 5] == 2
        for doc_id in range(3000)
    )


def test_edge_case_rows_are_replicated_according_to_mix_counts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "not weighted", "en", "c"),
        (2, "weighs nothing", "en", "d"),
        (3, None, "en", "wordless"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    source_weights = weights(
        spark,
        ("a", 1.0),
        ("a", 0.5),
        ("b", 9.0),
        (None, 1.0),
        ("d", 0.0),
        ("wordless", 1.0),
        ("e", None),
    )
    counts = compute_mix_counts(docs, source_weights, [1.5]).collect()
    assert Counter(row[:2] for row in counts) == Counter(
        (row[0], len(by_hand.words(row[1]))) for row in rows
    )
    assert {row.copies for row in counts if row.source in ("c", "d", "wordless")} == {0}
    assert {row.copies for row in counts if row.source in ("a", None)} == {2}

    mixed = mix_documents(docs, source_weights, 1.5)
    assert mixed.columns == docs.columns and set(values(mixed)) <= set(values(docs))
    assert Counter(values(mixed, "doc_id")) == Counter(
        (row.doc_id,) for row in counts for _ in range(row.copies)
    )
