"""Tests for benchmark decontamination, validated against brute-force alignment of all document-item pairs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm.alignment import smith_waterman
from tillcast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tillcast.session import create_small_df

SEQUENCES = st.lists(st.integers(-2, 2), min_size=1, max_size=15)


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference(pairs):
    alignments = smith_waterman(
        *([np.array(sequence) for sequence in side] for side in zip(*pairs))
    )
    for (item, passage), score, start, end in zip(pairs, *alignments):
        assert score == by_hand.local_alignment_score(item, passage)
        assert score == by_hand.local_alignment_score(item, passage[start:end])


def test_edited_copy_detection_matches_brute_force_alignment(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    items = [
        generate_text(f"item {item_id}", length)
        for item_id, length in enumerate([40, 30, 16, 60])
    ]
    words = items[0].split()
    copies = [
        replace_words(items[0], range(0, 40, 4)),
        " ".join(word for pos, word in enumerate(words) if pos % 6),
        " ".join(
            f"{word} indeed" if pos % 5 == 0 else word for pos, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[:7]),
        " ".join(reversed(words)),
        f"{replace_words(items[2], {3, 9})} {items[3]}",
        *[items[1]] * 20,
        *[""] * 30,
    ]
    texts = {
        doc_id: f"{generate_text(doc_id, 3 * doc_id)} {copy} {generate_text(doc_id + 100, 40)}"
        for doc_id, copy in enumerate(copies)
    }
    scores = [
        (doc_id, item_id, by_hand.local_alignment_score(item.split(), text.split()))
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in scores if row[2] >= min(26, len(items[row[1]].split()))]
    matches = find_benchmark_matches(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, list(enumerate(items))),
    )
    assert values(matches, "doc_id", "item_id", "score") == expected
    assert {doc_id for doc_id, _, _ in expected} == {0, 1, 2, 3, *range(6, 27)}
    assert values(matches.filter("doc_id = 10")) == [(10, 1, 60, 1.0, 30, 60)]


def test_detects_heavily_edited_copies_regardless_of_benchmark_size(spark):
    # Build synthetic items from words so frequent in the documents that no word pair is rare.
    vocabulary = generate_text("vocabulary", 150).split()
    rng = np.random.default_rng(0)
    item, *fillers = (
        " ".join(rng.choice(vocabulary, length)) for length in [60, *[500] * 40]
    )
    copies = [
        replace_words(item, range(0, 60, 3)),
        replace_words(item, range(0, 60, 2)),
        " indeed ".join(item.split()),
    ]
    contaminated_texts = [
        f"{generate_text(doc_id, 410)} {copy} {generate_text(doc_id + 9, 400)}"
        for doc_id, copy in enumerate(copies)
    ]
    texts = dict(enumerate(contaminated_texts + fillers))
    scores = [
        (doc_id, 0, by_hand.local_alignment_score(item.split(), text.split()))
        for doc_id, text in texts.items()
    ]
    expected = [row for row in scores if row[2] >= 26]
    assert [doc_id for doc_id, _, _ in expected] == [0, 1, 2]
    for num_unrelated in (2000, 0):
        items = [
            item,
            *(generate_text(f"unrelated {i}", 60, "ru") for i in range(num_unrelated)),
        ]
        matches = find_benchmark_matches(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, list(enumerate(items))),
        )
        assert values(matches, "doc_id", "item_id", "score") == expected


def test_shared_template_matches_every_item_containing_it(spark):
    template = generate_text("template", 15)
    items = [f"{template} {generate_text(f'question {i}', 25)}" for i in range(100)]
    variants = [f"{generate_text('variant', 30)} {i}" for i in range(50)]
    copies = [
        template,
        items[7],
        replace_words(items[8], range(15, 40, 5)),
        f"{generate_text('variant', 30)} 777",
    ]
    docs = create_documents_df(
        spark,
        {
            doc_id: f"{generate_text(doc_id, 300)} {copy} {generate_text(doc_id + 9, 300)}"
            for doc_id, copy in enumerate(copies)
        },
    )
    matches = find_benchmark_matches(
        docs, create_benchmark_df(spark, list(enumerate(items + variants)))
    )
    expected = [(doc_id, item_id) for doc_id in range(3) for item_id in range(100)] + [
        (3, item_id) for item_id in range(100, 150)
    ]
    assert values(matches, "doc_id", "item_id") == expected


def test_handles_edge_case_documents_and_items(spark):
    essay = generate_text("essay", 500)
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "th"),
        (None, "Wer reitet so spät, über Land?"),
        (4, essay),
        *[(5, suffix)] * 2,
    ]
    excerpts = [
        "«WER reitet so SPÄT» – über\nLand",
        " ".join(essay.split()[300:380]),
        "wer reitet so spät",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(excerpts, 1)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    items = with_conflicting_columns(create_benchmark_df(spark, items))

    report = build_contamination_report(docs, items)
    assert values(report, "doc_id") == values(docs, "doc_id")
    flagged = values(report.filter("contaminated"), "doc_id", "n_items", "item_id")
    assert flagged == [(1, 1, None), (2, 1, 4), (2**63 - 1, 1, 5)]
    clean_docs = docs.filter(f"doc_id IS NULL OR doc_id NOT IN (1, 2, {2**63 - 1})")
    assert values(drop_contaminated(docs, items)) == values(clean_docs)


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_matches(
        create_documents_df(spark, {1: generate_text(1, 50)}),
        create_benchmark_df(spark, []),
    ).isEmpty()
