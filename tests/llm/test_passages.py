"""Tests for substring deduplication, validated against recursive and brute-force reference implementations."""

import numpy as np
import pytest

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
from tillcast.llm import passages
from tillcast.llm.arrays import mix64, odd_multipliers
from tillcast.llm.compact_windows import generate_compact_windows, join_windows
from tillcast.llm.passages import (
    PassageMatchConfig,
    remove_repeated_passages,
    find_repeated_passages,
)


def reference_subtrees(keys, left, right, width):
    if right - left + 1 < width:
        return []
    centre = left + int(np.argmin(keys[left : right + 1]))
    return [
        *reference_subtrees(keys, left, centre - 1, width),
        (left, centre, right),
        *reference_subtrees(keys, centre + 1, right, width),
    ]


@pytest.mark.parametrize(
    ("alphabet", "width"), [(1, 3), (4, 5), (10**6, 1), (10**6, 12)]
)
def test_windows_match_reference_subtrees_and_join_groups_passages_by_signature(
    alphabet, width
):
    counts = np.array([width, 200, 13, 90])
    tokens = mix64(
        np.random.default_rng(0)
        .integers(1, alphabet + 1, counts.sum())
        .astype(np.uint64)
    )
    doc_bounds = [
        (end - count, end - 1) for count, end in zip(counts, np.cumsum(counts))
    ]
    hash_arrays = [(tokens * multiplier) >> 32 for multiplier in odd_multipliers(2)]
    trees = list(generate_compact_windows(tokens, counts, width, 2))
    for tree, hashes in zip(trees, hash_arrays):
        assert list(zip(*tree)) == [
            window
            for bounds in doc_bounds
            for window in reference_subtrees(hashes, *bounds, width)
        ]

    cells = join_windows(tokens, trees, width, band=0)
    passage_signatures = [
        (start, signature)
        for signature, _, first, last in zip(*cells)
        for start in range(first, last + 1)
    ]
    starts = [
        start for left, right in doc_bounds for start in range(left, right - width + 2)
    ]
    assert [start for start, _ in passage_signatures] == starts
    minhashes = {
        (signature, *(hashes[start : start + width].min() for hashes in hash_arrays))
        for start, signature in passage_signatures
    }
    assert (
        len(minhashes)
        == len({row[0] for row in minhashes})
        == len({row[1:] for row in minhashes})
    )


def get_covered_positions(matches):
    spans = values(matches, "doc_id", "first_word", "end_word")
    return {(doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)}


def test_finds_all_exact_repeats_despite_earlier_partial_matches(spark):
    passage = generate_text("passage", 70).split()
    texts = [
        " ".join(passage[:45]) + " " + generate_text(0, 60),
        generate_text(1, 60) + " " + " ".join(passage[25:]),
    ]
    texts += [
        f"{generate_text(seed, seed)} {' '.join(passage)} {generate_text(-seed, 30)}"
        for seed in range(2, 60)
    ]
    texts += [
        f"{generate_text('line', 30)} " * 5,
        f"{generate_text('line', 30)} " * 3,
        "la " * 80,
        "LA\n" * 50,
        *[generate_text("x", 49)] * 2,
    ]
    texts = dict(enumerate(texts))
    matches = find_repeated_passages(
        create_documents_df(spark, texts),
        PassageMatchConfig(similarity=1, bands=1, hashes_per_band=1),
    )
    assert get_covered_positions(matches) == by_hand.find_exact_repeat_positions(texts)


def test_finds_edited_passages_without_false_positives(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = generate_text("source", 200)
    words = source.split()
    with_insertion = " ".join([*words[:40], "added", *words[40:85]])
    copies = [
        replace_words(source, range(25, 200, 50)),
        with_insertion,
        replace_words(source, range(0, 200, 9)),
    ]
    texts = dict(
        enumerate(
            [
                source,
                *(
                    f"{generate_text(n, 70)} {copy} {generate_text(n + 9, 70)}"
                    for n, copy in enumerate(copies)
                ),
            ]
        )
    )
    covered = get_covered_positions(
        find_repeated_passages(create_documents_df(spark, texts))
    )

    source_shingle_sets = [
        set(by_hand.ngrams(passage, 5)) for passage in by_hand.ngrams(words, 50)
    ]
    similar = {
        (doc_id, pos)
        for doc_id in (1, 2, 3)
        for start, passage in enumerate(
            by_hand.ngrams(by_hand.words(texts[doc_id]), 50)
        )
        if any(
            by_hand.jaccard(set(by_hand.ngrams(passage, 5)), shingles) >= 0.8
            for shingles in source_shingle_sets
        )
        for pos in range(start, start + 50)
    }
    assert (
        {(1, pos) for pos in range(70, 270)} | {(2, pos) for pos in range(70, 156)}
        <= covered
        <= similar
    )
    assert not by_hand.find_exact_repeat_positions(texts)


def test_finds_near_duplicates_with_boilerplate_prefix(spark):
    boilerplate = generate_text("frequent line", 40)
    unrelated = [
        f"{generate_text(seed, 20)} {boilerplate} {generate_text(-seed, 20, 'de')}"
        for seed in range(1, 40)
    ]
    sources = [
        f"{boilerplate} " + " ".join(f"own{i}x{pos}" for pos in range(10))
        for i in range(20)
    ]
    texts = dict(
        enumerate(
            [*unrelated, *sources, *(replace_words(source, {44}) for source in sources)]
        )
    )
    matches = find_repeated_passages(create_documents_df(spark, texts))
    expected = [(doc_id, 0, 50, doc_id - 20) for doc_id in range(59, 79)]
    assert values(matches, "doc_id", "first_word", "end_word", "source_id") == expected


def test_finds_source_when_all_its_shingles_are_frequent(spark):
    words = generate_text("shared halves", 50).split()
    fragments = [" ".join(words[:40]), " ".join(words[8:48]), " ".join(words[10:])]
    texts = [
        f"{generate_text(doc_id, 9)} before{doc_id} {fragments[doc_id % 3]} after{doc_id} {generate_text(-doc_id, 9)}"
        for doc_id in range(150)
    ]
    texts += [" ".join(words), replace_words(" ".join(words), {49})]
    matches = find_repeated_passages(create_documents_df(spark, dict(enumerate(texts))))
    assert values(matches, "doc_id", "first_word", "end_word", "source_id") == [
        (151, 0, 50, 150)
    ]


def test_candidate_count_is_bounded_for_passages_made_of_two_frequent_fragments(
    spark, monkeypatch
):
    candidate_counts = []
    original_verdicts = passages._verdicts

    def verdicts_spy(regions, *args):
        candidate_counts.append(regions.count())
        return original_verdicts(regions, *args)

    monkeypatch.setattr(passages, "_verdicts", verdicts_spy)
    # Synthetic lines and single-word runs. Within each group, every pair is concatenated once in each order.
    lines = [[f"line{i}x{pos}" for pos in range(25)] for i in range(12)]
    runs = [[f"word{i}"] * 25 for i in range(12)]
    texts = [
        " ".join(left + right)
        for group in (lines, runs)
        for left in group
        for right in group
        if left != right
    ]
    texts += [replace_words(texts[source_id], {49}) for source_id in (131, 263)]
    matches = find_repeated_passages(create_documents_df(spark, dict(enumerate(texts))))
    assert values(matches, "doc_id", "first_word", "end_word", "source_id") == [
        (264, 0, 50, 131),
        (265, 0, 50, 263),
    ]
    assert sum(candidate_counts[1:]) < len(texts)


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 1])
def test_disjoint_pairs_outnumber_allowed_shingle_mismatches(similarity):
    config = PassageMatchConfig(similarity=similarity)
    frequencies = np.random.default_rng(0).integers(0, 30, 900)
    for start in range(len(frequencies) - config.shingles):
        max_mismatches = (
            np.count_nonzero(frequencies[start : start + config.shingles])
            - config.shared_needed
        )
        if max_mismatches >= 0:
            pairs = [
                set(pair)
                for pair in passages._select_disjoint_pairs(
                    frequencies, np.array([start]), config
                ).T
            ]
            positions = set.union(*pairs)
            assert len(pairs) == max_mismatches + 1 and len(positions) == sum(
                map(len, pairs)
            )
            assert all(
                start <= pos < start + config.shingles and frequencies[pos]
                for pos in positions
            )


def test_removes_repeated_passages_from_edge_case_rows(spark):
    passage = generate_text("cut", 60, "ru")
    suffix = " ".join(LONG_TEXT.split()[-55:])
    rows = [
        *EDGE_CASE_ROWS,
        (1, passage),
        (2, f"été {passage}\nfin"),
        (3, suffix),
        (4, passage),
    ]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    prefix = LONG_TEXT.removesuffix(suffix)
    expected = {
        doc_id: (text, []) for doc_id, text in get_texts_by_id(rows).items()
    } | {
        2: ("été \nfin", [(4, 4 + len(passage), 1, 61, 1)]),
        4: ("", [(0, len(passage), 0, 60, 1)]),
        2**63 - 1: (prefix, [(len(prefix), len(LONG_TEXT), 149_945, 150_000, 3)]),
    }
    assert {
        doc_id: (text, spans) for doc_id, text, spans in values(cleaned)
    } == expected
