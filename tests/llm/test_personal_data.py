"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pytest import approx

from tests.llm import by_hand
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import values
from tillcast.llm import personal_data, semi_crf
from tillcast.llm.personal_data import (
    bootstrap_tagger,
    scan_personal_data,
    tag_entities,
)
from tillcast.llm.span_features import find_candidate_segments, features, tokenize
from tillcast.llm.spans import redact
from tillcast.llm.tagger_examples import TAGGED_KINDS, generate_synthetic_examples

SENTENCES = [
    f"{generate_text(seed, 5).capitalize()}, {generate_text(-seed, 3)}."
    for seed in range(300)
]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        create_documents_df(spark, dict(enumerate(SENTENCES[:200])))
    )


def enumerate_segmentations(entities, min_start=0):
    yield []
    for entity in entities:
        if entity[0] >= min_start:
            yield from (
                [entity, *rest] for rest in enumerate_segmentations(entities, entity[1])
            )


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_path_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    start, length = np.array(
        [
            (start, length)
            for start in range(5)
            for length in (1, 2, 3)
            if start + length <= 5
        ]
    ).T
    scores = rng.normal(-1, 2, size=(len(start), 2))
    transitions = rng.normal(size=(3, 2))
    entities = [
        (start[i], start[i] + length[i], kind, score)
        for (i, kind), score in np.ndenumerate(scores)
    ]

    def get_transitions(path):
        kind_by_end = {end: kind for _, end, kind, _ in path}
        return [(kind_by_end.get(begin, 2), kind) for begin, _, kind, _ in path]

    paths = list(enumerate_segmentations(entities))
    potentials = np.exp(
        [
            sum(
                [
                    *(entity[3] for entity in path),
                    *map(transitions.item, get_transitions(path)),
                ]
            )
            for path in paths
        ]
    )
    expected = Counter()
    for path, probability in zip(paths, potentials / potentials.sum()):
        for factor in (*path, *get_transitions(path)):
            expected[factor] += probability

    marginals, transition_counts = semi_crf.compute_marginals(
        semi_crf.Batch(0 * start, start, length, None, None), scores, transitions
    )
    assert marginals.ravel() == approx([expected[entity] for entity in entities])
    assert transition_counts.ravel() == approx(
        [expected[transition] for transition in np.ndindex(3, 2)]
    )
    candidates = [
        entities[2 * i + kind]
        for i, kind in zip(*semi_crf.prune_candidates(scores, transitions))
    ]
    assert semi_crf.viterbi_decode(candidates, transitions) == [
        entity[:3] for entity in paths[potentials.argmax()]
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+-( é0\n",
                "b.c",
                "@x.y",
                "1.2",
                "256",
                "007",
                "4111",
                "1111 1111",
                "+1",
                "٣",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [span[:3] for span in personal_data._find_pattern_spans(text)]
    assert sorted(actual) == sorted(
        by_hand.find_pattern_spans(text, by_hand.PII_PATTERNS)
    )


def test_tags_held_out_entities_with_exact_span_and_kind(tagger):
    examples = generate_synthetic_examples(SENTENCES[200:], 1000, seed=1)
    expected = {
        (i, *entity)
        for i, example in enumerate(examples)
        for entity in example.entities
    }
    tagged = tag_entities([example.text for example in examples], tagger)
    predicted = {(i, *span[:3]) for i, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "We met Maria Lind at 12 Orchard Lane today.",
            [("name", "Maria Lind"), ("address", "12 Orchard Lane")],
        ),
        (
            "Ask Dr. Okafor or call (202) 555-0143 now",
            [("name", "Okafor"), ("phone", "(202) 555-0143")],
        ),
        (
            "write to kim [at] example [dot] org please",
            [("email", "kim [at] example [dot] org")],
        ),
        (
            "They were born on 04/07/1985, SSN: 000-12-3456.",
            [("birthdate", "04/07/1985"), ("id", "000-12-3456")],
        ),
        ("Released 04/07/1985 under the General Public License, version 3.", []),
        ("In 2019 about 1,200 people paid $15.99 for order 123456789 at 10:45.", []),
    ],
)
def test_tagger_distinguishes_pii_from_similar_text(tagger, text, expected):
    (spans,) = tag_entities([text], tagger)
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_detects_entities_across_unicode_whitespace_and_case_variants(spark, tagger):
    redacted = {
        "We met Maria Šimek today": "We met [NAME] today",
        "Ask Dr. Şahin or call now": "Ask Dr. [NAME] or call now",
        "We met Maria\tLind today": "We met [NAME] today",
        "We met Maria\u00a0Lind today": "We met [NAME] today",
        "write to kim [AT] example [DOT] org please": "write to [EMAIL] please",
    }
    scanned = scan_personal_data(
        create_documents_df(spark, dict(enumerate(redacted))), tagger
    )
    assert values(redact(scanned), "doc_id", "text") == list(
        enumerate(redacted.values())
    )


def tag_without_chunking(text, weights):
    tokens = tokenize([text])
    first, end = find_candidate_segments(tokens)
    scores = semi_crf.score_segments(weights, features(tokens, first, end))
    candidates = zip(*semi_crf.prune_candidates(scores, weights.transitions))
    entities = [
        (tokens.start[first[i]], tokens.end[end[i] - 1], kind, scores[i, kind])
        for i, kind in candidates
    ]
    path = semi_crf.viterbi_decode(entities, weights.transitions)
    return [(TAGGED_KINDS[kind], start, stop) for start, stop, kind in path]


def test_tagging_matches_unchunked_reference(tagger):
    lines = [
        example.text
        for example in generate_synthetic_examples(SENTENCES[200:], 1000, seed=2)
    ]
    texts = ["", " ", *lines, " ".join(lines), "\n".join(lines).replace(" ", "\t")]
    texts.append(" ".join(lines[:100]).replace(" ", " " * 700))
    actual = [[span[:3] for span in spans] for spans in tag_entities(texts, tagger)]
    assert actual == [tag_without_chunking(text, tagger) for text in texts]


def test_tags_entities_across_chunk_boundaries(tagger):
    (spans,) = tag_entities(["or call (202) 555-0143 and then " * 2000], tagger)
    assert [span[:3] for span in spans] == [
        ("phone", 8 + 32 * i, 22 + 32 * i) for i in range(2000)
    ]


def test_scans_and_redacts_edge_case_rows(spark, tagger):
    pii_cases = {
        1: (
            "😀 a@b.example, 10.0.0.1 and 4111 1111 1111 1111",
            "😀 [EMAIL], [IP] and [CARD]",
        ),
        2: (
            f"{LONG_TEXT} +44 20 7946 0000 and Peter Novak",
            f"{LONG_TEXT} [PHONE] and [NAME]",
        ),
        3: ("1.2.3.4@b.example", "[EMAIL]"),
        4: ("7" * 100_000, "7" * 100_000),
    }
    docs, expected = (
        with_conflicting_columns(
            create_documents_df(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    *((doc_id, texts[i]) for doc_id, texts in pii_cases.items()),
                ],
            )
        )
        for i in (0, 1)
    )
    scanned = scan_personal_data(docs.withColumn("spans", lit("replaced")), tagger)
    assert scanned.filter("doc_id = 3").first().spans == [
        ("email", 0, 17, "pattern"),
        ("ip", 0, 7, "pattern"),
    ]
    assert values(redact(scanned)) == values(expected)
