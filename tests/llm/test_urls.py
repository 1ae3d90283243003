"""Tests for hostname segmentation and URL classification. All hostnames are fictitious."""

import math
from collections import Counter
from itertools import product

import pytest
from pytest import approx

from tests.llm.samples import with_conflicting_columns
from tests.samples import values
from tillcast.llm.segmentation import segment, get_word_cost
from tillcast.llm.urls import (
    bootstrap_url_classifier,
    fit_url_classifier,
    classify_urls,
    build_rule_table,
)
from tillcast.session import create_small_df

WORD_COSTS = {
    "the": 2.0,
    "there": 5.0,
    "rest": 5.0,
    "est": 8.0,
    "a": 3.0,
    "tar": 7.0,
    "star": 6.0,
    "art": 6.0,
}
HTML = "<p class='markup'>Free garden news for the Essex county library, and the best local school.</p>"


def create_pages_df(spark, urls):
    return create_small_df(
        spark,
        [(page_id, url, HTML) for page_id, url in urls],
        "page_id long, url string, html string",
    )


@pytest.mark.parametrize("name", ["therest", "therestart", "astar", "qthezzrest", "x"])
def test_viterbi_finds_minimum_cost_segmentation(name):
    separator_combinations = product(["", " "], repeat=len(name))
    splits = [
        "".join(letter + sep for letter, sep in zip(name, separators)).split()
        for separators in separator_combinations
    ]
    actual = segment(name, WORD_COSTS)
    assert "".join(actual) == name
    assert sum(get_word_cost(word, WORD_COSTS) for word in actual) == approx(
        min(sum(get_word_cost(word, WORD_COSTS) for word in split) for split in splits)
    )


def test_classifies_compound_hostnames_by_segmented_words(spark):
    train_names = [
        "freecasinobets",
        "bestpoker",
        "essexcounty",
        "gardennews",
        "localschool",
        "freelibrary",
        "bestgarden",
    ]
    train_df = create_pages_df(
        spark, enumerate([f"https://{name}.example/news" for name in train_names] * 5)
    )
    unseen_names = ["pokerbets", "essexschoolnews", "jackpotslots"]
    unseen_df = create_pages_df(
        spark, enumerate(f"http://{name}.example/" for name in unseen_names)
    )
    classified_df = classify_urls(
        unseen_df, build_rule_table(spark), bootstrap_url_classifier(train_df)
    )
    assert values(classified_df, "page_id", "host_words", "verdict") == [
        (0, "poker bets example", "block"),
        (1, "essex school news example", "allow"),
        (2, "jackpot slots example", "block"),
    ]


def test_scores_match_multinomial_naive_bayes(spark):
    examples = [
        ("x://thestar/star", True),
        ("x://therest/", False),
        ("x://the/art", False),
        ("x://art/art", None),
    ]
    costs_df = create_small_df(
        spark, list(WORD_COSTS.items()), "word string, cost double"
    )
    classifier = fit_url_classifier(
        create_small_df(spark, examples, "url string, blocked boolean"), costs_df
    )
    counts = {"the": (1, 2), "star": (2, 0), "art": (0, 1)}
    likelihood_ratios = {
        word: (blocked + (blocked + allowed) / 7)
        / 4
        / ((allowed + (blocked + allowed) / 7) / 5)
        for word, (blocked, allowed) in counts.items()
    }
    odds = (
        2
        / 3
        * math.prod(likelihood_ratios[word] for word in ["the", "art", "star", "star"])
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(1, "x://theart/star/%73tar/unseen")]),
        build_rule_table(spark),
        classifier,
    )
    assert classified_df.first().block_score == approx(odds / (1 + odds))


def test_applies_longest_matching_rule_including_edge_cases(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    long_host = "a." * 5000 + "shop.test"
    cases = [
        (
            "https://Shop.TEST/en/a?x=/y#z",
            "shop.test",
            "/en/a",
            "shop.test/en/",
            "block",
        ),
        (
            "https://m.www.shop.test/en/",
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("https://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("https://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("https://casino.test/", "casino.test", "/", "test/", "allow"),
        ("https://shop.test?/en/", "shop.test", "", None, "allow"),
        ("a://É@shop.test:80/b://c", "É@shop.test:80", "/b://c", None, "allow"),
        ("https://both/", "both", "/", "both/", "block"),
        (f"https://{long_host}/en/", long_host, "/en/", "shop.test/en/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "shop.test/en/", "://")
        ],
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [(None, url) for url, *_ in cases])
    )
    rules_df = build_rule_table(
        spark,
        ["test/", "www.shop.test/en/", "both/", None],
        ["shop.test/en/", "both/", "both/"],
    )
    classified_df = classify_urls(
        pages_df, rules_df, bootstrap_url_classifier(pages_df)
    )
    assert Counter(values(classified_df, "host", "path", "rule", "verdict")) == Counter(
        case[1:] for case in cases
    )
