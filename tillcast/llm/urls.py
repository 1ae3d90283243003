"""URL filtering with explicit rules, falling back to multinomial naive Bayes on host and path tokens.

Names are segmented into words, so "freecasinobets.example" is classified like "free-casino-bets.example", while
"essexcounty.example" is not misclassified as an adult site. The classifier is fitted by aggregating token counts
over all labelled URLs in Spark. The weights, rules and vocabulary are tables joined to the distinct URLs, so they
can be arbitrarily large.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    try_url_decode,
    unhex,
    when,
)

from tillcast.llm.segmentation import LETTERS_PATTERN, fit_word_costs, segment_names
from tillcast.operators.joins import join_lookup
from tillcast.session import Stager, create_small_df, stage_as_parquet, staging

# Host keywords that indicate gambling, pornography, online pharmacies, spam, advertising or piracy.
BLOCKLIST_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "erotic", "escort", "hentai", "nude", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("malware", "payday", "phishing", "scam", "spam"),
    *("ads", "adserver", "clickbait", "popup"),
    *("keygen", "torrent", "warez"),
)


@dataclass(frozen=True)
class UrlClassifier:
    """A unigram segmentation model, the prior log odds of blocking, and a log-odds `weight` per `word`."""

    word_costs: DataFrame
    prior: float
    word_weights: DataFrame


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each `url` into `host` and `path`, and hash them into `address`, a compact join key."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = df.select(
        *passthrough_cols, lowercase_host.alias("host"), path.alias("path")
    )
    return parsed.withColumn("address", unhex(sha2(concat("host", "path"), 256)))


def _extract_letter_runs(col_name: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(try_url_decode(col_name), col_name)), lit(LETTERS_PATTERN), 0
    )


def _tokenize_urls(urls: DataFrame, word_costs: DataFrame, keep: Stager) -> DataFrame:
    """Explode materialized URLs into one row per `word`, with its position (`place`) and an `in_host` flag.

    The `host` and `path` columns are dropped.
    """
    passthrough_cols = urls.drop("host", "path").columns
    host = _extract_letter_runs("host")
    path = _extract_letter_runs("path")
    name_arrays = urls.select(
        *passthrough_cols,
        size(host).alias("host_names"),
        concat(host, path).alias("names"),
    )
    exploded = name_arrays.select(
        *passthrough_cols, "host_names", posexplode("names").alias("number", "name")
    )
    names = exploded.withColumn("in_host", col("number") < col("host_names"))
    segmented = segment_names(keep(names.select("name").distinct()), word_costs)
    return (
        join_lookup(names, segmented, ["name"], ["address"])
        .select("*", posexplode(split("words", " ")).alias("part", "word"))
        .select(
            *passthrough_cols, array("number", "part").alias("place"), "in_host", "word"
        )
    )


def _fit_naive_bayes(tokens: DataFrame, word_costs: DataFrame) -> UrlClassifier:
    """Fit multinomial naive Bayes on labelled tokens.

    Each class is smoothed with one pseudo-count spread over the pooled word distribution, so rare words are not
    biased towards the minority class.
    """
    is_blocked = col("blocked")
    is_first_token = expr("place = array(0, 0)")
    conditions = {
        "bad": is_blocked,
        "good": ~is_blocked,
        "bad_urls": is_blocked & is_first_token,
        "good_urls": ~is_blocked & is_first_token,
    }
    counts = stage_as_parquet(
        tokens.groupBy("word").agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    blocked_tokens, allowed_tokens, blocked_urls, allowed_urls = (
        total or 0 for total in counts.agg(*map(F.sum, conditions)).first()
    )
    pooled_freq = (col("bad") + col("good")) / max(blocked_tokens + allowed_tokens, 1)
    weight = log((col("bad") + pooled_freq) / (blocked_tokens + 1)) - log(
        (col("good") + pooled_freq) / (allowed_tokens + 1)
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    weights = counts.select("word", weight.cast("decimal(12,8)").alias("weight"))
    return UrlClassifier(
        word_costs, math.log((blocked_urls + 1) / (allowed_urls + 1)), weights
    )


def fit_url_classifier(
    labelled_urls: DataFrame, word_costs: DataFrame
) -> UrlClassifier:
    """Fit a classifier on distinct host and path pairs with a boolean `blocked` label, skipping null labels."""
    with staging(labelled_urls.sparkSession) as stage:
        urls = stage(
            _parse_urls(
                labelled_urls.filter("blocked IS NOT NULL"), "blocked"
            ).distinct()
        )
        return _fit_naive_bayes(_tokenize_urls(urls, word_costs, stage), word_costs)


def bootstrap_url_classifier(
    pages: DataFrame, blocklist_words: Sequence[str] = BLOCKLIST_WORDS
) -> UrlClassifier:
    """Fit a classifier on an unlabelled crawl (`url`, `html`) using weak supervision.

    The segmentation model is fitted on the text of all pages. A URL is labelled as blocked if its segmented host
    contains any of `blocklist_words`, and each of those words is also added as a blocked seed example. The
    classifier therefore also learns the words that co-occur with them.
    """
    word_costs = fit_word_costs(
        pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text")),
        blocklist_words,
    )
    seed_rows = [([0, 0], word, True) for word in blocklist_words]
    seeds = create_small_df(
        pages.sparkSession, seed_rows, "place array<int>, word string, blocked boolean"
    )
    is_blocked = bool_or(col("in_host") & col("word").isin(*blocklist_words)).over(
        Window.partitionBy("address")
    )
    with staging(pages.sparkSession) as stage:
        tokens = _tokenize_urls(stage(_parse_urls(pages).distinct()), word_costs, stage)
        return _fit_naive_bayes(
            tokens.select("place", "word", is_blocked.alias("blocked")).union(seeds),
            word_costs,
        )


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame of `rule` and `verdict` from host and path rules such as "example.com/en/"."""
    rows = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    return create_small_df(spark, rows, "rule string, verdict string")


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `ruling` per `address`, omitting unmatched URLs.

    Expects distinct URLs. Both inputs can be arbitrarily large.
    """
    valid_rules = rules.filter(
        "rule IS NOT NULL AND verdict IN ('allow', 'block')"
    ).selectExpr(
        "rule",
        "verdict AS ruling",
        "substring_index(rule, '/', 1) AS domain",
        "regexp_extract(rule, '(?s)/.*', 0) AS prefix",
    )
    (max_depth,) = valid_rules.agg(
        F.max(regexp_count("domain", lit(r"\.")) + 1)
    ).first()
    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    ]
    domains = array_distinct(array(*suffixes))
    candidates = urls.withColumn("domain", explode(domains))
    matches = join_lookup(candidates, valid_rules, ["domain"], ["address"]).filter(
        "startswith(path, prefix)"
    )
    longest_match = F.max(struct(length("rule"), col("ruling"), col("rule"))).alias(
        "longest"
    )
    return (
        matches.groupBy("address")
        .agg(longest_match)
        .select("address", "longest.rule", "longest.ruling")
    )


def _score_urls(urls: DataFrame, classifier: UrlClassifier, keep: Stager) -> DataFrame:
    """Return `host_words` and the sum of all token weights (`evidence`) for each `address` that has tokens."""
    tokens = keep(_tokenize_urls(urls, classifier.word_costs, keep))
    weighted_tokens = join_lookup(
        tokens, classifier.word_weights, ["word"], ["address"], "left", stored=True
    )
    sorted_host_tokens = sort_array(
        collect_list(when(col("in_host"), struct("place", "word")))
    )
    host_words = array_join(sorted_host_tokens["word"], " ").alias("host_words")
    return weighted_tokens.groupBy("address").agg(
        host_words, F.sum("weight").cast("double").alias("evidence")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, classifier: UrlClassifier
) -> DataFrame:
    """Classify each page's URL as `allow` or `block`.

    Returns `page_id`, `host`, `path`, the matching `rule`, `verdict`, `host_words` and `block_score` per input row.

    A rule matches its host, which must be lowercase, and all subdomains, if the URL path starts with the rule's
    path. The longest match takes precedence, with ties resolved in favour of blocking. If no rule matches, a URL is
    blocked only if its summed token weights are positive and `block_score`, the predicted probability, exceeds 0.5.

    Null URLs and URLs without "://" get an empty host and path. Rows are classified independently and without
    truncation, regardless of ID or length. Incomplete rules and extra columns are ignored. Empty input produces
    an empty result.
    """
    with staging(pages.sparkSession) as stage:
        parsed = stage(_parse_urls(pages, "page_id"))
        urls = stage(parsed.drop("page_id").distinct())
        url_results = _score_urls(urls, classifier, stage).join(
            _match_longest_rules(urls, rules), "address", "full"
        )
        joined = join_lookup(parsed, url_results, ["address"], ["page_id"], "left")
        joined = joined.fillna({"host_words": "", "evidence": 0})
        scored = joined.withColumn(
            "block_score", 1 / (1 + exp(-classifier.prior - col("evidence")))
        )
        verdict_expr = "coalesce(ruling, if(evidence > 0 AND block_score > 0.5, 'block', 'allow')) AS verdict"
        return stage_as_parquet(
            scored.selectExpr(
                "page_id",
                "host",
                "path",
                "rule",
                verdict_expr,
                "host_words",
                "block_score",
            )
        )
