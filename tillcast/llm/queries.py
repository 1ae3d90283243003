"""Predefined corpus queries over a directory of `documents`, `benchmark` and `pages` tables stored as `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from tillcast.llm.decontamination import build_contamination_report
from tillcast.llm.exact_duplicates import find_exact_duplicates, normalize_texts
from tillcast.llm.language import fit_language_model, identify_languages
from tillcast.llm.mixing import compute_mix_counts, assign_cyclic_weights
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.passages import remove_repeated_passages
from tillcast.llm.personal_data import (
    PATTERN_KINDS,
    bootstrap_tagger,
    scan_personal_data,
)
from tillcast.llm.secret_scan import SECRET_KINDS, scan_secrets
from tillcast.llm.sharding import assign_shards
from tillcast.llm.spans import summarize_spans
from tillcast.llm.urls import bootstrap_url_classifier, classify_urls, build_rule_table

NUM_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited benchmark item, along with its best alignment."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, and include a checksum of its text."""
    docs = read_table(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words duplicated from an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "size(spans) > 0 AS has_repeats",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS removed_words",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS spans",
        "array_min(spans.source_id) AS source_doc_id",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest matching rule, falling back to a token classifier."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
        bootstrap_url_classifier(pages),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% five-word shingle similarity, and flag the one kept per cluster."""
    return near_duplicates(read_table(spark, data_dir), similarity=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix sized at 150% of the corpus, with cyclic source weights 3, 1, 2."""
    docs = read_table(spark, data_dir)
    return compute_mix_counts(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    ).drop("budget")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the ID to keep, and the SHA-256 digest of its normalized text."""
    docs = read_table(spark, data_dir)
    digests = normalize_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of email addresses, IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir)
    return summarize_spans(
        scan_personal_data(docs, bootstrap_tagger(docs)), PATTERN_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext and encoded credential spans, with plaintext counts by kind."""
    return summarize_spans(scan_secrets(read_table(spark, data_dir)), SECRET_KINDS)
