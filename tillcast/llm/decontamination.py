"""Detect verbatim or edited benchmark items in training text using rare n-gram seeds and local alignment.

A seed is a bigram (two adjacent words) or a skip-gram (two words with at most one between them). Between consecutive
matched words, an alignment gains two points if they form both kinds of seed, one for a skip-gram alone, and otherwise
none. Reaching the score threshold therefore requires a known number of shared seeds, regardless of the other items.
Corpus-wide word counts identify an item's most frequent seeds; those are assumed to match, and only the rare ones are
looked up. Smith-Waterman alignment scores every passage and item that share enough seeds. Neither side has to fit in
memory; only a fixed-size word histogram and Bloom filters of bounded size are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from tillcast.llm.alignment import MATCH_SCORE, smith_waterman
from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_of,
    parent_indices,
    concat_ranges,
    truncate_hashes,
)
from tillcast.llm.corpus import (
    BloomFilter,
    select_id_and_text,
    probe_bloom_filter,
    exclude_ids,
)
from tillcast.llm.texts import (
    HashedWords,
    hash_alphanumeric_tokens,
    map_batches,
    slice_batches,
)
from tillcast.models.batches import unflatten_lists, split_lists
from tillcast.operators.joins import join_lookup
from tillcast.session import stage_as_parquet, staging

# A chunk's most frequent seeds are assumed to match, up to this fraction of the required count. Results are unaffected.
_GRANTED_FRACTION = 0.6
_HISTOGRAM_BUCKETS = 1 << 16

# Long items are aligned in overlapping chunks, and long documents in overlapping passages. An alignment longer than
# the passage overlap incurs more in gap penalties than a whole chunk can score.
_CHUNK_WORDS = 64
_CHUNK_STRIDE = 32
_PASSAGE_STRIDE = 256
_PASSAGE_WORDS = _PASSAGE_STRIDE + 3 * _CHUNK_WORDS
_ALIGNMENT_BATCH_SIZE = 128

_CHUNK_KEY = ["item_hash", "piece"]
_PASSAGE_KEY = ["row_hash", "first_word"]
_CHUNKS_SCHEMA = "item_hash long, piece long, item_words array<int>, seeds array<long>"
_HITS_SCHEMA = "row_hash long, first_word long, seeds array<long>"
_PASSAGES_SCHEMA = (
    "doc_id long, text_hash long, row_hash long, first_word long, words array<int>"
)
_ALIGNMENTS_SCHEMA = "doc_id long, text_hash long, item_hash long, length int, score int, first_word long, end_word long"


@dataclass(frozen=True)
class MatchThresholds:
    """Alignment score thresholds, in words matched verbatim. An edit costs half a word, in addition to the lost word.

    The required score is `share` of the item length, clamped between `fewest_words` and `enough_words`. Items
    shorter than `fewest_words` must match in full, and items shorter than `shortest_item` are ignored.
    """

    share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13
    shortest_item: int = 5

    def needed_score(self, length: Column) -> Column:
        min_words = least(
            greatest(length * self.share, lit(self.fewest_words)),
            lit(self.enough_words),
            length,
        )
        return min_words * MATCH_SCORE


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_HISTOGRAM_BUCKETS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_HISTOGRAM_BUCKETS, np.int64)
    for batch in slice_batches(batches):
        counts += np.bincount(
            _hash_bucket(hash_alphanumeric_tokens(batch["text"]).hashes),
            minlength=_HISTOGRAM_BUCKETS,
        )
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], names=["bucket", "words"]
    )


def _compute_word_surprisals(texts: DataFrame) -> np.ndarray:
    """Compute the surprisal in bits of each word hash bucket from corpus-wide counts."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "bucket long, words long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.ones(_HISTOGRAM_BUCKETS)
    counts[totals["bucket"].to_numpy()] += totals["words"].to_numpy()
    return -np.log2(counts / counts.sum())


def _build_sliding_windows(
    texts: pa.Array, width: int, stride: int, shortest: int
) -> tuple[np.ndarray, np.ndarray, HashedWords]:
    """Split texts into overlapping windows and return each window's text index, word offset and hashed words."""
    words = hash_alphanumeric_tokens(texts)
    max_starts = np.maximum(words.counts - width, 0)
    counts = np.where(words.counts >= shortest, 1 + -(-max_starts // stride), 0)
    text_idx = parent_indices(counts)
    starts = np.minimum(concat_ranges(0, counts) * stride, max_starts[text_idx])
    lengths = np.minimum(words.counts[text_idx], width)
    return (
        text_idx,
        starts,
        HashedWords(
            words.hashes[
                concat_ranges(offsets_of(words.counts)[text_idx] + starts, lengths)
            ],
            lengths,
        ),
    )


def _extract_seeds(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and hash of every seed. Adjacent words produce both a bigram and a skip-gram."""
    window_idx = parent_indices(words.counts)
    leading = words.hashes * GOLDEN_GAMMA
    bigram_mask, skip_mask = (
        window_idx[:-distance] == window_idx[distance:] for distance in (1, 2)
    )
    bigrams = (leading[:-1] + words.hashes[1:])[bigram_mask]
    skip_grams = (leading[:-2] + words.hashes[2:])[skip_mask]
    seed_windows = [window_idx[1:][bigram_mask]] * 2 + [window_idx[2:][skip_mask]]
    return np.concatenate(seed_windows), np.concatenate(
        [mix64(bigrams), bigrams, skip_grams]
    )


def _chunk_items(
    surprisals: Broadcast, shortest: int, keys: pa.Array, texts: pa.Array
) -> tuple:
    """Split benchmark items into chunks, each with its words and all its seeds, most frequent first."""
    item_idx, starts, words = _build_sliding_windows(
        texts, _CHUNK_WORDS, _CHUNK_STRIDE, shortest
    )
    chunk_idx, seeds = _extract_seeds(words)
    bits = surprisals.value[_hash_bucket(words.hashes)]
    offsets = offsets_of(words.counts)[:-1]
    seed_surprisals = [
        (bits[:-lag] + bits[lag:])[concat_ranges(offsets, words.counts - lag)]
        for lag in (1, 1, 2)
    ]
    sorted_seeds = seeds[np.lexsort((np.concatenate(seed_surprisals), chunk_idx))]
    seed_lists = unflatten_lists(
        sorted_seeds.view(np.int64), np.bincount(chunk_idx, minlength=len(item_idx))
    )
    return (
        keys.take(item_idx),
        starts,
        unflatten_lists(truncate_hashes(words.hashes), words.counts),
        seed_lists,
    )


def _find_seed_hits(seed_filter: Broadcast, keys: pa.Array, texts: pa.Array) -> tuple:
    """Split documents into passages, each with its seeds that pass the benchmark's Bloom filter."""
    doc_idx, starts, words = _build_sliding_windows(
        texts, _PASSAGE_WORDS, _PASSAGE_STRIDE, 1
    )
    passage_idx, seeds = _extract_seeds(words)
    hits = probe_bloom_filter(seed_filter.value, seeds)
    hits = hits[np.argsort(passage_idx[hits], kind="stable")]
    seed_lists = unflatten_lists(
        seeds[hits].view(np.int64),
        np.bincount(passage_idx[hits], minlength=len(doc_idx)),
    )
    return keys.take(doc_idx), starts, seed_lists


def _extract_passages(
    ids: pa.Array, text_keys: pa.Array, row_keys: pa.Array, texts: pa.Array
) -> tuple:
    doc_idx, starts, words = _build_sliding_windows(
        texts, _PASSAGE_WORDS, _PASSAGE_STRIDE, 1
    )
    passage_words = unflatten_lists(truncate_hashes(words.hashes), words.counts)
    return (
        ids.take(doc_idx),
        text_keys.take(doc_idx),
        row_keys.take(doc_idx),
        starts,
        passage_words,
    )


def _align_pairs(
    ids: pa.Array,
    keys: pa.Array,
    items: pa.Array,
    firsts: pa.Array,
    pieces: pa.Array,
    passages: pa.Array,
) -> tuple:
    pieces, passages = split_lists(pieces), split_lists(passages)
    batches = [
        slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
        for offset in range(0, len(pieces), _ALIGNMENT_BATCH_SIZE)
    ]
    score, start, end = np.concatenate(
        [smith_waterman(pieces[batch], passages[batch]) for batch in batches], axis=1
    )
    return (
        ids,
        keys,
        items,
        list(map(len, pieces)),
        score,
        firsts.to_numpy() + start,
        firsts.to_numpy() + end,
    )


def _with_rare_seeds(pieces: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Drop each chunk's most frequent `seeds` and add `needed`, the number of remaining seeds a match requires."""
    n_required = (ceil(thresholds.needed_score(size("item_words"))) - MATCH_SCORE).cast(
        "int"
    )
    n_assumed = floor(n_required * _GRANTED_FRACTION).cast("int")
    return pieces.withColumns(
        {
            "seeds": F.slice("seeds", n_assumed + 1, size("seeds")),
            "needed": n_required - n_assumed,
        }
    )


def _join_on_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the keys of passage-chunk pairs that share enough seeds. A seed counts once per occurrence in the chunk."""
    cells = BloomFilter(seeds, col("seed"), bits_per_key=256).to_numpy()
    find_hits = partial(
        _find_seed_hits, texts.sparkSession.sparkContext.broadcast(cells)
    )
    hit_lists = map_batches(texts.select("row_hash", "text"), find_hits, _HITS_SCHEMA)
    # Partition by passage so that the much larger join output is aggregated locally.
    hits = hit_lists.repartition(*_PASSAGE_KEY).select(
        *_PASSAGE_KEY, explode(array_distinct("seeds")).alias("seed")
    )
    joined = join_lookup(hits, seeds, ["seed"], _PASSAGE_KEY, stored=True)
    shared_counts = joined.groupBy(*_PASSAGE_KEY, *_CHUNK_KEY, "needed").count()
    return shared_counts.filter("count >= needed").select(*_PASSAGE_KEY, *_CHUNK_KEY)


def _with_words(pairs: DataFrame, texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join each candidate pair to the words of its chunk and its passage."""
    candidates, _ = BloomFilter(pairs, col("row_hash")).split(texts, col("row_hash"))
    with_chunks = join_lookup(
        pairs,
        pieces.select(*_CHUNK_KEY, "item_words"),
        _CHUNK_KEY,
        _PASSAGE_KEY,
        stored=True,
    )
    with_words = with_chunks.join(
        map_batches(candidates, _extract_passages, _PASSAGES_SCHEMA).hint("merge"),
        _PASSAGE_KEY,
    )
    return with_words.select(
        "doc_id", "text_hash", "item_hash", "first_word", "item_words", "words"
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the best alignment for each document and each `benchmark` item (`item_id`, `text`) that it contains.

    Each row has the `score`, the `similarity` (1 for a verbatim copy of the item, or of 64 words of a longer one) and
    the document's word range from `first_word` up to `end_word`. Case and punctuation are ignored. The result equals
    that of aligning every document with every chunk of every item, so a long enough text shared by many items, such
    as a problem statement or a long instruction, matches all of them.

    Null and blank texts on either side never match, and long texts are searched in full. A null id is treated like
    any other, and rows with the same id and text count once. Other columns are ignored. Empty input has no matches.
    """
    if (
        min(thresholds.shortest_item, thresholds.fewest_words, thresholds.enough_words)
        < 2
    ):
        raise ValueError(
            "shortest_item, fewest_words and enough_words must be at least 2."
        )
    sc = docs.sparkSession.sparkContext
    hash_columns = xxhash64("text").alias("text_hash"), xxhash64(
        "doc_id", "text"
    ).alias("row_hash")
    texts = select_id_and_text(docs).select("doc_id", *hash_columns, "text")
    with staging(docs.sparkSession) as stage:
        text = col("text").cast("string")
        items = stage(
            benchmark.select(
                "item_id", xxhash64(text).alias("item_hash"), text.alias("text")
            ).distinct()
        )
        chunk_items = partial(
            _chunk_items,
            sc.broadcast(_compute_word_surprisals(texts)),
            thresholds.shortest_item,
        )
        chunks = stage(
            _with_rare_seeds(
                map_batches(
                    items.drop("item_id").distinct(), chunk_items, _CHUNKS_SCHEMA
                ),
                thresholds,
            )
        )

        seeds = chunks.select(*_CHUNK_KEY, "needed", explode("seeds").alias("seed"))
        aligned = map_batches(
            _with_words(stage(_join_on_seeds(texts, seeds)), texts, chunks),
            _align_pairs,
            _ALIGNMENTS_SCHEMA,
        )
        matches = aligned.filter(col("score") >= thresholds.needed_score(col("length")))

        similarity = (col("score") / (MATCH_SCORE * col("length"))).alias("similarity")
        best = F.max(struct("score", similarity, "first_word", "end_word")).alias(
            "best"
        )
        best_matches = stage(
            matches.groupBy("doc_id", "text_hash", "item_hash").agg(best)
        )
        with_item_ids = join_lookup(
            best_matches,
            items.drop("text"),
            ["item_hash"],
            ["doc_id", "text_hash"],
            stored=True,
        )
        return stage_as_parquet(with_item_ids.select("doc_id", "item_id", "best.*"))


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, whether that id is `contaminated`, its `n_items` and its best benchmark match."""
    best = F.max(
        struct("similarity", "score", "item_id", "first_word", "end_word")
    ).alias("best")
    matches_by_doc = find_benchmark_matches(docs, benchmark, thresholds).groupBy(
        col("doc_id").alias("found_id")
    )
    summary = matches_by_doc.agg(count("*").alias("items"), best)
    joined = (
        select_id_and_text(docs)
        .select("doc_id")
        .join(summary, expr("doc_id <=> found_id"), "left")
    )
    return joined.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the documents whose id is returned by `find_benchmark_matches`, preserving all columns."""
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark, thresholds))
