"""Substring deduplication: find passages that are exact or near duplicates of a passage in an earlier document.

1. Tokenize each text into word shingles. Compact windows group its passages by MinHash, and an interval join
   across the hashes of an LSH band yields runs of consecutive passages with the same band signature.
2. Shuffle the runs by signature and match each to the earliest run with that signature. The number of matches is
   therefore linear, not quadratic, in the number of documents that contain a passage.
3. Merge matches on the same alignment diagonal into candidate regions, and verify every passage at the word level.
4. The earliest run for a signature may be a false positive that masks a true source, so build an inverted shingle
   index over all runs that share a signature. A duplicate can differ in only a few shingles, so its source must
   contain one of a few disjoint probe pairs. Each pair is a rare shingle plus a companion from across the split
   point, where the passage may join two frequent lines. Check the earlier postings of those pairs, raising the
   limit on each pass, until one matches or all are exhausted.

A run repeated within a document is shuffled only once, and its result is propagated to the other copies at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    as_binary_array,
    mix64,
    ngram_hashes,
    offsets_of,
    parent_indices,
    concat_ranges,
    run_start_mask,
    truncate_hashes,
)
from tillcast.llm.compact_windows import generate_compact_windows, join_windows
from tillcast.llm.corpus import (
    BloomFilter,
    probe_bloom_filter,
    split_by_ids,
    select_unique_texts,
)
from tillcast.llm.texts import (
    code_point_offsets,
    map_batches,
    hash_whitespace_tokens,
    flatten_text_bytes,
    find_word_offsets,
)
from tillcast.models.batches import (
    unflatten_lists,
    flatten_lists,
    list_lengths,
    split_lists,
)
from tillcast.operators.joins import find_hot_keys, join_lookup, salted_join
from tillcast.session import Stager, stage_as_parquet, staging

# A run is bit-packed into one integer. High to low: its centre, then the offsets back to its first and last passage starts.
_FIELD_BITS = 15
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_CENTRE_SHIFT = 32
_FIRST_FIELD_MASK = (1 << _CENTRE_SHIFT - _FIELD_BITS) - 1

_REGION_WORDS = 1024
_WORD_BYTES = 4
# Sample documents up front to detect skewed signatures that need salting. This does not affect the results.
_SKEW_SAMPLE_PREDICATE = "pmod(xxhash64(doc_id), 32) = 0"
# The number of postings checked per shingle pair on the first pass, and its growth factor for each later pass.
_INITIAL_POSTING_LIMIT = 8
_POSTING_LIMIT_GROWTH = 64

_IS_LATER_PREDICATE = "source_id < doc_id OR source_run < run"
_RUNS_SCHEMA = "signature long, doc_id long, run long"
_VERIFICATION_SCHEMA = """doc_id long, source_id long, first array<long>, last array<long>, equal_first array<long>,
    equal_last array<long>"""
_SHINGLES_SCHEMA = "shingle long, doc_id long, place long, passages long"
_PAIRS_SCHEMA = "pair long, doc_id long, place long, last_place long"
_PROBES_SCHEMA = f"{_PAIRS_SCHEMA}, shingle long, companion long, slack long"
_CLEANED_SCHEMA = """doc_id long, text string,
    spans array<struct<start: long, end: long, first_word: long, end_word: long, source_id: long>>"""


@dataclass(frozen=True)
class PassageMatchConfig:
    """Matching parameters: passages of `words` words match if their shingles reach the Jaccard `similarity` threshold.

    Passages are candidates if all `hashes_per_band` MinHashes agree in at least one of the `bands`. With the defaults,
    candidate recall is 95% for an isolated passage at the threshold, and nearly 100% for longer or more similar ones.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.words <= _FIELD_MASK
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"A passage must have from one shingle to {_FIELD_MASK} words, and similarity lie in (0, 1]."
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def shared_needed(self) -> int:
        return math.ceil(
            round(2 * self.shingles * self.similarity / (1 + self.similarity), 9)
        )

    @property
    def slack(self) -> int:
        return min(self.shingles - self.shared_needed, self.shingles // 2)


def _hash_spans(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span from the sum and the position-weighted sum of its tokens."""
    prefix_sums = np.cumulative_sum(tokens, include_initial=True)
    moments = np.cumulative_sum(prefix_sums, include_initial=True)
    weighted_sums = (
        moments[ends]
        - moments[starts]
        - (ends - starts).astype(np.uint64) * prefix_sums[starts]
    )
    return mix64(prefix_sums[ends] - prefix_sums[starts]) + weighted_sums


def _extract_signature_runs(
    rule: PassageMatchConfig, ids: pa.Array, texts: pa.Array
) -> tuple:
    words = hash_whitespace_tokens(texts)
    width = rule.shingles
    eligible_docs = np.flatnonzero(words.counts >= rule.words)
    if not len(eligible_docs):
        return [], [], []
    counts = words.counts[eligible_docs] - rule.shingle_words + 1
    tokens = mix64(
        ngram_hashes(words.hashes, rule.shingle_words)[
            concat_ranges(offsets_of(words.counts)[eligible_docs], counts)
        ]
    )
    windows = generate_compact_windows(
        tokens, counts, width, rule.bands * rule.hashes_per_band
    )
    offsets = offsets_of(counts)
    band_runs = []
    for band in range(rule.bands):
        signature, centre, first, last = join_windows(
            tokens, list(islice(windows, rule.hashes_per_band)), width, band
        )
        doc_idx = np.searchsorted(offsets, centre, "right") - 1
        packed_run = (
            (centre - offsets[doc_idx]) << _CENTRE_SHIFT
            | (centre - first) << _FIELD_BITS
            | (centre - last)
        )
        _, unique_idx = np.unique(
            _hash_spans(tokens, first, last + width).view(np.int64) ^ doc_idx,
            return_index=True,
        )
        band_runs.append(
            np.stack([signature, doc_idx, packed_run])[:, np.sort(unique_idx)]
        )
    signature, doc_idx, packed_run = np.concatenate(band_runs, axis=1)
    return signature, ids.take(eligible_docs[doc_idx]), packed_run


def _with_earliest_sources(
    runs: DataFrame, sampled_runs: DataFrame, keep: Stager
) -> DataFrame:
    """Add the `source_id` and `source_run` of the earliest run per signature, and drop that earliest run itself.

    Signatures that are hot keys in the sample are salted and sorted per salt, then reduced to the overall earliest run.
    """
    hot_keys = broadcast(
        find_hot_keys(sampled_runs, col("signature")).toDF("signature", "salts")
    )
    salted = runs.join(hot_keys, "signature", "left").withColumn(
        "salt", expr("pmod(xxhash64(doc_id, run), salts)")
    )
    window_spec = (
        Window.partitionBy("signature", "salt")
        .orderBy("doc_id", "run")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_matches = keep(
        salted.select(
            "doc_id",
            "run",
            F.first("doc_id").over(window_spec).alias("source_id"),
            F.first("run").over(window_spec).alias("source_run"),
            when(isnotnull("salt"), col("signature")).alias("hot"),
        ).filter(f"hot IS NOT NULL OR {_IS_LATER_PREDICATE}")
    )
    source = struct("source_id", "source_run")
    earliest = (
        partial_matches.filter("hot IS NOT NULL")
        .groupBy("hot")
        .agg(F.min(source).alias("earliest"))
    )
    matches = partial_matches.join(broadcast(earliest), "hot", "left").withColumn(
        "source", coalesce("earliest", source)
    )
    return matches.select("doc_id", "run", "source.*").filter(_IS_LATER_PREDICATE)


def _build_candidate_regions(matches: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Merge matches by source and diagonal into padded regions of `length` words beginning at `start`.

    Matched passages start in [`first`, `last`] in the document and in [`source_first`, `source_last`] in the source.
    """
    diagonals = matches.selectExpr(
        "doc_id",
        "source_id",
        f"shiftright(run, {_CENTRE_SHIFT}) AS centre",
        f"shiftright(source_run, {_CENTRE_SHIFT}) - centre AS shift",
        f"centre - (shiftright(run, {_FIELD_BITS}) & {_FIRST_FIELD_MASK}) AS first",
        f"centre - (run & {_FIELD_MASK}) AS last",
        f"centre + shift - (shiftright(source_run, {_FIELD_BITS}) & {_FIRST_FIELD_MASK}) AS source_first",
        f"centre + shift - (source_run & {_FIELD_MASK}) AS source_last",
    )
    merged = diagonals.groupBy(
        "doc_id", "source_id", "shift", expr(f"first div {_REGION_WORDS} AS page")
    ).agg(
        expr(f"greatest(min(first) - {rule.shingles}, 0) AS start"),
        expr(f"max(last) + {rule.shingles + rule.words} AS end"),
        *(F.min(name).alias(name) for name in ("first", "source_first")),
        *(F.max(name).alias(name) for name in ("last", "source_last")),
    )
    return merged.withColumn("length", col("end") - col("start")).drop("page", "end")


def _pack_word_hashes(ids: pa.Array, texts: pa.Array) -> tuple:
    words = hash_whitespace_tokens(texts)
    return ids, as_binary_array(
        truncate_hashes(words.hashes), _WORD_BYTES * words.counts
    )


def _with_words(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each region's `words` and aligned `source_words`. The first `missing` words have no source counterpart."""

    def get_word_hashes(id_column: str) -> DataFrame:
        candidate_texts, _ = split_by_ids(
            texts, regions.select(col(id_column).alias("doc_id"))
        )
        return map_batches(
            candidate_texts, _pack_word_hashes, f"{id_column} long, whole binary"
        )

    def slice_words(start: str, length: str) -> Column:
        return expr(
            f"substring(whole, ({start}) * {_WORD_BYTES} + 1, ({length}) * {_WORD_BYTES})"
        )

    target_regions = (
        regions.join(get_word_hashes("doc_id"), "doc_id")
        .withColumn("words", slice_words("start", "length"))
        .drop("whole")
    )
    hot_keys = find_hot_keys(regions, xxhash64("source_id"))
    return (
        salted_join(
            target_regions,
            get_word_hashes("source_id"),
            hot_keys,
            ["source_id"],
            ["doc_id", "start"],
        )
        .withColumn("missing", expr("greatest(-start - shift, 0)"))
        .withColumn(
            "source_words",
            slice_words(
                "start + shift + missing", f"length(words) div {_WORD_BYTES} - missing"
            ),
        )
        .select("doc_id", "source_id", "start", "missing", "words", "source_words")
    )


def _find_nearest_match(
    target: np.ndarray, source: np.ndarray, max_shift: int
) -> np.ndarray:
    """Return the forward distance to each shingle's nearest source match, or -1 if none is within `max_shift`."""
    unmatched = target != source
    distances = np.zeros(len(target), np.int16)
    for shift in range(1, min(max_shift + 1, len(target))):
        distances += unmatched
        unmatched[:-shift] &= target[:-shift] != source[shift:]
    return distances * ~unmatched - unmatched


def _count_shared_shingles(
    target: np.ndarray, source: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Count the shingles each passage shares with its aligned source passage, allowing shifts up to `rule.slack`.

    Edits that shift a shingle any further already change more shingles than the similarity threshold allows.
    """
    forward = _find_nearest_match(target, source, rule.slack)
    backward = _find_nearest_match(target[::-1], source[::-1], rule.slack)[::-1]
    positions = np.flatnonzero((forward >= 0) | (backward >= 0))
    forward = forward[positions]
    backward = backward[positions]
    first = np.maximum(
        positions - rule.shingles + 1 + np.where(backward < 0, forward, 0), 0
    )
    end = positions + 1 - np.where(forward < 0, backward, 0)
    return np.cumsum(
        np.bincount(first, minlength=len(target) + 1)
        - np.bincount(end, minlength=len(target) + 1)
    )


def _unpack_word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = flatten_text_bytes(words)
    return data.view(np.uint32).astype(np.uint64), sizes // _WORD_BYTES


def _verify_regions(
    rule: PassageMatchConfig, ids: pa.Array, source_ids: pa.Array, *columns: pa.Array
) -> tuple:
    """Return each region's runs of passages that meet the similarity threshold, and its runs of exact matches."""
    start, missing = (column.to_numpy() for column in columns[:-2])
    (target, lengths), (source_words, source_lengths) = map(
        _unpack_word_hashes, columns[-2:]
    )
    source = np.zeros_like(target)
    offsets = offsets_of(lengths)[:-1]
    source[concat_ranges(offsets + missing, source_lengths)] = source_words
    shared_counts = _count_shared_shingles(
        ngram_hashes(target, rule.shingle_words),
        ngram_hashes(source, rule.shingle_words),
        rule,
    )

    valid_starts = concat_ranges(
        offsets + missing, np.maximum(source_lengths - rule.words + 1, 0)
    )
    region_idx = parent_indices(lengths)
    doc_shifts = start - offsets
    cumulative_edits = offsets_of(target != source)

    def encode_runs(positions: np.ndarray) -> Iterator[pa.Array]:
        is_run_start = run_start_mask(
            positions - np.arange(len(positions))
        ) | run_start_mask(region_idx[positions])
        for bounds in (positions[is_run_start], positions[np.roll(is_run_start, -1)]):
            yield unflatten_lists(
                bounds + doc_shifts[region_idx[bounds]],
                np.bincount(region_idx[bounds], minlength=len(lengths)),
            )

    matches = valid_starts[shared_counts[valid_starts] >= rule.shared_needed]
    return (
        ids,
        source_ids,
        *encode_runs(matches),
        *encode_runs(
            matches[cumulative_edits[matches + rule.words] == cumulative_edits[matches]]
        ),
    )


def _verdicts(
    regions: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    aligned_regions = _with_words(regions.filter("source_id < doc_id"), texts)
    return map_batches(
        aligned_regions,
        partial(_verify_regions, rule),
        _VERIFICATION_SCHEMA,
        sized_by="words",
    ).filter("size(first) > 0")


def _explode_similar_runs(verified_matches: DataFrame) -> DataFrame:
    return verified_matches.select(
        "doc_id", "source_id", inline(arrays_zip("first", "last"))
    )


def _collect_per_document(
    df: DataFrame, name: str, *columns: str, unique: bool = False
) -> DataFrame:
    """Collect each document's distinct `columns` tuples into a flat array. Set `unique` to skip deduplication."""
    collect = collect_list if unique else collect_set
    return df.groupBy("doc_id").agg(flatten(collect(array(*columns))).alias(name))


def _interval_mask(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any inclusive [`first`, `last`] interval."""
    return (
        np.cumsum(
            np.bincount(first, minlength=size + 1)
            - np.bincount(last + 1, minlength=size + 1)
        )[:size]
        > 0
    )


def _extract_shingles(
    rule: PassageMatchConfig, ids: pa.Array, texts: pa.Array, marks: pa.Array
) -> tuple:
    """Extract the shingles of the marked passages, skipping exact duplicates of an earlier passage."""
    words = hash_whitespace_tokens(texts)
    positions = []
    offsets = offsets_of(words.counts)
    passage_hashes = ngram_hashes(words.hashes, rule.words)
    for offset, count, intervals in zip(offsets, words.counts, split_lists(marks)):
        first, last, exact_flags = intervals.reshape(-1, 3).T
        is_candidate, is_exact = (
            _interval_mask(first[exact_flags == flag], last[exact_flags == flag], count)
            for flag in (0, 1)
        )
        starts = np.flatnonzero(is_candidate & ~is_exact)
        starts = starts[
            np.unique(passage_hashes[offset + starts], return_index=True)[1]
        ]
        positions.append(
            np.flatnonzero(_interval_mask(starts, starts + rule.shingles - 1, count))
        )
    doc_idx = parent_indices(list(map(len, positions)))
    positions = np.concatenate(positions)
    shingles = ngram_hashes(words.hashes, rule.shingle_words)[
        offsets[doc_idx] + positions
    ]
    return (
        shingles.view(np.int64),
        ids.take(doc_idx),
        positions,
        words.counts[doc_idx] - rule.words + 1,
    )


def _build_shingle_index(
    regions: DataFrame,
    verified_matches: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    keep: Stager,
) -> DataFrame:
    """Index shingles shared by matched runs across documents, with their posting count (`holders`) and `first_id`."""
    intervals = (
        regions.selectExpr("doc_id", "first", "last", "0L AS equal")
        .union(regions.selectExpr("source_id", "source_first", "source_last", "0L"))
        .union(
            verified_matches.selectExpr(
                "doc_id", "inline(arrays_zip(equal_first, equal_last))", "1L"
            )
        )
    )
    doc_intervals = keep(
        _collect_per_document(intervals, "marks", "first", "last", "equal")
    )
    candidate_texts, _ = split_by_ids(texts, doc_intervals)
    postings = keep(
        map_batches(
            candidate_texts.join(doc_intervals, "doc_id"),
            partial(_extract_shingles, rule),
            _SHINGLES_SCHEMA,
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    shared_shingles = keep(shingle_stats.filter("first_id < last_id").drop("last_id"))
    candidates, _ = BloomFilter(shared_shingles, col("shingle")).split(
        postings, col("shingle")
    )
    return keep(
        join_lookup(
            candidates,
            shared_shingles,
            ["shingle"],
            ["doc_id", "place"],
            fact_count="holders",
            stored=True,
        )
    )


def _hash_pairs(shingle: np.ndarray, companion: np.ndarray) -> np.ndarray:
    return mix64(shingle.view(np.uint64) + mix64(companion.view(np.uint64)))


def _find_pair_run_bounds(
    doc_idx: np.ndarray, pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of adjacent positions with the same pair, e.g. from a repeated word."""
    order = np.lexsort((positions, pairs, doc_idx))
    is_run_start = (
        run_start_mask(doc_idx[order])
        | run_start_mask(pairs[order])
        | run_start_mask(positions[order] // _REGION_WORDS)
    )
    is_run_start[1:] |= np.diff(positions[order]) > 1
    return order[is_run_start], order[np.roll(is_run_start, -1)]


def _select_disjoint_pairs(
    frequencies: np.ndarray, starts: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return the positions of each passage's rarest shingles (row 0) and their companions (row 1).

    Each passage gets one more pair than its remaining mismatch budget, so any disjoint pairs would find every source.
    Pairs that span the split point (the lowest-frequency position, with ties broken towards the centre) occur in few
    other texts. Shingles absent from earlier documents have frequency zero.
    """
    rank = np.arange(rule.shingles)
    max_probes = rule.shingles - rule.shared_needed + 1
    passage_freqs = frequencies[starts[:, None] + rank]
    num_indexed = np.count_nonzero(passage_freqs, axis=1, keepdims=True)
    by_rarity = np.argsort(
        np.where(passage_freqs > 0, passage_freqs, np.iinfo(passage_freqs.dtype).max),
        kind="stable",
    )
    is_probe = rank <= num_indexed - rule.shared_needed
    rarest = by_rarity[:, max_probes - 1 :: -1]
    is_selected = is_probe[:, max_probes - 1 :: -1]
    companions = rarest
    if max_probes < rule.shared_needed:
        by_centrality = np.argsort(np.abs(rank - rule.shingles // 2), kind="stable")
        split_point = by_centrality[
            np.argmin(passage_freqs[:, by_centrality], axis=1, keepdims=True)
        ]
        # Each side's rarest shingles sort to its own end of `candidates`. The most frequent probe is paired first.
        sort_key = np.where(by_rarity > split_point, 2 * rule.shingles - rank, rank)
        sort_key[is_probe | (rank >= num_indexed)] = 3 * rule.shingles
        candidates = np.take_along_axis(
            by_rarity, np.argsort(sort_key)[:, : rule.shared_needed - 1], 1
        )
        is_left = is_selected & (rarest <= split_point)
        is_right = is_selected & (rarest > split_point)
        companions = np.take_along_axis(
            candidates, np.where(is_left, -is_left.cumsum(1), is_right.cumsum(1) - 1), 1
        )
    return (np.stack([rarest, companions]) + starts[:, None])[:, is_selected]


def _select_probes(
    rule: PassageMatchConfig, ids: pa.Array, known: pa.Array, settled: pa.Array
) -> tuple:
    """Select enough shingle pairs from each unmatched passage that any source must contain at least one.

    Shingles absent from earlier documents already count as mismatches. Near a repeated word, the source may align on
    a diagonal up to `slack` positions away from the pair's diagonal.
    """
    probes = [np.empty((5, 0), np.int64)]
    for doc_idx, (postings, matched_runs) in enumerate(
        zip(split_lists(known), split_lists(settled))
    ):
        positions, *posting_values, num_passages = postings.reshape(-1, 4).T
        shingle, frequencies = by_position = np.zeros(
            (2, num_passages[0] + rule.shingles - 1), np.int64
        )
        by_position[:, positions] = posting_values
        prefix_counts = offsets_of(frequencies > 0)
        is_candidate = (
            prefix_counts[rule.shingles :] - prefix_counts[: -rule.shingles]
            >= rule.shared_needed
        )
        starts = np.flatnonzero(
            is_candidate
            & ~_interval_mask(*matched_runs.reshape(-1, 2).T, num_passages[0])
        )
        repeat_positions = np.flatnonzero(~run_start_mask(shingle) & (frequencies > 0))
        for batch_start in range(0, len(starts), _REGION_WORDS):
            rarest, companions = _select_disjoint_pairs(
                frequencies, starts[batch_start : batch_start + _REGION_WORDS], rule
            )
            low, high = np.searchsorted(
                repeat_positions, [rarest - rule.shingles, rarest + rule.shingles]
            )
            slack = rule.slack * (low < high)
            probes.append(
                np.stack(
                    [
                        np.full_like(rarest, doc_idx),
                        rarest,
                        shingle[rarest],
                        shingle[companions],
                        slack,
                    ]
                )
            )
    doc_idx, positions, shingle, companion, slack = np.concatenate(probes, axis=1)
    pairs = _hash_pairs(shingle, companion).view(np.int64)
    first, last = _find_pair_run_bounds(doc_idx, pairs, positions)
    return (
        pairs[first],
        ids.take(doc_idx[first]),
        positions[first],
        positions[last],
        shingle[first],
        companion[first],
        slack[first],
    )


def _extract_shingle_pairs(
    rule: PassageMatchConfig, wanted: Broadcast, ids: pa.Array, held: pa.Array
) -> tuple:
    """Extract postings for shingle pairs that co-occur within a passage and pass the `wanted` Bloom filter."""
    doc_idx, (positions, shingle) = (
        parent_indices(list_lengths(held) // 2),
        flatten_lists(held).reshape(-1, 2).T,
    )
    order = np.lexsort((positions, doc_idx))
    positions, shingle, anchor_chunks, pair_chunks = (
        positions[order],
        shingle[order],
        [],
        [],
    )

    def add_pairs(anchors: np.ndarray, companions: np.ndarray) -> None:
        hashes = _hash_pairs(shingle[anchors], shingle[companions])
        in_filter = probe_bloom_filter(wanted.value, hashes)
        anchor_chunks.append(anchors[in_filter])
        pair_chunks.append(hashes[in_filter])

    left = np.arange(len(positions))
    is_run_start = run_start_mask(shingle)
    add_pairs(left, left)
    for step in range(1, rule.shingles):
        left = left[left + step < len(positions)]
        left = left[
            (doc_idx[left + step] == doc_idx[left])
            & (positions[left + step] - positions[left] < rule.shingles)
        ]
        # Skip a companion equal to the one a step closer, since it would produce a duplicate pair.
        forward = left[is_run_start[left + step]]
        backward = left[is_run_start[left + 1]]
        add_pairs(forward, forward + step)
        add_pairs(backward + step, backward)
    anchors = np.concatenate(anchor_chunks)
    pairs = np.concatenate(pair_chunks).view(np.int64)
    first, last = _find_pair_run_bounds(doc_idx[anchors], pairs, positions[anchors])
    return (
        pairs[first],
        ids.take(doc_idx[anchors[first]]),
        positions[anchors[first]],
        positions[anchors[last]],
    )


def _build_pair_index(
    probes: DataFrame, shingle_index: DataFrame, rule: PassageMatchConfig, keep: Stager
) -> tuple[DataFrame, DataFrame]:
    """Build an inverted index of the probed pairs. Return its postings and the posting count (`holders`) per pair."""
    shingles = probes.select(explode(array("shingle", "companion")).alias("shingle"))
    shingle_postings, _ = BloomFilter(shingles, col("shingle")).split(
        shingle_index, col("shingle")
    )
    pair_filter = probes.sparkSession.sparkContext.broadcast(
        BloomFilter(probes, col("pair")).to_numpy()
    )
    doc_shingles = _collect_per_document(
        shingle_postings, "held", "place", "shingle", unique=True
    )
    pair_postings = keep(
        map_batches(
            doc_shingles,
            partial(_extract_shingle_pairs, rule, pair_filter),
            _PAIRS_SCHEMA,
            sized_by="held",
        )
    )
    counts = keep(
        pair_postings.groupBy("pair")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        keep(
            join_lookup(
                pair_postings,
                counts,
                ["pair"],
                ["doc_id", "place"],
                fact_count="holders",
                stored=True,
            )
        ),
        counts,
    )


def _match_probes(
    probes: DataFrame, held: DataFrame, posting_limit: int, rule: PassageMatchConfig
) -> DataFrame:
    """Match the run around each probe to its pair's postings in earlier documents.

    If a pair exceeds `posting_limit`, its postings are hashed into that many buckets and the earliest of each is used.
    Two runs of a pair produce one match per diagonal on which they overlap or are within `slack` of overlapping.
    """
    posting_hash = xxhash64("doc_id", "place")
    bucket = when(
        col("holders") > posting_limit, pmod(posting_hash, lit(posting_limit))
    ).otherwise(posting_hash)
    earliest = held.groupBy("pair", bucket).agg(
        F.min(struct("doc_id", "place", "last_place")).alias("source")
    )
    sources = earliest.select("pair", "source.*").toDF(
        "pair", "source_id", "source_place", "last_source_place"
    )
    matches = join_lookup(probes, sources, ["pair"], ["doc_id", "place"]).filter(
        "source_id < doc_id"
    )
    low = "source_place - slack"
    high = "last_source_place + slack"
    shifts = expr(f"explode(sequence({low} - last_place, {high} - place))")
    first = expr(f"greatest(place, {low} - shift)")
    last = expr(f"least(last_place, {high} - shift)")

    def pack_run(last_position: Column) -> Column:
        return shiftleft(last_position, _CENTRE_SHIFT) + shiftleft(
            last - first + rule.shingles - 1, _FIELD_BITS
        )

    run_columns = {"run": pack_run(last), "source_run": pack_run(last + col("shift"))}
    return (
        matches.withColumn("shift", shifts)
        .withColumns(run_columns)
        .select("doc_id", "source_id", *run_columns)
    )


def _add_missed_repeats(
    found: DataFrame,
    shingle_index: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    keep: Stager,
) -> DataFrame:
    """Extend `found` with the duplicate runs recovered by probing the shingle index for unmatched passages."""

    def build_probes(pending_docs: DataFrame, matched_runs: DataFrame) -> DataFrame:
        docs_with_matches = pending_docs.join(
            _collect_per_document(matched_runs, "settled", "first", "last"),
            "doc_id",
            "left",
        )
        return map_batches(
            docs_with_matches,
            partial(_select_probes, rule),
            _PROBES_SCHEMA,
            sized_by="known",
        )

    columns = ["place", "shingle", "holders", "passages"]
    doc_shingles = _collect_per_document(
        shingle_index.filter("first_id < doc_id"), "known", *columns, unique=True
    )
    doc_shingles = keep(
        doc_shingles.filter(F.size("known") >= len(columns) * rule.shared_needed)
    )
    probes, posting_limit = (
        keep(build_probes(doc_shingles, found)),
        _INITIAL_POSTING_LIMIT,
    )
    if probes.isEmpty():
        return found
    pair_index, pair_counts = _build_pair_index(probes, shingle_index, rule, keep)
    while not probes.isEmpty():
        verified_matches = _verdicts(
            keep(
                _build_candidate_regions(
                    _match_probes(probes, pair_index, posting_limit, rule), rule
                )
            ),
            texts,
            rule,
        )
        earliest = verified_matches.groupBy("doc_id", "first", "last").agg(
            F.min("source_id").alias("source_id")
        )
        found = found.union(keep(_explode_similar_runs(earliest)))
        pair_index, pair_counts = (
            df.filter(col("holders") > posting_limit)
            for df in (pair_index, pair_counts)
        )
        if pair_counts.isEmpty():
            break
        unmatched_probes = build_probes(split_by_ids(doc_shingles, probes)[0], found)
        retry_probes = join_lookup(
            unmatched_probes,
            pair_counts,
            ["pair"],
            ["doc_id", "place"],
            "left_semi",
            "holders",
            stored=True,
        )
        probes, posting_limit = (
            keep(retry_probes),
            posting_limit * _POSTING_LIMIT_GROWTH,
        )
    return found


def _find_repeated_runs(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find runs of passages, starting in [`first`, `last`], that duplicate a passage of document `source_id`."""
    runs, sampled_runs = (
        map_batches(df, partial(_extract_signature_runs, rule), _RUNS_SCHEMA)
        for df in (texts, texts.filter(_SKEW_SAMPLE_PREDICATE))
    )
    with staging(texts.sparkSession) as stage:
        regions = stage(
            _build_candidate_regions(
                _with_earliest_sources(runs, sampled_runs, stage), rule
            )
        )
        verified_matches = stage(_verdicts(regions, texts, rule))
        shingle_index = _build_shingle_index(
            regions, verified_matches, texts, rule, stage
        )
        return stage_as_parquet(
            _add_missed_repeats(
                _explode_similar_runs(verified_matches),
                shingle_index,
                texts,
                rule,
                stage,
            )
        )


def _merge_repeated_spans(
    passage_hashes: np.ndarray, runs: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Merge one text's duplicate passages into maximal spans of (first word, end word, earliest source ID)."""
    first, last, source = runs[np.argsort(runs[:, 2])].T
    duplicate_hashes, first_idx = np.unique(
        passage_hashes[concat_ranges(first, last - first + 1)], return_index=True
    )
    lookup_idx = np.searchsorted(duplicate_hashes, passage_hashes).clip(
        max=len(duplicate_hashes) - 1
    )
    starts = np.flatnonzero(duplicate_hashes[lookup_idx] == passage_hashes)
    sources = np.repeat(source, last - first + 1)[first_idx][lookup_idx[starts]]
    is_span_start = np.diff(starts, prepend=-width - 1) > width
    return zip(
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + width,
        np.minimum.reduceat(sources, np.flatnonzero(is_span_start)),
    )


def _remove_spans(width: int, ids: pa.Array, texts: pa.Array, runs: pa.Array) -> tuple:
    words = hash_whitespace_tokens(texts)
    cleaned = []
    spans = []
    passage_hashes = np.split(
        ngram_hashes(words.hashes, width), np.cumsum(words.counts)
    )
    for text, doc_hashes, doc_runs in zip(
        texts.cast(pa.large_binary()).to_pylist(), passage_hashes, split_lists(runs)
    ):
        spans.append([])
        if len(doc_runs):
            (starts, ends), char_offsets, chunks, cursor = (
                find_word_offsets(text),
                code_point_offsets(text),
                [],
                0,
            )
            for first, end, source in _merge_repeated_spans(
                doc_hashes[: len(doc_hashes) - width + 1],
                doc_runs.reshape(-1, 3),
                width,
            ):
                chunks.append(text[cursor : starts[first]])
                cursor = ends[end - 1]
                spans[-1].append(
                    (
                        char_offsets[starts[first]],
                        char_offsets[cursor],
                        first,
                        end,
                        source,
                    )
                )
            text = b"".join(chunks) + text[cursor:]
        cleaned.append(text)
    return ids, cleaned, spans


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages duplicated from earlier documents. Return `doc_id`, the cleaned `text` and the removed `spans`.

    A span covers code points [`start`, `end`) and words [`first_word`, `end_word`) of the original text; surrounding
    whitespace is preserved. Earlier means a smaller `doc_id`, and `source_id` identifies such a document. First
    occurrences and duplicates confined to one document are kept. Words are split on ASCII whitespace, and only ASCII
    letters are lowercased.

    Null texts and texts shorter than a passage are unchanged, and long texts are not truncated. Rows with a null ID
    are dropped, rows are deduplicated by ID (see `select_unique_texts`), other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    texts = select_unique_texts(docs)
    runs = _find_repeated_runs(texts, rule)
    doc_runs = runs.groupBy("doc_id").agg(
        flatten(collect_list(array("first", "last", "source_id"))).alias("runs")
    )
    candidate_texts, unmatched_texts = split_by_ids(texts, runs)
    cleaned = map_batches(
        candidate_texts.join(doc_runs, "doc_id", "left"),
        partial(_remove_spans, rule.words),
        _CLEANED_SCHEMA,
    )
    return cleaned.union(unmatched_texts.withColumn("spans", array()))


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per span removed by `remove_repeated_passages`, with its `doc_id`."""
    return remove_repeated_passages(docs, rule).select("doc_id", inline("spans"))
