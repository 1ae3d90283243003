"""Near-duplicate detection using min-max LSH, with every edge verified against the full shingle sets.

Identical shingle sets are deduplicated first. The remaining sets are hashed into buckets, one per signature band,
and each bucket is split into blocks of bounded size. Within a task, parity bitmaps prune pairs that cannot be
similar. Instead of materializing all pairs in a bucket, edges are found in two passes:

1. Each document is compared with a few random candidates from its own blocks. This leaves few edges between
   components (Holm et al., "Random k-out Subgraph Leaves Only O(n/k) Inter-Component Edges", 2019).
2. In buckets that still span several components, blocks outside the largest component are prefiltered against all
   blocks, and every remaining cross-component pair is verified. No bucket is capped, so no edge is lost.

The number of bitmap comparisons in the second pass is proportional to the bucket size times the number of members
outside its largest component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    first,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import mix64, offsets_of
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import (
    BloomFilter,
    deduplicate_by_id,
    split_by_ids,
    select_unique_texts,
    exclude_ids,
)
from tillcast.llm.minmax import (
    PERMUTATIONS_PER_BAND,
    compute_band_keys,
    required_band_count,
    compute_fingerprints,
    candidate_pair_mask,
    build_parity_bitmaps,
    build_shingle_sets,
    compute_signatures,
)
from tillcast.llm.texts import map_batches
from tillcast.models.batches import unflatten_lists, list_lengths, split_lists
from tillcast.operators.joins import find_hot_keys, join_lookup, salted_join
from tillcast.session import Stager, stage_as_parquet, staging

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>, parity binary"
_PAIRS_SCHEMA = "a long, b long"

_PARTNERS_DRAWN = 3
_SMALL_BUCKET_SIZE = 16
# Long documents occupy multiple slots in a block, which bounds the block's size in bytes as well as its member count.
_SHINGLES_PER_SLOT = 50_000


def _compute_sketches(width: int, bands: int, ids: pa.Array, texts: pa.Array) -> tuple:
    shingles, sizes = build_shingle_sets(texts, width)
    band_keys = compute_band_keys(
        compute_signatures(shingles, sizes, bands * PERMUTATIONS_PER_BAND)
    )
    buckets = unflatten_lists(band_keys, np.full(len(sizes), bands))
    return (
        ids,
        sizes,
        compute_fingerprints(shingles, sizes),
        buckets,
        build_parity_bitmaps(shingles, sizes),
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches of non-empty sets by fingerprint, keeping the smallest `doc_id` and counting `copies`."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "buckets", "parity")
    ]
    groups = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    return groups.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
    )


def _get_bucket_members(sketches: DataFrame, keep: Stager) -> DataFrame:
    """Return the members of each bucket with multiple sets. Small buckets with identical members are deduplicated."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket = col("bucket")
    stats = entries.groupBy("bucket").agg(
        count("*").alias("members"), bit_xor(xxhash64("doc_id")).alias("ids")
    )
    groups = stats.filter("members > 1").groupBy(
        "members", expr(f"if(members <= {_SMALL_BUCKET_SIZE}, ids, bucket)")
    )
    buckets = keep(
        groups.agg(F.min(bucket).alias("bucket")).select("bucket", "members")
    )
    prefiltered, _ = BloomFilter(buckets, bucket).split(entries, bucket)
    members = join_lookup(
        prefiltered, buckets, ["bucket"], ["doc_id"], fact_count="members", stored=True
    )
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    return members.join(
        sketches.select("doc_id", "n_shingles", "parity", slots), "doc_id"
    )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Collect members into one row per `bucket` and `tile`. A tile covers one or two blocks."""
    member = struct("doc_id", "component_id", "block", "n_shingles", "parity")
    return (
        assignments.groupBy("bucket", "tile")
        .agg(collect_list(member).alias("members"))
        .filter("size(members) > 1")
    )


def _prefilter_tiles(
    tiles: pa.Array, similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's member ids, their blocks and a mask of cross-component candidate pairs."""
    *numeric_columns, bitmaps = tiles.flatten().flatten()
    ids, components, blocks, sizes = (column.to_numpy() for column in numeric_columns)
    offsets = offsets_of(list_lengths(tiles)).tolist()
    for tile in map(slice, offsets, offsets[1:]):
        mask = candidate_pair_mask(bitmaps[tile].to_pylist(), sizes[tile], similarity)
        yield ids[tile], blocks[tile], mask & np.not_equal.outer(
            components[tile], components[tile]
        )


def _sample_partners(similarity: Fraction, tiles: pa.Array) -> np.ndarray:
    """Sample random candidates for each tile member. Large tiles sample only one, since other bands supply more."""
    pairs = []
    for ids, _, mask in _prefilter_tiles(tiles, similarity):
        hashes = mix64(ids.view(np.uint64))
        sort_keys = np.where(
            mask,
            mix64(np.add.outer(mix64(hashes + hashes.sum()), hashes)),
            np.iinfo(np.uint64).max,
        )
        partners = np.argsort(sort_keys)[
            :, : _PARTNERS_DRAWN if len(ids) <= _SMALL_BUCKET_SIZE else 1
        ]
        rows, cols = np.nonzero(np.take_along_axis(mask, partners, axis=1))
        pairs.append(np.stack([ids[rows], ids[partners[rows, cols]]]))
    return np.concatenate(pairs, axis=1)


def _sample_candidate_pairs(
    members: DataFrame, similarity: Fraction, block_size: int
) -> DataFrame:
    """Pair each set with a few random candidates that share a block with it and pass the prefilter."""
    block = expr(
        f"pmod(xxhash64(bucket, doc_id), ceil(members * places / {block_size}))"
    )
    assignments = members.withColumns(
        {"component_id": col("doc_id"), "block": block, "tile": block}
    )
    pairs = map_batches(
        _build_tiles(assignments).select("members"),
        partial(_sample_partners, similarity),
        _PAIRS_SCHEMA,
    )
    ranked = pairs.withColumn(
        "rank", dense_rank().over(Window.partitionBy("a").orderBy(xxhash64("a", "b")))
    )
    return ranked.filter(col("rank") <= _PARTNERS_DRAWN)


def _list_unresolved_pairs(
    similarity: Fraction, tiles: pa.Array, one_block: pa.Array
) -> np.ndarray:
    pairs = []
    for (ids, blocks, mask), is_single_block in zip(
        _prefilter_tiles(tiles, similarity), one_block.to_pylist()
    ):
        sort_keys = ids if is_single_block else blocks
        pairs.append(
            ids[np.stack(np.nonzero(mask & np.less.outer(sort_keys, sort_keys)))]
        )
    return np.concatenate(pairs, axis=1)


def _find_unresolved_pairs(
    members: DataFrame, similarity: Fraction, block_size: int
) -> DataFrame:
    """Return all candidate pairs that share a bucket but are not yet in the same component.

    Within a bucket, blocks outside the largest component (`loose`) are numbered first, followed by those of the
    largest component (`core`). Each `loose` block forms a tile with itself and with every later block.
    """
    component_sizes = members.groupBy("bucket", "component_id").agg(
        F.sum("places").alias("places")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("places", "component_id")).alias("core"),
        F.sum("places").alias("total"),
    )
    layouts = buckets.filter("total > core.places").selectExpr(
        "bucket",
        "total",
        "core.component_id AS core_id",
        f"ceil(core.places / {block_size}) AS core",
        f"ceil((total - core.places) / {block_size}) AS loose",
    )
    block_expr = "if(component_id = core_id, loose + pmod(xxhash64(doc_id), core), pmod(xxhash64(doc_id), loose))"
    assignments = (
        join_lookup(members, layouts, ["bucket"], ["doc_id"], fact_count="total")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, loose - 1 + if(block < loose, core, 0)))"),
        )
        .withColumn("tile", expr("array(least(block, other), greatest(block, other))"))
    )
    tiles = _build_tiles(assignments).selectExpr(
        "members", "tile[0] = tile[1] AS one_block"
    )
    return map_batches(
        tiles, partial(_list_unresolved_pairs, similarity), _PAIRS_SCHEMA
    )


def _extract_shingles(width: int, ids: pa.Array, texts: pa.Array) -> tuple:
    shingles, sizes = build_shingle_sets(texts, width)
    return ids, unflatten_lists(shingles.view(np.int64), sizes)


def _filter_similar_pairs(
    similarity: Fraction, a: pa.Array, b: pa.Array, a_sets: pa.Array, b_sets: pa.Array
) -> tuple:
    pairs = zip(split_lists(a_sets), split_lists(b_sets))
    intersection_sizes = np.array(
        [
            len(np.intersect1d(a_set, b_set, assume_unique=True))
            for a_set, b_set in pairs
        ]
    )
    union_sizes = list_lengths(a_sets) - intersection_sizes + list_lengths(b_sets)
    is_similar = (
        intersection_sizes * similarity.denominator
        >= union_sizes * similarity.numerator
    )
    return a.filter(is_similar), b.filter(is_similar)


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    similarity: Fraction,
    keep: Stager,
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold. Only candidate documents are re-shingled."""
    pairs = keep(
        candidates.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    )
    if pairs.isEmpty():
        return pairs
    doc_ids = pairs.select(explode(array("a", "b")).alias("doc_id"))
    (candidate_texts, _), hot_keys = split_by_ids(texts, doc_ids), find_hot_keys(
        doc_ids, xxhash64("doc_id")
    )
    sets = keep(
        map_batches(
            candidate_texts,
            partial(_extract_shingles, width),
            "doc_id long, shingles array<long>",
        )
    )
    for side, other_side in ("ab", "ba"):
        pairs = salted_join(
            pairs, sets.toDF(side, f"{side}_set"), hot_keys, [side], [other_side]
        )
    return map_batches(
        pairs.select("a", "b", "a_set", "b_set"),
        partial(_filter_similar_pairs, similarity),
        _PAIRS_SCHEMA,
    )


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_size: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept`.

    Two documents are connected if the Jaccard similarity of their word shingle sets is at least `similarity`. Text
    is tokenized on ASCII whitespace, with A to Z lowercased. A pair exactly at the threshold shares no band with a
    probability of about `miss_rate`; `block_size` does not affect the result.

    Texts shorter than `shingle_words` words produce one shingle, and long texts are not truncated. Null and blank
    texts have no shingles and never match. Rows with a null id are excluded and the rest are deduplicated by id (see
    `select_unique_texts`). Other columns are ignored. Empty input returns an empty result.
    """
    if not (
        0 < similarity <= 1
        and 0 < miss_rate < 1
        and shingle_words > 0
        and block_size > 1
    ):
        raise ValueError(
            "similarity and miss_rate must lie between 0 and 1, and sizes must be positive."
        )
    texts = select_unique_texts(docs)
    threshold = Fraction(similarity).limit_denominator(10_000)
    sketch_batch = partial(
        _compute_sketches, shingle_words, required_band_count(similarity, miss_rate)
    )
    with staging(docs.sparkSession) as keep:
        verify = partial(
            _verify_candidates,
            texts=texts,
            width=shingle_words,
            similarity=threshold,
            keep=keep,
        )
        sketches = keep(map_batches(texts, sketch_batch, _SKETCHES_SCHEMA))
        unique_sketches = keep(_deduplicate_sketches(sketches))
        members = keep(_get_bucket_members(unique_sketches, keep))

        labels = connected_components(
            verify(_sample_candidate_pairs(members, threshold, block_size)), keep
        )
        new_edges = keep(
            verify(
                _find_unresolved_pairs(
                    _with_component_ids(members, labels), threshold, block_size
                )
            )
        )
        if not new_edges.isEmpty():
            labels = connected_components(labels.union(new_edges), keep)

        duplicates = _with_component_ids(unique_sketches, labels).filter(
            "copies > 1 OR component_id < doc_id"
        )
        lookup = duplicates.select("fingerprint", "copies", "component_id")
        documents = sketches.select("doc_id", "n_shingles", "fingerprint")
        result = join_lookup(
            documents, lookup, ["fingerprint"], ["doc_id"], "left", fact_count="copies"
        )
        component_id = coalesce("component_id", "doc_id")
        is_canonical = (component_id == col("doc_id")).alias("kept")
        return stage_as_parquet(
            result.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
            )
        )


def _with_component_ids(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document per component found by `near_duplicates`, preserving all columns.

    For duplicate ids, one row with the maximum `text` value is kept. Rows with a null id are not compared and are
    all kept.
    """
    duplicates = near_duplicates(docs, similarity, shingle_words).filter("NOT kept")
    return exclude_ids(deduplicate_by_id(docs), duplicates)
