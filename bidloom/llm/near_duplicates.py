"""Group near-duplicates with a multi-index Hamming join on MinHash signatures, verified on the full shingle sets.

1. Deduplicate texts with identical shingle sets. Prune texts with more unique MinHash values than the index's maximum
   distance, since they cannot match any other. This prunes most texts, even when they share boilerplate.
2. Index the remaining texts. Texts with the same key form a bucket, and every close pair shares a bucket.
3. Compare each text with the leader of each of its buckets. This connects most of even a huge group at linear cost.
4. In buckets that still span several components, compare the texts outside the leader's component with the whole
   bucket. No edge that could change a component is missed.

Comparisons run in *tiles*: texts are partitioned into blocks of bounded size, and a tile holds the candidates from
one pair of blocks. Each tile computes signature distances, verifies close pairs and returns only the component
merges, so a group's pairs are never materialized.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

from bidloom.distributed.ordering import with_running_sums
from bidloom.llm.arrays import (
    lengths_to_offsets,
    find_indices,
    iter_chunks,
    concat_ranges,
)
from bidloom.llm.components import connected_components
from bidloom.llm.joins import broadcast_if_small, join_lookup
from bidloom.llm.shards import (
    PACKED_RECORDS_SCHEMA,
    to_bucket_keys,
    unpack_duplicate_keys,
    find_duplicate_keys,
    pack_occurrences,
    with_shards,
)
from bidloom.llm.signatures import MultiIndex, ShingleSets
from bidloom.llm.text import integer_divide
from bidloom.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """``min_percent`` is the Jaccard similarity threshold. The block limits affect only the execution plan."""

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()
    block_texts: int = 1_000
    block_shingles: int = 300_000


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its component) and ``kept``.

    ``kept`` marks the document whose ID is the component ID. A text that is null or has no words has no shingles and
    matches nothing; long texts are not truncated. Rows that share an ID form one node, and all are returned.
    A row with a null ID matches nothing, has no component and is kept. Other columns are ignored, and empty input
    gives an empty result. A lower ``min_percent`` requires an index that allows a larger Hamming distance.
    """
    sketches = materialize(
        _compute_sketches(docs.select(col("doc_id").cast("long"), "text"), config)
    )
    candidates = sketches.where("signature is not null and doc_id is not null")
    sets = materialize(
        candidates.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("node")
        )
    )
    duplicates = join_lookup(
        candidates.select("digest", col("doc_id").alias("root")),
        sets.select("digest", "node"),
        "digest",
    )

    components = connected_components(
        _links(docs, sets.drop("digest"), config).union(
            duplicates.select("node", "root")
        )
    )
    labeled = sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labeled.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count and digest, plus its signature if other texts share enough MinHash values."""
    index = config.index

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            digests = [
                hashlib.sha256(sets.hashes[start:end]).hexdigest()[:32]
                for start, end in pairwise(sets.bounds)
            ]
            minhashes = [row.tobytes() for row in sets.minima(index.symbols)]
            sketch_columns = {
                "size": sets.sizes,
                "digest": digests,
                "minima": minhashes,
            }
            yield pa.record_batch(
                {"shard": batch["shard"], "doc_id": batch["doc_id"], **sketch_columns}
            )

    sharded, buckets = with_shards(docs, lit(8 * index.symbols), "doc_id")
    sketches = sharded.mapInArrow(
        sketch_partition,
        "shard int, doc_id long, size long, digest string, minima binary",
    )
    by_shard = sketches.groupBy("shard")

    def unpack_minhashes(shard: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(shard["minima"].to_pylist()), np.uint64)

    def build_signatures(shard: pa.Table, duplicate_keys: pa.Table) -> pa.Table:
        minhashes = unpack_minhashes(shard)
        is_unique = (
            find_indices(
                unpack_duplicate_keys(duplicate_keys),
                to_bucket_keys(minhashes, buckets),
            )
            < 0
        ).reshape(-1, index.symbols)
        is_pruned = (is_unique.sum(axis=1) > index.max_distance) | (
            shard["size"].to_numpy() == 0
        )
        symbols = index.signatures(minhashes[np.repeat(~is_pruned, index.symbols)])
        offsets = lengths_to_offsets(~is_pruned * index.symbols).astype(np.int32)
        signature = pa.ListArray.from_arrays(offsets, symbols, mask=pa.array(is_pruned))
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": shard["size"],
                "digest": shard["digest"],
                "signature": signature,
            }
        )

    occurrences = by_shard.applyInArrow(
        lambda shard: pack_occurrences(
            shard, to_bucket_keys(unpack_minhashes(shard), buckets)
        ),
        PACKED_RECORDS_SCHEMA,
    )
    return by_shard.cogroup(find_duplicate_keys(occurrences)).applyInArrow(
        build_signatures,
        "doc_id long, n_shingles long, digest string, signature array<smallint>",
    )


def _links(docs: DataFrame, sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return enough edges between distinct shingle sets to preserve the similarity graph's connected components."""
    candidate_ids = broadcast_if_small(sets.select("node"))
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text").join(
        candidate_ids, "node", "semi"
    )
    texts = materialize(texts.distinct())

    singletons = sets.withColumns({"root": col("node"), "followers": lit(0)})
    leader_tiles = _pair_with_leaders(
        _find_unresolved_buckets(singletons, config.index), config
    )
    components = connected_components(_compare_candidates(leader_tiles, texts, config))

    labeled = sets.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labeled = join_lookup(
        materialize(labeled),
        components.groupBy("root").agg(count("*").alias("followers")),
        "root",
    )
    unresolved = materialize(
        _find_unresolved_buckets(labeled.fillna({"followers": 0}), config.index)
    )
    return components.union(
        _compare_candidates(_pair_non_leaders(unresolved, config), texts, config)
    )


def _find_unresolved_buckets(sets: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the members of each ``key`` that spans several components, with the largest component as ``leader``."""
    members = index.keyed(sets)
    leader = F.min(struct((-col("followers")).alias("rank"), "root"))["root"]
    buckets = members.groupBy("key").agg(
        leader.alias("leader"), (F.min("root") < F.max("root")).alias("open")
    )
    return join_lookup(
        members.drop("followers"), buckets.where("open").drop("open"), "key"
    ).where("leader is not null")


def _assign_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each member's ``node``, ``root`` and ``block``, co-locating texts by leader and then by root."""
    nodes = members.groupBy("node", "root").agg(
        F.min("leader").alias("home"),
        greatest(
            F.max("n_shingles"), lit(config.block_shingles // config.block_texts)
        ).alias("weight"),
    )
    cumulative = with_running_sums(
        materialize(nodes),
        by=[],
        order=["home", "root", "node"],
        sums={"filled": "weight"},
    )
    block = integer_divide(col("filled") - col("weight"), config.block_shingles)
    return materialize(cumulative.select("node", "root", block.alias("block")))


def _pair_with_leaders(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each (text, bucket leader) pair to a tile."""
    pairs = materialize(members.drop("key").distinct())
    blocks = _assign_blocks(pairs, config)
    pairs = join_lookup(
        pairs,
        blocks.select(col("node").alias("leader"), col("block").alias("other")),
        "leader",
    )
    pairs = pairs.where("node != leader").join(blocks.drop("root"), "node")
    return _build_tile_members(
        pairs.withColumn("nodes", array("node", "leader")), blocks
    )


def _pair_non_leaders(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign tiles that pair each text outside the leader's component with every other text in its bucket.

    The join is between *cells*, which group the members of one bucket within one block.
    """
    blocks = _assign_blocks(members, config)
    is_non_leader = (col("root") != col("leader")).alias("outside")
    assigned = members.join(blocks.drop("root"), "node")
    cells = materialize(
        assigned.groupBy("key", "block", is_non_leader).agg(
            collect_set("node").alias("nodes")
        )
    )
    non_leaders = cells.where("outside").select(
        "key", col("block").alias("other"), col("nodes").alias("outsiders")
    )
    return _build_tile_members(
        cells.join(non_leaders, "key").withColumn(
            "nodes", array_union("nodes", "outsiders")
        ),
        blocks,
    )


def _build_tile_members(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deduplicate the ``nodes`` of each (``block``, ``other``) tile and return one row per member, with its root."""
    tiles = candidates.groupBy(
        least("block", "other").alias("low"), greatest("block", "other").alias("high")
    )
    nodes = tiles.agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
    return nodes.select("low", "high", explode("nodes").alias("node")).join(
        blocks.drop("block"), "node"
    )


def _compare_candidates(
    tile_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    tiles = tile_members.join(texts, "node").groupBy("low", "high")
    return tiles.applyInArrow(
        lambda tile: _merge_tile_components(tile, config), "node long, root long"
    )


def _merge_tile_components(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge the components of a tile's verified matches, skipping connected pairs; return the roots that changed."""
    index = config.index
    sets = ShingleSets.of(tile["text"], config.shingle_words)
    signatures = index.signatures(sets.minima(index.symbols))
    sizes = sets.sizes
    vocabulary, shingles = np.unique(sets.hashes, return_inverse=True)
    in_query = np.zeros(len(vocabulary), bool)
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()

    for i in np.flatnonzero(sizes):
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[i]
        ) >= config.min_percent * np.maximum(sizes, sizes[i])
        candidates = np.flatnonzero((passes_size_filter & (roots != roots[i]))[:i])
        candidates = candidates[
            np.count_nonzero(signatures[candidates] != signatures[i], axis=1)
            <= index.max_distance
        ]
        if not len(candidates):
            continue
        query_shingles = shingles[sets.bounds[i] : sets.bounds[i + 1]]
        in_query[query_shingles] = True
        is_shared = in_query[
            shingles[concat_ranges(sets.bounds[candidates], sizes[candidates])]
        ]
        in_query[query_shingles] = False
        overlap = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        matches = candidates[
            100 * overlap
            >= config.min_percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        merged_roots = np.append(roots[matches], roots[i])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()

    old_roots, first_indices = np.unique(initial_roots, return_index=True)
    changed = old_roots != roots[first_indices]
    return pa.table({"node": old_roots[changed], "root": roots[first_indices][changed]})
