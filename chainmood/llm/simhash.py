"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

When the 64 bits are split into blocks, two fingerprints within Hamming distance `r` differ in at
most `r` blocks. Each combination of matching blocks assigns a fingerprint to a bucket, so only the
trees of those buckets need to be searched. Buckets are hash-partitioned into cells. An oversized
cell is split into bounded shards, which are searched against each other. If that would need too
many shards, its fingerprints are rebucketed with smaller blocks. Tasks emit spanning forest edges
rather than all matching pairs.
"""

import json
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.batches import with_computed_columns
from chainmood.llm.bk_tree import BKForest
from chainmood.llm.columns import (
    named,
    document_join_key,
    text_hash,
    unique_column_name,
)
from chainmood.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from chainmood.llm.words import encode_utf8
from chainmood.operators.joins import lookup_join

HASH_SEED = 42
SHINGLES_PER_CHUNK = 2**15
EXPECTED_BUCKET_SIZE = 256
BYTES_PER_NUMBER = 8
BYTES_PER_NODE = BYTES_PER_NUMBER * len(BKForest._fields)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(
    docs: DataFrame, shingle_words: int = 4, keep_text: bool = True
) -> DataFrame:
    """Add `fingerprint`, a SimHash long with the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with A-Z lowercased, duplicates included. A text with fewer than
    `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(text.lower(), shingle_words)
                for text in encode_utf8(texts)
            ]
        ]

    return with_computed_columns(
        docs,
        compute_fingerprints,
        "fingerprint long",
        drop=() if keep_text else ["text"],
    )


def choose_block_count(num_fingerprints: int, radius: int) -> int:
    """Return the smallest block count that keeps buckets small, assuming unrelated fingerprints."""
    required_bits = math.log2(max(num_fingerprints, 1) / EXPECTED_BUCKET_SIZE)
    candidates = range(radius + 1, 2 * radius + 2)
    return next(
        (n for n in candidates if 64 * (n - radius) / n >= required_bits),
        candidates[-1],
    )


def bucket_masks(num_blocks: int, radius: int) -> list[int]:
    """Return signed 64-bit masks; any two fingerprints within `radius` match under at least one."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(matching_blocks)
        for matching_blocks in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_forest(members: pa.Table) -> BKForest:
    return BKForest.build(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )


def _build_shard(members: pa.Table) -> pa.Table:
    tree = pa.array([np.concatenate(_build_forest(members))])
    return members.select(["cell", "shard"])[:1].append_column("tree", tree)


def _assign_buckets(
    fingerprints_df: DataFrame, masks: list[int], cells: int
) -> DataFrame:
    """Return one row per `fingerprint` and mask, with its `bucket` and that bucket's `cell`."""
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return (
        fingerprints_df.withColumn(
            "mask", F.explode(F.from_json(F.lit(json.dumps(masks)), "array<long>"))
        )
        .select("fingerprint", bucket.alias("bucket"))
        .withColumn("cell", F.pmod("bucket", F.lit(cells)))
    )


def _find_spanning_edges(tree: BKForest, probes: BKForest, radius: int) -> pa.Table:
    """Return edges, at most one per fingerprint, that connect all probes to their matches in `tree`."""
    all_fingerprints = np.concatenate((tree.fingerprints, probes.fingerprints))
    fingerprints, fingerprint_ids = np.unique(all_fingerprints, return_inverse=True)
    union_find = UnionFind(len(fingerprints))
    for queries, nodes in tree.search(probes.buckets, probes.fingerprints, radius):
        union_find.join(
            fingerprint_ids[len(tree.fingerprints) + queries], fingerprint_ids[nodes]
        )
    non_root_ids = np.flatnonzero(union_find.roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "node": fingerprints[non_root_ids],
            "root": fingerprints[union_find.roots[non_root_ids]],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized_pair in zip(batch["tree"], batch["probes"]):
            tree, probes = (
                BKForest(*np.split(serialized.values.to_numpy(), len(BKForest._fields)))
                for serialized in serialized_pair
            )
            if len(edges := _find_spanning_edges(tree, probes, radius)):
                yield from edges.to_batches()


def _find_single_shard_edges(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Build and search each single-shard cell's tree in one task, without materializing it."""

    def search_cell(members: pa.Table) -> pa.Table:
        forest = _build_forest(members)
        return _find_spanning_edges(forest, forest, radius)

    return (
        bucketed_df.drop("shards")
        .groupBy("cell")
        .applyInArrow(search_cell, EDGE_SCHEMA)
    )


def _find_multi_shard_edges(
    bucketed_df: DataFrame, radius: int, max_broadcast_bytes: int
) -> DataFrame:
    """Build a tree per shard, and search each shard against itself and its cell's earlier shards."""
    trees_df = materialize(
        bucketed_df.withColumn("shard", F.pmod(F.xxhash64("fingerprint"), "shards"))
        .drop("shards")
        .groupBy("cell", "shard")
        .applyInArrow(_build_shard, "cell long, shard long, tree array<long>")
    )
    tree_bytes = BYTES_PER_NUMBER * (
        trees_df.agg(F.sum(F.size("tree"))).first()[0] or 0
    )
    join_strategy = "broadcast" if tree_bytes < max_broadcast_bytes else "merge"
    target_shard = F.explode(F.sequence(F.lit(0), "shard")).alias("shard")
    return (
        trees_df.select("cell", F.col("tree").alias("probes"), target_shard)
        .join(trees_df.hint(join_strategy), ["cell", "shard"])
        .select("tree", "probes")
        .mapInArrow(partial(_search_shards, radius=radius), EDGE_SCHEMA)
    )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int,
    shard_size: int = 2048,
    max_shards: int = 32,
    max_broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return edges connecting the distinct `fingerprint` values as all pairs within `radius` would.

    Fingerprints in cells with more than `max_shards` shards are deferred to another pass with
    smaller blocks and a higher limit. Smaller blocks leave fewer bits to vary within a bucket, so
    with radius 4 no cell exceeds the limit in the fourth pass.

    Trees are broadcast if their total size is under `max_broadcast_bytes`. Otherwise, single-shard
    cells are searched in the task that builds their tree, and only the trees of multi-shard cells
    are joined: by broadcast if they fit, or else by shuffle. These tuning parameters do not affect
    the connected components.
    """
    edge_dfs, num_blocks = [], 0
    while True:
        num_fingerprints = fingerprints_df.count()
        num_blocks = min(
            max(
                math.ceil(1.5 * num_blocks),
                choose_block_count(num_fingerprints, radius),
            ),
            64,
        )
        masks = bucket_masks(num_blocks, radius)
        num_nodes = num_fingerprints * len(masks)
        bucketed_df = _assign_buckets(
            fingerprints_df, masks, cells=2 * num_nodes // shard_size + 1
        )
        shard_counts_df = bucketed_df.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_size).alias("shards")
        )
        oversized_cells_df = materialize(shard_counts_df.filter("shards > 1"))
        exceeds_max_shards = F.col("shards") > max_shards
        bucketed_df = lookup_join(
            bucketed_df, oversized_cells_df, ["cell"], "left"
        ).fillna(1, ["shards"])
        if num_nodes * BYTES_PER_NODE >= max_broadcast_bytes:
            edge_dfs.append(
                _find_single_shard_edges(bucketed_df.filter("shards = 1"), radius)
            )
            bucketed_df = bucketed_df.filter("shards > 1")
        edge_dfs.append(
            _find_multi_shard_edges(
                bucketed_df.filter(~exceeds_max_shards), radius, max_broadcast_bytes
            )
        )
        if oversized_cells_df.filter(exceeds_max_shards).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        fingerprints_df = materialize(
            bucketed_df.filter(exceeds_max_shards).select("fingerprint").distinct()
        )
        max_shards *= 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **search_settings
) -> DataFrame:
    """Return only `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search.
    `is_first` marks each group's first document, ordered by id (nulls last) and then by text hash.
    A group with only null ids has a null `component_id`.
    """
    texts_df = docs.select("doc_id", text_hash(), "text")
    doc_fingerprints_df = materialize(
        fingerprint(texts_df, shingle_words, keep_text=False)
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    fingerprints_df = materialize(
        doc_fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance, **search_settings)
    )
    members_df = fingerprints_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    # Materialize first so Spark can apply skew join optimization to a large group's root.
    representatives_df = materialize(
        members_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return doc_fingerprints_df.join(
        members_df.join(representatives_df, "root"), "fingerprint"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`: its first document.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    groups_df = find_near_duplicate_groups(docs, **settings)
    representatives_df = groups_df.filter("is_first").select(
        document_join_key("text_hash").alias(key_col)
    )
    tiebreakers = [
        named(name).cast("string") for name in docs.columns if name != "text"
    ]
    return (
        docs.withColumn(key_col, document_join_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreakers)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
