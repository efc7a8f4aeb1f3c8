"""Tests that substring and near-duplicate removal match brute force regardless of partitioning."""

import random
import re

import numpy as np
import pytest

from chainmood.execution import create_small_df
from chainmood.llm.components import connected_components
from chainmood.llm.simhash import (
    choose_block_count,
    bucket_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from chainmood.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, prose, text_of
from tests.support import assert_same_rows, physical_plan

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def replace_random_words(words, seed, edits):
    positions = random.Random(seed).sample(range(len(words)), edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def overlapping_rows():
    """Build rows with duplicates, near duplicates and passages close to the window size.

    About a third of the rows share the same boilerplate.
    """
    source = prose("source", 400)
    boilerplate = prose("boilerplate", 70)
    texts = [text_of(source), "\n ".join(source), text_of(source).upper(), "same " * 60]
    texts += [
        text_of(replace_random_words(source, seed, edits=4)) for seed in range(12)
    ]
    texts += [
        text_of([f"a{n}"], source[n : 2 * n], [f"b{n}"]) for n in (49, 50, 51, 99, 100)
    ]
    texts += [text_of(prose(n, n), boilerplate, prose(-n - 0.5, 60)) for n in range(25)]
    texts += [
        text_of(prose("own", 60) * 3),
        text_of(source[:60], boilerplate, source[60:200]),
    ]
    ids = random.Random(0).sample(range(101, 999), len(texts))
    return [*edge_case_rows(), *zip(ids, texts)]


@pytest.mark.parametrize("settings", [{}, {"shard_words": 3000, "route_passages": 3}])
def test_repeated_passages_match_brute_force(spark, settings):
    rows = overlapping_rows()
    result_df = remove_repeated_passages(
        documents(spark, rows, partitions=3), **settings
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), plain.strip_repeated_passages(rows, 50)
    )


def test_short_windows_match_brute_force_on_two_word_vocabulary(spark):
    rng = random.Random(1)
    rows = [(n, text_of(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    result_df = remove_repeated_passages(
        documents(spark, rows), 12, shard_words=900, route_passages=5
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), plain.strip_repeated_passages(rows, 12)
    )


def test_windows_are_matched_against_original_text_and_reported_as_ranges(spark):
    rows = [(1, "a b c"), (2, "a b c d"), (3, "x b c d y a b c b c d")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(result_df.select("doc_id", "kept_text", "removed").collect()) == [
        (1, "a b c", []),
        (2, "d", [(0, 3)]),
        (3, "x y", [(1, 4), (5, 11)]),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = overlapping_rows()
    fingerprints = [plain.simhash(text) for _, text in rows]
    expected = []
    for component in plain.hamming_components(fingerprints, 4):
        members = [
            (doc_id, fp)
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in component
        ]
        min_doc_id = min(doc_id for doc_id, _ in members if doc_id is not None)
        expected += [(doc_id, f"{fp:X}", min_doc_id) for doc_id, fp in members]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    result_df = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        result_df.selectExpr("doc_id", "hex(fingerprint)", "component_id"), expected
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text, second_text, third_text = (text_of(prose(seed, 50)) for seed in range(3))
    rows = [
        (7, text, "b"),
        (7, text, "a"),
        (7, text, "a"),
        (9, text.replace("a", "A"), ""),
    ]
    rows += [
        (None, text, ""),
        (7, second_text, None),
        (None, third_text, "c"),
        (None, third_text, "c"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, ", key string"))
    assert deduped_df.columns == ["doc_id", "text", "key"]
    assert_same_rows(
        deduped_df, [(7, text, "a"), (7, second_text, None), (None, third_text, "c")]
    )


@pytest.mark.parametrize(
    ("max_shards", "max_bytes", "passes", "in_place"),
    [(2, 0, 2, True), (32, 100_000, 1, True), (32, 2**20, 1, False)],
)
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, max_shards, max_bytes, passes, in_place
):
    rng = np.random.default_rng(2)
    cluster = np.packbits(rng.random((500, 64)) < 0.06).view(np.uint64)
    singletons = rng.integers(0, 2**64, 300, np.uint64)
    fingerprints = np.unique(np.concatenate((cluster, ~cluster[:50], singletons)))
    fingerprints_df = create_small_df(
        spark, fingerprints.view(np.int64)[:, None].tolist(), "fingerprint long"
    )
    edges_df = find_hamming_edges(fingerprints_df, 4, 64, max_shards, max_bytes)
    edges = np.array(edges_df.collect()).view(np.uint64).tolist()
    assert plain.components(fingerprints.tolist(), edges) == plain.hamming_components(
        fingerprints.tolist(), 4
    )
    plan = physical_plan(edges_df).split("== Initial Plan ==")[0]
    trees_broadcast = bool(re.search(r"BroadcastHashJoin \[cell#\w+, shard#", plan))
    assert (trees_broadcast, plan.count("MapInArrow")) == (max_bytes > 0, passes)
    assert ("FlatMapGroupsInArrow" in plan) == in_place


@pytest.mark.parametrize(
    ("count", "masks"), [(0, 5), (10**6, 5), (10**8, 15), (10**11, 70)]
)
def test_four_bit_flips_leave_at_least_one_mask_unaffected(count, masks):
    actual_masks = bucket_masks(choose_block_count(count, 4), 4)
    rng = random.Random(3)
    assert len(actual_masks) == masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in actual_masks)


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(1, 90)]
        + [(500, 501)] * 2
    )
    edges_df = create_small_df(spark, edges, "node long, root long")
    node_roots = connected_components(edges_df, links_per_task=60).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in node_roots) == sorted(nodes)
    assert len({root for _, root in node_roots}) == 3
    assert plain.components(nodes, node_roots) == plain.components(nodes, edges)
