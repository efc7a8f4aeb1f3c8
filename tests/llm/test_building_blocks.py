"""Test the executor-side array code against brute-force references on random input."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainmood.llm.alignment import smith_waterman
from chainmood.llm.arrays import HashSet, Ragged, chunk_slices
from chainmood.llm.bk_tree import BKForest
from chainmood.llm.fm_index import FMIndex
from chainmood.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from chainmood.llm.suffixes import suffix_array
from chainmood.llm.words import Words
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS[:18]) | st.text("ab é😀\n\x00", max_size=40),
    max_size=5,
)


def integer_lists(low, high, min_size=0):
    return st.lists(st.integers(low, high), min_size=min_size, max_size=25)


def ragged(rows):
    return Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64())))


def assert_hashes_one_to_one(hashes, rows):
    assert list(hashes.sizes) == list(map(len, rows))
    items = [item for row in rows for item in row]
    assert (
        len(set(items))
        == len(set(hashes.values))
        == len(set(zip(items, hashes.values)))
    )


@deterministic_settings
@given(texts)
def test_word_hashes_match_only_for_equal_words(batch):
    batch = [
        *batch,
        "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc",
    ]
    assert_hashes_one_to_one(
        Words(pa.array(batch)).hashes(), list(map(plain.words, batch))
    )


@deterministic_settings
@given(texts)
def test_character_ngrams_do_not_cross_padded_word_boundaries(batch):
    ngram_hashes = Words(pa.array(batch, pa.string())).character_ngrams([2, 3, 5])
    for order, hashes in zip([2, 3, 5], ngram_hashes, strict=True):
        rows = [
            [plain.windows(f" {word} ", order) for word in plain.words(text)]
            for text in batch
        ]
        assert_hashes_one_to_one(hashes, [sum(row, []) for row in rows])


def test_character_ngrams_are_independent_of_block_size():
    def collect_ngrams():
        blocks = list(Words(pa.array(EDGE_CASE_TEXTS)).character_ngrams([2, 4]))
        return sorted(
            pair for block in blocks for pair in zip(block.rows(), block.values)
        )

    expected = collect_ngrams()
    with mock.patch("chainmood.llm.words.NGRAMS_PER_BLOCK", 37):
        assert collect_ngrams() == expected


def test_folded_words_ignore_case_and_punctuation():
    hashes = Words.folded(pa.array(["“Élan”—it's 42!", "élan it s 42"])).hashes()
    assert list(hashes[0]) == list(hashes[1])


def test_chunk_slices_does_not_split_oversized_item():
    chunks = chunk_slices(np.array([2, 2, 9, 1, 3, 1]), limit=4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@deterministic_settings
@given(integer_lists(0, 9), integer_lists(0, 9))
def test_hash_set_handles_slot_collisions(members, probes):
    hash_set = HashSet(np.array(members, np.uint64) << 40)
    probe_indices, key_indices = hash_set.find(np.array(probes, np.uint64) << 40)
    assert list(probe_indices) == [
        i for i, probe in enumerate(probes) if probe in members
    ]
    assert list(hash_set.keys[key_indices] >> 40) == [probes[i] for i in probe_indices]


@deterministic_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=90),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_given_depth(symbols, depth):
    prefixes = [
        symbols[start : start + depth]
        for start in suffix_array(np.array(symbols), depth)
    ]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(integer_lists(1, 3, min_size=1), st.integers(-2, 4)), max_size=6
    ),
    st.lists(
        st.tuples(integer_lists(1, 4), st.integers(-3, 6)), min_size=1, max_size=4
    ),
)
def test_matching_statistics_returns_longest_matches_in_earlier_passages(
    indexed_docs, query_docs
):
    indexed_docs = [*indexed_docs, ([4], 2)]
    passages, doc_ids = zip(*indexed_docs)
    queries, query_ids = zip(*query_docs, *indexed_docs)
    expected = []
    for query, query_id in zip(queries, query_ids):
        earlier_text = b"\0".join(
            bytes(passage) for passage, doc_id in indexed_docs if doc_id < query_id
        )
        for start in range(len(query)):
            suffix = bytes(query[start:])
            expected.append(
                max(
                    size
                    for size in range(len(suffix) + 1)
                    if suffix[:size] in earlier_text
                )
            )
    index = FMIndex(ragged(passages), np.array(doc_ids))
    assert (
        list(index.matching_statistics(ragged(queries), np.array(query_ids)))
        == expected
    )


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_forest_finds_exactly_same_bucket_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.packbits(rng.random((700, 64)) < 0.05).view(np.int64)
    fingerprints = bit_flips ^ rng.choice([0, -1, 2**40 - 1], 700)
    buckets = rng.integers(-2, 2, 700)
    forest = BKForest.build(buckets[:400].clip(max=0), fingerprints[:400])
    actual = [
        (query, forest.fingerprints[node])
        for queries, nodes in forest.search(buckets, fingerprints, radius)
        for query, node in zip(queries, nodes)
    ]
    distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints[:400]).view(np.uint64)
    )
    is_match = (distances <= radius) & (buckets[:, None] == buckets[:400].clip(max=0))
    assert sorted(actual) == sorted(
        (query, fingerprints[node]) for query, node in np.argwhere(is_match)
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(integer_lists(2, 5), integer_lists(2, 5)), min_size=1, max_size=5
    )
)
def test_smith_waterman_returns_optimal_scores_and_spans(pairs):
    alignments = smith_waterman(*map(ragged, zip(*pairs)))
    for (item, passage), score, start, end in zip(pairs, *alignments):
        assert score == plain.local_alignment_score(item, passage)
        assert score == plain.local_alignment_score(item, passage[start:end])


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = np.column_stack((rng.normal(size=(200, 3)), np.ones(200)))
    labels = rng.random(200) < sigmoid(features @ [2, -1, 0, 0.5])
    rows, columns = np.indices((200, 3)).reshape(2, -1)
    weights = fit_logistic(
        DesignMatrix(rows, columns, features[:, :3].ravel(), (200, 3)), labels, 0.5
    )
    gradient = features.T @ (sigmoid(features @ weights) - labels) + 0.5 * weights
    assert gradient == pytest.approx(np.zeros(4), abs=0.05)
