"""Detection of benchmark items in training documents, including edited or reworded copies.

Uses seed-and-extend matching. An item's rare word n-grams serve as seeds, and the passage around
each seed hit in a document is aligned with the item. Rarity is based on the corpus frequency of the
individual words rather than the n-gram, so an item leaked into a million documents keeps its seeds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.alignment import MATCH, smith_waterman
from chainmood.llm.arrays import (
    HashSet,
    Ragged,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    span_hashes,
)
from chainmood.llm.batches import Columns, map_chunks
from chainmood.llm.columns import (
    named,
    columns_except,
    document_join_key,
    text_hash,
    unique_column_name,
)
from chainmood.llm.words import Words
from chainmood.operators.joins import lookup_join

# Smoothing term added to the corpus size, so that words don't appear common in a tiny corpus.
PRIOR_WORDS = 50_000
SCAN_CHUNK_BYTES = 2**20
BYTES_PER_WORD = 8
MAX_CELLS = 2**20
LEAK_COLUMNS = ("n_leaks", "item_id", "score", "similarity", "start_word", "end_word")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for seed selection and leak detection.

    Seeds are n-grams of `seed_words` words with a surprisal of at least `seed_bits`. The rarer half
    of an item's n-grams always qualifies. A matched word scores 2, and a substitution, insertion or
    deletion scores -1.

    An alignment is a leak if it reaches both `min_similarity` of the item's maximum score and the
    score of `min_words` matched words (shorter items must match in full), or if it reaches the
    score of `excerpt_words` matched words. Items shorter than `seed_words` words are never flagged.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_similarity: float = 0.4
    min_words: int = 6
    excerpt_words: int = 13


def _split_into_blocks(
    df: DataFrame, key: str, size: Column, block_bytes: int
) -> list[DataFrame]:
    """Hash-partition materialized rows by a unique key, with about `block_bytes` of `size` each."""
    num_blocks = math.ceil((df.agg(F.sum(size)).first()[0] or 1) / block_bytes)
    return [
        df.filter(F.pmod(F.xxhash64(key), F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _build_vocabulary(items_df: DataFrame) -> DataFrame:
    """Return the items' distinct word hashes in a `word` column."""

    def hash_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [np.unique(Words.folded(batch["text"]).hashes().values.view(np.int64))]

    return map_chunks(items_df.select("text"), hash_words, "word long").distinct()


def _compute_word_surprisal(docs_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Compute the surprisal (`bits`) of each `word`: -log2 of its smoothed corpus frequency."""
    vocabulary = HashSet(words_df.toArrow()["word"].to_numpy().view(np.uint64))

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes = Words.folded(batch["text"]).hashes().values
        counts = np.bincount(vocabulary.find(hashes)[1], minlength=len(vocabulary) + 1)
        counts[-1] = len(hashes)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_df = map_chunks(
        docs_df.select("text"), count_words, "word long, n long", limit=SCAN_CHUNK_BYTES
    )
    totals = partial_df.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    bits = np.log2((counts[-1] + PRIOR_WORDS) / (counts[:-1] + 1))
    surprisal_table = pa.table({"word": vocabulary.keys.view(np.int64), "bits": bits})
    return materialize(docs_df.sparkSession.createDataFrame(surprisal_table))


def _gather_slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    return Ragged(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


class SeedIndex:
    """A block of tokenized benchmark items, with an inverted index from seeds to positions."""

    def __init__(
        self, items: Ragged, surprisal: np.ndarray, settings: LeakDetectionConfig
    ):
        self._items, self._settings = items, settings
        starts = items.windows(settings.seed_words)
        ngrams = span_hashes(items.values, starts.values, settings.seed_words)
        _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
        # Down-weight n-grams shared by many items, such as question templates.
        bits = sum(surprisal[starts.values + i] for i in range(settings.seed_words))
        bits -= np.log2(counts[inverse])
        rarest_first = np.lexsort((-bits, starts.rows()))
        is_seed = bits >= settings.seed_bits
        is_seed[
            rarest_first[
                2 * concat_ranges(0, starts.sizes) < starts.sizes[starts.rows()]
            ]
        ] = True

        order = np.argsort(ngrams[is_seed])
        self._seeds = HashSet(ngrams[is_seed])
        offsets = np.searchsorted(ngrams[is_seed][order], self._seeds.keys)
        self._places = Ragged(
            starts.values[is_seed][order], np.append(offsets, len(order))
        )

    def _candidates(self, docs: Ragged) -> Iterator[np.ndarray]:
        """Yield arrays whose columns are distinct (item, document, band) candidates.

        The band is the item's implied start position in the document, in units of item length.
        """
        starts = docs.windows(self._settings.seed_words).values
        hits, seeds = self._seeds.find(
            span_hashes(docs.values, starts, self._settings.seed_words)
        )
        counts = self._places.sizes[seeds]
        for chunk in chunk_slices(counts, MAX_CELLS):
            doc_pos = np.repeat(starts[hits[chunk]], counts[chunk])
            item_pos = self._places.values[
                concat_ranges(self._places.offsets[seeds[chunk]], counts[chunk])
            ]
            doc_idx = docs.rows_at(doc_pos)
            item_idx = self._items.rows_at(item_pos)
            diagonals = (doc_pos - docs.offsets[doc_idx]) - (
                item_pos - self._items.offsets[item_idx]
            )
            yield np.unique(
                [item_idx, doc_idx, diagonals // self._items.sizes[item_idx]], axis=1
            )

    def leaks(self, docs: Ragged) -> Iterator[list[np.ndarray]]:
        """Yield document, item, score, similarity, start and end arrays for the detected leaks."""
        for candidates in self._candidates(docs):
            size_buckets = np.log2(self._items.sizes[candidates[0]]).astype(int)
            for size_bucket in np.unique(size_buckets):
                bucket_candidates = candidates[:, size_buckets == size_bucket]
                for chunk in chunk_slices(
                    4 * self._items.sizes[bucket_candidates[0]], MAX_CELLS
                ):
                    yield self._align(docs, *bucket_candidates[:, chunk])

    def _align(
        self, docs: Ragged, item_idx: np.ndarray, doc_idx: np.ndarray, band: np.ndarray
    ) -> list[np.ndarray]:
        settings = self._settings
        sizes = self._items.sizes[item_idx]
        window_starts = np.maximum((band - 1) * sizes, 0)
        window_ends = np.minimum((band + 3) * sizes, docs.sizes[doc_idx])
        scores, starts, ends = smith_waterman(
            _gather_slices(self._items.values, self._items.offsets[item_idx], sizes),
            _gather_slices(
                docs.values,
                docs.offsets[doc_idx] + window_starts,
                window_ends - window_starts,
            ),
        )
        similarity = scores / (MATCH * sizes)
        meets_min_score = scores >= MATCH * np.minimum(sizes, settings.min_words)
        is_leak = meets_min_score & (similarity >= settings.min_similarity)
        is_leak |= scores >= MATCH * settings.excerpt_words
        columns = (
            doc_idx,
            item_idx,
            scores,
            similarity,
            window_starts + starts,
            window_starts + ends,
        )
        return [column[is_leak] for column in columns]


def _find_block_leaks(
    docs_df: DataFrame,
    block_df: DataFrame,
    surprisal_df: DataFrame,
    settings: LeakDetectionConfig,
) -> DataFrame:
    block_table = block_df.toArrow()
    id_type = block_df.schema["item_id"].dataType.simpleString()
    item_ids = block_table["item_id"].combine_chunks()
    items = Words.folded(block_table["text"].combine_chunks()).hashes()
    vocab_table = (
        surprisal_df.join(_build_vocabulary(block_df), "word", "left_semi")
        .toArrow()
        .sort_by("word")
    )
    word_idx = np.searchsorted(
        vocab_table["word"].to_numpy(), items.values.view(np.int64)
    )
    seed_index = SeedIndex(items, vocab_table["bits"].to_numpy()[word_idx], settings)

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for doc_idx, item_idx, *metrics in seed_index.leaks(
            Words.folded(batch["text"]).hashes()
        ):
            keys = batch["doc_id"].take(doc_idx), batch["text_hash"].take(doc_idx)
            yield [*keys, item_ids.take(item_idx), *metrics]

    schema = (
        f"doc_id long, text_hash long, item_id {id_type}, "
        "score long, similarity double, start_word long, end_word long"
    )
    texts_df = docs_df.select("doc_id", text_hash(), "text")
    best_alignment = F.max(
        F.struct("score", "similarity", "start_word", "end_word")
    ).alias("best")
    alignments_df = map_chunks(texts_df, search_batch, schema, limit=SCAN_CHUNK_BYTES)
    pairs_df = alignments_df.groupBy("doc_id", "text_hash", "item_id").agg(
        best_alignment
    )
    return materialize(pairs_df.select("doc_id", "text_hash", "item_id", "best.*"))


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    settings: LeakDetectionConfig = LeakDetectionConfig(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return the best alignment for each document and leaked benchmark item (`item_id`, `text`).

    Output columns are `doc_id`, `text_hash`, `item_id`, `score`, `similarity` (1 for a full copy),
    and the passage bounds `start_word` and `end_word`. Ties go to the last alignment. Words are
    lowercased runs of letters and digits. Null texts never match. Items are deduplicated by text,
    keeping the smallest ID.

    The benchmark's vocabulary (for word counts) and then its items (for the search) are sized and
    sent to the executors in blocks of about `block_bytes`. Each block takes one map-only pass over
    all documents. By default, one pass counts about a million distinct words.
    """
    items_df = materialize(
        benchmark.filter(F.col("text").isNotNull())
        .groupBy(F.make_valid_utf8("text").alias("text"))
        .agg(F.min("item_id").alias("item_id"))
    )
    words_df = materialize(_build_vocabulary(items_df))
    word_blocks = _split_into_blocks(
        words_df, "word", F.lit(BYTES_PER_WORD), block_bytes
    )
    surprisal_df = reduce(
        DataFrame.union,
        [_compute_word_surprisal(docs_df, block_df) for block_df in word_blocks],
    )
    item_blocks = _split_into_blocks(
        items_df, "text", F.octet_length("text"), block_bytes
    )
    leak_dfs = [
        _find_block_leaks(docs_df, block_df, surprisal_df, settings)
        for block_df in item_blocks
    ]
    return reduce(DataFrame.union, leak_dfs)


def mark_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Add `contaminated`, `n_leaks`, and each document's highest-scoring match from `find_leaks`.

    Ties are broken by highest similarity, then by largest item ID.
    """
    join_key = unique_column_name(docs_df, "key")
    best_leak = F.max(
        F.struct("score", "similarity", "item_id", "start_word", "end_word")
    )
    contaminated_df = (
        find_leaks(docs_df, benchmark, **settings)
        .groupBy(document_join_key("text_hash").alias(join_key))
        .agg(F.count("*").alias("n_leaks"), best_leak.alias("best"))
        .select(join_key, "n_leaks", "best.*")
    )
    retained_cols = [
        named(name) for name in columns_except(docs_df, ["contaminated", *LEAK_COLUMNS])
    ]
    keyed_df = docs_df.select(*retained_cols, document_join_key().alias(join_key))
    return (
        lookup_join(keyed_df, materialize(contaminated_df), [join_key], "left")
        .withColumn("n_leaks", F.coalesce("n_leaks", F.lit(0)))
        .select(
            *retained_cols, (F.col("n_leaks") > 0).alias("contaminated"), *LEAK_COLUMNS
        )
    )
