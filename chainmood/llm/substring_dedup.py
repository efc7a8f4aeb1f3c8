"""Remove long word sequences that occur in an earlier document, using sharded FM-indexes.

Searching every document in every shard would be quadratic, so the data is sharded by content:

1. A window's route (shard key) is its minimizer, the smallest hash of its word n-grams. Identical
   windows share a route, and adjacent windows usually do, so a document splits into overlapping
   passages with one route each. Routes used by only one document cannot produce a match.
2. Passages are deduplicated, and each distinct passage is assigned to its route's shard. A skewed
   route with many distinct passages, such as boilerplate in varying contexts, is split: frequent
   windows keep the route, and the rest are rerouted by their own hashes.
3. Each shard builds an FM-index and queries it with its passages. Matching statistics against
   documents with smaller ids give the spans to remove.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.arrays import (
    MIX_MULTIPLIERS,
    HashSet,
    Ragged,
    concat_ranges,
    span_hashes,
)
from chainmood.llm.batches import Columns, with_computed_columns, map_chunks
from chainmood.llm.columns import document_join_key, text_hash, unique_column_name
from chainmood.llm.fm_index import FMIndex
from chainmood.llm.words import Words, encode_utf8

ANCHOR_WORDS = 10
MAX_HOT_KEYS = 1_000_000
EMPTY_HASH_SET = HashSet(np.empty(0, np.uint64))
PASSAGE_FIELDS = {"route": "long", "digest": "long", "start": "int", "size": "int"}
MATCH_SCHEMA = (
    "route long, digest long, owner long, for_owner boolean, skip long, length long"
)
RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, removed array<struct<start: int, end: int>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class ShardRouting:
    """Maps windows to routes. The two sets only reduce skew; identical windows always share a route."""

    window: int
    crowded_routes: HashSet = EMPTY_HASH_SET
    frequent_windows: HashSet = EMPTY_HASH_SET

    def routes(
        self, word_hashes: Ragged, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's route and the indices of the windows rerouted by their own hash."""
        anchor_size = min(ANCHOR_WORDS, self.window)
        anchor_hashes = span_hashes(
            word_hashes.values,
            np.arange(len(word_hashes.values) - anchor_size + 1),
            anchor_size,
        )
        routes = _sliding_minimum(anchor_hashes, self.window - anchor_size + 1)[starts]
        if len(rerouted_indices := self.crowded_routes.find(routes)[0]):
            window_hashes = span_hashes(
                word_hashes.values, starts[rerouted_indices], self.window
            )
            frequent_indices = self.frequent_windows.find(window_hashes)[0]
            rerouted_indices = np.delete(rerouted_indices, frequent_indices)
            routes[rerouted_indices] = np.delete(window_hashes, frequent_indices)
        return routes, rerouted_indices


def _split_passages(texts: pa.Array, routing: ShardRouting) -> Columns:
    """Split each text into passages shorter than two windows and return their `PASSAGE_FIELDS`."""
    word_hashes = Words(texts).hashes()
    window = routing.window
    windows = word_hashes.windows(window)
    routes, _ = routing.routes(word_hashes, windows.values)
    positions = concat_ranges(0, windows.sizes)
    run_starts = np.flatnonzero((positions == 0) | (routes != np.roll(routes, 1)))
    passage_starts = np.flatnonzero(
        concat_ranges(0, np.diff(run_starts, append=len(routes))) % window == 0
    )
    sizes = np.diff(passage_starts, append=len(routes)) + window - 1
    digests = span_hashes(
        word_hashes.values,
        windows.values[passage_starts],
        sizes,
        base=MIX_MULTIPLIERS[1],
    )
    fields = (
        routes[passage_starts].view(np.int64),
        digests.view(np.int64),
        positions[passage_starts],
        sizes,
    )
    offsets = np.searchsorted(passage_starts, windows.offsets)
    return [Ragged(field, offsets).to_arrow() for field in fields]


def _build_passage_arrays(docs: DataFrame, routing: ShardRouting) -> DataFrame:
    schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in PASSAGE_FIELDS.items()
    )
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_hash(), "text"
    )
    return with_computed_columns(
        texts_df, partial(_split_passages, routing=routing), schema, drop=["text"]
    )


def _explode_passages(passage_arrays_df: DataFrame) -> DataFrame:
    return passage_arrays_df.select(
        "doc_id", "text_hash", F.inline(F.arrays_zip(*PASSAGE_FIELDS))
    )


def _find_hot_keys(
    df: DataFrame, key_col: str, load_expr: Column, threshold: int
) -> HashSet:
    hot_keys_df = (
        df.groupBy(key_col)
        .agg(load_expr.alias("load"))
        .filter(F.col("load") > threshold)
    )
    keys = (
        hot_keys_df.orderBy(F.desc("load"), key_col)
        .limit(MAX_HOT_KEYS)
        .toArrow()[key_col]
    )
    return HashSet(keys.to_numpy().view(np.uint64))


def _build_balanced_routing(
    docs: DataFrame, window: int, route_passages: int
) -> ShardRouting:
    """Find skewed routes with many distinct passages, and their windows that recur within batches."""
    passages_df = _explode_passages(_build_passage_arrays(docs, ShardRouting(window)))
    distinct_count = F.count_distinct(F.hash("digest"))
    routing = ShardRouting(
        window, _find_hot_keys(passages_df, "route", distinct_count, route_passages)
    )
    if not routing.crowded_routes:
        return routing

    def count_rerouted_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        word_hashes = Words(batch["text"]).hashes()
        routes, rerouted_indices = routing.routes(
            word_hashes, word_hashes.windows(window).values
        )
        hashes, counts = np.unique(
            routes[rerouted_indices].view(np.int64), return_counts=True
        )
        yield hashes[counts > 1], counts[counts > 1]

    counts_df = map_chunks(
        docs.select("text"), count_rerouted_windows, "window long, n long"
    )
    return replace(
        routing,
        frequent_windows=_find_hot_keys(
            counts_df, "window", F.sum("n"), route_passages
        ),
    )


def _find_shared_passages(
    docs: DataFrame, window: int, route_passages: int
) -> DataFrame:
    """Return every occurrence of a passage whose route is used by more than one document."""
    passage_arrays_df = _build_passage_arrays(
        docs, _build_balanced_routing(docs, window, route_passages)
    )
    passages_df = _explode_passages(materialize(passage_arrays_df))
    routes_df = passages_df.groupBy("route").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    # Materialize first: Spark won't split a skewed key in a join that reuses an aggregate's shuffle.
    shared_routes_df = materialize(routes_df.filter("several").select("route"))
    return materialize(passages_df.join(shared_routes_df, "route", "left_semi"))


def _extract_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words(batch["text"])
    spans = batch["wanted"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
    )
    starts = words.offsets[row_indices] + spans.field("start").to_numpy()
    passages = list(
        map(words.passage, starts.tolist(), spans.field("size").to_pylist())
    )
    yield [
        *map(spans.field, ("route", "digest", "last")),
        batch["doc_id"].take(row_indices),
        passages,
    ]


def _read_distinct_passages(docs: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Read each distinct passage's text from its `owner`, the first document that contains it."""
    first_occurrence = F.min(F.struct("doc_id", "text_hash", "start", "size")).alias(
        "first"
    )
    spans_df = (
        occurrences_df.groupBy("route", "digest")
        .agg(first_occurrence, F.max("doc_id").alias("last"))
        .select("route", "digest", "last", "first.*")
        .groupBy(document_join_key("text_hash").alias("key"))
        .agg(
            F.collect_list(F.struct("route", "digest", "last", "start", "size")).alias(
                "wanted"
            )
        )
    )
    owners_df = docs.select("doc_id", "text", document_join_key().alias("key")).join(
        spans_df, "key"
    )
    schema = "route long, digest long, last long, owner long, passage string"
    return map_chunks(
        owners_df.select("doc_id", "text", "wanted"), _extract_passages, schema
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Find each passage's maximal matches, separately for its owner and for later documents."""
    words = pc.ascii_split_whitespace(shard["passage"])
    symbols = pc.add(words.flatten().dictionary_encode().indices, 1)
    passages = pa.ListArray.from_arrays(words.offsets, symbols)
    owner_ids = shard["owner"].to_numpy()
    last_doc_ids = shard["last"].to_numpy()
    index = FMIndex(Ragged.from_arrow(passages), owner_ids)

    duplicated_rows = np.flatnonzero(last_doc_ids > owner_ids)
    source_rows = np.concatenate((np.arange(len(shard)), duplicated_rows))
    queries = Ragged.from_arrow(passages.take(source_rows))
    match_lengths = index.matching_statistics(
        queries, np.concatenate((owner_ids, last_doc_ids[duplicated_rows]))
    )
    starts = np.flatnonzero(
        (match_lengths >= window) & (np.roll(match_lengths, 1) <= match_lengths)
    )
    query_ids = queries.rows_at(starts)
    matched = shard.select(["route", "digest", "owner"]).take(source_rows[query_ids])
    return [
        *matched.columns,
        query_ids < len(shard),
        starts - queries.offsets[query_ids],
        match_lengths[starts],
    ]


def _find_repeated_spans(
    docs: DataFrame, window: int, shard_words: int, route_passages: int
) -> DataFrame:
    occurrences_df = _find_shared_passages(docs, window, route_passages)
    estimated_words = (
        occurrences_df.agg(F.approx_count_distinct("digest") * F.avg("size")).first()[0]
        or 1
    )
    # Deduplicate with collect_set, since duplicate input rows each emit the same passages.
    shards_df = (
        _read_distinct_passages(docs, occurrences_df)
        .groupBy(F.pmod("route", F.lit(math.ceil(estimated_words / shard_words))))
        .agg(F.collect_set(F.struct("*")).alias("members"))
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for members in batch["members"]:
            yield _search_shard(
                pa.RecordBatch.from_struct_array(members.values), window
            )

    matches_df = map_chunks(
        shards_df.select("members"), search_batch, MATCH_SCHEMA, "members"
    )
    start = F.col("start") + F.col("skip")
    return (
        occurrences_df.join(matches_df, ["route", "digest"])
        .filter((F.col("doc_id") == F.col("owner")) == F.col("for_owner"))
        .groupBy(document_join_key("text_hash"))
        .agg(F.sort_array(F.collect_set(F.array(start, start + F.col("length")))))
    )


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> Columns:
    results = []
    for text, spans in zip(encode_utf8(texts), sorted_spans.to_pylist()):
        words = text.split()
        kept_words = []
        removed_spans = []
        prev_end = 0
        for start, end in spans or ():
            if start > prev_end or not removed_spans:
                kept_words += words[prev_end:start]
                removed_spans.append({"start": start})
            removed_spans[-1]["end"] = prev_end = max(prev_end, end)
        kept_words = kept_words + words[prev_end:] if removed_spans else words
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                b" ".join(kept_words),
                removed_spans,
            )
        )
    return list(zip(*results))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 200_000,
    route_passages: int = 256,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed`, `kept_text` (the remaining words, joined by single spaces) and
    `removed` (half-open ranges of word indices). Words are split on ASCII whitespace. Matching uses
    the original input, so the first document containing a passage keeps all its occurrences.

    A null text has no words. Rows with the same id don't affect each other, and rows with a null
    id are excluded from matching. `shard_words` (the target index size) and `route_passages` (the
    passage count above which a route is split) affect performance but not the result.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(docs, window, shard_words, route_passages).toDF(
        key_col, spans_col
    )
    joined_df = (
        docs.withColumn(key_col, document_join_key())
        .join(spans_df, key_col, "left")
        .drop(key_col)
    )
    return with_computed_columns(
        joined_df, _remove_spans, RESULT_SCHEMA, ["text", spans_col], drop=[spans_col]
    )
