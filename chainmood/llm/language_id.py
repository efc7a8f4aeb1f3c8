"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share the same hash functions
and each slot stores one bit per language, so three lookups and two ANDs give a bitmask of all
languages that contain an n-gram. The predicted language is the one with the most hits in the text,
after correcting for its filter's false-positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.batches import Columns, with_computed_columns, map_chunks
from chainmood.llm.words import Words

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
NUM_PROBES = 3
PROBE_BITS = 21
COUNTING_CHUNK_BYTES = 2**21
SCORING_CHUNK_BYTES = 2**17
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters and false-positive rates, by descending training data size.

    `slices[g, slot]` is a byte holding that slot's bits for languages `8 * g` to `8 * g + 7`.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros(len(texts))
        slot_mask = self.slices.shape[1] - 1
        for ngrams in Words.folded(texts, digits=False).character_ngrams(NGRAM_ORDERS):
            hashes, bin_offsets = ngrams.values.view(np.int64), 256 * ngrams.rows()
            probes = [
                hashes >> PROBE_BITS * probe & slot_mask for probe in range(NUM_PROBES)
            ]
            for group, bytes_by_slot in enumerate(self.slices):
                masks = np.bitwise_and.reduce(
                    [bytes_by_slot.take(slots) for slots in probes]
                )
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, group] += mask_counts.reshape(-1, 256) @ BYTE_TO_BITS
            totals += ngrams.sizes
        counts = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = counts / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for ngrams in Words.folded(texts, digits=False).character_ngrams(NGRAM_ORDERS):
            hashes, counts = np.unique(ngrams.values.view(np.int64), return_counts=True)
            yield pa.repeat(language, len(hashes)), hashes, counts


def train_language_filters(
    docs: DataFrame,
    min_frequency: float = 5e-6,
    min_ratio: float = 0.25,
    slot_bits: int = 20,
    max_filter_bytes: int = 32 * 2**20,
) -> LanguageFilters:
    """Build Bloom filters of `2 ** slot_bits` slots from documents with a `lang` and any letters.

    An n-gram is added to a language's filter if its relative frequency is at least `min_frequency`
    and at least `min_ratio` times its frequency in any other language. This keeps quotations and
    mislabelled documents from saturating the filters as the corpus grows: each filter holds at most
    `1 / min_frequency` n-grams.

    N-gram counts stay on the executors; only the filter bits are collected to the driver. Filters
    are sent to every task, so exceeding `max_filter_bytes` (more than 256 languages by default)
    raises a `ValueError` rather than dropping a language.
    """
    if not 6 <= slot_bits <= PROBE_BITS:
        raise ValueError(f"slot_bits must lie between 6 and {PROBE_BITS}")
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    schema = "lang string, ngram long, n long"
    partial_counts = map_chunks(
        labelled, _count_ngrams, schema, limit=COUNTING_CHUNK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    lang_counts = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    if (num_bytes := lang_counts.count() * 2**slot_bits // 8) > max_filter_bytes:
        raise ValueError(
            f"The filters would take {num_bytes} bytes, more than max_filter_bytes"
        )
    totals = dict(lang_counts.collect())

    lang_idx = (
        F.array_position(F.lit(list(totals)).cast("array<string>"), F.col("lang")) - 1
    )
    lang_total = F.lit(list(totals.values())).cast("array<long>")[lang_idx]
    slots = [
        F.pmod(F.shiftright("ngram", PROBE_BITS * n), 2**slot_bits)
        for n in range(NUM_PROBES)
    ]
    bitsets = (
        counts.select(
            lang_idx.alias("language"),
            "ngram",
            (F.col("n") / lang_total).alias("share"),
        )
        .filter(F.col("share") >= min_frequency)
        .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(F.col("share") >= min_ratio * F.col("highest"))
        .select("language", F.explode(F.array(slots)).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
    words[bitsets["language"].to_numpy(), bitsets["word"].to_numpy()] = bitsets[
        "bits"
    ].to_numpy()
    slices = np.zeros(((len(totals) + 7) // 8, 2**slot_bits), np.uint8)
    for language, row in enumerate(words):
        bits = np.unpackbits(row.view(np.uint8), bitorder="little")
        slices[language // 8] |= bits << language % 8
    fill_ratios = np.bitwise_count(words.view(np.uint64)).sum(axis=1) / 2**slot_bits
    return LanguageFilters(tuple(totals), slices, fill_ratios**NUM_PROBES)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction (0 to 1) of n-grams that match that language.

    Full texts are scored in one map-only pass. Ties go to the language with the most training data.
    Null texts and texts without letters get "und" and 0, as do all texts if `filters` is empty.
    """
    lang_codes = np.array([*filters.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> Columns:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        scores = np.column_stack(
            (filters.coverage(texts), np.where(has_letter, -np.inf, np.inf))
        )
        return (
            lang_codes[scores.argmax(axis=1)],
            np.clip(scores.max(axis=1), 0, 1) * has_letter,
        )

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double", limit=SCORING_CHUNK_BYTES
    )
