"""Multi-label toxicity classification with a chain of linear models.

Each classifier is a logistic regression on a text's word counts and on the probabilities from the
preceding classifiers. During training, those probabilities are out-of-fold predictions, so their
weights reflect how reliable they are on unseen texts. The stem of a long word is an additional
feature, so that inflected forms share signal in languages with few labels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainmood.llm.arrays import HashSet, Ragged, sizes_to_offsets, span_hashes
from chainmood.llm.batches import CHUNK_BYTES, with_computed_columns, split_batch
from chainmood.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from chainmood.llm.training import sample_labelled_texts
from chainmood.llm.words import Words

# Common English words that indicate the abuse category of a toxic text.
CUE_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
}

STEM_BYTES = 7
MIN_ODDS_RATIO = 2
MAX_WORDS_PER_CLASSIFIER = 5_000
SHORT_TEXT_WORDS = 100
SHINGLE_WORDS = 5
RIDGE = 0.1


@dataclass(frozen=True)
class WordCounts:
    """A sparse document-term matrix in COO format, with text `lengths` and vocabulary `size`."""

    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    size: int

    @classmethod
    def of(cls, chunks: Sequence[Ragged], vocabulary: HashSet) -> "WordCounts":
        """Build the matrix from chunks of per-text word hashes."""
        fields, width = [], max(len(vocabulary), 1)
        for chunk, row_offset in zip(
            chunks, sizes_to_offsets([len(chunk) for chunk in chunks])
        ):
            positions, words = vocabulary.find(chunk.values)
            pairs, counts = np.unique(
                chunk.rows_at(positions) * width + words, return_counts=True
            )
            chunk_fields = (
                pairs // width + row_offset,
                pairs % width,
                counts,
                chunk.sizes,
            )
            fields.append([field.astype(np.int32) for field in chunk_fields])
        return cls(*map(np.concatenate, zip(*fields)), len(vocabulary))

    def of_rows(self, row_mask: np.ndarray) -> "WordCounts":
        """Return the counts for the texts selected by `row_mask`."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask, dtype=np.int32) - 1)[self.rows[entry_mask]]
        entries = rows, self.words[entry_mask], self.counts[entry_mask]
        return WordCounts(*entries, self.lengths[row_mask], self.size)

    def design(
        self, word_mask: np.ndarray, previous_scores: np.ndarray
    ) -> DesignMatrix:
        """Build a design matrix of the selected word counts, followed by `previous_scores`.

        Counts are normalized by the square root of the length. Dividing by the full length would
        dilute abuse in long texts, while raw counts would flag them for incidental word matches.
        """
        mask = word_mask[self.words]
        width = int(word_mask.sum())
        scaled = (
            self.counts[mask]
            / np.sqrt(1 + self.lengths / SHORT_TEXT_WORDS)[self.rows[mask]]
        )
        rows, columns = (
            indices.ravel() for indices in np.indices(previous_scores.shape)
        )
        return DesignMatrix(
            np.concatenate((self.rows[mask], rows)),
            np.concatenate(
                ((np.cumsum(word_mask) - 1)[self.words[mask]], width + columns)
            ),
            np.concatenate((scaled, previous_scores.ravel())),
            (len(previous_scores), width + previous_scores.shape[1]),
        )


@dataclass(frozen=True)
class Link:
    """The classifier for one category: a mask of its selected words, and its weights."""

    chosen: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, counts: WordCounts, previous_scores: np.ndarray, labels: np.ndarray
    ) -> "Link":
        """Select predictive words and fit a logistic regression to boolean labels."""
        word_mask = _select_predictive_words(counts, labels)
        return cls(
            word_mask,
            fit_logistic(counts.design(word_mask, previous_scores), labels, RIDGE),
        )

    def predict(self, counts: WordCounts, previous_scores: np.ndarray) -> np.ndarray:
        """Predict the category's probability, given those of the preceding categories."""
        return sigmoid(
            counts.design(self.chosen, previous_scores).margins(self.weights)
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain: a shared vocabulary and one classifier per category, in chain order."""

    vocabulary: HashSet
    links: dict[str, Link]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        counts = WordCounts.of([_hash_words(texts)], self.vocabulary)
        scores = np.empty((len(texts), 0))
        for link in self.links.values():
            scores = np.column_stack((scores, link.predict(counts, scores)))
        return scores


def _hash_words(texts: pa.Array) -> Ragged:
    return Words.folded(texts).hashes_and_stems(STEM_BYTES)


def _select_predictive_words(counts: WordCounts, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose odds ratio most significantly exceeds `MIN_ODDS_RATIO`.

    Words are selected in descending order of likelihood ratio, as long as it exceeds the number of
    words tested divided by the number selected. This keeps the false discovery rate low.
    """
    doc_freq = np.bincount(counts.words, minlength=counts.size)
    positive_freq = np.bincount(
        counts.words[labels[counts.rows]], minlength=counts.size
    )
    min_rate = sigmoid(
        np.log(MIN_ODDS_RATIO * (labels.sum() + 1) / ((~labels).sum() + 1))
    )
    positive_rate = np.clip(positive_freq / np.maximum(doc_freq, 1), min_rate, 1 - 1e-9)
    log_ratio = positive_freq * np.log(positive_rate / min_rate)
    log_ratio += (doc_freq - positive_freq) * np.log(
        (1 - positive_rate) / (1 - min_rate)
    )
    ranked = np.argsort(-log_ratio, kind="stable")[:MAX_WORDS_PER_CLASSIFIER]
    is_significant = log_ratio[ranked] > np.log1p(
        counts.size / np.arange(1, len(ranked) + 1)
    )
    word_mask = np.zeros(counts.size, bool)
    word_mask[ranked[np.logical_and.accumulate(is_significant)]] = True
    return word_mask


def predict_out_of_fold(
    counts: WordCounts, previous_scores: np.ndarray, labels: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each text's probability, excluding its fold from feature selection and fitting."""
    predictions = np.zeros(len(labels))
    for fold in range(folds):
        train_mask = np.arange(len(labels)) % folds != fold
        link = Link.fit(
            counts.of_rows(train_mask), previous_scores[train_mask], labels[train_mask]
        )
        predictions[~train_mask] = link.predict(counts, previous_scores)[~train_mask]
    return predictions


def _hash_sample_chunks(sample: pa.Table) -> list[Ragged]:
    return [
        _hash_words(chunk["text"])
        for batch in sample.to_batches()
        for chunk in split_batch(batch, "text", CHUNK_BYTES)
    ] or [_hash_words(pa.array([], pa.string()))]


def _deduplicate_by_minhash(sample: pa.Table) -> pa.Table:
    """Keep one text per MinHash, so near-duplicates of a toxic text don't bias all its words."""
    keys = []
    for chunk in _hash_sample_chunks(sample):
        starts = chunk.windows(SHINGLE_WORDS)
        shingles = Ragged(
            span_hashes(chunk.values, starts.values, SHINGLE_WORDS), starts.offsets
        )
        for row, count in enumerate(shingles.sizes):
            keys.append(shingles[row].min() if count else chunk[row].sum())
    return sample.take(np.sort(np.unique(keys, return_index=True)[1]))


def _fit_chain(
    sample: pa.Table,
    categories: Sequence[str],
    cue_words: Mapping[str, Sequence[str]],
    folds: int,
) -> ToxicityChain:
    labels = np.array(sample["marks"].to_pylist(), bool).reshape(-1, len(categories))
    is_toxic = labels.any(axis=1)
    chunks = _hash_sample_chunks(sample)

    def contains_any(words: Sequence[str]) -> np.ndarray:
        cue_hashes = HashSet(_hash_words(pa.array(words, pa.string())).values)
        return np.isin(np.arange(len(labels)), WordCounts.of(chunks, cue_hashes).rows)

    targets = {
        category: is_toxic & contains_any(words)
        for category, words in cue_words.items()
    }
    targets |= dict(zip(categories, labels.T))
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    candidates = [
        chunk.values[is_toxic[row + chunk.rows()]]
        for chunk, row in zip(chunks, offsets)
    ]
    vocabulary = HashSet(np.concatenate(candidates))
    counts = WordCounts.of(chunks, vocabulary)

    links, oof_scores = {}, np.empty((len(labels), 0))
    for category, target in targets.items():
        links[category] = Link.fit(counts, oof_scores, target)
        if len(links) < len(targets):
            oof_scores = np.column_stack(
                (oof_scores, predict_out_of_fold(counts, oof_scores, target, folds))
            )
    used = np.any([link.chosen for link in links.values()], axis=0)
    pruned = {
        category: Link(link.chosen[used], link.weights)
        for category, link in links.items()
    }
    return ToxicityChain(HashSet(vocabulary.keys[used]), pruned)


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cue_words: Mapping[str, Sequence[str]] | None = None,
    folds: int = 4,
    max_training_rows: int = 10_000,
    max_training_bytes: int = 32 * 2**20,
) -> ToxicityChain:
    """Fit a classifier for each of `categories`, the 0/1 columns of `labels`, in that order.

    For labels that don't specify the type of abuse, `cue_words` prepends weakly labelled
    categories: a text belongs to one if it has a positive label and contains one of its cue words.

    Training uses a deterministic sample of distinct, untruncated, non-null texts, capped by
    `max_training_rows` and `max_training_bytes`, with near-duplicates removed. If the sample is
    empty, all scores are 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, categories, max_training_rows, max_training_bytes
    )
    examples = _deduplicate_by_minhash(sample.toArrow().sort_by("draw"))
    return _fit_chain(examples, categories, cue_words or {}, folds)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add `<category>_score` per category, and `is_toxic`, true if any score exceeds `threshold`.

    Whole texts are scored in one map-only pass, ignoring case and punctuation. Null and empty
    texts are treated as having no words.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = chain.predict(texts)
        return [*scores.T, (scores > threshold).any(axis=1)]

    fields = [f"`{category}_score` double" for category in chain.links]
    return with_computed_columns(
        docs, score_batch, ", ".join([*fields, "is_toxic boolean"])
    )
