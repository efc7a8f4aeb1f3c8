"""fastText-style quality classifier using learned subword embeddings (Joulin et al., 2016).

Word unigrams, bigrams and character n-grams are hashed into an embedding table. Each document's
embeddings are mean-pooled and passed through a softmax layer to produce class probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.llm.arrays import Ragged, mix64
from chainmood.llm.batches import CHUNK_BYTES, with_computed_columns, split_batch
from chainmood.llm.training import sample_labelled_texts
from chainmood.llm.words import Words

CHAR_NGRAM_ORDERS = (2, 3, 4)
NUM_CLASSES = 2
SCORING_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters: one embedding per hash bucket, plus output-layer weights and biases."""

    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _hash_features(texts: pa.Array, num_buckets: int) -> Iterator[Ragged]:
    """Yield each text's hash buckets, one feature type at a time. Preserves case and symbols."""
    words = Words(texts)
    unigrams = words.hashes()
    bigram_starts = unigrams.windows(2)
    # Hash the difference of a bigram's word hashes so all repeated-word bigrams share an embedding.
    differences = (
        unigrams.values[bigram_starts.values]
        - unigrams.values[bigram_starts.values + 1]
    )
    bigrams = Ragged(mix64(differences), bigram_starts.offsets)
    for hashes in chain([unigrams, bigrams], words.character_ngrams(CHAR_NGRAM_ORDERS)):
        yield Ragged(hashes.values.view(np.int64) & (num_buckets - 1), hashes.offsets)


def _build_feature_bags(
    sample: pa.Table, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their mean-pooling weights."""
    for batch in sample.to_batches():
        for chunk in split_batch(batch, "text", CHUNK_BYTES):
            feature_groups = list(_hash_features(chunk["text"], num_buckets))
            for row in range(len(chunk)):
                buckets = np.concatenate(
                    [group[row] for group in feature_groups], dtype=np.int32
                )
                unique_buckets, counts = np.unique(buckets, return_counts=True)
                yield unique_buckets, (counts / len(buckets)).astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 4_000,
    max_training_bytes: int = 16 * 2**20,
    bucket_bits: int = 18,
    embed_dim: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.05,
    seed: int = 42,
) -> SubwordModel:
    """Train on `labels.quality` using SGD with a learning rate that decays linearly to zero.

    Uses a deterministic sample of distinct, untruncated, non-null texts, capped by
    `max_training_rows` and `max_training_bytes`. If the sample is empty, every text scores 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, ["quality"], max_training_rows, max_training_bytes
    )
    sample = sample.toArrow().sort_by("draw")
    bags = list(_build_feature_bags(sample, 2**bucket_bits))
    targets = [row_labels[0] for row_labels in sample["marks"].to_pylist()]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**bucket_bits, embed_dim), np.float32)
    output_layer = rng.normal(0, embed_dim**-0.5, (embed_dim, NUM_CLASSES)).astype(
        np.float32
    )
    biases = np.zeros(NUM_CLASSES, np.float32)
    training_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(training_order):
        buckets, weights = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        grad = _softmax(doc_embedding @ output_layer + biases)
        grad[targets[example_idx]] -= 1
        grad *= learning_rate * (1 - step / len(training_order))
        # Normalize the update so the document embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output_layer @ grad
        )
        output_layer -= np.outer(doc_embedding, grad)
        biases -= grad
    return SubwordModel(embeddings, output_layer, biases)


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability that quality is 1) and `predicted` (1 if `score >= threshold`).

    Full texts are scored in one map-only pass. Null and empty texts embed as the zero vector.
    """
    # Mean pooling and the output layer are both linear, so tasks only need per-bucket logits.
    logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    biases = model.biases

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        logit_sums = np.zeros((len(texts), NUM_CLASSES))
        counts = np.zeros(len(texts))
        for group in _hash_features(texts, logits.shape[1]):
            logit_sums += np.column_stack(
                [group.sums(row.take(group.values)) for row in logits]
            )
            counts += group.sizes
        return [_softmax(logit_sums / np.maximum(counts, 1)[:, None] + biases)[:, 1]]

    scored = with_computed_columns(
        docs, score_batch, "score double", limit=SCORING_CHUNK_BYTES
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
