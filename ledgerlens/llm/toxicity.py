"""fastText-style toxicity classifier: mean-pooled subword embeddings and a linear softmax layer.

Each text is represented as a bag of the character n-grams of its words, so an unseen misspelling
still shares most of its embeddings with the correct spelling (Joulin et al., "Bag of tricks for
efficient text classification", 2017). The embeddings and softmax layer are trained jointly on a
bounded sample. Only n-grams strongly associated with one class in that sample get an embedding; the
rest are treated as zero vectors, which prevents overfitting when there are only a few hundred labels.

Mean pooling over a long text would dilute an abusive paragraph, so each passage is also scored
separately. The final score is the maximum of the full-text score and the passage scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import (
    CharNGrams,
    to_list_array,
    map_texts,
    to_struct_array,
    slices,
)
from ledgerlens.llm.fitting import Adam, bounded_sample, bottom_k_sample, lot, softmax

SAMPLE_ROWS = 10_000
VOCABULARY_SIZE = 2_048
TOXICITY_THRESHOLD = 0.5
PASSAGE_CHARS = 2_000

_NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 22
# Shorter texts are padded with zero vectors so that a single n-gram cannot dominate the score.
_MIN_NGRAMS = 800

# Select an n-gram if the absolute log ratio of its class rates reaches this value at p < 0.001.
_MIN_CLASS_ASSOCIATION = 1.5
_MIN_G_STATISTIC = 10.83
_PRIOR_COUNT = 5

_EMBEDDING_DIM = 8
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.03
_EMBEDDING_DECAY = 1e-4
_OUTPUT_DECAY = 1e-3
# Each embedding is scaled by this factor times its n-gram's class association, because it is
# averaged with hundreds of others.
_EMBEDDING_SCALE = 250


def _mean_pool(sums: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
    return sums / np.maximum(ngram_counts, _MIN_NGRAMS)[:, None]


def _split_passages(
    ngrams: CharNGrams, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into segments and return each segment's text index and start offset.

    Segments have at least ``min_chars`` characters; a shorter text forms a single segment.
    """
    segment_counts = np.maximum(ngrams.sizes // min_chars, 1)
    text_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    positions = (
        np.arange(len(text_ids))
        - (np.cumsum(segment_counts) - segment_counts)[text_ids]
    )
    return (
        text_ids,
        ngrams.starts[text_ids]
        + ngrams.sizes[text_ids] * positions // segment_counts[text_ids],
    )


@dataclass(frozen=True)
class SubwordVocabulary:
    """Hash buckets of the n-grams that have an embedding, ordered by embedding index."""

    buckets: np.ndarray

    def find(self, ngrams: CharNGrams, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the segment and subword index of each match, and the n-gram count per segment."""
        segment_ids = []
        subword_ids = []
        ngram_counts = np.zeros(len(starts))
        for buckets in ngrams.buckets(_NGRAM_LENGTHS, _BUCKET_BITS):
            match_offsets = np.flatnonzero(self._is_known.take(buckets))
            segment_ids.append(np.searchsorted(starts, match_offsets, "right") - 1)
            subword_ids.append(np.searchsorted(self.buckets, buckets[match_offsets]))
            ngram_counts += np.add.reduceat(buckets > 0, starts, dtype=np.int32)
        return np.concatenate(segment_ids), np.concatenate(subword_ids), ngram_counts

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-subword matrix of frequencies relative to each text's n-gram count."""
        ngrams = CharNGrams(texts, np.strings.isalnum)
        text_ids, subword_ids, ngram_counts = self.find(ngrams, ngrams.starts)
        subword_counts = np.zeros((len(texts), len(self.buckets)))
        np.add.at(subword_counts, (text_ids, subword_ids), 1.0)
        return _mean_pool(subword_counts, ngram_counts)

    @cached_property
    def _is_known(self) -> np.ndarray:
        in_vocabulary = np.zeros(1 << _BUCKET_BITS, bool)
        in_vocabulary[self.buckets] = True
        return in_vocabulary


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a linear layer that maps their mean to two logits."""

    subwords: SubwordVocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(
        self, texts: pa.Array, passage_chars: int = PASSAGE_CHARS
    ) -> pa.Array:
        """Return each text's toxicity probability; a text with no words is scored on bias alone.

        Passages have at least ``passage_chars`` characters, overlap by half and cover the text.
        """
        ngrams = CharNGrams(texts, np.strings.isalnum)
        text_ids, starts = _split_passages(ngrams, ceil(passage_chars / 2))
        segment_ids, subword_ids, ngram_counts = self.subwords.find(ngrams, starts)
        sums = np.zeros((len(starts), _EMBEDDING_DIM))
        np.add.at(sums, segment_ids, self.embeddings[subword_ids])

        first_segments = np.searchsorted(starts, ngrams.starts)
        scores = self._classify(
            np.add.reduceat(sums, first_segments),
            np.add.reduceat(ngram_counts, first_segments),
        )
        left = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        passage_scores = self._classify(
            sums[left] + sums[left + 1], ngram_counts[left] + ngram_counts[left + 1]
        )
        np.maximum.at(scores, text_ids[left], passage_scores)
        return pa.array(scores.round(12))

    def score(
        self, text: Column | str = "text", passage_chars: int = PASSAGE_CHARS
    ) -> Column:
        """Return a column applying ``probabilities`` to full texts, treating null as empty."""
        if passage_chars < 1:
            raise ValueError("a passage has at least one character")
        return map_texts(
            partial(self.probabilities, passage_chars=passage_chars), text, "double"
        )

    def _classify(self, sums: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return softmax(_mean_pool(sums, ngram_counts) @ self.output + self.bias)[:, 1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
    for batch in batches:
        for label, class_counts in enumerate(counts):
            for texts in slices(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            ):
                ngrams = CharNGrams(texts, np.strings.isalnum)
                for buckets in ngrams.buckets(_NGRAM_LENGTHS, _BUCKET_BITS):
                    np.add.at(class_counts, buckets, 1)
    seen = 1 + np.flatnonzero(counts[:, 1:].any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_discriminative_subwords(
    sample: DataFrame, vocabulary_size: int
) -> tuple[SubwordVocabulary, np.ndarray]:
    """Select the top n-grams by G-test statistic and return them with their class associations."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "bucket long, clean long, toxic long"
    )
    buckets, *counts = map(
        np.array, partial_counts.groupBy("bucket").sum("clean", "toxic").toArrow()
    )
    counts = np.array(counts, float)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(0)
    association = np.abs(np.subtract(*np.log(counts / class_priors + _PRIOR_COUNT)))
    candidates = np.flatnonzero(
        (association >= _MIN_CLASS_ASSOCIATION) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_indices = candidates[
        np.lexsort((buckets[candidates], -g_statistic[candidates]))
    ][:vocabulary_size]
    sorted_indices = top_indices[np.argsort(buckets[top_indices])]
    return SubwordVocabulary(buckets[sorted_indices]), association[sorted_indices]


def _collect_training_data(
    sample: DataFrame, vocabulary: SubwordVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Collect subword frequencies and labels to the driver in deterministic, content-based order."""

    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        frequencies = vocabulary.shares(texts)
        rows, columns = np.nonzero(frequencies)
        entries = to_struct_array(subword=columns, share=frequencies[rows, columns])
        return to_list_array(entries, np.bincount(rows, minlength=len(texts)))

    features_col = map_texts(
        extract_sparse_features, "text", "array<struct<subword long, share double>>"
    )
    table = (
        sample.select("lot", "toxic", features_col.alias("bag"))
        .toArrow()
        .sort_by("lot")
    )
    sparse_features = table["bag"].combine_chunks()
    columns, values = map(np.array, sparse_features.flatten().flatten())
    features = np.zeros((len(table), len(vocabulary.buckets)), np.float32)
    features[np.array(sparse_features.value_parent_indices()), columns] = values
    return features, np.array(table["toxic"])


def _fit_weights(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, output weights and bias by minimizing L2-regularized cross-entropy."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (features.shape[1], _EMBEDDING_DIM)).astype(
        np.float32
    )
    output_weights = rng.normal(0, 0.3, (_EMBEDDING_DIM, 2)).astype(np.float32)
    bias = np.array([1, -1], np.float32)
    targets = np.eye(2, dtype=np.float32)[labels]
    optimizer = Adam([embeddings, output_weights, bias])
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        pooled = features @ embeddings
        errors = (softmax(pooled @ output_weights + bias) - targets) / len(labels)
        gradients = [
            features.T @ errors @ output_weights.T + _EMBEDDING_DECAY * embeddings,
            pooled.T @ errors + _OUTPUT_DECAY * output_weights,
            errors.sum(axis=0),
        ]
        optimizer.step(gradients, _LEARNING_RATE)
    return embeddings, output_weights, bias


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> ToxicityModel:
    """Train on the full texts of at most ``sample_rows`` rows of ``(doc_id, toxic)`` labels.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Identical labelled
    texts are deduplicated. With no labels, every text scores below the threshold. Counting and
    feature extraction run in Spark; the collected feature matrix is at most ``sample_rows`` by
    ``vocabulary_size``.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, sample_rows))
    labelled_docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(sampled_labels, "doc_id")
    sample = bottom_k_sample(
        labelled_docs.select(lot("text", "toxic"), "text", "toxic"), sample_rows
    )
    vocabulary, association = _select_discriminative_subwords(sample, vocabulary_size)
    features, targets = _collect_training_data(sample, vocabulary)
    feature_scales = (_EMBEDDING_SCALE * association).astype(np.float32)
    features *= feature_scales
    embeddings, output_weights, bias = _fit_weights(features, targets)
    return ToxicityModel(
        vocabulary, embeddings * feature_scales[:, None], output_weights, bias
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(model.score() < threshold)
