"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. One-vs-rest
classifiers select the family. One-vs-one classifiers then vote on the language within that family,
so each only has to learn to distinguish two closely related languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import CharNGrams, map_texts, to_struct_array
from ledgerlens.llm.fitting import (
    bottom_k_sample,
    lot,
    get_sampling_threshold,
    sigmoid,
    softmax,
)
from ledgerlens.session import get_shuffle_partitions
from ledgerlens.sources.literals import create_literal_df

UNDETERMINED = "und"
SAMPLE_ROWS = 8_000

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BUCKET_BITS = 13
_NUM_FEATURES = 1 << _BUCKET_BITS
# Training rows are stored as sparse vectors of their non-zero features.
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", np.uint16), ("value", np.float16)])

_SVM_COST = 4.0
_INTERCEPT_FEATURE = 0.1
_MAX_EPOCHS = 100
_TOLERANCE = 0.05
# Maps a decision value of 1 (the margin boundary) to a confidence of 98%.
_LOGIT_SCALE = 4.0


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted n-gram frequencies, with a constant intercept feature in column 0.

    Texts with no letters get an all-zero row.
    """
    ngrams = CharNGrams(texts, np.strings.isalpha)
    row_offsets = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, ngrams.sizes)
    counts = np.zeros((len(texts), _NUM_FEATURES), np.int32)
    for buckets in ngrams.buckets(_NGRAM_LENGTHS, _BUCKET_BITS):
        np.add.at(counts.reshape(-1), row_offsets + buckets, np.int32(1))
    totals = counts[:, 1:].sum(axis=1, dtype=np.float32)
    features = np.sqrt(counts.astype(np.float32) / np.maximum(totals, 1)[:, None])
    features[:, 0] = _INTERCEPT_FEATURE * (totals > 0)
    return features


def _fit_svm(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * _SVM_COST)
    labels = labels.tolist()
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices = rows[i]["feature"].astype(np.intp)
            values = rows[i]["value"].astype("f4")
            gradient = (
                labels[i] * float(values @ weights[indices]) - 1 + ridge * duals[i]
            )
            if gradient < 0 or duals[i]:
                delta = max(-duals[i], -gradient / (float(values @ values) + ridge))
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages with its one-vs-rest and one-vs-one classifier weights."""

    languages: Sequence[str]
    weights: np.ndarray
    pair_weights: Sequence[np.ndarray]

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and its lowest pairwise confidence."""
        num_languages = len(self.languages)
        pair_probs = np.ones((len(features), num_languages, num_languages))
        for (i, j), weights in zip(
            combinations(range(num_languages), 2), self.pair_weights
        ):
            pair_probs[:, i, j] = sigmoid(_LOGIT_SCALE * np.vecdot(features, weights))
            pair_probs[:, j, i] = 1 - pair_probs[:, i, j]
        min_probs = pair_probs.min(axis=2)
        winners = ((pair_probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return (
            np.array(self.languages, object)[winners],
            min_probs[np.arange(len(winners)), winners],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier, with classifiers for each family seen in training."""

    families: Sequence[LanguageFamily]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict ``(lang, score)`` for each text.

        Returns ``und`` with a score of 0 if the text has no letters or the model is empty.
        """
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            decision_values = [
                np.vecdot(features, family.weights) for family in self.families
            ]
            family_probs = softmax(_LOGIT_SCALE / 2 * np.column_stack(decision_values))
            for family_index, family in enumerate(self.families):
                in_family = (family_probs.argmax(axis=1) == family_index) & (
                    features[:, 0] > 0
                )
                langs[in_family], confidence = family.vote(features[in_family])
                scores[in_family] = family_probs[in_family, family_index] * confidence
        return to_struct_array(lang=pa.array(langs, pa.string()), score=scores)

    def identify(self, text: Column | str = "text") -> Column:
        """Apply ``predict`` to a column of full texts, returning a struct; null counts as empty."""
        return map_texts(self.predict, text, "struct<lang string, score double>")


def _stratified_sample(
    docs: DataFrame, sample_rows: int
) -> tuple[DataFrame, list[str]]:
    """Sample up to an equal quota of distinct texts per language.

    Returns the sample and a sorted list of the languages in it.
    """
    labelled_df = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    counts = dict(labelled_df.groupBy("lang").count().take(sample_rows + 1))
    if len(counts) > sample_rows:
        raise ValueError(
            f"a sample of {sample_rows} rows cannot cover so many languages"
        )
    quota = sample_rows // max(1, len(counts))
    thresholds = [
        (lang, get_sampling_threshold(quota, count)) for lang, count in counts.items()
    ]
    thresholds = F.broadcast(
        create_literal_df(docs.sparkSession, thresholds, "lang string, share double")
    )
    candidates_df = (
        labelled_df.select("*", lot("text"))
        .join(thresholds, "lang")
        .filter("lot < share")
    )
    sample_df = bottom_k_sample(
        candidates_df.filter(F.col("text").rlike(r"\p{L}")), quota, ["lang"]
    )
    return sample_df, sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )


def _iter_binary_tasks(groups: Sequence[Sequence[str]]) -> Iterator[dict[str, int]]:
    """Yield a mapping from language to label (+1 or -1) for each binary classifier.

    The order matches ``LanguageFamily``: each family's one-vs-rest task, then its pairwise tasks.
    """
    for group in groups:
        yield {lang: 1 if other is group else -1 for other in groups for lang in other}
        yield from (
            {positive: 1, negative: -1} for positive, negative in combinations(group, 2)
        )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    rows = (
        np.rec.fromarrays([*row.nonzero(), row[row > 0]], _SPARSE_ENTRY_DTYPE)
        for row in _extract_features(texts)
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _fit_binary_task(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["order"]).tolist()
    features = [
        np.frombuffer(rows["features"][i].as_buffer(), _SPARSE_ENTRY_DTYPE)
        for i in order
    ]
    weights = _fit_svm(features, np.array(rows["sign"])[order])
    return pa.table({"contest": rows["contest"][:1], "weights": [weights.tobytes()]})


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Train a language identifier on the full text of up to ``sample_rows`` ``(text, lang)`` rows.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count once. Each binary
    classifier is fitted in its own task, on the sampled rows for its languages.
    """
    spark, (sample_df, languages) = docs.sparkSession, _stratified_sample(
        docs, sample_rows
    )
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in languages:
        langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    groups = list(langs_by_family.values())

    task_labels = [
        (i, *lang_label)
        for i, task in enumerate(_iter_binary_tasks(groups))
        for lang_label in task.items()
    ]
    task_labels = F.broadcast(
        create_literal_df(spark, task_labels, "contest int, lang string, sign int")
    )
    features = map_texts(_extract_packed_features, "text", "binary").alias("features")
    weights_df = (
        sample_df.select("lang", F.xxhash64("lot", "lang").alias("order"), features)
        .join(task_labels, "lang")
        .repartitionById(get_shuffle_partitions(spark), "contest")
        .groupBy("contest")
        .applyInArrow(_fit_binary_task, "contest int, weights binary")
    )
    svm_weights = (
        np.frombuffer(row.weights, np.float32) for row in sorted(weights_df.collect())
    )
    return LanguageModel(
        [
            LanguageFamily(
                group,
                next(svm_weights),
                [next(svm_weights) for _ in combinations(group, 2)],
            )
            for group in groups
        ]
    )
