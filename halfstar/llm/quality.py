"""Document quality classification with regularized quadratic discriminant analysis on text features (Friedman, 1989).

Each class is modelled as a Gaussian with its own covariance. This suits the task because high-quality text clusters
tightly in feature space, while low-quality text deviates from it in many directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from halfstar.llm.arrays import parent_indices, split_words, to_bytes, translate
from halfstar.llm.tasks import Columns, with_text_columns, map_batches
from halfstar.operators.joins import lookup_join
from halfstar.operators.sizing import repartition_to_cores
from halfstar.storage.scratch import materialize

SHRINKAGE = 0.1
POOLING = 0.05

# Lengths are log-transformed and ratios are arcsine-square-root-transformed to make both closer to normal.
LENGTH_FEATURES = ("words", "characters per word", "words per line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "sentence punctuation",
    "other symbols",
    "white space",
    "short words",
    "repeated words",
    "the most frequent word",
    "repeated word triples",
)
N_FEATURES = len(LENGTH_FEATURES) + len(RATIO_FEATURES)

_SHORT_WORD_CHARS = 3
_MIN_VARIANCE = 1e-6
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE, _LINE_BREAK, _CONTINUATION = (
    _KINDS
) = range(8)


def _classify_byte(byte: bytes) -> int:
    if not byte.isascii():
        return _CONTINUATION if byte < b"\xc0" else _LETTER
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _CAPITAL if byte.isupper() else _LETTER
    if byte.isspace():
        return _LINE_BREAK if byte == b"\n" else _SPACE
    return _PUNCTUATION if byte in b".,;:'\"()-" else _SYMBOL


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


@dataclass(frozen=True)
class Gaussian:
    """Per-class parameters: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(det(covariance)))."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Create a Gaussian, precomputing the Cholesky factorization used for scoring."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            float(np.log(prior) - np.log(cholesky.diagonal()).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's prior-weighted log density, up to a constant, from its squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.inverse_factor.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier with one Gaussian per class: `bad` (label 0) and `good` (label 1)."""

    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row, or 0 if the text has no words."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds)) * (features[:, 0] != 0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score` (probability of label 1) and `predicted` (1 if `score` >= 0.5) from the `statistics` column."""

        def predict_proba(features: pa.Array) -> pa.Array:
            return pa.array(self.probability(_to_feature_matrix(features)))

        scored_df = df.withColumn(
            "score", arrow_udf(predict_proba, "double")("statistics")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add a `statistics` column with the transformed `LENGTH_FEATURES` and `RATIO_FEATURES` of the full text.

    Null or empty text yields all zeros.
    """
    return with_text_columns(
        repartition_to_cores(docs), _extract_features, "statistics array<double>"
    )


def fit_quality_model(
    train_df: DataFrame, shrinkage: float = SHRINKAGE, pooling: float = POOLING
) -> QualityModel:
    """Fit the model on the `statistics` of rows whose `quality` is 0 or 1, aggregating moments in a single pass.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the pooled variances by
    `shrinkage`, which keeps it invertible. If either class has no examples, scores fall back to the smoothed prior
    of label 1.
    """
    labelled_df = train_df.filter("quality IN (0, 1)").select("quality", "statistics")
    moment_rows = (
        map_batches(labelled_df, _compute_moments, "cell int, moment double")
        .groupBy("cell")
        .sum("moment")
        .collect()
    )
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for flat_index, moment in moment_rows:
        moments.flat[flat_index] = moment

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(N_FEATURES), np.eye(N_FEATURES), prior)
                for prior in priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    covariances = (1 - shrinkage) * ((1 - pooling) * class_covs + pooling * pooled_cov)
    covariances += np.diag(shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE)
    return QualityModel(*map(Gaussian.of, means, covariances, priors))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels.quality`, joined on `doc_id`, and return `doc_id`, `score` and `predicted` per row of `docs`.

    Texts are read once, and a document's score depends only on its text. Null, empty or blank text scores 0.
    Null labels and labels with no matching document are ignored, duplicate labels count once, and a document with
    both labels counts towards both classes. Duplicate documents are each scored, extra columns are ignored, and empty
    input gives empty output. Texts are never truncated; processing one takes about 20 times its size in memory.
    """
    features_df = materialize(
        with_quality_features(docs.select("doc_id", "text")).drop("text")
    )
    train_df = lookup_join(
        features_df, labels.select("doc_id", "quality").distinct(), "doc_id", "inner"
    )
    return fit_quality_model(train_df).score(features_df).drop("statistics")


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Accumulate the Gram matrix (X^T X) of each class, with a constant 1 prepended to the features."""
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield {"cell": np.arange(moments.size), "moment": moments.ravel()}


def _extract_features(texts: pa.Array) -> Columns:
    data, offsets = to_bytes(texts)
    bin_indices = parent_indices(np.diff(offsets)) * len(_KINDS) + translate(
        data, _BYTE_CLASSES
    )
    byte_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    n_chars = np.diff(offsets) - byte_counts[_CONTINUATION]
    n_whitespace = byte_counts[_SPACE] + byte_counts[_LINE_BREAK]

    words, text_indices = split_words(texts)
    words = pc.dictionary_encode(words)
    word_ids = words.indices.to_numpy().astype(np.int64)
    n_words = np.bincount(text_indices, minlength=len(texts))
    is_short = pc.utf8_length(words.dictionary).to_numpy() <= _SHORT_WORD_CHARS
    n_short = np.bincount(text_indices, is_short[word_ids], len(texts))
    n_repeated, n_most_frequent = _count_repeats(word_ids, text_indices, len(texts))
    n_repeated_trigrams, _ = _count_repeats(
        *_trigram_ids(word_ids, text_indices), len(texts)
    )

    lengths = [
        n_words,
        (n_chars - n_whitespace) / np.maximum(n_words, 1),
        n_words / (byte_counts[_LINE_BREAK] + 1),
    ]
    char_ratios = np.array(
        [*byte_counts[[_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]], n_whitespace]
    ) / np.maximum(n_chars, 1)
    word_ratios = np.array(
        [n_short, n_repeated, n_most_frequent, n_repeated_trigrams]
    ) / np.maximum(n_words, 1)
    features = np.vstack(
        [np.log1p(lengths), np.arcsin(np.sqrt(np.vstack([char_ratios, word_ratios])))]
    )
    return {
        "statistics": pa.FixedSizeListArray.from_arrays(features.T.ravel(), N_FEATURES)
    }


def _trigram_ids(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary-encoded id for each word trigram and the index of the text it belongs to."""
    ngram_ids = word_ids
    for next_word_ids in (word_ids[1:], word_ids[2:]):
        ngram_ids = (
            pc.dictionary_encode(pa.array(ngram_ids[:-1] << 32 | next_word_ids))
            .indices.to_numpy()
            .astype(np.int64)
        )
    in_same_text = text_indices[:-2] == text_indices[2:]
    return ngram_ids[in_same_text], text_indices[2:][in_same_text]


def _count_repeats(
    ids: np.ndarray, texts: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of ids that duplicate an earlier one and the count of the most frequent id."""
    unique_keys, counts = np.unique(texts << 32 | ids, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, unique_keys >> 32, counts)
    return np.bincount(unique_keys >> 32, counts - 1, n_texts), max_counts
