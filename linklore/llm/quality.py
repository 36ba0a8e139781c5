"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, 1989)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, col

from linklore.llm import arrays
from linklore.llm.labels import get_valid_labels
from linklore.llm.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from linklore.plans.materialize import materialize, scratch_scope

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "alphabetic_words",
    "symbol_words",
    "upper_case_words",
    "capitalised_words",
    "short_words",
    "sentence_ends",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "commonest_word",
)
PUNCTUATION = ".,;:?'\"()«»“”‘’"
SHORT_WORD_CHARS = 3
# Added to every variance, scaled by the pooled variance, so constant features don't make the covariance singular.
RIDGE = 1e-3


class Gaussian(NamedTuple):
    """Distribution of one class. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute each feature vector's log-density, up to a constant, from its Mahalanobis distance."""
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_distances / 2


class QualityModel(NamedTuple):
    """Prior log-odds of good quality, plus the (poor, good) distributions if both classes had examples."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each feature vector."""
        if self.classes is None:
            return arrays.logistic(np.full(len(features), self.prior))
        poor, good = self.classes
        return arrays.logistic(
            self.prior + good.log_density(features) - poor.log_density(features)
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, pooling: float = 0.6, shrinkage: float = 0.01
) -> QualityModel:
    """Fit a model on all documents that ``labels`` marks as good (``label`` 1) or poor (0).

    Each class covariance is blended with the pooled covariance using weight ``pooling``, then shrunk
    towards its own diagonal using weight ``shrinkage``. Only sums and sums of products are collected to
    the driver. Null and conflicting labels are ignored, and duplicate document rows are each counted.
    """
    with scratch_scope(docs.sparkSession):
        # Materialize so the join is planned with accurate sizes for both sides and can split skewed keys.
        valid_labels = materialize(get_valid_labels(labels)).df
        features_df = docs.select(
            doc_id().alias("doc_id"), _build_features_column().alias("point")
        )
        moment_rows = _compute_class_moments(
            features_df.join(valid_labels, "doc_id")
        ).collect()
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for label, i, j, total in moment_rows:
        moments[label, i, j] = moments[label, j, i] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality. Requires no shuffle.

    The score depends only on the text. Null texts and texts with no words score 0. If either class had
    no training examples, all other texts get the smoothed fraction of good examples.
    """

    def score_slice(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            np.where(features[:, 0] > 0, model.probabilities(features), 0.0)
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(texts, score_slice)

    return unwrap_rows(
        wrap_rows(docs, score=arrow_udf(score_batch, "double")(text_or_empty())),
        score=col("score"),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURE_NAMES`` order.

    Sizes get a log transform and proportions an arcsine square root transform. Both bring the features
    closer to the normal distribution that the model assumes.
    """
    words = arrays.split_words(texts)
    doc_indices = words.owners
    codes = words.codes.astype(np.int64)
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION)

    def mean_per_word(
        values: np.ndarray, indices: np.ndarray = doc_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, n_texts) / n_words

    def mean_from_vocab(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_word(vocab_values.to_numpy(zero_copy_only=False)[codes])

    doc_word_keys, term_counts = np.unique(
        (doc_indices << 32) | codes, return_counts=True
    )
    max_term_counts = np.ones(n_texts, np.int64)
    np.maximum.at(max_term_counts, doc_word_keys >> 32, term_counts)
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    bigram_keys = arrays.mix64(
        ((codes[bigram_starts] << 32) | codes[bigram_starts + 1]).view(np.uint64)
    )
    bigram_keys = np.sort(
        (doc_indices[bigram_starts] << 40) | (bigram_keys >> 24).view(np.int64)
    )
    sizes = [
        words.counts,
        mean_from_vocab(pc.utf8_length(words.vocabulary)),
        words.counts / (pc.count_substring(texts.fill_null(""), "\n").to_numpy() + 1),
    ]
    proportions = [
        mean_from_vocab(pc.utf8_is_alpha(trimmed)),
        mean_from_vocab(
            pc.match_substring_regex(trimmed, r"[^\pL\pN\pM]{2}$|^[^\pL\pN]+$")
        ),
        mean_from_vocab(
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
        ),
        mean_from_vocab(pc.utf8_is_title(trimmed)),
        mean_from_vocab(
            pc.and_(
                pc.utf8_is_alpha(trimmed),
                pc.less_equal(pc.utf8_length(trimmed), SHORT_WORD_CHARS),
            )
        ),
        mean_from_vocab(pc.ends_with(words.vocabulary, ".")),
        mean_per_word(
            codes[bigram_starts] == codes[bigram_starts + 1], doc_indices[bigram_starts]
        ),
        mean_per_word(term_counts - 1, doc_word_keys >> 32),
        mean_per_word(~arrays.run_start_mask(bigram_keys), bigram_keys >> 40),
        (max_term_counts - 1) / n_words,
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(proportions))]).T


def _build_features_column() -> Column:
    def featurize_slice(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            extract_text_features(texts).ravel(),
            np.full(len(texts), len(FEATURE_NAMES)),
        )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(texts, featurize_slice)

    return arrow_udf(featurize_batch, "array<double>")(text_or_empty())


def _compute_class_moments(examples: DataFrame) -> DataFrame:
    """Sum the pairwise products of ``(1, *point)`` per class, which also gives the count and feature sums.

    Aggregating in Python would need a second worker in each feature extraction task. Executors reuse
    their workers, so worker memory would then double for every later job.
    """
    augmented_df = examples.select("label", array_prepend("point", 1.0).alias("point"))
    # With an inner explode, Spark would recompute every feature vector just to check that it is non-empty.
    return (
        augmented_df.selectExpr("label", "point", "posexplode_outer(point) AS (i, x)")
        .selectExpr("label", "i", "x", "posexplode_outer(point) AS (j, y)")
        .filter("i <= j")
        .groupBy("label", "i", "j")
        .agg(F.sum(col("x") * col("y")))
    )


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior, None)
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    ridge = np.diag(RIDGE * (np.diag(pooled_cov) + RIDGE))
    classes = []
    for mean, class_cov in zip(means, covariances, strict=True):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrunk_cov = (
            (1 - shrinkage) * blended_cov
            + shrinkage * np.diag(np.diag(blended_cov))
            + ridge
        )
        classes.append(Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov))))
    return QualityModel(prior, tuple(classes))
