"""A quality classifier: a pairwise Bradley-Terry model thresholded at a corpus quantile.

Given two documents, the first is preferred with probability sigmoid(s1 - s2). A strength s is a
sum of piecewise-linear functions of text statistics and hashed word weights, so it is fitted with
logistic loss on the difference of the two feature vectors. All features come from the text alone.
"""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import to_matrix
from tracklake.llm.frames import (
    bounded_sample,
    pack_columns,
    unpack_columns,
    utf8_bytes,
)
from tracklake.operators.joins import lookup_join, matched
from tracklake.scratch import materialize, cleanup_scope, staged

# Byte classes used for ratio features: uppercase letters, digits, prose punctuation and symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION)
BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in byte_class for byte in range(256)]
        for byte_class in (
            string.ascii_uppercase,
            string.digits,
            PROSE_PUNCTUATION,
            SYMBOLS,
        )
    ],
    float,
)
SENTENCE_ENDS = (b".", b"?", b"!", b'"')
SHORT_WORD_BYTES = 3
WORD_BUCKETS = 1024
# Quantization scale for each bucket's log count, chosen so that any count fits in a signed byte.
LEVELS_PER_LOG = 5

KNOT_QUANTILES = (0.002, 0.02, 0.1, 0.5, 0.9, 0.98, 0.998)
NUM_TRAINING_PAIRS = 30_000
RIDGE_PENALTY = 1e-4
NEWTON_STEPS = 50
SOLVER_STEPS = 50
STRENGTH_BINS = 10_000


@dataclass(frozen=True)
class Ranker:
    """A piecewise-linear curve (knots, values) per text statistic and a weight per word bucket."""

    curves: list[tuple[np.ndarray, np.ndarray]]
    word_weights: np.ndarray

    @property
    def spread(self) -> float:
        """Upper bound on the difference between any two strengths."""
        curve_range = sum(np.ptp(values) for _, values in self.curves)
        return float(curve_range + 2 * np.linalg.norm(self.word_weights))

    def strengths(self, stats: np.ndarray, word_scores: np.ndarray) -> np.ndarray:
        """Compute strengths by adding each text statistic's contribution to the word scores."""
        stat_scores = (
            np.interp(column, *curve) for column, curve in zip(stats.T, self.curves)
        )
        return sum(stat_scores, word_scores)

    def strength(self, text: str) -> Column:
        """Return the strength of each full text, treating null as an empty string."""

        @F.arrow_udf("double")
        def strength(texts: pa.Array) -> pa.Array:
            features = (_extract_features(text.as_py()) for text in texts)
            weights = self.word_weights
            rows = np.array(
                [
                    [*stats, (_l2_normalize(log_counts) * weights).sum()]
                    for stats, log_counts in features
                ]
            )
            return pa.array(self.strengths(rows[:, :-1], rows[:, -1]))

        return strength(utf8_bytes(text))


@dataclass(frozen=True)
class Classifier:
    """A ranker and the strength threshold (``cut``) that rejects ``reject_share`` of its corpus."""

    ranker: Ranker
    cut: float
    reject_share: float

    def score(self, strength: Column) -> Column:
        """Return the probability of outranking a document at the threshold; 0.5 or more passes."""
        return (1 + F.tanh((strength - self.cut) / 2)) / 2


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    sample_rows: int = 20_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[Classifier, DataFrame]:
    """Fit a classifier and return it with a DataFrame of each row's id and ``score``.

    ``labels`` has two columns: id and label (1 good, 0 bad). Good/bad training pairs are sampled
    from at most ``sample_rows`` labelled documents. The threshold is the ``reject_share`` quantile
    of all document strengths, defaulting to the fraction of bad documents estimated from the
    labels. Documents with equal strengths always fall on the same side of the threshold.

    Null ids, null labels and ids with conflicting labels are excluded from training, and duplicate
    ids contribute a single text. If either class is missing, every document scores 0.5 and is
    accepted. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    corpus = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    stats, word_features, is_good = _sample_labelled_documents(
        corpus, labels, sample_rows, seed
    )
    if is_good.all() or not is_good.any():
        accept_all = Classifier(
            Ranker([], np.zeros(WORD_BUCKETS)), cut=0.0, reject_share=0.0
        )
        return accept_all, docs.select(id_column, F.lit(0.5).alias("score"))

    rng = np.random.default_rng(seed)
    pairs = (
        rng.choice(np.flatnonzero(mask), NUM_TRAINING_PAIRS)
        for mask in (is_good, ~is_good)
    )
    ranker = fit_ranker(stats, word_features, *pairs)
    scored = materialize(corpus.select("id", ranker.strength("text").alias("strength")))
    bin_centers, counts = _histogram(scored, ranker.spread)
    if reject_share is None:
        train_strengths = ranker.strengths(stats, word_features @ ranker.word_weights)
        reject_share = float(
            np.average(
                _predict_bad_probability(train_strengths, is_good, bin_centers),
                weights=counts,
            )
        )
    classifier = Classifier(
        ranker, _histogram_quantile(bin_centers, counts, reject_share), reject_share
    )
    score = classifier.score(F.col("strength"))
    return classifier, scored.select(F.col("id").alias(id_column), score.alias("score"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, *, text: str = "text", **options: object
) -> DataFrame:
    """Run ``fit_classifier`` with these options and return the accepted rows unchanged.

    Duplicate rows are preserved. Texts are scored twice to avoid shuffling them.
    """
    with cleanup_scope():
        classifier, _ = fit_classifier(docs, labels, text=text, **options)
    score = classifier.score(classifier.ranker.strength(text))
    return unpack_columns(pack_columns(docs, score=score).filter("score >= 0.5"))


def fit_ranker(
    stats: np.ndarray,
    word_features: np.ndarray,
    preferred: np.ndarray,
    rejected: np.ndarray,
) -> Ranker:
    """Fit a ranker on pairs, given as row indices of the preferred and rejected documents."""
    knots = [
        _quantile_knots(column)
        for column in stats[np.concatenate([preferred, rejected])].T
    ]
    features = np.hstack(
        [*map(_ramp_features, stats.T, knots), word_features], dtype=np.float32
    )
    weights = _minimize_logistic_loss(features, preferred, rejected, RIDGE_PENALTY)
    *ramp_weights, word_weights = np.split(
        weights, np.cumsum([len(k) - 1 for k in knots])
    )
    curves = [
        (k, np.concatenate([[0], np.cumsum(w)])) for k, w in zip(knots, ramp_weights)
    ]
    return Ranker(curves, word_weights.astype(np.float32))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample up to ``limit`` documents by id; return text statistics, word features and labels."""

    @F.arrow_udf("measures array<double>, levels array<tinyint>")
    def featurize(texts: pa.Array) -> pa.Array:
        columns = zip(*(_extract_features(text.as_py()) for text in texts))
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["measures", "levels"]
        )

    mean_labels = (
        labels.toDF("id", "label").groupBy("id").agg(F.expr("avg(int(label)) AS label"))
    )
    with staged(
        matched(mean_labels.filter("label IN (0, 1)"), docs, ["id"])
    ) as labelled:
        sampled_labels = F.broadcast(
            bounded_sample(labelled, F.xxhash64(F.lit(seed), "id"), limit)
        )
        texts = (
            lookup_join(docs, sampled_labels, ["id"])
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        featurized = texts.withColumn("described", featurize(utf8_bytes("text")))
        sample = featurized.select("id", "label", "described.*").toArrow().sort_by("id")
    is_good = sample["label"].to_numpy() == 1
    return (
        to_matrix(sample["measures"]),
        _l2_normalize(to_matrix(sample["levels"])),
        is_good,
    )


def _extract_features(text: bytes) -> tuple[list[float], np.ndarray]:
    """Return language-agnostic text statistics and the quantized log count of each word bucket."""
    words = text.split()
    counts = Counter(words)
    hashes = np.fromiter(
        map(zlib.crc32, map(bytes.lower, counts)), np.int64, len(counts)
    )
    buckets = np.bincount(hashes % WORD_BUCKETS, list(counts.values()), WORD_BUCKETS)
    return _compute_text_stats(text, words, counts), (
        LEVELS_PER_LOG * np.log1p(buckets)
    ).astype(np.int8)


def _l2_normalize(log_counts: np.ndarray) -> np.ndarray:
    """Scale each document's log counts to unit L2 norm to control for document length."""
    vectors = log_counts.astype(np.float32)
    vectors /= np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1))[..., None]
    return vectors


def _compute_text_stats(
    text: bytes, words: list[bytes], counts: Counter[bytes]
) -> list[float]:
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    distinct_lines = set(lines)
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *(
            BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        math.log(n_words),
        math.log(n_words / n_lines),
        math.log1p(lengths.sum() / n_words),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / n_words,
        math.log1p(len(counts)) / math.log1p(n_words),
        max(counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(zip(words, words[1:]))) / max(n_words - 1, 1),
        (len(lines) - len(distinct_lines)) / n_lines,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_bytes,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def _quantile_knots(values: np.ndarray) -> np.ndarray:
    return np.unique(np.quantile(values, KNOT_QUANTILES))


def _ramp_features(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Return one feature per pair of adjacent knots, rising linearly from 0 to 1 between them."""
    return ((values[:, None] - knots[:-1]) / np.diff(knots)).clip(0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimize_logistic_loss(
    features: np.ndarray, preferred: np.ndarray, rejected: np.ndarray, ridge: float
) -> np.ndarray:
    """Return weights that minimize L2-regularized pairwise logistic loss via damped Newton steps.

    Pairwise feature differences only appear in matrix-vector products, so are never materialized.
    """

    def margins(weights: np.ndarray) -> np.ndarray:
        strengths = (features @ weights.astype(features.dtype)).astype(float)
        return strengths[preferred] - strengths[rejected]

    def mean_feature_diff(pair_weights: np.ndarray) -> np.ndarray:
        positive, negative = (
            np.bincount(indices, pair_weights, len(features))
            for indices in (preferred, rejected)
        )
        return (
            (positive - negative).astype(features.dtype) @ features / len(pair_weights)
        )

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -margins(weights)).mean() + ridge * weights @ weights / 2

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        return (
            mean_feature_diff(error_prob * (1 - error_prob) * margins(direction))
            + ridge * direction
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        error_prob = _sigmoid(-margins(weights))
        gradient = ridge * weights - mean_feature_diff(error_prob)
        step = _solve_conjugate_gradient(hessian_vector_product, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(SOLVER_STEPS):
        if (residual_norm_sq := residual @ residual) <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _predict_bad_probability(
    train_strengths: np.ndarray, is_good: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Calibrate on the labelled ``train_strengths`` and predict P(bad) for ``strengths``.

    Each labelled document is paired with an all-zero baseline, and is preferred if it is bad.
    """
    features = np.vstack(
        [np.column_stack([train_strengths, np.ones(len(train_strengths))]), np.zeros(2)]
    )
    doc_idx = np.arange(len(train_strengths))
    baseline_idx = len(train_strengths)
    pairs = np.where(is_good, baseline_idx, doc_idx), np.where(
        is_good, doc_idx, baseline_idx
    )
    slope, intercept = _minimize_logistic_loss(
        features, *pairs, RIDGE_PENALTY / len(train_strengths)
    )
    return _sigmoid(slope * strengths + intercept)


def _histogram(
    scored: DataFrame, strength_range: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return centers and counts of non-empty bins; a fixed bin count spans the strength range."""
    bin_width = max(strength_range, 1.0) / STRENGTH_BINS
    bin_idx = F.floor(F.col("strength") / bin_width).alias("bin")
    bins, counts = np.array(sorted(scored.groupBy(bin_idx).count().collect())).T
    return (bins + 0.5) * bin_width, counts


def _histogram_quantile(
    bin_centers: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the threshold between bins whose cumulative fraction is closest to ``quantile``."""
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    midpoints = (bin_centers[:-1] + bin_centers[1:]) / 2
    thresholds = np.concatenate([bin_centers[:1] - 1, midpoints, bin_centers[-1:] + 1])
    return float(thresholds[np.abs(cdf - quantile).argmin()])
