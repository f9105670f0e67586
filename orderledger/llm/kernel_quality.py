"""A quality classifier: Gaussian-kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-size dot product. Each partition
accumulates its own normal equations, so all labelled rows are used and only one small matrix per fold is collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.arrays import from_matrix, to_matrix
from orderledger.llm.batches import select_id_and_text, map_batches, with_text_columns
from orderledger.llm.fitting import fit_isotonic
from orderledger.llm.labels import hash_split, get_valid_labels
from orderledger.llm.text_statistics import N_STATISTICS, TextCounts
from orderledger.operators.groups import broadcast_if_small

_NUM_FOLDS = 5
_ROWS_PER_TASK = 200_000
# Floor the standard deviation so that near-constant statistics don't amplify small differences into large distances.
_MIN_STD = 0.05
_MAX_Z_SCORE = 6
_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class FourierFeatureMap:
    """Standardises statistics and maps them to features whose dot product approximates a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatureMap:
        return cls(
            mean,
            std,
            np.random.default_rng(seed).normal(
                0, 1 / bandwidth, (len(mean), n_features // 2)
            ),
        )

    @property
    def n_features(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(
            2 / self.n_features
        )


@dataclass(frozen=True)
class KernelClassifier:
    """Ridge model with an isotonic calibration curve (``knots``, ``levels``) that maps scores to probabilities."""

    fourier: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        scores = self.fourier(TextCounts.of(texts).statistics()) @ self.weights
        # Round because the floating-point error of a matrix product depends on how rows are batched.
        return np.interp(scores, self.knots, self.levels).round(6)


def fit_kernel_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    n_features: int = 384,
    bandwidth: float = 5.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> KernelClassifier:
    """Train a classifier on the text of all labelled documents to predict the probability that ``label`` is 1.

    ``bandwidth`` is the kernel width in standard deviations. Calibration is fitted on out-of-fold ridge scores.
    Null and conflicting labels are dropped, and documents are not deduplicated. With no labels, every probability
    is 0.5; with a single class, every text is assigned to that class.
    """
    with scratch.short_lived(docs.sparkSession):
        train_df = _compute_labelled_statistics(docs, labels, label)
        columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
        moments = (
            F.array(*(F.zeroifnull(agg_func(column)) for column in columns))
            for agg_func in (F.avg, F.stddev_pop)
        )
        n_rows, base_rate, mean, std = train_df.agg(
            F.count("*"), F.avg("label"), *moments
        ).first()
        feature_map = FourierFeatureMap.draw(
            np.array(mean), np.maximum(std, _MIN_STD), n_features, bandwidth, seed
        )
        if not n_rows:
            return KernelClassifier(
                feature_map,
                np.zeros(feature_map.n_features),
                np.zeros(1),
                np.full(1, 0.5),
            )

        # A task emits a full Gram matrix for every fold it sees, so give each partition many rows from a single fold.
        tasks_per_fold = n_rows // (_NUM_FOLDS * _ROWS_PER_TASK) + 1
        partitioned_df = train_df.repartitionById(
            _NUM_FOLDS * tasks_per_fold,
            F.col("fold") * tasks_per_fold + hash_split(tasks_per_fold, "task"),
        )
        fold_grams = _build_normal_equations(partitioned_df, feature_map, base_rate)
        total_gram = fold_grams.sum(axis=0)
        cv_weights = np.array(
            [_solve_ridge(total_gram - fold_gram, penalty) for fold_gram in fold_grams]
        )
        return KernelClassifier(
            feature_map,
            _solve_ridge(total_gram, penalty),
            *_fit_calibration(partitioned_df, feature_map, cv_weights),
        )


def score_kernel_quality(
    docs: DataFrame, model: KernelClassifier, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Texts are scored without truncation or a shuffle. Null text is scored as empty text, whose statistics are all 0.
    Duplicate rows are preserved. Other columns pass through unless an output column of the same name overwrites
    them. Empty input returns an empty DataFrame.
    """
    scored_df = with_text_columns(
        docs, lambda texts: (model.probabilities(texts),), "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_labelled_statistics(
    docs: DataFrame, labels: DataFrame, label: str
) -> DataFrame:
    def compute_statistics(texts: pa.Array) -> Sequence:
        return (from_matrix(TextCounts.of(texts).statistics()),)

    labelled_df = select_id_and_text(docs).join(
        broadcast_if_small(scratch.materialize(get_valid_labels(labels, label))),
        "doc_id",
    )
    statistics_df = with_text_columns(
        labelled_df, compute_statistics, "statistics array<double>"
    )
    return scratch.materialize(
        statistics_df.drop("text").withColumn("fold", hash_split(_NUM_FOLDS, "fold"))
    )


def _build_normal_equations(
    df: DataFrame, feature_map: FourierFeatureMap, base_rate: float
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, augmented with the centred label as the last column."""
    size = feature_map.n_features + 1

    def accumulate_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        grams: dict[int, np.ndarray] = {}
        for batch in batches:
            features = feature_map(to_matrix(batch["statistics"], N_STATISTICS))
            augmented = np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds).tolist():
                fold_rows = augmented[folds == fold]
                grams[fold] = grams.get(fold, 0) + fold_rows.T @ fold_rows
        upper_indices = np.ravel_multi_index(np.triu_indices(size), (size, size))
        for fold, gram in grams.items():
            yield fold * size * size + upper_indices, gram.ravel()[upper_indices]

    cells_df = (
        map_batches(df, accumulate_grams, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sums = cells_df.toArrow()
    upper_triangles = np.zeros((_NUM_FOLDS, size, size))
    upper_triangles.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper_triangles + np.triu(upper_triangles, 1).transpose(0, 2, 1)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _fit_calibration(
    df: DataFrame, feature_map: FourierFeatureMap, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the labels on out-of-fold scores, binned to a fixed grid."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            features = feature_map(to_matrix(batch["statistics"], N_STATISTICS))
            scores = (features @ cv_weights.T)[
                np.arange(len(features)), batch["fold"].to_numpy()
            ]
            yield np.rint(np.clip(scores, -2, 2) * _BINS_PER_UNIT).astype(
                np.int32
            ), batch["label"]

    bins_df = (
        map_batches(df, bin_scores, "bin int, label int")
        .groupBy("bin")
        .agg(F.sum("label"), F.count("*"))
    )
    bin_ids, positives, counts = np.array(sorted(bins_df.collect())).T
    return bin_ids / _BINS_PER_UNIT, fit_isotonic(positives, counts)
