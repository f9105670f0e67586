"""Calibrated logistic regression on hashed n-grams, trained on executors.

Training rows are partitioned into size-bounded shards. Each task fits one shard to convergence and the weights are
averaged (Mann et al., 2009), so training takes one Spark job rather than one per gradient step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.batches import map_batches, cache_per_worker
from orderledger.llm.fitting import log_loss, minimize, fit_platt_scaling, sigmoid
from orderledger.llm.labels import hash_split
from orderledger.llm.ngrams import NgramFeatures, SparseRows

LabelledBlocks = Iterator[tuple[SparseRows, np.ndarray]]

NUM_FOLDS = 3
_SHARD_BYTES = 4 * 2**20
# Weights are summed as fixed-point integers at this resolution, so the model doesn't depend on task order.
_FIXED_POINT_UNIT = 2.0**-30
# Constant feature for the intercept. It is large so that regularization barely affects the intercept.
_INTERCEPT_FEATURE = 3.0


@dataclass(frozen=True)
class NgramClassifier:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        return (
            np.concatenate(
                [block.dot(self.weights) for block in self.features.blocks(texts)]
            )
            + self.intercept
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(texts))


def iter_labelled_blocks(
    batches: Iterator[pa.RecordBatch], features: NgramFeatures
) -> LabelledBlocks:
    """Yield (feature block, labels) pairs from batches with ``text`` and ``label`` columns."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block in features.blocks(batch["text"]):
            yield block, labels[: len(block.buckets)].copy()
            labels = labels[len(block.buckets) :]


def sum_by_bucket(df: DataFrame, size: int) -> np.ndarray:
    """Sum the integer ``value`` by ``bucket`` into a dense array. ``size`` bounds the rows collected to the driver."""
    sums = df.groupBy("bucket").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(size, np.int64)
    dense[sums["bucket"].to_numpy()] = sums["value"].to_numpy()
    return dense


def fit_logistic(
    shards: DataFrame,
    features: NgramFeatures,
    penalty: float,
    feature_scales: np.ndarray | None = None,
) -> NgramClassifier:
    """Fit a model on each partition of ``shards`` with an L2 ``penalty``, and return the average weighted by row count.

    ``feature_scales`` multiplies each bucket's feature and is folded into the returned weights.
    """
    n_buckets = features.n_buckets
    scales = (
        np.ones(n_buckets, np.float32)
        if feature_scales is None
        else feature_scales.astype(np.float32)
    )
    get_scales = cache_per_worker(shards.sparkSession, lambda: scales)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buckets, weights, intercept, n_rows = _fit_shard(
            iter_labelled_blocks(batches, features), get_scales(), penalty
        )
        values = np.rint(
            np.append(weights, [intercept, 1]) * n_rows / _FIXED_POINT_UNIT
        ).astype(np.int64)
        yield np.append(buckets, [n_buckets, n_buckets + 1]), values

    sums = sum_by_bucket(
        map_batches(shards, fit_partition, "bucket int, value long"), n_buckets + 2
    )
    means = sums / max(sums[-1], 1)
    return NgramClassifier(
        features, means[:n_buckets].astype(np.float32), float(means[n_buckets])
    )


def assign_fold() -> Column:
    return hash_split(NUM_FOLDS, "fold")


def fit_calibrated(
    sample: DataFrame,
    fit_fn: Callable[[DataFrame, list[int]], NgramClassifier],
    *,
    refit: bool = False,
) -> NgramClassifier:
    """Fit a classifier with calibrated probabilities. ``fit_fn`` trains a model on the shards of the given folds.

    Each fold is held out once, and Platt scaling is fitted on the out-of-fold margins. The scaling is applied to the
    mean of the per-fold models or, with ``refit``, to a new model trained on all folds. ``sample`` must be bounded
    in size, because the margins are collected to the driver.
    """
    n_bytes = sample.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]

    def get_shard_count(n_folds: int) -> int:
        return n_bytes * n_folds // NUM_FOLDS // _SHARD_BYTES + 1

    def fit_folds(folds: list[int]) -> NgramClassifier:
        n_shards = get_shard_count(len(folds))
        shards = sample.where(assign_fold().isin(folds)).repartitionById(
            n_shards, hash_split(n_shards, "shard")
        )
        return fit_fn(shards.sortWithinPartitions("doc_id"), folds)

    def fit_with_holdout(fold: int) -> tuple[NgramClassifier, pa.Table]:
        model = fit_folds([other for other in range(NUM_FOLDS) if other != fold])
        return (
            model,
            _predict_margins(
                sample.where(assign_fold() == fold).coalesce(
                    get_shard_count(NUM_FOLDS - 1)
                ),
                model,
            ).toArrow(),
        )

    models, tables = zip(
        *scratch.run_concurrently(
            sample.sparkSession,
            *(partial(fit_with_holdout, n) for n in range(NUM_FOLDS)),
        )
    )
    out_of_fold = pa.concat_tables(tables).sort_by("doc_id")
    slope, shift = fit_platt_scaling(
        out_of_fold["margin"].to_numpy(), out_of_fold["label"].to_numpy()
    )
    models = [fit_folds(list(range(NUM_FOLDS)))] if refit else models
    weights = np.mean([model.weights for model in models], axis=0) * np.float32(slope)
    return NgramClassifier(
        models[0].features,
        weights,
        np.mean([model.intercept for model in models]) * slope + shift,
    )


def _predict_margins(df: DataFrame, model: NgramClassifier) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            (batch["doc_id"], batch["label"], model.margins(batch["text"]))
            for batch in batches
        )

    return map_batches(df, score_partition, "doc_id long, label int, margin double")


def _fit_shard(
    blocks: LabelledBlocks, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Fit one shard and return its active buckets, their weights, the intercept and the row count."""
    scaled_blocks = []
    is_active = np.zeros(len(scales), bool)
    for block, labels in blocks:
        values = block.values * scales.take(block.buckets.values)
        scaled = SparseRows(block.buckets.where(values != 0), values[values != 0])
        is_active[scaled.buckets.values] = True
        scaled_blocks.append((scaled, labels))
    buckets = np.flatnonzero(is_active)
    compact_indices = np.cumsum(is_active, dtype=np.int32) - 1
    for block, _ in scaled_blocks:
        block.buckets.values[:] = compact_indices.take(block.buckets.values)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss = penalty * (weights @ weights) / 2
        gradient = penalty * weights
        for block, labels in scaled_blocks:
            loss, errors = log_loss(
                block.dot(weights) + _INTERCEPT_FEATURE * weights[-1], labels
            )
            gradient += block.weighted_sum(errors, len(weights))
            gradient[-1] += _INTERCEPT_FEATURE * errors.sum()
            total_loss += loss
        return total_loss, gradient

    weights = minimize(objective, len(buckets) + 1, steps=60, tolerance=1e-4)
    n_rows = sum(len(labels) for _, labels in scaled_blocks)
    return (
        buckets,
        weights[:-1] * scales[buckets],
        _INTERCEPT_FEATURE * weights[-1],
        n_rows,
    )
