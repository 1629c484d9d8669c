"""Logistic regression on hashed n-grams, calibrated on a holdout set.

Training examples are hash-partitioned into shards of a few megabytes. Each task trains on its shard
to convergence and the weights are averaged (Zinkevich et al., 2010), so training takes one job.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from dimlake.llm.quality.features import N_FEATURES, compute_margins, sparse_vectors
from dimlake.llm.quality.rules import Rules
from dimlake.llm.support.documents import doc_id, make_text_udf, sanitize_text
from dimlake.llm.support.sampling import bounded_sample
from dimlake.llm.support.words import Words
from dimlake.workspace import scratch

MAX_LABELLED_ROWS = 10_000

_CALIBRATION_SHARE = 4
_MIN_ROWS_PER_CLASS = 10
_SHARD_BYTES = 2 * 2**20
_EPOCHS = 20
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Heuristic rules and calibrated weights for the probability that a text is high quality."""

    rules: Rules
    weights: np.ndarray = field(repr=False)
    intercept: float

    def probabilities(self, words: Words) -> np.ndarray:
        return _sigmoid(compute_margins(words, self.weights) + self.intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: Rules = Rules(),
    max_rows: int = MAX_LABELLED_ROWS,
) -> QualityModel:
    """Train a model on up to ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled by a hash of their id, and a quarter are held out for Platt scaling. If
    either split has fewer than ten examples of a class, the full sample is used for both training
    and calibration.

    Null ids, other label values and ids with conflicting labels are ignored. If an id has several
    texts, the lexicographically smallest is used. If either class is missing, the model predicts a
    constant: the smoothed fraction of positive examples, or 0.5 if there are no examples at all.
    """
    docs = docs.select(doc_id(), sanitize_text().alias("text"))
    valid_labels = (
        labels.filter(col("quality").cast("double").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg(col("quality").cast("double")).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with scratch(docs.sparkSession, "quality") as materialize:
        sample = broadcast(
            bounded_sample(materialize(valid_labels), "doc_id", max_rows)
        )
        examples = materialize(
            docs.join(sample, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn(
                "held_out", pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0
            )
        )
        return _fit(examples, rules)


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate scores into probabilities (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope stays finite even for separable classes.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - probs), rcond=None)[0]
        while loss(params + step) >= loss(params) and np.abs(step).max() > 1e-9:
            step /= 2
        params += step
    return float(params[0]), float(params[1])


def _fit(examples: DataFrame, rules: Rules) -> QualityModel:
    counts = np.zeros((2, 2), int)
    sizes = np.zeros((2, 2), int)
    stats = examples.groupBy("held_out", "label").agg(
        F.count("*"), F.sum(octet_length("text"))
    )
    for held_out, label, count, size in stats.collect():
        counts[int(held_out), int(label)], sizes[int(held_out), int(label)] = (
            count,
            size,
        )
    n_neg, n_pos = counts.sum(axis=0)
    weights = np.zeros(N_FEATURES, np.float32)
    if not (n_neg and n_pos):
        return QualityModel(rules, weights, math.log((n_pos + 1) / (n_neg + 1)))

    train_df = calibration_df = examples
    if counts.min() >= _MIN_ROWS_PER_CLASS:
        train_df = examples.filter("NOT held_out")
        calibration_df = examples.filter("held_out")
    n_shards = int(sizes[0].sum()) // _SHARD_BYTES + 1
    avg_weights = (
        train_df.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()

    score_udf = make_text_udf(
        lambda texts: pa.array(compute_margins(Words(texts), weights)), "double"
    )
    scored = calibration_df.select(score_udf("text").alias("score"), "label").toArrow()
    slope, intercept = platt_scaling(
        scored["score"].to_numpy(), scored["label"].to_numpy()
    )
    return QualityModel(rules, weights * np.float32(slope), intercept)


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Minimise the L2-regularised log loss by dual coordinate ascent, in a deterministic order."""
    examples = examples.sort_by("doc_id")
    vectors = sparse_vectors(Words(examples["text"].combine_chunks()))
    labels = examples["label"].to_numpy()
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(labels))
    for epoch in range(_EPOCHS):
        for row in np.random.default_rng(epoch).permutation(len(labels)):
            features, values = vectors[row]
            residual = labels[row] - _sigmoid(weights[features] @ values) - duals[row]
            step = residual / (_L2_PENALTY + values @ values / 4)
            duals[row] += step * _L2_PENALTY
            weights[features] += step * values
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
