"""Likelihood ratio of two character-level Markov chains: random strings vs ordinary identifiers."""

import math
import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    instr,
    lit,
    split,
    transform,
)

from dimlake.llm.support.expressions import let

# Characters used in keys and tokens. State 0 represents both the start and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

_N_STATES = len(ALPHABET) + 1

# Weight of the uniform distribution mixed into each chain, so no single unseen bigram dominates.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random string vs identifier) for each state transition."""

    log_ratios: tuple[float, ...] = field(repr=False)

    def table(self) -> Column:
        """Return the log ratios as an array expression that Spark constant-folds."""
        ratios = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios)
        return split(lit(ratios), ",").cast("array<double>")

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in nats. Positive values suggest it is random."""
        return log_likelihood_ratio(value, self.table())


def log_likelihood_ratio(value: Column, table: Column) -> Column:
    return aggregate(
        _transition_indices(value), lit(0.0), lambda acc, i: acc + table[i]
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on the ``value`` and ``is_random`` columns of all samples.

    Only bigram counts are collected to the driver. Rows with a null or empty value or a null label
    are ignored, duplicate rows are each counted, and a chain with no samples is uniform.
    """
    transition_counts = (
        samples.filter("value != '' AND is_random IS NOT NULL")
        .select("is_random", explode(_transition_indices(col("value"))).alias("cell"))
        .groupBy("is_random", "cell")
        .count()
    )
    counts = {label: [0] * _N_STATES**2 for label in (True, False)}
    for is_random, index, count in transition_counts.collect():
        counts[is_random][index] = count
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probs)
    )


def _transition_indices(value: Column) -> Column:
    """Return the flat transition matrix index for the transition into each character."""
    states = transform(
        split(value, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return let(
        states,
        lambda seq: transform(
            seq, lambda state, i: coalesce(get(seq, i - 1), lit(0)) * _N_STATES + state
        ),
    )


def _transition_probabilities(counts: list[int]) -> list[float]:
    probs = []
    for start in range(0, len(counts), _N_STATES):
        row = counts[start : start + _N_STATES]
        total = sum(row) + _N_STATES
        probs += [
            (1 - _SMOOTHING) * (n + 1) / total + _SMOOTHING / _N_STATES for n in row
        ]
    return probs
