"""Two-class logistic regression, minimised exactly by Newton's method.

Rows with equal features are counted once, so every step is one aggregate over
the distinct feature values, and only its sums reach the calling program.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.sources.tables import stored


def _linear(features: Sequence[str], weights: Sequence[float]) -> Column:
    return sum((F.col(c) * F.lit(float(w)) for c, w in zip(features, weights[1:])), F.lit(float(weights[0])))


def _log1p_exp(x: Column) -> Column:
    """ln(1 + e^x) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def probability(features: Sequence[str], weights: Sequence[float]) -> Column:
    """The fitted probability of the positive class."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(features, weights)))


def fit_logistic(df: DataFrame, features: Sequence[str], positive: Column, penalty: float = 1.0) -> list[float]:
    """Intercept and coefficients that minimise the log loss plus ``penalty / 2`` times their squares.

    The intercept carries no penalty, so the probabilities add up to the number
    of positive rows.  Features must not be null.  If all rows are of one
    class, the intercept is infinite and the other weights are 0; an empty
    table gives zeros.
    """
    counted = stored(df.groupBy(*[F.col(c).cast("double").alias(c) for c in features]).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(positive).alias("__y")), "feature-values")
    n, y = counted.agg(F.sum("__n"), F.sum("__y")).first()
    size = len(features) + 1
    if not n or y in (0, n):
        return [float("inf") if n and y else -float("inf") if n else 0.0, *[0.0] * (size - 1)]
    x = [F.lit(1.0), *[F.col(c) for c in features]]
    ridge = np.diag([0.0, *[penalty] * (size - 1)])
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Penalised loss, its gradient and its second derivatives."""
        score, p = _linear(features, weights), probability(features, weights)
        loss = F.col("__y") * _log1p_exp(-score) + (F.col("__n") - F.col("__y")) * _log1p_exp(score)
        row = counted.agg(F.sum(loss), *[F.sum((F.col("__n") * p - F.col("__y")) * v) for v in x],
                          *[F.sum(F.col("__n") * p * (1 - p) * x[i] * x[j]) for i, j in pairs]).first()
        second = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[1 + size:]):
            second[i, j] = second[j, i] = value
        return (row[0] + weights @ ridge @ weights / 2, np.array(row[1:1 + size]) + ridge @ weights, second + ridge)

    weights = np.array([np.log(y / (n - y)), *[0.0] * (size - 1)])
    loss, slope, second = sums(weights)
    while True:
        step = np.linalg.solve(second, slope)
        gain = float(slope @ step)  # twice what a full step is expected to save
        if gain <= 1e-14 * (1 + abs(loss)):
            return (weights - step).tolist()
        share = 1.0
        while (tried := sums(weights - share * step))[0] > loss - share * gain / 4 and share > 1e-6:
            share /= 2
        weights = weights - share * step
        loss, slope, second = tried
