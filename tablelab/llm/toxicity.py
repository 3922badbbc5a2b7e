"""Toxicity scores from logistic regression learnt by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word.  Every
coordinate has its own learning rate, and the L1 penalty leaves most weights
at zero, so that the model is small enough to send to every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named, packed, unpacked

BITS = 20
CACHED = 500_000  # words remembered per task


class WordHashes(dict):
    """Hashes of words seen before."""

    def __missing__(self, word: str) -> int:
        self[word] = hashed = zlib.crc32(word.encode())
        return hashed


class Grams:
    """Hashed words, neighbouring pairs and pairs around one word, repeats included."""

    def __init__(self):
        self.words, self.hashes = re.compile(r"\w+").findall, WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.hashes) > CACHED:
            self.hashes.clear()
        words = self.words((text or "").lower())
        h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        mix, far = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
        grams = np.concatenate([h * mix, (h[:-1] * far + h[1:]) * mix, (h[:-2] * mix + h[2:] + far) * far])
        return (grams >> np.uint64(64 - BITS)).astype(np.int32)


def fit(rows: Iterable[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0,
        l2: float = 1.0) -> tuple[np.ndarray, float]:
    """One online pass over (features, label): the weights and the intercept."""
    z, n, bias_z, bias_n = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for features, label in rows:
        w, bias = weights(z[features], n[features]), -bias_z / ((beta + bias_n ** 0.5) / alpha)
        g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
        old = n[features]
        n[features] = old + g * g
        z[features] += g - (np.sqrt(n[features]) - np.sqrt(old)) / alpha * w
        bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n ** 0.5) / alpha * bias
        bias_n += g * g
    return weights(z, n), -bias_z / ((beta + bias_n ** 0.5) / alpha)


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
          max_rows: int = 20_000) -> list[tuple[int, float]]:
    """The non-zero (feature, weight) pairs; the intercept has the feature -1.

    Learns from about ``max_rows`` rows, drawn by a hash of the text, so the
    cost doesn't grow with the table; rows without a label are left out.
    With no rows every score is 0.5.
    """
    rows = labelled.select(named(text_col).alias("text"), named(label_col).cast("int").alias("label")).where(
        "label is not null")
    total = rows.count()
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    sample = rows.where(draw < int(1_000_000 * min(1.0, max_rows / max(total, 1))))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        w, bias = fit((np.unique(grams(t)), y) for b in batches for t, y in zip(b["text"], b["label"]))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"feature": np.append(at, -1), "weight": np.append(w[at], bias)})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    return [tuple(r) for r in ordered.mapInPandas(train, "feature long, weight double").collect()]


def score_toxicity(docs: DataFrame, model: list[tuple[int, float]], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and ``score``, from 0 to 1; whole texts are read.

    Null and empty texts get the score of a text without features.
    """
    features_of = np.array([f for f, _ in model], np.int64)
    weights_of = np.array([w for _, w in model])
    shared = docs.sparkSession.sparkContext.broadcast((features_of, weights_of))  # at most 2 ** BITS pairs

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values = shared.value
        w, used, grams = np.zeros((1 << BITS) + 1), np.zeros(1 << BITS, bool), Grams()
        w[at] = values  # the intercept lands in the last place
        used[at[at >= 0]] = True
        for texts in batches:
            found = ((g := grams(t))[used[g]] for t in texts)
            sums = np.array([w[np.unique(f)].sum() for f in found]) + w[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    base = packed(docs, id_col, text_col).withColumn("score", score("text"))
    return unpacked(base, docs, id_col, text_col, ["score"])
