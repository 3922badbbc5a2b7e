"""Quality scores from how well a text compresses with good and with bad text.

Two zstandard dictionaries are built, one from blocks of well-written labelled
texts and one from blocks of poor ones.  A text is close to the kind whose
dictionary makes it smaller.  The difference of the two sizes is divided by
the length of the text, so that text which repeats itself, and is small either
way, counts as poor; labelled rows turn the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named, packed, unpacked

BLOCK = 1_000  # characters compressed at a time, so that the dictionary helps all along a text
LEVEL = 3


class Model(NamedTuple):
    """Dictionaries of good and bad text, and the calibration."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


class Difference:
    """Bytes saved per byte of text by the good dictionary, compared with the bad one."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=_dictionary(d), write_content_size=False, write_dict_id=False).compress
            for d in (good, bad))

    def __call__(self, text: str | None) -> float:
        blocks = [text[i:i + BLOCK].encode() for i in range(0, len(text or ""), BLOCK)]
        saved = sum(len(self.bad(b)) - len(self.good(b)) for b in blocks)
        return saved / sum(map(len, blocks)) if blocks else 0.0


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    ready = zstandard.ZstdCompressionDict(data)
    ready.precompute_compress(level=LEVEL)
    return ready


def build_dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary; the plain text itself where there are too few blocks to train on."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 4), blocks, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[:size]


def calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (x, y), lightly penalised."""
    data, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ theta, -30, 30)))
        gradient = data.T @ (p - y) + 1e-4 * theta
        hessian = (data * (p * (1 - p))[:, None]).T @ data + 1e-4 * np.eye(2)
        theta -= np.clip(np.linalg.solve(hessian, gradient), -20, 20)
    return float(theta[0]), float(theta[1])


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "label", dictionary_bytes: int = 60_000,
          max_blocks: int = 8_000, max_rows: int = 20_000) -> Model:
    """Build both dictionaries and the calibration from labelled rows.

    A third of the texts, chosen by hash, is for the dictionaries and the rest
    for the calibration.  Either uses a bounded sample: about
    ``max_blocks`` blocks of 1,000 characters for each label, and ``max_rows`` rows.  Rows
    without a label or text are left out.  Without rows of both labels every
    score is 0.5.
    """
    rows = labelled.select(named(text_col).alias("text"), named(label_col).cast("int").alias("label")).where(
        "label in (0, 1) and text <> ''").withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(3_000_000)))
    at = F.explode(F.sequence(F.lit(1), F.char_length("text"), F.lit(BLOCK))).alias("at")
    dictionaries = []
    for label in (1, 0):
        blocks = (rows.where((F.col("label") == label) & (F.col("draw") < 1_000_000)).select("text", at)
                  .select(F.substring("text", F.col("at"), F.lit(BLOCK)).alias("block")))
        share = int(1_000_000 * min(1.0, max_blocks / max(blocks.count(), 1)))
        blocks = sorted(blocks.where(F.pmod(F.xxhash64("block"), F.lit(1_000_000)) < share).collect())
        dictionaries.append(build_dictionary([r.block.encode() for r in blocks], dictionary_bytes))
    if not all(dictionaries):
        return Model(b"", b"", 0.0, 0.0)
    share = int(2_000_000 * min(1.0, max_rows / rows.count()))
    sample = rows.where((F.col("draw") >= 1_000_000) & (F.col("draw") < 1_000_000 + share))
    pairs = sample.select(_difference(*dictionaries)("text").alias("x"), "label").toPandas()
    return Model(*dictionaries, *calibrate(pairs["x"].to_numpy(), pairs["label"].to_numpy()))


def _difference(good: bytes, bad: bytes):
    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Difference(good, bad)
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return difference


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and ``score``, from 0 to 1; whole texts are compressed.

    Null and empty texts favour neither dictionary, and get the score of the
    intercept.
    """
    difference = _difference(model.good, model.bad)("text") if model.good else F.lit(0.0)
    base = packed(docs, id_col, text_col).withColumn("difference", difference)
    logit = F.lit(model.slope) * F.col("difference") + F.lit(model.intercept)
    scored = base.withColumn("score", 1 / (1 + F.exp(-logit)))
    return unpacked(scored, docs, id_col, text_col, ["score"])
