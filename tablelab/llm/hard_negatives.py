"""Hard negatives by Fagin's threshold algorithm.

For contrastive training, an anchor is paired with near rows of its own label
and, for each of these, with the rows of other labels that come close to it
without passing it: those whose score lies in a window below the positive's.

Every task sorts its candidates once along each dimension.  For an anchor it
reads these lists side by side, from the end that the anchor's sign favours,
and scores each row when it first turns up.  A row not seen yet can't score
more than the values just read would together.  Once that threshold falls
strictly below the last score wanted of each window, the rest can't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named
from tablelab.session import scratch_path

ANCHORS = 2_048  # in one pass over the vectors
FIRST_DEPTH, DEEPER = 16, 4  # rows read of each list at first, and how much further each time


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width: shorter ones end in zeros, longer ones are cut."""
    if (vectors.map(len) == width).all():
        return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, width), np.int64)
    return np.array([[*v[:width], *[0] * (width - len(v))] for v in vectors], np.int64)


class CandidateLists:
    """A block of candidates, sorted along every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray):
        self.ids, self.labels, self.matrix = ids, labels, matrix
        rising = np.argsort(matrix.T, axis=1, kind="stable")
        values = np.take_along_axis(matrix.T, rising, 1)
        self.order, self.values = (rising, rising[:, ::-1]), (values, values[:, ::-1])

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: np.ndarray, k: int,
               best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Bring ``best`` up to date: for each (low, high) window the ``k`` highest (scores, ids) within it.

        Only ``wanted`` rows take part.  Ties go to the smaller id.
        """
        high_first = (anchor >= 0)[:, None]
        seen, start, depth, size = np.zeros(len(self.ids), bool), 0, FIRST_DEPTH, len(self.ids)
        while start < size:
            read = np.where(high_first, self.order[1][:, start:depth], self.order[0][:, start:depth])
            turned_up = np.zeros(size, bool)
            turned_up[read.ravel()] = True
            new = np.flatnonzero(turned_up & ~seen & wanted)
            seen |= turned_up
            scores, enough = self.matrix[new] @ anchor, True
            last = min(depth, size) - 1
            threshold = anchor @ np.where(high_first[:, 0], self.values[1][:, last], self.values[0][:, last])
            for i, (low, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside):
                    found = np.concatenate([best[i][0], scores[inside]]), np.concatenate([best[i][1], self.ids[new[inside]]])
                    first = np.lexsort((found[1], -found[0]))[:k]
                    best[i] = found[0][first], found[1][first]
                enough &= low > high or threshold < (best[i][0][-1] if len(best[i][0]) == k else low)
            if enough:
                return
            start, depth = depth, depth * DEEPER


def _highest(rows: DataFrame, anchors: pd.DataFrame, windows: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score, rank) of the ``k`` best rows in each window of each anchor, by their places."""
    width = max(map(len, anchors["vector"]))
    matrix, own, own_label = _matrix(anchors["vector"], width), anchors["id"].to_numpy(), anchors["label"].to_numpy()
    none = np.zeros(0, np.int64)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[(none, none)] * len(w) for w in windows]
        for batch in batches:
            if batch.empty:
                continue
            lists = CandidateLists(batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], width))
            for i, anchor in enumerate(matrix):
                same = lists.labels == own_label[i]
                wanted = same & (lists.ids != own[i]) if same_label else ~same
                lists.search(anchor, wanted, windows[i], k, best[i])
        for i, found in enumerate(best):
            for window, (scores, ids) in enumerate(found):
                if len(ids):
                    yield pd.DataFrame({"anchor": i, "window": window, "id": ids, "score": scores})

    return rows.mapInPandas(local, "anchor int, window int, id long, score long").selectExpr(
        "*", "row_number() over (partition by anchor, window order by score desc, id) as rank").where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
                        vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of equal label, up to ``negatives`` rows of other labels.

    Scores are inner products of integer vectors; they must fit 64 bits.  A
    negative scores from ``low_percent`` to ``high_percent`` of the positive;
    the highest come first, ties by smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  An anchor without positives or negatives has no rows.

    ``anchors`` is a table like ``vectors``, whose row of the same id is the
    anchor itself.  Rows with a null id, label, vector or component take no
    part.  Repeated ids count as rows of their own.  Of vectors of different
    length, the shorter count as ending in zeros.

    Anchors are taken in blocks of bounded size.  Each block searches all
    vectors twice, and its result is stored before the next one begins.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        return table.select(named(id_col).cast("long").alias("id"), named(label_col).cast("string").alias("label"),
                            named(vector_col).cast("array<long>").alias("vector")).dropna().where(
            "not exists(vector, x -> x is null)")

    rows, asked = usable(vectors), usable(anchors)
    blocks = -(-asked.count() // ANCHORS)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).toPandas()
        if held.empty:
            continue
        everything = np.tile(np.array([-2 ** 62, 2 ** 62]), (len(held), 1, 1))
        near = _highest(rows, held, everything, positives, True).toPandas()
        scores = np.full((len(held), positives), -1)  # below zero no negative fits
        ids = np.zeros((len(held), positives), np.int64)
        scores[near["anchor"], near["rank"] - 1] = near["score"]
        ids[near["anchor"], near["rank"] - 1] = near["id"]
        windows = np.stack([-(-low_percent * scores // 100), high_percent * scores // 100], axis=2)
        names = spark.createDataFrame(pd.DataFrame({
            "anchor": np.repeat(np.arange(len(held)), positives), "window": np.tile(np.arange(positives), len(held)),
            "anchor_id": np.repeat(held["id"].to_numpy(), positives), "positive_id": ids.ravel(),
            "positive_score": scores.ravel()}))
        _highest(rows, held, windows, negatives, False).join(F.broadcast(names), ["anchor", "window"]).selectExpr(
            "anchor_id", "positive_id", "rank", "id as negative_id", "positive_score",
            "score as negative_score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
