"""Exact k best inner products by a three-phase uniform threshold.

A vector is cut into slices, and the score of a pair is the sum of its slices'
scores.  First the best entries of each slice are gathered; scoring them in
full gives a cutoff that the k best are sure to reach.  An entry that reaches
it falls short of the slices' best scores by a known amount at most, so in one
slice it falls short by at most an equal share of that.  The second phase finds
such entries, and the third scores them in full where they lie, so that only
those that reach the cutoff are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named
from tablelab.session import scratch_path

QUERIES = 2_048  # in one pass over the vectors
CELLS = 4_000_000  # scores held by a task at once


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integers; floating point only where it is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                vector_col: str = "vector", slices: int = 2) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have a unique integer id and an ``array<long>`` of equal length.  A row
    is no candidate for a query of the same id.  Ties go to the smaller id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows where there are fewer candidates, and none for an empty
    table.  Rows with a null id or vector take no part.

    Equal vectors are scored once.  Queries are taken in blocks of bounded
    size, each of which costs one search over all vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")).dropna()
    smallest = rows.selectExpr("*", "row_number() over (partition by vector order by id) as place").where(
        F.col("place") <= k + 1)
    path = scratch_path(spark, "vectors")
    smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).selectExpr(
        "ids[0] as entry", "ids", "vector").write.parquet(path)
    entries = spark.read.parquet(path)

    asked = queries.select(named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")).dropna()
    blocks = -(-asked.count() // QUERIES) or 1
    found = None
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        part = _search(entries, held["id"].to_numpy(np.int64), list(held["vector"]), k, slices)
        found = part if found is None else found.unionByName(part)
    return found


def _search(entries: DataFrame, ids: np.ndarray, vectors: list, k: int, slices: int) -> DataFrame:
    spark = entries.sparkSession
    if not len(ids):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    matrix = np.array([list(v) for v in vectors], np.int64)
    cuts = [matrix.shape[1] * i // slices for i in range(slices + 1)]
    width = [F.slice("vector", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    lists = entries.select("entry", F.posexplode(F.array(*width)).alias("slice", "part"))

    def local_scores(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            step = max(1, CELLS // len(ids))
            for number, rows in batch.groupby("slice"):
                part = matrix[:, cuts[number]:cuts[number + 1]]
                for i in range(0, len(rows), step):
                    some = rows.iloc[i:i + step]
                    yield number, some["entry"].to_numpy(), _products(part, np.stack(some["part"].to_list()))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for number, entry, scores in local_scores(batches):
            entry = np.broadcast_to(entry, scores.shape)
            if number in kept:
                entry, scores = (np.hstack(x) for x in zip(kept[number], (entry, scores)))
            top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
            kept[number] = np.take_along_axis(entry, top, 1), np.take_along_axis(scores, top, 1)
        for number, (entry, scores) in kept.items():
            yield pd.DataFrame({"query": np.repeat(np.arange(len(ids)), entry.shape[1]), "slice": number,
                                "entry": entry.ravel(), "score": scores.ravel()})

    # Phase 1: the best of each slice, and the k-th best of their full scores.
    gathered = lists.mapInPandas(best, "query int, slice int, entry long, score long").selectExpr(
        "*", "row_number() over (partition by query, slice order by score desc, entry) as place").where(
        F.col("place") <= k + 1).drop("place").persist()
    tops = gathered.groupBy("query").pivot("slice", list(range(slices))).max("score").toPandas().set_index("query")
    tops = tops.reindex(range(len(ids))).to_numpy()
    ranked = _ranked(_scored(gathered.select("query", "entry").distinct(), entries, matrix), ids, k)
    reached = ranked.where(F.col("rank") == k).select("query", "score").toPandas().set_index("query")["score"]
    gathered.unpersist()
    cutoff = reached.reindex(range(len(ids))).to_numpy()

    share = np.nan_to_num((tops.sum(1) - cutoff) / slices, nan=np.inf)
    least = np.nan_to_num(cutoff, nan=-np.inf)

    def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS // (len(ids) * slices))
        for some in (batch.iloc[i:i + step] for batch in batches for i in range(0, len(batch), step)):
            whole = np.stack(some["vector"].to_list())
            scores = [_products(matrix[:, a:b], whole[:, a:b]) for a, b in zip(cuts, cuts[1:])]
            # Phase 2: whatever is within an equal share of the shortfall in some slice.
            near = np.zeros(scores[0].shape, bool)
            for number, part in enumerate(scores):
                near |= tops[:, number, None] - part <= share[:, None]
            query, at = np.nonzero(near)
            # Phase 3: full scores of what was found.
            score = sum(part[query, at] for part in scores)
            kept = score >= least[query]
            yield pd.DataFrame({"query": query[kept].astype(np.int32), "ids": some["ids"].to_numpy()[at[kept]],
                                "score": score[kept]})

    final = _ranked(entries.select("ids", "vector").mapInPandas(sufficient, "query int, ids array<long>, score long"),
                    ids, k)
    names = spark.createDataFrame(pd.DataFrame({"query": np.arange(len(ids)), "query_id": ids}))
    return final.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _scored(pairs: DataFrame, entries: DataFrame, matrix: np.ndarray) -> DataFrame:
    """(query, entry) pairs with their full score and the ids of the entry."""

    @F.pandas_udf("long")
    def score(query: pd.Series, vector: pd.Series) -> pd.Series:
        if query.empty:
            return pd.Series([], dtype="int64")
        return pd.Series(np.einsum("ij,ij->i", matrix[query.to_numpy()], np.stack(vector.to_list())))

    return pairs.join(entries, "entry").select("query", "ids", score("query", "vector").alias("score"))


def _ranked(scored: DataFrame, ids: np.ndarray, k: int) -> DataFrame:
    own = pd.DataFrame({"query": np.arange(len(ids)), "own": ids})
    rows = scored.join(F.broadcast(scored.sparkSession.createDataFrame(own)), "query").select(
        "query", "own", "score", F.explode("ids").alias("id")).where("id <> own")
    return rows.selectExpr("query", "id", "score",
                           "row_number() over (partition by query order by score desc, id) as rank").where(
        F.col("rank") <= k)
