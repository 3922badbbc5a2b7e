"""Clustering on Spark: k-means refined to an exact fixed point, elbow curves, and Ward on bounded leaves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest(x: Column, centres: list[list[float]]) -> Column:
    """Struct (d2, cluster) of the centre with the least squared distance; ties go to the lower cluster number."""
    @F.pandas_udf("d2 double, cluster int")
    def found(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, len(centres[0])))
        d2 = np.stack([((x - np.array(c)) ** 2).sum(1) for c in centres], axis=1)
        near = d2.argmin(1)
        return pd.DataFrame({"d2": d2[np.arange(len(x)), near], "cluster": near.astype("int32")})

    return found(x)


def _blocks(points: DataFrame) -> DataFrame:
    """The vectors of ``points`` as binary blocks of many rows, stored once and read in every round."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.ascontiguousarray(batch.column(0).flatten().to_numpy(zero_copy_only=False), dtype=float)
                yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "x": [x.tobytes()]})

    # A round brings one small row per start and task to the driver, so the tasks are kept few.
    few = 4 * points.sparkSession.sparkContext.defaultParallelism
    return points.select("x").mapInArrow(pack, "rows long, x binary").coalesce(few).checkpoint(eager=True)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centre, less the vector's own squared length."""
    return (centres ** 2).sum(1) - 2 * (x @ centres.T)


def _sums(x: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """Number and sum of the members of each centre."""
    members = (near == np.arange(k)[:, None]).astype(float)
    return np.column_stack([members.sum(1), members @ x])


def _member_sums(starts: dict[int, np.ndarray], most: int):
    """A task's share of a pass: per start the members' number and sum of each centre, the cost, and loose vectors.

    Those are the ``most`` vectors whose nearest and next centres differ least in squared distance.
    The cost leaves out the squared lengths of the vectors, which are the same for all starts.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros((len(c), c.shape[1] + 1)) for i, c in starts.items()}
        cost = dict.fromkeys(starts, 0.0)
        loose = {i: (np.zeros(0), np.zeros((0, c.shape[1]))) for i, c in starts.items()}
        for rows, block in ((r.as_py(), x.as_py()) for b in batches for r, x in zip(b.column(0), b.column(1))):
            x = np.frombuffer(block).reshape(rows, -1)
            for i, centres in starts.items():
                far = _distances(x, centres)
                near = far.argmin(1)
                cost[i] += float(far[np.arange(rows), near].sum())
                sums[i] += _sums(x, near, len(centres))
                if most and len(centres) > 1:
                    two = np.partition(far, 1, axis=1)
                    lead = two[:, 1] - two[:, 0]
                    few = np.argsort(lead)[:most]
                    lead, few = np.append(loose[i][0], lead[few]), np.concatenate([loose[i][1], x[few]])
                    order = np.argsort(lead)[:most]
                    loose[i] = lead[order], few[order]
        yield pa.RecordBatch.from_pydict({"start": list(starts), "cost": [cost[i] for i in starts],
                                          "sums": [sums[i].tobytes() for i in starts],
                                          "loose": [loose[i][1].tobytes() for i in starts]})

    return summed


def _same(new: np.ndarray, old: np.ndarray) -> bool:
    return np.allclose(new, old, rtol=1e-12, atol=1e-12, equal_nan=True)


def _means(sums: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The members' means; an emptied cluster keeps its centre."""
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), old)


LOOSE = 20_000  # vectors that a pass may bring to the driver, for all starts together


def lloyd_fixed_points(points: DataFrame, starts: Sequence[list[list[float]]],
                       plain: int = 5 * LOOSE) -> list[tuple[float, list[list[float]]]]:
    """Lloyd steps from each start until every centre is its members' mean and every point sits at its nearest centre.

    All starts move in the same passes over the rows.  With more than ``plain`` rows, steps go on between two passes
    with the few vectors that lie nearest to a border, while all others stay where they are.  This lowers the cost as
    any step does, and saves most passes.  The last pass always finds every vector at its nearest centre.

    An emptied cluster keeps its centre.  Means that differ by rounding only
    count as equal.  Returns each start's cost, for comparison with the others, and centres.
    """
    blocks, out = _blocks(points), [(0.0, c) for c in starts]
    tasks, rows = max(blocks.rdd.getNumPartitions(), 1), blocks.agg(F.sum("rows")).first()[0] or 0
    moving = {i: np.array(c, dtype=float) for i, c in enumerate(starts)}
    while moving:
        most = LOOSE // (tasks * len(moving)) if rows > plain else 0
        cost, sums, loose = dict.fromkeys(moving, 0.0), dict.fromkeys(moving, 0.0), {i: [] for i in moving}
        for r in blocks.mapInArrow(_member_sums(moving, most),
                                   "start long, cost double, sums binary, loose binary").collect():
            i = r["start"]
            cost[i] += r["cost"]
            sums[i] = sums[i] + np.frombuffer(r["sums"]).reshape(len(moving[i]), -1)
            loose[i].append(np.frombuffer(r["loose"]).reshape(-1, moving[i].shape[1]))
        for i, old in list(moving.items()):
            new = _means(sums[i], old)
            out[i], moving[i] = (cost[i], new.tolist()), new
            if _same(new, old):
                del moving[i]
            elif len(x := np.concatenate(loose[i])):
                moving[i] = _settled(x, sums[i] - _sums(x, _distances(x, old).argmin(1), len(old)), new)
    return out


def _settled(x: np.ndarray, others: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centres after Lloyd steps of the vectors ``x`` alone; ``others`` has number and sum of all other members."""
    near = None
    while True:
        before, near = near, _distances(x, centres).argmin(1)
        if before is not None and (near == before).all():
            return centres
        centres = _means(others + _sums(x, near, len(centres)), centres)


def first_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Where k-means begins: MLlib's scalable k-means++ choice from all rows."""
    vec = points.select(array_to_vector("x").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=0, featuresCol="features").fit(vec)
    return [c.tolist() for c in model.clusterCenters()]


def kmeans(points: DataFrame, k: int, seeds: Sequence[int] = (0,)) -> list[list[float]]:
    """Best-of-seeds k-means, each seed taken to its fixed point, centres sorted lexicographically."""
    found = lloyd_fixed_points(points, [first_centres(points, k, seed) for seed in seeds])
    return sorted(min(found, key=lambda f: f[0])[1])


def wcss(points: DataFrame, centres: list[list[float]]) -> float:
    return points.select(nearest(F.col("x"), centres)["d2"].alias("d2")).agg(F.sum("d2")).first()[0]


def total_variance_wcss(points: DataFrame, dim: int) -> float:
    """Within-cluster sum of squares for k = 1: n times the summed population variances."""
    row = points.agg(F.count(F.lit(1)).alias("n"),
                     *[F.var_pop(F.col("x")[j]).alias(f"v{j}") for j in range(dim)]).first()
    return float(row["n"] * sum(row[f"v{j}"] for j in range(dim)))


def ward_merges(centres: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int, float, int]]:
    """Ward agglomeration of weighted centres: (step, left, right, distance, size), SciPy numbering.

    Leaves are 0..L-1 and the cluster made at step s is L + s.  The merge cost
    of two clusters depends only on their centroids and sizes, so the
    hierarchy over the leaves is exact Ward.  Runs on the bounded leaf set.
    """
    active = {i: (centres[i].astype(float), float(sizes[i])) for i in range(len(sizes))}
    out = []
    nxt = len(sizes)
    step = 0
    while len(active) > 1:
        keys = sorted(active)
        best = None
        for a_i, a in enumerate(keys):
            ca, na = active[a]
            for b in keys[a_i + 1:]:
                cb, nb = active[b]
                d = np.sqrt(2.0 * na * nb / (na + nb) * float(((ca - cb) ** 2).sum()))
                if best is None or d < best[0]:
                    best = (d, a, b)
        d, a, b = best
        (ca, na), (cb, nb) = active.pop(a), active.pop(b)
        active[nxt] = ((ca * na + cb * nb) / (na + nb), na + nb)
        out.append((step, a, b, float(d), int(na + nb)))
        nxt += 1
        step += 1
    return out


def cut_merges(merges: list[tuple[int, int, int, float, int]], leaves: int, clusters: int) -> list[int]:
    """The branch of each leaf when only the merges that leave ``clusters`` branches are done.

    Branches are numbered from 0 in the order of their first leaf.
    """
    branch = list(range(leaves))
    for step, left, right, _, _ in merges[:max(leaves - clusters, 0)]:
        branch = [leaves + step if b in (left, right) else b for b in branch]
    order = list(dict.fromkeys(branch))
    return [order.index(b) for b in branch]


def as_points(df: DataFrame, col: str, dim: int, key: str) -> DataFrame:
    """(key, x) rows with a complete ``dim``-long vector; short or NULL vectors are left out."""
    x = F.col(col).cast("array<double>")
    return df.where(F.col(col).isNotNull() & (F.size(col) == dim) & F.forall(col, lambda v: v.isNotNull())).select(
        key, x.alias("x"))

