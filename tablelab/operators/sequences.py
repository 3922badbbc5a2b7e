"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A window partitioned by the key puts every row of a key in one task.  Here
rows are cut into range buckets over the composite order (key, order) and
the assignment is checkpointed once, so a hot key is spread over many
buckets.  Work inside a bucket is a window over
(bucket, key); what a bucket needs from earlier buckets of the same key (the
last value seen) comes from a per-bucket summary of at most ``buckets`` rows,
which is broadcast.  A key's buckets are contiguous, so the carry is one
ordered pass over that summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(cols: Sequence[str], types: dict[str, str]) -> Column:
    """A struct with no NULL fields that orders rows by ``cols`` ascending, NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        zero = F.lit(0).cast(types[c]) if types[c] not in ("string",) else F.lit("")
        if types[c].startswith("timestamp"):
            zero = F.lit("1970-01-01 00:00:00").cast(types[c])
        fields.append(F.coalesce(F.col(c), zero).alias(f"v{i}"))
    return F.struct(*fields)


def with_buckets(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Range-partition rows by ``cols`` (ascending, NULLs last) and tag each with its bucket ``__b``.

    There are as many buckets as the session has shuffle partitions, unless
    ``buckets`` says otherwise.  Spark samples the range boundaries once; the result is checkpointed to the
    session's checkpoint folder straight away, so every later use of the
    bucket column reads the same assignment (and the upstream plan runs once).
    ``__k`` is a NULL-free struct with the same order, for windows and
    summaries inside and across buckets.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    keyed = df.withColumn("__k", sort_key(cols, types))
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = keyed.repartitionByRange(buckets, *[F.col(c).asc_nulls_last() for c in cols])
    return parted.withColumn("__b", F.spark_partition_id()).checkpoint(eager=True)


def carry(bucketed: DataFrame, key: Sequence[str], values: dict[str, Column], forward: bool = True) -> DataFrame:
    """What each bucket inherits from the key's other buckets, as a table of at most one row per bucket.

    ``forward``: for the first key of every bucket, the last non-null value of
    each ``values`` column among that key's rows in earlier buckets.
    Otherwise: for the last key of every bucket, the first non-null value in
    later buckets.  Returns (__b, key..., __c_<name>...).

    Only the edge keys of a bucket can span buckets, and a key's buckets are
    contiguous, so the carry is a running "last non-null" over the per-bucket
    summary, partitioned by the edge key.
    """
    kstruct = F.struct("__k", *[F.col(k).alias(f"__key{i}") for i, k in enumerate(key)])
    n = len(key)
    ends = bucketed.groupBy("__b").agg(F.max(kstruct).alias("__hi"), F.min(kstruct).alias("__lo"))
    # Keys at the edge that can continue across buckets (the last key going forward, the first going back).
    out_edge, in_edge = ("__hi", "__lo") if forward else ("__lo", "__hi")
    ends = ends.select("__b", *[F.col(f"{out_edge}.__key{i}").alias(f"__ok{i}") for i in range(n)],
                       *[F.col(f"{in_edge}.__key{i}").alias(f"__ik{i}") for i in range(n)])
    cond = None
    for i, k in enumerate(key):
        c = F.col(k).eqNullSafe(F.col(f"__ok{i}"))
        cond = c if cond is None else cond & c
    edge_rows = bucketed.join(F.broadcast(ends.select("__b", *[f"__ok{i}" for i in range(n)])), "__b").where(cond)
    pick = F.max if forward else F.min
    edge_vals = edge_rows.groupBy("__b").agg(
        *[pick(F.when(v.isNotNull(), F.struct(F.col("__k"), v.alias("v")))).alias(f"__m_{name}")
          for name, v in values.items()])
    summary = ends.join(edge_vals, "__b", "left")
    order = F.col("__b").asc() if forward else F.col("__b").desc()
    running = Window.partitionBy(*[f"__ok{i}" for i in range(n)]).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    summary = summary.withColumns({f"__r_{name}": F.last(F.col(f"__m_{name}.v"), ignorenulls=True).over(running)
                                   for name in values})
    step = Window.orderBy(order)
    summary = summary.withColumns({**{f"__pk{i}": F.lag(f"__ok{i}").over(step) for i in range(n)},
                                   **{f"__p_{name}": F.lag(f"__r_{name}").over(step) for name in values}})
    same = None
    for i in range(n):
        c = F.col(f"__pk{i}").eqNullSafe(F.col(f"__ik{i}"))
        same = c if same is None else same & c
    return summary.where(same).select("__b", *[F.col(f"__ik{i}").alias(k) for i, k in enumerate(key)],
                                      *[F.col(f"__p_{name}").alias(f"__c_{name}") for name in values])


def join_carry(bucketed: DataFrame, carried: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach a carry table (at most one row per bucket, broadcast) to the rows of its (bucket, key)."""
    c = carried
    for k in key:
        c = c.withColumnRenamed(k, f"__j_{k}")
    cond = F.col("__b") == F.col("__jb")
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__j_{k}"))
    joined = bucketed.join(F.broadcast(c.withColumnRenamed("__b", "__jb")), cond, "left")
    return joined.drop("__jb", *[f"__j_{k}" for k in key])
