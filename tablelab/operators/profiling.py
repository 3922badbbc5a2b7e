"""Distribution summaries: the tables behind histograms, box plots, density curves and intervals.

Each summary is computed over the full table with aggregates that combine
map-side; plots only ever need the small result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``x`` in [lo, hi]; the maximum falls in the last bin, a constant in bin 1."""
    raw = F.floor((x - lo) * F.lit(bins) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def box_summary(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per group: n, exact quartiles, whiskers at the extreme values inside the fences, outlier count.

    The quartiles are one grouped aggregate; the whiskers need a second pass
    over the rows joined to their group's fences (a small table, which
    adaptive execution broadcasts once its size is known).
    """
    quart = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
    ).select(*by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    fences = quart.withColumn("__lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
                  .withColumn("__hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    joined = df.select(*by, value).join(fences.select(*by, "__lo", "__hi"), list(by))
    v = F.col(value)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("low_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("high_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return quart.join(whiskers, list(by))


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` per group, Scott's bandwidth ``s * n^(-1/5)``.

    Rows are first collapsed to (group, value, count), so the kernel sums run
    over distinct values (exactly) rather than over every row; the grid is
    generated inside each row with ``sequence``, never joined.
    """
    x = F.col(value).cast("double")
    stats = df.groupBy(*by).agg(
        F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"), F.min(x).alias("__min"), F.max(x).alias("__max"))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n"), F.lit(-0.2))) \
                 .withColumn("__lo", F.col("__min") - 3 * F.col("__h")) \
                 .withColumn("__hi", F.col("__max") + 3 * F.col("__h"))
    distinct = df.where(x.isNotNull()).groupBy(*by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    grid = distinct.join(stats, list(by)).where(F.col("__h") > 0)
    grid = grid.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    step = (F.col("__hi") - F.col("__lo")) / F.lit(points - 1)
    gx = F.when(F.col("point") == points - 1, F.col("__hi")).otherwise(F.col("__lo") + F.col("point") * step)
    grid = grid.withColumn("x", gx)
    z = (F.col("x") - F.col("__v")) / F.col("__h")
    contrib = F.col("__c") * F.exp(-0.5 * z * z)
    dens = grid.groupBy(*by, "point", "x", "__n", "__h").agg(F.sum(contrib).alias("__k"))
    norm = F.lit(1.0) / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return dens.select(*by, F.col("point").cast("int"), "x", (F.col("__k") * norm).alias("density"))


def bootstrap_mean_interval(df: DataFrame, value: str, by: Sequence[str],
                            replicates: int = 1000, level: float = 0.95, seed: int = 7) -> DataFrame:
    """Group means with a bootstrap percentile interval (Poisson bootstrap).

    Rows are first collapsed to (group, value, count c).  In every replicate a
    value gets the weight Poisson(c), the sum of c draws of Poisson(1).  Draws
    are seeded by a hash of (group, value), so a re-run task draws the same
    weights.  Tasks return weighted sums per group and replicate; the work
    grows with the number of distinct values, not with the rows.
    """
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    seeded = counts.withColumn("__seed", F.xxhash64(F.lit(seed), *by, "__v"))

    def resample(batches):
        for batch in batches:
            for key, rows in batch.groupby(list(by), dropna=False):
                sx, sw = np.zeros(replicates), np.zeros(replicates)
                for x, c, s in zip(rows["__v"], rows["__c"], rows["__seed"]):
                    weights = np.random.default_rng(s % (1 << 63)).poisson(c, replicates)
                    sx += weights * x
                    sw += weights
                yield pd.DataFrame(dict(zip(by, key)) | {"__b": np.arange(replicates), "__sx": sx, "__sw": sw})

    keys = ", ".join(f"`{c}` {seeded.schema[c].dataType.simpleString()}" for c in by)
    sums = seeded.mapInPandas(resample, f"{keys}, __b int, __sx double, __sw double").groupBy(*by, "__b").agg(
        F.sum("__sx").alias("__sx"), F.sum("__sw").alias("__sw"))
    means = sums.where(F.col("__sw") > 0).withColumn("__m", F.col("__sx") / F.col("__sw"))
    alpha = (1 - level) / 2
    bounds = means.groupBy(*by).agg(
        F.percentile("__m", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("__q"))
    exact = df.where(v.isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"))
    return exact.join(bounds, list(by)).select(
        *by, "n", "mean", F.col("__q")[0].alias("lower"), F.col("__q")[1].alias("upper"))
