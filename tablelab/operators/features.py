"""Feature preparation: sorted label codes, hash-seeded splits and folds, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.relational import global_row_number

# Number of leading hash bits used to bucket rows for exact hash ranks.
_RANK_BITS = 10
# The same for finding one rank: few rows share so many bits.
_CUT_BITS = 16


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the key columns and a seed; independent of partitioning and file order."""
    return F.xxhash64(F.lit(seed), *cols)


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """The seeded hash mapped to [0, 1)."""
    h = seeded_hash(seed, *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53)))


def hash_rank(df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int, out: str = "hash_rank") -> DataFrame:
    """Exact 1-based rank of each row inside its ``by`` group by a seeded hash of ``key``.

    Hash values are uniform, so fixed buckets on the leading hash bits are
    balanced without sampling, even when one group holds a third of the rows.
    Per-(group, bucket) counts give exact offsets (a table of at most groups x
    1,024 rows, broadcast), and each row is ranked inside its own bucket only.
    """
    h = seeded_hash(seed, *key)
    keyed = df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - _RANK_BITS))
    # Rank by the unsigned hash value: bucket first, then the low bits.
    counts = keyed.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(*by, "__b").orderBy(
        F.col("__h").bitwiseAND(F.lit((1 << (64 - _RANK_BITS)) - 1)), *key)
    offsets = offsets.select(*by, "__b", "__off")
    # Without groups the offsets table has at most 1,024 rows; with groups let AQE pick the join.
    joined = keyed.join(F.broadcast(offsets) if not by else offsets, [*by, "__b"], "inner")
    return joined.withColumn(out, F.row_number().over(within) + F.col("__off")).drop("__h", "__b", "__off")


def split_exact(df: DataFrame, key: Sequence[str], test_fraction: float, seed: int,
                by: Sequence[str] = (), out: str = "is_test") -> DataFrame:
    """Exactly ``ceil(n * test_fraction)`` test rows per ``by`` group (whole table when empty).

    Which rows go to test depends only on the seeded hash of the unique ``key``:
    the lowest do.  Rows are counted by leading hash bits, and only those that
    share the bits of the last test row are ranked to find it; all others are
    compared with its hash where they are.  Rows with a null group are training rows.
    """
    h, low = seeded_hash(seed, *key), 64 - _CUT_BITS
    bits = F.shiftrightunsigned(h, low)
    place = F.struct(bits.alias("b"), h.bitwiseAND(F.lit((1 << low) - 1)).alias("h"), *[F.col(k) for k in key])
    upto = Window.partitionBy(*by).orderBy("__b")
    counts = df.groupBy(*by, bits.alias("__b")).agg(F.count(F.lit(1)).alias("__n")).select(
        *by, "__b", "__n", F.sum("__n").over(upto).alias("__to"),
        F.ceil(F.sum("__n").over(Window.partitionBy(*by)) * F.lit(test_fraction)).alias("__tests"))
    cut = counts.where((F.col("__to") - F.col("__n") < F.col("__tests")) & (F.col("__tests") <= F.col("__to"))).select(
        *by, "__b", (F.col("__tests") - F.col("__to") + F.col("__n")).alias("__nth"))
    near = df.select(*by, bits.alias("__b"), place.alias("__last")).join(cut, [*by, "__b"])
    last = near.withColumn("__rank", F.row_number().over(Window.partitionBy(*by).orderBy("__last"))).where(
        "__rank = __nth").select(*by, "__last")
    if by:
        return df.join(last, list(by), "left").withColumn(
            out, F.coalesce(place <= F.col("__last"), F.lit(False))).drop("__last")
    return df.withColumn(out, F.coalesce(place <= last.scalar(), F.lit(False)))


def hash_folds(df: DataFrame, key: Sequence[str], folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Assign each row to one of ``folds`` disjoint folds by a seeded hash of ``key``."""
    return df.withColumn(out, F.pmod(seeded_hash(seed, *key), F.lit(folds)).cast("int"))


def stratified_folds(df: DataFrame, key: Sequence[str], label: str, folds: int, seed: int,
                     out: str = "fold") -> DataFrame:
    """Folds that keep class shares: rows ranked by hash within their class, dealt round-robin."""
    ranked = hash_rank(df, [label], list(key), seed, "__rank")
    return ranked.withColumn(out, F.pmod(F.col("__rank") - 1, F.lit(folds)).cast("int")).drop("__rank")


def label_codes(df: DataFrame, columns: dict[str, tuple[Column, Column | None]]) -> DataFrame:
    """Codes 0..k-1 for the distinct non-null values of each column, in sorted order.

    ``columns`` maps an output column name to (value as text, numeric sort key
    or None).  Text values sort by code point; a numeric key sorts numerically.
    The codes depend only on the value set, never on row order or
    partitioning.  Rows: (column_name, value, code, rows).
    """
    long = None
    for name, (value, numeric_key) in columns.items():
        key = numeric_key.cast("double") if numeric_key is not None else F.lit(None).cast("double")
        part = df.select(F.lit(name).alias("column_name"), value.alias("value"), key.alias("__kn"))
        part = part.where(F.col("value").isNotNull()).groupBy("column_name", "value", "__kn").agg(
            F.count(F.lit(1)).alias("rows"))
        long = part if long is None else long.unionByName(part)
    numbered = global_row_number(long, ["__kn", "value"], "place", by=["column_name"])
    return numbered.select("column_name", "value", (F.col("place") - 1).alias("code"), "rows")


def standardize(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fit z-scores on training rows: mean and **population** deviation (scale 1 for a constant)."""
    row = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"] or 0.0, s if s else 1.0)
    return out


def apply_scaling(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Apply fitted z-score parameters as plain column arithmetic."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})
