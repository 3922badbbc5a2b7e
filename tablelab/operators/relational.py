"""Relational building blocks: ranked top-k, ties at a maximum, global row numbers.

All of them are built so that no step needs a single-partition window over
unaggregated rows: maxima are aggregated (with map-side partial aggregation)
and joined back, and global positions come from range buckets whose
boundaries are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.sequences import with_buckets


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so the ranking window only ever
    sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows whose ``col`` equals the column's global maximum (ties kept, NULLs never match)."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def rows_at_group_max(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Per group of ``by``, every row tied at the group's maximum ``col``.

    The maxima come from a hash aggregate (partial aggregation before the
    shuffle) and are joined back on the group key *and* the value, so even a
    group holding a third of all rows is spread over many join tasks.
    Rows with a NULL key or value take no part, as with SQL equality.
    """
    valid = df.where(F.col(col).isNotNull())
    for b in by:
        valid = valid.where(F.col(b).isNotNull())
    maxima = valid.groupBy(*by).agg(F.max(col).alias(col))
    return valid.join(maxima, on=[*by, col], how="left_semi")


def global_row_number(df: DataFrame, order: Sequence[str], out_col: str = "row_num", buckets: int | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Consecutive 1-based positions in ``order``, from 1 again in each ``by`` group, NULLs last.

    Rows are cut into range buckets over all the columns and numbered within
    these; the rows in earlier buckets are added.  So neither the table nor a
    group is ever in one task, and only rows equal in every column share a
    bucket.  Groups must not be null.
    """
    bucketed = with_buckets(df, [*by, *order], buckets)
    counts = bucketed.groupBy("__b", *by).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__b", *by, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("__b", *by).orderBy("__k"))
    return bucketed.join(offsets, ["__b", *by]).withColumn(out_col, place + F.col("__offset")).select(*df.columns, out_col)


def select_at(df: DataFrame, positions: Sequence[int] | slice) -> DataFrame:
    """Columns by zero-based position: a list (negative positions count from the end) or a slice."""
    names = df.columns
    chosen = names[positions] if isinstance(positions, slice) else [names[p] for p in positions]
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The numeric columns, without the excluded ones (for example the target)."""
    from pyspark.sql.types import NumericType
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) of ``order``, zero-based; needs a unique order."""
    return df.orderBy(*order).offset(start).limit(max(stop - start, 0))


def tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ascending ``order``, returned in that order (a reverse top-k, no driver collect)."""
    reverse = [F.col(c).desc_nulls_first() for c in order]
    return df.orderBy(*reverse).limit(n).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer) without replacement, chosen by an md5 of seed and key.

    The choice depends only on the key values, not on partitioning, and is a
    top-``n`` (each task keeps at most ``n`` candidates).
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))
    return df.orderBy(h, *key).limit(n)
