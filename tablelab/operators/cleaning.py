"""Cleaning: junk-tolerant number parsing, placeholders to NULL, null counts, gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.text import strip_ws
from tablelab.operators.sequences import carry, join_carry, with_buckets

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def to_number(col: Column | str, target: str = "double", strip: str = "_") -> Column:
    """Remove every ``strip`` character, trim, and read a plain decimal number.

    NULL or text that is not a plain decimal number gives NULL (the lenient
    mode).  A ``bigint`` target also needs an integral value.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = strip_ws(F.regexp_replace(c, "[" + strip + "]", "") if strip else c)
    valid = cleaned.rlike(_DECIMAL)
    if target == "bigint":
        dec = cleaned.try_cast("decimal(38,9)")
        return F.when(valid & (dec == F.floor(dec)), dec.try_cast("bigint"))
    return F.when(valid, cleaned.try_cast(target))


def null_if_in(col: str, values: Sequence[str]) -> Column:
    """Whole-cell placeholders become NULL; other values pass through."""
    return F.when(~F.col(col).isin(*values), F.col(col))


def recode(col: str, mapping: dict, dtype: str = "int") -> Column:
    """Whole-cell lookup; unmapped values (and NULL) give NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, F.col(col)).cast(dtype)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass: (column_name, position, null_count, has_nulls)."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(f"c{i}") for i, n in enumerate(names)])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"c{i}").cast("bigint").alias("null_count"))
        for i, n in enumerate(names)])))
    return rows.withColumn("has_nulls", F.col("null_count") > 0)


def fill_gaps(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str],
              large_groups: bool = False) -> DataFrame:
    """Forward fill, then backward fill of leading gaps, within each ``by`` group in ``order``.

    Values never cross groups; ``order`` columns sort ascending, NULLs last.
    The fills are windows partitioned by the group.  With ``large_groups``, for
    groups that may hold a large share of all rows, rows are cut into range buckets over
    (by, order) so a large group is spread over many tasks: inside a bucket
    the fills are windows over (bucket, group), and across buckets the last
    (or first) non-null value of the group's neighbouring buckets is carried
    in from a per-bucket summary.
    """
    by = list(by)
    if not large_groups:
        # Plain columns, so that all the fills share one sort: an expression would be sorted anew for each.
        w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        back = w.rowsBetween(Window.unboundedPreceding, 0)
        ahead = w.rowsBetween(0, Window.unboundedFollowing)
        return df.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(back),
                                             F.first(c, ignorenulls=True).over(ahead)) for c in cols})
    b = with_buckets(df, [*by, *order])
    values = {c: F.col(c) for c in cols}
    b = join_carry(b, carry(b, by, values, forward=True), by)
    b = b.withColumnsRenamed({f"__c_{c}": f"__f_{c}" for c in cols})
    b = join_carry(b, carry(b, by, values, forward=False), by)
    w = Window.partitionBy("__b", *by).orderBy("__k")
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(back), F.col(f"__f_{c}"),
                            F.first(c, ignorenulls=True).over(ahead), F.col(f"__c_{c}")) for c in cols}
    out = b.withColumns(filled)
    return out.drop("__b", "__k", *[f"__f_{c}" for c in cols], *[f"__c_{c}" for c in cols])
