"""String expressions that keep text work inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Trim every kind of white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.regexp_replace(c, r"\s+", " "))


def parse_long(col: Column | str) -> Column:
    """Read trimmed text as a base-10 integer; anything else gives NULL."""
    c = strip_ws(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def quote_name(name: str) -> str:
    """Back-tick quote a column name so dots, spaces and colons are taken literally."""
    return "`" + name.replace("`", "``") + "`"
