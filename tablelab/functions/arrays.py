"""Arrays as matrices: nested arrays of equal rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape(values: Column, rows: int, columns: int) -> Column:
    """The values as ``rows`` arrays of ``columns`` each, filled row by row; null unless there are exactly as many."""
    filled = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.slice(values, i * columns + 1, F.lit(columns)))
    return F.when(F.size(values) == rows * columns, filled)


def block(matrix: Column, top: int, left: int, height: int, width: int) -> Column:
    """A part of a matrix; negative places count from the end."""
    def start(place: int) -> int:
        return place + 1 if place >= 0 else place

    return F.transform(F.slice(matrix, start(top), height), lambda row: F.slice(row, start(left), width))
