"""File sources: CSV tables, one-name-per-line or JSON lookups, and labelled file folders.

All readers return DataFrames and read in parallel across files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import quote_name, strip_ws


def read_csv(spark: SparkSession, path: str, *, schema: str | None = None, columns: Sequence[str] | None = None,
             names: Sequence[str] | None = None, null_tokens: Sequence[str] = ("", "NA"),
             header: bool = True) -> DataFrame:
    """A CSV table with a declared (or inferred) schema, optional column subset and headerless names.

    Byte-order marks and bare-CR line ends are read correctly; ``null_tokens``
    become NULL (CSV text such as ``NA`` is not NULL by default); NaN in
    floating columns becomes NULL, so averages skip it.
    """
    reader = spark.read.option("header", header and names is None).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if names is not None:
        df = df.toDF(*names)
    cleaned = []
    for f in df.schema.fields:
        c = F.col(quote_name(f.name))
        if f.dataType.typeName() == "string":
            c = F.when(~c.isin(*null_tokens), c)
        elif f.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        cleaned.append(c.alias(f.name))
    out = df.select(*cleaned)
    return out.select(*[quote_name(c) for c in columns]) if columns else out


def read_lookup(spark: SparkSession, path: str, fmt: str = "lines") -> DataFrame:
    """A lookup list: ``lines`` (one trimmed name per line, with its line number), ``json``
    (one object mapping ids to names) or ``listing`` (``id: 'name'`` lines).  Rows: (key, name)."""
    if fmt == "json":
        whole = spark.read.option("wholetext", True).text(path)
        entries = whole.select(F.explode(F.from_json("value", "map<string,string>")).alias("key", "name"))
        return entries.select(F.col("key"), F.col("name"))
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("__pos"), "value")
    if fmt == "listing":
        pat = r"^\s*\{?\s*(\d+)\s*:\s*['\"](.*)['\"]\s*,?\s*\}?\s*$"
        return lines.select(F.regexp_extract("value", pat, 1).alias("key"),
                            F.regexp_extract("value", pat, 2).alias("name")).where(F.col("key") != "")
    named = lines.select(F.col("__pos"), strip_ws("value").alias("name")).where(F.col("name") != "")
    return named.select(F.col("__pos").cast("string").alias("key"), "name")


def scan_labelled_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Manifest of a folder tree of files: (path, split, label, name, length); dot files are skipped.

    The split and the class label come from the two folders above each file
    (``root/<split>/<label>/<file>``).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", pattern).load(root).select("path", "length")
    parts = F.split("path", "/")
    name = F.element_at(parts, -1)
    out = files.select("path", F.element_at(parts, -3).alias("split"), F.element_at(parts, -2).alias("label"),
                       name.alias("name"), "length")
    return out.where(~F.col("name").startswith("."))
