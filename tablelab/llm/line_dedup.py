"""Removal of lines that many documents share.

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted; the lines over the threshold are dropped and each text is put
together again by line position.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import packed, unpacked

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; pure ASCII strings take the faster built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but one of them.

    Lines are equal when they agree after stripping ASCII white space at both
    ends and lower-casing A to Z.  Keys shorter than ``min_chars`` code points
    are never dropped.  A dropped key stays, with all its lines, in the largest
    document id that holds it.  Returns the columns of ``docs`` with the text
    rewritten, plus ``n_lines`` (before dropping) and ``n_dropped``.

    A null text counts as one empty line and comes back as an empty text.  Rows
    that share an id count as one document.  A row without an id is not
    counted and keeps its lines.
    """
    base = packed(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    version = F.xxhash64("text").alias("version")
    line = base.select("doc_id", version, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    core = line.select("doc_id", "version", "pos", F.btrim("line", F.lit(WHITE_SPACE)).alias("core"))
    key = ascii_lower(F.col("core"))
    keyed = core.where((F.char_length("core") >= min_chars) & F.col("doc_id").isNotNull()).select(
        "doc_id", "version", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))

    common = (keyed.groupBy("h1", "h2")
              .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (keyed.join(common, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id", "version").agg(F.collect_list("pos").alias("gone")))

    lines = base.select("doc_id", version, "extra", F.split("text", "\n").alias("lines"))
    joined = lines.join(dropped, ["doc_id", "version"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda i: F.get(F.col("lines"), i)))
    rebuilt = joined.select(
        "doc_id", "extra", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("gone")), F.lit(0)).cast("long").alias("n_dropped"))
    return unpacked(rebuilt, docs, id_col, text_col, ["n_lines", "n_dropped"])
