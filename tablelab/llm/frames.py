"""Carrying a table's other columns past an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and one struct ``extra`` holding every other column.

    Operators work on this form, so no column of the caller can clash with
    their own working columns.
    """
    others = [named(c) for c in docs.columns if c not in (id_col, text_col)]
    extra = F.struct(*others) if others else F.lit(None).cast("boolean")
    return docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"), extra.alias("extra"))


def unpacked(frame: DataFrame, docs: DataFrame, id_col: str, text_col: str, results: list[str]) -> DataFrame:
    """The columns of ``docs`` in their order, then ``results``.

    A column of ``docs`` named like a result gives way to the result.
    """
    place = {id_col: F.col("doc_id"), text_col: F.col("text")}
    kept = [place.get(c, F.col("extra")[c]).alias(c) for c in docs.columns if c not in results]
    return frame.select(*kept, *results)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                   text_col: str = "text", max_rows: int = 30_000) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents, drawn by a hash of the id.

    The draw comes before the join, so the labels are few enough to send to
    every task and no text is shuffled.
    """
    labels = labels.select(named(id_col).alias("labelled"), named(label_col).alias("label")).dropna()
    share = min(1.0, max_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("labelled", F.lit("draw")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(named(id_col).alias("labelled"), named(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "labelled").select("text", "label")


def store(table: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back; Spark then deletes at once what it shuffled for it."""
    spark, setting = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        table.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    return spark.read.parquet(path)
