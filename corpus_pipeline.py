"""Cleaning a document collection for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import bpe, decontaminate, line_dedup, near_duplicates, toxicity
from tablelab.llm.frames import labelled_texts, packed, unpacked
from tablelab.session import scratch_path


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, whatever they are called, from rows in packed form."""
    return unpacked(rows, docs, "doc_id", "text", [])


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labelled ones doesn't find toxic."""
    model = toxicity.learn(labelled_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "toxic"))
    return _whole(toxicity.score_toxicity(packed(docs, "doc_id", "text"), model).where("score < 0.5"), docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    cleaned = _whole(line_dedup.dedup_lines(packed(docs, "doc_id", "text")), docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents in packed form, with a ``row_key`` that tells apart different texts of one id."""
    return packed(docs, "doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates, once."""
    keyed = _with_key(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, "row_key").select("row_key", "component_id").distinct()
    kept = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least")).select("least.row_key")
    return _whole(keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]), docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _with_key(docs)
    found = decontaminate.find_contamination(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "row_key")
    return _whole(keyed.join(found.select("row_key").distinct(), "row_key", "left_anti"), docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The BPE tokens of each document."""
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
