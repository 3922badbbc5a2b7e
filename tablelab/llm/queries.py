"""The operators applied to the tables of a folder.

Each function takes a session and the folder of the Parquet tables, reads its
table whole and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm import (bpe, decontaminate, hard_negatives, line_dedup, long_repeats, near_duplicates, pieces,
                          quality, sentence_spans, sharding, toxicity, vector_search)
from tablelab.llm.frames import labelled_texts


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def _sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before."""
    return sentence_spans.dedup_sentence_spans(_texts(spark, data_dir))


def document_tokens_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's BPE tokens, and the digest of the text they decode to."""
    file = bpe.tokenizer_file()
    encoded = bpe.encode_documents(_texts(spark, data_dir), file)
    return _token_digests(bpe.decode_documents(encoded, file), ",")


def document_pieces_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    file = pieces.piece_model_file()
    encoded = pieces.encode_pieces(_texts(spark, data_dir), file)
    return _token_digests(pieces.decode_pieces(encoded, file), " ")


def _token_digests(decoded: DataFrame, separator: str) -> DataFrame:
    ids = F.concat_ws(separator, F.col("tokens").cast("array<string>"))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), _sha256("text").alias("decoded_sha256"))


def _labelled(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Texts with their label, without those whose id falls in the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(folds) != held_out)
    return labelled_texts(_texts(spark, data_dir), labels, label)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _predictions(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.select("doc_id", (_fold(folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    model = toxicity.learn(_labelled(spark, data_dir, "toxic", 5, 0))
    return _predictions(toxicity.score_toxicity(_texts(spark, data_dir), model), 5, 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    model = quality.learn(_labelled(spark, data_dir, "quality", 3, 1))
    return _predictions(quality.score_quality(_texts(spark, data_dir), model), 3, 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth embedding."""
    x = F.col("embedding").cast("array<double>")
    usable = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * 1024)).alias("vector"))
    return vector_search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five best rows of equal label, in whole numbers."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.abs(v) < float("inf"))
    vectors = embeddings.where(finite).select("vec_id", "label", F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen even shards by document id, and the shard after a seventeenth is added."""
    placed = sharding.assign_shards(_texts(spark, data_dir), [1.0] * 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as common, and the digest of the rest."""
    cleaned = line_dedup.dedup_lines(_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def documents_without_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cleaned = long_repeats.remove_long_repeats(_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256("text").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the word edits between them."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.find_contamination(_texts(spark, data_dir), benchmark)
