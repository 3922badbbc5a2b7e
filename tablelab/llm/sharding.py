"""Dealing records to weighted shards by rendezvous hashing of their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.frames import named


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose draw for this key is smallest.

    Each shard draws an exponential variate from the hash of (key, shard)
    with its weight as the rate, so it wins a share of keys in proportion to
    its weight.  Adding a shard changes no other draw: the only keys that
    move are those that the new shard wins.
    """
    hashed = F.xxhash64(key.cast("string"))
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(hashed, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / F.lit(2.0 ** 53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
                  next_weight: float = 1.0) -> DataFrame:
    """Shard, slot and size of every record.

    ``weights`` has one positive number per shard.  Returns the id column and
    ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (0, 1, 2, ... within the shard, no gaps) and ``grown_shard``, the
    shard once another one of ``next_weight`` is added.

    A null text has size 1 and the checksum of an empty text.  Rows with equal
    ids, or without an id, share a shard and take different slots.  Texts are
    not shuffled.
    """
    if not weights or min(*weights, next_weight) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = F.coalesce(named(text_col), F.lit(""))
    rows = docs.select(
        named(id_col).alias("key"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), rendezvous_shard(named(id_col), weights).alias("shard"),
        rendezvous_shard(named(id_col), [*weights, next_weight]).alias("grown_shard"))

    # A shard is numbered in buckets, so that its rows never meet in one task.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit("slot"), "key"), F.lit(buckets)))
    starts = rows.groupBy("shard", "bucket").count().selectExpr(
        "shard", "bucket", "sum(count) over (partition by shard order by bucket) - count as start")
    numbered = rows.selectExpr(
        "*", "row_number() over (partition by shard, bucket order by key, text_crc32) - 1 as place")
    return numbered.join(starts, ["shard", "bucket"]).select(
        F.col("key").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"),
        "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id",
                 files_per_shard: int = 1) -> None:
    """Write every record, all columns, as Parquet below ``path/shard=<n>``."""
    placed = docs.withColumn("shard", rendezvous_shard(named(id_col), weights))
    part = F.pmod(F.xxhash64(F.lit("file"), named(id_col)), F.lit(files_per_shard))
    placed.repartition(len(weights) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
