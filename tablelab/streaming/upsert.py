"""Keyed upserts from a stream into a stored table with one row per key.

The target folder holds numbered versions of the table.  Each batch is merged
with the newest finished version into the next one, so readers never see a
half-written table and a repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, target: str, file: str = "") -> list[int]:
    """Numbers of the versions in ``target``, in order; with ``file``, of those that hold it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/version=*{file}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(str(f.getPath()).removesuffix(file).rsplit("=", 1)[1]) for f in found)


def merge_into(target: str, key: Sequence[str], value: str):
    """A ``foreachBatch`` function that merges a batch into ``target``: per key, the greatest ``value`` stays.

    Of the versions that it wrote itself it keeps the last two, the older one for readers still at work.
    """
    made: list[str] = []

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*key, value)
        if _versions(spark, target, "/_SUCCESS"):
            rows = rows.unionByName(read_current(spark, target))
        path = f"{target}/version={max(_versions(spark, target), default=0) + 1}"
        rows.groupBy(*key).agg(F.max(value).alias(value)).write.parquet(path)
        made.append(path)
        if len(made) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return merge


def start_upsert(current: DataFrame, target: str, checkpoint: str, key: Sequence[str], value: str):
    """Start the streaming upsert of an aggregated (update-mode) DataFrame into ``target``."""
    return current.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(merge_into(target, key, value)).trigger(availableNow=True).start()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of the table: the key columns and the value struct."""
    return spark.read.parquet(f"{target}/version={_versions(spark, target, '/_SUCCESS')[-1]}")
