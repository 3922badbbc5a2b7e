"""Streaming upsert of the rating feed into the current-ratings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import scratch_path
from tablelab.sources.tables import SCHEMAS, stream_glob
from tablelab.streaming.upsert import read_current, start_upsert

KEY = ["userId", "movieId"]


def current_ratings_stream(feed: DataFrame) -> DataFrame:
    """Running current rating per key: the greatest (timestamp, rating) seen so far."""
    rated = feed.where(F.col("rating").isNotNull())
    return rated.groupBy(*KEY).agg(F.max(F.struct("timestamp", "rating")).alias("cur"))


def run_ratings_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Consume everything now in ``source`` (Parquet files) and merge it into ``target``."""
    reader = spark.readStream.schema(SCHEMAS["movie_ratings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = start_upsert(current_ratings_stream(reader.parquet(source)), target, checkpoint, KEY, "cur")
    query.awaitTermination()


def read_ratings_target(spark: SparkSession, target: str) -> DataFrame:
    cur = read_current(spark, target)
    return cur.select(*KEY, "cur.rating", "cur.timestamp")


def ratings_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed of ``data_dir`` into a fresh target and return the resulting table."""
    root = scratch_path(spark, "ratings-stream")
    run_ratings_upsert(spark, stream_glob(data_dir, "movie_ratings"), os.path.join(root, "target"),
                       os.path.join(root, "checkpoint"))
    return read_ratings_target(spark, os.path.join(root, "target"))


# After the whole feed is consumed the target equals the batch current-ratings table without versions.
def _ratings_stream_sql() -> str:
    from tablelab.plans.ratings import RATINGS_LATEST_SQL
    return f"SELECT userId, movieId, rating, timestamp FROM ({RATINGS_LATEST_SQL})"


RATINGS_STREAM_UPSERT_SQL = _ratings_stream_sql()
