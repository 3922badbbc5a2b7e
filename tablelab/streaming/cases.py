"""Streaming maintenance of the current case-report table, with a side table of late reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import strip_ws
from tablelab.session import scratch_path
from tablelab.sources.tables import SCHEMAS, stream_glob
from tablelab.streaming.upsert import read_current, start_upsert

KEY = ["country", "province", "date"]
LATE_AFTER_HOURS = 48


def keyed_reports(reports: DataFrame) -> DataFrame:
    return reports.select(
        F.upper(strip_ws("Country_Region")).alias("country"), F.col("Province_State").alias("province"),
        F.col("Date").alias("date"), "SNo", "Last_Update", "Confirmed", "Deaths", "Recovered", "Lat", "Long")


def current_reports_stream(reports: DataFrame) -> DataFrame:
    """Running current report per key: the greatest (Last_Update, SNo) seen so far, with its values."""
    k = keyed_reports(reports)
    value = F.struct(F.col("Last_Update").alias("last_update"), F.col("SNo").alias("sno"),
                     F.col("Confirmed").alias("confirmed"), F.col("Deaths").alias("deaths"),
                     F.col("Recovered").alias("recovered"), F.col("Lat").alias("lat"), F.col("Long").alias("long"))
    return k.groupBy(*KEY).agg(F.max(value).alias("cur"))


def late_reports(reports: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Reports whose Last_Update is more than ``hours`` after the start of their Date."""
    start = F.col("Date").cast("timestamp_ntz")
    late = F.col("Last_Update") > start + F.make_dt_interval(F.lit(0), F.lit(hours))
    return keyed_reports(reports).where(late).select("SNo", *KEY, "Last_Update")


def run_case_stream(spark: SparkSession, source: str, target: str, side: str, checkpoint: str,
                    files_per_batch: int | None = None) -> None:
    """Consume everything now in ``source``: merge into ``target`` and append late reports to ``side``."""
    reader = spark.readStream.schema(SCHEMAS["case_reports"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(source)
    merge = start_upsert(current_reports_stream(feed), target, os.path.join(checkpoint, "current"), KEY, "cur")
    late = late_reports(feed).writeStream.format("parquet").option("path", side) \
        .option("checkpointLocation", os.path.join(checkpoint, "late")).trigger(availableNow=True).start()
    merge.awaitTermination()
    late.awaitTermination()


def read_case_target(spark: SparkSession, target: str) -> DataFrame:
    cur = read_current(spark, target)
    return cur.select(*KEY, "cur.confirmed", "cur.deaths", "cur.recovered", "cur.lat", "cur.long",
                      "cur.last_update")


def case_stream_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the case reports of ``data_dir`` into a fresh current table and return it."""
    root = scratch_path(spark, "case-stream")
    source = stream_glob(data_dir, "case_reports")
    run_case_stream(spark, source, os.path.join(root, "target"), os.path.join(root, "late_reports"),
                    os.path.join(root, "checkpoint"))
    return read_case_target(spark, os.path.join(root, "target"))


# After the whole feed is consumed the target equals the batch current-report table without its report count.
def _case_stream_sql() -> str:
    from tablelab.plans.cases import CURRENT_REPORTS_SQL
    return f"""SELECT country, province, date, confirmed, deaths, recovered, lat, long, last_update
FROM ({CURRENT_REPORTS_SQL})"""


CASE_STREAM_CURRENT_SQL = _case_stream_sql()
