import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelab.plans import cases
from tablelab.streaming import cases as case_stream
from tablelab.streaming.upsert import read_current


def _split_feed(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order, one file per future micro-batch."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part", order_col).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch{p}"))
    return [os.path.join(folder, f"batch{p}") for p in range(1, parts + 1)]


def _stage(src_batches, dst, upto):
    """Move the first ``upto`` batch files into the stream's source folder."""
    os.makedirs(dst, exist_ok=True)
    for i, b in enumerate(src_batches[:upto]):
        for name in os.listdir(b):
            if name.endswith(".parquet"):
                target = os.path.join(dst, f"part{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(b, name), target)


def _assert_one_row_per_key(spark, target, key):
    stored = read_current(spark, target)
    assert stored.count() == stored.select(*key).distinct().count() > 0


def test_case_stream_matches_batch(spark, odd, tmp_path):
    reports = spark.read.parquet(os.path.join(odd, "case_reports.parquet"))
    batches = _split_feed(spark, reports.withColumn("__o", F.col("Last_Update")), str(tmp_path / "split"), 3, "__o")
    src = str(tmp_path / "src")
    _stage(batches, src, 3)
    case_stream.run_case_stream(spark, src, str(tmp_path / "t"), str(tmp_path / "late"), str(tmp_path / "c"),
                                files_per_batch=1)
    _assert_one_row_per_key(spark, str(tmp_path / "t"), case_stream.KEY)
    got = case_stream.read_case_target(spark, str(tmp_path / "t"))
    want = cases.case_reports_current(spark, odd).drop("reports")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = spark.read.parquet(str(tmp_path / "late"))
    expected = reports.where(F.col("Last_Update") > F.col("Date").cast("timestamp_ntz") + F.expr("INTERVAL 48 HOURS"))
    assert late.count() == expected.count()
