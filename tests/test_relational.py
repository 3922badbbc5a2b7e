from pyspark.sql import functions as F

from tablelab.operators import relational as R


def test_positional_and_sampling_helpers(spark):
    df = spark.createDataFrame([(i, f"n{i}", float(i) / 2, i % 3) for i in range(20)],
                               "id long, name string, half double, grp int")
    assert R.select_at(df, [0, -1]).columns == ["id", "grp"]
    assert R.select_at(df, slice(1, 3)).columns == ["name", "half"]
    assert R.select_numeric(df, exclude=["grp"]).columns == ["id", "half"]
    assert [r.id for r in R.slice_rows(df, [F.col("id")], 3, 6).collect()] == [3, 4, 5]
    assert [r.id for r in R.tail(df, ["id"], 3).collect()] == [17, 18, 19]
    a = sorted(r.id for r in R.sample_n(df, 5, ["id"], seed=7).collect())
    b = sorted(r.id for r in R.sample_n(df.repartition(4), 5, ["id"], seed=7).collect())
    assert len(a) == 5 and a == b
    assert R.sample_n(df, 50, ["id"]).count() == 20
