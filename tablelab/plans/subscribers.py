"""Telecom subscribers: who leaves, who is likely to, and excerpts of the table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import models as M
from tablelab.operators.features import split_exact
from tablelab.operators.logistic import fit_logistic, probability
from tablelab.operators.relational import ranked_top, sample_n
from tablelab.session import scratch_path
from tablelab.sources.tables import read_table, stored

SEGMENTS = ["Contract", "InternetService", "PaymentMethod", "gender", "SeniorCitizen"]
FEATURES = ["MonthlyCharges", "tenure"]
SEED = 42


def _left() -> Column:
    return F.coalesce(F.col("Churn") == "Yes", F.lit(False))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, churned ones, churn rate and mean tenure per value of each segment column.

    One aggregate per combination of the five columns, of which there are few;
    the segments are sums of those.
    """
    combined = read_table(spark, data_dir, "subscribers").groupBy(*SEGMENTS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_left()).alias("left"), F.sum("tenure").alias("months"),
        F.count("tenure").alias("with_tenure"))
    segments = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                         for c in SEGMENTS])
    totals = combined.select(F.inline(segments), "n", "left", "months", "with_tenure").groupBy(
        "column_name", "value").agg(*[F.sum(c).alias(c) for c in ("n", "left", "months", "with_tenure")])
    return totals.select("column_name", "value", F.col("n").alias("subscribers"), F.col("left").alias("churned"),
                         (F.col("left") / F.col("n")).alias("churn_rate"),
                         F.try_divide("months", "with_tenure").alias("mean_tenure"))


CHURN_BY_SEGMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS subscribers, "
    "count(*) FILTER (WHERE Churn = 'Yes') AS churned, count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate, "
    f"avg(tenure) AS mean_tenure FROM subscribers GROUP BY {c}" for c in SEGMENTS)


def _charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with known monthly charges."""
    return read_table(spark, data_dir, "subscribers").where(F.col("MonthlyCharges").isNotNull())


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's probability of leaving, from monthly charges and tenure."""
    rows = _charged(spark, data_dir)
    weights = fit_logistic(rows, FEATURES, _left())
    return rows.select("customer_id", _left().alias("churned"), probability(FEATURES, weights).alias("probability"))


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out counts and scores of three models of which subscribers leave.

    The logistic model is that of ``churn_risk``; the tree sees tenure alone.
    """
    rows = split_exact(_charged(spark, data_dir), ["customer_id"], 0.2, SEED).select(
        *[F.col(c).cast("double").alias(c) for c in FEATURES], _left().cast("double").alias("label"), "is_test")
    rows = stored(rows, "churn-split")
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    weights = fit_logistic(train, FEATURES, F.col("label") == 1)
    predicted = {"logistic": test.withColumn("prediction", (probability(FEATURES, weights) > 0.5).cast("double"))}
    folder = scratch_path(spark, "churn-models")
    for name, kind, model, features in (
            ("tree", "tree", M.tree(), ["tenure"]),
            ("forest", "forest", M.forest(), FEATURES)):
        fitted = M.save_and_reload(model.fit(M.assemble(train, features)), os.path.join(folder, name), kind)
        predicted[name] = fitted.transform(M.assemble(test, features))
    said, true = F.col("prediction") == 1, F.col("label") == 1
    out = None
    for name, scored in predicted.items():
        counts = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(said & true).alias("tp"),
                            F.count_if(said & ~true).alias("fp"), F.count_if(~said & true).alias("fn"),
                            F.count_if(~said & ~true).alias("tn")).select(F.lit(name).alias("model"), "*")
        out = counts if out is None else out.unionByName(counts)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select("*", F.try_divide(tp + F.col("tn"), "test_rows").alias("accuracy"),
                      F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
                      F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def subscriber_sample(spark: SparkSession, data_dir: str, n: int = 333, seed: int = SEED) -> DataFrame:
    """``n`` random subscribers, decided by the seed and their ids alone."""
    return sample_n(read_table(spark, data_dir, "subscribers"), n, ["customer_id"], seed)


def subscriber_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred subscribers by id, those at positions 199 to 1000, and the last ten.

    Both ends are found as the least and the greatest ids, so the table is
    never sorted or numbered as a whole.
    """
    rows = read_table(spark, data_dir, "subscribers")
    head = ranked_top(rows, [F.col("customer_id").asc()], 1001).withColumn("position", F.col("rank") - 1)
    views = head.withColumn("view", F.explode(F.filter(
        F.array(F.when(F.col("position") < 100, "first_100"), F.when(F.col("position") >= 199, "middle")),
        lambda v: v.isNotNull())))
    last = ranked_top(rows, [F.col("customer_id").desc()], 10).select(
        "*", (rows.select(F.count(F.lit(1))).scalar() - F.col("rank")).alias("position"), F.lit("last_10").alias("view"))
    return views.unionByName(last).select("view", F.col("position").cast("bigint").alias("position"), *rows.columns)


SUBSCRIBER_SLICES_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY customer_id) - 1 AS position, count(*) OVER () AS n, * FROM subscribers),
v AS (SELECT 'first_100' AS view, * FROM p WHERE position < 100
      UNION ALL SELECT 'middle', * FROM p WHERE position BETWEEN 199 AND 1000
      UNION ALL SELECT 'last_10', * FROM p WHERE position >= n - 10)
SELECT * EXCLUDE (n) FROM v
"""
