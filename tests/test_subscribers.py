import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.operators.features import split_exact
from tablelab.operators.logistic import fit_logistic
from tablelab.operators.relational import sample_n
from tablelab.plans import subscribers
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (subscribers.churn_by_segment, subscribers.CHURN_BY_SEGMENT_SQL),
    (subscribers.subscriber_slices, subscribers.SUBSCRIBER_SLICES_SQL)])
def test_same_as_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_churn_risk_is_the_minimum(spark, sf001):
    got = subscribers.churn_risk(spark, sf001).toPandas()
    assert abs(got["probability"].sum() - got["churned"].sum()) < 1e-6 * len(got)
    rows = subscribers._charged(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[subscribers.FEATURES].to_numpy(float)])
    y = (rows["Churn"] == "Yes").to_numpy(float)
    weights = np.zeros(3)
    for _ in range(50):  # plain Newton steps on all rows
        p = 1 / (1 + np.exp(-x @ weights))
        ridge = np.diag([0, 1, 1])
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights)
    want = dict(zip(rows["customer_id"], 1 / (1 + np.exp(-x @ weights))))
    assert all(math.isclose(p, want[i], rel_tol=1e-7) for i, p in zip(got["customer_id"], got["probability"]))


def test_logistic_without_two_classes_or_rows(spark):
    rows = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y int")
    assert fit_logistic(rows, ["x"], F.col("y") == 1) == [math.inf, 0.0]
    assert fit_logistic(rows, ["x"], F.col("y") == 0) == [-math.inf, 0.0]
    assert fit_logistic(rows.limit(0), ["x"], F.col("y") == 1) == [0.0, 0.0]
    parted = spark.createDataFrame([(float(i), int(i > 5)) for i in range(12)], "x double, y int")
    assert all(map(math.isfinite, fit_logistic(parted, ["x"], F.col("y") == 1)))


def test_model_comparison(spark, sf001):
    got = {r.model: r for r in subscribers.churn_model_comparison(spark, sf001).collect()}
    size = subscribers._charged(spark, sf001).count()
    assert set(got) == {"logistic", "tree", "forest"} and len({r.tp + r.fn for r in got.values()}) == 1
    for r in got.values():
        assert r.tp + r.fp + r.fn + r.tn == r.test_rows == math.ceil(0.2 * size)
        assert math.isclose(r.accuracy, (r.tp + r.tn) / r.test_rows)


def test_sample_depends_on_seed_and_ids_alone(spark, sf001):
    table = subscribers.read_table(spark, sf001, "subscribers")
    first, second = subscribers.subscriber_sample(spark, sf001), subscribers.subscriber_sample(spark, sf001, seed=7)
    drawn = {tuple(r) for r in first.collect()}
    assert len(drawn) == 333 and drawn <= {tuple(r) for r in table.collect()}
    assert drawn == {tuple(r) for r in sample_n(table.orderBy("tenure").repartition(5), 333, ["customer_id"]).collect()}
    assert drawn != {tuple(r) for r in second.collect()}


@pytest.mark.parametrize("fraction", [0.0, 0.2, 0.5, 1.0])
def test_exact_split(spark, fraction):
    rows = spark.range(1001).selectExpr("id", "if(id < 700, 'a', 'b') as g")
    tests = split_exact(rows, ["id"], fraction, 3).where("is_test")
    assert tests.count() == math.ceil(1001 * fraction)
    counts = split_exact(rows, ["id"], fraction, 3, ["g"]).where("is_test").groupBy("g").count().collect()
    assert dict(map(tuple, counts)) == {g: n for g, n in (("a", math.ceil(700 * fraction)),
                                                         ("b", math.ceil(301 * fraction))) if n}
