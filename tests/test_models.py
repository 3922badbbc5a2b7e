import math

import numpy as np
from pyspark.sql import functions as F

from tablelab.operators import clustering
from tablelab.operators.clustering import lloyd_fixed_points, nearest, ward_merges
from tablelab.operators.forecast import fit_series
from tablelab.plans import cases


def test_ward_merges_never_fall():
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 1, (5, 2)), rng.normal(8, 1, (5, 2))])
    merges = ward_merges(pts, np.ones(10))
    d = [m[3] for m in merges]
    assert len(merges) == 9 and all(b >= a - 1e-12 for a, b in zip(d, d[1:]))
    assert merges[-1][4] == 10


def test_forecast_components_add_up():
    import pandas as pd
    days = np.arange(18000, 18100)
    y = 100 + 5 * (days - 18000) + 10 * np.sin(2 * np.pi * days / 7)
    frame = pd.DataFrame({"day": np.concatenate([days, days[-1] + np.arange(1, 8)]),
                          "y": np.concatenate([y, np.full(7, np.nan)]),
                          "is_future": [False] * 100 + [True] * 7})
    out = fit_series(frame, 1.96)
    assert np.allclose(out.trend + out.weekly, out.yhat, rtol=1e-9)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    weekly = out.weekly.to_numpy()
    assert abs(weekly[:7].sum()) < 1e-6
    fut = out[out.is_future]
    truth = 100 + 5 * (fut.day - 18000) + 10 * np.sin(2 * np.pi * fut.day / 7)
    assert (np.abs(fut.yhat - truth) / truth).mean() < 0.02


def test_case_forecast_shape(spark, sf001):
    fc = cases.case_forecast(spark, sf001).toPandas()
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()
    fut = fc[fc.is_future].groupby(["country", "measure"]).size()
    assert (fut == 7).all()


def test_all_starts_reach_their_fixed_points_together(spark):
    x = np.random.default_rng(5).normal(size=(300, 4))
    points = spark.createDataFrame([(v,) for v in x.tolist()], "x array<double>")
    found = lloyd_fixed_points(points, [x[:k].tolist() for k in (1, 2, 6)])
    for cost, centres in found:
        d = ((x[:, None, :] - np.array(centres)) ** 2).sum(2)
        assert math.isclose(cost + (x ** 2).sum(), d.min(1).sum(), rel_tol=1e-9)
        assert np.allclose([x[d.argmin(1) == c].mean(0) for c in range(len(centres))], centres)


def test_steps_between_passes_end_at_a_fixed_point_too(spark, monkeypatch):
    x = np.random.default_rng(6).normal(size=(4000, 4))
    points, passes, sums = spark.createDataFrame([(v,) for v in x.tolist()], "x array<double>"), [], clustering._member_sums
    monkeypatch.setattr(clustering, "LOOSE", 800)
    monkeypatch.setattr(clustering, "_member_sums", lambda *args: passes.append(args) or sums(*args))
    lloyd_fixed_points(points, [x[:6].tolist()])
    plain = len(passes)
    (cost, centres), = lloyd_fixed_points(points, [x[:6].tolist()], plain=0)
    assert len(passes) - plain < plain / 2
    d = ((x[:, None, :] - np.array(centres)) ** 2).sum(2)
    assert math.isclose(cost + (x ** 2).sum(), d.min(1).sum(), rel_tol=1e-9)
    assert np.allclose([x[d.argmin(1) == c].mean(0) for c in range(6)], centres)


def test_nearest_of_many_centres(spark):
    rng = np.random.default_rng(5)
    x, centres = rng.normal(size=(60, 64)), rng.normal(size=(300, 64))
    centres[200] = centres[7]  # a tie goes to the lower number
    x[0] = centres[7]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, x array<double>")
    near = nearest(F.col("x"), centres.tolist())
    # Distances are computed once for both columns, by one function call per block of rows.
    found = rows.select("id", near["cluster"].alias("c"), near["d2"].alias("d2"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    d2 = ((x[:, None] - centres[None]) ** 2).sum(2)
    got = sorted(found.collect())
    assert [r.c for r in got] == d2.argmin(1).tolist() and got[0].c == 7
    assert np.allclose([r.d2 for r in got], d2.min(1))
