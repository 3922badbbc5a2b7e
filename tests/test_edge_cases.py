"""Inputs that are rare in the tables but allowed."""
from tablelab.operators.profiling import bootstrap_mean_interval
from tablelab.plans.events import parse_props


def test_bootstrap_with_a_value_repeated_often(spark):
    # 100 fares, one of them 40 times.
    fares = [50.0] * 40 + [float(20 + i) for i in range(60)]
    df = spark.createDataFrame([("a", f) for f in fares], "g string, fare double")
    r = bootstrap_mean_interval(df, "fare", ["g"]).first()
    mean = sum(fares) / 100
    se = (sum((f - mean) ** 2 for f in fares) / 100) ** 0.5 / 10
    assert abs(r.lower - (mean - 1.96 * se)) < 0.25 * se and abs(r.upper - (mean + 1.96 * se)) < 0.25 * se


def test_json_must_end_with_the_object(spark):
    # Made-up properties, most of them broken.
    rows = ['{"k": 7}', ' {"k": 7} ', '{"k": 7} x', '{"k": 7}, {"k": 8}', '{"k": 7}, "b": 2', '{"k": 7}] x', '{"k": 7}} x',
            '{"k": 7, "k": 8}', "[1]", "", None]
    got = parse_props(spark.createDataFrame(list(enumerate(rows)), "event_id long, props string")).collect()
    assert {r.event_id: r.k for r in got if r.valid} == {0: 7, 1: 7}
    assert all(r.k is None and r["keys"] == [] for r in got if not r.valid)
