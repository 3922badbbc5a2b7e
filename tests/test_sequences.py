import random

import pandas as pd
import pytest

from tablelab.operators.cleaning import fill_gaps
from tablelab.plans import events


def _events(spark):
    # Made-up event log: user 1 holds a third of the rows; NULL users, NULL times and ties included.
    rng = random.Random(11)
    types = ["view", "click", "purchase", "error", "signup", None]
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.choice([2, 3, 4, 5, None])
        ts = None if rng.random() < 0.02 else pd.Timestamp("2024-01-01") + pd.Timedelta(minutes=rng.randint(0, 500))
        rows.append((i // 2, ts.to_pydatetime() if ts is not None else None, user, rng.choice(types),
                     None if rng.random() < 0.1 else float(rng.randint(1, 9)), None))
    return spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, "
                                       "value double, props string"), pd.DataFrame(
        rows, columns=["event_id", "ts", "user_id", "event_type", "value", "props"])


def _ordered(pdf):
    pdf = pdf.assign(_null=pdf.ts.isna(), _u=pdf.user_id.fillna(-1))
    return pdf.sort_values(["_u", "_null", "ts", "event_id"], kind="stable")


def test_sequence_scans_match_brute_force(spark):
    df, pdf = _events(spark)
    got_pairs = {r.user_id: r.pairs for r in events.adjacent_pairs(df, "click", "purchase").collect()}
    got_spans = {r.user_id: (r.total, r.counted) for r in events.sum_outside_spans(df).collect()}
    for user, g in _ordered(pdf).groupby("_u", sort=False):
        key = None if user == -1 else user
        t = list(g.event_type)
        assert got_pairs[key] == sum(1 for a, b in zip(t, t[1:]) if a == "click" and b == "purchase")
        open_, total, counted = False, 0.0, 0
        for typ, val in zip(g.event_type, g.value):
            if open_:
                if typ == "signup":
                    open_ = False
                continue
            if typ == "error":
                open_ = True
                continue
            total += 0.0 if pd.isna(val) else val
            counted += 1
        assert got_spans[key] == (total, counted)


@pytest.mark.parametrize("large_groups", [True, False])
def test_fill_gaps_with_a_hot_group(spark, large_groups):
    rng = random.Random(4)
    rows = [(("hot" if i % 2 else f"c{i % 7}"), i, None if rng.random() < 0.5 else float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t long, v double")
    got = {(r.g, r.t): r.v for r in fill_gaps(df, ["v"], ["g"], ["t"], large_groups=large_groups).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t"])
    pdf["f"] = pdf.groupby("g").v.transform(lambda s: s.ffill().bfill())
    for r in pdf.itertuples():
        assert got[(r.g, r.t)] == r.f or (pd.isna(got[(r.g, r.t)]) and pd.isna(r.f))
