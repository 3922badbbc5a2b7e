import json
import math

import pandas as pd
import pytest

from tablelab.plans import events, pets
from tests.oracle import assert_same_rows, duckdb_frame


def test_props_parse_matches_python_json(spark, odd):
    got = events.event_props_parse(spark, odd).toPandas()
    src = duckdb_frame("SELECT event_id, props FROM events", odd)
    for (eid, props), (_, row) in zip(src.itertuples(index=False), got.iterrows()):
        assert row.event_id == eid
        try:
            obj = json.loads(props) if props is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert not row.valid and pd.isna(row.k) and list(row["keys"]) == []
            continue
        assert row.valid and list(row["keys"]) == list(obj.keys())
        k = obj.get("k")
        want = k if isinstance(k, int) and not isinstance(k, bool) and -2 ** 63 <= k < 2 ** 63 else None
        assert (pd.isna(row.k) and want is None) or row.k == want


def _profile(text):
    if text is None:
        return None
    s = "".join(text.split()).lower()
    return (sum(c.isupper() for c in text), sum(c.islower() for c in text), s == s[::-1],
            set(s) == set("abcdefghijklmnopqrstuvwxyz"))


def test_breed_report_summary_rows(spark, sf001):
    rep = pets.pet_breed_report(spark, sf001).toPandas()
    for model, part in rep.groupby("model"):
        summary = part[part["class"].isin(["accuracy", "macro avg", "weighted avg"])]
        classes = part[~part["class"].isin(["accuracy", "macro avg", "weighted avg"])]
        assert len(summary) == 3
        n = classes.support.sum()
        assert (summary.support == n).all()
        macro = summary[summary["class"] == "macro avg"].iloc[0]
        assert math.isclose(macro.precision, classes.precision.mean(), rel_tol=1e-9)
        weighted = summary[summary["class"] == "weighted avg"].iloc[0]
        assert math.isclose(weighted.recall, (classes.recall * classes.support).sum() / n, rel_tol=1e-9)


def test_model_ranking_ties_follow_declared_order(spark, sf001):
    rank = pets.pet_model_ranking(spark, sf001).toPandas()
    assert set(rank.metric) == {"pct_match", "pct_correct_dogs", "pct_correct_breed", "pct_correct_notdogs"}
    for _, part in rank.groupby("metric"):
        part = part.sort_values("rank")
        assert part.best.sum() == 1 and list(part["rank"]) == list(range(1, len(part) + 1))
        assert part.value.is_monotonic_decreasing
