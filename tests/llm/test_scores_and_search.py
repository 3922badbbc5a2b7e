import random

import numpy as np
import pytest

from tablelab.llm import quality, toxicity, vector_search
from tablelab.llm.vector_search import exact_top_k


def texts(rng, n):
    """Made-up texts: one in four holds an insult, one in three is shouted junk."""
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    for i in range(n):
        chosen = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            chosen[rng.randrange(len(chosen))] = rng.choice(["nitwit", "blockhead"])
        yield i, " ".join(chosen) if good else " ".join(chosen).upper() + "!!!", int(toxic), int(good)


@pytest.mark.parametrize("label, learn, score", [
    ("toxic", toxicity.learn, toxicity.score_toxicity), ("good", quality.learn, quality.score_quality)])
def test_held_out_accuracy(spark, label, learn, score):
    rows = spark.createDataFrame(list(texts(random.Random(8), 1600)), "doc_id long, text string, toxic int, good int")
    model = learn(rows.where("doc_id < 1200").withColumnRenamed(label, "label"))
    got = score(rows.where("doc_id >= 1200"), model).collect()
    assert np.mean([(r.score >= 0.5) == r[label] for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None, 3.0), (1, None, 3.0), (2, "", 3.0), (3, "long " * 50_000, 3.0)],
                                "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in score(odd, model).collect())
    unlearnt = learn(rows.limit(0).withColumnRenamed(label, "label"))
    assert {r.score for r in score(odd, unlearnt).collect()} == {0.5}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.integers(-50, 50, (300, 9))
    vectors[100:160] = vectors[100]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = exact_top_k(table, table.where("vec_id % 20 = 0"), 7).collect()
    want = []
    for q in range(0, 300, 20):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in got) == want
    few = exact_top_k(table.where("vec_id < 4"), table.where("vec_id < 1"), 7)
    assert few.count() == 3
    assert exact_top_k(table.limit(0), table, 7).count() == exact_top_k(table, table.limit(0), 7).count() == 0


def test_top_k_scores_entries_without_joining_them_again(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist()), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    monkeypatch.setattr(vector_search, "CELLS", 1_000)
    got = exact_top_k(table, table.where("vec_id in (0, 200)"), 5)
    want = [(q, -s, i) for q in (0, 200)
            for s, i in sorted((-int(vectors[q] @ v), i) for i, v in [*enumerate(vectors), (7, vectors[7])] if i != q)[:5]]
    assert sorted((r.query_id, r.score, r.vec_id) for r in got.collect()) == sorted(want)
    assert "Join Inner, (entry" not in got._jdf.queryExecution().optimizedPlan().toString()
