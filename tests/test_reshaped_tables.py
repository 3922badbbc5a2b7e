"""Jobs that reshape rows: words, matrices, top categories, and raters from year to year."""

import numpy as np
import pytest

from tablelab.operators.clustering import cut_merges, ward_merges
from tablelab.plans import  flowers
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (flowers.flower_top_categories, flowers.FLOWER_TOP_CATEGORIES_SQL),
    (flowers.flower_model_audit, flowers.FLOWER_MODEL_AUDIT_SQL),
    ])
def test_same_as_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir, rel=1e-6) > 0  # some values are 32-bit


@pytest.mark.parametrize("clusters", [1, 4, 50, 60])
def test_ward_branches_equal_brute_force(clusters):
    points = np.random.default_rng(7).normal(size=(50, 3))
    groups = [[i] for i in range(50)]

    def spread(members):
        return ((points[members] - points[members].mean(0)) ** 2).sum()

    while len(groups) > clusters:
        pairs = [(spread(a + b) - spread(a) - spread(b), i, j) for i, a in enumerate(groups)
                 for j, b in enumerate(groups[:i])]
        _, i, j = min(pairs)
        groups[j] += groups.pop(i)
    branch = cut_merges(ward_merges(points, np.ones(50)), 50, clusters)
    assert sorted(map(sorted, groups)) == sorted([i for i in range(50) if branch[i] == b] for b in set(branch))
