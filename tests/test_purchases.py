import math
import random

import numpy as np
import pandas as pd
import pytest

from tablelab.functions import distributions as dist
from tablelab.plans import purchases
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (purchases.purchase_label_codes, purchases.PURCHASE_LABEL_CODES_SQL),
    (purchases.purchase_age_city_pivot, purchases.PURCHASE_AGE_CITY_PIVOT_SQL),
    (purchases.top_products_by_revenue, purchases.TOP_PRODUCTS_BY_REVENUE_SQL),
    (purchases.purchase_histogram, purchases.PURCHASE_HISTOGRAM_SQL),
    (purchases.purchase_categorical_profile, purchases.PURCHASE_CATEGORICAL_PROFILE_SQL),
    (purchases.purchase_overview, purchases.PURCHASE_OVERVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_purchase_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_pearson_matches_sql(spark, odd):
    got = purchases.purchase_correlations(spark, odd).where("method = 'pearson'")
    assert_same_rows(got, purchases.PURCHASE_CORRELATIONS_PEARSON_SQL, odd, rel=1e-9)


def _table(data_dir):
    return duckdb_frame("SELECT * FROM purchases", data_dir)


def test_tests_match_direct_formulas(spark, sf001):
    p = _table(sf001)
    x = p[(p.Gender == "M") & (p.Age == "18-25")].Purchase.astype(float)
    r = purchases.purchase_one_sample_t(spark, sf001).first()
    t = (x.mean() - 10000) / (x.std(ddof=1) / math.sqrt(len(x)))
    assert r.n == len(x) and math.isclose(r.t, t, rel_tol=1e-9) and r.df == len(x) - 1
    assert math.isclose(r.p_value, dist.t_two_sided(t, len(x) - 1), rel_tol=1e-9)

    big = p[p.Purchase > 10000]
    r = purchases.purchase_one_proportion_z(spark, sf001).first()
    ph = (big.Gender == "F").mean()
    z = (ph - 0.35) / math.sqrt(ph * (1 - ph) / len(big))
    assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.p_value, dist.normal_two_sided(z), rel_tol=1e-9)

    y = p[p.Age == "18-25"]
    a, b = y[y.Gender == "M"].Purchase.astype(float), y[y.Gender == "F"].Purchase.astype(float)
    r = purchases.purchase_gender_welch_t(spark, sf001).first()
    se = a.var() / len(a) + b.var() / len(b)
    assert math.isclose(r.t, (a.mean() - b.mean()) / math.sqrt(se), rel_tol=1e-9)
    dof = se ** 2 / ((a.var() / len(a)) ** 2 / (len(a) - 1) + (b.var() / len(b)) ** 2 / (len(b) - 1))
    assert math.isclose(r.df, dof, rel_tol=1e-9)

    m, f = p[p.Gender == "M"].Purchase.astype(float), p[p.Gender == "F"].Purchase.astype(float)
    r = purchases.purchase_gender_f_test(spark, sf001).first()
    fstat = m.var() / f.var()
    assert math.isclose(r.f, fstat, rel_tol=1e-9)
    assert math.isclose(r.cdf, dist.f_cdf(fstat, len(m) - 1, len(f) - 1), rel_tol=1e-9)
    assert math.isclose(r.p_value, 2 * min(r.cdf, 1 - r.cdf), rel_tol=1e-9)

    u, v = p[p.Marital_Status == 0].Purchase.astype(float), p[p.Marital_Status == 1].Purchase.astype(float)
    r = purchases.purchase_marital_pooled_t(spark, sf001).first()
    sp2 = ((len(u) - 1) * u.var() + (len(v) - 1) * v.var()) / (len(u) + len(v) - 2)
    assert math.isclose(r.t, (u.mean() - v.mean()) / math.sqrt(sp2 * (1 / len(u) + 1 / len(v))), rel_tol=1e-9)

    r = purchases.purchase_age_two_proportion_z(spark, sf001).first()
    g1, g2 = big[big.Age == "18-25"], big[big.Age == "26-35"]
    x1, x2 = (g1.Gender == "M").sum(), (g2.Gender == "M").sum()
    pp = (x1 + x2) / (len(g1) + len(g2))
    z = (x1 / len(g1) - x2 / len(g2)) / math.sqrt(pp * (1 - pp) * (1 / len(g1) + 1 / len(g2)))
    assert (r.n1, r.x1, r.n2, r.x2) == (len(g1), x1, len(g2), x2) and math.isclose(r.z, z, rel_tol=1e-9)


def _brute_kendall(x, y):
    s = tx = ty = 0
    n = len(x)
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            s += dx * dy
            tx += dx == 0
            ty += dy == 0
    p = n * (n - 1) / 2
    return s / math.sqrt((p - tx) * (p - ty))


def test_purchase_normality_runs(spark, sf001):
    rows = purchases.purchase_normality(spark, sf001).collect()
    assert {r.gender for r in rows} == {"M", "F"}
    assert all(0 < r.w <= 1 and 0 <= r.p_value <= 1 for r in rows)


def test_quantiles_approx_within_rank_tolerance(spark, sf001):
    p = _table(sf001)
    for r in purchases.purchase_quantiles_approx(spark, sf001).collect():
        g = p[p.City_Category == r.city_category].Purchase.dropna().sort_values().to_numpy()
        assert r.n == len(g)
        target = math.ceil(r.p * len(g))
        ranks = np.nonzero(g == r.value)[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * len(g) + 1


def test_kendall_and_most_correlated(spark, sf001):
    tau = purchases.purchase_kendall_tau(spark, sf001).collect()
    assert len(tau) == 5 and all(-1 <= r.tau <= 1 for r in tau if r.tau is not None)
    best = purchases.purchase_most_correlated(spark, sf001).collect()
    pear = [r for r in purchases.purchase_correlations(spark, sf001).collect()
            if r.method == "pearson" and r.a == "Purchase" and r.b != "Purchase" and r.r is not None]
    assert len(best) == 1 and math.isclose(best[0].abs_r, max(abs(r.r) for r in pear))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_correlations_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(purchases.purchase_correlations(spark, data_dir), purchases.PURCHASE_CORRELATIONS_SQL,
                     data_dir, rel=1e-8)


def test_verdicts_agree_with_p_values(spark, sf001):
    got = purchases.purchase_test_verdicts(spark, sf001).collect()
    assert [r.test for r in got] == [name for name, *_ in purchases.TESTS]
    for r, (_, job, column, _) in zip(got, purchases.TESTS):
        assert math.isclose(r.statistic, job(spark, sf001).first()[column], rel_tol=1e-9)
        assert r.reject == (r.p_value < 0.05)
        assert column == "f" or r.lower_critical == -r.upper_critical
    empty = spark.createDataFrame([(None, None, None)], "t double, df double, p_value double")
    assert tuple(purchases.verdicts([("none", empty, "t", ["df"])]).first()) == ("none", *[None] * 5)
