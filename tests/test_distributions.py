import math

from tablelab.functions import distributions as d


def test_normal_tails():
    assert math.isclose(d.normal_two_sided(1.959963984540054), 0.05, rel_tol=1e-9)
    assert math.isclose(d.normal_cdf(0.0), 0.5)


def test_t_tails_against_published_critical_values():
    # Two-sided 5% critical values of Student's t from standard tables.
    for df, crit in [(1, 12.706204736), (5, 2.570581836), (30, 2.042272456), (1000, 1.962339081)]:
        assert math.isclose(d.t_two_sided(crit, df), 0.05, rel_tol=1e-6)
    # t with 1 df is Cauchy: P(|T| > 1) = 0.5.
    assert math.isclose(d.t_two_sided(1.0, 1), 0.5, rel_tol=1e-9)


def test_f_cdf_against_closed_forms():
    # F(2, 2) has CDF f / (1 + f).
    for f in (0.1, 1.0, 3.0):
        assert math.isclose(d.f_cdf(f, 2, 2), f / (1 + f), rel_tol=1e-9)
    # Upper 5% point of F(5, 10) from standard tables.
    assert math.isclose(d.f_cdf(3.325834530, 5, 10), 0.95, rel_tol=1e-6)


def test_betainc_symmetry():
    for a, b, x in [(2.5, 3.5, 0.3), (10, 0.5, 0.9), (0.5, 0.5, 0.5)]:
        assert math.isclose(d.betainc(a, b, x) + d.betainc(b, a, 1 - x), 1.0, rel_tol=1e-10)


def test_quantiles_invert_the_tails():
    for df in (1, 2.5, 30, 500_000):
        assert math.isclose(d.t_two_sided(d.t_ppf(0.975, df), df), 0.05, rel_tol=1e-9)
        assert d.t_ppf(0.025, df) == -d.t_ppf(0.975, df)
    for d1, d2 in ((1, 1), (5, 10), (400_000, 130_000)):
        for p in (0.025, 0.975):
            assert math.isclose(d.f_cdf(d.f_ppf(p, d1, d2), d1, d2), p, rel_tol=1e-8)
    assert math.isclose(d.t_ppf(0.975, 5), 2.570581836, rel_tol=1e-8)
    assert math.isclose(d.f_ppf(0.95, 5, 10), 3.325834530, rel_tol=1e-8)
