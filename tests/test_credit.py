import math

import numpy as np
import pytest

from tablelab.operators.cleaning import fill_gaps
from tablelab.plans import credit
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (credit.credit_records_typed, credit.CREDIT_RECORDS_TYPED_SQL),
    (credit.credit_fill_by_customer, credit.CREDIT_FILL_BY_CUSTOMER_SQL),
    (credit.credit_null_counts, credit.CREDIT_NULL_COUNTS_SQL),
    (credit.credit_age_iqr_trim, credit.CREDIT_AGE_IQR_TRIM_SQL),
    (credit.credit_label_codes, credit.CREDIT_LABEL_CODES_SQL),
    (credit.credit_mix_crosstab, credit.CREDIT_MIX_CROSSTAB_SQL),
    (credit.credit_loan_type_counts, credit.CREDIT_LOAN_TYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_credit_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_describe_matches_pandas(spark, odd):
    got = {r.column_name: r for r in credit.credit_describe(spark, odd).collect()}
    typed = duckdb_frame(credit.CREDIT_RECORDS_TYPED_SQL, odd)
    assert "Age" in got and "credit_score" not in got and "month_no" not in got
    for name, row in got.items():
        col = typed[name].dropna().astype(float)
        assert row["count"] == len(col)
        if len(col):
            assert math.isclose(row["mean"], col.mean(), rel_tol=1e-9)
            assert math.isclose(row["q25"], col.quantile(0.25), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(row["q75"], col.quantile(0.75), rel_tol=1e-9, abs_tol=1e-9)
            assert row["min"] == col.min() and row["max"] == col.max()
        if len(col) > 1:
            assert math.isclose(row["std"], col.std(ddof=1), rel_tol=1e-7)


def test_vif_matches_least_squares(spark, sf001):
    got = {r.feature: r for r in credit.credit_vif(spark, sf001).collect()}
    filled = duckdb_frame(credit.CREDIT_FILL_BY_CUSTOMER_SQL, sf001)[credit.VIF_FEATURES].dropna().astype(float)
    x = filled.to_numpy()
    x = x / np.sqrt((x ** 2).sum(axis=0))  # unit-norm columns; VIF does not change under scaling
    for j, name in enumerate(credit.VIF_FEATURES):
        y = x[:, j]
        others = np.delete(x, j, axis=1)
        coef = np.linalg.lstsq(others, y, rcond=None)[0]
        r2 = 1 - ((y - others @ coef) ** 2).sum() / (y ** 2).sum()
        assert math.isclose(got[name].vif, 1 / (1 - r2), rel_tol=1e-4)
        assert got[name].keep == (got[name].vif < 5)


def test_stratified_split_exact_sizes(spark, sf001):
    rows = credit.credit_stratified_split(spark, sf001).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.test_rows == math.ceil(0.2 * r.rows) and r.test_rows + r.train_rows == r.rows
    again = credit.stratified_split(credit.credit_fill_by_customer(spark, sf001).repartition(3))
    first = credit.stratified_split(credit.credit_fill_by_customer(spark, sf001))
    assert sorted(again.collect()) == sorted(first.collect())


def test_write_cleaned(spark, odd, tmp_path):
    counts = credit.write_cleaned(spark, odd, str(tmp_path))
    assert counts["resent_copies_removed"] > 0
    assert spark.read.parquet(str(tmp_path / "credit_filled")).count() == counts["rows"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_describe_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(credit.credit_describe(spark, data_dir), credit.CREDIT_DESCRIBE_SQL, data_dir, rel=1e-7)


def test_all_gap_fills_share_one_sort(spark, capsys):
    rows = [("a", 2, None, 5), ("a", 1, 7, None), ("a", None, None, None), ("b", 1, None, 3)]
    table = spark.createDataFrame(rows, "who string, month int, x int, y int")
    filled = fill_gaps(table, ["x", "y"], ["who"], ["month"])
    filled.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert sorted(filled.collect(), key=str) == [("a", 1, 7, 5), ("a", 2, 7, 5), ("a", None, 7, 5), ("b", 1, None, 3)]
