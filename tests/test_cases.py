import pytest

from tablelab.plans import cases
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (cases.case_reports_current, cases.CURRENT_REPORTS_SQL),
    (cases.daily_country_totals, cases.DAILY_COUNTRY_TOTALS_SQL),
    (cases.latest_active_top_countries, cases.LATEST_ACTIVE_TOP_COUNTRIES_SQL),
    (cases.daily_new_cases, cases.DAILY_NEW_CASES_SQL),
    (cases.case_curves_aligned, cases.CASE_CURVES_ALIGNED_SQL),
    (cases.case_future_dates, cases.CASE_FUTURE_DATES_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_case_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, data_dir), sql, data_dir)
    assert n > 0


def test_current_reports_roundtrip(spark, sf001, tmp_path):
    cur = cases.case_reports_current(spark, sf001)
    out = str(tmp_path / "current")
    cases.write_current_reports(cur, out)
    back = spark.read.parquet(out)
    assert back.count() == cur.count()
    assert back.select("country", "province", "date").distinct().count() == back.count()
