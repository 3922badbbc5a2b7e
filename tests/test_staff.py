import pytest

from tablelab.plans import staff
from tests.oracle import assert_same_rows

CASES = [
    (staff.employee_constraint_check, staff.EMPLOYEE_CONSTRAINT_CHECK_SQL),
    (staff.department_summary, staff.DEPARTMENT_SUMMARY_SQL),
    (staff.top_salary_per_department, staff.TOP_SALARY_PER_DEPARTMENT_SQL),
    (staff.highest_paid_employees, staff.HIGHEST_PAID_EMPLOYEES_SQL),
    (staff.second_highest_salary, staff.SECOND_HIGHEST_SALARY_SQL),
    (staff.top_two_salaries, staff.TOP_TWO_SALARIES_SQL),
    (staff.max_bonus_owners, staff.MAX_BONUS_OWNERS_SQL),
    (staff.managers, staff.MANAGERS_SQL),
    (staff.employee_titles, staff.EMPLOYEE_TITLES_SQL),
    (staff.duplicate_people, staff.DUPLICATE_PEOPLE_SQL),
    (staff.joined_february_2020, staff.JOINED_FEBRUARY_2020_SQL),
    (staff.salary_band, staff.SALARY_BAND_SQL),
    (staff.employee_name_filter, staff.EMPLOYEE_NAME_FILTER_SQL),
    (staff.employee_first_half, staff.EMPLOYEE_FIRST_HALF_SQL),
    (staff.employee_name_formats, staff.EMPLOYEE_NAME_FORMATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staff_jobs_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_declared_tables_quarantine_and_clone(spark, odd, tmp_path):
    tables = staff.declare_staff_tables(spark, odd, str(tmp_path / "wh"))
    counts = {r.constraint_name: r.violations
              for r in staff.quarantine_violations(spark, tables, str(tmp_path / "q")).collect()}
    assert len(counts) == 6
    for name, n in counts.items():
        assert spark.read.parquet(str(tmp_path / "q" / name)).count() >= (1 if n else 0)
    cloned = staff.clone_table(spark, tables["employees"], str(tmp_path / "clone"),
                               staff.SCHEMAS["employees"])
    assert cloned.count() == spark.read.parquet(tables["employees"]).count()


def test_global_row_number_is_consecutive(spark):
    from tablelab.operators.relational import global_row_number
    df = spark.range(0, 5000).selectExpr("id % 700 AS k", "id AS v").repartition(7)
    out = global_row_number(df, ["k", "v"], "rn", buckets=8).toPandas().sort_values("rn")
    assert list(out["rn"]) == list(range(1, 5001))
    assert list(zip(out["k"], out["v"])) == sorted(zip(out["k"], out["v"]))
