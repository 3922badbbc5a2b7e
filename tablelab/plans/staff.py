"""Staff register questions: keys and constraints, salary rankings, titles and name formats.

Inputs are the ``employees`` register (primary key ``Employee_id``), ``bonuses``
(integer foreign key) and ``titles`` (a foreign key stored as text).  The text
key is read with :func:`parse_long`, so a padded or malformed id matches
nothing instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.text import parse_long, strip_ws
from tablelab.operators.relational import (global_row_number, ranked_top, rows_at_group_max,
                                           rows_at_max)
from tablelab.session import scratch_path
from tablelab.sources.tables import SCHEMAS, read_table

EMPLOYEE_COLUMNS = ["Employee_id", "First_name", "Last_name", "Salary", "Joining_date", "Department"]

# Declared constraints of the staff tables: (name, table, kind, columns, referenced table).
CONSTRAINTS = [
    ("employees_pk_duplicates", "employees", "primary_key", ["Employee_id"], None),
    ("employees_pk_null", "employees", "not_null", ["Employee_id"], None),
    ("employees_first_name_null", "employees", "not_null", ["First_name"], None),
    ("employees_last_name_null", "employees", "not_null", ["Last_name"], None),
    ("bonuses_fk_orphans", "bonuses", "foreign_key", ["Employee_ref_id"], "employees"),
    ("titles_fk_orphans", "titles", "foreign_key", ["Employee_ref_id"], "employees"),
]


def _staff(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "bonuses"),
            read_table(spark, data_dir, "titles"))


def _title_ref(titles: DataFrame) -> DataFrame:
    return titles.withColumn("ref_id", parse_long("Employee_ref_id"))


def constraint_violation_rows(employees: DataFrame, bonuses: DataFrame, titles: DataFrame) -> dict[str, DataFrame]:
    """The offending rows of every declared constraint, by constraint name.

    Primary-key duplicates are the rows beyond the first per key (ordered by
    the remaining columns); foreign-key orphans come from anti joins against
    the distinct parent keys, so a NULL child key is an orphan too.
    """
    ids = employees.where(F.col("Employee_id").isNotNull()).select("Employee_id").distinct()
    place = F.row_number().over(Window.partitionBy("Employee_id").orderBy(*employees.columns))
    dup_rows = (employees.where(F.col("Employee_id").isNotNull()).withColumn("place", place)
                .where("place > 1").drop("place"))
    bonus_orphans = bonuses.join(ids, bonuses.Employee_ref_id == ids.Employee_id, "left_anti")
    title_orphans = _title_ref(titles).join(ids, F.col("ref_id") == ids.Employee_id, "left_anti").drop("ref_id")
    return {
        "employees_pk_duplicates": dup_rows,
        "employees_pk_null": employees.where(F.col("Employee_id").isNull()),
        "employees_first_name_null": employees.where(F.col("First_name").isNull()),
        "employees_last_name_null": employees.where(F.col("Last_name").isNull()),
        "bonuses_fk_orphans": bonus_orphans,
        "titles_fk_orphans": title_orphans,
    }


def constraint_violations(employees: DataFrame, bonuses: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per declared constraint with its number of violating rows."""
    emp = employees.agg(
        F.count_if(F.col("Employee_id").isNull()).alias("employees_pk_null"),
        F.count_if(F.col("First_name").isNull()).alias("employees_first_name_null"),
        F.count_if(F.col("Last_name").isNull()).alias("employees_last_name_null"),
    )
    dups = (employees.where(F.col("Employee_id").isNotNull()).groupBy("Employee_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("employees_pk_duplicates")))
    rows = constraint_violation_rows(employees, bonuses, titles)
    orphans_b = rows["bonuses_fk_orphans"].agg(F.count(F.lit(1)).alias("bonuses_fk_orphans"))
    orphans_t = rows["titles_fk_orphans"].agg(F.count(F.lit(1)).alias("titles_fk_orphans"))
    parts = [
        dups.select(F.lit("employees_pk_duplicates").alias("constraint_name"),
                    F.col("employees_pk_duplicates").alias("violations")),
        emp.unpivot([], ["employees_pk_null", "employees_first_name_null", "employees_last_name_null"],
                    "constraint_name", "violations"),
        orphans_b.select(F.lit("bonuses_fk_orphans").alias("constraint_name"),
                         F.col("bonuses_fk_orphans").alias("violations")),
        orphans_t.select(F.lit("titles_fk_orphans").alias("constraint_name"),
                         F.col("titles_fk_orphans").alias("violations")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint_name", F.col("violations").cast("bigint"))


def employee_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the staff tables' key, not-null and reference constraints.

    Loads the three tables with their declared types, clones the employees and
    writes the violating rows of each constraint to a table of their own.
    """
    root = scratch_path(spark, "staff")
    tables = declare_staff_tables(spark, data_dir, root)
    employees = spark.read.schema(SCHEMAS["employees"]).parquet(tables["employees"])
    employees.write.parquet(os.path.join(root, "employees_clone"))
    return quarantine_violations(spark, tables, os.path.join(root, "quarantine"))


def declare_staff_tables(spark: SparkSession, data_dir: str, warehouse: str) -> dict[str, str]:
    """Create the three staff tables with declared types under ``warehouse`` and load every row.

    Spark does not enforce keys on file tables, so the keys are declared in
    :data:`CONSTRAINTS` and checked by :func:`quarantine_violations`.
    Returns the table locations.
    """
    paths = {}
    for name in ("employees", "bonuses", "titles"):
        path = os.path.join(warehouse, name)
        spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(path)
        read_table(spark, data_dir, name).write.mode("append").parquet(path)
        paths[name] = path
    return paths


def quarantine_violations(spark: SparkSession, tables: dict[str, str], quarantine: str) -> DataFrame:
    """Write each constraint's violating rows to ``quarantine/<constraint>`` and return the counts."""
    emp = spark.read.schema(SCHEMAS["employees"]).parquet(tables["employees"])
    bon = spark.read.schema(SCHEMAS["bonuses"]).parquet(tables["bonuses"])
    tit = spark.read.schema(SCHEMAS["titles"]).parquet(tables["titles"])
    for name, rows in constraint_violation_rows(emp, bon, tit).items():
        rows.write.mode("overwrite").parquet(os.path.join(quarantine, name))
    return constraint_violations(emp, bon, tit)


def clone_table(spark: SparkSession, source: str, target: str, schema: str) -> DataFrame:
    """Copy a table's schema and rows to a new location (``SELECT INTO``)."""
    df = spark.read.schema(schema).parquet(source)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean salary per normalised department, flagging those under four people."""
    emp = read_table(spark, data_dir, "employees")
    agg = emp.groupBy(F.lower(strip_ws("Department")).alias("department")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("Salary").cast("decimal(14,4)").alias("average_salary"),
    )
    return agg.withColumn("under_four", F.col("headcount") < 4)


def top_salary_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee tied at the top salary of their (normalised) department."""
    emp = read_table(spark, data_dir, "employees").withColumn("department", F.lower(strip_ws("Department")))
    top = rows_at_group_max(emp, ["department"], "Salary")
    return top.select("department", "Employee_id", "First_name", "Last_name", "Salary")


def highest_paid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees tied at the highest salary of the register."""
    emp = read_table(spark, data_dir, "employees")
    return rows_at_max(emp, "Salary").select("Employee_id", "First_name", "Last_name", "Salary")


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest distinct salary below the maximum; one row, NULL when there is none."""
    emp = read_table(spark, data_dir, "employees")
    below = emp.where(F.col("Salary") < emp.select(F.max("Salary")).scalar())
    return below.agg(F.max("Salary").alias("second_highest_salary"))


def top_two_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two rows with the highest salaries; ties do not extend the result."""
    emp = read_table(spark, data_dir, "employees")
    top = ranked_top(emp, [F.col("Salary").desc_nulls_last(), F.col("Employee_id").asc()], 2)
    return top.select("rank", *EMPLOYEE_COLUMNS)


def max_bonus_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid the largest single bonus, one row per such bonus row."""
    emp, bon, _ = _staff(spark, data_dir)
    top = rows_at_max(bon, "Bonus_Amount")
    joined = top.join(emp, top.Employee_ref_id == emp.Employee_id)
    return joined.select("Employee_id", "First_name", "Last_name", "Bonus_Amount", "Bonus_Date")


def managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who have ever held the Manager title."""
    emp, _, titles = _staff(spark, data_dir)
    mgr = _title_ref(titles).where(F.lower(strip_ws("Employee_title")) == "manager")
    return emp.join(mgr, emp.Employee_id == mgr.ref_id, "left_semi").select(*EMPLOYEE_COLUMNS)


def employee_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name and title for each matching (employee, title row) pair."""
    emp, _, titles = _staff(spark, data_dir)
    t = _title_ref(titles)
    joined = emp.join(t, emp.Employee_id == t.ref_id)
    return joined.select("Employee_id", "First_name", "Employee_title", "Affective_Date")


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical person records entered under different ids."""
    emp = read_table(spark, data_dir, "employees")
    cols = EMPLOYEE_COLUMNS[1:]
    return emp.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def joined_february_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who joined in February 2020 (a half-open calendar month, so the 29th counts)."""
    emp = read_table(spark, data_dir, "employees")
    start = F.lit("2020-02-01 00:00:00").cast("timestamp_ntz")
    end = F.lit("2020-03-01 00:00:00").cast("timestamp_ntz")
    return emp.where((F.col("Joining_date") >= start) & (F.col("Joining_date") < end)).select(*EMPLOYEE_COLUMNS)


def salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees in two inclusive salary bands; a salary on the shared bound appears in both."""
    emp = read_table(spark, data_dir, "employees")
    cols = ["Employee_id", "First_name", "Last_name", "Salary"]
    high = emp.where(F.col("Salary").between(100000, 500000)).select(F.lit("100k-500k").alias("band"), *cols)
    low = emp.where(F.col("Salary").between(50000, 100000)).select(F.lit("50k-100k").alias("band"), *cols)
    return high.unionByName(low)


def employee_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose first name is in a name list, or contains a v, ignoring case."""
    emp = read_table(spark, data_dir, "employees")
    first = F.lower("First_name")
    flagged = emp.select(
        "Employee_id", "First_name",
        first.isin("kalo", "verdin").alias("in_list"),
        first.contains("v").alias("contains_v"),
    )
    return flagged.where(F.col("in_list") | F.col("contains_v"))


def employee_first_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first half of the register in Employee_id order, with an odd-id flag."""
    emp = read_table(spark, data_dir, "employees")
    numbered = global_row_number(emp, EMPLOYEE_COLUMNS, "row_num")
    half = F.floor(emp.select(F.count(F.lit(1))).scalar() / 2)
    return numbered.where(F.col("row_num") <= half).select(
        F.col("row_num").cast("bigint"), *EMPLOYEE_COLUMNS,
        (F.pmod("Employee_id", F.lit(2)) == 1).alias("odd_id"))


def employee_name_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display formats of each employee's name and department."""
    emp = read_table(spark, data_dir, "employees")
    return emp.select(
        "Employee_id",
        F.col("First_name").alias("employee_name"),
        F.upper("Last_name").alias("last_upper"),
        F.substring("Last_name", 1, 3).alias("last_first3"),
        F.concat(F.coalesce("First_name", F.lit("")), F.lit(" "), F.coalesce("Last_name", F.lit(""))).alias(
            "full_name"),
        F.length(F.rtrim("Department")).alias("department_length"),
    )


_TITLE_REF = "CASE WHEN regexp_matches(trim(Employee_ref_id, ' \t\n\r'), '^[+-]?[0-9]+$') " \
             "THEN TRY_CAST(trim(Employee_ref_id, ' \t\n\r') AS BIGINT) END"

EMPLOYEE_CONSTRAINT_CHECK_SQL = f"""
SELECT 'employees_pk_duplicates' AS constraint_name,
       CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM employees
                      WHERE Employee_id IS NOT NULL GROUP BY Employee_id HAVING count(*) > 1)), 0) AS BIGINT)
         AS violations
UNION ALL SELECT 'employees_pk_null', count(*) FILTER (WHERE Employee_id IS NULL) FROM employees
UNION ALL SELECT 'employees_first_name_null', count(*) FILTER (WHERE First_name IS NULL) FROM employees
UNION ALL SELECT 'employees_last_name_null', count(*) FILTER (WHERE Last_name IS NULL) FROM employees
UNION ALL SELECT 'bonuses_fk_orphans', count(*) FROM bonuses b
  WHERE b.Employee_ref_id IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.Employee_id = b.Employee_ref_id)
UNION ALL SELECT 'titles_fk_orphans', count(*) FROM (SELECT {_TITLE_REF} AS ref FROM titles) t
  WHERE t.ref IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.Employee_id = t.ref)
"""

DEPARTMENT_SUMMARY_SQL = """
WITH e AS (SELECT lower(regexp_replace(Department, '^\\s+|\\s+$', '', 'g')) AS department,
                  CAST(Salary AS HUGEINT) AS s FROM employees),
g AS (SELECT department, count(*) AS headcount, sum(s) AS total, count(s) AS n FROM e GROUP BY department)
SELECT department, headcount,
       CASE WHEN n > 0 THEN CAST(CAST((2 * total * 10000 + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001
                                 AS DECIMAL(14,4)) END AS average_salary,
       headcount < 4 AS under_four
FROM g
"""

TOP_SALARY_PER_DEPARTMENT_SQL = """
WITH e AS (SELECT Employee_id, First_name, Last_name, Salary,
                  lower(regexp_replace(Department, '^\\s+|\\s+$', '', 'g')) AS dept FROM employees)
SELECT dept AS department, Employee_id, First_name, Last_name, Salary FROM e
WHERE dept IS NOT NULL AND Salary = (SELECT max(Salary) FROM e e2 WHERE e2.dept = e.dept)
"""

HIGHEST_PAID_EMPLOYEES_SQL = """
SELECT Employee_id, First_name, Last_name, Salary FROM employees
WHERE Salary = (SELECT max(Salary) FROM employees)
"""

SECOND_HIGHEST_SALARY_SQL = """
SELECT max(Salary) AS second_highest_salary FROM employees WHERE Salary < (SELECT max(Salary) FROM employees)
"""

TOP_TWO_SALARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Salary DESC NULLS LAST, Employee_id) AS INTEGER) AS rank,
       Employee_id, First_name, Last_name, Salary, Joining_date, Department
FROM employees ORDER BY Salary DESC NULLS LAST, Employee_id LIMIT 2
"""

MAX_BONUS_OWNERS_SQL = """
SELECT e.Employee_id, e.First_name, e.Last_name, b.Bonus_Amount, b.Bonus_Date
FROM bonuses b JOIN employees e ON b.Employee_ref_id = e.Employee_id
WHERE b.Bonus_Amount = (SELECT max(Bonus_Amount) FROM bonuses)
"""

MANAGERS_SQL = f"""
SELECT Employee_id, First_name, Last_name, Salary, Joining_date, Department FROM employees
WHERE Employee_id IN (SELECT {_TITLE_REF} FROM titles
                      WHERE lower(regexp_replace(Employee_title, '^\\s+|\\s+$', '', 'g')) = 'manager')
"""

EMPLOYEE_TITLES_SQL = f"""
SELECT e.Employee_id, e.First_name, t.Employee_title, t.Affective_Date
FROM employees e JOIN (SELECT *, {_TITLE_REF} AS ref FROM titles) t ON e.Employee_id = t.ref
"""

DUPLICATE_PEOPLE_SQL = """
SELECT First_name, Last_name, Salary, Joining_date, Department, count(*) AS copies
FROM employees GROUP BY ALL HAVING count(*) > 1
"""

JOINED_FEBRUARY_2020_SQL = """
SELECT * FROM employees
WHERE Joining_date >= TIMESTAMP '2020-02-01 00:00:00' AND Joining_date < TIMESTAMP '2020-03-01 00:00:00'
"""

SALARY_BAND_SQL = """
SELECT '100k-500k' AS band, Employee_id, First_name, Last_name, Salary FROM employees
WHERE Salary BETWEEN 100000 AND 500000
UNION ALL
SELECT '50k-100k', Employee_id, First_name, Last_name, Salary FROM employees WHERE Salary BETWEEN 50000 AND 100000
"""

EMPLOYEE_NAME_FILTER_SQL = """
SELECT * FROM (SELECT Employee_id, First_name, lower(First_name) IN ('kalo', 'verdin') AS in_list,
                      contains(lower(First_name), 'v') AS contains_v FROM employees)
WHERE in_list OR contains_v
"""

EMPLOYEE_FIRST_HALF_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY Employee_id, First_name, Last_name, Salary NULLS LAST,
                                     Joining_date NULLS LAST, Department NULLS LAST) AS row_num,
         Employee_id, First_name, Last_name, Salary, Joining_date, Department, Employee_id % 2 = 1 AS odd_id
  FROM employees)
WHERE row_num <= (SELECT floor(count(*) / 2) FROM employees)
"""

EMPLOYEE_NAME_FORMATS_SQL = """
SELECT Employee_id, First_name AS employee_name, upper(Last_name) AS last_upper,
       left(Last_name, 3) AS last_first3,
       coalesce(First_name, '') || ' ' || coalesce(Last_name, '') AS full_name,
       CAST(length(rtrim(Department, ' ')) AS INTEGER) AS department_length
FROM employees
"""
