"""Given names by year: an archive of comma-separated files as one table, and what it says.

The files carry no header.  Their lines are cut and parsed by expressions, so a
few long files are spread over the cluster as soon as their lines are apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import parse_long
from tablelab.operators.relational import ranked_top
from tablelab.sources.tables import read_table, stored

# A field in quotes, which may hold commas and doubled quotes, or one without.
_FIELD = r'("(?:[^"]|"")*"|(?!")[^,]*)'


def csv_fields(line: Column, number: int) -> Column:
    """The fields of a comma-separated line as an array, or null if it doesn't have exactly ``number``."""
    pattern = "(?s)^" + ",".join([_FIELD] * number) + "$"
    fields = F.array(*[F.regexp_extract(line, pattern, i + 1) for i in range(number)])
    bare = F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(pattern), bare)


def parse_name_files(files: DataFrame) -> DataFrame:
    """One row per well-formed line of the yearly files, with the year in the file's name.

    Files of state totals and files whose name holds no year are left out, and
    so are lines without exactly three fields or without a whole count.
    """
    year = F.regexp_extract("path", r"([0-9]{4})\.txt$", 1).try_cast("int")
    yearly = files.where(F.col("path").endswith(".txt") & ~F.col("path").contains("State")).select(
        "path", year.alias("Year"), "content").where(F.col("Year").isNotNull())
    lines = yearly.select("path", "Year", F.explode(F.split("content", "\r?\n")).alias("line"))
    fields = lines.select("path", "Year", csv_fields(F.col("line"), 3).alias("f"))
    return fields.select("path", "Year", F.col("f")[0].alias("Name"), F.col("f")[1].alias("Gender"),
                         parse_long(F.col("f")[2]).alias("Count")).where(F.col("Count").isNotNull())


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_name_files(read_table(spark, data_dir, "name_files"))


def name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of yearly name files as one typed, stored table."""
    return stored(_records(spark, data_dir), "name-records", ["Year", "Name"])


def births_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Girls and boys born in each year."""
    def born(gender: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("Gender") == gender, F.col("Count"))), F.lit(0))

    return _records(spark, data_dir).groupBy("Year").agg(born("F").alias("girls"), born("M").alias("boys"))


def popular_names(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` names with the most births over all years, genders and regions."""
    births = _records(spark, data_dir).groupBy("Name").agg(F.sum("Count").alias("births"))
    top = ranked_top(births, [F.col("births").desc(), F.col("Name").asc()], k, "position")
    return top.select("position", "Name", "births")


_RECORDS_CTE = r"""
lines AS (SELECT path, CAST(regexp_extract(path, '([0-9]{4})\.txt$', 1) AS INTEGER) AS Year,
                 unnest(regexp_split_to_array(content, '\r?\n')) AS line
          FROM name_files WHERE regexp_matches(path, '[0-9]{4}\.txt$') AND NOT contains(path, 'State')),
fields AS (SELECT path, Year, regexp_extract(line, '^("[^"]*"|[^",]*),([^",]*),([0-9]+)$', ['n', 'g', 'c']) AS f
           FROM lines WHERE regexp_matches(line, '^("[^"]*"|[^",]*),([^",]*),([0-9]+)$')),
records AS (SELECT path, Year, trim(f.n, '"') AS Name, f.g AS Gender, CAST(f.c AS BIGINT) AS Count FROM fields)"""

NAME_RECORDS_SQL = f"WITH {_RECORDS_CTE}\nSELECT * FROM records"

BIRTHS_BY_YEAR_SQL = f"""WITH {_RECORDS_CTE}
SELECT Year, CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'F'), 0) AS BIGINT) AS girls,
       CAST(coalesce(sum(Count) FILTER (WHERE Gender = 'M'), 0) AS BIGINT) AS boys FROM records GROUP BY Year
"""

POPULAR_NAMES_SQL = f"""WITH {_RECORDS_CTE},
n AS (SELECT Name, CAST(sum(Count) AS BIGINT) AS births FROM records GROUP BY Name),
p AS (SELECT CAST(row_number() OVER (ORDER BY births DESC, Name COLLATE "C") AS INTEGER) AS position, * FROM n)
SELECT * FROM p WHERE position <= 100
"""
