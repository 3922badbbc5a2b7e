"""Epidemic case reports: current reports, country totals, curves and frames.

Raw reports arrive in arrival order with repeats, corrections and late rows.
Everything downstream reads one *current* report per (country, province, day):
the one with the latest ``Last_Update`` (ties by the larger serial number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.text import strip_ws
from tablelab.operators.relational import ranked_top
from tablelab.sources.tables import read_table, stored, write_table

CURRENT_KEY = ["country", "province", "date"]
MEASURES = ["confirmed", "deaths", "recovered"]


def current_reports(reports: DataFrame) -> DataFrame:
    """One current report per (country, province, date), with the number of reports seen.

    ``max(struct(Last_Update, SNo, ...))`` picks the latest report in a single
    hash aggregate, so the heavy province of a large country is combined
    map-side before the shuffle instead of sorted inside one window.
    """
    keyed = reports.select(
        F.upper(strip_ws("Country_Region")).alias("country"),
        F.col("Province_State").alias("province"),
        F.col("Date").alias("date"),
        F.struct(
            F.col("Last_Update").alias("last_update"), F.col("SNo").alias("sno"),
            F.col("Confirmed").alias("confirmed"), F.col("Deaths").alias("deaths"),
            F.col("Recovered").alias("recovered"), F.col("Lat").alias("lat"), F.col("Long").alias("long"),
        ).alias("r"),
    )
    agg = keyed.groupBy(*CURRENT_KEY).agg(F.max("r").alias("r"), F.count(F.lit(1)).alias("reports"))
    return agg.select(
        *CURRENT_KEY, "r.confirmed", "r.deaths", "r.recovered", "r.lat", "r.long", "r.last_update", "reports")


def case_reports_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report per province and day from the raw ``case_reports`` table, stored by key."""
    return stored(_current(spark, data_dir), "case-reports-current", CURRENT_KEY)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reports(read_table(spark, data_dir, "case_reports"))


def write_current_reports(current: DataFrame, path: str) -> None:
    """Write the current-report table, clustered by its key."""
    write_table(current, path, key=CURRENT_KEY)


def country_totals(current: DataFrame) -> DataFrame:
    """Per country and day, and worldwide (country ``ALL``) per day, summed over provinces.

    Both levels come from one grouping-sets aggregate, i.e. one scan and one
    shuffle.
    """
    rows = current.withColumn("row_active", F.col("confirmed") - F.col("deaths") - F.col("recovered"))
    agg = rows.groupingSets(
        [["country", "date"], ["date"]], "country", "date"
    ).agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
        F.coalesce(F.sum("row_active"), F.lit(0)).alias("active"),
        F.count(F.lit(1)).alias("provinces"),
        F.grouping("country").alias("world"),
    )
    return agg.select(
        F.when(F.col("world") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        "date", *MEASURES, "active", "provinces")


def daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative confirmed, deaths, recovered and active per country and day."""
    return country_totals(_current(spark, data_dir))


def latest_active(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most active cases on the latest reported date."""
    latest = current.where(F.col("date") == current.select(F.max("date")).scalar())
    per_country = latest.groupBy("country", "date").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.coalesce(F.sum(F.col("confirmed") - F.col("deaths") - F.col("recovered")), F.lit(0)).alias("active"),
    )
    top = ranked_top(per_country, [F.col("active").desc(), F.col("country").asc()], k)
    return top.select("rank", "country", "date", "confirmed", "deaths", "active")


def latest_active_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 countries by active cases on the latest date."""
    return latest_active(_current(spark, data_dir))


def new_cases(totals: DataFrame) -> DataFrame:
    """Daily differences of the cumulative totals per country; corrections stay negative.

    The window runs over the per-country daily totals (one row per country and
    day), not over raw reports, so its partitions are small.
    """
    w = Window.partitionBy("country").orderBy("date")
    prev_date = F.lag("date").over(w)
    return totals.select(
        "country", "date",
        F.coalesce(F.col("confirmed") - F.lag("confirmed").over(w),
                   F.when(prev_date.isNull(), F.col("confirmed"))).alias("new_confirmed"),
        F.coalesce(F.col("deaths") - F.lag("deaths").over(w),
                   F.when(prev_date.isNull(), F.col("deaths"))).alias("new_deaths"),
        F.datediff("date", prev_date).alias("gap_days"),
    )


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New confirmed cases and deaths per country and day."""
    return new_cases(daily_country_totals(spark, data_dir))


def aligned_curves(totals: DataFrame, threshold: int = 100) -> DataFrame:
    """Each country's curve renumbered in days since it first reached ``threshold`` confirmed."""
    countries = totals.where(F.col("country") != "ALL")
    day0 = countries.where(F.col("confirmed") >= threshold).groupBy("country").agg(F.min("date").alias("day0"))
    joined = countries.join(day0, "country").where(F.col("date") >= F.col("day0"))
    return joined.select(
        "country", F.datediff("date", "day0").alias("day_number"), "date", "confirmed", "deaths")


def case_curves_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country curves aligned on the day of the hundredth confirmed case."""
    return aligned_curves(daily_country_totals(spark, data_dir))


def future_frame(totals: DataFrame, periods: int = 7) -> DataFrame:
    """Observed (country, date) pairs plus the next ``periods`` days after each country's last date."""
    observed = totals.select("country", "date").distinct().withColumn("is_future", F.lit(False))
    future = totals.groupBy("country").agg(F.max("date").alias("last")).select(
        "country",
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", periods))).alias("date"),
        F.lit(True).alias("is_future"),
    )
    return observed.unionByName(future)


def case_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed dates plus seven future days per country (the frame a forecast fills)."""
    return future_frame(daily_country_totals(spark, data_dir))


# Reference SQL for the exact jobs above, over the raw tables registered by name.
CURRENT_REPORTS_SQL = """
WITH r AS (
  SELECT upper(regexp_replace(Country_Region, '^\\s+|\\s+$', '', 'g')) AS country,
         Province_State AS province, Date AS date, Confirmed, Deaths, Recovered, Lat, Long,
         Last_Update, SNo
  FROM case_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, province, date
                               ORDER BY Last_Update DESC, SNo DESC) AS rn,
         count(*) OVER (PARTITION BY country, province, date) AS reports
  FROM r)
SELECT country, province, date, Confirmed AS confirmed, Deaths AS deaths, Recovered AS recovered,
       Lat AS lat, Long AS long, Last_Update AS last_update, reports
FROM ranked WHERE rn = 1
"""

DAILY_COUNTRY_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_REPORTS_SQL}),
per_country AS (
  SELECT country, date, sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered,
         coalesce(sum(confirmed - deaths - recovered), 0) AS active, count(*) AS provinces
  FROM cur GROUP BY country, date),
world AS (
  SELECT 'ALL' AS country, date, sum(confirmed), sum(deaths), sum(recovered),
         coalesce(sum(confirmed - deaths - recovered), 0), count(*)
  FROM cur GROUP BY date)
SELECT country, date, CAST(confirmed AS BIGINT) AS confirmed, CAST(deaths AS BIGINT) AS deaths,
       CAST(recovered AS BIGINT) AS recovered, CAST(active AS BIGINT) AS active, provinces
FROM (SELECT * FROM per_country UNION ALL SELECT * FROM world)
"""

LATEST_ACTIVE_TOP_COUNTRIES_SQL = f"""
WITH cur AS ({CURRENT_REPORTS_SQL}),
latest AS (SELECT * FROM cur WHERE date = (SELECT max(date) FROM cur)),
agg AS (
  SELECT country, date, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
         CAST(coalesce(sum(confirmed - deaths - recovered), 0) AS BIGINT) AS active
  FROM latest GROUP BY country, date)
SELECT CAST(row_number() OVER (ORDER BY active DESC, country) AS INTEGER) AS rank,
       country, date, confirmed, deaths, active
FROM agg ORDER BY active DESC, country LIMIT 20
"""

DAILY_NEW_CASES_SQL = f"""
WITH t AS ({DAILY_COUNTRY_TOTALS_SQL})
SELECT country, date,
       CASE WHEN lag(date) OVER w IS NULL THEN confirmed ELSE confirmed - lag(confirmed) OVER w END
         AS new_confirmed,
       CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths,
       CAST(date - lag(date) OVER w AS INTEGER) AS gap_days
FROM t WINDOW w AS (PARTITION BY country ORDER BY date)
"""

CASE_CURVES_ALIGNED_SQL = f"""
WITH t AS ({DAILY_COUNTRY_TOTALS_SQL}),
c AS (SELECT * FROM t WHERE country <> 'ALL'),
d0 AS (SELECT country, min(date) AS day0 FROM c WHERE confirmed >= 100 GROUP BY country)
SELECT c.country, CAST(c.date - d0.day0 AS INTEGER) AS day_number, c.date, c.confirmed, c.deaths
FROM c JOIN d0 ON c.country = d0.country WHERE c.date >= d0.day0
"""

CASE_FUTURE_DATES_SQL = f"""
WITH t AS ({DAILY_COUNTRY_TOTALS_SQL})
SELECT DISTINCT country, date, false AS is_future FROM t
UNION ALL
SELECT country, CAST(last + INTERVAL (i) DAY AS DATE) AS date, true AS is_future
FROM (SELECT country, max(date) AS last FROM t GROUP BY country), range(1, 8) AS s(i)
"""


# Interval levels of the forecasts, as standard-normal quantiles: 95% for confirmed, 80% for deaths.
FORECAST_LEVELS = {"confirmed": 1.959963984540054, "deaths": 1.2815515655446004}


def forecast_frame(totals: DataFrame, periods: int = 7) -> DataFrame:
    """Long (country, measure, date, y, is_future) over the observed and future dates."""
    frame = future_frame(totals, periods)
    values = totals.select("country", "date", F.inline(F.array(
        F.struct(F.lit("confirmed").alias("measure"), F.col("confirmed").alias("y")),
        F.struct(F.lit("deaths").alias("measure"), F.col("deaths").alias("y")))))
    measures = frame.select("country", "date", "is_future",
                            F.explode(F.array(F.lit("confirmed"), F.lit("deaths"))).alias("measure"))
    return measures.join(values, ["country", "date", "measure"], "left")


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablelab.operators.forecast import forecast
    totals = daily_country_totals(spark, data_dir)
    return forecast(forecast_frame(totals), ["country", "measure"], FORECAST_LEVELS, "measure")


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast with bounds for every country's confirmed cases and deaths."""
    return _forecast(spark, data_dir).select("country", "measure", "date", "is_future", "yhat", "yhat_lower",
                                             "yhat_upper")


def case_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and weekly parts of each forecast value (they add up to yhat)."""
    return _forecast(spark, data_dir).select("country", "measure", "date", "trend", "weekly", "yhat")
