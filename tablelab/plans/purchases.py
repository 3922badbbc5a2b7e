"""Retail purchases: hypothesis tests, correlations, codes and profiles of the purchase table.

Every statistic is computed over the full table in Spark; only the final
tail probability of a test is evaluated on the aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.features import label_codes
from tablelab.operators.relational import ranked_top
from tablelab.operators.stats import (critical_values, f_cdf_value, kendall_tau_b, pearson_long, shapiro_p_value,
                                      shapiro_wilk, spearman_long, t_p_value, z_p_value)
from tablelab.sources.tables import read_table

NUMERIC = ["Occupation", "Marital_Status", "Product_Category_1", "Product_Category_2", "Product_Category_3",
           "Purchase"]
CATEGORICAL = ["Gender", "Age", "City_Category", "Stay_In_Current_City_Years", "Marital_Status", "Occupation"]
ALPHA = 0.05


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _group_moments(df: DataFrame, cond1: Column, cond2: Column, x: str = "Purchase") -> DataFrame:
    """Sizes, means and sample variances of two row groups in one aggregate."""
    v = F.col(x).cast("double")
    return df.agg(
        F.count_if(cond1).alias("n1"), F.count_if(cond2).alias("n2"),
        F.avg(F.when(cond1, v)).alias("mean1"), F.avg(F.when(cond2, v)).alias("mean2"),
        F.var_samp(F.when(cond1, v)).alias("v1"), F.var_samp(F.when(cond2, v)).alias("v2"),
    )


def _decide(df: DataFrame) -> DataFrame:
    return df.withColumn("reject", F.col("p_value") < ALPHA)


def purchase_one_sample_t(spark: SparkSession, data_dir: str, mu: float = 10000.0) -> DataFrame:
    """One-sample t-test that men aged 18-25 spend ``mu`` on average."""
    rows = _purchases(spark, data_dir).where((F.col("Gender") == "M") & (F.col("Age") == "18-25"))
    v = F.col("Purchase").cast("double")
    agg = rows.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    ok = F.col("n") >= 2
    t = F.when(ok, F.try_divide(F.col("mean") - mu, F.col("sd") / F.sqrt("n")))
    out = agg.select("n", F.when(ok, F.col("mean")).alias("mean"), F.when(ok, F.col("sd")).alias("sd"),
                     t.alias("t"), F.when(ok, F.col("n") - 1).alias("df"))
    return _decide(out.withColumn("p_value", t_p_value(F.col("t"), F.col("df"))))


def purchase_one_proportion_z(spark: SparkSession, data_dir: str, p0: float = 0.35) -> DataFrame:
    """Two-sided z-test that women make a share ``p0`` of purchases above 10,000 (sample-proportion variance)."""
    rows = _purchases(spark, data_dir).where(F.col("Purchase") > 10000)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Gender") == "F").alias("successes"))
    p_hat = F.try_divide(F.col("successes"), F.col("n"))
    out = agg.withColumn("p_hat", p_hat)
    denom = F.sqrt(F.col("p_hat") * (1 - F.col("p_hat")) / F.col("n"))
    out = out.withColumn("z", F.when(denom > 0, (F.col("p_hat") - p0) / denom))
    return _decide(out.withColumn("p_value", z_p_value(F.col("z"))))


def purchase_gender_welch_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of mean purchase, men against women aged 18-25."""
    rows = _purchases(spark, data_dir).where(F.col("Age") == "18-25")
    m = _group_moments(rows, F.col("Gender") == "M", F.col("Gender") == "F")
    se1, se2 = F.col("v1") / F.col("n1"), F.col("v2") / F.col("n2")
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(se1 + se2))
    dof = F.try_divide((se1 + se2) ** 2, se1 ** 2 / (F.col("n1") - 1) + se2 ** 2 / (F.col("n2") - 1))
    out = m.select("n1", "n2", "mean1", "mean2", t.alias("t"), dof.alias("df"))
    return _decide(out.withColumn("p_value", t_p_value(F.col("t"), F.col("df"))))


def purchase_age_two_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test: share of men among large purchases, 18-25 against 26-35."""
    rows = _purchases(spark, data_dir).where(F.col("Purchase") > 10000)
    g1, g2, male = F.col("Age") == "18-25", F.col("Age") == "26-35", F.col("Gender") == "M"
    agg = rows.agg(F.count_if(g1).alias("n1"), F.count_if(g1 & male).alias("x1"),
                   F.count_if(g2).alias("n2"), F.count_if(g2 & male).alias("x2"))
    p = F.try_divide(F.col("x1") + F.col("x2"), F.col("n1") + F.col("n2"))
    diff = F.try_divide(F.col("x1"), F.col("n1")) - F.try_divide(F.col("x2"), F.col("n2"))
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), F.col("n1")) + F.try_divide(F.lit(1.0), F.col("n2"))))
    out = agg.withColumn("z", F.when(se > 0, diff / se))
    return _decide(out.withColumn("p_value", z_p_value(F.col("z"))))


def purchase_marital_pooled_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance two-sample t-test of purchase, unmarried against married."""
    rows = _purchases(spark, data_dir)
    m = _group_moments(rows, F.col("Marital_Status") == 0, F.col("Marital_Status") == 1)
    dof = F.col("n1") + F.col("n2") - 2
    sp2 = F.try_divide((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2"), dof)
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(sp2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2"))))
    out = m.select("n1", "n2", "mean1", "mean2", t.alias("t"), dof.cast("bigint").alias("df"))
    return _decide(out.withColumn("p_value", t_p_value(F.col("t"), F.col("df"))))


def purchase_gender_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-test of equal purchase variance, men against women: CDF and two-sided p-value."""
    m = _group_moments(_purchases(spark, data_dir), F.col("Gender") == "M", F.col("Gender") == "F")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & (F.col("v2") > 0)
    out = m.select("n1", "n2", F.when(ok, F.col("v1") / F.col("v2")).alias("f"),
                   F.when(ok, F.col("n1") - 1).alias("df1"), F.when(ok, F.col("n2") - 1).alias("df2"))
    out = out.withColumn("cdf", f_cdf_value(F.col("f"), F.col("df1"), F.col("df2")))
    out = out.withColumn("p_value", 2 * F.least(F.col("cdf"), 1 - F.col("cdf")))
    return _decide(out)


# Each test with its statistic and the degrees of freedom of that statistic's distribution.
TESTS = [
    ("purchase_one_sample_t", purchase_one_sample_t, "t", ["df"]),
    ("purchase_one_proportion_z", purchase_one_proportion_z, "z", []),
    ("purchase_gender_welch_t", purchase_gender_welch_t, "t", ["df"]),
    ("purchase_age_two_proportion_z", purchase_age_two_proportion_z, "z", []),
    ("purchase_marital_pooled_t", purchase_marital_pooled_t, "t", ["df"]),
    ("purchase_gender_f_test", purchase_gender_f_test, "f", ["df1", "df2"]),
]


def verdicts(results: list[tuple[str, DataFrame, str, list[str]]], alpha: float = ALPHA) -> DataFrame:
    """One row per test: its statistic, the critical values, its p-value and whether it rejects.

    Each result is (name, one row, column of the statistic, columns of its
    degrees of freedom).  A test without a statistic has nulls only.
    """
    rows = None
    for name, result, statistic, freedom in results:
        df1, df2 = [F.col(c).cast("double") for c in freedom] + [F.lit(None).cast("double")] * (2 - len(freedom))
        row = result.select(F.lit(name).alias("test"), F.col(statistic).alias("statistic"), df1.alias("df1"),
                            df2.alias("df2"), "p_value")
        rows = row if rows is None else rows.unionByName(row)
    limits = rows.withColumn("limits", critical_values(F.col("df1"), F.col("df2"), alpha))
    known = F.col("statistic").isNotNull()
    lower, upper = (F.when(known, F.col("limits")[i]) for i in (0, 1))
    return limits.select("test", "statistic", lower.alias("lower_critical"), upper.alias("upper_critical"),
                         F.when(known, F.col("p_value")).alias("p_value"),
                         ((F.col("statistic") < lower) | (F.col("statistic") > upper)).alias("reject"))


def purchase_test_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchase tests in one table, with critical values and verdicts at the 5% level."""
    return verdicts([(name, job(spark, data_dir), *rest) for name, job, *rest in TESTS])


def purchase_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman matrices of the numeric columns in long form."""
    df = _purchases(spark, data_dir)
    pearson = pearson_long(df, NUMERIC).select(F.lit("pearson").alias("method"), "a", "b", "n", "r")
    spearman = spearman_long(df, NUMERIC).select(F.lit("spearman").alias("method"), "a", "b", "n", "r")
    return pearson.unionByName(spearman)


def purchase_kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b between purchase amount and each other numeric column."""
    return kendall_tau_b(_purchases(spark, data_dir), "Purchase", [c for c in NUMERIC if c != "Purchase"])


def purchase_most_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column with the largest absolute Pearson correlation with purchase amount."""
    pearson = pearson_long(_purchases(spark, data_dir), NUMERIC)
    cand = pearson.where((F.col("a") == "Purchase") & (F.col("b") != "Purchase") & F.col("r").isNotNull())
    cand = cand.select("b", "r", F.abs("r").alias("abs_r"))
    return ranked_top(cand, [F.col("abs_r").desc(), F.col("b").asc()], 1).select("b", "r", "abs_r")


def purchase_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of purchase amount per gender: (gender, n, mean, w, p_value, reject)."""
    sw = shapiro_wilk(_purchases(spark, data_dir), "Purchase", ["Gender"])
    out = sw.select(F.col("Gender").alias("gender"), "n", "mean", "w")
    return _decide(out.withColumn("p_value", shapiro_p_value(F.col("w"), F.col("n"))))


def purchase_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes of shopper id, product id, gender, age band and city category."""
    df = _purchases(spark, data_dir)
    cols = {"User_ID": (F.col("User_ID").cast("string"), F.col("User_ID"))}
    cols.update({c: (F.col(c), None) for c in ("Product_ID", "Gender", "Age", "City_Category")})
    return label_codes(df, cols).withColumn("code", F.col("code").cast("bigint"))


def purchase_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, non-null, null and distinct counts; table rows and duplicate lines."""
    df = _purchases(spark, data_dir)
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count(c).alias(f"nn{i}") for i, c in enumerate(names)],
                 *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(names)])
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    rows = agg.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(types[c]).alias("data_type"),
        F.col(f"nn{i}").alias("non_null"), (F.col("__total") - F.col(f"nn{i}")).alias("null_count"),
        F.col(f"d{i}").alias("distinct_values"), F.col("__total").alias("total_rows"))
        for i, c in enumerate(names)])))
    return rows.withColumn("duplicate_rows", F.col("total_rows") - distinct_rows)


def purchase_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and value: rows, share and rank; the column's count, cardinality, top and freq."""
    df = _purchases(spark, data_dir)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    col_w = Window.partitionBy("column_name")
    rank_w = col_w.orderBy(F.col("rows").desc(), F.col("value").asc())
    out = counts.select(
        "column_name", "value", "rows",
        (F.col("rows") / F.sum("rows").over(col_w)).alias("share"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
        F.sum("rows").over(col_w).alias("count"),
        F.count(F.lit(1)).over(col_w).alias("unique"),
        F.first("value").over(rank_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("top"),
        F.max("rows").over(col_w).alias("freq"),
    )
    return out


def purchase_age_city_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase by age band, one column per city category, in one aggregate."""
    df = _purchases(spark, data_dir)
    city = F.col("City_Category")
    return df.groupBy(F.col("Age").alias("age")).agg(
        F.sum(F.when(city == "A", F.col("Purchase"))).alias("city_a"),
        F.sum(F.when(city == "B", F.col("Purchase"))).alias("city_b"),
        F.sum(F.when(city == "C", F.col("Purchase"))).alias("city_c"),
        F.sum("Purchase").alias("total"))


QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def purchase_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of purchase per city category (bounded memory, one pass)."""
    df = _purchases(spark, data_dir)
    agg = df.groupBy(F.col("City_Category").alias("city_category")).agg(
        F.count("Purchase").alias("n"),
        F.percentile_approx("Purchase", QUANTILE_PROBS, accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return agg.select("city_category", F.posexplode(probs).alias("i", "p"), "n", "q").select(
        "city_category", "p", "n", F.element_at("q", F.col("i") + 1).cast("bigint").alias("value"))


def purchase_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of purchase per gender, edges shared across genders, empty bins listed."""
    df = _purchases(spark, data_dir)
    r = df.select(F.struct(F.min("Purchase").cast("double").alias("lo"),
                           F.max("Purchase").cast("double").alias("hi")).alias("r")).scalar()
    lo, hi = r["lo"], r["hi"]
    width = (hi - lo) / bins
    x = F.col("Purchase").cast("double")
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((x - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = df.where(x.isNotNull()).groupBy(F.col("Gender").alias("gender"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    frame = df.select(F.col("Gender").alias("gender")).distinct().withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = frame.join(counts, ["gender", "bin"], "left")
    return out.select("gender", "bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                      (lo + F.col("bin") * width).alias("bin_high"),
                      F.coalesce("count", F.lit(0)).alias("count"))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest total purchase amount, with lines and distinct buyers."""
    per = _purchases(spark, data_dir).groupBy("Product_ID").agg(
        F.sum("Purchase").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("User_ID").alias("buyers"))
    top = ranked_top(per, [F.col("revenue").desc(), F.col("Product_ID").asc()], k)
    return top.select("rank", "Product_ID", "revenue", "lines", "buyers")


PURCHASE_LABEL_CODES_SQL = """
WITH l AS (
  SELECT 'User_ID' AS column_name, CAST(User_ID AS VARCHAR) AS value, CAST(User_ID AS DOUBLE) AS k FROM purchases
  UNION ALL SELECT 'Product_ID', Product_ID, NULL FROM purchases
  UNION ALL SELECT 'Gender', Gender, NULL FROM purchases
  UNION ALL SELECT 'Age', Age, NULL FROM purchases
  UNION ALL SELECT 'City_Category', City_Category, NULL FROM purchases),
g AS (SELECT column_name, value, k, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY k NULLS LAST, value COLLATE "C") - 1 AS BIGINT)
         AS code, rows
FROM g
"""

PURCHASE_AGE_CITY_PIVOT_SQL = """
SELECT Age AS age, sum(Purchase) FILTER (WHERE City_Category = 'A') AS city_a,
       sum(Purchase) FILTER (WHERE City_Category = 'B') AS city_b,
       sum(Purchase) FILTER (WHERE City_Category = 'C') AS city_c, sum(Purchase) AS total
FROM purchases GROUP BY Age
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Product_ID) AS INTEGER) AS rank, * FROM (
  SELECT Product_ID, CAST(sum(Purchase) AS BIGINT) AS revenue, count(*) AS lines,
         count(DISTINCT User_ID) AS buyers
  FROM purchases GROUP BY Product_ID)
ORDER BY revenue DESC, Product_ID LIMIT 20
"""

PURCHASE_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(min(Purchase) AS DOUBLE) AS lo, CAST(max(Purchase) AS DOUBLE) AS hi FROM purchases),
b AS (SELECT Gender AS gender,
        CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((Purchase - lo) / ((hi - lo) / 10)) + 1, 10) END AS INTEGER)
          AS bin
      FROM purchases, r WHERE Purchase IS NOT NULL),
c AS (SELECT gender, bin, count(*) AS n FROM b GROUP BY ALL),
f AS (SELECT DISTINCT Gender AS gender, CAST(s.bin AS INTEGER) AS bin FROM purchases, range(1, 11) s(bin))
SELECT f.gender, f.bin, lo + (f.bin - 1) * ((hi - lo) / 10) AS bin_low, lo + f.bin * ((hi - lo) / 10) AS bin_high,
       coalesce(c.n, 0) AS count
FROM f CROSS JOIN r LEFT JOIN c ON f.gender IS NOT DISTINCT FROM c.gender AND f.bin = c.bin
"""

PURCHASE_CATEGORICAL_PROFILE_SQL = """
WITH l AS (
  SELECT 'Gender' AS column_name, Gender AS value FROM purchases
  UNION ALL SELECT 'Age', Age FROM purchases
  UNION ALL SELECT 'City_Category', City_Category FROM purchases
  UNION ALL SELECT 'Stay_In_Current_City_Years', Stay_In_Current_City_Years FROM purchases
  UNION ALL SELECT 'Marital_Status', CAST(Marital_Status AS VARCHAR) FROM purchases
  UNION ALL SELECT 'Occupation', CAST(Occupation AS VARCHAR) FROM purchases),
g AS (SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE "C") AS INTEGER)
        AS rank FROM g)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share, rank,
       sum(rows) OVER (PARTITION BY column_name) AS count, count(*) OVER (PARTITION BY column_name) AS unique,
       max(CASE WHEN rank = 1 THEN value END) OVER (PARTITION BY column_name) AS top,
       max(rows) OVER (PARTITION BY column_name) AS freq
FROM r
"""

PURCHASE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_values, count(*) AS total_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS duplicate_rows FROM purchases"
    for i, (c, t) in enumerate([
        ("User_ID", "bigint"), ("Product_ID", "string"), ("Gender", "string"), ("Age", "string"),
        ("Occupation", "bigint"), ("City_Category", "string"), ("Stay_In_Current_City_Years", "string"),
        ("Marital_Status", "bigint"), ("Product_Category_1", "bigint"), ("Product_Category_2", "bigint"),
        ("Product_Category_3", "bigint"), ("Purchase", "bigint")]))

PURCHASE_CORRELATIONS_PEARSON_SQL = "\nUNION ALL\n".join(
    f"SELECT 'pearson' AS method, '{a}' AS a, '{b}' AS b, regr_count({a}, {b}) AS n, "
    f"CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM purchases"
    for a in NUMERIC for b in NUMERIC)


def purchase_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines by gender and age band (NULL is its own value), the table behind a grouped bar chart."""
    return _purchases(spark, data_dir).groupBy(F.col("Gender").alias("gender"), F.col("Age").alias("age")).agg(
        F.count(F.lit(1)).alias("lines"))


PURCHASE_CROSSTAB_SQL = """
SELECT Gender AS gender, Age AS age, count(*) AS lines FROM purchases GROUP BY Gender, Age
"""

PURCHASE_CORRELATIONS_SPEARMAN_SQL = "\nUNION ALL\n".join(
    f"SELECT 'spearman' AS method, '{a}' AS a, '{b}' AS b, count(*) AS n, "
    f"CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS r FROM ("
    f"SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra, "
    f"rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb "
    f"FROM purchases WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    for a in NUMERIC for b in NUMERIC)

PURCHASE_CORRELATIONS_SQL = PURCHASE_CORRELATIONS_PEARSON_SQL + "\nUNION ALL\n" + PURCHASE_CORRELATIONS_SPEARMAN_SQL

PURCHASE_MOST_CORRELATED_SQL = f"""
SELECT b, r, abs(r) AS abs_r FROM ({PURCHASE_CORRELATIONS_PEARSON_SQL})
WHERE a = 'Purchase' AND b <> 'Purchase' AND r IS NOT NULL
ORDER BY abs(r) DESC, b LIMIT 1
"""
