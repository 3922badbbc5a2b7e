"""Credit bureau records: typing and coding raw text, gap filling, profiling and screens.

``credit_records`` arrives with every value as CSV text: numbers with stray
underscores, placeholder cells, resent copies of whole records.  The typed
table (one row per record ID) and its per-customer gap-filled version are
what every profile and model job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import strip_ws
from tablelab.operators.cleaning import fill_gaps, null_counts, null_if_in, recode, to_number
from tablelab.operators.features import label_codes, split_exact
from tablelab.operators.stats import vif_table
from tablelab.session import scratch_path
from tablelab.sources.tables import SCHEMAS, read_table, stored, write_table

# Calendar months of the bureau feed, numbered from 1.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August"]
CREDIT_MIX_CODES = {"Bad": 0, "Standard": 1, "Good": 2}
MIN_PAYMENT_CODES = {"Yes": 1, "No": 0, "NM": 0}
CREDIT_SCORE_CODES = {"Poor": 1, "Standard": 2, "Good": 3}
# Whole-cell placeholders the feed writes instead of a missing value.
OCCUPATION_PLACEHOLDER = "_______"
BEHAVIOUR_PLACEHOLDER = "!@9#%8"

TYPED_COLUMNS = [
    "ID", "Customer_ID", "month_no", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary",
    "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "credit_mix", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "min_payment", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance", "credit_score",
]
FILLED_COLUMNS = [
    "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_of_Loan", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "credit_mix", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance",
]
VIF_FEATURES = [
    "month_no", "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "credit_mix", "Outstanding_Debt", "Credit_Utilization_Ratio", "min_payment",
    "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
]
DESCRIBE_EXCLUDED = {"credit_score", "month_no", "credit_mix", "min_payment"}


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record ID; resent records are exact copies, so any copy will do."""
    return raw.dropDuplicates(["ID"])


def resent_copies(raw: DataFrame) -> int:
    """Number of resent copies that :func:`distinct_records` removes."""
    row = raw.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ID").alias("ids")).first()
    return row["n"] - row["ids"]


def type_records(raw: DataFrame) -> DataFrame:
    """Typed, coded columns from the raw text, one row per record ID (a single projection)."""
    rec = distinct_records(raw)
    month_map = {m: i + 1 for i, m in enumerate(MONTHS)}
    typed = rec.select(
        "ID", "Customer_ID",
        recode("Month", month_map).alias("month_no"),
        to_number("Age", "bigint").alias("Age"),
        null_if_in("Occupation", [OCCUPATION_PLACEHOLDER]).alias("Occupation"),
        to_number("Annual_Income").alias("Annual_Income"),
        "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
        to_number("Num_of_Loan", "bigint").alias("Num_of_Loan"),
        "Delay_from_due_date",
        to_number("Num_of_Delayed_Payment", "bigint").alias("Num_of_Delayed_Payment"),
        F.when(F.col("Changed_Credit_Limit") != "_", to_number("Changed_Credit_Limit", strip="")).alias(
            "Changed_Credit_Limit"),
        "Num_Credit_Inquiries",
        recode("Credit_Mix", CREDIT_MIX_CODES).alias("credit_mix"),
        to_number("Outstanding_Debt").alias("Outstanding_Debt"),
        "Credit_Utilization_Ratio",
        recode("Payment_of_Min_Amount", MIN_PAYMENT_CODES).alias("min_payment"),
        "Total_EMI_per_month",
        to_number("Amount_invested_monthly").alias("Amount_invested_monthly"),
        null_if_in("Payment_Behaviour", [BEHAVIOUR_PLACEHOLDER]).alias("Payment_Behaviour"),
        to_number("Monthly_Balance").alias("Monthly_Balance"),
        recode("Credit_Score", CREDIT_SCORE_CODES).alias("credit_score"),
    )
    return typed.select(*TYPED_COLUMNS)


def credit_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, typed credit table, stored beside the number of resent copies that cleaning removed."""
    root, raw = scratch_path(spark, "credit-records-typed"), read_table(spark, data_dir, "credit_records")
    write_table(type_records(raw), f"{root}/records", key=["ID"])
    removed = spark.createDataFrame([(resent_copies(raw),)], "resent_copies_removed bigint")
    write_table(removed, f"{root}/removed")
    return spark.read.parquet(f"{root}/records")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_records(read_table(spark, data_dir, "credit_records"))


def fill_by_customer(typed: DataFrame) -> DataFrame:
    """Per-customer forward then backward fill of the gappy columns, in month order."""
    return fill_gaps(typed, FILLED_COLUMNS, ["Customer_ID"], ["month_no", "ID"]).select(*TYPED_COLUMNS)


def credit_fill_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table with each customer's gaps filled from their neighbouring months, stored by customer."""
    return stored(fill_by_customer(_typed(spark, data_dir)), "credit-filled", ["Customer_ID", "month_no"])


def filled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored filled table, for jobs that read it more than once."""
    return credit_fill_by_customer(spark, data_dir)


def write_cleaned(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the typed and the filled tables under ``out_dir``; return row and copy counts."""
    raw = read_table(spark, data_dir, "credit_records")
    typed = type_records(raw)
    write_table(typed, f"{out_dir}/credit_records_typed", key=["ID"])
    typed_back = spark.read.parquet(f"{out_dir}/credit_records_typed")
    write_table(fill_by_customer(typed_back), f"{out_dir}/credit_filled", key=["Customer_ID", "month_no"])
    return {"rows": typed_back.count(), "resent_copies_removed": resent_copies(raw)}


def credit_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw table, copies included."""
    return null_counts(read_table(spark, data_dir, "credit_records"))


def age_iqr_trim(filled: DataFrame, k: float = 1.5) -> DataFrame:
    """Records whose Age lies inside the ``k`` x IQR fences (bounds included).

    The quartiles are exact (linear interpolation) from one global aggregate,
    evaluated once as a scalar subquery; no cross join.
    """
    q = filled.select(F.percentile("Age", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).scalar()
    q1, q3 = q.getItem(0), q.getItem(1)
    lower = q1 - F.lit(k) * (q3 - q1)
    upper = q3 + F.lit(k) * (q3 - q1)
    fenced = filled.select("ID", "Customer_ID", "month_no", "Age",
                           lower.alias("lower_fence"), upper.alias("upper_fence"))
    return fenced.where(F.col("Age").between(F.col("lower_fence"), F.col("upper_fence")))


def credit_age_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled records with Age inside the 1.5 IQR fences."""
    return age_iqr_trim(filled_table(spark, data_dir))


def credit_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes of Month, Occupation and Payment_Behaviour."""
    raw = read_table(spark, data_dir, "credit_records")
    months = distinct_records(raw).select("ID", "Month")
    rows = filled_table(spark, data_dir).join(months, "ID")
    cols = {c: (F.col(c), None) for c in ("Month", "Occupation", "Payment_Behaviour")}
    return label_codes(rows, cols).withColumn("code", F.col("code").cast("int"))


def credit_mix_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by credit mix and credit score, with each pair's share of all records."""
    rec = distinct_records(read_table(spark, data_dir, "credit_records"))
    keyed = rec.select(null_if_in("Credit_Mix", ["_"]).alias("credit_mix"), F.col("Credit_Score").alias("credit_score"))
    counts = keyed.groupBy("credit_mix", "credit_score").agg(F.count(F.lit(1)).alias("records"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("records") / total)


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column, in one aggregate."""
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                  F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                  F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}")]
    wide = df.agg(*exprs)
    return wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
        F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)])))


def credit_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of the typed table's measure columns."""
    typed = _typed(spark, data_dir)
    numeric = [f.name for f in typed.schema.fields
               if f.dataType.typeName() in ("long", "double", "integer") and f.name not in DESCRIBE_EXCLUDED]
    return describe(typed, numeric)


def credit_loan_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan types from the free-text lists, by mentions and by distinct customers."""
    rec = distinct_records(read_table(spark, data_dir, "credit_records"))
    items = rec.select("Customer_ID", F.explode(F.split("Type_of_Loan", ",")).alias("item"))
    cleaned = items.select("Customer_ID", F.regexp_replace(strip_ws("item"), "^and ", "").alias("loan_type"))
    cleaned = cleaned.where(F.col("loan_type") != "")
    return cleaned.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("Customer_ID").alias("customers"))


SPLIT_SEED = 42


def stratified_split(filled: DataFrame, test_fraction: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Each labelled record's ID with its split: exactly ceil(0.2 n_c) test rows per class."""
    labelled = filled.where(F.col("credit_score").isNotNull())
    flagged = split_exact(labelled, ["ID"], test_fraction, seed, by=["credit_score"])
    return flagged.select("ID", "credit_score",
                          F.when(F.col("is_test"), "test").otherwise("train").alias("split"))


def credit_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: rows, test rows and train rows of the stratified 80/20 split, whose labels are stored by ID."""
    split = stored(stratified_split(filled_table(spark, data_dir)), "credit-split", ["ID"])
    return split.groupBy("credit_score").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    )


def credit_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred variance inflation factor per numeric feature, and whether it stays below 5."""
    return vif_of(fill_by_customer(_typed(spark, data_dir)))


def vif_of(filled: DataFrame) -> DataFrame:
    """VIF screen over a filled credit table (one Gram-matrix aggregate)."""
    spark = filled.sparkSession
    rows = vif_table(filled, VIF_FEATURES)
    out = spark.createDataFrame(rows, "feature string, vif double")
    return out.withColumn("keep", F.coalesce(F.col("vif") < 5, F.lit(False)))


def _num_sql(col: str, target: str = "DOUBLE", strip: bool = True) -> str:
    text = f"regexp_replace(replace({col}, '_', ''), '^\\s+|\\s+$', '', 'g')" if strip else \
        f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = "^[+-]?[0-9]+$" if target == "BIGINT" else "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$"
    return f"CAST(CASE WHEN regexp_matches({text}, '{pattern}') THEN TRY_CAST({text} AS {target}) END AS {target})"


_TYPED_CTE = f"""
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID) AS rn FROM credit_records) WHERE rn = 1),
typed AS (
  SELECT ID, Customer_ID,
    CAST(CASE Month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 END AS INTEGER) AS month_no,
    {_num_sql('Age', 'BIGINT')} AS Age,
    CASE WHEN Occupation <> '_______' THEN Occupation END AS Occupation,
    {_num_sql('Annual_Income')} AS Annual_Income,
    Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate,
    {_num_sql('Num_of_Loan', 'BIGINT')} AS Num_of_Loan,
    Delay_from_due_date,
    {_num_sql('Num_of_Delayed_Payment', 'BIGINT')} AS Num_of_Delayed_Payment,
    CASE WHEN Changed_Credit_Limit <> '_' THEN {_num_sql('Changed_Credit_Limit', strip=False)} END
      AS Changed_Credit_Limit,
    Num_Credit_Inquiries,
    CAST(CASE Credit_Mix WHEN 'Bad' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS INTEGER) AS credit_mix,
    {_num_sql('Outstanding_Debt')} AS Outstanding_Debt,
    Credit_Utilization_Ratio,
    CAST(CASE Payment_of_Min_Amount WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 WHEN 'NM' THEN 0 END AS INTEGER)
      AS min_payment,
    Total_EMI_per_month,
    {_num_sql('Amount_invested_monthly')} AS Amount_invested_monthly,
    CASE WHEN Payment_Behaviour <> '!@9#%8' THEN Payment_Behaviour END AS Payment_Behaviour,
    {_num_sql('Monthly_Balance')} AS Monthly_Balance,
    CAST(CASE Credit_Score WHEN 'Poor' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Good' THEN 3 END AS INTEGER)
      AS credit_score
  FROM dedup)"""

CREDIT_RECORDS_TYPED_SQL = f"WITH {_TYPED_CTE}\nSELECT * FROM typed"

_FILL_COLS = ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in FILLED_COLUMNS)

_FILLED_CTE = f"""{_TYPED_CTE},
filled_raw AS (
  SELECT * EXCLUDE ({", ".join(FILLED_COLUMNS)}), {_FILL_COLS}
  FROM typed WINDOW w AS (PARTITION BY Customer_ID ORDER BY month_no NULLS LAST, ID)),
filled AS (SELECT {", ".join(TYPED_COLUMNS)} FROM filled_raw)"""

CREDIT_FILL_BY_CUSTOMER_SQL = f"WITH {_FILLED_CTE}\nSELECT * FROM filled"

CREDIT_AGE_IQR_TRIM_SQL = f"""WITH {_FILLED_CTE},
q AS (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3 FROM filled)
SELECT ID, Customer_ID, month_no, Age, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM filled, q WHERE Age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

CREDIT_LABEL_CODES_SQL = f"""WITH {_FILLED_CTE},
r AS (SELECT f.*, d.Month FROM filled f JOIN dedup d ON f.ID = d.ID),
l AS (SELECT 'Month' AS column_name, Month AS value FROM r
      UNION ALL SELECT 'Occupation', Occupation FROM r
      UNION ALL SELECT 'Payment_Behaviour', Payment_Behaviour FROM r),
g AS (SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code, rows
FROM g
"""

CREDIT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {name} IS NULL) > 0 AS has_nulls FROM credit_records"
    for i, name in enumerate(c.split()[0] for c in SCHEMAS["credit_records"].split(", ")))

CREDIT_MIX_CROSSTAB_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID) AS rn FROM credit_records) WHERE rn = 1),
k AS (SELECT CASE WHEN Credit_Mix <> '_' THEN Credit_Mix END AS credit_mix, Credit_Score AS credit_score FROM d)
SELECT credit_mix, credit_score, count(*) AS records, count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY ALL
"""

CREDIT_LOAN_TYPE_COUNTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID) AS rn FROM credit_records) WHERE rn = 1),
i AS (SELECT Customer_ID, unnest(string_split(Type_of_Loan, ',')) AS item FROM d WHERE Type_of_Loan IS NOT NULL),
c AS (SELECT Customer_ID, regexp_replace(regexp_replace(item, '^\\s+|\\s+$', '', 'g'), '^and ', '') AS loan_type FROM i)
SELECT loan_type, count(*) AS mentions, count(DISTINCT Customer_ID) AS customers
FROM c WHERE loan_type <> '' GROUP BY loan_type
"""


_DESCRIBED = [c for c in TYPED_COLUMNS if c not in DESCRIBE_EXCLUDED and c not in
              ("ID", "Customer_ID", "Occupation", "Payment_Behaviour")]

CREDIT_DESCRIBE_SQL = f"WITH {_TYPED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM typed"
    for c in _DESCRIBED)
