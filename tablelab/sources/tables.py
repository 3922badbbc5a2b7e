"""Declared schemas of the input tables, and typed Parquet reads and writes.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema instead of trusting whatever a file happens to carry.  The
declared schema also means Catalyst knows the column set up front, so column
pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablelab.session import scratch_path

# Declared schemas, one DDL string per table, columns in stored order.
SCHEMAS: dict[str, str] = {
    "movie_ratings": "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT",
    "movies": "movieId BIGINT, title STRING, genres STRING",
    "credit_records": (
        "ID STRING, Customer_ID STRING, Month STRING, Name STRING, Age STRING, SSN STRING, "
        "Occupation STRING, Annual_Income STRING, Monthly_Inhand_Salary DOUBLE, "
        "Num_Bank_Accounts BIGINT, Num_Credit_Card BIGINT, Interest_Rate BIGINT, Num_of_Loan STRING, "
        "Type_of_Loan STRING, Delay_from_due_date BIGINT, Num_of_Delayed_Payment STRING, "
        "Changed_Credit_Limit STRING, Num_Credit_Inquiries DOUBLE, Credit_Mix STRING, "
        "Outstanding_Debt STRING, Credit_Utilization_Ratio DOUBLE, Credit_History_Age STRING, "
        "Payment_of_Min_Amount STRING, Total_EMI_per_month DOUBLE, Amount_invested_monthly STRING, "
        "Payment_Behaviour STRING, Monthly_Balance STRING, Credit_Score STRING"
    ),
    "case_reports": (
        "SNo BIGINT, Date DATE, Province_State STRING, Country_Region STRING, Lat DOUBLE, "
        "Long DOUBLE, Confirmed BIGINT, Deaths BIGINT, Recovered BIGINT, Last_Update TIMESTAMP_NTZ"
    ),
    "flight_offers": (
        "row_index BIGINT, airline STRING, flight STRING, source_city STRING, departure_time STRING, "
        "stops STRING, arrival_time STRING, destination_city STRING, class STRING, duration DOUBLE, "
        "days_left BIGINT, price BIGINT"
    ),
    "purchases": (
        "User_ID BIGINT, Product_ID STRING, Gender STRING, Age STRING, Occupation BIGINT, "
        "City_Category STRING, Stay_In_Current_City_Years STRING, Marital_Status BIGINT, "
        "Product_Category_1 BIGINT, Product_Category_2 BIGINT, Product_Category_3 BIGINT, Purchase BIGINT"
    ),
    "employees": (
        "Employee_id BIGINT, First_name STRING, Last_name STRING, Salary DECIMAL(10,0), "
        "Joining_date TIMESTAMP_NTZ, Department STRING"
    ),
    "bonuses": "Employee_ref_id BIGINT, Bonus_Amount DECIMAL(10,0), Bonus_Date TIMESTAMP_NTZ",
    "titles": "Employee_ref_id STRING, Employee_title STRING, Affective_Date TIMESTAMP_NTZ",
    "web_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "pet_predictions": "filename STRING, model STRING, prediction STRING",
    "dog_names": "line_no BIGINT, line STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "subscribers": (
        "customer_id BIGINT, gender STRING, SeniorCitizen BIGINT, tenure BIGINT, InternetService STRING, "
        "Contract STRING, PaymentMethod STRING, MonthlyCharges DOUBLE, TotalCharges STRING, Churn STRING"
    ),
    "name_files": "file_no BIGINT, path STRING, content STRING",
    "images": "image_id BIGINT, path STRING, height BIGINT, width BIGINT, channels BIGINT, pixels ARRAY<INT>",
    "flower_scores": (
        "image_id BIGINT, model STRING, category STRING, log_scores ARRAY<DOUBLE>, classes ARRAY<STRING>, "
        "names ARRAY<STRING>"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one-Parquet-per-table data."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_glob(base_dir: str, name: str) -> str:
    """A file-stream source path for table ``name``: a glob, since a stream source lists a folder.

    Matches the table's own Parquet file or folder and any further files
    ``name.parquet*`` appended beside it.
    """
    return os.path.join(base_dir, f"{name}.parquet*")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, *, key: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there.

    ``key`` clusters rows by the table's key within each file (a local sort, no
    global ordering), so readers that filter on the key skip row groups.
    """
    out = df
    if key:
        out = out.sortWithinPartitions(*key)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str, key: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table below the session's checkpoint folder and return the table read back."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path, key=key)
    return df.sparkSession.read.parquet(path)
