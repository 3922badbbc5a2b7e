"""Queries that leave tables behind, and the recommender on large ids."""

import os
import re

import numpy as np
import pytest
from tablelab.plans import credit, pets, staff
from tablelab.session import ensure_checkpoint_dir


SPARKS_OWN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def _run(spark, query, data_dir):
    """The query's rows, and the folders that it wrote, without Spark's own checkpoints."""
    root = ensure_checkpoint_dir(spark).removeprefix("file://")
    before = set(os.listdir(root))
    rows = query(spark, data_dir).collect()
    new = [f for f in sorted(set(os.listdir(root)) - before) if not re.fullmatch(SPARKS_OWN, f)]
    return rows, [os.path.join(root, f) for f in new]


def test_typed_records_are_stored_with_the_removed_copies(spark, odd):
    rows, (path,) = _run(spark, credit.credit_records_typed, odd)
    raw = spark.read.parquet(f"{odd}/credit_records.parquet")
    assert spark.read.parquet(f"{path}/records").count() == len(rows)
    assert spark.read.parquet(f"{path}/removed").first()[0] == credit.resent_copies(raw)


def test_split_labels_are_stored(spark, odd):
    rows, (_, path) = _run(spark, credit.credit_stratified_split, odd)
    labels = spark.read.parquet(path)
    assert labels.where("split = 'test'").count() == sum(r.test_rows for r in rows)
    assert labels.select("ID").distinct().count() == sum(r.rows for r in rows)


def test_audit_is_stored(spark, odd):
    rows, (path,) = _run(spark, pets.pet_audit_summary, odd)
    assert spark.read.parquet(f"{path}/pet_label_match").count() == sum(r.n_images for r in rows)


def test_violating_rows_are_quarantined(spark, odd):
    rows, (path,) = _run(spark, staff.employee_constraint_check, odd)
    assert len(rows) == 6
    for r in rows:
        assert spark.read.parquet(f"{path}/quarantine/{r.constraint_name}").count() == r.violations
    employees = spark.read.parquet(f"{odd}/employees.parquet")
    assert spark.read.parquet(f"{path}/employees_clone").count() == employees.count()
