"""Closing open privacy requests: decisions on hand-worked rows, and the tables that a run writes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from actuaria.operators import models as ML
from actuaria.plans.governance import apply_retention
from actuaria.plans.privacy_run import process_privacy_requests
from actuaria.session import work_dir


def test_retention_writes_logs_without_expired_rows(spark, small_base):
    rows = {r.table_name: r for r in apply_retention(spark, small_base, days=200).collect()}
    audit = spark.read.parquet(f"{work_dir(spark)}/retention_audit").filter(F.col("cutoff") == rows["access_log"].cutoff)
    run = audit.first().run_id
    assert {(r.table_name, r.kept_rows, r.removed_rows) for r in audit.filter(F.col("run_id") == run).collect()} == {
        (r.table_name, r.kept_rows, r.removed_rows) for r in rows.values()}
    for name, column in (("access_log", "access_timestamp"), ("login_events", "auth_timestamp")):
        retained = spark.read.parquet(f"{work_dir(spark)}/retention-{run}/{name}")
        assert retained.count() == rows[name].kept_rows > 0 and rows[name].removed_rows > 0
        assert retained.filter(F.col(column) < rows[name].cutoff).isEmpty()


def test_holdout_report_on_hand_worked_scores(spark):
    scored = spark.createDataFrame([(90.0, 1), (80.0, 0), (60.0, 1), (50.0, 0), (10.0, 1)], "score double, label int")
    row = ML.holdout_report(scored, "score", "label", 50.0).first()
    assert (row.holdout_rows, row.positives, row.tp, row.fp, row.tn, row.fn) == (5, 3, 2, 1, 1, 1)
    assert row.roc_auc == pytest.approx(3 / 6) and row.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)
