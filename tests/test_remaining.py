"""Queries without a SQL restatement, checked against brute-force expectations."""

import datetime as dt

from pyspark.sql import functions as F

from actuaria.operators import operations as OP
from actuaria.plans import gold, governance
from actuaria.plans.book import Book


def test_cluster_uptime_pairs_first_start_with_next_stop(spark):
    def t(h):
        return dt.datetime(2024, 5, 1, h)

    events = spark.createDataFrame(
        [("K1", t(1), "CREATING", 2), ("K1", t(2), "RUNNING", 2), ("K1", t(4), "TERMINATING", 2),
         ("K1", t(5), "TERMINATED", 2), ("K1", t(6), "STARTING", 4), ("K1", t(9), "TERMINATED", 4),
         ("K2", t(3), "RUNNING", 0)],
        "cluster_id string, event_time timestamp, event_type string, num_workers int")
    got = sorted((r.cluster_id, r.start_time.hour, r.end_time.hour, r.hours, round(r.cost, 4))
                 for r in OP.cluster_uptime_cost(events).collect())
    assert got == [("K1", 1, 4, 3.0, round(3 * 3 * 0.55, 4)), ("K1", 6, 9, 3.0, round(3 * 5 * 0.55, 4))]


def test_subject_access_export_lists_every_field_of_every_record(spark, small_base):
    book = Book(spark, small_base)
    out = governance.subject_access_export(spark, small_base)
    subjects = (book.raw("privacy_requests").filter(F.upper(F.trim("request_type")) == "ACCESS")
                .select(F.col("data_subject_id").alias("customer_id")).distinct())
    n_fields = {"customer": len(book.customers.columns) - 3, "policy": len(book.policies.columns) - 3,
                "claim": len(book.claims.columns) - 3}
    expected = (book.customers.join(subjects, "customer_id", "left_semi").count() * n_fields["customer"]
                + book.policies.join(subjects, "customer_id", "left_semi").count() * n_fields["policy"]
                + book.claims.join(subjects, "customer_id", "left_semi").count() * n_fields["claim"])
    assert out.count() == expected
    assert out.select("data_subject_id", "category", "record_id", "field").distinct().count() == expected


def test_customer_360_has_one_row_per_current_customer_and_matches_value_mart(spark, small_base):
    wide = gold.customer_360(spark, small_base)
    value = gold.customer_value(spark, small_base)
    assert wide.count() == Book(spark, small_base).customers.count() == wide.select("customer_id").distinct().count()
    diff = wide.select("customer_id", "clv", "value_tier", "total_claims").exceptAll(
        value.select("customer_id", "clv", "value_tier", "total_claims"))
    assert diff.count() == 0


def test_access_matrix_accounts_for_every_access(spark, small_base):
    log = Book(spark, small_base).raw("access_log")
    matrix = governance.access_matrix(spark, small_base)
    assert matrix.agg(F.sum("accesses")).first()[0] == log.count()
    assert matrix.filter(~F.col("access_level").isin("clear", "partial", "hidden")).count() == 0
    phi = governance.phi_compliance_metrics(spark, small_base).first()
    assert phi.phi_accesses == log.filter(F.col("data_type") == "PHI").count()
