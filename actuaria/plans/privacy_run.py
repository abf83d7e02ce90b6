"""Works through all open privacy requests and writes what each of them asks for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions.dates import as_of_ts
from actuaria.operators import fraud as FR
from actuaria.operators import marts as M
from actuaria.operators import privacy as P
from actuaria.plans.book import Book
from actuaria.session import work_dir
from actuaria.sources.sinks import stored

# Columns of the customer mart that come from a person's name, contacts, address or birth date.
MART_IDENTIFIERS = ["full_name", "email", "state_code", "state_name", "region", "age", "age_bracket"]


def process_privacy_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every privacy request with its status before and after all open ones are worked through.

    A new folder ``privacy-<run>`` under the work folder takes the access and portability exports, the
    customers with corrections, restrictions and erasures applied, the customer mart made from them
    without identifiers of erased subjects, and the updated requests.  The table ``privacy_audit`` beside it gains one row for each request that the run closed.
    """
    book = Book(spark, base)
    run = uuid.uuid4().hex
    folder = f"{work_dir(spark)}/privacy-{run}"
    requests = stored(book.raw("privacy_requests").dropDuplicates(["request_id"]))
    decisions = stored(P.legal_hold(requests, book.policies, book.claims, FR.fraud_mart(book.claims, book.policies)))
    outcome = stored(P.close_requests(requests, decisions, book.customers, book.as_of))

    completed = outcome.filter(F.col("closed_now") & (F.col("new_status") == "COMPLETED")).select("request_id")
    carried_out = requests.join(completed, "request_id", "left_semi")
    P.subject_access_export(carried_out, book.customers, book.policies, book.claims).write.parquet(f"{folder}/access_export")
    movers = P.requests_of_type(carried_out, "PORTABILITY").select(F.col("data_subject_id").alias("customer_id")).distinct()
    own = (t.join(movers, "customer_id", "left_semi") for t in (book.customers, book.policies, book.claims))
    P.portability_export(*own).write.parquet(f"{folder}/portability_export")
    P.apply_requests(carried_out, decisions, book.customers).write.parquet(f"{folder}/customers")
    mart = M.customer_360(spark.read.parquet(f"{folder}/customers"), book.policies, book.claims, book.states, book.as_of)
    erasures = decisions.join(completed, "request_id", "left_semi")
    P.erase_in_mart(mart, erasures, MART_IDENTIFIERS).write.parquet(f"{folder}/customer_360")
    changed = outcome.select("request_id", F.col("new_status").alias("status"), "completion_date", "rejection_reason")
    (requests.drop("status", "completion_date", "rejection_reason").join(changed, "request_id")
     .write.parquet(f"{folder}/requests"))
    (outcome.filter("closed_now").select(
        F.lit(run).alias("run_id"), "request_id", "data_subject_id", F.col("request_type").alias("operation"),
        F.col("new_status").alias("status"), as_of_ts(book.as_of).alias("performed_at"))
     .write.mode("append").parquet(f"{work_dir(spark)}/privacy_audit"))
    return outcome.drop("closed_now")
