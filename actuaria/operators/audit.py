"""Access-log risk scoring, suspicious activity feed, monthly audit summary,
retention, and health-data access violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_ts


def score_access_log(log: DataFrame) -> DataFrame:
    sensitive = R.is_true(F.col("data_type").isin("PII", "PHI"))
    hour = F.hour("access_timestamp")
    privileged = R.is_true(F.col("user_role").isin("ADMIN", "AUDITOR"))
    return (log.withColumn("sensitive", sensitive)
            .withColumn("risk_score", R.first_match([
                (sensitive & ((hour < 6) | (hour > 22)), 90),
                (R.is_true(F.col("record_count") > 10000) & ~privileged, 80),
                (sensitive & R.is_true(F.col("record_count") > 1000), 70),
                (sensitive, 50)], 20).cast("int")))


def suspicious_activity(scored_log: DataFrame, logins: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    end = as_of_ts(as_of)
    access = (scored_log.filter((F.col("risk_score") >= 70) | R.is_true(F.col("is_anomaly")))
              .select(F.lit("access").alias("kind"), F.col("access_id").alias("event_id"),
                      F.col("access_timestamp").alias("event_time"), "user_id", F.col("risk_score").alias("risk"),
                      F.concat_ws(".", "table_name", "column_name").alias("detail")))
    login = (logins.filter(F.col("auth_status").isin("FAILED", "LOCKED")
                           & (F.col("auth_timestamp") >= end - F.expr(f"INTERVAL {int(hours)} HOURS"))
                           & (F.col("auth_timestamp") < end))
             .select(F.lit("login").alias("kind"), F.col("auth_id").alias("event_id"),
                     F.col("auth_timestamp").alias("event_time"), "user_id",
                     F.col("risk_assessment_score").cast("int").alias("risk"),
                     F.col("failure_reason").alias("detail")))
    return access.unionByName(login)


def audit_summary(log: DataFrame) -> DataFrame:
    return (log.groupBy(F.date_trunc("month", "access_timestamp").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("operations"), F.count_distinct("user_id").alias("users"),
                 F.count_if(R.is_true(F.col("data_type").isin("PII", "PHI"))).alias("pii_accesses"),
                 F.count_if(~R.is_true(F.col("operation_status") == "SUCCESS")).alias("failures"),
                 F.avg(F.col("execution_time_ms").cast("double")).alias("avg_execution_ms")))


def retention_split(log: DataFrame, ts_col: str, as_of=DEFAULT_AS_OF, days: int = 2555):
    """(kept rows, cutoff column): rows strictly older than the cutoff are removed; NULL times are kept."""
    cutoff = as_of_ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    kept = log.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))
    return kept, cutoff


def retention_report(name: str, log: DataFrame, retained: DataFrame, ts_col: str, as_of=DEFAULT_AS_OF, days: int = 2555) -> DataFrame:
    """Rows that a rewritten log holds, and rows of the log that it no longer holds."""
    _, cutoff = retention_split(log, ts_col, as_of, days)
    return (log.agg(F.count(F.lit(1)).alias("all_rows")).crossJoin(retained.agg(F.count(F.lit(1)).alias("kept_rows")))
            .select(F.lit(name).alias("table_name"), cutoff.alias("cutoff"), "kept_rows",
                    (F.col("all_rows") - F.col("kept_rows")).alias("removed_rows")))


def phi_violations(log: DataFrame, as_of=DEFAULT_AS_OF, max_accesses: int = 100, max_records: int = 10000) -> DataFrame:
    end = as_of_ts(as_of)
    phi = log.filter(F.col("data_type") == "PHI")
    recent = phi.filter((F.col("access_timestamp") >= end - F.expr("INTERVAL 24 HOURS")) & (F.col("access_timestamp") < end))
    excessive = (recent.groupBy("user_id", "user_role")
                 .agg(F.count(F.lit(1)).alias("access_count"), F.sum("record_count").alias("record_total"))
                 .filter((F.col("access_count") > max_accesses) | (F.col("record_total") > max_records))
                 .withColumn("violation_type", F.lit("EXCESSIVE_PHI_ACCESS")))
    unjustified = (phi.filter(F.col("access_purpose").isNull() | (F.trim("access_purpose") == ""))
                   .groupBy("user_id", "user_role")
                   .agg(F.count(F.lit(1)).alias("access_count"), F.sum("record_count").alias("record_total"))
                   .withColumn("violation_type", F.lit("MISSING_JUSTIFICATION")))
    return excessive.unionByName(unjustified).select("user_id", "user_role", "violation_type", "access_count",
                                                     F.col("record_total").cast("bigint"))


def rewrite_retained(log: DataFrame, ts_col: str, path: str, as_of=DEFAULT_AS_OF, days: int = 2555) -> DataFrame:
    """Write the kept rows of a log to a new folder and read them back (the log is never changed in place)."""
    kept, _ = retention_split(log, ts_col, as_of, days)
    kept.write.parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path)
