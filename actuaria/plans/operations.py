"""Job-run, cost and runtime-metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actuaria.operators import operations as OP
from actuaria.plans.book import Book


def job_run_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per job: runs, success rate, failures and run-time statistics."""
    return OP.job_run_stats(Book(spark, base).raw("job_runs"))


def job_health(spark: SparkSession, base: str) -> DataFrame:
    """Per job: latest status, health label, recent runs and failures."""
    book = Book(spark, base)
    return OP.job_health(book.raw("job_runs"), book.as_of)


def job_run_trend(spark: SparkSession, base: str) -> DataFrame:
    """Runs per day by status over the last 30 days."""
    book = Book(spark, base)
    return OP.job_run_trend(book.raw("job_runs"), book.as_of)


def job_costs(spark: SparkSession, base: str) -> DataFrame:
    """Estimated compute cost of every finished job run."""
    return OP.job_costs(Book(spark, base).raw("job_runs")).select("run_id", "job_name", "layer", "status", "hours",
                                                                  "cost")


def cost_summary(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Compute cost per layer over a recent period, projected to a month."""
    book = Book(spark, base)
    return OP.cost_summary(OP.job_costs(book.raw("job_runs")), book.as_of, days)


def cost_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Job cost findings with affected runs and possible savings."""
    return OP.cost_recommendations(OP.job_costs(Book(spark, base).raw("job_runs")))


def cluster_uptime_cost(spark: SparkSession, base: str) -> DataFrame:
    """Uptime of every cluster from its start and stop events, priced by node count."""
    return OP.cluster_uptime_cost(Book(spark, base).raw("cluster_events"))


def usage_costs(spark: SparkSession, base: str) -> DataFrame:
    """Estimated platform cost per month for every job and every cluster."""
    book = Book(spark, base)
    return OP.usage_costs(OP.job_costs(book.raw("job_runs")), OP.cluster_uptime(book.raw("cluster_events")))


def metric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary of runtime metrics: job durations and cluster sizes, data-access latency and volume."""
    book = Book(spark, base)
    return OP.metric_summary(OP.runtime_metrics(book.raw("job_runs"), book.raw("access_log")))


# DuckDB restatement of the job statistics (tests compare it with the Spark job).
JOB_RUN_STATS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN life_cycle_state IN ('PENDING', 'RUNNING', 'TERMINATING') THEN 'RUNNING'
                 WHEN result_state = 'SUCCESS' THEN 'SUCCESS'
                 WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') OR life_cycle_state = 'INTERNAL_ERROR'
                     THEN 'FAILED'
                 ELSE 'UNKNOWN' END AS status
  FROM job_runs)
SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       100.0 * count(*) FILTER (WHERE status = 'SUCCESS') / count(*) AS success_rate,
       avg(duration_seconds / 60) AS avg_minutes, min(duration_seconds / 60) AS min_minutes,
       max(duration_seconds / 60) AS max_minutes
FROM s GROUP BY job_name
"""

JOB_HEALTH_SQL = """
WITH s AS (
  SELECT *, CASE WHEN life_cycle_state IN ('PENDING', 'RUNNING', 'TERMINATING') THEN 'RUNNING'
                 WHEN result_state = 'SUCCESS' THEN 'SUCCESS'
                 WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') OR life_cycle_state = 'INTERNAL_ERROR'
                     THEN 'FAILED' ELSE 'UNKNOWN' END AS status
  FROM job_runs),
g AS (SELECT job_name, arg_max(status, (start_time, run_id)) AS latest_status,
             count(*) FILTER (WHERE start_time >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
                              AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS runs_24h,
             count(*) FILTER (WHERE status = 'FAILED' AND start_time >= TIMESTAMPTZ '2024-12-25 00:00:00+00'
                              AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS failures_7d
      FROM s GROUP BY job_name)
SELECT job_name, latest_status,
       CASE latest_status WHEN 'FAILED' THEN 'UNHEALTHY' WHEN 'RUNNING' THEN 'RUNNING' WHEN 'SUCCESS' THEN 'HEALTHY'
            ELSE 'UNKNOWN' END AS health, runs_24h, failures_7d
FROM g
"""

JOB_COSTS_SQL = """
SELECT run_id, job_name, split_part(job_name, '_', 1) AS layer,
       CASE WHEN life_cycle_state IN ('PENDING', 'RUNNING', 'TERMINATING') THEN 'RUNNING'
            WHEN result_state = 'SUCCESS' THEN 'SUCCESS'
            WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') OR life_cycle_state = 'INTERNAL_ERROR'
                THEN 'FAILED' ELSE 'UNKNOWN' END AS status,
       duration_seconds / 3600 AS hours, duration_seconds / 3600 * (num_workers + 1) * 0.55 AS cost
FROM job_runs WHERE duration_seconds IS NOT NULL
"""

_STATUS = """CASE WHEN life_cycle_state IN ('PENDING', 'RUNNING', 'TERMINATING') THEN 'RUNNING'
                 WHEN result_state = 'SUCCESS' THEN 'SUCCESS'
                 WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') OR life_cycle_state = 'INTERNAL_ERROR'
                     THEN 'FAILED' ELSE 'UNKNOWN' END"""

JOB_RUN_TREND_SQL = f"""
WITH s AS (SELECT start_time::DATE AS day, {_STATUS} AS status FROM job_runs
           WHERE start_time >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND start_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT day, count(*) FILTER (WHERE status = 'SUCCESS') AS success, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running, count(*) FILTER (WHERE status = 'UNKNOWN') AS unknown
FROM s GROUP BY day
"""

COST_SUMMARY_SQL = f"""
WITH c AS ({JOB_COSTS_SQL.replace("FROM job_runs WHERE duration_seconds IS NOT NULL",
                                  "FROM job_runs WHERE duration_seconds IS NOT NULL AND start_time >= "
                                  "TIMESTAMPTZ '2024-12-02 00:00:00+00' AND start_time < "
                                  "TIMESTAMPTZ '2025-01-01 00:00:00+00'")}),
g AS (SELECT layer, count(*) AS runs, sum(hours) AS hours, sum(cost) AS cost FROM c GROUP BY layer
      UNION ALL SELECT 'ALL', count(*), sum(hours), sum(cost) FROM c)
SELECT layer, runs, hours, cost, cost * 30 / 30 AS monthly_cost, 0.2 * (cost * 30 / 30) AS savings_estimate FROM g
"""

COST_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT j.*, r.num_workers FROM ({JOB_COSTS_SQL}) j JOIN job_runs r USING (run_id)),
p AS (SELECT quantile_cont(hours, 0.9) AS p90 FROM c),
i AS (SELECT 'High' AS priority, 'Failed Jobs Wasting Resources' AS issue, count(*) AS n, sum(cost) AS s
      FROM c WHERE status = 'FAILED'
      UNION ALL SELECT 'Medium', 'Long-Running Jobs', count(*), 0.25 * sum(cost) FROM c, p WHERE hours > p90
      UNION ALL SELECT 'Low', 'Short Runs', count(*), NULL FROM c WHERE hours * 60 < 10
      UNION ALL SELECT 'Low', 'Oversized Clusters', count(*), NULL FROM c WHERE num_workers > 10)
SELECT 'Jobs' AS category, priority, issue, n AS runs_affected, s AS potential_savings FROM i WHERE n > 0
"""

METRIC_SUMMARY_SQL = """
WITH m AS (SELECT 'job_duration_seconds' AS metric_name, duration_seconds AS value FROM job_runs
           UNION ALL SELECT 'job_workers', num_workers::DOUBLE FROM job_runs
           UNION ALL SELECT 'access_execution_ms', execution_time_ms::DOUBLE FROM access_log
           UNION ALL SELECT 'access_record_count', record_count::DOUBLE FROM access_log)
SELECT metric_name, count(*) AS count, min(value) AS min, max(value) AS max, avg(value) AS mean, sum(value) AS total
FROM m WHERE value IS NOT NULL GROUP BY 1
"""
