"""Batch readers for the raw tables stored as Parquet under one base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from actuaria.sources.schemas import DDL, schema_of

# Change-feed entities and their business keys.
ENTITY_KEYS = {
    "agents": "agent_id",
    "policyholders": "customer_id",
    "policies": "policy_id",
    "claims": "claim_id",
    "payments": "payment_id",
}

# Log and reference tables (no change columns).
LOG_TABLES = ["telematics_readings", "role_grants", "access_log", "login_events",
              "privacy_requests", "job_runs", "state_lookup"]

ALL_TABLES = ["agents", "policyholders", "policies", "claims", "payments",
              "telematics_readings", "role_grants", "access_log", "login_events",
              "privacy_requests", "job_runs", "state_lookup"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A pattern that matches only ``path``: a stream reads a table of a single file by pattern, not by its plain path."""
    return f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    """True when the table's files exist (local paths are checked directly)."""
    path = table_path(base, name)
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.replace("file:", "", 1))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base, name))
