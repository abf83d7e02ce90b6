"""Table writers: atomic folder publish, partitioned writes, clustered rewrite.

A table is written to a staging folder and renamed into place once Spark's
job commit succeeds, so readers never see a half-written table, and a rerun
that finds the published folder can skip the step.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from actuaria.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def published(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``path`` via a staging folder and a rename."""
    spark = df.sparkSession
    staging = path.rstrip("/") + ".staging"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, final, jvm = _fs(spark, path)
    if fs.exists(final):
        raise FileExistsError(f"{path} is already published")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise OSError(f"could not publish {staging} as {path}")
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write a frame that several parts of a job read once under the work folder, and read it back.

    The parts share one computation, and a lost executor costs no more than reading files again.
    """
    path = f"{work_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], files: int) -> str:
    """Rewrite a table into at most ``files`` files, range-partitioned on ``keys``
    and sorted within each file, so filters on the leading key touch few files."""
    (df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))
    return path
