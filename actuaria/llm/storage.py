"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from actuaria.session import work_dir


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame once under the shared work folder and return it as a table.

    Later jobs read the files, so a lost executor never forces the work before
    this point to be repeated, and the query plan starts anew.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
