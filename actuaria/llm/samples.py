"""Bounded samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About `about` rows, the same ones in every run: those whose hashed key falls below a share.

    All rows are returned when there are no more than that.  Rows with a null key are left out.
    """
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))))
