"""Loss development: what was known of each accident quarter at later quarter ends, and reserves from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.functions.dates import DEFAULT_AS_OF, as_of_ts
from actuaria.operators.star import capitalised
from actuaria.sources.changefeed import states_over_time


def quarters_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)).cast("int")


def claim_development(claims: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Claims, paid and incurred losses per type and accident quarter as known at each quarter end up to ``as_of``."""
    rows = claims.select("claim_id", "claim_type", "claim_status", "loss_date", "paid_amount", "reserved_amount",
                         "_change_type", "_commit_version", "_commit_timestamp")
    next_end = F.date_trunc("quarter", "_commit_timestamp") + F.expr("INTERVAL 3 MONTHS")
    known = states_over_time(rows, "claim_id", next_end, F.date_trunc("quarter", as_of_ts(as_of)), months=3).where("loss_date < at")
    is_open = ~F.coalesce(F.col("claim_status").isin("Closed", "Denied"), F.lit(False))
    paid = F.coalesce("paid_amount", F.lit(0).cast("decimal(15,2)"))
    reserve = F.when(is_open, F.col("reserved_amount"))
    quarter = F.to_date(F.date_trunc("quarter", "loss_date"))
    return (known.groupBy(capitalised(F.col("claim_type")).alias("claim_type"), quarter.alias("accident_quarter"),
                          (quarters_between(quarter, F.col("at")) - 1).alias("development"))
            .agg(F.count("*").alias("claims"), F.sum(paid).cast("decimal(38,2)").alias("paid"),
                 (F.sum(paid) + F.coalesce(F.sum(reserve), F.lit(0))).cast("decimal(38,2)").alias("incurred")))


def ibnr_reserves(development: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chain-ladder estimate of ultimate losses per claim type and accident quarter.

    The triangle has one row per type and pair of quarters, so all of this works on a small table.
    """
    latest = quarters_between(F.col("accident_quarter"), as_of_ts(as_of)) - 1
    cells = development.select("claim_type", "accident_quarter", "development", F.col("incurred").cast("double").alias("incurred"),
                               latest.alias("latest_development"))
    pair = F.col("development") - F.when(F.col("side") == 1, 1).otherwise(0)
    sides = cells.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    factors = (sides.where((F.col("side") == 1) | (F.col("development") < F.col("latest_development")))
               .groupBy(F.col("claim_type").alias("type"), pair.alias("from"))
               .agg(F.sum(F.when(F.col("side") == 0, F.col("incurred"))).alias("base"),
                    F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("incurred"))), F.lit(0.0)).alias("next"))
               .select("type", "from", F.when(F.col("base") != 0, F.col("next") / F.col("base")).otherwise(1.0).alias("factor")))
    now = cells.groupBy("claim_type", "accident_quarter", "latest_development").agg(F.coalesce(
        F.sum(F.when(F.col("development") == F.col("latest_development"), F.col("incurred"))), F.lit(0.0)).alias("incurred"))
    later = F.col("claim_type").eqNullSafe(F.col("type")) & (F.col("from") >= F.col("latest_development"))
    return (now.join(factors, later, "left").groupBy("claim_type", "accident_quarter", "latest_development", "incurred")
            .agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
            .withColumn("ultimate", F.col("incurred") * F.col("growth"))
            .select("claim_type", "accident_quarter", "latest_development", "incurred", "ultimate",
                    (F.col("ultimate") - F.col("incurred")).alias("ibnr")))
