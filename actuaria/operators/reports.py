"""Business reports over the marts: one-row summary, top-k lists, breakdowns.

Top-k uses ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by a small merge (TakeOrderedAndProject), with explicit tie-breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.sources.sinks import stored


def _one_row(frames: list[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        f = f.withColumn("_k", F.lit(1))
        out = f if out is None else out.join(f, "_k")
    return out.drop("_k")


def executive_summary(churn: DataFrame, fraud: DataFrame, forecast_totals: DataFrame, pricing: DataFrame) -> DataFrame:
    c = churn.agg(F.count_if(F.col("churn_category") == "High").alias("high_churn_customers"),
                  F.coalesce(F.sum(F.when(F.col("churn_category") == "High", F.col("annual_premium").cast("double"))),
                             F.lit(0.0)).alias("premium_at_risk"))
    severe = F.col("category").isin("Critical", "High")
    f = fraud.agg(F.count_if(severe).alias("severe_fraud_cases"),
                  F.coalesce(F.sum(F.when(severe, F.col("claimed_amount").cast("double"))), F.lit(0.0))
                  .alias("severe_fraud_amount"))
    near = (F.col("claim_type") == "ALL_TYPES") & (F.col("days_ahead") < 30)
    fc = forecast_totals.agg(F.coalesce(F.sum(F.when(near, F.col("predicted"))), F.lit(0.0)).alias("forecast_claims_30d"),
                             F.coalesce(F.sum(F.when(near, F.col("predicted_amount"))), F.lit(0.0))
                             .alias("forecast_amount_30d"))
    high = F.col("priority") == "High"
    p = pricing.agg(F.count_if(high).alias("high_priority_moves"),
                    F.coalesce(F.sum(F.when(high, F.col("impact"))), F.lit(0.0)).alias("high_priority_impact"))
    return _one_row([c, f, fc, p])


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (order must end with a unique tie-break)."""
    rows = df.orderBy(*order).limit(k)

    # at most k rows remain, so this window is tiny
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_churn_risks(churn: DataFrame, k: int = 10, category: str | None = None, state: str | None = None) -> DataFrame:
    df = churn.withColumn("churn_probability", 100 * F.col("churn_score"))
    if category is not None:
        df = df.filter(F.col("churn_category") == category)
    if state is not None:
        df = df.filter(F.upper(F.trim("state_code")) == state.strip().upper())
    return top_k(df, [F.col("churn_probability").desc(), F.col("customer_id").asc()], k).select(
        "rank", "customer_id", "churn_probability", "churn_category", "state_code")


def top_fraud_cases(fraud: DataFrame, k: int = 10, severe_only: bool = False) -> DataFrame:
    df = fraud.filter(F.col("category").isin("Critical", "High")) if severe_only else fraud
    return top_k(df, [F.col("overall_score").desc(), F.col("claim_id").asc()], k).select(
        "rank", "claim_id", "overall_score", "category", "action")


def top_pricing_moves(pricing: DataFrame, k: int = 10) -> DataFrame:
    df = pricing.filter(F.col("priority") == "High").withColumn("_abs", F.abs("impact"))
    return top_k(df, [F.col("_abs").desc(), F.col("policy_id").asc()], k).select(
        "rank", "policy_id", "current_premium", "recommended", "impact", "recommendation")


def churn_breakdown(churn: DataFrame) -> DataFrame:
    return (churn.groupBy("churn_category", "customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg(100 * F.col("churn_score")).alias("avg_probability"),
                 F.sum(F.col("annual_premium").cast("double")).alias("premium_at_risk")))


def fraud_breakdown(fraud: DataFrame) -> DataFrame:
    return (fraud.groupBy("category", "claim_type")
            .agg(F.count(F.lit(1)).alias("claims"), F.avg("overall_score").alias("avg_score"),
                 F.coalesce(F.sum(F.col("claimed_amount").cast("double")), F.lit(0.0)).alias("claimed_total"),
                 F.sum("exposure").alias("estimated_fraud")))


def pricing_breakdown(pricing: DataFrame) -> DataFrame:
    return (pricing.groupBy("recommendation", "priority", "policy_type")
            .agg(F.count(F.lit(1)).alias("policies"), F.avg("change_pct").alias("avg_change_pct"),
                 F.sum("impact").alias("total_impact")))


def retention_targets(scores: DataFrame) -> DataFrame:
    """High-value customers at high churn risk, by churn score (the list is the feature, no cap).

    The list is dealt to tasks in ranges of its order.  Each range numbers its own rows and
    adds the sizes of the ranges before it, so no task holds the whole list.
    """
    order = [F.col("churn_score").desc(), F.col("customer_id").asc()]
    targets = scores.filter((F.col("value_tier") == "High Value") & (F.col("churn_category") == "High"))
    ranges = stored(targets.select("customer_id", F.col("clv").cast("double").alias("clv"), "churn_score")
                    .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(before, "_range").select((F.col("_before") + own).cast("int").alias("position"), "customer_id",
                                                "clv", "churn_score")
