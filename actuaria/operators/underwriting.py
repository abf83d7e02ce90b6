"""Six-factor underwriting scores, decisions and tier summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, as_of_ts, whole_months

# State groups for the state factor.
LOW_RISK_STATES = ["VT", "ME", "NH", "WY", "IA"]
HIGH_COST_STATES = ["CA", "FL", "TX", "NY"]
HIGH_RISK_STATES = ["MI", "LA", "DC"]

DEFAULT_WEIGHTS = {"age": 0.15, "credit": 0.20, "income": 0.10, "claims": 0.25, "driving": 0.20, "state": 0.10}


def underwriting_scores(customers: DataFrame, claims: DataFrame, driver_scores: DataFrame | None,
                        as_of=DEFAULT_AS_OF, weights: dict | None = None) -> DataFrame:
    w = dict(DEFAULT_WEIGHTS, **(weights or {}))
    asof_d = as_of_date(as_of)
    start = F.add_months(asof_d, -36).cast("timestamp")
    recent = (claims.filter(F.col("customer_id").isNotNull() & (F.col("loss_date") >= start)
                            & (F.col("loss_date") < as_of_ts(as_of)))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("claims_3y"),
                                          F.sum("claimed_amount").alias("claimed_3y")))
    df = customers.join(recent, "customer_id", "left")
    if driver_scores is not None:
        drive = (driver_scores.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.avg("overall_score").alias("_drive")))
        df = df.join(drive, "customer_id", "left")
    else:
        df = df.withColumn("_drive", F.lit(None).cast("double"))
    age = F.floor(whole_months(F.col("date_of_birth"), asof_d) / 12)
    credit = F.col("credit_score")
    income = F.col("annual_income")
    df = (df.withColumn("claims_3y", F.coalesce("claims_3y", F.lit(0)).cast("bigint"))
          .withColumn("age_score", R.first_match([(age < 25, 60), (age <= 34, 75), (age <= 55, 95),
                                                  (age <= 65, 85)], 70).cast("int"))
          .withColumn("credit_score_pts", R.ladder_ge(credit, [(800, 100), (750, 90), (700, 80), (650, 70),
                                                               (600, 60)], 50).cast("int"))
          .withColumn("income_pts", R.ladder_ge(income, [(150000, 100), (100000, 90), (75000, 80),
                                                         (50000, 70)], 60).cast("int"))
          .withColumn("claims_pts", R.first_match([(F.col("claims_3y") == n, p) for n, p in
                                                   [(0, 100), (1, 80), (2, 60), (3, 40)]], 20).cast("int"))
          .withColumn("driving_pts", F.coalesce(F.col("_drive").cast("int"), F.lit(75)).cast("int"))
          .withColumn("state_pts", R.first_match([(F.col("state_code").isin(*LOW_RISK_STATES), 95),
                                                  (F.col("state_code").isin(*HIGH_COST_STATES), 70),
                                                  (F.col("state_code").isin(*HIGH_RISK_STATES), 50)], 75).cast("int")))
    weighted = (F.lit(w["age"]).cast("decimal(4,2)") * F.col("age_score")
                + F.lit(w["credit"]).cast("decimal(4,2)") * F.col("credit_score_pts")
                + F.lit(w["income"]).cast("decimal(4,2)") * F.col("income_pts")
                + F.lit(w["claims"]).cast("decimal(4,2)") * F.col("claims_pts")
                + F.lit(w["driving"]).cast("decimal(4,2)") * F.col("driving_pts")
                + F.lit(w["state"]).cast("decimal(4,2)") * F.col("state_pts"))
    return (df.withColumn("weighted", weighted.cast("double"))
            .withColumn("overall", (weighted * 10).cast("double")))


TIERS = [(90, "PREFERRED", 0.75), (80, "STANDARD_PLUS", 0.85), (70, "STANDARD", 1.0), (60, "NON_STANDARD", 1.2)]


def underwriting_decisions(scores: DataFrame) -> DataFrame:
    wsum = F.col("weighted")
    return (scores.withColumn("tier", R.ladder_ge(wsum, [(t, n) for t, n, _ in TIERS], "HIGH_RISK"))
            .withColumn("multiplier", R.ladder_ge(wsum, [(t, m) for t, _, m in TIERS], 1.4).cast("double"))
            .withColumn("decision", R.ladder_ge(wsum, [(65, "AUTO_APPROVE"), (50, "MANUAL_REVIEW")], "AUTO_DECLINE"))
            .withColumn("needs_review", R.is_true(F.col("claims_3y") >= 3) | R.is_true(F.col("claimed_3y") > 100000)
                        | R.is_true(F.col("credit_score") < 600) | R.is_true(F.col("driving_pts") < 50)))


def underwriting_summary(decisions: DataFrame) -> DataFrame:
    return (decisions.groupBy("tier")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("overall").alias("avg_overall"),
                 F.avg("multiplier").alias("avg_multiplier"),
                 F.count_if(F.col("decision") == "AUTO_APPROVE").alias("approvals"),
                 F.count_if(F.col("decision") == "MANUAL_REVIEW").alias("manual_reviews"),
                 F.count_if(F.col("needs_review")).alias("flagged")))
