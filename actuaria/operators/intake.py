"""Quote, routing, screening and renewal formulas applied to whole tables.

These are the per-request service formulas (quote a premium, route a claim,
screen a claim, reprice a renewal) expressed as projections so they run over
every policy or claim at once, in batch or on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, days_between, whole_months
from actuaria.operators.fraud import customer_claim_counts

OPEN_STATUSES = ["Reported", "Under Investigation"]


def dec(v: float) -> F.Column:
    """A DECIMAL(3,2) literal, so premium factors multiply exactly."""
    return F.lit(v).cast("decimal(3,2)")


def price_quotes(requests: DataFrame) -> DataFrame:
    """2% of coverage, x1.2 for older vehicles on auto, 10% / 5% discount."""
    base = F.lit(0.02).cast("decimal(3,2)") * F.col("coverage_amount")
    old_auto = (F.lower(F.trim(F.col("policy_type"))) == "auto") & (F.col("vehicle_year") < 2010)
    amount = F.when(R.is_true(old_auto), base * F.lit(1.2).cast("decimal(2,1)")).otherwise(base)
    discounted = F.when(amount > 2000, amount * F.lit(0.90).cast("decimal(3,2)")) \
        .otherwise(amount * F.lit(0.95).cast("decimal(3,2)"))
    annual = F.round(discounted, 2).cast("decimal(20,2)")
    return (requests.filter(F.col("coverage_amount").isNotNull())
            .withColumn("annual_quote", annual)
            .withColumn("monthly_quote", F.round(F.col("annual_quote") / 12, 2).cast("decimal(20,2)")))


def route_claims(claims: DataFrame) -> DataFrame:
    """Adjuster level and expected resolution days for open claims."""
    claimed = F.col("claimed_amount")
    senior = R.is_true(claimed > 25000) | R.is_true(F.col("injury_count") > 0)
    return (claims.filter(F.col("claim_status").isin(*OPEN_STATUSES))
            .withColumn("adjuster_level", F.when(senior, "SENIOR_ADJUSTER")
                        .when(R.is_true(claimed > 10000), "EXPERIENCED_ADJUSTER").otherwise("STANDARD_ADJUSTER"))
            .withColumn("resolution_days", F.when(senior, 21).when(R.is_true(claimed > 10000), 14)
                        .otherwise(7).cast("int"))
            .withColumn("estimated_payout", (F.lit(0.85).cast("decimal(3,2)") * claimed).cast("decimal(20,2)")))


SCREEN_CUTS = [(80, "CRITICAL", "IMMEDIATE_INVESTIGATION"), (60, "HIGH", "DETAILED_REVIEW"),
               (40, "MEDIUM", "STANDARD_VERIFICATION")]


def screen_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Intake fraud screen for open claims with reasons and action."""
    counts = customer_claim_counts(claims, "_cust_claims")
    pol = policies.select("policy_id", F.col("effective_date").alias("_eff"))
    df = (claims.filter(F.col("claim_status").isin(*OPEN_STATUSES))
          .join(counts, "customer_id", "left").join(pol, "policy_id", "left"))
    claimed = F.col("claimed_amount")
    large = R.is_true(claimed > 25000)
    recent = R.is_true(days_between(F.col("_eff"), F.col("report_date")) < 90)
    frequent = R.is_true(F.coalesce(F.col("_cust_claims"), F.lit(0)) - 1 > 3)
    injuries = R.is_true(F.col("injury_count") > 2)
    score = (10 + F.when(R.is_true(claimed > 50000), 30).when(large, 20).otherwise(0)
             + R.points(recent, 25) + R.points(frequent, 20) + R.points(injuries, 15))
    reasons = F.filter(F.array(F.when(large, F.lit("LARGE_AMOUNT")), F.when(recent, F.lit("RECENT_POLICY")),
                               F.when(frequent, F.lit("FREQUENT_CLAIMS")), F.when(injuries, F.lit("MULTIPLE_INJURIES"))),
                       lambda x: x.isNotNull())
    return (df.withColumn("screen_score", F.least(F.lit(100), score).cast("double"))
            .withColumn("category", R.ladder_ge(F.col("screen_score"), [(t, c) for t, c, _ in SCREEN_CUTS], "LOW"))
            .withColumn("action", R.ladder_ge(F.col("screen_score"), [(t, a) for t, _, a in SCREEN_CUTS],
                                              "STANDARD_PROCESSING"))
            .withColumn("is_high_risk", F.col("screen_score") > 70)
            .withColumn("reasons", reasons))


def reprice_renewals(policies: DataFrame, claims: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Renewal price from tenure, claim history and credit, with retention impact."""
    counts = customer_claim_counts(claims, "_claims")
    cust = customers.select("customer_id", F.col("credit_score").alias("_credit"),
                            F.floor(whole_months(F.col("customer_since_date"), as_of_date(as_of)) / 12)
                            .alias("_tenure"))
    df = (policies.filter((F.col("policy_status") == "Active") & F.col("annual_premium").isNotNull()
                          & (F.col("annual_premium") != 0))
          .join(cust, "customer_id", "left").join(counts, "customer_id", "left")
          .withColumn("_claims", F.coalesce("_claims", F.lit(0))))
    adj = (R.first_match([(F.col("_tenure") > 5, dec(0.90)), (F.col("_tenure") > 3, dec(0.95))], dec(1.0))
           * R.first_match([(F.col("_claims") > 2, dec(1.15)), (F.col("_claims") == 0, dec(0.90))], dec(1.0))
           * R.first_match([(F.col("_credit") > 750, dec(0.92))], dec(1.0)))
    prem = F.col("annual_premium")
    return (df.withColumn("current_premium", prem)
            .withColumn("recommended", F.round(prem * adj, 2).cast("decimal(20,2)"))
            .withColumn("change_pct", F.round((100 * (F.col("recommended") - prem) / prem).cast("double"), 2))
            .withColumn("impact", F.when(F.abs(F.col("change_pct")) < 5, "NEUTRAL")
                        .when(F.col("change_pct") < 0, "POSITIVE").otherwise("AT_RISK")))
