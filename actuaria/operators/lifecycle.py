"""Policy and claim lifecycle fields, claim intake red flags, portfolio profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, days_between, is_weekend
from actuaria.operators.fraud import with_customer_claim_count


def policy_lifecycle(policies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    asof = as_of_date(as_of)
    age = days_between(F.col("effective_date"), asof)
    return policies.select(
        "policy_id",
        age.cast("int").alias("policy_age_days"),
        F.floor(age / 365).cast("int").alias("policy_age_years"),
        R.is_true(F.col("policy_status") == "Active").alias("is_active"),
        (F.col("expiration_date") < asof).alias("is_expired"),
        days_between(asof, F.col("expiration_date")).cast("int").alias("days_to_expiry"),
        R.ladder_ge(F.col("annual_premium"), [(5000, "High"), (2000, "Medium")], "Low").alias("premium_tier"),
        R.ladder_ge(F.col("coverage_amount"), [(500000, "Premium"), (250000, "Standard")], "Basic")
        .alias("coverage_tier"))


def claim_lifecycle(claims: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    claimed = F.col("claimed_amount")
    f = F.col("fraud_score") / 100
    return claims.select(
        "claim_id",
        days_between(F.col("report_date"), as_of_date(as_of)).cast("int").alias("claim_age_days"),
        days_between(F.col("loss_date"), F.col("report_date")).cast("int").alias("days_to_report"),
        R.is_true(F.col("claim_status") == "Closed").alias("is_closed"),
        R.is_true(F.col("claim_status").isin("Reported", "Under Investigation")).alias("is_pending"),
        R.ladder_ge(claimed, [(50000, "Large"), (10000, "Medium")], "Small").alias("amount_band"),
        R.ladder_ge(f, [(0.7, "High"), (0.4, "Medium")], "Low").alias("fraud_band"),
        F.when(claimed > 0, (F.col("paid_amount") / claimed).cast("double")).alias("settlement_ratio"))


def claim_intake_flags(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Six intake red flags and an enhanced fraud score per claim."""
    pol = policies.select("policy_id", F.col("effective_date").alias("policy_effective_date"))
    df = with_customer_claim_count(claims).join(pol, "policy_id", "left")
    claimed = F.col("claimed_amount")
    d2r = days_between(F.col("loss_date"), F.col("report_date"))
    flags = {
        "flag_large": claimed > 100000,
        "flag_late": d2r > 30,
        "flag_weekend": is_weekend(F.col("loss_date")),
        "flag_frequent": F.col("customer_claim_count") > 3,
        "flag_new_policy": F.col("loss_date") < F.add_months(F.col("policy_effective_date"), 6).cast("timestamp"),
        "flag_round": (claimed > 0) & (claimed % 1000 == 0),
    }
    for name, cond in flags.items():
        df = df.withColumn(name, R.is_true(cond))
    total = R.count_true([F.col(n) for n in flags]).cast("int")
    return (df.withColumn("flag_total", total)
            .withColumn("enhanced_score",
                        (0.7 * F.coalesce(F.col("fraud_score"), F.lit(0)).cast("double") + 5 * F.col("flag_total"))
                        .cast("double")))


def portfolio_profile(customers: DataFrame, policies: DataFrame, claims: DataFrame, top_states: int = 10) -> DataFrame:
    """Long-form profile: top states, segments, policies and claims by type and status."""
    def unk(c):
        return F.coalesce(F.col(c), F.lit("UNKNOWN"))
    parts = [
        customers.groupBy(unk("state_code").alias("dim1")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("customer_state").alias("section"), "dim1", F.lit("").alias("dim2"), "row_count"),
        customers.groupBy(unk("customer_segment").alias("dim1")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("customer_segment").alias("section"), "dim1", F.lit("").alias("dim2"), "row_count"),
        policies.groupBy(unk("policy_type").alias("dim1"), unk("policy_status").alias("dim2"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("policy").alias("section"), "dim1", "dim2", "row_count"),
        claims.groupBy(unk("claim_type").alias("dim1"), unk("claim_status").alias("dim2"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("claim").alias("section"), "dim1", "dim2", "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # the grouped frame is small (states, segments, type x status), so section windows are cheap
    ws = Window.partitionBy("section")
    wr = Window.partitionBy("section").orderBy(F.col("row_count").desc(), "dim1", "dim2")
    out = (out.withColumn("share_pct", 100.0 * F.col("row_count") / F.sum("row_count").over(ws))
           .withColumn("rank_in_section", F.rank().over(wr).cast("int")))
    return out.filter((F.col("section") != "customer_state") | (F.col("rank_in_section") <= top_states))
