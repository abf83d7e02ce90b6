"""Distributed synthetic insurance books for load tests and demos.

Every field is a deterministic function of the row id, a seed and the field
name (a 64-bit hash mapped to [0, 1)), so any partition of ``spark.range``
can be generated independently on any executor and reruns give identical
rows.  Keys are dense, so foreign keys always resolve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date

# Illustrative value pools for generated people and places.
FIRST_NAMES = ["Alex", "Sam", "Jordan", "Taylor", "Morgan", "Casey", "Riley", "Avery", "Quinn", "Rowan"]
LAST_NAMES = ["Reyes", "Okafor", "Lindqvist", "Haddad", "Moreau", "Tanaka", "Kowalski", "Ibarra", "Novak", "Adeyemi"]
STATES = ["CA", "TX", "FL", "NY", "PA", "IL", "OH", "GA", "NC", "MI", "WA", "AZ", "VT", "IA", "LA"]
OCCUPATION_INCOME = [("Engineer", 85000, 160000), ("Teacher", 42000, 78000), ("Nurse", 60000, 105000),
                     ("Retail", 25000, 45000), ("Manager", 70000, 150000), ("Trades", 40000, 90000)]

# Policy type mix, status mix and annual premium ranges by type.
POLICY_TYPES = [("Auto", 0.40), ("Home", 0.25), ("Life", 0.15), ("Health", 0.10), ("Commercial", 0.10)]
POLICY_STATUSES = [("Active", 0.75), ("Pending", 0.10), ("Lapsed", 0.07), ("Cancelled", 0.08)]
PREMIUM_RANGES = {"Auto": (800, 3000), "Home": (600, 2500), "Life": (300, 2000), "Health": (2000, 9000),
                  "Commercial": (3000, 25000)}
SEGMENT_FACTORS = {"Platinum": 0.85, "Gold": 0.90, "Silver": 0.95, "Bronze": 1.10}
CLAIM_STATUSES = ["Reported", "Under Investigation", "Approved", "Denied", "Closed"]
CLAIM_TYPE_OF_POLICY = {"Auto": "Auto", "Home": "Property", "Life": "Life", "Health": "Health",
                        "Commercial": "Liability"}


def uniform(seed: int, field: str, key: Column | None = None) -> Column:
    """Deterministic value in [0, 1) per (row, seed, field)."""
    h = F.xxhash64(key if key is not None else F.col("id"), F.lit(seed), F.lit(field))
    return (F.pmod(h, F.lit(1 << 30)) / float(1 << 30)).cast("double")


def pick(values: list, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def weighted(pairs: list[tuple[str, float]], u: Column) -> Column:
    conds, acc = [], 0.0
    for value, share in pairs[:-1]:
        acc += share
        conds.append((u < acc, value))
    return R.first_match(conds, pairs[-1][0])


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of=DEFAULT_AS_OF) -> DataFrame:
    def u(field):
        return uniform(seed, field)
    credit = F.floor(300 + 550 * sum(u(f"credit{i}") for i in range(6)) / 6).cast("int")
    occ = F.floor(u("occupation") * len(OCCUPATION_INCOME)).cast("int")
    lo = F.element_at(F.array(*[F.lit(x[1]) for x in OCCUPATION_INCOME]), occ + 1)
    hi = F.element_at(F.array(*[F.lit(x[2]) for x in OCCUPATION_INCOME]), occ + 1)
    income = F.round(lo + (hi - lo) * u("income"), 2).cast("decimal(15,2)")
    df = spark.range(n).select(
        "id", F.concat(F.lit("CUST"), F.lpad(F.col("id").cast("string"), 10, "0")).alias("customer_id"),
        pick(FIRST_NAMES, u("first")).alias("first_name"), pick(LAST_NAMES, u("last")).alias("last_name"),
        F.date_sub(as_of_date(as_of), (365 * 18 + F.floor(u("age") * 365 * 67)).cast("int")).alias("date_of_birth"),
        pick(STATES, u("state")).alias("state_code"), credit.alias("credit_score"), income.alias("annual_income"),
        F.date_sub(as_of_date(as_of), F.floor(u("since") * 365 * 15).cast("int")).alias("customer_since_date"),
        F.when(u("status") < 0.92, "Active").otherwise(F.when(u("status2") < 0.5, "Inactive")
                                                        .otherwise("Cancelled")).alias("customer_status"))
    seg = R.first_match([((F.col("annual_income") > 100000) & (F.col("credit_score") > 750), "Platinum"),
                         ((F.col("annual_income") > 75000) & (F.col("credit_score") > 700), "Gold"),
                         ((F.col("annual_income") > 50000) & (F.col("credit_score") > 650), "Silver")], "Bronze")
    return (df.withColumn("customer_segment", seg)
            .withColumn("email", F.concat(F.lower(F.concat_ws(".", "first_name", "last_name")),
                                          F.col("id").cast("string"), F.lit("@example.com")))
            .drop("id"))


def generate_policies(customers: DataFrame, n: int, seed: int = 42, as_of=DEFAULT_AS_OF) -> DataFrame:
    spark = customers.sparkSession
    def u(field):
        return uniform(seed, field)
    n_customers = customers.count()
    ptype = weighted(POLICY_TYPES, u("type"))
    lo = R.first_match([(F.col("policy_type") == t, r[0]) for t, r in PREMIUM_RANGES.items()], 0)
    hi = R.first_match([(F.col("policy_type") == t, r[1]) for t, r in PREMIUM_RANGES.items()], 0)
    base = spark.range(n).select(
        "id", F.concat(F.lit("POL"), F.lpad(F.col("id").cast("string"), 10, "0")).alias("policy_id"),
        F.concat(F.lit("CUST"), F.lpad(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n_customers)).cast("string"), 10,
                                       "0")).alias("customer_id"),
        ptype.alias("policy_type"), weighted(POLICY_STATUSES, u("status")).alias("policy_status"),
        F.date_sub(as_of_date(as_of), F.floor(u("eff") * 365 * 3).cast("int")).alias("effective_date"))
    seg = customers.select("customer_id", "customer_segment", "state_code")
    factor = R.first_match([(F.col("customer_segment") == s, f) for s, f in SEGMENT_FACTORS.items()], 1.0)
    df = base.join(seg, "customer_id", "left")
    return (df.withColumn("annual_premium", F.round((lo + (hi - lo) * u("premium")) * factor, 2).cast("decimal(12,2)"))
            .withColumn("coverage_amount", (F.col("annual_premium") * (50 + F.floor(u("cover") * 150)))
                        .cast("decimal(15,2)"))
            .withColumn("expiration_date", F.add_months("effective_date", 12))
            .withColumn("commission_rate", (0.05 + 0.10 * u("commission")).cast("decimal(5,4)"))
            .drop("id", "customer_segment"))


def generate_claims(policies: DataFrame, rate: float = 0.15, seed: int = 42, fraud_share: float = 0.05) -> DataFrame:
    """Claims on ``rate`` of non-pending policies; ``fraud_share`` of them are planted frauds
    (reported late, inflated, high fraud score)."""
    def u(field):
        return uniform(seed, field, F.col("policy_id"))
    eligible = policies.filter((F.col("policy_status") != "Pending") & (u("claims") < rate))
    fraud = u("fraud") < fraud_share
    loss = F.date_add("effective_date", F.floor(u("loss") * 300).cast("int")).cast("timestamp")
    lag = F.when(fraud, 10 + F.floor(u("lag") * 20)).otherwise(1 + F.floor(u("lag") * 5)).cast("int")
    claimed = (F.col("coverage_amount") * (0.02 + 0.3 * u("amount"))
               * F.when(fraud, 1.5).otherwise(1.0)).cast("decimal(15,2)")
    status = pick(CLAIM_STATUSES, u("status"))
    score = F.when(fraud, 65 + 30 * u("score")).otherwise(10 + 40 * u("score")).cast("decimal(5,2)")
    df = eligible.select(
        F.concat(F.lit("CLM"), F.substring("policy_id", 4, 10)).alias("claim_id"), "policy_id", "customer_id",
        R.first_match([(F.col("policy_type") == k, v) for k, v in CLAIM_TYPE_OF_POLICY.items()], "Other")
        .alias("claim_type"), status.alias("claim_status"), loss.alias("loss_date"),
        (loss + F.make_dt_interval(days=lag)).alias("report_date"), claimed.alias("claimed_amount"),
        F.col("coverage_amount"), score.alias("fraud_score"), fraud.alias("planted_fraud"))
    paid = F.when(F.col("claim_status").isin("Approved", "Closed"),
                  F.least(F.col("claimed_amount") - 500, F.col("coverage_amount") * 0.8)).cast("decimal(15,2)")
    return (df.withColumn("paid_amount", F.greatest(paid, F.lit(0).cast("decimal(15,2)")))
            .withColumn("siu_referral", F.col("fraud_score") > 70)
            .drop("coverage_amount"))
