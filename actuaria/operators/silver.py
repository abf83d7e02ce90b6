"""Silver layer: validated, current and historised entity tables.

All enrichments are stateless projections, so the same function serves a
batch read and a micro-batch of a stream.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import as_of_date, as_of_ts, days_between, whole_months, DEFAULT_AS_OF
from actuaria.functions.text import EMAIL_PATTERN, last4_digits

# Columns whose change opens a new customer version in the type-2 history.
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone", "address_line1", "city",
                    "state_code", "customer_status", "customer_segment"]

HISTORY_VALUE_COLUMNS = ["first_name", "last_name", "email", "phone", "address_line1", "city",
                         "state_code", "customer_status", "customer_segment", "credit_score",
                         "annual_income"]


def scd2_history(changes: DataFrame, key: str, tracked: Sequence[str],
                 value_cols: Sequence[str], chunk_versions: int = 3600) -> DataFrame:
    """Type-2 history from an ordered change log.

    ``changes`` holds non-pre-image rows with ``_commit_version``,
    ``_commit_timestamp`` and ``_change_type``.  In version order per key, a
    row whose tracked values differ (NULL-safe) from the previous row opens a
    version; other rows overwrite the open version; a delete closes it, and
    a row after a delete opens a new one whatever its values.
    Output: key, record_version, effective_start, effective_end, is_current
    and the version's latest values.

    Ordered work is bounded even when one key owns a large share of changes:
    rows are ordered only within (key, chunk of ``chunk_versions`` commit
    versions).  Whether a chunk's first row opens a version, how many were
    opened before it and when the next one starts come from a per-(key, chunk)
    table (one row per chunk).  Changes without a commit version come before all
    others: they count as versions but have no row.
    """
    before_all = F.lit(-(1 << 63))
    rows = (changes.where(F.col(key).isNotNull())
            .select(key, "_commit_version", "_commit_timestamp", "_change_type", *sorted(set(tracked) | set(value_cols)))
            .withColumn("_chunk", F.coalesce(F.floor(F.col("_commit_version") / chunk_versions), before_all)))
    # both the chunks and the rows joined with them take whole rows, so one shuffle serves both
    whole = F.struct(*[c for c in rows.columns if c not in (key, "_chunk")])
    compared = ["_change_type", *tracked]

    def opens(now: dict[str, Column], before: dict[str, Column]) -> Column:
        differs = reduce(Column.__or__, [~now[c].eqNullSafe(before[c]) for c in tracked])
        return (now["_change_type"] != "delete") & ((before["_change_type"] == "delete") | differs)

    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_commit_version")
    rows = rows.withColumns({"_first": F.row_number().over(in_chunk) == 1} | {f"_before_{c}": F.lag(c).over(in_chunk) for c in compared})
    later = ~F.col("_first") & opens({c: F.col(c) for c in compared}, {c: F.col(f"_before_{c}") for c in compared})
    rows = rows.withColumn("_opens", later.cast("int")).drop(*[f"_before_{c}" for c in compared])
    rows = (rows.withColumn("_opened", F.sum("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_last", F.lead("_chunk").over(in_chunk).isNull())
            .withColumn("_next_start", F.lead(F.when(F.col("_opens") == 1, F.col("_commit_timestamp"))).over(in_chunk)))

    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    # a chunk of a single row, as most are, has no tail
    chunks = rows.groupBy(key, "_chunk").agg(
        F.first(F.when(F.col("_first"), whole), ignorenulls=True).alias("_head"),
        F.max_by(F.when(~F.col("_first"), whole), "_commit_version").alias("_tail"), F.sum("_opens").alias("_n"))
    chunks = chunks.withColumns({f"_before{c}": F.lag(c).over(by_chunk) for c in ("_head", "_tail", "_chunk")})
    head = F.col("_head")
    carry = F.when(F.col("_before_chunk") > before_all, F.coalesce("_before_tail", "_before_head"))
    head_opens = (head["_change_type"] != "delete") & (carry.isNull() | opens({c: head[c] for c in compared}, {c: carry[c] for c in compared}))
    chunks = chunks.select(key, "_chunk", "_n", head_opens.cast("int").alias("_head_opens"), head["_commit_timestamp"].alias("_head_at"))
    chunks = chunks.select(
        key, "_chunk", "_head_opens",
        F.coalesce(F.sum(F.col("_n") + F.col("_head_opens")).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead(F.when(F.col("_head_opens") == 1, F.col("_head_at"))).over(by_chunk).alias("_next_head"))

    is_delete = F.col("_change_type") == "delete"
    staged = (rows.join(chunks, [key, "_chunk"])
              .withColumn("record_version", F.col("_before") + F.col("_head_opens") + F.col("_opened"))
              .filter(F.col("_commit_version").isNotNull() & (F.col("record_version") >= 1)))
    values = F.struct(*[F.col(c) for c in value_cols])
    started = F.when(F.col("_first"), F.col("_head_opens")).otherwise(F.col("_opens")) == 1
    versions = (staged.groupBy(key, "record_version")
                .agg(F.min(F.when(started, F.col("_commit_timestamp"))).alias("effective_start"),
                     F.max_by(F.when(~is_delete, values), F.when(~is_delete, F.col("_commit_version"))).alias("_v"),
                     F.max(F.when(is_delete, F.col("_commit_timestamp"))).alias("_deleted_at"),
                     F.min(F.when(F.col("_last"), F.col("_next_head")).otherwise(F.col("_next_start"))).alias("_next_start"))
                .withColumn("effective_end", F.least("_next_start", "_deleted_at")))
    return versions.select(key, F.col("record_version").cast("int").alias("record_version"),
                           "effective_start", "effective_end", F.col("effective_end").isNull().alias("is_current"),
                           *[F.col("_v." + c).alias(c) for c in value_cols])


def customer_history(validated_changes: DataFrame) -> DataFrame:
    """Customer type-2 dimension from validated, de-duplicated customer changes."""
    return scd2_history(validated_changes, "customer_id", CUSTOMER_TRACKED, HISTORY_VALUE_COLUMNS)


def scd2_merge(dim: DataFrame | None, snapshot: DataFrame, key: str, tracked: Sequence[str],
               value_cols: Sequence[str], as_of) -> DataFrame:
    """Merge a full snapshot into a type-2 dimension at ``as_of``.

    New keys get version 1; keys whose tracked values changed (NULL-safe) get
    their current row closed at ``as_of`` and a new current version; every
    other row, including keys missing from the snapshot, is kept unchanged.
    Merging the same snapshot twice is a no-op.
    """
    ts = as_of_ts(as_of)
    snap = snapshot.select(key, *value_cols)
    dim_cols = [key, "record_version", "effective_start", "effective_end", "is_current", *value_cols]
    if dim is None:
        return snap.select(key, F.lit(1).alias("record_version"), ts.alias("effective_start"),
                           F.lit(None).cast("timestamp").alias("effective_end"),
                           F.lit(True).alias("is_current"), *value_cols)
    dim = dim.select(*dim_cols)
    history = dim.filter(~F.col("is_current"))
    cur = dim.filter(F.col("is_current"))
    s = snap.select(F.col(key).alias("_k"), *[F.col(c).alias("s_" + c) for c in value_cols])
    joined = cur.join(s, cur[key] == s["_k"], "full_outer")
    changed = F.col("_k").isNotNull() & F.col(key).isNotNull() & _null_safe_differs_pairs(tracked)
    # rows kept as they are (unchanged or not in the snapshot)
    kept = joined.filter(F.col(key).isNotNull() & ~R.is_true(changed)).select(*dim_cols)
    closed = joined.filter(R.is_true(changed)).select(
        key, "record_version", "effective_start", ts.alias("effective_end"),
        F.lit(False).alias("is_current"), *value_cols)
    opened = joined.filter(R.is_true(changed)).select(
        F.col(key), (F.col("record_version") + 1).alias("record_version"), ts.alias("effective_start"),
        F.lit(None).cast("timestamp").alias("effective_end"), F.lit(True).alias("is_current"),
        *[F.col("s_" + c).alias(c) for c in value_cols])
    new = joined.filter(F.col(key).isNull()).select(
        F.col("_k").alias(key), F.lit(1).alias("record_version"), ts.alias("effective_start"),
        F.lit(None).cast("timestamp").alias("effective_end"), F.lit(True).alias("is_current"),
        *[F.col("s_" + c).alias(c) for c in value_cols])
    out = history.unionByName(kept).unionByName(closed).unionByName(opened).unionByName(new)
    return out.withColumn("record_version", F.col("record_version").cast("int"))


def _null_safe_differs_pairs(cols: Sequence[str]) -> F.Column:
    cond = None
    for c in cols:
        term = ~F.col(c).eqNullSafe(F.col("s_" + c))
        cond = term if cond is None else cond | term
    return cond


def entity_history(history: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """All versions of the chosen keys (``ids`` has one column named ``key``), in start order."""
    chosen = ids.select(key).where(F.col(key).isNotNull()).distinct()
    return (history.join(chosen, key, "left_semi")
            .orderBy(key, "effective_start", "record_version"))


# ---------------------------------------------------------------- enrichments

def enrich_policies(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Earned premium, status code, cancellation category, premium tier."""
    days = days_between(F.col("effective_date"), as_of_date(as_of))
    prem = F.col("annual_premium")
    # premium x clamp(days / 365, 0, 1), in exact decimal arithmetic
    in_force = R.clamp(days, 0, 365).cast("decimal(10,0)")
    earned = (F.when(prem.isNull(), F.lit(None))
              .when(F.col("policy_status") == "Active", F.round(prem * in_force / F.lit(365), 2))
              .otherwise(F.lit(0))).cast("decimal(38,2)")
    reason = F.lower(F.col("cancellation_reason"))
    return (df.withColumn("days_in_force", days.cast("int"))
            .withColumn("earned_premium", earned)
            .withColumn("unearned_premium", (prem - F.col("earned_premium")).cast("decimal(38,2)"))
            .withColumn("status_code", R.first_match(
                [(F.col("policy_status") == s, i) for s, i in
                 [("Active", 1), ("Lapsed", 2), ("Cancelled", 3), ("Pending", 4)]], 0))
            .withColumn("cancellation_category", R.first_match([
                (reason.isNull(), None),
                (reason.contains("non-payment"), "Non-Payment"),
                (reason.contains("sold"), "Vehicle Sold"),
                (reason.contains("better rate"), "Competitive Rate")], "Other"))
            .withColumn("premium_tier", R.ladder_ge(prem, [(5000, "High"), (2000, "Medium")], "Low")))


def enrich_claims(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reporting delay, days to close, outstanding amount, severity, loss category, suspicion."""
    claimed = F.col("claimed_amount")
    paid = F.col("paid_amount")
    d2r = days_between(F.col("loss_date"), F.col("report_date"))
    d2c = days_between(F.col("report_date"), F.coalesce(F.col("closed_date"), as_of_ts(as_of)))
    lt = R.squash(F.col("loss_type"))
    return (df.withColumn("days_to_report", d2r.cast("int"))
            .withColumn("days_to_close", d2c.cast("int"))
            .withColumn("outstanding", (claimed - F.coalesce(paid, F.lit(0))).cast("decimal(38,2)"))
            .withColumn("severity", R.ladder_gt(claimed, [(50000, "Critical"), (25000, "High"),
                                                          (10000, "Medium")], "Low"))
            .withColumn("loss_category", R.first_match(
                [(lt.contains(k), v) for k, v in [("TOTALLOSS", "Total Loss"), ("THEFT", "Theft"),
                                                  ("COLLISION", "Collision"), ("FIRE", "Fire"),
                                                  ("WEATHER", "Weather")]], "Other"))
            .withColumn("payment_ratio", F.when(claimed > 0, (paid / claimed).cast("double"))
                        .otherwise(F.lit(0.0)))
            .withColumn("is_suspicious", R.is_true(F.col("fraud_score") > 70)
                        | R.is_true(F.col("days_to_report") > 30) | R.is_true(claimed > 100000)))


def enrich_agents(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Name, experience, rating and commission bands, licence count, territory labels."""
    states = F.filter(F.transform(F.split(F.col("licensed_states"), ","), lambda x: F.trim(x)),
                      lambda x: x != "")
    tt = F.upper(F.col("territory_type"))
    return (df.withColumn("agent_name", F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
            .withColumn("experience_years",
                        F.floor(whole_months(F.col("hire_date"), as_of_date(as_of)) / 12).cast("int"))
            .withColumn("rating_band", R.ladder_ge(F.col("performance_rating"),
                                                   [(4.5, "Excellent"), (3.5, "Good"), (2.5, "Average")],
                                                   "Needs Improvement"))
            .withColumn("commission_band", R.ladder_ge(F.col("commission_rate"),
                                                       [(0.15, "High"), (0.10, "Standard")], "Low"))
            .withColumn("license_count", F.when(F.col("licensed_states").isNull(), F.lit(0))
                        .otherwise(F.size(states)).cast("int"))
            .withColumn("territory_prefix", F.substring_index(F.col("territory_code"), "-", 1))
            .withColumn("territory_class", R.first_match([
                (tt.contains("SUBURBAN"), "Suburban"), (tt.contains("URBAN"), "Urban"),
                (tt.contains("RURAL"), "Rural")], "Mixed")))


def payment_fee(amount: F.Column, method: F.Column) -> F.Column:
    """Processing fee by payment method, rounded to cents."""
    m = F.lower(F.trim(method))
    fee = R.first_match([
        (m == "credit card", F.round(amount * F.lit(0.029).cast("decimal(4,3)") + F.lit(0.30).cast("decimal(3,2)"), 2)),
        (m == "debit card", F.round(amount * F.lit(0.019).cast("decimal(4,3)") + F.lit(0.20).cast("decimal(3,2)"), 2)),
        (m == "bank transfer", F.lit(0.25).cast("decimal(3,2)"))], F.lit(0).cast("decimal(3,2)"))
    return fee.cast("decimal(15,2)")


def late_fee(days_overdue: F.Column) -> F.Column:
    return R.ladder_gt(days_overdue, [(30, 50), (15, 25), (0, 10)], 0).cast("decimal(15,2)")


def enrich_payments(df: DataFrame) -> DataFrame:
    """Processing fee, net amount, lateness, size band, status code, payment type."""
    amount = F.col("payment_amount")
    reason = F.lower(F.col("payment_reason"))
    return (df.withColumn("fee", payment_fee(amount, F.col("payment_method")))
            .withColumn("net_amount", (amount - F.col("fee")).cast("decimal(15,2)"))
            .withColumn("is_late", R.is_true(F.col("days_overdue") > 0))
            .withColumn("late_fee", late_fee(F.col("days_overdue")))
            .withColumn("size_band", R.ladder_ge(amount, [(1000, "Large"), (500, "Medium")], "Small"))
            .withColumn("status_code", R.first_match(
                [(F.col("payment_status") == s, i) for s, i in
                 [("Completed", 1), ("Pending", 2), ("Failed", 3), ("Refunded", 4)]], 0))
            .withColumn("payment_type", R.first_match(
                [(reason.contains(k.lower()), k) for k in ["Premium", "Claim", "Refund", "Fee"]], "Other"))
            .withColumn("payment_month", F.date_trunc("month", F.col("payment_date")).cast("date")))


def standardize_contacts(df: DataFrame) -> DataFrame:
    """Trimmed title-case names, lower-case email, digits-only phone, upper-case state."""
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    return df.select(
        "customer_id",
        F.initcap(F.trim("first_name")).alias("first_name"),
        F.initcap(F.trim("last_name")).alias("last_name"),
        F.lower(F.trim("email")).alias("email"),
        F.when(phone == "", F.lit(None)).otherwise(phone).alias("phone"),
        F.upper(F.trim("state_code")).alias("state_code"))


def stamp_and_conform(df: DataFrame, source: str, hash_cols: Sequence[str]) -> DataFrame:
    """Bronze landing: full name, source system default, ingestion date and record hash."""
    hashed = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in hash_cols]))
    return (df.withColumn("full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
            .withColumn("source_system", F.coalesce(F.col("source_system"), F.lit(source)))
            .withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
            .withColumn("record_hash", F.lower(hashed))
            .withColumn("lineage", F.to_json(F.struct(F.col("source_system").alias("source"),
                                                      F.col("ingestion_timestamp").alias("ingested_at"),
                                                      F.lit(",".join(hash_cols)).alias("hashed_columns")))))


def enrich_customers(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age, tenure, masked identifiers, email domain, credit tier and income band."""
    asof = as_of_date(as_of)
    email = F.col("email")
    return (df.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name"))
            .withColumn("age", F.floor(whole_months(F.col("date_of_birth"), asof) / 12).cast("int"))
            .withColumn("tenure_months", whole_months(F.col("customer_since_date"), asof))
            .withColumn("ssn_last4", last4_digits(F.col("ssn")))
            .withColumn("phone_last4", last4_digits(F.col("phone")))
            .withColumn("email_domain", F.when(email.contains("@"),
                                               F.lower(F.substring_index(email, "@", -1))))
            .withColumn("is_active", R.is_true(F.col("customer_status") == "Active"))
            .withColumn("credit_tier", credit_tier(F.col("credit_score")))
            .withColumn("income_band", income_band(F.col("annual_income"))))


def income_band(income: F.Column) -> F.Column:
    return R.ladder_ge(income, [(100000, "$100K+"), (75000, "$75K-$100K"), (50000, "$50K-$75K"), (30000, "$30K-$50K")], "Under $30K")


def credit_tier(score: F.Column) -> F.Column:
    return R.ladder_ge(score, [(750, "Excellent"), (700, "Good"), (650, "Fair")], "Poor")


# ---------------------------------------------------------------- side metrics

def customer_quality_metrics(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("email").alias("with_email"),
        F.count_distinct("customer_id").alias("distinct_ids"),
        F.avg(F.col("credit_score").cast("double")).alias("avg_credit_score"),
        F.avg(F.col("annual_income").cast("double")).alias("avg_annual_income"),
        F.count_if(R.is_true(F.trim("email").rlike(EMAIL_PATTERN))).alias("valid_email_rows"))


def policy_metrics(policies: DataFrame) -> DataFrame:
    return (policies.groupBy("policy_type", "policy_status")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.sum("annual_premium").cast("decimal(38,2)").alias("total_premium"),
                 F.avg(F.col("annual_premium").cast("double")).alias("avg_premium"),
                 F.sum("coverage_amount").cast("decimal(38,2)").alias("total_coverage"),
                 F.count_distinct("customer_id").alias("distinct_customers")))


def claim_metrics(claims: DataFrame) -> DataFrame:
    d2r = days_between(F.col("loss_date"), F.col("report_date"))
    suspicious = (R.is_true(F.col("fraud_score") > 70) | R.is_true(d2r > 30)
                  | R.is_true(F.col("claimed_amount") > 100000))
    d2c = F.when(F.col("claim_status") == "Closed",
                 days_between(F.col("report_date"), F.col("closed_date")))
    return (claims.groupBy("claim_type", "claim_status")
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 F.sum("claimed_amount").cast("decimal(38,2)").alias("total_claimed"),
                 F.sum("paid_amount").cast("decimal(38,2)").alias("total_paid"),
                 F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
                 F.count_if(suspicious).alias("suspicious_count"),
                 F.avg(d2c).cast("double").alias("avg_days_to_close")))


def agent_metrics(agents: DataFrame) -> DataFrame:
    return (agents.filter(F.col("agent_status") == "Active")
            .groupBy("region_code", "agent_type")
            .agg(F.count(F.lit(1)).alias("agent_count"),
                 F.sum("ytd_premium_volume").cast("decimal(38,2)").alias("total_premium"),
                 F.avg(F.col("ytd_premium_volume").cast("double")).alias("avg_premium"),
                 F.avg(F.col("retention_rate").cast("double")).alias("avg_retention"),
                 F.avg(F.col("performance_rating").cast("double")).alias("avg_rating")))


def payment_metrics(payments: DataFrame) -> DataFrame:
    amount = F.col("payment_amount")
    fee = payment_fee(amount, F.col("payment_method"))
    return (payments.groupBy("payment_method", "payment_status")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum(amount).cast("decimal(38,2)").alias("gross"),
                 F.sum(fee).cast("decimal(38,2)").alias("total_fees"),
                 F.avg(amount.cast("double")).alias("avg_amount"),
                 F.count_if(R.is_true(F.col("days_overdue") > 0)).alias("late_count"),
                 F.sum(late_fee(F.col("days_overdue"))).cast("decimal(38,2)").alias("total_late_fees"))
            .withColumn("net", (F.col("gross") - F.coalesce(F.col("total_fees"), F.lit(0))).cast("decimal(38,2)"))
            .select("payment_method", "payment_status", "payment_count", "gross", "total_fees", "net",
                    "avg_amount", "late_count", "total_late_fees"))
