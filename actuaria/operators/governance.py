"""Masking, role resolution, row-level rules, secure views and PII discovery.

Masking here produces masked or filtered copies of data; it does not stop a
reader with direct access to the source files.  Enforcement belongs to the
storage layer's permissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, as_of_ts
from actuaria.functions.text import (CARD_PATTERN, LOOSE_EMAIL_PATTERN, PHONE_PATTERN, SSN_PATTERN,
                                     from_first_at, initial_and_stars, last4_digits, last_chars, star_local_part)


def mask_pii(customers: DataFrame) -> DataFrame:
    """Fixed masks: SSN and phone last 4, name initials, starred email, hidden address, birth year."""
    return customers.select(
        "customer_id",
        initial_and_stars(F.col("first_name")).alias("first_name"),
        initial_and_stars(F.col("last_name")).alias("last_name"),
        star_local_part(F.col("email")).alias("email"),
        F.concat(F.lit("XXX-XXX-"), last4_digits(F.col("phone"))).alias("phone"),
        F.concat(F.lit("XXX-XX-"), last_chars(F.col("ssn"), 4)).alias("ssn"),
        F.when(F.col("address_line1").isNotNull(), F.lit("****")).alias("address_line1"),
        F.when(F.col("address_line2").isNotNull(), F.lit("****")).alias("address_line2"),
        F.concat(F.year("date_of_birth").cast("string"), F.lit("-XX-XX")).alias("date_of_birth"),
        "state_code")


# Column access by role: who sees the value clear and who sees a partial mask.
COLUMN_POLICY = {
    "ssn": {"clear": ["EXECUTIVE", "COMPLIANCE_OFFICER", "AUDITOR"], "partial": ["UNDERWRITER", "FRAUD_ANALYST"]},
    "email": {"clear": ["EXECUTIVE", "COMPLIANCE_OFFICER", "AGENT", "CUSTOMER_SERVICE"],
              "partial": ["UNDERWRITER", "CLAIMS_ADJUSTER"]},
    "phone": {"clear": ["EXECUTIVE", "COMPLIANCE_OFFICER", "AGENT", "CUSTOMER_SERVICE", "CLAIMS_ADJUSTER"],
              "partial": ["UNDERWRITER"]},
    "date_of_birth": {"clear": ["EXECUTIVE", "COMPLIANCE_OFFICER", "UNDERWRITER", "AUDITOR"],
                      "partial": ["CLAIMS_ADJUSTER", "AGENT"]},
    "credit_score": {"clear": ["EXECUTIVE", "COMPLIANCE_OFFICER", "UNDERWRITER", "AUDITOR"], "partial": ["AGENT"]},
}


def _masked(col_name: str, role: str) -> F.Column:
    c = F.col(col_name)
    policy = COLUMN_POLICY[col_name]
    level = "clear" if role in policy["clear"] else "partial" if role in policy["partial"] else "hidden"
    if col_name == "ssn":
        out = {"clear": c, "partial": F.concat(F.lit("XXX-XX-"), last_chars(c, 4)), "hidden": F.lit("XXX-XX-XXXX")}
    elif col_name == "email":
        out = {"clear": c, "partial": F.concat(F.substring(c, 1, 3), F.lit("***"), from_first_at(c)),
               "hidden": F.concat(F.lit("***"), from_first_at(c))}
    elif col_name == "phone":
        out = {"clear": c, "partial": F.concat(F.lit("XXX-XXX-"), last4_digits(c)), "hidden": F.lit("XXX-XXX-XXXX")}
    elif col_name == "date_of_birth":
        out = {"clear": F.date_format(c, "yyyy-MM-dd"), "partial": F.year(c).cast("string"),
               "hidden": F.lit("XXXX-XX-XX")}
    else:
        band = R.ladder_ge(c, [(740, "Excellent"), (670, "Good"), (580, "Fair")], "Poor")
        out = {"clear": c.cast("string"), "partial": band, "hidden": F.lit("REDACTED")}
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out[level]).alias(col_name)


def mask_by_role(customers: DataFrame, role: str) -> DataFrame:
    """Customer columns clear, partly masked or hidden for the viewer's role."""
    return customers.select("customer_id", *[_masked(c, role) for c in COLUMN_POLICY])


def resolve_principals(grants: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's role and scope from the newest valid grant; GUEST without one."""
    asof = as_of_date(as_of)
    valid = R.is_true(F.col("is_active")) & (F.col("effective_date") <= asof) & \
        (F.col("expiration_date").isNull() | (F.col("expiration_date") >= asof))
    newest = F.struct("effective_date", "grant_id")
    scope = F.struct("role", "region", "state_code", "branch_id", "agent_id", "grant_id")
    resolved = (grants.groupBy("user_id")
                .agg(F.max_by(F.when(valid, scope), F.when(valid, newest)).alias("_g")))
    return resolved.select("user_id", F.coalesce(F.col("_g.role"), F.lit("GUEST")).alias("role"),
                           F.col("_g.region").alias("region"), F.col("_g.state_code").alias("state_code"),
                           F.col("_g.branch_id").alias("branch_id"), F.col("_g.agent_id").alias("agent_id"),
                           F.col("_g.grant_id").alias("grant_id"))


ALL_ROWS_ROLES = ["EXECUTIVE", "COMPLIANCE_OFFICER", "AUDITOR", "ANALYST"]


def customer_row_rule(principal: dict) -> F.Column:
    """Row predicate on current customers for one resolved principal."""
    role = principal.get("role") or "GUEST"
    if role in ALL_ROWS_ROLES:
        return F.lit(True)
    match = {"AGENT": ("assigned_agent_id", "agent_id"), "UNDERWRITER": ("assigned_region", "region"),
             "CLAIMS_ADJUSTER": ("assigned_region", "region"), "CUSTOMER_SERVICE": ("branch_id", "branch_id")}
    if role in match:
        col, attr = match[role]
        value = principal.get(attr)
        return F.lit(False) if value is None else R.is_true(F.col(col) == F.lit(value))
    if role == "FRAUD_ANALYST":
        return R.is_true(F.col("fraud_flag"))
    return F.lit(False)


def filter_rows_by_role(customers: DataFrame, principals: DataFrame, user_id: str) -> DataFrame:
    """Current customers visible to one user, with the user's role.

    The principal is one row; it is joined (broadcast) rather than collected,
    and every role's rule is expressed against the joined columns."""
    p = F.broadcast(principals.filter(F.col("user_id") == user_id).select(
        F.col("role").alias("p_role"), F.col("region").alias("p_region"), F.col("branch_id").alias("p_branch"),
        F.col("agent_id").alias("p_agent")))
    role = F.col("p_role")
    visible = R.first_match([
        (role.isin(*ALL_ROWS_ROLES), True),
        (role == "AGENT", R.is_true(F.col("assigned_agent_id") == F.col("p_agent"))),
        (role.isin("UNDERWRITER", "CLAIMS_ADJUSTER"), R.is_true(F.col("assigned_region") == F.col("p_region"))),
        (role == "CUSTOMER_SERVICE", R.is_true(F.col("branch_id") == F.col("p_branch"))),
        (role == "FRAUD_ANALYST", R.is_true(F.col("fraud_flag")))], False)
    joined = customers.withColumn("_k", F.lit(1)).join(p.withColumn("_k", F.lit(1)), "_k")
    return joined.filter(visible).select("customer_id", F.col("p_role").alias("role"))


def discover_pii(name: str, df: DataFrame) -> DataFrame:
    """Classify every string column of one table.

    Rows are stacked to (column, trimmed value) pairs inside the scan stage;
    one grouped aggregate counts values and pattern matches per column, and
    distinct values are counted per (column, value) after map-side
    de-duplication.  Expressions stay small, so code generation holds.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.trim(F.col(f"`{c}`")).alias("v")) for c in cols])).alias("x")) \
        .select("x.column_name", "x.v")
    v = F.col("v")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(v.isNull()).alias("null_count"),
        F.count(v).alias("non_null"),
        F.count_if(v.rlike(SSN_PATTERN)).alias("ssn"), F.count_if(v.rlike(LOOSE_EMAIL_PATTERN)).alias("email"),
        F.count_if(v.rlike(PHONE_PATTERN)).alias("phone"), F.count_if(v.rlike(CARD_PATTERN)).alias("card"))
    distinct = (long.filter(v.isNotNull()).select("column_name", "v").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    joined = stats.join(distinct, "column_name", "left") \
        .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint"))
    half = F.col("non_null") / 2
    lname = F.lower(F.col("column_name"))
    kinds = [(F.col("ssn") > half, "SSN", 95), (F.col("email") > half, "EMAIL", 90),
             (F.col("phone") > half, "PHONE", 90), (F.col("card") > half, "CREDIT_CARD", 95),
             (lname.contains("birth") | lname.contains("dob"), "DATE_OF_BIRTH", 85),
             (lname.contains("address") | lname.contains("street"), "ADDRESS", 80),
             (lname.contains("name"), "NAME", 75)]
    return joined.select(F.lit(name).alias("table_name"), "column_name",
                         R.first_match([(c, k) for c, k, _ in kinds], "NONE").alias("pii_type"),
                         R.first_match([(c, s) for c, _, s in kinds], 0).cast("int").alias("confidence"),
                         "row_count", "distinct_count", "null_count")


def pii_inventory_by_table(discovered: DataFrame) -> DataFrame:
    pii = discovered.filter(F.col("pii_type") != "NONE")
    return (pii.groupBy("table_name")
            .agg(F.sort_array(F.collect_list("column_name")).alias("pii_columns"),
                 F.count(F.lit(1)).alias("pii_count"),
                 F.count_if(F.col("confidence") >= 90).alias("high_confidence")))


# ---------------------------------------------------------------- group-based secure views

ALL_ROWS_GROUPS = ["EXECUTIVE", "COMPLIANCE_OFFICER", "AUDITOR"]
PAYMENT_GROUPS = ["EXECUTIVE", "FINANCE", "CLAIMS_MANAGER"]
REGION_GROUPS = ["UNDERWRITER", "CLAIMS_MANAGER", "CLAIMS_ADJUSTER"]
TEXT_CLEAR_GROUPS = ["EXECUTIVE", "COMPLIANCE_OFFICER", "CLAIMS_ADJUSTER", "MEDICAL_REVIEWER"]


def principal_row(principals: DataFrame, user_id: str) -> DataFrame:
    """The one resolved principal row of a user (GUEST when unknown), prefixed ``p_``."""
    spark = principals.sparkSession
    known = principals.filter(F.col("user_id") == user_id)
    guest = spark.createDataFrame([(user_id, "GUEST")], "user_id string, role string")
    one = known.unionByName(guest, allowMissingColumns=True) \
        .withColumn("_rank", F.when(F.col("role") == "GUEST", 1).otherwise(0))
    one = one.groupBy("user_id").agg(F.min_by(F.struct("role", "region", "state_code", "branch_id", "agent_id"),
                                              F.col("_rank")).alias("p"))
    return one.select(F.col("p.role").alias("p_role"), F.col("p.region").alias("p_region"),
                      F.col("p.state_code").alias("p_state"), F.col("p.branch_id").alias("p_branch"),
                      F.col("p.agent_id").alias("p_agent"))


def amount_for_group(col: F.Column) -> F.Column:
    """Amounts: hidden for guests, nearest 1000 for analysts, nearest 100 for data scientists."""
    role = F.col("p_role")
    return (F.when(role == "GUEST", F.lit(None)).when(role == "ANALYST", F.round(col, -3))
            .when(role == "DATA_SCIENTIST", F.round(col, -2)).otherwise(col))


def _with_principal(df: DataFrame, principal: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(principal.withColumn("_k", F.lit(1))), "_k").drop("_k")


def secure_view(entity: str, frames: dict[str, DataFrame], principal: DataFrame) -> DataFrame:
    """Row filter plus column masks of one entity for one principal.

    ``frames`` holds current customers, policies, claims, payments and agents;
    ``principal`` is the one-row frame from :func:`principal_row`.
    """
    role = F.col("p_role")
    everyone = role.isin(*ALL_ROWS_GROUPS)
    customers = frames["customers"]
    region_of = customers.select("customer_id", F.col("assigned_region").alias("_c_region"),
                                 F.col("assigned_agent_id").alias("_c_agent"))
    if entity == "customers":
        df = _with_principal(customers, principal)
        visible = everyone | (role == "ANALYST") | \
            ((role == "AGENT") & R.is_true(F.col("assigned_agent_id") == F.col("p_agent"))) | \
            (role.isin(*REGION_GROUPS) & R.is_true(F.col("assigned_region") == F.col("p_region"))) | \
            ((role == "CUSTOMER_SERVICE") & R.is_true(F.col("branch_id") == F.col("p_branch"))) | \
            ((role == "FRAUD_ANALYST") & R.is_true(F.col("fraud_flag")))
        out = df.filter(visible).select(
            "customer_id", F.when(everyone, F.col("ssn")).otherwise(F.concat(F.lit("XXX-XX-"), last_chars(F.col("ssn"), 4)))
            .alias("ssn"), "first_name", "last_name", "state_code", "assigned_region",
            amount_for_group(F.col("annual_income")).alias("annual_income"))
    elif entity == "policies":
        # policies with at least one claim by a customer of the principal's region (an existence test
        # inside the OR of the row rule, evaluated as a left join to the distinct qualifying policy ids)
        claim_regions = (frames["claims"].select("policy_id", "customer_id")
                         .join(region_of.select("customer_id", F.col("_c_region").alias("_claim_region")),
                               "customer_id")
                         .join(F.broadcast(principal.select("p_region")), F.col("_claim_region") == F.col("p_region"))
                         .select("policy_id").distinct().withColumn("_claim_in_region", F.lit(True)))
        df = _with_principal(frames["policies"].join(region_of, "customer_id", "left")
                             .join(claim_regions, "policy_id", "left"), principal)
        visible = everyone | role.isin("ANALYST", "DATA_SCIENTIST", "FINANCE") | \
            ((role == "AGENT") & (R.is_true(F.col("writing_agent_id") == F.col("p_agent"))
                                  | R.is_true(F.col("servicing_agent_id") == F.col("p_agent")))) | \
            (role.isin("UNDERWRITER", "CLAIMS_MANAGER") & R.is_true(F.col("_c_region") == F.col("p_region"))) | \
            ((role == "CLAIMS_ADJUSTER") & R.is_true(F.col("_claim_in_region")))
        out = df.filter(visible).select("policy_id", "customer_id", "policy_type", "policy_status",
                                        amount_for_group(F.col("annual_premium")).alias("annual_premium"),
                                        amount_for_group(F.col("coverage_amount")).alias("coverage_amount"))
    elif entity == "claims":
        df = _with_principal(frames["claims"].join(region_of, "customer_id", "left"), principal)
        visible = everyone | role.isin("FINANCE", "DATA_SCIENTIST") | \
            ((role == "ANALYST") & (F.col("claim_status") == "Closed")) | \
            (role.isin(*REGION_GROUPS) & R.is_true(F.col("_c_region") == F.col("p_region"))) | \
            ((role == "AGENT") & R.is_true(F.col("_c_agent") == F.col("p_agent"))) | \
            ((role == "FRAUD_ANALYST") & R.is_true(F.col("fraud_score") >= 60))
        out = df.filter(visible).select(
            "claim_id", "policy_id", "customer_id", "claim_type", "claim_status",
            amount_for_group(F.col("claimed_amount")).alias("claimed_amount"),
            amount_for_group(F.col("paid_amount")).alias("paid_amount"),
            F.when(role.isin(*TEXT_CLEAR_GROUPS), F.col("claim_description"))
            .otherwise(F.lit("REDACTED")).alias("claim_description"))
    elif entity == "payments":
        df = _with_principal(frames["payments"], principal)
        out = df.filter(role.isin(*PAYMENT_GROUPS)).select(
            "payment_id", "policy_id", "customer_id", "payment_method", "payment_status",
            amount_for_group(F.col("payment_amount")).alias("payment_amount"))
    elif entity == "agents":
        df = _with_principal(frames["agents"], principal)
        is_self = R.is_true(F.col("agent_id") == F.col("p_agent"))
        visible = everyone | \
            ((role == "AGENT") & (is_self | R.is_true(F.col("reports_to_agent_id") == F.col("p_agent")))) | \
            (role.isin(*REGION_GROUPS) & R.is_true(F.col("region_code") == F.col("p_region")))
        commission = F.col("ytd_premium_volume") * F.col("commission_rate")
        out = df.filter(visible).select(
            "agent_id", "first_name", "last_name", "agent_type", "region_code",
            amount_for_group(F.col("ytd_premium_volume")).alias("ytd_premium_volume"),
            F.when(everyone | is_self, commission.cast("decimal(20,2)")).alias("earned_commission"))
    else:
        raise ValueError(f"unknown entity {entity}")
    return out


# ---------------------------------------------------------------- access matrix and health data

HEALTH_FIELDS_ALLOWED = {"EXECUTIVE": "clear", "COMPLIANCE_OFFICER": "clear", "CLAIMS_ADJUSTER": "clear",
                         "MEDICAL_REVIEWER": "clear"}


def access_matrix(log: DataFrame) -> DataFrame:
    """Field x role x access level for every field and role seen in the access log.

    The level comes from the column policy (clear / partial / hidden); health
    fields (PHI) are clear only for the roles allowed to read medical data.
    Each row also counts the observed accesses and how many were masked.
    """
    spark = log.sparkSession
    policy_rows = [(col, role, level) for col, p in COLUMN_POLICY.items() for level in ("clear", "partial")
                   for role in p[level]]
    policy = F.broadcast(spark.createDataFrame(policy_rows, "column_name string, user_role string, level string"))
    health = F.broadcast(spark.createDataFrame(list(HEALTH_FIELDS_ALLOWED.items()), "user_role string, phi_level string"))
    seen = (log.groupBy("table_name", "column_name", "data_type", "user_role")
            .agg(F.count(F.lit(1)).alias("accesses"), F.count_if(R.is_true(F.col("was_masked"))).alias("masked")))
    j = seen.join(policy, ["column_name", "user_role"], "left").join(health, "user_role", "left")
    level = F.when(F.col("data_type") == "PHI", F.coalesce(F.col("phi_level"), F.lit("hidden"))) \
        .otherwise(F.coalesce(F.col("level"), F.when(F.col("data_type") == "PUBLIC", "clear").otherwise("hidden")))
    return j.select("table_name", "column_name", "data_type", "user_role", level.alias("access_level"), "accesses",
                    "masked")


def phi_compliance_metrics(log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline counts on health-data access from the access log."""
    end = as_of_ts(as_of)
    phi = F.col("data_type") == "PHI"
    return log.agg(
        F.count_distinct(F.when(phi, F.struct("table_name", "column_name"))).alias("protected_fields"),
        F.count_if(phi).alias("phi_accesses"),
        F.count_distinct(F.when(phi, F.col("user_id"))).alias("phi_users"),
        F.count_if(phi & (F.col("access_purpose").isNull() | (F.trim("access_purpose") == ""))).alias("unjustified"),
        F.count_if(phi & ~R.is_true(F.col("was_masked"))).alias("unmasked"),
        F.count_if(phi & R.is_true(F.col("is_anomaly"))).alias("anomalies"),
        F.count_if(phi & (F.col("access_timestamp") >= end - F.expr("INTERVAL 24 HOURS"))
                   & (F.col("access_timestamp") < end)).alias("last_24h"))
