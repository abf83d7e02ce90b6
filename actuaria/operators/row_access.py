"""Which policies and claims a role may see, and how its masks change them.

Every row lists the scopes that open it, such as the region of its owner, and every
principal holds a few scopes.  A principal sees the rows that list one of its scopes, so
one pass over the rows serves any number of principals.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.text import last_chars

SEE_ALL = ("EXECUTIVE", "COMPLIANCE_OFFICER", "AUDITOR")
POLICY_NUMBER_CLEAR = ("EXECUTIVE", "COMPLIANCE_OFFICER", "AGENT", "UNDERWRITER", "CLAIMS_ADJUSTER")
AMOUNTS_CLEAR = (*POLICY_NUMBER_CLEAR, "AUDITOR")
FRAUD_SCORE_CLEAR = ("EXECUTIVE", "FRAUD_ANALYST", "COMPLIANCE_OFFICER", "AUDITOR")
MEDICAL_TEXT_CLEAR = ("EXECUTIVE", "COMPLIANCE_OFFICER", "CLAIMS_ADJUSTER", "MEDICAL_REVIEWER")
CLAIM_TEXT_CLEAR = ("EXECUTIVE", "COMPLIANCE_OFFICER", "CLAIMS_ADJUSTER", "FRAUD_ANALYST", "AUDITOR")


@dataclass(frozen=True)
class Principal:
    """A role with what it is responsible for."""

    role: str
    region: str | None = None
    agent_id: str | None = None
    user_id: str | None = None


def _scope(kind: str, *values: Column) -> Column:
    """Name of a scope; NULL, which opens nothing, when a value is."""
    return F.concat(F.lit(kind), *(part for value in values for part in (F.lit(":"), value)))


def _scopes(*found: Column) -> Column:
    return F.array_distinct(F.array_compact(F.array(F.lit("all"), *found)))


def policy_scopes(policies: DataFrame, claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Current policies with the scopes that open them."""
    owner = customers.select("customer_id", F.col("assigned_region").alias("_region"), F.col("fraud_flag").alias("_flag"))
    claimed = (claims.where("policy_id is not null").select("policy_id", "customer_id").join(owner, "customer_id")
               .groupBy("policy_id").agg(F.collect_set(_scope("claim region", F.col("_region"))).alias("_claimed")))
    return (policies.join(owner, "customer_id", "left").join(claimed, "policy_id", "left")
            .withColumn("scopes", F.array_union(
                _scopes(_scope("agent", F.col("writing_agent_id")), _scope("agent", F.col("servicing_agent_id")),
                        _scope("region", F.col("_region")), F.when(F.col("_flag"), F.lit("suspicious"))),
                F.coalesce("_claimed", F.array().cast("array<string>"))))
            .drop("_region", "_flag", "_claimed"))


def claim_scopes(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Current claims with the scopes that open them."""
    owner = customers.select("customer_id", F.col("assigned_region").alias("_region"), F.col("assigned_agent_id").alias("_agent"))
    region, adjuster = F.col("_region"), F.col("assigned_adjuster_id")
    suspicious = F.coalesce(F.col("fraud_score") >= 60, F.lit(False)) | F.coalesce("siu_referral", F.lit(False))
    return claims.join(owner, "customer_id", "left").withColumn("scopes", _scopes(
        _scope("agent", F.col("_agent")), _scope("region", region), _scope("adjuster", adjuster),
        _scope("region and adjuster", region, adjuster), F.when(suspicious, F.lit("suspicious")))).drop("_region", "_agent")


def _held(policies: bool) -> Column:
    """Scopes of a principal (columns role, region, agent_id and user_id) with the sign by which they count.

    A claim open to an adjuster both by region and by name would count twice, so the overlap is taken off.
    """
    role, region, user = F.col("role"), F.col("region"), F.col("user_id")
    signed = lambda *scopes: F.array(*(F.struct(scope.alias("scope"), F.lit(sign).alias("sign")) for scope, sign in scopes))
    adjuster = signed((_scope("claim region", region), 1)) if policies else signed(
        (_scope("region", region), 1), (_scope("adjuster", user), 1), (_scope("region and adjuster", region, user), -1))
    return (F.when(role.isin(*SEE_ALL), signed((F.lit("all"), 1)))
            .when(role == "AGENT", signed((_scope("agent", F.col("agent_id")), 1)))
            .when(role == "UNDERWRITER", signed((_scope("region", region), 1)))
            .when(role == "CLAIMS_ADJUSTER", adjuster)
            .when(role == "FRAUD_ANALYST", signed((F.lit("suspicious"), 1))))


def count_visible(principals: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """For every user, how many policies and claims (both with scopes) the row rules open.

    Rows are counted per scope before users meet them, so no user is paired with single rows.
    """
    out = principals.select("user_id", "role")
    for rows, held, name in ((policies, _held(True), "visible_policies"), (claims, _held(False), "visible_claims")):
        counts = rows.select(F.explode("scopes").alias("scope")).groupBy("scope").agg(F.count("*").alias("n"))
        seen = (principals.select("user_id", F.inline(held)).join(counts, "scope")
                .groupBy("user_id").agg(F.sum(F.col("n") * F.col("sign")).alias(name)))
        out = out.join(seen, "user_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return out


def _for_principals(rows: DataFrame, principals: Iterable[Principal], policies: bool) -> DataFrame:
    """Each row once for every principal that may see it, with the principal's role."""
    spark = rows.sparkSession
    given = spark.createDataFrame([(p.role, p.region, p.agent_id, p.user_id) for p in principals],
                                  "role string, region string, agent_id string, user_id string")
    held = given.select("role", F.inline(_held(policies))).where("sign > 0 and scope is not null").collect()
    opens = [F.when(F.array_contains("scopes", h["scope"]), F.lit(h["role"])) for h in held]
    return rows.withColumn("role", F.explode(F.array_distinct(F.array_compact(F.array(*opens, F.lit(None).cast("string"))))))


def _amount(column: str) -> Column:
    text = F.col(column).cast("decimal(38,2)").cast("string")
    return F.when(F.col(column).isNotNull(), F.when(F.col("role").isin(*AMOUNTS_CLEAR), text).otherwise("***")).alias(column)


def policy_extract(policies: DataFrame, principals: Iterable[Principal]) -> DataFrame:
    """Policies (with scopes) as each principal may see them."""
    number, role = F.col("policy_number"), F.col("role")
    stars = lambda n: F.repeat(F.lit("*"), F.greatest(n, F.lit(0)))
    shown = (F.when(number.isNull() | role.isin(*POLICY_NUMBER_CLEAR), number)
             .when(role == "AUDITOR", F.concat(stars(F.length(number) - 4), last_chars(number, 4)))
             .otherwise(stars(F.length(number))))
    return _for_principals(policies, principals, policies=True).select(
        "role", "policy_id", shown.alias("policy_number"), "policy_type", "policy_status",
        *map(_amount, ("annual_premium", "coverage_amount", "deductible_amount")))


def claim_extract(claims: DataFrame, principals: Iterable[Principal]) -> DataFrame:
    """Claims (with scopes) as each principal may see them."""
    role, score, text = F.col("role"), F.col("fraud_score"), F.col("claim_description")
    exact = score.cast("decimal(38,2)").cast("string")
    shown = (F.when(score.isNull() | role.isin(*FRAUD_SCORE_CLEAR), exact)
             .when(role == "CLAIMS_ADJUSTER", F.when(score >= 60, exact).otherwise("Low Risk")).otherwise("REDACTED"))
    medical = R.is_true(F.lower(F.trim("claim_type")) == "health")
    story = (F.when(text.isNull(), text)
             .when(medical, F.when(role.isin(*MEDICAL_TEXT_CLEAR), text).otherwise("MEDICAL_INFO_REDACTED"))
             .otherwise(F.when(role.isin(*CLAIM_TEXT_CLEAR), text).otherwise("RESTRICTED")))
    return _for_principals(claims, principals, policies=False).select(
        "role", "claim_id", "claim_type", "claim_status", _amount("claimed_amount"), _amount("paid_amount"),
        shown.alias("fraud_score"), story.alias("claim_description"))


def claims_for_group(claims: DataFrame, group: str, agent_id: str | None = None) -> DataFrame:
    """The claims view of one group: its rows, amounts rounded for analysts, fraud fields for claims staff only."""
    rows = {"CLAIMS_ADJUSTER": F.col("assigned_adjuster_id") == F.lit(agent_id), "ANALYST": F.col("claim_status") == "Closed",
            **dict.fromkeys(("EXECUTIVE", "CLAIMS_MANAGER", "FINANCE", "DATA_SCIENTIST"), F.lit(True))}
    digits = {"ANALYST": -3, "DATA_SCIENTIST": -2}.get(group)
    amount = lambda c: (F.col(c) if digits is None else F.round(c, digits)).cast("decimal(15,2)").alias(c)
    fraud = lambda c: F.when(F.lit(group in ("EXECUTIVE", "CLAIMS_MANAGER", "CLAIMS_ADJUSTER")), F.col(c)).alias(c)
    return claims.where(rows.get(group, F.lit(False))).select(
        "claim_id", "policy_id", "customer_id", "claim_type", "loss_type", "claim_status", "loss_date",
        *map(amount, ("claimed_amount", "reserved_amount", "paid_amount")), "deductible_amount", fraud("siu_referral"), fraud("fraud_score"))


def _shown_to(rows: DataFrame, entity: str, key: str, viewers: Iterable[Principal], rule) -> DataFrame:
    """Each row once for every viewer that sees it; `rule` gives a viewer's row filter, amount and restricted field."""
    shown = []
    for viewer in viewers:
        visible, amount, restricted = rule(viewer)
        shown.append(F.when(visible, F.struct(F.lit(viewer.role).alias("viewer"), amount.cast("decimal(15,2)").alias("amount"),
                                              restricted.cast("decimal(15,4)").alias("restricted"))))
    seen = rows.select(F.col(key).alias("record_id"), F.explode(F.array_compact(F.array(*shown))).alias("seen"))
    return seen.select("seen.viewer", F.lit(entity).alias("entity"), "record_id", "seen.amount", "seen.restricted")


def entity_extracts(customers: DataFrame, policies: DataFrame, payments: DataFrame, agents: DataFrame,
                    viewers: Iterable[Principal]) -> DataFrame:
    """Customers, policies, payments and agents as each viewer may see them: one main amount and one restricted field.

    Every table is read once for all viewers.  A missing id opens nothing, and a restricted field is NULL for
    viewers without a right to it.
    """
    viewers, nothing = list(viewers), F.lit(None)

    def own(viewer: Principal, *columns: str) -> Column:
        """Whether an agent is named in one of the columns; the other viewers need not be."""
        if viewer.role != "AGENT":
            return F.lit(True)
        return F.coalesce(*(F.when(F.col(c) == F.lit(viewer.agent_id), True) for c in columns), F.lit(False))

    def customer(viewer):
        scored = viewer.role in ("EXECUTIVE", "UNDERWRITER", "CLAIMS_MANAGER")
        return own(viewer, "assigned_agent_id"), F.col("annual_income"), F.col("credit_score") if scored else nothing

    def policy(viewer):
        premium = F.round("annual_premium", -2) if viewer.role == "DATA_SCIENTIST" else F.col("annual_premium")
        rate = F.col("commission_rate") if viewer.role in ("EXECUTIVE", "FINANCE", "AGENT") else nothing
        return own(viewer, "writing_agent_id", "servicing_agent_id") & F.lit(viewer.role != "CLAIMS_MANAGER"), premium, rate

    def payment(viewer):
        return F.lit(viewer.role in ("EXECUTIVE", "FINANCE", "CLAIMS_MANAGER")), F.col("payment_amount"), nothing

    def agent(viewer):
        visible = own(viewer, "agent_id", "reports_to_agent_id") & F.lit(viewer.role in ("EXECUTIVE", "FINANCE", "AGENT"))
        return visible, F.col("ytd_premium_volume"), F.when(own(viewer, "agent_id"), F.col("commission_rate"))

    return (_shown_to(customers, "customers", "customer_id", viewers, customer)
            .union(_shown_to(policies, "policies", "policy_id", viewers, policy))
            .union(_shown_to(payments, "payments", "payment_id", viewers, payment))
            .union(_shown_to(agents, "agents", "agent_id", viewers, agent)))


def pii_by_sensitivity(discovered: DataFrame) -> DataFrame:
    """Columns with personal data per sensitivity level, naming those about health."""
    health = (F.col("table_name") == "claims") & (F.col("column_name") == "claim_description")
    kind = F.when(health, "HEALTH").otherwise(F.col("pii_type"))
    level = F.when(kind.isin("SSN", "CREDIT_CARD", "HEALTH"), "CRITICAL").when(kind.isin("NAME", "DATE_OF_BIRTH"), "HIGH").otherwise("MEDIUM")
    return (discovered.where(kind != "NONE").groupBy(level.alias("sensitivity"))
            .agg(F.count("*").alias("total_columns"), F.count_distinct("table_name").alias("total_tables"),
                 F.sort_array(F.collect_list(F.when(health, F.concat_ws(".", "table_name", "column_name")))).alias("special_category")))
