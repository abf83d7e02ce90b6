"""Warehouse reports and star schema: performance, scorecards, financials,
regulatory view, KPIs, dimensions, claim fact, agent hierarchy, peer signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.joins import counts_below
from actuaria.operators.geography import attach_region


def _claims_per_policy(claims: DataFrame) -> DataFrame:
    return (claims.filter(F.col("policy_id").isNotNull()).groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("_claims"), F.sum("paid_amount").alias("_paid")))


def policy_performance(policies: DataFrame, claims: DataFrame, states: DataFrame) -> DataFrame:
    ptype = F.concat(F.upper(F.substring(F.trim(F.col("policy_type")), 1, 1)),
                     F.lower(F.expr("substring(trim(policy_type), 2)")))
    # region from the lookup only; codes missing from it report as 'Other'
    df = (attach_region(policies, states)
          .withColumn("region", F.when(F.col("state_name").isNull(), "Other").otherwise(F.col("region")))
          .drop("state_name")
          .join(_claims_per_policy(claims), "policy_id", "left"))
    return (df.groupBy(F.date_trunc("month", "effective_date").cast("date").alias("month"), ptype.alias("policy_type"),
                       "region")
            .agg(F.count(F.lit(1)).alias("policies"),
                 F.count_if(~R.is_true(F.col("is_renewal"))).alias("new_policies"),
                 F.count_if(R.is_true(F.col("is_renewal"))).alias("renewed"),
                 F.count_if(F.col("policy_status") == "Lapsed").alias("lapsed"),
                 F.count_if(F.col("policy_status") == "Cancelled").alias("cancelled"),
                 F.sum("annual_premium").cast("decimal(38,2)").alias("written_premium"),
                 F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("claims"),
                 F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid"))
            .withColumn("claims_per_100", 100.0 * F.col("claims") / F.col("policies"))
            .withColumn("severity", F.when(F.col("claims") > 0, F.col("paid").cast("double") / F.col("claims")))
            .withColumn("loss_ratio", R.nonzero_div(F.col("paid").cast("double"),
                                                    F.col("written_premium").cast("double")))
            .select("month", "policy_type", "region", "policies", "new_policies", "renewed", "lapsed", "cancelled",
                    "written_premium", "claims", "claims_per_100", "paid", "severity", "loss_ratio"))


def agent_scorecard(agents: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    book = policies.filter(F.col("writing_agent_id").isNotNull()).join(_claims_per_policy(claims), "policy_id", "left")
    per = (book.groupBy(F.col("writing_agent_id").alias("agent_id"))
           .agg(F.count(F.lit(1)).alias("policies"), F.sum("annual_premium").alias("_prem"),
                F.count_distinct(F.lower(F.trim("policy_type"))).alias("product_types"),
                F.sum(F.col("annual_premium") * F.col("commission_rate")).cast("double").alias("commission"),
                F.count_if(F.col("policy_status") == "Active").alias("_active"),
                F.count_if(~F.col("policy_status").eqNullSafe(F.lit("Pending"))).alias("_non_pending"),
                F.sum("_paid").alias("_paid")))
    df = agents.select("agent_id", "region_code").join(per, "agent_id", "left")
    df = (df.withColumn("policies", F.coalesce("policies", F.lit(0)).cast("bigint"))
          .withColumn("premium", F.coalesce("_prem", F.lit(0)).cast("decimal(38,2)"))
          .withColumn("product_types", F.coalesce("product_types", F.lit(0)).cast("bigint"))
          .withColumn("commission", F.coalesce("commission", F.lit(0.0)))
          .withColumn("retention", R.safe_div(F.col("_active"), F.col("_non_pending")).cast("double"))
          .withColumn("loss_ratio", R.nonzero_div(F.coalesce("_paid", F.lit(0)).cast("double"),
                                                  F.col("premium").cast("double"))))
    # rank by premium = 1 + agents with a larger premium: counted per distinct premium with bounded
    # running sums (no company-wide sort), then joined back
    company = counts_below(df, [], "premium", 0.001).select(
        F.col("premium").alias("_p"), (F.col("total") - F.col("below") - F.col("at") + 1).alias("company_rank"),
        F.col("total").alias("_n"))
    region = counts_below(df, ["region_code"], "premium", 0.001).select(
        F.col("region_code").alias("_r"), F.col("premium").alias("_rp"),
        (F.col("total") - F.col("below") - F.col("at") + 1).alias("region_rank"))
    df = (df.join(company, F.col("premium") == F.col("_p"), "left")
          .join(region, F.col("region_code").eqNullSafe(F.col("_r")) & (F.col("premium") == F.col("_rp")), "left"))
    return (df.withColumn("region_rank", F.col("region_rank").cast("int"))
            .withColumn("company_rank", F.col("company_rank").cast("int"))
            .withColumn("percentile", F.when(F.col("_n") > 1, (F.col("company_rank") - 1) / (F.col("_n") - 1))
                        .otherwise(0.0).cast("double"))
            .select("agent_id", "region_code", "policies", "premium", "product_types", "commission", "retention",
                    "loss_ratio", "region_rank", "company_rank", "percentile"))


def financial_summary(enriched_policies: DataFrame, claims: DataFrame) -> DataFrame:
    ptype = F.concat(F.upper(F.substring(F.trim(F.col("policy_type")), 1, 1)),
                     F.lower(F.expr("substring(trim(policy_type), 2)")))
    pol = enriched_policies.select("policy_id", ptype.alias("policy_type"), "annual_premium", "earned_premium",
                                   "commission_rate")
    clm = (claims.filter(F.col("policy_id").isNotNull()).groupBy("policy_id")
           .agg(F.sum("paid_amount").alias("_paid"),
                F.sum(F.when(~F.col("claim_status").isin("Closed", "Denied"), F.col("reserved_amount"))).alias("_res")))
    df = pol.join(clm, "policy_id", "left")
    agg = (df.groupBy("policy_type")
           .agg(F.sum(F.col("annual_premium").cast("double")).alias("written"),
                F.sum(F.col("earned_premium").cast("double")).alias("earned"),
                F.coalesce(F.sum(F.col("_paid").cast("double")), F.lit(0.0)).alias("paid"),
                F.coalesce(F.sum(F.col("_res").cast("double")), F.lit(0.0)).alias("reserved"),
                F.sum((F.col("annual_premium") * F.col("commission_rate")).cast("double")).alias("commission")))
    loss = R.nonzero_div(F.col("paid") + F.col("reserved"), F.col("earned"))
    expense = R.nonzero_div(F.col("commission"), F.col("written"))
    return (agg.withColumn("loss_ratio", loss).withColumn("expense_ratio", expense)
            .withColumn("combined_ratio", F.col("loss_ratio") + F.col("expense_ratio")))


def _in_quarter(c: str) -> F.Column:
    return (F.col(c) >= F.col("q_start")) & (F.col(c) <= F.col("q_end"))


def state_regulatory_report(policies: DataFrame, claims: DataFrame, year: int = 2024) -> DataFrame:
    pol = policies.select("policy_id", F.upper(F.trim("state_code")).alias("state_code"), "effective_date",
                          "expiration_date", "cancellation_date", "annual_premium")
    # each policy is looked at once per quarter of the year (a fixed four-way expansion)
    q_start = F.make_date(F.lit(year), 3 * F.col("quarter") - 2, F.lit(1))
    pq = (pol.withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
          .withColumn("q_start", q_start)
          .withColumn("q_end", F.date_sub(F.add_months(F.col("q_start"), 3), 1)))
    in_force = ((F.col("effective_date") <= F.col("q_end")) & (F.col("expiration_date") > F.col("q_end"))
                & ~R.is_true(F.col("cancellation_date") <= F.col("q_end")))
    pagg = (pq.groupBy("state_code", "quarter")
            .agg(F.count_if(R.is_true(in_force)).alias("in_force"),
                 F.count_if(R.is_true(_in_quarter("effective_date"))).alias("new_policies"),
                 F.count_if(R.is_true(_in_quarter("cancellation_date"))).alias("cancelled"),
                 F.sum(F.when(R.is_true(_in_quarter("effective_date")), F.col("annual_premium").cast("double"))).alias("new_premium"),
                 F.sum(F.when(R.is_true(in_force), F.col("annual_premium").cast("double"))).alias("_if_prem")))
    cl = (claims.drop("state_code").join(pol.select("policy_id", "state_code"), "policy_id", "inner")
          .withColumn("loss_day", F.to_date("loss_date"))
          .filter(F.year("loss_day") == year)
          .groupBy("state_code", F.quarter("loss_day").alias("quarter"))
          .agg(F.count(F.lit(1)).alias("claims"), F.sum(F.col("paid_amount").cast("double")).alias("paid")))
    cl = cl.select(F.col("state_code").alias("c_state"), F.col("quarter").alias("c_quarter"), "claims", "paid")
    cond = F.col("state_code").eqNullSafe(F.col("c_state")) & (F.col("quarter") == F.col("c_quarter"))
    df = pagg.join(cl, cond, "full_outer").select(
        F.when(F.col("quarter").isNull(), F.col("c_state")).otherwise(F.col("state_code")).alias("state_code"),
        F.coalesce(F.col("quarter"), F.col("c_quarter")).alias("quarter"),
        F.coalesce("in_force", F.lit(0)).cast("bigint").alias("in_force"),
        F.coalesce("new_policies", F.lit(0)).cast("bigint").alias("new_policies"),
        F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce("new_premium", F.lit(0.0)).alias("new_premium"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"), "_if_prem")
    return (df.withColumn("loss_ratio", R.nonzero_div(F.col("paid"), F.col("_if_prem")).cast("double"))
            .filter((F.col("in_force") + F.col("new_policies") + F.col("cancelled") + F.col("claims")) > 0)
            .drop("_if_prem"))


def executive_kpis(policies: DataFrame, claims: DataFrame) -> DataFrame:
    p = (policies.filter(F.col("effective_date").isNotNull()).groupBy(F.year("effective_date").alias("year"))
         .agg(F.count(F.lit(1)).alias("policies_written"), F.sum(F.col("annual_premium").cast("double")).alias("premium")))
    c = (claims.filter(F.col("loss_date").isNotNull()).groupBy(F.year("loss_date").alias("year"))
         .agg(F.count(F.lit(1)).alias("claims"), F.sum(F.col("paid_amount").cast("double")).alias("paid"),
              F.count_if(R.is_true(F.col("siu_referral"))).alias("_siu")))
    df = p.join(c, "year", "full_outer")
    # one row per calendar year: the ordered window is small
    w = Window.orderBy("year")
    prev = F.lag("premium").over(w)
    prev_year = F.lag("year").over(w)
    return (df.withColumn("policies_written", F.coalesce("policies_written", F.lit(0)).cast("bigint"))
            .withColumn("claims", F.coalesce("claims", F.lit(0)).cast("bigint"))
            .withColumn("fraud_rate", F.when(F.col("claims") > 0, 100.0 * F.col("_siu") / F.col("claims")))
            .withColumn("premium_growth_pct", F.when((prev_year == F.col("year") - 1) & (prev != 0),
                                                     100.0 * (F.col("premium") - prev) / prev))
            .select(F.col("year").cast("int"), "policies_written", "premium", "claims", "paid", "fraud_rate",
                    "premium_growth_pct"))


def surrogate_key(*cols: str) -> F.Column:
    """Deterministic 64-bit key from natural key columns."""
    return F.xxhash64(*[F.col(c) for c in cols])


def star_dimensions(history: DataFrame, policies: DataFrame, agents: DataFrame, claims: DataFrame,
                    states: DataFrame) -> dict[str, DataFrame]:
    spark = policies.sparkSession
    dims = {
        "dim_customer": history.withColumn("customer_key", surrogate_key("customer_id", "record_version")),
        "dim_policy": policies.select(surrogate_key("policy_id").alias("policy_key"), "policy_id", "policy_number",
                                      "policy_type", "product_line", "policy_status", "effective_date",
                                      "expiration_date", "state_code"),
        "dim_agent": agents.select(surrogate_key("agent_id").alias("agent_key"), "agent_id", "first_name", "last_name",
                                   "agent_type", "agent_status", "region_code", "territory_code"),
        "dim_claim_type": claims.select(F.trim("claim_type").alias("claim_type"), F.initcap(F.trim("loss_type"))
                                        .alias("loss_type")).distinct()
        .withColumn("claim_type_key", surrogate_key("claim_type", "loss_type")),
        "dim_geography": states.select(surrogate_key("state_code").alias("geography_key"), "state_code", "state_name",
                                       "region"),
        "dim_date": date_dimension_for(policies, claims),
        "dim_time_of_day": spark.range(86400).select(
            F.col("id").cast("int").alias("time_key"), (F.col("id") / 3600).cast("int").alias("hour"),
            ((F.col("id") / 60) % 60).cast("int").alias("minute"), (F.col("id") % 60).cast("int").alias("second"),
            R.ladder_lt(F.col("id") / 3600, [(6, "Night"), (12, "Morning"), (18, "Afternoon")], "Evening")
            .alias("day_part")),
    }
    return dims


def date_key(col: F.Column) -> F.Column:
    return F.date_format(col, "yyyyMMdd").cast("int")


def agent_hierarchy(agents: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Level, top manager and path from parent pointers, by levels from the roots.

    Each round joins the previous level's agents to their direct reports; the
    loop ends when a level is empty.  Agents never reached sit on or under a
    cycle and get NULL level, top manager and path.
    """
    ids = agents.select(F.col("agent_id").alias("_mid"))
    edges = (agents.select("agent_id", "reports_to_agent_id")
             .join(ids, (F.col("reports_to_agent_id") == F.col("_mid")) & (F.col("reports_to_agent_id") != F.col("agent_id")),
                   "left")
             .select("agent_id", F.col("_mid").alias("manager_id")))
    level = (edges.filter(F.col("manager_id").isNull())
             .select("agent_id", F.lit(1).alias("level"), F.col("agent_id").alias("top_manager_id"),
                     F.array("agent_id").alias("path")))
    resolved = level
    depth = 1
    children = edges.filter(F.col("manager_id").isNotNull())
    while True:
        nxt = (children.join(level.select(F.col("agent_id").alias("manager_id"), F.col("level").alias("_pl"),
                                          "top_manager_id", F.col("path").alias("_pp")), "manager_id")
               .select("agent_id", (F.col("_pl") + 1).alias("level"), "top_manager_id",
                       F.concat("_pp", F.array("agent_id")).alias("path")))
        nxt = nxt.checkpoint(eager=True)
        depth += 1
        if nxt.isEmpty() or (max_depth is not None and depth > max_depth):
            break
        resolved = resolved.unionByName(nxt)
        level = nxt
    return (edges.join(resolved, "agent_id", "left")
            .select("agent_id", "manager_id", F.col("level").cast("int"), "top_manager_id", "path"))


def claim_peer_signals(claims: DataFrame) -> DataFrame:
    """Percent ranks within claim type, duplicate flag, repair-shop sharing counts.

    Percent ranks come from counts per distinct (type, value) ranked with
    bounded running sums (value buckets, then values within a bucket), joined
    back; shop and duplicate counts are grouped aggregates joined back.  No
    pairs of claims are formed and no claim type is ordered in one task.
    """
    def pct_rank(df, value, name, scale):
        vals = df.filter(F.col("claim_type").isNotNull())
        ranked = counts_below(vals, ["claim_type"], value, scale)
        return ranked.select(F.col("claim_type").alias("_t"), F.col(value).alias("_v"),
                             F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).otherwise(0.0)
                             .alias(name))
    ratio = F.when(F.col("claimed_amount") > 0, (F.col("paid_amount") / F.col("claimed_amount")).cast("double"))
    base = claims.withColumn("_ratio", ratio).withColumn("_loss_day", F.to_date("loss_date"))
    amt = pct_rank(base, "claimed_amount", "amount_pct", 1.0)
    st = pct_rank(base, "_ratio", "settlement_pct", 1000.0)
    dup = (base.filter(F.col("policy_id").isNotNull() & F.col("claim_type").isNotNull() & F.col("_loss_day").isNotNull())
           .groupBy("policy_id", "claim_type", "_loss_day").agg(F.count(F.lit(1)).alias("_same")))
    shop = (base.filter(F.col("repair_shop_id").isNotNull()).groupBy("repair_shop_id")
            .agg(F.count(F.lit(1)).alias("shop_claims"), F.count_distinct("customer_id").alias("shop_customers")))
    out = (base.join(amt, (F.col("claim_type") == F.col("_t")) & (F.col("claimed_amount") == F.col("_v")), "left")
           .drop("_t", "_v")
           .join(st, (F.col("claim_type") == F.col("_t")) & (F.col("_ratio") == F.col("_v")), "left").drop("_t", "_v")
           .join(dup, ["policy_id", "claim_type", "_loss_day"], "left")
           .join(shop, "repair_shop_id", "left"))
    return out.select("claim_id", "amount_pct", "settlement_pct",
                      R.is_true(F.col("_same") > 1).alias("possible_duplicate"),
                      F.coalesce("shop_claims", F.lit(0)).cast("bigint").alias("shop_claims"),
                      F.coalesce("shop_customers", F.lit(0)).cast("bigint").alias("shop_customers"))



PARTNER_AGENT_TYPES = ["Broker", "Independent"]


def partner_commissions(agents: DataFrame, policies: DataFrame) -> DataFrame:
    """Premium x commission rate per distribution partner (broker and independent agents)."""
    partners = agents.filter(F.col("agent_type").isin(*PARTNER_AGENT_TYPES)).select(
        F.col("agent_id").alias("partner_id"), "agent_type", "region_code")
    book = policies.filter(F.col("policy_status") == "Active").select(
        F.col("writing_agent_id").alias("partner_id"), "annual_premium", "commission_rate")
    return (partners.join(book, "partner_id", "left").groupBy("partner_id", "agent_type", "region_code")
            .agg(F.count("annual_premium").alias("policies"),
                 F.coalesce(F.sum("annual_premium"), F.lit(0)).cast("decimal(38,2)").alias("premium"),
                 F.coalesce(F.sum(F.col("annual_premium") * F.col("commission_rate")), F.lit(0))
                 .cast("decimal(38,2)").alias("commission")))


def date_dimension(spark, start, end) -> DataFrame:
    """One row per calendar day in [start, end]: yyyyMMdd key, calendar parts and names, period-end flags.

    ``start`` and ``end`` may be Python dates / ISO strings or one-row Columns
    frames; fiscal periods equal calendar periods and holidays are not marked.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(str(start)[:10]).cast("date"),
                                                      F.lit(str(end)[:10]).cast("date"))).alias("date"))
    return dated(days)


def dated(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.year(d).alias("fiscal_year"), F.quarter(d).alias("fiscal_quarter"))


def date_dimension_for(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Date dimension spanning every policy effective / expiry date and claim loss / report date."""
    bounds = (policies.select(F.col("effective_date").alias("d")).unionByName(
        policies.select(F.col("expiration_date").alias("d")))
        .unionByName(claims.select(F.to_date("loss_date").alias("d")))
        .unionByName(claims.select(F.to_date("report_date").alias("d")))
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return dated(days)
