"""Specialty lines and compliance registers: parametric covers, climate loading,
micro-policy billing, business-associate agreements and breach classification.

These take their own input tables (trigger definitions, peril events, hazard
scores, catalogs, agreements, incidents) and are plain joins, windows and
projections, so they scale with those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date, days_between

TRIGGER_SCHEMA = "event_type string, threshold double, payout double"


def parametric_payouts(covers: DataFrame, events: DataFrame) -> DataFrame:
    """Fixed payouts for peril events that meet a cover's JSON trigger within its period.

    ``covers``: policy_id, region, effective_date, expiration_date, payout_limit,
    trigger_json ('{"event_type": "HURRICANE", "threshold": 120, "payout": 5000}').
    ``events``: event_id, region, event_type, event_time, measured_value.
    Matching is an equi-join on region and event type plus the period bound;
    payouts accumulate in event-time order per policy and stop at the limit.
    """
    c = covers.withColumn("t", F.from_json("trigger_json", TRIGGER_SCHEMA)).select(
        "policy_id", "region", "effective_date", "expiration_date", "payout_limit",
        F.col("t.event_type").alias("event_type"), F.col("t.threshold").alias("threshold"),
        F.col("t.payout").alias("payout"))
    e = events.select("event_id", "region", "event_type", "event_time", "measured_value")
    hits = (c.join(e, ["region", "event_type"])
            .filter((F.to_date("event_time") >= F.col("effective_date"))
                    & (F.to_date("event_time") <= F.col("expiration_date"))
                    & (F.col("measured_value") >= F.col("threshold"))))
    w = Window.partitionBy("policy_id").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("payout").over(w), F.lit(0.0))
    return (hits.withColumn("_before", before)
            .withColumn("paid", F.greatest(F.lit(0.0), F.least(F.col("payout"), F.col("payout_limit") - F.col("_before"))))
            .withColumn("cumulative_paid", F.least(F.col("payout_limit"), F.col("_before") + F.col("payout")))
            .select("policy_id", "event_id", "event_type", "event_time", "measured_value", "payout", "paid",
                    "cumulative_paid"))


HAZARDS = ["flood", "wildfire", "hurricane", "earthquake", "heat"]
CLIMATE_LEVELS = [(75, "EXTREME", 0.50), (50, "HIGH", 0.30), (25, "MODERATE", 0.15)]


def climate_risk(properties: DataFrame, weights: dict[str, float] | None = None,
                 levels=CLIMATE_LEVELS) -> DataFrame:
    """Composite of five 0-100 hazard scores (``<hazard>_score`` columns) with a premium loading by level."""
    w = weights or {h: 1 / len(HAZARDS) for h in HAZARDS}
    composite = None
    for h in HAZARDS:
        term = F.coalesce(F.col(f"{h}_score"), F.lit(0.0)) * w[h]
        composite = term if composite is None else composite + term
    return (properties.withColumn("composite_score", composite.cast("double"))
            .withColumn("risk_level", R.ladder_ge(F.col("composite_score"), [(t, n) for t, n, _ in levels], "LOW"))
            .withColumn("premium_loading", R.ladder_ge(F.col("composite_score"), [(t, p) for t, _, p in levels], 0.0)
                        .cast("double")))


def micro_policy_billing(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """Unit price x units (days, trips, shifts or events) per micro policy, within the product's term limits.

    ``catalog``: product_id, unit, unit_price, min_units, max_units (broadcast: one row per product).
    ``usage``: policy_id, product_id, units.
    """
    per = usage.groupBy("policy_id", "product_id").agg(F.sum("units").alias("units_used"))
    j = per.join(F.broadcast(catalog), "product_id", "left")
    billable = F.least(F.greatest(F.col("units_used"), F.coalesce("min_units", F.lit(0))),
                       F.coalesce("max_units", F.col("units_used")))
    return j.select("policy_id", "product_id", "unit", "units_used", billable.alias("billed_units"),
                    F.round(billable * F.col("unit_price"), 2).alias("amount"))


def expired_agreements(agreements: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ACTIVE business-associate agreements past their expiry date, with days expired."""
    asof = as_of_date(as_of)
    return (agreements.filter((F.col("status") == "ACTIVE") & (F.col("expiration_date") < asof))
            .withColumn("days_expired", days_between(F.col("expiration_date"), asof)))


def classify_breaches(incidents: DataFrame, threshold: int = 500) -> DataFrame:
    """Notification and media flags at ``threshold`` or more affected people; alert on that or CRITICAL."""
    big = R.is_true(F.col("affected_individuals") >= threshold)
    return (incidents.withColumn("requires_notification", big)
            .withColumn("requires_media_notice", big)
            .withColumn("alert", big | R.is_true(F.col("severity") == "CRITICAL")))
