"""Specialty operators on made-up covers, events, properties, catalogs and registers."""

import datetime as dt

from actuaria.operators import specialty as SP


def test_parametric_payouts_stop_at_the_limit(spark):
    covers = spark.createDataFrame(
        [("P1", "GULF", dt.date(2024, 1, 1), dt.date(2024, 12, 31), 8000.0,
          '{"event_type": "HURRICANE", "threshold": 120, "payout": 5000}'),
         ("P2", "GULF", dt.date(2024, 6, 1), dt.date(2024, 6, 30), 5000.0,
          '{"event_type": "HURRICANE", "threshold": 150, "payout": 5000}')],
        "policy_id string, region string, effective_date date, expiration_date date, payout_limit double, "
        "trigger_json string")
    events = spark.createDataFrame(
        [("E1", "GULF", "HURRICANE", dt.datetime(2024, 6, 10), 130.0),
         ("E2", "GULF", "HURRICANE", dt.datetime(2024, 8, 1), 160.0),
         ("E3", "GULF", "FLOOD", dt.datetime(2024, 8, 2), 999.0),
         ("E4", "WEST", "HURRICANE", dt.datetime(2024, 8, 3), 200.0)],
        "event_id string, region string, event_type string, event_time timestamp, measured_value double")
    got = {(r.policy_id, r.event_id): (r.paid, r.cumulative_paid)
           for r in SP.parametric_payouts(covers, events).collect()}
    assert got == {("P1", "E1"): (5000.0, 5000.0), ("P1", "E2"): (3000.0, 8000.0)}


def test_climate_levels_and_billing_and_registers(spark):
    props = spark.createDataFrame([("H1", 90.0, 80.0, 70.0, 60.0, 100.0), ("H2", 10.0, None, 0.0, 5.0, 0.0)],
                                  "property_id string, flood_score double, wildfire_score double, "
                                  "hurricane_score double, earthquake_score double, heat_score double")
    got = {r.property_id: (r.composite_score, r.risk_level, r.premium_loading)
           for r in SP.climate_risk(props).collect()}
    assert got["H1"] == (80.0, "EXTREME", 0.5) and got["H2"] == (3.0, "LOW", 0.0)
    catalog = spark.createDataFrame([("DAY", "days", 2.5, 1, 30)],
                                    "product_id string, unit string, unit_price double, min_units int, max_units int")
    usage = spark.createDataFrame([("M1", "DAY", 20), ("M1", "DAY", 15), ("M2", "DAY", 0)],
                                  "policy_id string, product_id string, units int")
    bills = {r.policy_id: (r.billed_units, r.amount) for r in SP.micro_policy_billing(catalog, usage).collect()}
    assert bills == {"M1": (30, 75.0), "M2": (1, 2.5)}
    agreements = spark.createDataFrame([("A1", "ACTIVE", dt.date(2024, 12, 1)), ("A2", "ACTIVE", dt.date(2025, 6, 1)),
                                        ("A3", "TERMINATED", dt.date(2024, 1, 1))],
                                       "agreement_id string, status string, expiration_date date")
    assert [(r.agreement_id, r.days_expired) for r in SP.expired_agreements(agreements).collect()] == [("A1", 31)]
    incidents = spark.createDataFrame([("I1", 500, "LOW"), ("I2", 499, "CRITICAL"), ("I3", 10, "LOW")],
                                      "incident_id string, affected_individuals int, severity string")
    flags = {r.incident_id: (r.requires_notification, r.alert) for r in SP.classify_breaches(incidents).collect()}
    assert flags == {"I1": (True, True), "I2": (False, True), "I3": (False, False)}
