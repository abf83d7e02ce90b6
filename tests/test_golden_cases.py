"""Hand-worked cases for the business formulas, on rows built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from actuaria.operators import intake, silver, telematics, underwriting


def test_payment_fee_and_late_fee(spark):
    df = spark.createDataFrame([(Decimal("1000.00"), "credit card ", "Premium payment", 16, "Completed")],
                               "payment_amount decimal(15,2), payment_method string, payment_reason string, "
                               "days_overdue int, payment_status string").withColumn("payment_date", F.current_date())
    r = silver.enrich_payments(df).first()
    assert (r.fee, r.net_amount, r.late_fee, r.size_band) == (Decimal("29.30"), Decimal("970.70"),
                                                              Decimal("25.00"), "Large")
    assert r.payment_type == "Premium" and r.status_code == 1 and r.is_late


def test_driving_risk_urban_night_rain(spark):
    df = spark.createDataFrame([("URBAN", 70.0, True, "RAIN", 0.0, 0.0, 0.0, 2000)],
                               "road_type string, speed_mph double, is_night_driving boolean, weather_condition string, "
                               "braking_force_g double, acceleration_g double, steering_angle double, engine_rpm int")
    r = telematics.score_readings(df).first()
    assert (r.risk_points, r.risk_score, r.risk_category) == (12, 42, "MODERATE")


def test_impossible_speed_counts_as_missing(spark):
    df = spark.createDataFrame([("HIGHWAY", 999.9, None, None, -0.7, None, None, None)],
                               "road_type string, speed_mph double, is_night_driving boolean, weather_condition string, "
                               "braking_force_g double, acceleration_g double, steering_angle double, engine_rpm int")
    r = telematics.score_readings(df).first()
    assert r.valid_speed is None and r.risk_points == 3 and not r.is_speeding and r.is_hard_braking


def test_underwriting_score_and_decision(spark):
    customers = spark.createDataFrame(
        [("C1", dt.date(1984, 6, 1), 760, Decimal("80000.00"), "CA")],
        "customer_id string, date_of_birth date, credit_score int, annual_income decimal(15,2), state_code string")
    claims = spark.createDataFrame([], "customer_id string, loss_date timestamp, claimed_amount decimal(15,2)")
    scores = underwriting.underwriting_scores(customers, claims, None)
    r = underwriting.underwriting_decisions(scores).first()
    assert r.overall == 872.5 and r.tier == "STANDARD_PLUS" and r.decision == "AUTO_APPROVE"


def test_pay_per_mile_bill(spark):
    trips = spark.createDataFrame(
        [("C1", "P1", dt.datetime(2024, 12, 3), 400.0, False, 92), ("C1", "P1", dt.datetime(2024, 12, 4), 100.0, True, 92)],
        "customer_id string, policy_id string, start_ts timestamp, distance_miles double, is_night_trip boolean, "
        "trip_safety_score int")
    r = telematics.pay_per_mile(trips).first()
    assert (r.bill, r.savings) == (97.0, 3.0)


def test_price_quote_old_auto(spark):
    df = spark.createDataFrame([("P1", "Auto", Decimal("100000.00"), 2008)],
                               "policy_id string, policy_type string, coverage_amount decimal(15,2), vehicle_year int")
    r = intake.price_quotes(df).first()
    assert (r.annual_quote, r.monthly_quote) == (Decimal("2160.00"), Decimal("180.00"))


def test_reprice_renewal_loyal_customer(spark):
    policies = spark.createDataFrame([("P1", "C1", "Active", Decimal("1000.00"))],
                                     "policy_id string, customer_id string, policy_status string, "
                                     "annual_premium decimal(12,2)")
    customers = spark.createDataFrame([("C1", 780, dt.date(2018, 6, 1))],
                                      "customer_id string, credit_score int, customer_since_date date")
    claims = spark.createDataFrame([], "customer_id string")
    r = intake.reprice_renewals(policies, claims, customers).first()
    assert (r.recommended, r.impact) == (Decimal("745.20"), "POSITIVE")


def test_earned_premium_is_clamped(spark):
    df = spark.createDataFrame([("Active", Decimal("3650.00"), dt.date(2024, 12, 22), None),
                                ("Active", Decimal("1000.00"), dt.date(2020, 1, 1), None),
                                ("Lapsed", Decimal("1000.00"), dt.date(2024, 1, 1), "NON-PAYMENT notice")],
                               "policy_status string, annual_premium decimal(12,2), effective_date date, "
                               "cancellation_reason string")
    rows = silver.enrich_policies(df).collect()
    assert [r.earned_premium for r in rows] == [Decimal("100.00"), Decimal("1000.00"), Decimal("0.00")]
    assert rows[1].unearned_premium == Decimal("0.00")
    assert rows[2].cancellation_category == "Non-Payment" and rows[0].cancellation_category is None
