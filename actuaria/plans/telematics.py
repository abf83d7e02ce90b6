"""Telematics jobs: per-reading risk, alerts, trips, usage-based scores and billing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from actuaria.operators import telematics as T
from actuaria.plans.book import Book
from actuaria.plans.reference_sql import current_cte
from actuaria.session import work_dir
from actuaria.streaming.sinks import read_output
from actuaria.streaming.telematics import start_telematics_scoring
from actuaria.streaming.trip_progress import final_progress, start_trip_progress


def scored_readings(book: Book) -> DataFrame:
    """De-duplicated telematics readings with risk points, score and category."""
    return T.score_readings(book.readings)


def trips_frame(book: Book) -> DataFrame:
    """Trip summaries with the vehicle of each trip."""
    return T.trip_summary(scored_readings(book))


def driver_scores_frame(book: Book) -> DataFrame:
    """Usage-based driver scores with the period's hard-brake totals."""
    return T.driver_scores(trips_frame(book), book.as_of)


def telematics_risk_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream all readings there are through risk scoring, and return what the sink of scored rows holds.

    With the ``out_dir`` of an earlier run, only new files are read.
    """
    out = out_dir or f"{work_dir(spark)}/telematics-risk-{uuid.uuid4().hex}"
    start_telematics_scoring(spark, base, out, f"{out}/checkpoint").awaitTermination()
    return read_output(spark, f"{out}/scored").select(
        "device_id", "timestamp", "customer_id", "trip_id", "risk_points", "risk_score", "risk_category",
        "is_speeding", "is_hard_braking")


def driving_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert flag, premium factor and driver action per reading."""
    return T.driving_alerts(scored_readings(Book(spark, base))).select(
        "trip_id", "timestamp", "is_alert", "premium_factor", "action")


def trip_progress(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream all readings there are; minutes and miles since the start of the trip for each.

    With the ``out_dir`` of an earlier run, only new files are read.
    """
    out = out_dir or f"{work_dir(spark)}/trip-progress-{uuid.uuid4().hex}"
    start_trip_progress(spark, base, out, f"{out}/checkpoint").awaitTermination()
    return final_progress(spark, out)


def trip_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per trip: endpoints, distance, speeds, events and scores."""
    return trips_frame(Book(spark, base)).drop("vehicle_id")


def driving_live_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per 5-minute window and risk category: readings, drivers and averages."""
    return T.driving_live_summary(T.driving_alerts(scored_readings(Book(spark, base))))


def driver_scores(spark: SparkSession, base: str) -> DataFrame:
    """Usage-based driver score, grade and multiplier per customer and policy."""
    return driver_scores_frame(Book(spark, base)).select(
        "customer_id", "policy_id", "trips", "miles", "speeding_score", "braking_score", "acceleration_score",
        "cornering_score", "night_score", "mileage_score", "overall_score", "grade", "multiplier")


def driver_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Badges and coaching tips per scored driver."""
    return T.driver_feedback(driver_scores_frame(Book(spark, base)))


def pay_per_mile(spark: SparkSession, base: str, month_start: str = "2024-12-01") -> DataFrame:
    """Month-to-date pay-per-mile bill and savings per customer and policy."""
    book = Book(spark, base)
    return T.pay_per_mile(trips_frame(book), month_start, book.as_of).select(
        "customer_id", "policy_id", "miles", "night_miles", "avg_safety", "bill", "savings")


def fleet_summary(spark: SparkSession, base: str) -> DataFrame:
    """30-day driving totals and a per-device risk list per fleet customer."""
    book = Book(spark, base)
    return T.fleet_summary(trips_frame(book), book.readings, book.policies, book.as_of)


def driver_rankings(spark: SparkSession, base: str) -> DataFrame:
    """National and state rank and percentile of every scored driver."""
    book = Book(spark, base)
    return T.driver_rankings(driver_scores_frame(book), book.customers)


# DuckDB restatements of the telematics jobs (tests compare them with the Spark jobs).
SCORED_READINGS_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id, timestamp) * FROM telematics_readings),
v AS (SELECT *, CASE WHEN speed_mph BETWEEN 0 AND 200 THEN speed_mph END AS vs,
             CASE road_type WHEN 'HIGHWAY' THEN 70 WHEN 'URBAN' THEN 35 WHEN 'RESIDENTIAL' THEN 25 ELSE 55 END AS lim
      FROM d),
p AS (SELECT *, vs - lim AS excess,
        (CASE WHEN vs - lim > 30 THEN 5 WHEN vs - lim > 20 THEN 4 WHEN vs - lim > 15 THEN 3 WHEN vs - lim > 10 THEN 2
              WHEN vs - lim > 5 THEN 1 ELSE 0 END
         + CASE WHEN braking_force_g < -1 THEN 5 WHEN braking_force_g < -0.8 THEN 4 WHEN braking_force_g < -0.6 THEN 3
                WHEN braking_force_g < -0.5 THEN 2 ELSE 0 END
         + CASE WHEN acceleration_g > 0.8 THEN 5 WHEN acceleration_g > 0.6 THEN 4 WHEN acceleration_g > 0.5 THEN 3
                WHEN acceleration_g > 0.4 THEN 2 ELSE 0 END
         + CASE WHEN abs(steering_angle) > 90 THEN 5 WHEN abs(steering_angle) > 70 THEN 3
                WHEN abs(steering_angle) > 45 THEN 2 ELSE 0 END
         + CASE WHEN engine_rpm > 7000 THEN 4 WHEN engine_rpm > 6000 THEN 3 WHEN engine_rpm > 5000 THEN 2 ELSE 0 END
         + CASE WHEN coalesce(is_night_driving, false) THEN CASE WHEN coalesce(vs > 60, false) THEN 3 ELSE 1 END
                ELSE 0 END
         + CASE WHEN weather_condition IN ('RAIN', 'SNOW', 'FOG', 'ICE')
                THEN CASE WHEN coalesce(vs > 50, false) THEN 4 ELSE 2 END ELSE 0 END) AS risk_points
      FROM v)
SELECT *, least(100, (risk_points * 100) // 28)::INT AS risk_score,
       CASE WHEN least(100, (risk_points * 100) // 28) >= 80 THEN 'DANGEROUS'
            WHEN least(100, (risk_points * 100) // 28) >= 60 THEN 'RISKY'
            WHEN least(100, (risk_points * 100) // 28) >= 40 THEN 'MODERATE'
            WHEN least(100, (risk_points * 100) // 28) >= 20 THEN 'CAUTIOUS' ELSE 'SAFE' END AS risk_category,
       coalesce(vs > lim, false) AS is_speeding, coalesce(braking_force_g < -0.5, false) AS is_hard_braking
FROM p
"""

TELEMATICS_RISK_STREAM_SQL = f"""
SELECT device_id, timestamp, customer_id, trip_id, risk_points::INT AS risk_points, risk_score, risk_category,
       is_speeding, is_hard_braking
FROM ({SCORED_READINGS_SQL})
"""

DRIVING_ALERTS_SQL = f"""
WITH s AS ({SCORED_READINGS_SQL}),
a AS (SELECT *, coalesce(braking_force_g < -0.5 AND vs > 60, false) AS fast_brake FROM s)
SELECT trip_id, timestamp,
       risk_category IN ('RISKY', 'DANGEROUS') OR coalesce(excess > 20, false) OR fast_brake AS is_alert,
       CASE risk_category WHEN 'SAFE' THEN 0.85 WHEN 'CAUTIOUS' THEN 0.95 WHEN 'MODERATE' THEN 1.00
            WHEN 'RISKY' THEN 1.15 WHEN 'DANGEROUS' THEN 1.30 END::DOUBLE AS premium_factor,
       CASE WHEN risk_category = 'DANGEROUS' THEN 'IMMEDIATE_ALERT_DRIVER'
            WHEN coalesce(excess > 25, false) THEN 'SPEEDING_WARNING' WHEN fast_brake THEN 'UNSAFE_BRAKING_ALERT'
            WHEN risk_category = 'RISKY' THEN 'COACHING_RECOMMENDED' ELSE 'NO_ACTION' END AS action
FROM a
"""

TRIP_SUMMARY_SQL = f"""
WITH s AS ({SCORED_READINGS_SQL}),
g AS (SELECT trip_id, arg_min(device_id, timestamp) AS device_id, arg_min(customer_id, timestamp) AS customer_id,
             arg_min(policy_id, timestamp) AS policy_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
             (max(mileage_total) - min(mileage_total))::DOUBLE AS distance_miles, avg(vs) AS avg_speed,
             max(vs) AS max_speed, count(vs) AS nv, count(*) FILTER (WHERE vs IS NOT NULL AND is_speeding) AS ns,
             count(*) FILTER (WHERE is_hard_braking)::INT AS hard_braking_count,
             count(*) FILTER (WHERE acceleration_g > 0.4)::INT AS rapid_acceleration_count,
             count(*) FILTER (WHERE abs(steering_angle) > 45)::INT AS sharp_turn_count,
             count(*) FILTER (WHERE is_night_driving) AS night, count(is_night_driving) AS night_known,
             max(risk_score)::INT AS trip_risk_score, avg(risk_score) AS mean_risk
      FROM s GROUP BY trip_id)
SELECT trip_id, device_id, customer_id, policy_id, start_ts, end_ts,
       epoch(end_ts - start_ts) / 60.0 AS duration_minutes, distance_miles, avg_speed, max_speed,
       epoch(end_ts - start_ts) / 60.0 * CASE WHEN nv > 0 THEN ns::DOUBLE / nv ELSE 0.0 END AS speeding_minutes,
       hard_braking_count, rapid_acceleration_count, sharp_turn_count, night * 2 > night_known AS is_night_trip,
       dayofweek(start_ts) IN (0, 6) AS is_weekend_trip, trip_risk_score,
       (100 - floor(mean_risk))::INT AS trip_safety_score
FROM g
"""

DRIVER_SCORES_SQL = f"""
WITH t AS (SELECT * FROM ({TRIP_SUMMARY_SQL})
           WHERE start_ts >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND start_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
a AS (SELECT customer_id, policy_id, count(*) AS trips, sum(distance_miles) AS miles, sum(speeding_minutes) AS spd,
             sum(duration_minutes) AS dur, sum(hard_braking_count) AS hb, sum(rapid_acceleration_count) AS acc,
             sum(sharp_turn_count) AS turn,
             sum(CASE WHEN is_night_trip THEN distance_miles ELSE 0.0 END) AS night_miles
      FROM t GROUP BY ALL),
s AS (SELECT *,
        greatest(0, 100 - trunc(500 * CASE WHEN dur > 0 THEN spd / dur ELSE 0.0 END))::INT AS speeding_score,
        greatest(0, 100 - trunc(10 * CASE WHEN miles > 0 THEN hb * 100 / miles ELSE 0.0 END))::INT AS braking_score,
        greatest(0, 100 - trunc(10 * CASE WHEN miles > 0 THEN acc * 100 / miles ELSE 0.0 END))::INT
            AS acceleration_score,
        greatest(0, 100 - trunc(5 * CASE WHEN miles > 0 THEN turn * 100 / miles ELSE 0.0 END))::INT AS cornering_score,
        greatest(0, 100 - trunc(100 * CASE WHEN miles > 0 THEN night_miles / miles ELSE 0.0 END))::INT AS night_score,
        CASE WHEN miles < 500 THEN 90 WHEN miles < 1000 THEN 100 WHEN miles < 1500 THEN 95 WHEN miles < 2000 THEN 85
             ELSE 75 END AS mileage_score
      FROM a),
o AS (SELECT *, floor(0.25 * speeding_score + 0.20 * braking_score + 0.15 * acceleration_score
                      + 0.15 * cornering_score + 0.10 * night_score + 0.15 * mileage_score)::INT AS overall_score FROM s)
SELECT customer_id, policy_id, trips, miles, speeding_score, braking_score, acceleration_score, cornering_score,
       night_score, mileage_score, overall_score,
       CASE WHEN overall_score >= 90 THEN 'A+' WHEN overall_score >= 85 THEN 'A' WHEN overall_score >= 80 THEN 'B+'
            WHEN overall_score >= 75 THEN 'B' WHEN overall_score >= 70 THEN 'C+' WHEN overall_score >= 65 THEN 'C'
            ELSE 'D' END AS grade,
       CASE WHEN overall_score >= 90 THEN 0.75 WHEN overall_score >= 80 THEN 0.85 WHEN overall_score >= 70 THEN 0.95
            WHEN overall_score >= 60 THEN 1.00 WHEN overall_score >= 50 THEN 1.10 ELSE 1.20 END::DOUBLE AS multiplier
FROM o
"""

PAY_PER_MILE_SQL = f"""
WITH t AS (SELECT * FROM ({TRIP_SUMMARY_SQL})
           WHERE start_ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND start_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
a AS (SELECT customer_id, policy_id, sum(distance_miles) AS miles,
             sum(CASE WHEN is_night_trip THEN distance_miles ELSE 0.0 END) AS night_miles,
             avg(trip_safety_score) AS avg_safety FROM t GROUP BY ALL),
b AS (SELECT *, round((0.05 * miles * CASE WHEN avg_safety >= 90 THEN 0.8 WHEN avg_safety >= 80 THEN 0.9
                                           WHEN avg_safety >= 70 THEN 1.0 ELSE 1.15 END
                       + 0.02 * night_miles + 25 + 50)::DECIMAL(38,9), 2)::DOUBLE AS bill FROM a)
SELECT customer_id, policy_id, miles, night_miles, avg_safety, bill,
       round((1200.0 / 12 - bill)::DECIMAL(38,9), 2)::DOUBLE AS savings
FROM b
"""

TRIP_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id, timestamp) * FROM telematics_readings),
f AS (SELECT trip_id, min(timestamp) AS trip_start, arg_min(mileage_total, timestamp) AS m0 FROM d GROUP BY 1)
SELECT d.trip_id, d.timestamp, f.trip_start, epoch(d.timestamp - f.trip_start) / 60.0 AS minutes_elapsed,
       (d.mileage_total - f.m0)::INT AS miles_elapsed
FROM d JOIN f USING (trip_id)
"""

DRIVER_RANKINGS_SQL = f"""
WITH d AS ({DRIVER_SCORES_SQL}), {current_cte("policyholders", "customer_id")},
j AS (SELECT d.customer_id, d.policy_id, d.overall_score, upper(trim(h.state_code)) AS state_code
      FROM d LEFT JOIN cur_policyholders h USING (customer_id))
SELECT customer_id, policy_id, state_code, rank() OVER (ORDER BY overall_score DESC)::INT AS national_rank,
       rank() OVER (PARTITION BY state_code ORDER BY overall_score DESC)::INT AS state_rank,
       floor(100.0 * (rank() OVER (ORDER BY overall_score) - 1) / count(*) OVER ())::INT AS percentile
FROM j
"""

DRIVER_FEEDBACK_SQL = f"""
WITH t AS (SELECT * FROM ({TRIP_SUMMARY_SQL})
           WHERE start_ts >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND start_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
hb AS (SELECT customer_id, policy_id, sum(hard_braking_count) AS hb FROM t GROUP BY ALL),
d AS (SELECT d.*, hb.hb FROM ({DRIVER_SCORES_SQL}) d JOIN hb ON hb.customer_id IS NOT DISTINCT FROM d.customer_id
      AND hb.policy_id IS NOT DISTINCT FROM d.policy_id)
SELECT customer_id, policy_id,
       list_filter([CASE WHEN speeding_score >= 95 THEN 'SPEED_MASTER' END,
                    CASE WHEN braking_score >= 95 THEN 'SMOOTH_OPERATOR' END,
                    CASE WHEN overall_score >= 90 THEN 'GOLD_DRIVER' END, CASE WHEN trips >= 50 THEN 'ROAD_WARRIOR' END,
                    CASE WHEN coalesce(hb, 0) = 0 THEN 'BRAKE_CHAMPION' END], lambda x: x IS NOT NULL) AS badges,
       list_filter([CASE WHEN speeding_score < 70 THEN 'Reduce speeding - Focus on staying within speed limits' END,
                    CASE WHEN braking_score < 70 THEN 'Avoid hard braking - Increase following distance' END,
                    CASE WHEN acceleration_score < 70 THEN 'Smooth acceleration - Gradually increase speed' END,
                    CASE WHEN night_score < 70 THEN 'Limit night driving when possible' END],
                   lambda x: x IS NOT NULL) AS coaching
FROM d
"""

DRIVING_LIVE_SUMMARY_SQL = f"""
WITH s AS ({SCORED_READINGS_SQL}), a AS (SELECT s.*, x.premium_factor FROM s JOIN ({DRIVING_ALERTS_SQL}) x
                                         USING (trip_id, timestamp))
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, risk_category, count(*) AS readings,
       count(DISTINCT customer_id) AS drivers, avg(risk_score) AS avg_score, avg(vs) AS avg_speed,
       avg(premium_factor) AS avg_premium_factor, avg(epoch(arrival_timestamp - timestamp)) AS avg_latency_s,
       count(*) FILTER (WHERE is_speeding) AS speeding, count(*) FILTER (WHERE is_hard_braking) AS hard_braking
FROM a GROUP BY ALL
"""

FLEET_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM ({TRIP_SUMMARY_SQL})
           WHERE start_ts >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND start_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
{current_cte("policies", "policy_id")},
f AS (SELECT DISTINCT customer_id FROM cur_policies WHERE lower(trim(policy_type)) = 'commercial'
      AND customer_id IS NOT NULL),
ft AS (SELECT t.* FROM t JOIN f USING (customer_id)),
v AS (SELECT r.customer_id, count(DISTINCT r.vehicle_id) AS vehicles FROM telematics_readings r
      WHERE r.trip_id IN (SELECT trip_id FROM ft) GROUP BY 1),
d AS (SELECT customer_id, device_id, avg(trip_risk_score::DOUBLE) AS avg_risk FROM ft GROUP BY ALL),
dl AS (SELECT customer_id, list(struct_pack(device_id, avg_risk) ORDER BY avg_risk DESC, device_id) AS device_risk
       FROM d GROUP BY 1),
g AS (SELECT customer_id, count(DISTINCT device_id) AS devices, count(*) AS trips, sum(distance_miles) AS miles,
             avg(trip_safety_score::DOUBLE) AS avg_safety,
             sum(hard_braking_count + rapid_acceleration_count + sharp_turn_count) AS events,
             sum(speeding_minutes) / 60 AS speeding_hours, count(*) FILTER (WHERE trip_risk_score >= 80) AS high_risk_trips,
             count(*) FILTER (WHERE is_night_trip) AS night_trips FROM ft GROUP BY 1)
SELECT g.customer_id, devices, coalesce(vehicles, 0) AS vehicles, trips, miles, avg_safety, events, speeding_hours,
       high_risk_trips, night_trips, device_risk
FROM g LEFT JOIN v USING (customer_id) LEFT JOIN dl USING (customer_id)
"""
