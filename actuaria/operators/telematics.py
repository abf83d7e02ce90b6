"""Telematics: per-reading risk, alerts, trip progress and summaries, usage-based scores.

Readings are keyed by trip; every aggregate here groups by trip_id (bounded
size) or by driver, never by the fleet customer alone, so a customer that
owns a large share of readings spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_ts, is_weekend

# Speed limits by road type (mph); other road types use the default.
SPEED_LIMITS = {"HIGHWAY": 70, "URBAN": 35, "RESIDENTIAL": 25}
DEFAULT_LIMIT = 55
BAD_WEATHER = ["RAIN", "SNOW", "FOG", "ICE"]
RISK_CUTS = [(80, "DANGEROUS"), (60, "RISKY"), (40, "MODERATE"), (20, "CAUTIOUS")]
PREMIUM_FACTORS = {"SAFE": 0.85, "CAUTIOUS": 0.95, "MODERATE": 1.00, "RISKY": 1.15, "DANGEROUS": 1.30}


def valid_speed(col: F.Column) -> F.Column:
    """Speed in mph, NULL when outside 0-200 (sensor faults)."""
    return F.when(col.between(0, 200), col)


def score_readings(readings: DataFrame) -> DataFrame:
    """Risk points, 0-100 risk score, category and speeding / braking flags per reading."""
    speed = valid_speed(F.col("speed_mph"))
    limit = R.first_match([(F.col("road_type") == k, v) for k, v in SPEED_LIMITS.items()], DEFAULT_LIMIT)
    df = readings.withColumn("valid_speed", speed).withColumn("speed_limit", limit) \
        .withColumn("excess", F.col("valid_speed") - F.col("speed_limit"))
    excess = F.col("excess")
    brake = F.col("braking_force_g")
    accel = F.col("acceleration_g")
    steer = F.abs(F.col("steering_angle"))
    rpm = F.col("engine_rpm")
    vs = F.col("valid_speed")
    pts = (R.ladder_gt(excess, [(30, 5), (20, 4), (15, 3), (10, 2), (5, 1)], 0)
           + R.ladder_lt(brake, [(-1, 5), (-0.8, 4), (-0.6, 3), (-0.5, 2)], 0)
           + R.ladder_gt(accel, [(0.8, 5), (0.6, 4), (0.5, 3), (0.4, 2)], 0)
           + R.ladder_gt(steer, [(90, 5), (70, 3), (45, 2)], 0)
           + R.ladder_gt(rpm, [(7000, 4), (6000, 3), (5000, 2)], 0)
           + F.when(R.is_true(F.col("is_night_driving")), F.when(R.is_true(vs > 60), 3).otherwise(1)).otherwise(0)
           + F.when(F.col("weather_condition").isin(*BAD_WEATHER),
                    F.when(R.is_true(vs > 50), 4).otherwise(2)).otherwise(0))
    return (df.withColumn("risk_points", pts.cast("int"))
            .withColumn("risk_score", R.score_pct(F.col("risk_points"), 28))
            .withColumn("risk_category", R.ladder_ge(F.col("risk_score"), RISK_CUTS, "SAFE"))
            .withColumn("is_speeding", R.is_true(vs > F.col("speed_limit")))
            .withColumn("is_hard_braking", R.is_true(brake < -0.5)))


def driving_alerts(scored: DataFrame) -> DataFrame:
    """Alert flag, premium factor and driver action per scored reading."""
    cat = F.col("risk_category")
    fast_brake = R.is_true((F.col("braking_force_g") < -0.5) & (F.col("valid_speed") > 60))
    factor = R.first_match([(cat == k, v) for k, v in PREMIUM_FACTORS.items()], None)
    return (scored.withColumn("hard_brake_fast", fast_brake)
            .withColumn("is_alert", cat.isin("RISKY", "DANGEROUS") | R.is_true(F.col("excess") > 20) | fast_brake)
            .withColumn("premium_factor", factor.cast("double"))
            .withColumn("action", R.first_match([
                (cat == "DANGEROUS", "IMMEDIATE_ALERT_DRIVER"),
                (R.is_true(F.col("excess") > 25), "SPEEDING_WARNING"),
                (fast_brake, "UNSAFE_BRAKING_ALERT"),
                (cat == "RISKY", "COACHING_RECOMMENDED")], "NO_ACTION")))


def trip_progress(readings: DataFrame) -> DataFrame:
    """Minutes and miles since the first reading of each trip (window per trip)."""
    w = Window.partitionBy("trip_id")
    first = F.min_by(F.struct("timestamp", "mileage_total"), F.col("timestamp")).over(w)
    return (readings.withColumn("_first", first)
            .select("trip_id", "timestamp", F.col("_first.timestamp").alias("trip_start"),
                    ((F.unix_micros("timestamp") - F.unix_micros(F.col("_first.timestamp"))) / 60e6)
                    .alias("minutes_elapsed"),
                    (F.col("mileage_total") - F.col("_first.mileage_total")).cast("int").alias("miles_elapsed")))


def trip_summary(scored: DataFrame) -> DataFrame:
    """One row per trip from scored readings."""
    first = F.min_by(F.struct("device_id", "customer_id", "policy_id", "vehicle_id"), F.col("timestamp"))
    vs = F.col("valid_speed")
    agg = (scored.groupBy("trip_id")
           .agg(first.alias("_first"),
                F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                (F.max("mileage_total") - F.min("mileage_total")).cast("double").alias("distance_miles"),
                F.avg(vs).alias("avg_speed"), F.max(vs).alias("max_speed"),
                F.count(vs).alias("_valid"),
                F.count_if(vs.isNotNull() & F.col("is_speeding")).alias("_speeding"),
                F.count_if(F.col("is_hard_braking")).cast("int").alias("hard_braking_count"),
                F.count_if(R.is_true(F.col("acceleration_g") > 0.4)).cast("int").alias("rapid_acceleration_count"),
                F.count_if(R.is_true(F.abs(F.col("steering_angle")) > 45)).cast("int").alias("sharp_turn_count"),
                F.count_if(R.is_true(F.col("is_night_driving"))).alias("_night"),
                F.count("is_night_driving").alias("_night_known"),
                F.max("risk_score").cast("int").alias("trip_risk_score"),
                F.avg("risk_score").alias("_mean_risk")))
    duration = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 60e6
    return agg.select(
        "trip_id", F.col("_first.device_id").alias("device_id"), F.col("_first.customer_id").alias("customer_id"),
        F.col("_first.policy_id").alias("policy_id"), F.col("_first.vehicle_id").alias("vehicle_id"),
        "start_ts", "end_ts", duration.alias("duration_minutes"), "distance_miles", "avg_speed", "max_speed",
        (duration * F.when(F.col("_valid") > 0, F.col("_speeding") / F.col("_valid")).otherwise(0.0))
        .alias("speeding_minutes"),
        "hard_braking_count", "rapid_acceleration_count", "sharp_turn_count",
        (F.col("_night") * 2 > F.col("_night_known")).alias("is_night_trip"),
        is_weekend(F.col("start_ts")).alias("is_weekend_trip"),
        "trip_risk_score", (100 - F.floor(F.col("_mean_risk"))).cast("int").alias("trip_safety_score"))


SCORE_WEIGHTS = {"speeding_score": 0.25, "braking_score": 0.20, "acceleration_score": 0.15,
                 "cornering_score": 0.15, "night_score": 0.10, "mileage_score": 0.15}
GRADES = [(90, "A+"), (85, "A"), (80, "B+"), (75, "B"), (70, "C+"), (65, "C")]
MULTIPLIERS = [(90, 0.75), (80, 0.85), (70, 0.95), (60, 1.00), (50, 1.10)]


def _part(x: F.Column) -> F.Column:
    """max(0, 100 - trunc(x))."""
    return F.greatest(F.lit(0), 100 - x.cast("long")).cast("int")


def trips_in_period(trips: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    end = as_of_ts(as_of)
    return trips.filter((F.col("start_ts") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("start_ts") < end))


def _per100(c: str) -> F.Column:
    """Events per 100 miles (0 without miles)."""
    return R.safe_div(F.col(c) * 100, F.col("miles"), 0.0)


def driver_scores(trips: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Usage-based score per (customer, policy) over the trips of the period."""
    t = trips_in_period(trips, as_of, days)
    agg = (t.groupBy("customer_id", "policy_id")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.sum("distance_miles").alias("miles"),
                F.sum("speeding_minutes").alias("_spd"), F.sum("duration_minutes").alias("_dur"),
                F.sum("hard_braking_count").alias("hard_brakes"),
                F.sum("rapid_acceleration_count").alias("_acc"),
                F.sum("sharp_turn_count").alias("_turn"),
                F.sum(F.when(F.col("is_night_trip"), F.col("distance_miles")).otherwise(0.0)).alias("_night_miles")))
    miles = F.col("miles")
    df = (agg.withColumn("speeding_score", _part(500 * R.safe_div(F.col("_spd"), F.col("_dur"), 0.0)))
          .withColumn("braking_score", _part(10 * _per100("hard_brakes")))
          .withColumn("acceleration_score", _part(10 * _per100("_acc")))
          .withColumn("cornering_score", _part(5 * _per100("_turn")))
          .withColumn("night_score", _part(100 * R.safe_div(F.col("_night_miles"), miles, 0.0)))
          .withColumn("mileage_score", R.ladder_lt(miles * 30 / days, [(500, 90), (1000, 100), (1500, 95),
                                                                      (2000, 85)], 75).cast("int")))
    # weights as DECIMAL literals keep the weighted sum exact before truncation
    overall = None
    for col, weight in SCORE_WEIGHTS.items():
        term = F.lit(weight).cast("decimal(3,2)") * F.col(col)
        overall = term if overall is None else overall + term
    return (df.withColumn("overall_score", F.floor(overall).cast("int"))
            .withColumn("grade", R.ladder_ge(F.col("overall_score"), GRADES, "D"))
            .withColumn("multiplier", R.ladder_ge(F.col("overall_score"), MULTIPLIERS, 1.20).cast("double"))
            .withColumn("night_miles", F.col("_night_miles")))


COACHING = [
    ("speeding_score", "Reduce speeding - Focus on staying within speed limits"),
    ("braking_score", "Avoid hard braking - Increase following distance"),
    ("acceleration_score", "Smooth acceleration - Gradually increase speed"),
    ("night_score", "Limit night driving when possible"),
]


def driver_feedback(scores: DataFrame) -> DataFrame:
    """Badges and coaching tips per scored driver."""
    badges = F.filter(F.array(
        F.when(F.col("speeding_score") >= 95, F.lit("SPEED_MASTER")),
        F.when(F.col("braking_score") >= 95, F.lit("SMOOTH_OPERATOR")),
        F.when(F.col("overall_score") >= 90, F.lit("GOLD_DRIVER")),
        F.when(F.col("trips") >= 50, F.lit("ROAD_WARRIOR")),
        F.when(F.coalesce(F.col("hard_brakes"), F.lit(0)) == 0, F.lit("BRAKE_CHAMPION"))), lambda x: x.isNotNull())
    coaching = F.filter(F.array(*[F.when(F.col(c) < 70, F.lit(tip)) for c, tip in COACHING]),
                        lambda x: x.isNotNull())
    return scores.select("customer_id", "policy_id", badges.alias("badges"), coaching.alias("coaching"))


def pay_per_mile(trips: DataFrame, month_start: str = "2024-12-01", as_of=DEFAULT_AS_OF,
                 base_premium: float = 1200.0) -> DataFrame:
    """Month-to-date bill: per-mile rate by safety, night surcharge and fixed fees."""
    start = F.to_timestamp(F.lit(month_start + " 00:00:00"))
    end = F.least(F.add_months(F.lit(month_start).cast("date"), 1).cast("timestamp"), as_of_ts(as_of))
    t = trips.filter((F.col("start_ts") >= start) & (F.col("start_ts") < end))
    agg = (t.groupBy("customer_id", "policy_id")
           .agg(F.sum("distance_miles").alias("miles"),
                F.sum(F.when(F.col("is_night_trip"), F.col("distance_miles")).otherwise(0.0)).alias("night_miles"),
                F.avg("trip_safety_score").alias("avg_safety")))
    factor = R.ladder_ge(F.col("avg_safety"), [(90, 0.8), (80, 0.9), (70, 1.0)], 1.15)
    bill = R.round_half_up(0.05 * F.col("miles") * factor + 0.02 * F.col("night_miles") + 25 + 50, 2)
    return (agg.withColumn("bill", bill)
            .withColumn("savings", R.round_half_up(F.lit(base_premium / 12) - F.col("bill"), 2)))


def fleet_summary(trips: DataFrame, readings: DataFrame, policies: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """Per commercial fleet customer: 30-day totals and a per-device risk list."""
    fleets = (policies.filter(F.lower(F.trim(F.col("policy_type"))) == "commercial")
              .select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    t = trips_in_period(trips, as_of, days).join(fleets, "customer_id", "left_semi")
    vehicles = (readings.join(t.select("trip_id", "customer_id").withColumnRenamed("customer_id", "_c"),
                              "trip_id", "left_semi")
                .groupBy("customer_id").agg(F.count_distinct("vehicle_id").alias("vehicles")))
    per_device = (t.groupBy("customer_id", "device_id")
                  .agg(F.avg(F.col("trip_risk_score").cast("double")).alias("avg_risk")))
    device_list = (per_device.groupBy("customer_id")
                   .agg(F.sort_array(F.collect_list(F.struct((-F.col("avg_risk")).alias("k"), "device_id", "avg_risk")))
                        .alias("_dl"))
                   .select("customer_id", F.transform("_dl", lambda x: F.struct(
                       x["device_id"].alias("device_id"), x["avg_risk"].alias("avg_risk"))).alias("device_risk")))
    totals = (t.groupBy("customer_id")
              .agg(F.count_distinct("device_id").alias("devices"),
                   F.count(F.lit(1)).alias("trips"),
                   F.sum("distance_miles").alias("miles"),
                   F.avg(F.col("trip_safety_score").cast("double")).alias("avg_safety"),
                   F.sum(F.col("hard_braking_count") + F.col("rapid_acceleration_count") + F.col("sharp_turn_count"))
                   .cast("bigint").alias("events"),
                   (F.sum("speeding_minutes") / 60).alias("speeding_hours"),
                   F.count_if(F.col("trip_risk_score") >= 80).alias("high_risk_trips"),
                   F.count_if(F.col("is_night_trip")).alias("night_trips")))
    return (totals.join(vehicles, "customer_id", "left").join(device_list, "customer_id", "left")
            .select("customer_id", "devices", F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
                    "trips", "miles", "avg_safety", "events", "speeding_hours", "high_risk_trips", "night_trips",
                    "device_risk"))


def driver_rankings(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """National and state rank and percentile by overall score.

    Scores are integers 0-100, so ranks come from counts per score (at most
    101 rows nationally, 101 per state) joined back, not from a global sort.
    """
    st = customers.select("customer_id", F.upper(F.trim(F.col("state_code"))).alias("state_code"))
    df = scores.join(st, "customer_id", "left")
    nat = df.groupBy("overall_score").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy()
    w_desc = Window.orderBy(F.col("overall_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    w_asc = Window.orderBy(F.col("overall_score").asc()).rowsBetween(Window.unboundedPreceding, -1)
    nat = (nat.withColumn("_higher", F.coalesce(F.sum("_n").over(w_desc), F.lit(0)))
           .withColumn("_lower", F.coalesce(F.sum("_n").over(w_asc), F.lit(0)))
           .withColumn("_total", F.sum("_n").over(w_all))
           .select("overall_score", (F.col("_higher") + 1).cast("int").alias("national_rank"),
                   F.floor(100 * F.col("_lower") / F.col("_total")).cast("int").alias("percentile")))
    per_state = df.groupBy("state_code", "overall_score").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy("state_code").orderBy(F.col("overall_score").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_state = per_state.withColumn("state_rank", (F.coalesce(F.sum("_n").over(ws), F.lit(0)) + 1).cast("int")) \
        .select(F.col("state_code").alias("_s"), F.col("overall_score").alias("_o"), "state_rank")
    out = (df.join(F.broadcast(nat), "overall_score", "left")
           .join(per_state, F.col("state_code").eqNullSafe(F.col("_s")) & (F.col("overall_score") == F.col("_o")),
                 "left"))
    return out.select("customer_id", "policy_id", "state_code", "national_rank", "state_rank", "percentile")


def driving_live_summary(alerts: DataFrame) -> DataFrame:
    """Per 5-minute event-time window and risk category."""
    latency = (F.unix_micros("arrival_timestamp") - F.unix_micros("timestamp")) / 1e6
    return (alerts.withColumn("window_start", F.window("timestamp", "5 minutes").start)
            .groupBy("window_start", "risk_category")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("customer_id").alias("drivers"),
                 F.avg("risk_score").alias("avg_score"),
                 F.avg("valid_speed").alias("avg_speed"),
                 F.avg("premium_factor").alias("avg_premium_factor"),
                 F.avg(latency).alias("avg_latency_s"),
                 F.count_if(F.col("is_speeding")).alias("speeding"),
                 F.count_if(F.col("is_hard_braking")).alias("hard_braking")))
