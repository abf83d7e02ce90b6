"""Daily claim series, seasonal baselines and a seasonal-mean forecast.

The daily series has at most one row per (day, claim type), so the trailing
means run over a small, bounded frame per claim type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R

from actuaria.functions.dates import DEFAULT_AS_OF, as_of_date


def daily_claim_series(claims: DataFrame) -> DataFrame:
    base = claims.filter(F.col("report_date").isNotNull() & F.col("claim_type").isNotNull())
    daily = (base.groupBy(F.to_date("report_date").alias("report_day"), "claim_type")
             .agg(F.count(F.lit(1)).alias("claim_count"),
                  F.coalesce(F.sum("claimed_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_claimed"),
                  F.avg(F.col("claimed_amount").cast("double")).alias("avg_claimed")))
    w = Window.partitionBy("claim_type").orderBy("report_day")
    day = F.col("report_day")
    return (daily.withColumn("day_of_week", F.dayofweek(day))
            .withColumn("month", F.month(day))
            .withColumn("is_weekend", F.dayofweek(day).isin(1, 7))
            .withColumn("is_month_end", F.datediff(F.last_day(day), day) < 5)
            .withColumn("ma7", F.avg(F.col("claim_count").cast("double")).over(w.rowsBetween(-6, 0)))
            .withColumn("ma30", F.avg(F.col("claim_count").cast("double")).over(w.rowsBetween(-29, 0)))
            .withColumn("trend", F.col("claim_count") - F.col("ma30")))


def seasonal_baselines(series: DataFrame) -> DataFrame:
    def grain(name, bucket):
        return (series.groupBy("claim_type", bucket.alias("bucket"))
                .agg(F.avg(F.col("claim_count").cast("double")).alias("avg_count"),
                     F.stddev_samp(F.col("claim_count").cast("double")).alias("std_count"),
                     (F.sum(F.col("total_claimed").cast("double")) / F.sum("claim_count")).alias("avg_amount"),
                     F.avg("trend").alias("avg_trend"))
                .withColumn("grain", F.lit(name)))
    parts = grain("all", F.lit(0)).unionByName(grain("weekday", F.col("day_of_week"))) \
        .unionByName(grain("month", F.col("month")))
    overall = parts.filter(F.col("grain") == "all").select("claim_type", F.col("avg_count").alias("_type_avg"))
    return (parts.join(overall, "claim_type", "left")
            .withColumn("factor", F.col("avg_count") / F.col("_type_avg"))
            .select("claim_type", "grain", F.col("bucket").cast("int").alias("bucket"), "avg_count", "std_count",
                    "avg_amount", "avg_trend", "factor"))


def _expected(baselines: DataFrame, start: Column, days: int) -> DataFrame:
    """Unrounded forecast of each of ``days`` days from ``start`` on: seasonal mean with weekday and month factors plus trend."""
    allrows = baselines.filter(F.col("grain") == "all").select(
        "claim_type", "avg_count", "std_count", "avg_amount", "avg_trend")
    wd = baselines.filter(F.col("grain") == "weekday").select(
        "claim_type", F.col("bucket").alias("_wd"), F.col("factor").alias("_wf"))
    mo = baselines.filter(F.col("grain") == "month").select(
        "claim_type", F.col("bucket").alias("_mo"), F.col("factor").alias("_mf"))
    grid = (allrows.withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .withColumn("forecast_date", F.date_add(start, F.col("days_ahead")))
            .withColumn("_wd", F.dayofweek("forecast_date"))
            .withColumn("_mo", F.month("forecast_date")))
    # baselines hold at most 20 rows per claim type
    df = grid.join(wd, ["claim_type", "_wd"], "left").join(mo, ["claim_type", "_mo"], "left")
    pred = F.greatest(F.lit(0.0), F.col("avg_count") * F.coalesce("_wf", F.lit(1.0)) * F.coalesce("_mf", F.lit(1.0))
                      + F.col("avg_trend") * F.col("days_ahead") / 30)
    band = 1.96 * F.coalesce(F.col("std_count"), F.lit(0.0))
    return df.withColumn("_p", pred).select(
        "forecast_date", "claim_type", F.col("days_ahead").cast("int").alias("days_ahead"), F.col("_p").alias("predicted"),
        F.greatest(F.lit(0.0), F.col("_p") - band).alias("lower"), (F.col("_p") + band).alias("upper"),
        (F.col("_p") * F.col("avg_amount")).alias("predicted_amount"))


def forecast_claims(baselines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per claim type and horizon h: the expected count and amount with a band, rounded to cents."""
    expected = _expected(baselines, as_of_date(as_of), days)
    return expected.select("forecast_date", "claim_type", "days_ahead", *(
        R.round_half_up(F.col(c), 2).alias(c) for c in ("predicted", "lower", "upper", "predicted_amount")))


def backtest_forecast(series: DataFrame, first: str, last: str, every_days: int = 7, days: int = 90) -> DataFrame:
    """How well forecasts made in the past fit: errors and band coverage per claim type and 30 days ahead.

    A forecast is made at every origin from ``first`` to ``last``, from the days before it alone.  All origins are
    forecast together: each day of the series is passed on to the later origins, and origin and type are one key.
    """
    origins = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr(f"INTERVAL {int(every_days)} DAYS"))
    known = (series.withColumn("origin", F.explode(F.filter(origins, lambda origin: origin > F.col("report_day"))))
             .withColumn("claim_type", F.struct("origin", "claim_type")))
    forecast = _expected(seasonal_baselines(known), F.col("claim_type.origin"), days).withColumn("claim_type", F.col("claim_type.claim_type"))
    actual = series.select(F.col("report_day").alias("forecast_date"), "claim_type", "claim_count")
    pairs = (forecast.join(actual, ["forecast_date", "claim_type"], "left")
             .withColumn("actual", F.coalesce("claim_count", F.lit(0)).cast("double"))
             .withColumn("error", F.abs(F.col("predicted") - F.col("actual"))))
    covered = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    return (pairs.groupBy("claim_type", (F.floor(F.col("days_ahead") / 30) + 1).cast("int").alias("horizon_month"))
            .agg(F.count("*").alias("forecasts"), F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"),
                 F.avg("error").alias("mae"), F.try_divide(F.sum("error"), F.sum("actual")).alias("wape"), F.avg(covered).alias("coverage")))


def forecast_totals(forecast: DataFrame) -> DataFrame:
    totals = (forecast.groupBy("forecast_date", "days_ahead")
              .agg(*[R.round_half_up(F.sum(c), 2).alias(c) for c in ["predicted", "lower", "upper", "predicted_amount"]])
              .withColumn("claim_type", F.lit("ALL_TYPES")))
    return forecast.unionByName(totals)


def forecast_outlook(forecast: DataFrame, days: int = 30) -> DataFrame:
    kept = forecast.filter((F.col("claim_type") != "ALL_TYPES") & (F.col("days_ahead") <= days))
    return (kept.groupBy("claim_type")
            .agg(F.count(F.lit(1)).alias("dates"),
                 F.sum("predicted").alias("predicted_total"), F.sum("lower").alias("lower_total"),
                 F.sum("upper").alias("upper_total"), F.sum("predicted_amount").alias("amount_total")))
