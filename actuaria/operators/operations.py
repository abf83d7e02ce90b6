"""Job-run analytics: status, health, daily trend, compute cost and cost findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuaria.functions import rules as R
from actuaria.functions.dates import DEFAULT_AS_OF, as_of_ts
from actuaria.functions.joins import counts_below

# Price per node-hour of job compute.
NODE_HOUR_RATE = 0.55


def run_status(runs: DataFrame) -> DataFrame:
    lcs = F.col("life_cycle_state")
    rs = F.col("result_state")
    return runs.withColumn("status", R.first_match([
        (lcs.isin("PENDING", "RUNNING", "TERMINATING"), "RUNNING"),
        (rs == "SUCCESS", "SUCCESS"),
        (rs.isin("FAILED", "TIMEDOUT", "CANCELED") | (lcs == "INTERNAL_ERROR"), "FAILED")], "UNKNOWN"))


def job_run_stats(runs: DataFrame) -> DataFrame:
    minutes = F.col("duration_seconds") / 60
    return (run_status(runs).groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "SUCCESS").alias("successes"),
                 F.count_if(F.col("status") == "FAILED").alias("failures"),
                 F.avg(minutes).alias("avg_minutes"), F.min(minutes).alias("min_minutes"),
                 F.max(minutes).alias("max_minutes"))
            .withColumn("success_rate", 100.0 * F.col("successes") / F.col("runs"))
            .select("job_name", "runs", "successes", "failures", "success_rate", "avg_minutes", "min_minutes",
                    "max_minutes"))


def job_health(runs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    end = as_of_ts(as_of)
    st = run_status(runs)
    in_day = (F.col("start_time") >= end - F.expr("INTERVAL 24 HOURS")) & (F.col("start_time") < end)
    in_week = (F.col("start_time") >= end - F.expr("INTERVAL 7 DAYS")) & (F.col("start_time") < end)
    agg = (st.groupBy("job_name")
           .agg(F.max_by("status", F.struct("start_time", "run_id")).alias("latest_status"),
                F.count_if(in_day).alias("runs_24h"),
                F.count_if(in_week & (F.col("status") == "FAILED")).alias("failures_7d")))
    health = R.first_match([(F.col("latest_status") == "FAILED", "UNHEALTHY"),
                            (F.col("latest_status") == "RUNNING", "RUNNING"),
                            (F.col("latest_status") == "SUCCESS", "HEALTHY")], "UNKNOWN")
    return agg.select("job_name", "latest_status", health.alias("health"), "runs_24h", "failures_7d")


STATUSES = ["SUCCESS", "FAILED", "RUNNING", "UNKNOWN"]


def job_run_trend(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    end = as_of_ts(as_of)
    recent = run_status(runs).filter((F.col("start_time") >= end - F.expr(f"INTERVAL {int(days)} DAYS"))
                                     & (F.col("start_time") < end))
    pivot = recent.groupBy(F.to_date("start_time").alias("day")).pivot("status", STATUSES).agg(F.count(F.lit(1)))
    return pivot.select("day", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s.lower()) for s in STATUSES])


def job_costs(runs: DataFrame) -> DataFrame:
    hours = F.col("duration_seconds") / 3600
    return (run_status(runs).filter(F.col("duration_seconds").isNotNull())
            .select("run_id", "job_name", F.substring_index("job_name", "_", 1).alias("layer"), "status",
                    hours.alias("hours"),
                    (hours * (F.col("num_workers") + 1) * NODE_HOUR_RATE).alias("cost"),
                    "num_workers", "start_time", "cluster_id"))


def cost_summary(costs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    end = as_of_ts(as_of)
    recent = costs.filter((F.col("start_time") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("start_time") < end))
    aggs = [F.count(F.lit(1)).alias("runs"), F.sum("hours").alias("hours"), F.sum("cost").alias("cost")]
    per = recent.groupBy("layer").agg(*aggs)
    total = recent.agg(*aggs).withColumn("layer", F.lit("ALL"))
    return (per.unionByName(total)
            .withColumn("monthly_cost", F.col("cost") * 30 / days)
            .withColumn("savings_estimate", 0.2 * F.col("monthly_cost")))


def interpolated_quantile(df: DataFrame, value: str, share: float) -> DataFrame:
    """One row with the exact quantile of a column, interpolated between the two nearest values.

    Rows are counted for each distinct value and ranked by bounded running sums, so no task
    holds all values.  NULLs are ignored; without any value the quantile is NULL.
    """
    ranked = counts_below(df, [], value)
    place = (F.col("total") - 1) * F.lit(share)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("at")), F.col(value)))

    ends = ranked.agg(value_at(F.floor(place)).alias("low"), value_at(F.ceil(place)).alias("high"),
                      F.max(place).alias("place"))
    part = F.col("place") - F.floor("place")
    return ends.select((F.col("low") + (F.col("high") - F.col("low")) * part).alias("quantile"))


def cost_recommendations(costs: DataFrame) -> DataFrame:
    long_run = F.lit(interpolated_quantile(costs, "hours", 0.9).first()["quantile"]).cast("double")
    issues = [
        ("High", "Failed Jobs Wasting Resources", F.col("status") == "FAILED", 1.0),
        ("Medium", "Long-Running Jobs", F.col("hours") > long_run, 0.25),
        ("Low", "Short Runs", F.col("hours") * 60 < 10, None),
        ("Low", "Oversized Clusters", F.col("num_workers") > 10, None),
    ]
    tagged = costs.select("cost", F.explode(F.filter(F.array(*[
        F.when(R.is_true(cond), F.struct(F.lit(p).alias("priority"), F.lit(i).alias("issue"),
                                         F.lit(share).cast("double").alias("share")))
        for p, i, cond, share in issues]), lambda x: x.isNotNull())).alias("m"))
    return (tagged.groupBy(F.col("m.priority").alias("priority"), F.col("m.issue").alias("issue"))
            .agg(F.count(F.lit(1)).alias("runs_affected"), F.first("m.share").alias("_share"),
                 F.sum("cost").alias("_cost"))
            .select(F.lit("Jobs").alias("category"), "priority", "issue", "runs_affected",
                    (F.col("_share") * F.col("_cost")).alias("potential_savings")))


# Events in the order in which a cluster passes them; at one moment, a stop comes before a start.
LIFE_CYCLE = ["TERMINATING", "TERMINATED", "CREATING", "STARTING", "RUNNING", "RESIZING"]
STOPPED, STARTED, RUNS = 0, 1, 2


def cluster_uptime(events: DataFrame) -> DataFrame:
    """Stretches of time in which a cluster was up with one number of workers.

    ``events`` has cluster_id, event_time, event_type and num_workers; events sent twice count once.  The first
    event of a start opens a stretch, the first of a stop ends it, and a new number of workers begins another.  A
    cluster that starts again without a stop in between, or never stops, counts as up until its last event before.
    An unknown number of workers is the last known one, or 0.

    A busy cluster is split by day: only its state at the end of each day is passed on to later days.
    """
    key, order = ["cluster_id", "day"], ["event_time", "place"]
    place = F.array_position(F.lit(LIFE_CYCLE), F.col("event_type")).cast("int")
    events = (events.select("cluster_id", "event_time", place.alias("place"), "num_workers").where("place > 0 and event_time is not null")
              .distinct().withColumn("day", F.to_date("event_time"))
              .withColumn("phase", F.when(F.col("place") <= 2, STOPPED).when(F.col("place") <= 4, STARTED).otherwise(RUNS)))
    by_day, within = Window.partitionBy("cluster_id").orderBy("day"), Window.partitionBy(*key).orderBy(*order, "num_workers")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    day_ends = events.groupBy(*key).agg(F.max(F.struct(*order, "phase")).alias("last"), F.max(
        F.when(F.col("num_workers").isNotNull(), F.struct(*order, "num_workers"))).alias("sized"))
    day_ends = day_ends.select(*key, F.lag("last").over(by_day).alias("last"), F.last("sized.num_workers", True).over(earlier).alias("size"),
                               F.max("last.event_time").over(Window.partitionBy("cluster_id")).alias("last_seen"))
    steps = (events.join(day_ends, key)
             .withColumn("was", F.coalesce(F.lag("phase").over(within), "last.phase", F.lit(STOPPED)))
             .withColumn("seen", F.coalesce(F.lag("event_time").over(within), "last.event_time"))
             .withColumn("workers", F.coalesce(F.last("num_workers", True).over(within), "size", F.lit(0)))
             .withColumn("had", F.coalesce(F.lag("workers").over(within), "size", F.lit(0))))
    lost_stop = (F.col("phase") == STARTED) & (F.col("was") == RUNS)
    up, was_up = F.col("phase") > STOPPED, F.col("was") > STOPPED
    # Each change ends the stretch before it: at its own time, or when the cluster was last seen if the stop was lost.
    changes = (steps.where((up != was_up) | (up & ((F.col("workers") != F.col("had")) | lost_stop)))
               .withColumn("ends", F.when(lost_stop, F.col("seen")).otherwise(F.col("event_time"))))
    first_ends = changes.groupBy(*key).agg(F.min_by("ends", F.struct(*order)).alias("ends"))
    first_ends = first_ends.select(*key, F.lead("ends").over(by_day).alias("later"))
    end = F.coalesce(F.lead("ends").over(within), "later", "last_seen")
    return (changes.join(first_ends, key).withColumn("end_time", end).where(up & (F.col("end_time") > F.col("event_time")))
            .select("cluster_id", F.col("event_time").alias("start_time"), "end_time", F.col("workers").alias("num_workers")))


def _hours(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def cluster_uptime_cost(events: DataFrame, rate: float = NODE_HOUR_RATE) -> DataFrame:
    """The uptime of every cluster with its hours, and its cost at one rate for each worker and the head node."""
    hours = _hours("start_time", "end_time")
    return cluster_uptime(events).select("cluster_id", "start_time", "end_time", hours.alias("hours"), "num_workers",
                                         (hours * (F.col("num_workers") + 1) * rate).alias("cost"))


def usage_costs(costs: DataFrame, uptime: DataFrame) -> DataFrame:
    """Hours and cost per month of every job (from `job_costs`) and every cluster (from `cluster_uptime`).

    A cluster's uptime is cut at month ends.  An hour costs 0.30 for each worker's machine and 0.50 for each node's
    platform use.  The two kinds of rows are views of partly the same machines, so they aren't to be added up.
    """
    month = lambda time: F.to_date(F.date_trunc("month", time))
    jobs = costs.groupBy(month("start_time").alias("month"), F.lit("job").alias("resource_type"), F.col("job_name").alias("resource")).agg(
        F.sum("hours").alias("hours"), F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"))
    cut = (uptime.withColumn("month", F.explode(F.sequence(month("start_time"), month("end_time"), F.expr("INTERVAL 1 MONTH"))))
           .withColumn("begins", F.greatest("start_time", F.col("month").cast("timestamp")))
           .withColumn("ends", F.least("end_time", F.add_months("month", 1).cast("timestamp"))).where("ends > begins"))
    price = 0.30 * F.col("num_workers") + 0.50 * (F.col("num_workers") + 1)
    clusters = cut.groupBy("month", F.lit("cluster").alias("resource_type"), F.col("cluster_id").alias("resource")).agg(
        F.sum(_hours("begins", "ends")).alias("hours"), F.sum(_hours("begins", "ends") * price).alias("cost"))
    return jobs.unionByName(clusters)


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Count, min, max, mean and total per metric name of a long (metric_name, value) frame."""
    return (metrics.filter(F.col("value").isNotNull()).groupBy("metric_name")
            .agg(F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.avg("value").alias("mean"), F.sum("value").alias("total")))


def runtime_metrics(runs: DataFrame, access_log: DataFrame) -> DataFrame:
    """Runtime metrics as a long frame: job durations and sizes, data-access latency and volume."""
    jobs = runs.select(F.explode(F.array(
        F.struct(F.lit("job_duration_seconds").alias("metric_name"), F.col("duration_seconds").alias("value")),
        F.struct(F.lit("job_workers").alias("metric_name"), F.col("num_workers").cast("double").alias("value")))).alias("m"))
    access = access_log.select(F.explode(F.array(
        F.struct(F.lit("access_execution_ms").alias("metric_name"), F.col("execution_time_ms").cast("double").alias("value")),
        F.struct(F.lit("access_record_count").alias("metric_name"), F.col("record_count").cast("double").alias("value")))).alias("m"))
    return jobs.unionByName(access).select("m.*")
