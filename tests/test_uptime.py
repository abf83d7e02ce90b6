"""Cluster uptime from dirty events against a plain loop, and monthly costs that add up to it."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from actuaria.operators import operations as OP
from actuaria.plans import operations as plans
from actuaria.plans.book import Book


def plain_loop(events):
    """Walk through each cluster's events once, in order."""
    by_cluster = defaultdict(set)
    for e in events:
        if e["event_type"] in OP.LIFE_CYCLE:
            by_cluster[e["cluster_id"]].add((e["event_time"], OP.LIFE_CYCLE.index(e["event_type"]), e["num_workers"]))
    found = set()
    for cluster, steps in by_cluster.items():
        start = seen = None
        phase, workers = 0, 0
        for time, place, size in sorted(steps, key=lambda s: (s[0], s[1], s[2] is not None, s[2] or 0)):
            now, had, workers = place // 2, workers, workers if size is None else size
            lost_stop = now == 1 and phase == 2
            if start and (now == 0 or lost_stop or workers != had):
                found.add((cluster, start, seen if lost_stop else time, had))
                start = None
            if now and not start:
                start = time
            phase, seen = now, time
        if start:
            found.add((cluster, start, seen, workers))
    return {f for f in found if f[2] > f[1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uptime_equals_a_plain_loop(spark, data_root, folder):
    events = Book(spark, os.path.join(data_root, folder)).raw("cluster_events")
    assert {tuple(r) for r in OP.cluster_uptime(events).collect()} == plain_loop(events.collect())


def test_lost_events_and_unknown_sizes(spark):
    at = lambda hour: dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)
    events = [("a", 1, "STARTING", None), ("a", 2, "RUNNING", 3), ("a", 2, "RUNNING", 3), ("a", 30, "RESIZING", 5), ("a", 40, "STARTING", None),
              ("a", 50, "TERMINATED", 5), ("a", 51, "TERMINATING", 5), ("b", 1, "TERMINATED", 1), ("b", 3, "RUNNING", 0), ("b", 60, "RESIZING", 0)]
    frame = spark.createDataFrame([(c, at(h), e, n) for c, h, e, n in events],
                                  "cluster_id string, event_time timestamp, event_type string, num_workers int")
    assert {tuple(r) for r in OP.cluster_uptime(frame).collect()} == {
        ("a", at(1), at(2), 0), ("a", at(2), at(30), 3), ("a", at(40), at(50), 5), ("b", at(3), at(60), 0)}


def test_monthly_costs_add_up_to_uptime(spark, mid_base):
    costs, book = plans.usage_costs(spark, mid_base).cache(), Book(spark, mid_base)
    assert costs.count() == costs.select("month", "resource_type", "resource").distinct().count()
    total = lambda frame: {r[0]: round(r[1], 6) for r in frame.collect()}
    assert total(costs.where("resource_type = 'cluster'").groupBy("resource").agg(F.sum("hours"))) == total(
        plans.cluster_uptime_cost(spark, mid_base).groupBy("cluster_id").agg(F.sum("hours")))
    runs = OP.job_costs(book.raw("job_runs"))
    assert total(costs.where("resource_type = 'job'").groupBy("resource").agg(F.sum("hours"))) == total(runs.groupBy("job_name").agg(F.sum("hours")))
    assert costs.where("resource_type = 'cluster' and hours > 24 * 31").count() == 0
