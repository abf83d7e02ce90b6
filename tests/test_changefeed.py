"""Current state and snapshots of a change feed, on made-up change rows."""

import datetime as dt

from actuaria.sources.changefeed import current_state, distinct_changes, snapshot_at

SCHEMA = "policy_id string, premium int, _change_type string, _commit_version long, _commit_timestamp timestamp"


def ts(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


ROWS = [
    ("P1", 100, "insert", 1, ts(1)),
    ("P1", 100, "update_preimage", 3, ts(3)),
    ("P1", 120, "update_postimage", 3, ts(3)),
    ("P1", 120, "update_postimage", 3, ts(3)),  # replayed copy
    ("P2", 50, "insert", 2, ts(2)),
    ("P2", 50, "delete", 4, ts(4)),
    ("P3", 70, "update_postimage", 6, ts(6)),  # arrives before its insert in file order
    ("P3", 60, "insert", 5, ts(5)),
    ("P3", 70, "update_preimage", 6, ts(6)),
]


def test_current_state_keeps_latest_non_preimage_and_drops_deletes(spark):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["policy_id"]: r["premium"] for r in current_state(feed, "policy_id").collect()}
    assert got == {"P1": 120, "P3": 70}


def test_current_state_does_not_depend_on_partitioning(spark):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    a = sorted(current_state(feed.repartition(1), "policy_id").collect())
    b = sorted(current_state(feed.repartition(7), "policy_id").collect())
    assert a == b


def test_distinct_changes_removes_preimages_and_replays(spark):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    assert distinct_changes(feed, "policy_id").count() == 6


def test_snapshot_before_a_time(spark):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    snap = {r["policy_id"]: r["premium"] for r in snapshot_at(feed, "policy_id", "2024-01-04").collect()}
    assert snap == {"P1": 120, "P2": 50}
