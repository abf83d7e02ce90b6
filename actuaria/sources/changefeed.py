"""Change-feed handling: exact-repeat removal, current state, snapshots.

A change feed holds insert, update_preimage, update_postimage and delete rows
with a commit version.  The current state of a key is its highest-version row
that is not a pre-image; a delete at that version removes the key.  Rows can be
replayed, so repeats of one (key, change type, version) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLS = ("_change_type", "_commit_version", "_commit_timestamp")


def distinct_changes(feed: DataFrame, key: str) -> DataFrame:
    """Drop pre-images and keep one row per (key, version, change type)."""
    return (feed.filter(F.col("_change_type") != "update_preimage")
            .dropDuplicates([key, "_commit_version", "_change_type"]))


def latest_changes(feed: DataFrame, key: str, before: Column | None = None) -> DataFrame:
    """The highest-version non-pre-image change of each key (delete rows included).

    Expressed as ``row_number() = 1`` per key: Catalyst prunes unused columns
    through the window down to the Parquet scan, and Spark applies the
    per-key limit within each partition before the shuffle.  Replayed copies
    of a change are interchangeable; ties are broken by ingestion time where
    the feed has one, so the choice is deterministic.
    """
    rows = feed.filter(F.col("_change_type") != "update_preimage")
    if before is not None:
        rows = rows.filter(before)
    order = [F.col("_commit_version").desc()]
    if "ingestion_timestamp" in feed.columns:
        order.append(F.col("ingestion_timestamp").asc())
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_state(feed: DataFrame, key: str) -> DataFrame:
    """Current rows of a change feed: latest non-pre-image change, deletes removed."""
    return latest_changes(feed, key).filter(F.col("_change_type") != "delete")


def snapshot_at(feed: DataFrame, key: str, at) -> DataFrame:
    """State of each key from the changes committed strictly before ``at``."""
    cutoff = F.lit(at).cast("timestamp")
    return (latest_changes(feed, key, F.col("_commit_timestamp") < cutoff)
            .filter(F.col("_change_type") != "delete"))


def states_over_time(feed: DataFrame, key: str, first: Column, last: Column, months: int) -> DataFrame:
    """State of each key at regular times, as known then: one row per key and time ``at``.

    ``first`` is the earliest of these times at which a change counts; the times go on every
    ``months`` months to ``last``.  Changes are reduced to one row per key and time before they
    are ordered, so a key with very many changes stays small.  Deleted keys have no row.
    """
    others = [c for c in feed.columns if c not in (key, "_commit_version")]
    steps = (feed.filter(F.col("_change_type") != "update_preimage").withColumn("at", first).filter(F.col("at") <= last)
             .groupBy(key, "at").agg(F.max(F.struct("_commit_version", *others)).alias("state")))
    by_time = Window.partitionBy(key).orderBy("at")
    step = F.expr(f"INTERVAL {months} MONTHS")
    return (steps.select(key, "at", F.max("state").over(by_time).alias("state"),
                         F.coalesce(F.lead("at").over(by_time) - step, last).alias("until"))
            .filter(F.col("state._change_type") != "delete")
            .select(key, F.explode(F.sequence("at", "until", step)).alias("at"), "state.*"))
