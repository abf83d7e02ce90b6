"""Stored current-state tables of the five change feeds, brought up to date by each run."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.plans.book import Book
from actuaria.session import work_dir
from actuaria.sources.state import StoredState
from actuaria.sources.tables import ENTITY_KEYS


def state_folder(spark: SparkSession, base: str) -> str:
    """Where the current state of a base folder's feeds is kept, the same in every run."""
    return f"{work_dir(spark)}/current-state-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def daily_state_merge(spark: SparkSession, base: str, folder: str | None = None, until: str | None = None) -> DataFrame:
    """Merge what is new in all feeds into their stored state, and list what every day changed.

    A day's inserted keys exist after it but not after the day before, deleted keys the reverse, updated keys
    exist after both and have changes that day.  Only changes beyond the last merged commit are read, and only the
    buckets of their keys are read and written; with nothing new, nothing is written.  `until` leaves out later commits.
    """
    book, logs = Book(spark, base), []
    for entity, key in ENTITY_KEYS.items():
        feed = book.raw(entity)
        state = StoredState(spark, f"{folder or state_folder(spark, base)}/{entity}", key)
        state.merge(feed if until is None else feed.where(F.col("_commit_timestamp") < F.lit(until).cast("timestamp")))
        if state.manifest().merge:
            logs.append(state.daily().select(F.lit(entity).alias("entity"), "*"))
    if not logs:
        return spark.createDataFrame([], "entity string, change_date date, inserted long, updated long, deleted long, current_rows long")
    return reduce(DataFrame.union, logs)


# The same log from the whole feeds at once.
DAILY_STATE_MERGE_SQL = f"""
WITH changes AS ({" UNION ALL ".join(
    f"SELECT '{entity}' AS entity, {key} AS key, _commit_version AS version, _change_type <> 'delete' AS alive, "
    f"_commit_timestamp::DATE AS change_date FROM {entity} WHERE _change_type <> 'update_preimage'" for entity, key in ENTITY_KEYS.items())}),
days AS (SELECT entity, key, change_date, arg_max(alive, version) AS after FROM changes GROUP BY ALL),
steps AS (SELECT *, coalesce(lag(after) OVER (PARTITION BY entity, key ORDER BY change_date), false) AS before FROM days),
counts AS (SELECT entity, change_date, count(*) FILTER (after AND NOT before) AS inserted, count(*) FILTER (after AND before) AS updated,
                  count(*) FILTER (before AND NOT after) AS deleted FROM steps GROUP BY ALL)
SELECT *, (sum(inserted - deleted) OVER (PARTITION BY entity ORDER BY change_date))::BIGINT AS current_rows FROM counts
"""
