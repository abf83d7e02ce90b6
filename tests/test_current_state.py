"""Stored current state: merging in steps equals one merge and a full rebuild, and touches little."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actuaria.plans.book import Book
from actuaria.plans.current import daily_state_merge
from actuaria.sources.state import StoredState
from actuaria.sources.tables import ENTITY_KEYS

FEED = "id string, value int, _change_type string, _commit_version long, _commit_timestamp string"


def rows(frame):
    return Counter(map(str, frame.select(*sorted(frame.columns)).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_in_steps_equals_a_rebuild(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    once = daily_state_merge(spark, base, str(tmp_path / "once"))
    for until in ("2024-03-10 11:30:00", "2024-03-10 18:00:00", "2024-09-01", None):  # two of them within one day
        steps = daily_state_merge(spark, base, str(tmp_path / "steps"), until)
    assert rows(steps) == rows(once) and once.count() > 100
    book = Book(spark, base)
    for entity, key in ENTITY_KEYS.items():
        by_key = lambda frame: rows(frame.select(key, "_commit_version"))
        expected = by_key(book.current(entity))
        assert by_key(StoredState(spark, str(tmp_path / "steps" / entity), key).current()) == expected
        assert by_key(StoredState(spark, str(tmp_path / "once" / entity), key).current()) == expected


def change(key, kind, day, second=0, value=0):
    """A made-up change, its version growing with its time."""
    return key, value, kind, day * 100_000 + second, f"2024-01-{day:02d} 00:{second:02d}:00"


def frame(spark, changes):
    return spark.createDataFrame(changes, FEED).withColumn("_commit_timestamp", F.to_timestamp("_commit_timestamp"))


def test_a_day_in_two_merges_counts_once(spark, tmp_path):
    first = [change("a", "insert", 1), change("b", "insert", 1), change("a", "update_postimage", 2, 1, 5), change("c", "insert", 2, 1)]
    later = [change("a", "delete", 2, 2), change("c", "update_postimage", 2, 3, 7), change("d", "insert", 2, 3), change("d", "delete", 2, 4),
             change("b", "delete", 3), change("b", "insert", 4, 0, 9)]
    state = StoredState(spark, str(tmp_path / "s"), "id")
    state.merge(frame(spark, first))
    assert [tuple(r)[1:] for r in state.daily().orderBy("change_date").collect()] == [(2, 0, 0, 2), (1, 1, 0, 3)]
    state.merge(frame(spark, first + later))
    assert [tuple(r)[1:] for r in state.daily().orderBy("change_date").collect()] == [(2, 0, 0, 2), (1, 0, 1, 2), (0, 0, 1, 1), (1, 0, 0, 2)]
    assert {(r["id"], r["value"]) for r in state.current().collect()} == {("b", 9), ("c", 7)}


def test_only_buckets_with_changes_are_written(spark, tmp_path):
    state = StoredState(spark, str(tmp_path / "s"), "id")
    old = [change(f"k{i}", "insert", 1) for i in range(400)]
    assert len(state.merge(frame(spark, old))) == len(state.manifest().homes)
    homes = state.manifest().homes
    touched = state.merge(frame(spark, [*old, change("k7", "update_postimage", 2, 0, 1), change("new", "insert", 2)]))
    assert 1 <= len(touched) <= 2
    assert [b for b, (a, c) in enumerate(zip(homes, state.manifest().homes)) if a != c] == touched
    assert sorted(p.name for p in (tmp_path / "s" / "merge-00000002" / "state").glob("bucket=*")) == sorted(f"bucket={b}" for b in touched)
    assert state.current().count() == 401


def test_repeated_and_stopped_merges_change_nothing(spark, tmp_path):
    state, changes = StoredState(spark, str(tmp_path / "s"), "id"), frame(spark, [change("a", "insert", 1)])
    state.merge(changes)
    (tmp_path / "s" / "staging-left-by-a-stop" / "state").mkdir(parents=True)
    files = sorted(tmp_path.rglob("*"))
    assert state.merge(changes) == [] and sorted(tmp_path.rglob("*")) == files
    assert state.current().count() == 1


def test_a_feed_without_rows(spark, tmp_path):
    state = StoredState(spark, str(tmp_path / "s"), "id")
    assert state.merge(frame(spark, [])) == []
    with pytest.raises(FileNotFoundError):
        state.current()
