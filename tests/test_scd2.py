"""Type-2 history and snapshot merges on made-up customer changes."""

import datetime as dt

from pyspark.sql import functions as F

from actuaria.operators.silver import scd2_history, scd2_merge

SCHEMA = ("customer_id string, email string, city string, credit int, _change_type string, "
          "_commit_version long, _commit_timestamp timestamp")


def ts(day):
    return dt.datetime(2024, 2, day)


def test_tracked_change_opens_version_untracked_overwrites_delete_closes(spark):
    rows = [
        ("C1", "a@x.io", "Rome", 600, "insert", 1, ts(1)),
        ("C1", "a@x.io", "Rome", 650, "update_postimage", 2, ts(2)),   # untracked: overwrite
        ("C1", "b@x.io", "Rome", 650, "update_postimage", 3, ts(3)),   # tracked: new version
        ("C1", "b@x.io", "Rome", 650, "delete", 4, ts(4)),
        ("C2", None, "Oslo", None, "insert", 1, ts(1)),
        ("C2", None, "Oslo", 700, "update_postimage", 5, ts(5)),       # NULL equals NULL
    ]
    changes = spark.createDataFrame(rows, SCHEMA)
    hist = scd2_history(changes, "customer_id", ["email", "city"], ["email", "city", "credit"])
    got = {(r.customer_id, r.record_version): r for r in hist.collect()}
    assert set(got) == {("C1", 1), ("C1", 2), ("C2", 1)}
    v1, v2 = got[("C1", 1)], got[("C1", 2)]
    assert v1.credit == 650 and v1.effective_end == ts(3) and not v1.is_current
    assert v2.email == "b@x.io" and v2.effective_end == ts(4) and not v2.is_current
    c2 = got[("C2", 1)]
    assert c2.is_current and c2.effective_end is None and c2.credit == 700


def test_history_has_one_current_row_and_no_overlaps(spark, mid_base):
    from actuaria.plans.book import Book
    from actuaria.plans.silver import customer_history
    hist = customer_history(Book(spark, mid_base))
    per_key = hist.groupBy("customer_id").agg(F.count_if("is_current").alias("cur"))
    assert per_key.filter("cur > 1").count() == 0
    overlaps = hist.alias("a").join(hist.alias("b"), "customer_id").filter(
        (F.col("a.record_version") + 1 == F.col("b.record_version"))
        & (F.col("a.effective_end") != F.col("b.effective_start")))
    assert overlaps.count() == 0


def test_merge_email_from_null_then_replay_is_noop(spark):
    schema = "customer_id string, email string"
    first = spark.createDataFrame([("C1", None)], schema)
    second = spark.createDataFrame([("C1", "new@x.io")], schema)
    dim = scd2_merge(None, first, "customer_id", ["email"], ["email"], "2024-07-01")
    dim = scd2_merge(dim, second, "customer_id", ["email"], ["email"], "2025-01-01")
    again = scd2_merge(dim, second, "customer_id", ["email"], ["email"], "2025-01-01")
    rows = sorted(dim.collect(), key=lambda r: r.record_version)
    assert [(r.record_version, r.is_current, r.email) for r in rows] == [(1, False, None), (2, True, "new@x.io")]
    assert sorted(again.collect()) == sorted(dim.collect())


def test_merge_keeps_keys_missing_from_snapshot(spark):
    schema = "customer_id string, email string"
    dim = scd2_merge(None, spark.createDataFrame([("C1", "a"), ("C2", "b")], schema), "customer_id", ["email"],
                     ["email"], "2024-07-01")
    out = scd2_merge(dim, spark.createDataFrame([("C1", "a")], schema), "customer_id", ["email"], ["email"],
                     "2025-01-01")
    assert sorted((r.customer_id, r.record_version, r.is_current) for r in out.collect()) == [
        ("C1", 1, True), ("C2", 1, True)]


def test_history_does_not_depend_on_chunking_for_a_hot_key(spark):
    import random
    rnd = random.Random(9)
    rows = []
    for v in range(1, 400):
        key = "HOT" if v % 4 else f"C{v % 13}"
        email = rnd.choice(["a@x.io", "b@x.io", None])
        city = rnd.choice(["Rome", "Oslo"])
        kind = "insert" if v < 14 else "update_postimage"
        rows.append((key, email, city, rnd.randint(300, 850), kind, v * 10, ts(1 + v % 27)))
    rows.append(("C3", None, "Rome", 1, "delete", 5000, ts(28)))
    changes = spark.createDataFrame(rows, SCHEMA)
    one = scd2_history(changes, "customer_id", ["email", "city"], ["email", "city", "credit"], chunk_versions=10 ** 9)
    many = scd2_history(changes, "customer_id", ["email", "city"], ["email", "city", "credit"], chunk_versions=7)
    per_key = scd2_history(changes, "customer_id", ["email", "city"], ["email", "city", "credit"])
    assert one.count() == many.count() == per_key.count() > 50
    assert one.exceptAll(many).count() == 0 and per_key.exceptAll(many).count() == 0
    assert many.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).filter("c > 1").count() == 0


def test_a_customer_inserted_again_after_a_delete_opens_a_version(spark):
    rows = [("C1", "a@x.io", "Rome", 700, "insert", 1, ts(1)), ("C1", "a@x.io", "Rome", 700, "delete", 2, ts(2)),
            ("C1", "a@x.io", "Rome", 700, "insert", 3, ts(5))]
    history = scd2_history(spark.createDataFrame(rows, SCHEMA), "customer_id", ["email", "city"], ["email", "city", "credit"])
    got = [(r.record_version, r.effective_start.day, r.effective_end and r.effective_end.day) for r in
           history.orderBy("record_version").collect()]
    assert got == [(1, 1, 2), (2, 5, None)]


def test_rows_without_a_version_count_but_are_not_kept(spark):
    rows = [("C1", "a@x.io", "Rome", 700, "insert", None, ts(1)), ("C1", "a@x.io", "Rome", 700, "update_postimage", 2, ts(2)),
            ("C1", "b@x.io", "Rome", 700, "update_postimage", 9000, None), ("C1", "c@x.io", "Rome", 700, "update_postimage", 9001, ts(4)),
            (None, "a@x.io", "Rome", 700, "insert", 1, ts(1))]
    history = scd2_history(spark.createDataFrame(rows, SCHEMA), "customer_id", ["email", "city"], ["email", "city", "credit"])
    got = [(r.customer_id, r.record_version, r.email, r.effective_start, r.effective_end) for r in history.orderBy("record_version").collect()]
    assert got == [("C1", 2, "a@x.io", ts(2), None), ("C1", 3, "b@x.io", None, ts(4)), ("C1", 4, "c@x.io", ts(4), None)]


def test_history_joins_the_changes_once(spark):
    changes = spark.createDataFrame([("C1", "a@x.io", "Rome", 700, "insert", 1, ts(1))], SCHEMA)
    plan = scd2_history(changes, "customer_id", ["email", "city"], ["email", "city", "credit"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("LogicalRDD") == 2
