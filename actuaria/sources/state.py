"""Stored current state of a change feed, kept up to date by merging only what is new.

A state folder holds one sub-folder for each merge.  Keys are dealt into buckets by their hash; a merge
writes anew only the buckets that its changes touch, and its manifest names, for every bucket, the merge
that wrote it last.  A merge becomes visible when its folder gets its final name, so a merge that was
stopped leaves nothing behind that a reader or the next merge would take in.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from actuaria.sources.changefeed import latest_changes
from actuaria.sources.sinks import _fs, stored

# Keys in a bucket, as far as the first merge can tell.
KEYS_PER_BUCKET = 250_000
FEWEST_BUCKETS = 16
# Whether a key existed before the day of its stored change; merging more changes of that day needs it.
BEFORE = "_existed_before"


@dataclass(frozen=True)
class Manifest:
    """The highest merged commit version and, for every bucket, the merge that wrote it last (0 for none)."""

    merge: int
    version: int | None
    homes: tuple[int, ...]


class StoredState:
    """The latest change of every key of one feed, and counts of what each day changed."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key

    def manifest(self) -> Manifest:
        """The newest merge; an empty state has none."""
        fs, root, _ = _fs(self.spark, self.folder)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        last = max((int(name[6:]) for name in names if name.startswith("merge-")), default=0)
        if not last:
            return Manifest(0, None, ())
        row = self.spark.read.parquet(f"{self._merge(last)}/manifest").first()
        return Manifest(last, row["version"], tuple(row["homes"]))

    def current(self) -> DataFrame:
        """Current rows with all columns of the feed: the latest change of each key that was not a delete."""
        manifest = self.manifest()
        if not manifest.merge:
            raise FileNotFoundError(f"nothing was merged into {self.folder} yet")
        return self._buckets(manifest, range(len(manifest.homes))).where("_change_type <> 'delete'").drop(BEFORE)

    def daily(self) -> DataFrame:
        """change_date, inserted, updated, deleted and current_rows of every day with changes."""
        last = self.manifest().merge
        parts = self.spark.read.parquet(*(f"{self._merge(n)}/daily" for n in range(1, last + 1)))
        days = parts.groupBy("change_date").agg(*(F.sum(c).alias(c) for c in ("inserted", "updated", "deleted")))
        return days.withColumn("current_rows", F.sum(F.col("inserted") - F.col("deleted")).over(
            Window.orderBy("change_date").rowsBetween(Window.unboundedPreceding, 0)))

    def merge(self, feed: DataFrame) -> list[int]:
        """Take in the feed's changes beyond the highest merged version; returns the buckets written.

        Buckets without changes are neither read nor written.  Without new changes, nothing is written.
        """
        old = self.manifest()
        new = feed.where("_change_type <> 'update_preimage'")
        if old.version is not None:
            new = new.where(F.col("_commit_version") > old.version)
        found = new.agg(F.count("*").alias("rows"), F.max("_commit_version").alias("version")).first()
        if not found["rows"]:
            return []
        homes = old.homes or (0,) * max(FEWEST_BUCKETS, found["rows"] // KEYS_PER_BUCKET)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(homes))).cast("int")
        touched = sorted(row["bucket"] for row in new.select(bucket.alias("bucket")).distinct().collect())
        before = self._buckets(old, touched, feed.schema)
        days = stored(self._changed_days(new, before))

        merge, staging = old.merge + 1, f"{self.folder}/staging-{uuid.uuid4().hex}"
        newest = latest_changes(new, self.key).join(days.where("last").select(self.key, F.col("existed").alias(BEFORE)), self.key)
        kept = before.join(newest.select(self.key), self.key, "left_anti")
        (newest.select(*before.columns).union(kept).withColumn("bucket", bucket).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{staging}/state"))
        days.where("changed").groupBy("change_date").agg(*(F.sum(c).alias(c) for c in ("inserted", "updated", "deleted"))).write.parquet(
            f"{staging}/daily")
        homes = [merge if b in set(touched) else home for b, home in enumerate(homes)]
        self.spark.createDataFrame([(found["version"], homes)], "version long, homes array<int>").coalesce(1).write.parquet(
            f"{staging}/manifest")
        fs, _, jvm = _fs(self.spark, self.folder)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(self._merge(merge))):
            raise OSError(f"could not publish {staging} as merge {merge}")
        return touched

    def _merge(self, number: int) -> str:
        return f"{self.folder}/merge-{number:08d}"

    def _buckets(self, manifest: Manifest, buckets, feed: T.StructType | None = None) -> DataFrame:
        """Stored rows of some buckets; the first merge has none and takes its columns from the feed."""
        paths = [f"{self._merge(manifest.homes[b])}/state/bucket={b}" for b in buckets if manifest.merge and manifest.homes[b]]
        if paths:
            return self.spark.read.parquet(*paths)
        schema = feed or self.spark.read.parquet(f"{self._merge(manifest.merge)}/state").drop("bucket").schema
        return self.spark.createDataFrame([], T.StructType([*[f for f in schema if f.name != BEFORE], T.StructField(BEFORE, T.BooleanType())]))

    def _changed_days(self, new: DataFrame, before: DataFrame) -> DataFrame:
        """One row per key and day with changes: whether it existed before, and what to add to the day's counts.

        A day may come in several merges.  What an earlier merge counted for the key on that day is taken back.
        """
        date, alive = F.to_date("_commit_timestamp").alias("change_date"), F.col("_change_type") != "delete"
        unknown = F.lit(None).cast("boolean")
        rows = new.groupBy(self.key, date).agg(F.max_by(alive, "_commit_version").alias("now")).select(
            "*", unknown.alias("counted"), unknown.alias(BEFORE))
        rows = rows.union(before.select(self.key, date, unknown, alive, BEFORE))
        rows = rows.groupBy(self.key, "change_date").agg(*(F.max(c).alias(c) for c in ("now", "counted", BEFORE)))
        by_day = Window.partitionBy(self.key).orderBy("change_date")
        after = F.coalesce("now", "counted")
        rows = rows.select(self.key, "change_date", "now", "counted", after.alias("after"),
                           F.coalesce(F.lag(after).over(by_day), BEFORE, F.lit(False)).alias("existed"),
                           F.lead("change_date").over(by_day).isNull().alias("last"))

        def effect(existed: bool, exists: bool) -> Column:
            was = F.col("existed") if existed else ~F.col("existed")
            hit = lambda state: (was & (F.col(state) if exists else ~F.col(state))).cast("int")
            return hit("after") - F.coalesce(hit("counted"), F.lit(0))

        return rows.select(self.key, "change_date", "existed", "last", F.col("now").isNotNull().alias("changed"),
                           effect(False, True).alias("inserted"), effect(True, True).alias("updated"), effect(True, False).alias("deleted"))
