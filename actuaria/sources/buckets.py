"""Published tables in which the rows of chosen keys can be changed without touching other files.

Rows are dealt into buckets by a hash of their key, one file each, so a key tells which file to read.  A
change writes anew only the buckets whose rows it alters, in a new version of the table; the version's
manifest names, for every bucket, the version that wrote it last.  A version becomes visible when its folder
gets its final name, so a change that was stopped leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.sources.sinks import _fs, stored

ROWS_PER_BUCKET = 250_000
FEWEST_BUCKETS = 16


class BucketedTable:
    """A table under ``folder`` whose rows are found by ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key

    def version(self) -> int:
        """Number of the newest version; 0 if nothing was published."""
        fs, root, _ = _fs(self.spark, self.folder)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return max((int(name[8:]) for name in names if name.startswith("version-")), default=0)

    def publish(self, rows: DataFrame) -> None:
        """Write the first version."""
        if self.version():
            raise FileExistsError(f"{self.folder} is already published")
        rows = stored(rows)
        self._write(rows, [1] * max(FEWEST_BUCKETS, rows.count() // ROWS_PER_BUCKET), 1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the given distinct keys, for which only their buckets are read."""
        homes = self._homes()
        if keys is None:
            return self._buckets(homes, range(len(homes)))
        return self._buckets(homes, self._numbers(keys, homes)).join(keys.select(self.key), self.key, "left_semi")

    def change(self, keys: DataFrame, values: dict[str, Column]) -> list[str]:
        """Set columns in all rows of the given distinct keys; columns that the table lacks are passed over.

        Returns the folders that the new version replaces.  They keep the earlier values and belong to no
        version that readers see, so whoever owns the storage should remove them when the values must be gone.
        Rows that hold the values already change nothing, and then no version is written.
        """
        homes = self._homes()
        rows = self._buckets(homes, self._numbers(keys, homes))
        values = {c: v.cast(rows.schema[c].dataType) for c, v in values.items() if c in rows.columns}
        chosen = rows.join(keys.select(self.key), self.key, "left_semi")
        differs = ~F.lit(True)
        for c, v in values.items():
            differs |= ~F.col(c).eqNullSafe(v)
        touched = self._numbers(chosen.where(differs), homes)
        if not touched:
            return []
        marked = self._buckets(homes, touched).join(keys.select(self.key, F.lit(True).alias("_chosen")), self.key, "left")
        changed = marked.select(*(F.when(F.col("_chosen"), values[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in rows.columns))
        version = self.version() + 1
        self._write(changed, [version if b in set(touched) else home for b, home in enumerate(homes)], version)
        return [self._bucket(homes[b], b) for b in touched]

    def _number(self, homes: list[int]) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(homes))).cast("int")

    def _numbers(self, keys: DataFrame, homes: list[int]) -> list[int]:
        """Buckets in which the keys would be; at most as many as the table has."""
        return sorted(r["bucket"] for r in keys.select(self._number(homes).alias("bucket")).distinct().collect())

    def _bucket(self, version: int, bucket: int) -> str:
        return f"{self.folder}/version-{version:08d}/rows/bucket={bucket}"

    def _homes(self) -> list[int]:
        """For every bucket, the version that wrote it last, or 0 for a bucket without rows."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        return list(self.spark.read.parquet(f"{self.folder}/version-{version:08d}/manifest").first()["homes"])

    def _buckets(self, homes: list[int], buckets) -> DataFrame:
        first = self.spark.read.parquet(f"{self.folder}/version-00000001/manifest").first()
        schema = T.StructType.fromJson(json.loads(first["columns"]))
        paths = [self._bucket(homes[b], b) for b in buckets if homes[b]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, homes: list[int], version: int) -> None:
        staging = f"{self.folder}/staging-{uuid.uuid4().hex}"
        rows.withColumn("bucket", self._number(homes)).repartition("bucket").write.partitionBy("bucket").parquet(f"{staging}/rows")
        fs, path, jvm = _fs(self.spark, f"{staging}/rows")
        written = {status.getPath().getName() for status in fs.listStatus(path)}
        homes = [0 if home == version and f"bucket={b}" not in written else home for b, home in enumerate(homes)]
        self.spark.createDataFrame([(homes, rows.schema.json())], "homes array<int>, columns string").coalesce(1).write.parquet(f"{staging}/manifest")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version-{version:08d}")):
            raise OSError(f"could not publish {staging} as version {version}")
