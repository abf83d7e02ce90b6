"""Changed rows of published tables: nothing else is touched, and no personal data is left."""

from pyspark.sql import functions as F
from actuaria.sources.buckets import BucketedTable


def test_only_buckets_with_changed_rows_are_written(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id")
    rows = spark.range(500).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("name"), F.lit(1).alias("n"))
    table.publish(rows.union(spark.createDataFrame([(None, "x", 1), ("7", "y", 2)], "id string, name string, n int")))
    keys = spark.createDataFrame([("7",), ("unknown",)], "id string")
    values = {"name": F.lit("gone"), "missing column": F.lit("z")}
    replaced = table.change(keys, values)
    assert len(replaced) == 1 and len(list((tmp_path / "t" / "version-00000002" / "rows").glob("bucket=*"))) == 1
    found = [(r["id"], r["name"], r["n"]) for r in table.read().collect()]
    assert len(found) == 502 and sorted(r for r in found if r[1] != "x") == [("7", "gone", 1), ("7", "gone", 2)]
    assert table.read(keys).count() == 2
    assert table.change(keys, values) == [] and table.version() == 2


def test_an_empty_table_stays_empty(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "id")
    table.publish(spark.createDataFrame([], "id string, name string"))
    assert table.change(spark.createDataFrame([("7",)], "id string"), {"name": F.lit("gone")}) == [] and table.read().count() == 0
