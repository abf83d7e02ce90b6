"""Streams equal their batch twins, across several micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from actuaria.operators import telematics as T
from actuaria.plans import telematics as TP
from actuaria.plans.book import Book
from actuaria.streaming.trip_progress import final_progress, start_trip_progress


def split_source(spark, base, name, folder, parts):
    """Copy a table into several files, in shuffled order, to feed several micro-batches."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    df.repartition(parts, F.rand(7)).write.mode("overwrite").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


def test_trip_progress_stream_settles_to_batch(spark, small_base, work):
    src = split_source(spark, small_base, "telematics_readings", str(work / "trip_src"), 3)
    out, ckpt = str(work / "trip_out"), str(work / "trip_ckpt")
    start_trip_progress(spark, small_base, out, ckpt, source=src, files_per_trigger=1).awaitTermination()
    streamed = final_progress(spark, out)
    batch = T.trip_progress(Book(spark, small_base).readings)
    cols = ["trip_id", "timestamp", "trip_start", "miles_elapsed"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    diff = streamed.alias("s").join(batch.alias("b"), ["trip_id", "timestamp"]).filter(
        F.abs(F.col("s.minutes_elapsed") - F.col("b.minutes_elapsed")) > 1e-6)
    assert diff.count() == 0


def test_customer_history_stream_settles_to_batch(spark, small_base, work):
    from actuaria.plans.silver import customers_bronze_to_silver
    from actuaria.streaming.rebuild import settled, start_customer_history
    src = split_source(spark, small_base, "policyholders", str(work / "cust_src"), 4)
    out, ckpt = str(work / "cust_out"), str(work / "cust_ckpt")
    start_customer_history(spark, small_base, out, ckpt, source=src, files_per_trigger=1).awaitTermination()
    start_customer_history(spark, small_base, out, ckpt, source=src, files_per_trigger=1).awaitTermination()
    streamed = settled(spark, f"{out}/history", "customer_id")
    batch = customers_bronze_to_silver(spark, small_base)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_trip_summary_stream_settles_to_batch(spark, small_base, work):
    from actuaria.streaming.rebuild import settled, start_trip_summary
    src = split_source(spark, small_base, "telematics_readings", str(work / "trips_src"), 3)
    out, ckpt = str(work / "trips_out"), str(work / "trips_ckpt")
    start_trip_summary(spark, small_base, out, ckpt, source=src, files_per_trigger=1).awaitTermination()
    streamed = settled(spark, f"{out}/trips", "trip_id")
    batch = TP.trip_summary(spark, small_base)
    assert streamed.count() == batch.count()
    exact = [c for c in batch.columns if c not in ("avg_speed", "speeding_minutes", "duration_minutes")]
    assert streamed.select(*exact).exceptAll(batch.select(*exact)).count() == 0
