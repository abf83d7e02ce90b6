"""Trip progress as a stateful stream.

State is the earliest reading of each trip, its time and mileage, and never
expires, so a reading counts however late it arrives.  Every new reading is
written with the trip's start as known by then; the settled table takes the
earliest start of each trip, which equals the batch computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.sources.tables import table_path
from actuaria.streaming.sinks import read_output, write_together
from actuaria.streaming.telematics import reading_stream


def readings_and_starts(readings: DataFrame) -> DataFrame:
    """New readings, and one more row for each of their trips with the trip's start over all readings so far."""
    starts = readings.groupBy("trip_id").agg(F.min("timestamp").alias("trip_start"),
                                             F.min_by("mileage_total", "timestamp").alias("start_mileage"))
    return (readings.withColumn("is_reading", F.lit(True))
            .unionByName(starts.withColumn("is_reading", F.lit(False)), allowMissingColumns=True))


def with_starts(rows: DataFrame) -> DataFrame:
    """The readings of `readings_and_starts`, each with its trip's start."""
    trip = Window.partitionBy("trip_id")
    return (rows.withColumns({c: F.max(c).over(trip) for c in ("trip_start", "start_mileage")}).where("is_reading")
            .select("trip_id", "timestamp", "mileage_total", "trip_start", "start_mileage"))


def start_trip_progress(spark: SparkSession, base: str, out_dir: str, checkpoint: str, source: str | None = None,
                        available_now: bool = True, files_per_trigger: int = 1000):
    readings = (reading_stream(spark, source or table_path(base, "telematics_readings"), files_per_trigger)
                .select("trip_id", "timestamp", "mileage_total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_together({"readings": with_starts(batch)}, out_dir, batch_id)

    writer = readings_and_starts(readings).writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def final_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Minutes and miles of every reading since its trip's earliest one; repeated readings count once."""
    rows = read_output(spark, f"{out_dir}/readings")
    starts = rows.groupBy("trip_id").agg(F.min("trip_start").alias("trip_start"),
                                         F.min_by("start_mileage", "trip_start").alias("start_mileage"))
    minutes = (F.unix_micros("timestamp") - F.unix_micros("trip_start")) / 60e6
    return (rows.select("trip_id", "timestamp", "mileage_total").dropDuplicates(["trip_id", "timestamp"]).join(starts, "trip_id")
            .select("trip_id", "timestamp", "trip_start", minutes.alias("minutes_elapsed"),
                    (F.col("mileage_total") - F.col("start_mileage")).alias("miles_elapsed")))
