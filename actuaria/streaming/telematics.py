"""Telematics scoring as a stream: every reading is scored as it arrives.

Readings are read in arrival order as a file stream, which keeps the keys seen as
state and so drops readings sent twice (one row per trip and timestamp).  Each
micro-batch scores its readings and commits two sinks together: all scored rows,
partitioned by reading date, and the alerts.  Late readings are kept: the result does not depend on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.operators import telematics as T
from actuaria.sources.schemas import schema_of
from actuaria.sources.tables import stream_path, table_path
from actuaria.streaming.sinks import write_together

KEY = ["trip_id", "timestamp"]


def reading_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    return (spark.readStream.schema(schema_of("telematics_readings"))
            .option("maxFilesPerTrigger", files_per_trigger).parquet(stream_path(source)))


def start_telematics_scoring(spark: SparkSession, base: str, out_dir: str, checkpoint: str,
                             source: str | None = None, available_now: bool = True, files_per_trigger: int = 1000,
                             processing_time: str = "5 seconds"):
    readings = reading_stream(spark, source or table_path(base, "telematics_readings"), files_per_trigger).dropDuplicates(KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = T.driving_alerts(T.score_readings(batch)).withColumn("reading_date", F.to_date("timestamp")).persist()
        write_together({"scored": scored, "alerts": scored.filter("is_alert")}, out_dir, batch_id, {"scored": ["reading_date"]})
        scored.unpersist()

    writer = readings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
