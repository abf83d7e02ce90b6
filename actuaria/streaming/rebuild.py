"""Keyed rebuild streams: customer history and trip summaries.

Each micro-batch appends its raw rows to a store (one folder per batch id),
then recomputes the result only for the keys the batch touched, from all
stored rows of those keys, and writes it to its own output folder.  The
settled result is, per key, the rows of the latest batch that touched it, so
late and out-of-order rows give the same answer as the batch job, and a
replayed batch overwrites its own folders.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actuaria.operators import expectations as X
from actuaria.operators import silver as S
from actuaria.operators import telematics as T
from actuaria.sources.changefeed import distinct_changes
from actuaria.sources.schemas import schema_of
from actuaria.sources.tables import table_path
from actuaria.streaming.sinks import write_batch


def start_keyed_rebuild(stream: DataFrame, key: str, store: str, out: str, checkpoint: str,
                        build: Callable[[DataFrame], DataFrame], available_now: bool = True):
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)
        touched = batch.select(key).where(F.col(key).isNotNull()).distinct()
        stored = spark.read.parquet(store).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        rows = stored.join(touched, key, "left_semi")
        write_batch(build(rows), out, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def settled(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Per key, the rows written by the latest batch that rebuilt it."""
    rows = spark.read.parquet(out)
    w = Window.partitionBy(key)
    return rows.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")) \
        .drop("_last", "batch_id")


def _history(rows: DataFrame) -> DataFrame:
    kept = X.apply_expectations(distinct_changes(rows, "customer_id"), X.customer_rules()).kept
    return S.customer_history(kept).select("customer_id", "record_version", "effective_start", "effective_end",
                                           "is_current", *S.HISTORY_VALUE_COLUMNS)


def start_customer_history(spark: SparkSession, base: str, out_dir: str, checkpoint: str, source: str | None = None,
                           available_now: bool = True, files_per_trigger: int = 500):
    """Customer type-2 history from the customer change feed as a stream."""
    stream = (spark.readStream.schema(schema_of("policyholders")).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source or table_path(base, "policyholders")))
    return start_keyed_rebuild(stream, "customer_id", f"{out_dir}/changes", f"{out_dir}/history", checkpoint,
                               _history, available_now)


def _trips(rows: DataFrame) -> DataFrame:
    return T.trip_summary(T.score_readings(rows.dropDuplicates(["trip_id", "timestamp"]))).drop("vehicle_id")


def start_trip_summary(spark: SparkSession, base: str, out_dir: str, checkpoint: str, source: str | None = None,
                       available_now: bool = True, files_per_trigger: int = 1000):
    """Trip summaries from the telematics readings as a stream; late readings update their trip."""
    stream = (spark.readStream.schema(schema_of("telematics_readings"))
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source or table_path(base, "telematics_readings")))
    return start_keyed_rebuild(stream, "trip_id", f"{out_dir}/readings", f"{out_dir}/trips", checkpoint, _trips,
                               available_now)


def _driving_windows(rows: DataFrame) -> DataFrame:
    scored = T.driving_alerts(T.score_readings(rows.drop("window_start").dropDuplicates(["trip_id", "timestamp"])))
    return T.driving_live_summary(scored)


def start_driving_live_summary(spark: SparkSession, base: str, out_dir: str, checkpoint: str,
                               source: str | None = None, available_now: bool = True, files_per_trigger: int = 1000):
    """Per 5-minute event-time window and risk category, rebuilt for every window a micro-batch touches,
    so late readings still count in their own window and distinct drivers stay exact."""
    stream = (spark.readStream.schema(schema_of("telematics_readings"))
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source or table_path(base, "telematics_readings"))
              .withColumn("window_start", F.window("timestamp", "5 minutes").start))
    return start_keyed_rebuild(stream, "window_start", f"{out_dir}/readings", f"{out_dir}/windows", checkpoint,
                               _driving_windows, available_now)


def _triage_windows(book_base: str):
    def build(rows: DataFrame) -> DataFrame:
        from actuaria.operators import triage as TR
        from actuaria.plans.book import Book
        book = Book(rows.sparkSession, book_base)
        events = TR.claim_events(rows.drop("window_start"))
        prior = TR.prior_claim_counts(events, book.claims)
        return TR.triage_live_summary(TR.triage_severity(events, book.policies, prior))
    return build


def start_triage_live_summary(spark: SparkSession, base: str, out_dir: str, checkpoint: str,
                              source: str | None = None, available_now: bool = True, files_per_trigger: int = 500):
    """Per 5-minute commit window and severity level, rebuilt for every window a micro-batch touches."""
    stream = (spark.readStream.schema(schema_of("claims")).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source or table_path(base, "claims"))
              .withColumn("window_start", F.window("_commit_timestamp", "5 minutes").start))
    return start_keyed_rebuild(stream, "window_start", f"{out_dir}/changes", f"{out_dir}/windows", checkpoint,
                               _triage_windows(base), available_now)
