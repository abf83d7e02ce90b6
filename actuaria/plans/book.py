"""Access to the raw tables and the current state of each change feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from actuaria.functions.dates import DEFAULT_AS_OF
from actuaria.sources.changefeed import current_state
from actuaria.sources.tables import ENTITY_KEYS, read_table


class Book:
    """The insurance book under one base folder, at one as-of date."""

    def __init__(self, spark: SparkSession, base: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def current(self, entity: str) -> DataFrame:
        return current_state(self.raw(entity), ENTITY_KEYS[entity])

    @cached_property
    def customers(self) -> DataFrame:
        return self.current("policyholders")

    @cached_property
    def policies(self) -> DataFrame:
        return self.current("policies")

    @cached_property
    def claims(self) -> DataFrame:
        return self.current("claims")

    @cached_property
    def agents(self) -> DataFrame:
        return self.current("agents")

    @cached_property
    def payments(self) -> DataFrame:
        return self.current("payments")

    @cached_property
    def states(self) -> DataFrame:
        return self.raw("state_lookup")

    @cached_property
    def readings(self) -> DataFrame:
        """Telematics readings with exact repeats removed (one row per trip and timestamp).

        The readings are hash-partitioned by trip once; the de-duplication, the
        per-trip aggregates and the per-trip windows all reuse that partitioning,
        so the largest table is shuffled a single time.  Trips are short, so no
        partition is dominated by one key even when a customer owns many trips.
        """
        return self.raw("telematics_readings").repartition("trip_id").dropDuplicates(["trip_id", "timestamp"])
