"""The derived layers of one delivery, built lazily from the inputs.

Each property is a DataFrame plan, and Spark only executes the parts a query
actually selects.  Only the small table of file verdicts is computed at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.timefn import UTC, zone_offset_calendar
from flightlake.operators import dimensions, facts, staging
from flightlake.sources.inputs import Inputs, read_inputs


@dataclass
class Layers:
    inputs: Inputs

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> "Layers":
        """Opens a delivery; data cached from earlier reads of its path is dropped.

        Spark matches cached plans by path, so without the refresh a session
        could serve verdicts of files that have since changed.
        """
        spark.catalog.refreshByPath(base_dir)
        return cls(read_inputs(spark, base_dir))

    def with_dimensions(self, airports: DataFrame, zones: DataFrame) -> "Layers":
        """The same delivery over loaded dimension tables, whose keys the facts then carry."""
        other = Layers(self.inputs)
        other.verdicts, other.airports, other.zones = self.verdicts, airports, zones
        return other

    @property
    def spark(self) -> SparkSession:
        return self.inputs.landing.sparkSession

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per listed flight file with its verdict.

        Several parts of a plan read it (the accepted-file filter, the date
        span of the zone calendar, reports), so it is cached: the aggregate
        over the flight lines runs once, and the table is one row per file.
        It is filled before any plan reads it: Spark then knows its true size
        and sends it to the flight lines instead of shuffling them.
        """
        verdicts = staging.file_verdicts(self.inputs.records, self.inputs.landing).cache()
        verdicts.count()
        return verdicts

    @cached_property
    def typed(self) -> DataFrame:
        """typed_flights: the staging rows of every accepted file."""
        ok = self.verdicts.filter("accepted").select(F.col("path").alias("source_file"))
        return staging.type_lines(self.inputs.records.join(ok, "source_file", "left_semi"))

    @cached_property
    def typed_with_file(self) -> DataFrame:
        ok = self.verdicts.filter("accepted").select(
            F.col("path").alias("source_file"), "folder_date", "modified_at"
        )
        typed = staging.type_lines(self.inputs.records.join(ok.select("source_file"), "source_file", "left_semi"))
        return typed.join(ok, "source_file", "inner")



    @cached_property
    def airports(self) -> DataFrame:
        """load_airports' rows (typed directory with surrogate keys)."""
        return dimensions.type_airports(self.inputs.airport_directory)

    @cached_property
    def zones(self) -> DataFrame:
        return dimensions.zones_by_position(self.inputs.airport_zones)

    @cached_property
    def zone_calendar(self) -> DataFrame:
        """Zone offsets per zone and year over the accepted files' flight dates.

        The span comes from the file verdicts (scalar subqueries), so building
        the calendar needs no extra pass over the flight lines.
        """
        ok = self.verdicts.filter("accepted")
        last = ok.agg(F.max("max_flight_dt")).scalar()
        # A mistyped year must not stretch the table, which is sent to every task; times outside
        # it are converted exactly.
        first = F.greatest(ok.agg(F.min("min_flight_dt")).scalar(), F.add_months(last, -1200))
        names = self.zones.select(F.coalesce(F.col("timezone"), F.lit(UTC)).alias("zone")).unionByName(
            self.spark.range(1).select(F.lit(UTC).alias("zone"))
        )
        return zone_offset_calendar(names, first, last)

    @cached_property
    def performed(self) -> DataFrame:
        return self.performed_from(self.typed)

    @cached_property
    def cancelled(self) -> DataFrame:
        return self.cancelled_from(self.typed)

    @cached_property
    def both_facts(self) -> DataFrame:
        """Rows of both facts with a status column, from one pass over the lines."""
        return facts.flights_by_status(self.typed, self.airports, self.zones, self.zone_calendar)

    def performed_from(self, typed: DataFrame, **kw) -> DataFrame:
        kw.setdefault("calendar", self.zone_calendar)
        return facts.flights_performed(typed, self.airports, self.zones, **kw)

    def cancelled_from(self, typed: DataFrame, **kw) -> DataFrame:
        kw.setdefault("calendar", self.zone_calendar)
        return facts.flights_cancelled(typed, self.airports, self.zones, **kw)

    def typed_for_folders(self, condition) -> DataFrame:
        """Typed rows of accepted files whose folder date satisfies ``condition``."""
        ok = self.verdicts.filter(F.col("accepted") & condition(F.col("folder_date"))).select(
            F.col("path").alias("source_file")
        )
        return staging.type_lines(self.inputs.records.join(ok, "source_file", "left_semi"))
