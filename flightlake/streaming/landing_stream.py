"""Structured Streaming over the landing area.

Delivered files land as line objects (one Parquet object per delivered file,
under a ``source_file=`` partition folder).  A file stream reads whole objects,
so a file can be judged as a whole inside ``foreachBatch``.  Micro-batches are
bounded by volume: every batch costs a few seconds whatever it holds, so a
backlog of many small files is taken in few batches.

Exactly-once comes from the checkpoint plus idempotent batch writes:

* staging rows replace their file's earlier rows, and the success record is
  appended after them; a replayed batch skips files that already have one;
* aggregate streams write each batch's partial aggregate into a partition
  named by the batch id (replacing it on replay); the result is the sum of
  the partials.  Counts and sums add, so late lines simply update past
  windows and nothing is dropped.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas as S
from flightlake.functions.measures import cents, mean_from_cents
from flightlake.operators import staging
from flightlake.operators import ledger as ledger_ops
from flightlake.plans.context import Layers
from flightlake.plans.warehouse import Warehouse
from flightlake.sources.inputs import Inputs

# Stored bytes of the files that one micro-batch takes (at least one file).
BATCH_BYTES = 256 << 20

RECORD_SCHEMA = T.StructType(
    [T.StructField("record_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in S.RAW_FLIGHT_COLUMNS]
    + [
        T.StructField("n_fields", T.LongType()),
        T.StructField("extra_fields", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of delivered files as a stream, whole files per micro-batch.

    A batch takes files up to ``BATCH_BYTES`` or, if given, ``files_per_trigger`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option(*limit)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
    )


def over_batches(partial, landing: DataFrame, airports: DataFrame, zones: DataFrame):
    """``partial`` over the layers of a micro-batch, as a context that ends when its rows are written.

    A batch's files are judged once, and its facts take most instants from a calendar of the days it
    covers.  The airports and zones are the same for all batches, so they are built once.
    """
    airports, zones = airports.cache(), zones.cache()

    @contextmanager
    def over(batch: DataFrame):
        lay = Layers(Inputs(batch, landing, None, None, None)).with_dimensions(airports, zones)
        try:
            yield partial(lay)
        finally:
            lay.verdicts.unpersist()

    return over


class StagingSink:
    """foreachBatch writer appending accepted files to staging, once each."""

    def __init__(self, wh: Warehouse, landing: DataFrame):
        self.wh = wh
        self.landing = landing

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.stage(batch)
        finally:
            batch.unpersist()

    def stage(self, batch: DataFrame) -> None:
        wh = self.wh
        done = ledger_ops.successes(wh.read(S.LEDGER_TABLE)).select("source_file").distinct()
        fresh = batch.join(done, "source_file", "left_anti")
        verdicts = staging.file_verdicts(fresh, self.landing).join(
            fresh.select(F.col("source_file").alias("path")).distinct(), "path", "left_semi"
        )
        # One row per delivered file of this micro-batch.
        plan = verdicts.select("path", "accepted", "reason", "line_count", "first_flight_dt").collect()
        good = sorted(r["path"] for r in plan if r["accepted"])
        now = dt.datetime.now()
        row = wh.read(S.LEDGER_TABLE).agg(
            F.max("id").alias("m"), F.count_if(F.col("status") == F.lit(S.SUCCESS)).alias("s")
        ).first()
        next_id, next_seq = (row["m"] or 0) + 1, (row["s"] or 0) + 1
        if good:
            seq = batch.sparkSession.createDataFrame(
                [(p, next_seq + i) for i, p in enumerate(good)], "source_file string, _seq long"
            )
            typed = staging.type_lines(fresh.filter(F.col("source_file").isin(good))).join(
                F.broadcast(seq), "source_file", "inner"
            )
            rows = typed.withColumn(
                "flight_raw_id", F.shiftleft(F.col("_seq"), 32) + F.col("record_no").cast("long")
            ).withColumn("loaded_at", F.lit(now))
            wh.replace_files(S.STAGING_RAW_TABLE, rows.drop("_seq"), good)
        records = []
        for r in sorted(plan, key=lambda r: r["path"]):
            ok = bool(r["accepted"])
            records.append(
                (
                    next_id + len(records),
                    S.STAGING_FLOW,
                    r["path"],
                    r["first_flight_dt"],
                    int(r["line_count"]) if ok else 0,
                    S.SUCCESS if ok else S.ERROR,
                    None if ok else f"file rejected: {r['reason']}",
                    now,
                    now,
                )
            )
        if records:
            wh.append(S.LEDGER_TABLE, batch.sparkSession.createDataFrame(records, S.LEDGER_SCHEMA))


def start_staging_stream(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    landing: DataFrame,
    checkpoint: str,
    files_per_trigger: int | None = None,
):
    stream = read_landing_stream(spark, landing_dir, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(StagingSink(wh, landing))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class PartialAggregateSink:
    """foreachBatch writer of per-batch partial aggregates (idempotent on replay)."""

    def __init__(self, path: str, partial):
        self.path = path
        self.partial = partial

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.partial(batch) as part:
            (
                part.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.path)
            )


def hourly_delay_partials(landing: DataFrame, airports: DataFrame, zones: DataFrame):
    """Per micro-batch: accepted files' performed fact rows by hour, carrier and origin."""

    def partial(lay: Layers) -> DataFrame:
        # Unlike a time window, the truncated hour keeps rows without an instant.
        instant = F.col("flight_dttm_local")
        hour = F.to_date(instant).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(instant))
        return lay.performed.groupBy(hour.alias("window_start"), "carrier_code", "origin_airport_dk").agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.count_if(F.col("dep_delay_min") > F.lit(0)).alias("total_delayed_flights"),
            F.coalesce(F.sum(cents("dep_delay_min")), F.lit(0)).alias("delay_cents"),
            F.count("dep_delay_min").alias("delay_values"),
        )

    return over_batches(partial, landing, airports, zones)


HOURLY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("origin_airport_dk", T.LongType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("total_delayed_flights", T.LongType()),
        T.StructField("delay_cents", T.LongType()),
        T.StructField("delay_values", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
CANCEL_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("origin_airport_dk", T.LongType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("cancelled_flights", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def hourly_delays_result(spark: SparkSession, path: str) -> DataFrame:
    """The continuously maintained hourly delays: the sum of all batch partials."""
    parts = spark.read.schema(HOURLY_PARTIAL_SCHEMA).parquet(path)
    g = parts.groupBy("window_start", "carrier_code", "origin_airport_dk").agg(
        F.sum("total_flights").cast("long").alias("total_flights"),
        F.sum("total_delayed_flights").cast("long").alias("total_delayed_flights"),
        F.sum("delay_cents").alias("_c"),
        F.sum("delay_values").alias("_n"),
    )
    return g.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        "carrier_code",
        "origin_airport_dk",
        "total_flights",
        "total_delayed_flights",
        mean_from_cents(F.col("_c"), F.col("_n")).alias("avg_delay_mins"),
    )


def daily_cancellation_partials(landing: DataFrame, airports: DataFrame, zones: DataFrame):
    """Per micro-batch: accepted files' cancelled fact rows by day, origin and code."""

    def partial(lay: Layers) -> DataFrame:
        return lay.cancelled.groupBy(
            F.to_date("sched_dttm_local").alias("flight_date"), "origin_airport_dk", "cancellation_code"
        ).agg(F.count(F.lit(1)).alias("cancelled_flights"))

    return over_batches(partial, landing, airports, zones)


def daily_cancellations_result(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema(CANCEL_PARTIAL_SCHEMA).parquet(path)
    return parts.groupBy("flight_date", "origin_airport_dk", "cancellation_code").agg(
        F.sum("cancelled_flights").cast("long").alias("cancelled_flights")
    )


def start_partial_stream(
    spark: SparkSession, landing_dir: str, partial, out_path: str, checkpoint: str, files_per_trigger: int | None = None
):
    stream = read_landing_stream(spark, landing_dir, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(PartialAggregateSink(out_path, partial))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

