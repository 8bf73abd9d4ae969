"""Read-only queries over one delivery: ``(spark, base_dir, ...) -> DataFrame``.

``base_dir`` holds the input tables (see ``sources.inputs``).  Each function
composes the lazy layers of ``plans.context`` with one operator; none of them
writes anything.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import dimensions, facts, ledger, marts, monitoring, prediction, quality, reports, staging
from flightlake.plans.context import Layers
from flightlake.schemas import LANDING_PREFIX
from flightlake.sources import landing as landing_src


def _layers(spark: SparkSession, base_dir: str) -> Layers:
    return Layers.open(spark, base_dir)


# ----------------------------------------------------------------- parameters


def earliest_folder_date(spark: SparkSession, base_dir: str) -> str:
    """The earliest valid folder date of any flight file (a one-row job)."""
    lay = _layers(spark, base_dir)
    row = landing_src.discover_files(lay.inputs.landing).agg(F.min("folder_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise landing_src.LandingError("no flight file under a valid folder date")
    return row["d"].isoformat()


def latest_accepted_folder_date(spark: SparkSession, base_dir: str) -> str:
    """The latest folder date of an accepted file, else of any valid folder (one-row job)."""
    lay = _layers(spark, base_dir)
    row = lay.verdicts.agg(
        F.max(F.when(F.col("accepted"), F.col("folder_date"))).alias("ok"), F.max("folder_date").alias("any")
    ).first()
    d = row["ok"] or row["any"]
    if d is None:
        raise landing_src.LandingError("no flight file under a valid folder date")
    return d.isoformat()


# ----------------------------------------------------------------- landing and staging


def discover_files(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    """Flight files under the landing prefix (or one folder date); fails when none."""
    lay = _layers(spark, base_dir)
    return landing_src.require_files(landing_src.discover_files(lay.inputs.landing, folder_date))


def header_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_src.header_contract(_layers(spark, base_dir).inputs.landing)


def typed_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir).typed


def invalid_values_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return staging.invalid_values_by_file(lay.inputs.records, lay.inputs.landing)


def quarantine_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return staging.quarantine_rejected_lines(lay.inputs.records, lay.inputs.landing)


def dry_run_day(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    """Validates and profiles one folder's files; writes nothing."""
    folder_date = folder_date or earliest_folder_date(spark, base_dir)
    lay = _layers(spark, base_dir)
    return staging.dry_run(lay.inputs.records, lay.inputs.landing, landing_src.check_folder_date(folder_date))


def source_preview(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    folder_date = folder_date or earliest_folder_date(spark, base_dir)
    lay = _layers(spark, base_dir)
    return staging.source_preview(lay.inputs.records, lay.inputs.landing, landing_src.check_folder_date(folder_date))


def folder_date_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return staging.folder_date_mismatch(lay.inputs.records, lay.inputs.landing)


def reject_empty_files(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return staging.reject_empty_files(lay.inputs.records, lay.inputs.landing)


def duplicate_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_flight_lines(_layers(spark, base_dir).inputs.records)


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.redelivered_files(_layers(spark, base_dir).inputs.records)


def arrival_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arrival_lag_profile(_layers(spark, base_dir).typed_with_file)


def status_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_split_counts(_layers(spark, base_dir).typed_with_file)


def daily_network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_network_summary(_layers(spark, base_dir).typed)


def route_delay_ranking(spark: SparkSession, base_dir: str, min_flights: int = 50, k: int = 20) -> DataFrame:
    return reports.route_delay_ranking(_layers(spark, base_dir).typed, min_flights, k)


def carrier_monthly_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.carrier_monthly_on_time(_layers(spark, base_dir).typed)


def staging_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.staging_volume(_layers(spark, base_dir).typed)


def rows_per_file(spark: SparkSession, base_dir: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    return reports.rows_per_file(_layers(spark, base_dir).typed, prefix)


def top_routes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    lay = _layers(spark, base_dir)
    return reports.top_routes(lay.typed, lay.airports, k)


def zone_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return reports.zone_coverage(lay.typed, lay.zones, lay.airports)


def missing_airport_codes(spark: SparkSession, base_dir: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    lay = _layers(spark, base_dir)
    return reports.missing_airport_codes(lay.typed, lay.airports, prefix)


def approx_distinct_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_tails(_layers(spark, base_dir).typed)


# ----------------------------------------------------------------- dimensions


def load_airports_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed airport dimension, after validating the directory."""
    lay = _layers(spark, base_dir)
    dimensions.validate_airports(lay.inputs.airport_directory)
    return lay.airports


def reload_timezones_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir).zones


def airport_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return dimensions.airport_code_conflicts(lay.airports, lay.zones)


# ----------------------------------------------------------------- facts and marts


def departure_instants(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return facts.departure_instants(lay.typed, lay.zones)


def build_flights_performed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir).performed


def build_flights_cancelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir).cancelled


def build_flight_delays(spark: SparkSession, base_dir: str, report_tz: str = "UTC") -> DataFrame:
    return marts.flight_delays(_layers(spark, base_dir).performed, report_tz)


def build_flight_cancellations(spark: SparkSession, base_dir: str, report_tz: str = "UTC") -> DataFrame:
    return marts.flight_cancellations(_layers(spark, base_dir).cancelled, report_tz)


def flight_delays_local_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay mart by the origin's local clock; each fact row keeps its zone."""
    lay = _layers(spark, base_dir)
    fact = lay.performed_from(lay.typed, extra=("zone",))
    return marts.flight_delays_local_hour(fact)


def flight_cancellations_local_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation mart by the origin's local clock; each fact row keeps its zone."""
    lay = _layers(spark, base_dir)
    fact = lay.cancelled_from(lay.typed, extra=("zone",))
    return marts.flight_cancellations_local_hour(fact)


def delays_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.delays_by_carrier(_layers(spark, base_dir).performed)


def daily_origin_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.daily_origin_delays(_layers(spark, base_dir).both_facts)


def origin_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.origin_hour_profile(_layers(spark, base_dir).performed)


def cancellations_by_code_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.cancellations_by_code_carrier(_layers(spark, base_dir).both_facts)


def flight_type_range_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.flight_type_range_mix(_layers(spark, base_dir).performed)


def origin_carrier_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.origin_carrier_share(_layers(spark, base_dir).performed)


def delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.delay_histogram(_layers(spark, base_dir).performed)


def delay_cause_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.delay_cause_shares(_layers(spark, base_dir).performed)


def delay_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.delay_reason_counts(_layers(spark, base_dir).performed)


def approx_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.approx_delay_percentiles(_layers(spark, base_dir).performed)


# ----------------------------------------------------------------- monitoring


def latest_flight_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest delivered version of every flight."""
    return monitoring.latest_flight_versions(_layers(spark, base_dir).typed_with_file)


def aircraft_rotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every aircraft followed from flight to flight."""
    lay = _layers(spark, base_dir)
    return monitoring.aircraft_rotations(monitoring.latest_flight_versions(lay.typed_with_file), lay.zones)


def predict_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delays of the latest flights, foretold at take-off from earlier ones."""
    return prediction.predict_arrival_delay(_layers(spark, base_dir).typed)


def carrier_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly delays per carrier with the change from the week before."""
    return monitoring.carrier_delay_trend(_layers(spark, base_dir).performed)


def origin_delay_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which an origin's departures ran far later than usual there."""
    return monitoring.origin_delay_alerts(_layers(spark, base_dir).performed)


# ----------------------------------------------------------------- ledger


def pending_files(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    lay = _layers(spark, base_dir)
    files = landing_src.discover_files(lay.inputs.landing, folder_date)
    return ledger.pending_files(files, lay.inputs.ledger)


def load_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.load_log_summary(_layers(spark, base_dir).inputs.ledger)


def duplicate_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.duplicate_loads(_layers(spark, base_dir).inputs.ledger)


def latest_success(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.latest_success(_layers(spark, base_dir).inputs.ledger)


def load_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    return ledger.load_retry_report(lay.inputs.ledger, lay.inputs.landing)


def reconcile_load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    lay = _layers(spark, base_dir)
    counts = lay.typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    return ledger.reconcile_load_log(counts, lay.inputs.ledger)


# ----------------------------------------------------------------- quality gates


def check_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_airports(_layers(spark, base_dir).airports)


def check_staged_flights(spark: SparkSession, base_dir: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    return quality.check_staged_flights(_layers(spark, base_dir).typed, prefix)


def check_fact_keys_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of both facts' key columns, from one pass over the lines."""
    return quality.fact_keys_not_null_by_status(_layers(spark, base_dir).both_facts)


def check_fact_key_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys of both facts, from one pass over the lines."""
    return quality.fact_key_unique_by_status(_layers(spark, base_dir).both_facts)


def staging_report(lay: Layers, typed: DataFrame, ledger_df: DataFrame, prefix: str) -> DataFrame:
    """The staging gate's rows for one prefix (airports, staged rows, ledger, links)."""
    counts = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    recon = ledger.reconcile_load_log(counts, ledger_df)
    failed = recon.filter(F.col("source_file").startswith(prefix) & ~F.col("passed"))
    missing = reports.missing_airport_codes(typed, lay.airports, prefix)
    return (
        quality.check_airports(lay.airports)
        .unionByName(quality.check_staged_flights(typed, prefix))
        .unionByName(quality.ledger_row(failed, prefix))
        .unionByName(quality.missing_code_rows(missing, prefix))
    )


def check_staging(spark: SparkSession, base_dir: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """The staging gate over the accepted staging rows and the given ledger."""
    lay = _layers(spark, base_dir)
    return staging_report(lay, lay.typed, lay.inputs.ledger, prefix)


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row count per warehouse table.

    A mart's rows add up to its fact's, so each fact is built once for both counts.
    """
    lay = _layers(spark, base_dir)
    tables = [
        ("stg.flights_raw", lay.typed),
        ("stg.airports", lay.airports),
        ("meta.etl_load_log", lay.inputs.ledger),
        ("dds.airports_timezones", lay.zones),
    ]
    built = [
        ("dds.flights_performed", "dm.flight_delays", marts.flight_delays(lay.performed), "total_flights"),
        ("dds.flights_cancelled", "dm.flight_cancellations", marts.flight_cancellations(lay.cancelled), "total_cancelled_flights"),
    ]
    rows = F.count(F.lit(1))
    counts = [df.agg(rows.alias("rows_cnt")).select(F.lit(name).alias("table_name"), "rows_cnt") for name, df in tables]
    for fact, mart, df, flights in built:
        pair = F.array(
            F.struct(F.lit(fact).alias("table_name"), F.coalesce(F.sum(flights), F.lit(0)).alias("rows_cnt")),
            F.struct(F.lit(mart).alias("table_name"), rows.alias("rows_cnt")),
        )
        counts.append(df.agg(pair.alias("pair")).select(F.inline("pair")))
    return reduce(DataFrame.unionByName, counts)


def first_week(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """The first seven UTC dates of the performed fact (default repair range)."""
    row = _layers(spark, base_dir).performed.agg(F.min(F.to_date("flight_dttm_local")).alias("d")).first()
    start = row["d"] or dt.date(2024, 3, 1)
    return start.isoformat(), (start + dt.timedelta(days=6)).isoformat()


# ----------------------------------------------------------------- incremental modes


def watermark_batch(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    """Rows a date-watermark incremental run at folder date D would select."""
    from flightlake.plans import build

    folder_date = folder_date or latest_accepted_folder_date(spark, base_dir)
    return build.watermark_batch(_layers(spark, base_dir), landing_src.check_folder_date(folder_date))


def watermark_skipped_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performed lines a daily watermark replay never selects, per flight date."""
    from flightlake.plans import build

    return build.watermark_replay(_layers(spark, base_dir))


def load_outcomes(spark: SparkSession, base_dir: str, folder_date: str | None = None) -> DataFrame:
    """Files of a folder-date run by outcome, evaluated over the given ledger."""
    from flightlake.plans import ingest

    folder_date = folder_date or earliest_folder_date(spark, base_dir)
    lay = _layers(spark, base_dir)
    return ingest.load_outcomes(lay.inputs.records, lay.inputs.landing, lay.inputs.ledger, folder_date)
