"""Physical plans: broadcast lookups, pruned and filtered scans, no Python in the hot path."""

from __future__ import annotations

from flightlake.plans import reports as R


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_broadcast_their_lookups_and_never_shuffle_lines(spark, sf001):
    text = plan_text(R.build_flights_performed(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_mart_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(R.build_flight_delays(spark, sf001))
    assert "PushedFilters" in text
    # Columns no fact or mart needs stay unread.
    scans = [line for line in text.split("\n") if "FileScan parquet" in line and "flight_records" in line]
    assert scans and all("wheelson" not in s and "arrtime" not in s and "tail_number" not in s for s in scans)


def test_no_python_anywhere_in_registered_read_queries(spark, sf001):
    for name in ("typed_flights", "build_flight_delays", "duplicate_flight_lines", "redelivered_files", "top_routes"):
        text = plan_text(getattr(R, name)(spark, sf001))
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
