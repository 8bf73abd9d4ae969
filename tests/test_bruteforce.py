"""Queries without a compact SQL form, checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from flightlake.plans import reports as R
from flightlake.schemas import NUMERIC_RAW_COLUMNS, RAW_FLIGHT_COLUMNS

PLAIN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_redelivered_files(spark, sf001):
    rec = table(sf001, "flight_records")
    content = {}
    for path, g in rec.groupby("source_file"):
        g = g.sort_values("record_no")
        content[path] = (tuple(g["record_no"]), tuple(map(tuple, g[RAW_FLIGHT_COLUMNS].astype(object).where(g[RAW_FLIGHT_COLUMNS].notna(), None).values)))
    groups = {}
    for path, c in content.items():
        groups.setdefault(c, []).append(path)
    want = set()
    for paths in groups.values():
        if len(paths) > 1:
            for p in paths:
                want.add((p, min(paths), len(paths), len(content[p][0])))
    got = {tuple(r) for r in R.redelivered_files(spark, sf001).collect()}
    assert got == want and want


def test_approx_distinct_tails_within_five_percent(spark, sf001):
    typed = R.typed_flights(spark, sf001).filter("cancelled = false").toPandas()
    exact = typed.groupby(["carrier_code", "year", "month"], dropna=False)["tail_num"].nunique()
    got = {(r["carrier_code"], r["year"], r["month"]): r["tails_est"] for r in R.approx_distinct_tails(spark, sf001).collect()}
    for key, n in exact.items():
        k = tuple(None if pd.isna(x) else x for x in key)
        est = got[k]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_approx_percentiles_rank_bounds(spark, sf001):
    perf = R.build_flights_performed(spark, sf001).select("origin_airport_dk", "dep_delay_min").toPandas()
    perf = perf[perf["dep_delay_min"].notna()]
    rows = R.approx_delay_percentiles(spark, sf001).collect()
    for r in rows:
        key = r["origin_airport_dk"]
        vals = perf[perf["origin_airport_dk"].isna()] if key is None else perf[perf["origin_airport_dk"] == key]
        v = sorted(vals["dep_delay_min"])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = r[name]
            assert x in v
            at_most = sum(1 for y in v if y <= x)
            below = sum(1 for y in v if y < x)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_watermark_replay_matches_step_by_step_simulation(spark, sf001):
    """Replays the daily builds literally: select, merge, recompute the watermark."""
    from flightlake.plans.context import Layers
    from pyspark.sql import functions as F

    lay = Layers.open(spark, sf001)
    v = lay.verdicts.filter("accepted").select(F.col("path").alias("source_file"), "folder_date")
    fact = lay.performed_from(lay.typed.join(v, "source_file"), extra=(F.col("folder_date"), F.col("flight_dt"), F.col("source_file"), F.col("record_no")))
    rows = fact.select("folder_date", "flight_dt", "source_file", "record_no", F.to_date("flight_dttm_local").alias("d")).toPandas()
    lines = lay.typed.filter("cancelled = false").join(v, "source_file").select("folder_date", "flight_dt", "source_file", "record_no").toPandas()
    folders = sorted(r[0] for r in v.select("folder_date").distinct().collect())
    selected, wm = set(), None
    for i, f in enumerate(folders):
        if i == 0:
            batch = lines[lines["folder_date"] <= f]
        elif wm is None:
            batch = lines.iloc[0:0]
        else:
            batch = lines[(lines["folder_date"] <= f) & (lines["flight_dt"] > wm)]
        keys = set(zip(batch["source_file"], batch["record_no"]))
        selected |= keys
        dates = rows[[k in keys for k in zip(rows["source_file"], rows["record_no"])]]["d"].dropna()
        if len(dates):
            wm = max(dates) if wm is None else max(wm, max(dates))
    lines["sel"] = [k in selected for k in zip(lines["source_file"], lines["record_no"])]
    g = lines.groupby("flight_dt").agg(skipped=("sel", lambda s: int((~s).sum())), total=("sel", "size"))
    want = {(d, int(r.skipped), int(r.total)) for d, r in g.iterrows() if r.skipped > 0}
    got = {tuple(r) for r in R.watermark_skipped_days(spark, sf001).collect()}
    assert got == want and want


def test_invalid_values_by_file(spark, sf001):
    rec = table(sf001, "flight_records")
    landing = table(sf001, "landing_files")
    rec = rec[rec["source_file"].str.endswith(".csv.gz")]

    def header_width(h):
        h = "" if h is None else h
        return len(h[1:].split(",") if h.startswith("\ufeff") else h.split(","))

    widths = {p: header_width(h) for p, h in zip(landing["path"], landing["header_line"])}
    want = {}

    def bad_date(s):
        if s is None or pd.isna(s):
            return True
        try:
            parts = s.split("-")
            assert len(parts) == 3 and len(parts[0]) == 4 and all(p.isdigit() for p in parts)
            dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
            return False
        except (AssertionError, ValueError):
            return True

    for r in rec.itertuples(index=False):
        bad = []
        if bad_date(r.flightdate):
            bad.append(("flightdate", None if pd.isna(r.flightdate) else r.flightdate))
        for c in NUMERIC_RAW_COLUMNS:
            val = getattr(r, c)
            if val is not None and not pd.isna(val) and val != "" and not pd.Series([val]).str.match(PLAIN).iloc[0]:
                bad.append((c, val))
        if r.source_file in widths and r.n_fields > widths[r.source_file]:
            bad.append(("_fields", None))
        for c, val in bad:
            key = (r.source_file, c)
            n, first, ex = want.get(key, (0, None, None))
            if first is None or r.record_no < first:
                first, ex = r.record_no, val
            want[key] = (n + 1, first, ex)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in R.invalid_values_by_file(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["header_contract", "discover_files", "pending_files", "load_retry_report", "reconcile_load_log"])
def test_ledger_and_landing_reports_are_consistent(spark, sf001, name):
    df = getattr(R, name)(spark, sf001)
    rows = df.collect()
    key = df.columns[0]
    assert len({r[key] for r in rows}) == len(rows)
