"""Delivered gzip CSV files parsed into the line table (files made up for the test)."""

from __future__ import annotations

import csv
import gzip
import io
import os

import pytest

from flightlake.operators import staging
from flightlake.schemas import RAW_FLIGHT_COLUMNS
from flightlake.session import run_dir
from flightlake.sources import csv_files


def write_gz(path: str, header: list[str], rows: list[list[str]], bom: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    text = ("﻿" if bom else "") + buf.getvalue()
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_wide_files_and_empty_or_repeated_names_bind_right(spark):
    root = run_dir(spark, "csv-wide")
    folder = os.path.join(root.replace("file:", ""), "ontime", "2024-03-05")
    wide = [f"Extra{i}" for i in range(86)] + RAW_FLIGHT_COLUMNS
    values = [f"x{i}" for i in range(86)] + row(base_values(cancelled="1.00"), RAW_FLIGHT_COLUMNS)
    write_gz(os.path.join(folder, "wide.csv.gz"), wide, [values, values + [f"y{i}" for i in range(40)]])
    gap = RAW_FLIGHT_COLUMNS[:3] + [""] + RAW_FLIGHT_COLUMNS[3:]
    values = row(base_values(), RAW_FLIGHT_COLUMNS)
    write_gz(os.path.join(folder, "gap.csv.gz"), gap, [values[:3] + ["none"] + values[3:]])
    twice = ["Origin", *RAW_FLIGHT_COLUMNS]
    write_gz(os.path.join(folder, "twice.csv.gz"), twice, [["OLD", *values]])
    lines, _ = csv_files.read_flight_lines(spark, root)
    got = {(r["source_file"].split("/")[-1], r["record_no"]): r for r in lines.collect()}
    assert got["wide.csv.gz", 1]["cancelled"] == "1.00" and got["wide.csv.gz", 1]["n_fields"] == 110
    assert got["wide.csv.gz", 2]["extra_fields"] == ",".join(f"y{i}" for i in range(40))
    assert (got["gap.csv.gz", 1]["dest"], got["gap.csv.gz", 1]["distance"]) == ("BBB", "612.00")
    assert got["twice.csv.gz", 1]["origin"] == "AAA"


def row(values: dict, order: list[str]) -> list[str]:
    return [values.get(c, "") for c in order]


def base_values(**over):
    v = {c: "" for c in RAW_FLIGHT_COLUMNS}
    v.update(flightdate="2024-03-05", reporting_airline="QQ", tail_number="N1QQ", origin="AAA", dest="BBB",
             distance="612.00", crsdeptime="0830", depdelayminutes="0.00", cancelled="0.00")
    v.update(over)
    return v


def test_lines_bind_by_header_and_keep_odd_values(spark):
    root = run_dir(spark, "csv-test")
    folder = os.path.join(root.replace("file:", ""), "ontime", "2024-03-05")
    padded = [f" {c.upper()} " for c in RAW_FLIGHT_COLUMNS]
    write_gz(
        os.path.join(folder, "a.csv.gz"),
        padded,
        [
            row(base_values(tail_number='N,1 "Q"\nQ'), RAW_FLIGHT_COLUMNS),
            row(base_values(), RAW_FLIGHT_COLUMNS)[:20],
            row(base_values(), RAW_FLIGHT_COLUMNS) + ["9", "extra"],
            row(base_values(origin="NA", distance=""), RAW_FLIGHT_COLUMNS),
        ],
        bom=True,
    )
    reordered = list(reversed(RAW_FLIGHT_COLUMNS))
    write_gz(os.path.join(folder, "sub", "b.csv.gz"), reordered, [row(base_values(dest="CCC"), reordered)])
    with open(os.path.join(folder, "notes.csv"), "w") as f:
        f.write("FlightDate,Note\n")
    lines, headers = csv_files.read_flight_lines(spark, root)
    got = {(r["source_file"], r["record_no"]): r for r in lines.collect()}
    a, b = "ontime/2024-03-05/a.csv.gz", "ontime/2024-03-05/sub/b.csv.gz"
    assert set(got) == {(a, 1), (a, 2), (a, 3), (a, 4), (b, 1)}
    assert got[(a, 1)]["tail_number"] == 'N,1 "Q"\nQ' and got[(a, 1)]["n_fields"] == 24
    assert got[(a, 2)]["n_fields"] == 20 and got[(a, 2)]["cancelled"] is None
    assert got[(a, 3)]["n_fields"] == 26 and got[(a, 3)]["extra_fields"] == "9,extra"
    assert got[(a, 4)]["origin"] == "NA" and got[(a, 4)]["distance"] is None
    assert got[(b, 1)]["dest"] == "CCC" and got[(b, 1)]["origin"] == "AAA"
    listing = csv_files.landing_listing(spark, root, headers)
    paths = {r["path"] for r in listing.collect()}
    # Spark's file listing skips hidden names such as _SUCCESS; other objects are listed.
    assert {a, b, "ontime/2024-03-05/notes.csv"} <= paths
    verdicts = {r["path"]: r["reason"] for r in staging.file_verdicts(lines, listing).collect()}
    assert verdicts[a] == "long_line" and verdicts[b] is None


def test_long_values_and_broken_wide_lines_load(spark):
    root = run_dir(spark, "csv-long")
    folder = os.path.join(root.replace("file:", ""), "ontime", "2024-03-05")
    long = 'x,"' * 350_000
    broken = row(base_values(), RAW_FLIGHT_COLUMNS) + ['a,"b"', "", *["9"] * 100_000]
    lines = [row(base_values(tail_number=long), RAW_FLIGHT_COLUMNS), broken, row(base_values(), RAW_FLIGHT_COLUMNS)]
    write_gz(os.path.join(folder, "a.csv.gz"), RAW_FLIGHT_COLUMNS, lines)
    rows, _ = csv_files.read_flight_lines(spark, root)
    first, second, third = rows.orderBy("record_no").collect()
    assert first["tail_number"] == long and first["n_fields"] == 24 and first["extra_fields"] is None
    assert second["n_fields"] == 100_026 and second["extra_fields"] == 'a,"b",,' + ",".join(["9"] * 100_000)
    assert second["dest"] == "BBB" and third["n_fields"] == 24
    assert len(csv_files.read_csv_rows(spark, [folder]).first()["_fields"]) == 24


def write_csv(spark, rows):
    path = run_dir(spark, "csv-one").replace("file:", "") + ".csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return path


def test_airport_directory_binds_by_exact_name(spark):
    from flightlake.schemas import AIRPORT_REQUIRED_COLUMNS as names

    header = ["ID", *reversed(names), "id2"]
    odd = {"id": " 7 ", "continent": "NA", "name": 'Old "A", é\r\nB ', "keywords": "k, " * 100_000}
    rows = [["9", *(odd.get(n, "") for n in reversed(names)), "x"]] * 2
    found = csv_files.read_airport_directory(spark, write_csv(spark, [header, *rows])).collect()
    assert [r.asDict() for r in found] == [{n: odd.get(n) for n in names}] * 2
    with pytest.raises(ValueError, match="id, keywords"):
        short = ["ID", *(n for n in names if n not in ("id", "keywords"))]
        csv_files.read_airport_directory(spark, write_csv(spark, [short, ["1"] * len(short)]))


def test_zone_file_takes_two_columns_by_position(spark):
    rows = [["tz", "code"], ["AAA", " Etc/UTC "], ["NA", "nan"], ["NAN", "UTC"], ["", ""], ["AAA", " Etc/UTC "]]
    found = csv_files.read_zone_file(spark, write_csv(spark, rows))
    assert found.columns == ["iata_code", "timezone"]
    expected = [("AAA", " Etc/UTC "), (None, None), ("NAN", "UTC"), (None, None), ("AAA", " Etc/UTC ")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    for wrong in ([["a"], ["1"]], [["a", "b", "c"], ["1", "2", "3"]], [["a", "b"], ["1", "2", "3"]]):
        with pytest.raises(ValueError, match="instead of two"):
            csv_files.read_zone_file(spark, write_csv(spark, wrong))


def test_lines_are_not_shuffled_to_their_headers(spark, tmp_path, capsys):
    root = tmp_path / "ontime"
    root.mkdir()
    for i, names in enumerate([RAW_FLIGHT_COLUMNS, RAW_FLIGHT_COLUMNS[::-1] + ["more"]]):
        with gzip.open(root / f"{i}.csv.gz", "wt") as out:
            out.write(",".join(names) + "\n" + ",".join(f"{n}-{i}" for n in names) + "\n")
    lines, _ = csv_files.read_flight_lines(spark, str(root))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with files that are far too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines.explain()
        rows = lines.orderBy("source_file").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    for i, row in enumerate(rows):
        assert [row[n] for n in RAW_FLIGHT_COLUMNS] == [f"{n}-{i}" for n in RAW_FLIGHT_COLUMNS]
