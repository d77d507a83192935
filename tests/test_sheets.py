"""Raw sheet exports against Python's own CSV reader, and emissions avoided on hand-built hours."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridmargin.operators import reports
from gridmargin.plans import jobs
from gridmargin.sources import sheets


def plain_number(text: str | None) -> float | None:
    text = (text or "").strip(" ")
    return float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None


def sheet_lines(spark, folder: str, sheet: str) -> dict[str, list[tuple[int, list[str]]]]:
    files = defaultdict(list)
    rows = spark.read.parquet(os.path.join(folder, "sheet_exports.parquet")).where(F.col("sheet") == sheet).distinct()
    for r in sorted(rows.collect(), key=lambda r: (r.file, r.line_no)):
        files[r.file].append((r.line_no, next(csv.reader([r.line]), [])))
    return files


def plant_rows(files):
    """(file, line_no, values by header) of every data line."""
    for file, lines in files.items():
        header = None
        for line_no, fields in lines:
            if header is None:
                names = [f.strip(" ") for f in fields]
                header = names if "Plant Id" in names else None
                continue
            row = {n: f or None for n, f in zip(header, fields)}
            if re.fullmatch("[0-9]+", (row.get("Plant Id") or "").strip(" ")):
                yield file, line_no, row


def test_fields_of_a_line(spark):
    lines = ['a,b', ',', '', '"a, ""b""", c ,,"x"', ',"",1', '"open,2', '"a"",",b']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(sheets.csv_fields(F.col("line"))).collect()
    assert [r[0] for r in rows] == [
        ["a", "b"], [None, None], [None], ['a, "b"', " c ", None, "x"], [None, None, "1"], ['"open', "2"], ['a",', "b"]]


def test_receipts_from_sheets(spark, small_dir):
    listed = {(int(r["Plant Id"]), r["Plant Name"]) for _, _, r in plant_rows(sheet_lines(spark, small_dir, sheets.GENERATORS))
              if r["NERC Region"] == "RFC"}
    expected = set()
    for file, line_no, r in plant_rows(sheet_lines(spark, small_dir, sheets.RECEIPTS)):
        if (int(r["Plant Id"]), r["Plant Name"]) in listed:
            cost = plain_number(r["FUEL_COST"])
            expected.add((file, line_no, int(r["YEAR"]), int(r["MONTH"]), int(r["Plant Id"]), r["Plant Name"],
                          r["Plant State"], r["Purchase Type"], r["FUEL_GROUP"], r["ENERGY_SOURCE"],
                          None if cost is None else cost / 100))
    found = [tuple(r) for r in jobs.regional_receipts_from_sheets(spark, small_dir).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_prices_from_sheets(spark, small_dir):
    expected = {}
    for _, lines in sorted(sheet_lines(spark, small_dir, sheets.PRICES).items()):
        for _, fields in lines:
            date = re.fullmatch("([0-9]+)/([0-9]+)/([0-9]{4})", fields[2].strip(" ")) if len(fields) > 2 else None
            if date and fields[0]:
                month, day, year = map(int, date.groups())
                for hour in (4, 24):
                    price = plain_number(fields[hour + 2] if len(fields) > hour + 2 else None)
                    expected.setdefault((fields[0], dt.date(year, month, day), hour), (day, month, year, price))
    found = jobs.market_prices_from_sheets(spark, small_dir, hours=(24, 4)).collect()
    assert expected and len(found) == len(expected)
    assert {(r.area, r.date, r.hour): (r.day, r.month, r.year, r.lmp) for r in found} == expected
    with pytest.raises(ValueError, match="hours"):
        jobs.market_prices_from_sheets(spark, small_dir, hours=(25,))


def test_avoided_emissions(spark):
    day = dt.date(2024, 3, 5)
    results = spark.createDataFrame(
        [(2, "A", day, 1, "ok", 0.5, 1.0, 2.0), (2, "A", day, 2, "ok", 0.0, 0.0, 0.0), (2, "A", day, 3, "ok", None, 1.0, 1.0),
         (2, "A", day, 4, "no_load", None, None, None), (2, "B", day, 1, "ok", 1.0, 1.0, 1.0)],
        "scenario int, area string, date date, hour int, status string, co2_rate double, nox_rate double, so2_rate double")
    blocks = spark.createDataFrame(
        [("A", day, h, "WIND", 10.0) for h in (1, 2, 3, 4)] + [("A", day, 1, "STORAGE", -4.0), ("B", day, 1, "WIND", None)],
        "area string, date date, hour int, fuel string, capacity_mw double")
    assert sorted(tuple(r) for r in reports.avoided_emissions(results, blocks).collect()) == [
        (2, "A", 3, "STORAGE", 1, -4.0, -2.0, -4.0, -8.0, 0.5), (2, "A", 3, "WIND", 2, 20.0, 5.0, 10.0, 20.0, 0.25),
        (2, "B", 3, "WIND", 1, 0.0, 0.0, 0.0, 0.0, None)]
