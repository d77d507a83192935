"""Operators on small hand-built rows, including edge cases the tables may lack."""

from __future__ import annotations

import datetime as dt

from gridmargin.operators import dispatch, quality, receipts


def test_hour_spine_covers_leap_year(spark):
    areas = spark.createDataFrame([("A",), ("A",), ("B",)], "area string")
    spine = dispatch.hour_spine(areas, 2024)
    assert spine.count() == 2 * 366 * 24
    assert spine.select("area", "date", "hour").distinct().count() == 2 * 366 * 24


def test_drop_peak_receipts_drops_every_peak_copy_and_null_costs(spark):
    rows = [(1, 5.0), (2, 9.0), (3, 9.0), (4, None), (5, 1.0)]
    df = spark.createDataFrame(rows, "plant_id int, fuel_cost double")
    kept = sorted(r.plant_id for r in receipts.drop_peak_receipts(df).collect())
    assert kept == [1, 5]


def test_histogram_of_a_single_value_puts_it_in_the_first_bin(spark):
    fr = spark.createDataFrame([("X", 3.0), ("X", 3.0), ("Y", 0.0), ("Y", 10.0), ("Y", None)],
                               "ba_code string, hr_diff double")
    hist = {(r.ba_code, r.bin): r["count"] for r in quality.heat_rate_diff_histogram(fr).collect()}
    assert hist[("X", 1)] == 2 and sum(v for (a, _), v in hist.items() if a == "X") == 2
    # The maximum falls in the last bin, not past it.
    assert hist[("Y", 1)] == 1 and hist[("Y", 5)] == 1
    assert len(hist) == 10


def test_validate_hourly_load_reports_missing_dates_and_repeats(spark):
    cols = ", ".join(f"he{h:02d} double" for h in range(1, 25))
    day = [100.0] * 24
    bad_day = [None] + [-1.0] + [100.0] * 22
    rows = [("A", dt.date(2024, 1, 1), *day), ("A", dt.date(2024, 1, 1), *day),
            ("A", dt.date(2024, 1, 2), *bad_day)]
    raw = spark.createDataFrame(rows, f"area string, date date, {cols}")
    issues = quality.validate_hourly_load(raw, 2024).toPandas()
    counts = issues.groupby("issue").size().to_dict()
    assert counts["missing_date"] == 364
    assert counts["repeated_row"] == 1
    assert counts["null_load"] == 1 and counts["non_positive"] == 1
