"""Hand-built rows with known answers. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridmargin.functions.columns import fuel_cost_rejected, parse_fuel_cost
from gridmargin.operators import dispatch, reports
from gridmargin.operators.stats import box_stats, exact_quantiles
from gridmargin.plans import jobs
from gridmargin.sources import sinks


def test_costs_take_plain_decimals_only(spark):
    texts = ["250", " 12.5 ", ".", "", None, "NaN", "Infinity", "12d", "-3.", ".5", "1e3"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(
        parse_fuel_cost(F.col("t")).alias("cost"), fuel_cost_rejected(F.col("t")).alias("rejected")).collect()
    assert [r.cost for r in rows] == [2.5, 0.125, None, None, None, None, None, None, -0.03, 0.005, None]
    assert [bool(r.rejected) for r in rows] == [t in ("NaN", "Infinity", "12d", "1e3") for t in texts]


def test_null_group_has_box_statistics(spark):
    rows = [("A", None, float(v)) for v in (1, 2, 3, 4, 100)] + [("A", "GAS", 7.0), ("A", "GAS", None)]
    found = {r.fuel: r for r in box_stats(spark.createDataFrame(rows, "ba string, fuel string, v double"),
                                          ["ba", "fuel"], "v").collect()}
    odd = found[None]
    assert (odd.q1, odd.median, odd.q3, odd.whisker_low, odd.whisker_high, odd.n_outliers, odd.n) == (2, 3, 4, 1, 4, 1, 5)
    assert (found["GAS"].median, found["GAS"].n) == (7, 1)


def test_quantiles_of_a_group_spread_over_tasks(spark):
    rows = spark.range(1001).select(F.lit("x").alias("k"), (F.col("id") * 3 % 1001).cast("double").alias("value"))
    found = exact_quantiles(rows.repartition(7), ["k"], "value", {"a": 0.25, "b": 0.5, "c": 0.999}).first()
    assert (found.a, found.b, found.c, found.n) == (250, 500, pytest.approx(999), 1001)


def test_must_run_blocks_keep_every_year_and_rows_without_a_time(spark):
    rows = [("A", dt.datetime(2024, 1, 1, 5), dt.date(2024, 1, 1), 1, "Wind", 5.0),
            ("A", dt.datetime(2024, 1, 1, 6), dt.date(2024, 1, 1), 1, "Wind", 9.0),
            ("A", None, dt.date(2025, 1, 1), 1, "Wind", 8.0), ("A", None, dt.date(2025, 1, 1), 1, "Wind", 7.0)]
    schema = "area string, datetime_beginning_utc timestamp, date date, hour_ending int, fuel_type string, mw double"
    found = dispatch.must_run_blocks(spark.createDataFrame(rows, schema)).orderBy("date").collect()
    assert [(r.date.year, r.capacity_mw) for r in found] == [(2024, 5.0), (2025, 7.0)]


def test_published_runs_stay_readable(spark, tmp_path):
    path = os.path.join(tmp_path, "table")
    first = sinks.publish(spark.createDataFrame([(1, "001")], "v int, area string"), path, ("area",))
    second = sinks.publish(spark.createDataFrame([(2, "001")], "v int, area string"), path, ("area",))
    assert [tuple(r) for r in first.collect()] == [(1, "001")]
    assert [tuple(r) for r in second.collect()] == [(2, "001")]
    assert sinks.read_current(spark, path).first().v == 2


def test_hours_of_a_range():
    hours = jobs.hours_between((dt.date(2024, 2, 28), 23), (dt.date(2024, 3, 1), 2))
    assert len(hours) == 28 and hours[0] == (dt.date(2024, 2, 28), 23) and hours[-1] == (dt.date(2024, 3, 1), 2)
    assert jobs.hours_between((dt.date(2024, 5, 1), 9), (dt.date(2024, 5, 1), 8)) == []
    with pytest.raises(ValueError):
        jobs.hours_between((dt.date(2024, 5, 2), 1), (dt.date(2024, 5, 1), 1))
    with pytest.raises(ValueError):
        jobs.hours_between((dt.date(2024, 5, 1), 0), (dt.date(2024, 5, 1), 1))


def test_depth_counts_capacity_after_the_marginal_block(spark):
    day = dt.date(2024, 1, 1)
    results = spark.createDataFrame([(2, "A", day, 1, "ok", 15.0, 20.0), (2, "A", day, 2, "ok", 95.0, None)],
                                    "scenario int, area string, date date, hour int, status string, load_mw double, marginal_cost double")
    blocks = [(10.0, 10.0, 10.0), (20.0, 10.0, 20.0), (20.0, 5.0, 25.0), (24.9, 7.0, 32.0), (25.1, 50.0, 82.0), (None, 20.0, 102.0)]
    stack = spark.createDataFrame([(2, "A", day, h, *b) for h in (1, 2) for b in blocks],
                                  "scenario int, area string, date date, hour int, marginal_cost double, capacity_mw double, running_mw double")
    found = reports.stack_depth(results, stack, 5.0).first()
    assert (found.mean_depth_mw, found.mean_depth_share, found.n_hours, found.n_unpriced) == (12.0, 0.8, 1, 1)


def test_date_range_equals_the_hours_of_the_full_run(spark, small_dir):
    part = jobs.date_range_marginal_run(spark, small_dir)
    full = jobs.hourly_marginal_generators(spark, small_dir)
    inside = full.where("date = '2024-02-29' or (date = '2024-02-28' and hour >= 23) or (date = '2024-03-01' and hour <= 2)")
    assert part.count() == inside.count() == 28 * part.select("area").distinct().count()
    assert part.exceptAll(inside).count() == 0


def test_swapping_scenarios_turns_the_sign(spark, small_dir):
    one = jobs.marginal_results_by_scenario_delta(spark, small_dir, base=2, other=3)
    two = jobs.marginal_results_by_scenario_delta(spark, small_dir, base=3, other=2).select(
        "area", "date", "hour", F.col("cost_delta").alias("back"), F.col("moved").alias("moved_back"))
    wrong = one.join(two, ["area", "date", "hour"]).where("cost_delta <> -back or moved <> moved_back")
    assert wrong.count() == 0 and one.count() > 0


def test_results_of_two_areas_and_methods_come_back_unchanged(spark, tmp_path):
    days = [(2, "001", 1, 5, 2, 2024, 10.25, 7, "GAS", 0.1, 0.2, 1e-9, None), (3, "001", 1, 5, 2, 2024, 10.25, 8, "COAL", 1.0, 0.0, 0.0, 0.0),
            (2, "B, C", 24, 31, 12, 2024, None, None, None, None, None, None, None), (2, "B, C", 2, 31, 12, 2024, 5.0, None, "Non-fossil", 0.0, 0.0, 0.0, 0.0)]
    schema = ", ".join(f"{c} {t}" for c, t in sinks.RESULT_TYPES.items())
    saved = sinks.write_result_layout(spark.createDataFrame(days, schema), os.path.join(tmp_path, "saved"))
    back = sinks.read_result_layout(spark, saved)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(days, key=str)
    assert back.columns == list(sinks.RESULT_TYPES)


def test_results_saved_without_an_area_are_read(spark, tmp_path):
    header = ",".join(h for _, h in sinks.RESULT_LAYOUT).replace("emisisons", "emissions")
    with open(os.path.join(tmp_path, "old.csv"), "w") as f:
        f.write(f",{header}\n0,4,1,7,2016,100.5,3,GAS,20.0,0.5,0.1,\n")
    found = sinks.read_result_layout(spark, str(tmp_path)).first()
    assert (found.scenario, found.area, found.hour, found.month, found.load_mw, found.nox_rate, found.so2_rate) == (
        None, None, 4, 7, 100.5, 0.1, None)
