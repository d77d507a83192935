"""Studies of other prices, years and loads, against plain recomputation and hand-built rows.

Hand-built names, loads and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmargin.operators import costs, dispatch, quality, receipt_names, reports
from gridmargin.plans import jobs
from gridmargin.plans.model import Inputs, LaterYearInputs

KEYS = ["area", "date", "hour"]


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return jobs.hourly_marginal_generators(spark, small_dir)


def test_daily_ranking_gives_the_same_stacks_as_hourly_ranking(spark, small_dir):
    inp = Inputs(spark, small_dir)
    days = [dt.date(2024, 3, 10), dt.date(2024, 7, 4)]
    hours = inp.hours_frame([(d, h) for d in days for h in range(1, 25)])
    priced = inp.priced((2,), dates=days)
    blocks = inp.blocks.where(F.col("date").isin(days))
    fast = dispatch.merit_order_stack(priced, blocks, (2,), hours=hours)
    slow = dispatch.hourly_stack_direct(priced, blocks, (2,))
    assert fast.count() == slow.count() > 0
    assert fast.exceptAll(slow).count() == 0


def test_later_year_has_its_own_prices_and_fewer_generators(spark, small_dir):
    now, later = Inputs(spark, small_dir), LaterYearInputs(spark, small_dir, 2025)
    assert {r.year for r in later.monthly_price.select("year").distinct().collect()} == {2025}
    assert later.load.select(F.min(F.year("date")), F.max(F.year("date"))).first()[:] == (2025, 2025)
    old, new = (i.fleet().groupBy().agg(F.count("*"), F.sum("capacity_mw")).first() for i in (now, later))
    assert old[0] == new[0] > 0 and new[1] <= old[1]


def test_plants_swap_places_at_a_carbon_price(spark):
    priced = spark.sql("select 2 as scenario, * from values (1, 20d, 1.0d), (2, 30d, 0.5d), (3, null, 0.4d), (4, 25d, null)"
                       " as t(plant_id, marginal_cost, co2_rate)")
    rows = costs.with_carbon_prices(priced, [0.0, 40.0]).collect()
    found = {(r.scenario, r.plant_id): r.marginal_cost for r in rows}
    assert found == {(0, 1): 20, (0, 2): 30, (0, 3): None, (0, 4): 25, (1, 1): 60, (1, 2): 50, (1, 3): None, (1, 4): 25}


def test_runs_of_a_marginal_plant_go_on_over_midnight(spark, results):
    hours = [(dt.date(2024, 1, 31), 23, 1), (dt.date(2024, 1, 31), 24, 2), (dt.date(2024, 2, 1), 1, 2), (dt.date(2024, 2, 1), 2, 2),
             (dt.date(2024, 2, 1), 3, None), (dt.date(2024, 2, 1), 4, 2), (dt.date(2024, 2, 1), 5, 1), (dt.date(2024, 2, 1), 7, 1)]
    rows = spark.createDataFrame([(2, "A", "ok", *h) for h in hours], "scenario int, area string, status string, date date, hour int, plant_id long")
    found = {r.month: (r.n_runs, r.mean_hours, r.longest_hours) for r in reports.unit_persistence(rows).collect()}
    assert found == {1: (2, 2.0, 3), 2: (3, 1.0, 1)}
    all_runs = reports.unit_persistence(results).agg(F.sum(F.col("n_runs") * F.col("mean_hours"))).first()[0]
    assert all_runs == pytest.approx(results.where("plant_id is not null").count())


def test_prices_are_carried_up_to_their_age(spark):
    rows = [("h", dt.date(2023, 12, 30), 1.0), ("h", dt.date(2024, 1, 2), None), ("h", dt.date(2024, 1, 3), 3.0)]
    carried = costs.carried_hub_prices(spark.createDataFrame(rows, "hub string, date date, price double"), 3)
    found = {r.date.isoformat(): r.price for r in carried.collect()}
    assert found == {"2023-12-30": 1, "2023-12-31": 1, "2024-01-01": 1, "2024-01-02": 1, "2024-01-03": 3, "2024-01-04": 3,
                     "2024-01-05": 3, "2024-01-06": 3}


def test_stored_summaries_answer_any_range(spark, results):
    stored = reports.daily_emission_sketches(results).cache()
    values = results.where("co2_rate is not null").select("date", "co2_rate").toPandas()
    for first, last in (("2024-01-01", "2024-12-31"), ("2024-03-05", "2024-03-05"), ("2024-06-15", "2024-09-15")):
        first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        row = reports.emission_quantiles(stored, first, last).first()
        inside = values[(values.date >= first) & (values.date <= last)]["co2_rate"].to_numpy()
        assert row.n == len(inside)
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            value = row[f"p{int(q * 100)}"]
            assert value in inside
            assert (inside <= value).sum() >= (q - 0.01) * row.n and (inside < value).sum() <= (q + 0.01) * row.n
    with pytest.raises(ValueError):
        reports.emission_quantiles(stored, dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_planted_gaps_and_spikes_are_found(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(366)]
    planted = {40: None, 60: -5.0, 80: 950.0, 100: 20.0}
    rows = [("A", d, 7, planted.get(i, 100.0 + i % 7)) for i, d in enumerate(days) if i != 120]
    load = spark.createDataFrame(rows, "area string, date date, hour int, load_mw double")
    found = {r.date: r for r in quality.repair_load(load, 2024).where("issue is not null and hour = 7").collect()}
    issues = {40: "missing", 60: "non_positive", 80: "high", 100: "low", 120: "missing"}
    assert {d: r.issue for d, r in found.items()} == {days[i]: issue for i, issue in issues.items()}
    assert all(found[days[i]].repaired_mw == 100.0 + i % 7 for i in issues)


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("least", [0.8, 0.6])
def test_name_matches_equal_those_of_all_pairs(spark, least):
    rng = random.Random(4)

    def changed(name: str) -> str:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "é", "o", " "]) + name[at + rng.randrange(2):]
        return name

    stems = ["North Fork Station", "Oak  Hill", "Lime", "A", "", "South Fork Power Plant No. 2"]
    listed = [(rng.randrange(20), changed(rng.choice(stems)), "RFC") for _ in range(60)]
    asked = [(rng.randrange(20), changed(rng.choice(stems)).upper()) for _ in range(150)] + [(1, listed[0][1]), (listed[0][0], listed[0][1])]
    got = receipt_names.match_names(spark.createDataFrame(asked, "plant_id long, plant_name string"),
                                    spark.createDataFrame(listed, "plant_id long, plant_name string, nerc_region string"), least)

    def plain(name: str) -> str:
        return " ".join(name.lower().split())

    want = set()
    for plant, name in {a for a in asked if a not in {r[:2] for r in listed}}:
        scored = []
        for other, known, _ in listed:
            a, b = plain(name), plain(known)
            score = 1 - plain_distance(a, b) / max(len(a), len(b)) if a or b else 1.0
            scored.append((-score, other != plant, other, known))
        score, _, other, known = min(scored)
        tied = len({s[2] for s in scored if s[0] == score})
        match = (other, known, -score, other == plant, tied) if -score >= least else (None,) * 5
        want.add((plant, name, asked.count((plant, name)), *match))
    assert set(map(tuple, got.collect())) == want


def test_charging_hours_of_a_day(spark):
    day, other = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    rows = [(day, 1, 5.0, 0.9), (day, 2, 5.0, 0.1), (day, 3, 1.0, 0.8), (day, 18, 9.0, 0.5), (day, 19, 7.0, 0.4),
            (other, 1, 1.0, 0.1), (other, 18, 1.0, 0.1), (other, 19, None, 0.1)]
    results = spark.createDataFrame([(2, "A", "ok", *r) for r in rows],
                                    "scenario int, area string, status string, date date, hour int, marginal_cost double, co2_rate double")
    found = {r.schedule: (r.n_days, round(r.co2_rate, 9), r.marginal_cost) for r in reports.charging_schedules(results, n=2).collect()}
    assert found == {"evening": (1, 0.45, 8.0), "cheapest": (1, 0.85, 3.0), "cleanest": (1, 0.25, 6.0)}


def test_fuel_that_follows_the_load(spark):
    """Gas takes three quarters of each change, coal the rest; one hour is unknown, and one is absent."""
    load = [0, 40, 100, 60, 20, 80, 120, 40, 160, 0]
    rows = [(dt.datetime(2024, 5, 1, h), "A", f, None if h == 6 and f == "Coal" else share * load[h])
            for h in range(10) if h != 3 for f, share in (("Gas", 0.75), ("Coal", 0.25), ("Wind", 2.0))]
    generation = spark.createDataFrame([(r[0], *r) for r in rows + rows[:3]], "datetime_beginning_utc timestamp, "
                                       "datetime_beginning_ept timestamp_ntz, area string, fuel_type string, mw double")
    results = spark.createDataFrame([("A", 5, "ok", f) for f in ("GAS", "GAS", "OIL", "Non-fossil")], "area string, month int, status string, fuel string")
    found = {r.fuel: (r.n_hours, r.observed_share, r.modeled_share) for r in reports.marginal_response(generation, results, ("Coal", "Gas", "Oil")).collect()}
    assert found == {"GAS": (5, pytest.approx(0.75), pytest.approx(2 / 3)), "COAL": (5, pytest.approx(0.25), 0.0)}


def test_a_name_is_tried_at_few_places(spark):
    names = spark.createDataFrame([("riverside bend power partners",)], "name string")
    near, listed = "riverside bent power partner", spark.createDataFrame([("riverside bent power partner",), ("riverside",)], "name string")
    # 13 lengths of a listed name, each with up to 8 pieces that edits could move by 7 places either way.
    assert receipt_names._places(names, 0.8).count() < 13 * 8 * 15 / 4
    assert [r.listed_name for r in receipt_names.similar_names(names, listed, 0.8).collect()] == [near]


def _most_rows(plan) -> int:
    """The most rows that any step of a plan put out when it ran."""
    inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "BroadcastQueryStageExec": "plan"}
    step = inner.get(plan.getClass().getSimpleName())
    parts = [getattr(plan, step)()] if step else [plan.children().apply(i) for i in range(plan.children().size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, parts)])


def test_plants_of_one_name_are_not_paired_with_each_other(spark):
    # Made up: 3,000 plants of the receipts share a name that 3,000 listed plants spell otherwise.
    asked = spark.range(3000).selectExpr("id plant_id", "'OAK HILL' plant_name")
    listed = spark.range(1500, 4500).selectExpr("id plant_id", "'Oak Hill' plant_name")
    got = receipt_names.match_names(asked, listed)
    rows = got.collect()
    assert len(rows) == 3000
    assert all(r.n_plants == 3000 and r.matched_plant_id == max(r.plant_id, 1500) for r in rows)
    assert _most_rows(got._jdf.queryExecution().executedPlan()) < 10_000
