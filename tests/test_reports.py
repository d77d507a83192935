"""Reports and source checks, recomputed in pandas from the hourly results and the fleet."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from compare import compare_frames
from gridmargin.operators import dispatch, quality
from gridmargin.plans import jobs
from gridmargin.sources import sinks

HOURS = [(dt.date(2024, 1, 1), 4), (dt.date(2024, 7, 1), 18)]


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """One run of all three methods, which the reports below share."""
    path = str(tmp_path_factory.mktemp("results") / "all")
    jobs.hourly_marginal_generators(spark, small_dir, methods=(1, 2, 3)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def run(spark, small_dir, stored, monkeypatch):
    """Runs a report job on the stored results; returns it with the results of method 2."""
    monkeypatch.setattr(jobs, "compute_results", lambda s, inp, methods=(2,), **_: stored.where(stored.scenario.isin(*methods)))
    results = stored.where("scenario = 2").toPandas()
    results["month"] = pd.to_datetime(results["date"]).dt.month
    return lambda job, **options: (job(spark, small_dir, **options).toPandas(), results)


def same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    want = want.reset_index() if want.index.names != [None] else want
    assert len(want) and compare_frames(got, want[list(got.columns)]) == []


def test_fuel_share_by_hour(run):
    got, r = run(jobs.marginal_fuel_share_by_hour)
    want = r.dropna(subset="fuel").groupby(["scenario", "area", "hour", "fuel"]).size().rename("n_hours").reset_index()
    same(got, want.assign(share=want.n_hours / len(r)))


def test_marginal_frequency_and_factors(run):
    got, r = run(jobs.marginal_frequency_by_plant)
    ok = r[r.status == "ok"]
    plants = ok.dropna(subset="plant_id").groupby(["scenario", "area", "plant_id"]).agg(
        fuel=("fuel", "first"), n_hours=("hour", "size"), mean_cost=("marginal_cost", "mean"))
    same(got, plants.assign(share=plants.n_hours / len(ok)))
    got, _ = run(jobs.marginal_emission_factors)
    rates = {c: (c, "mean") for c in ("co2_rate", "nox_rate", "so2_rate")}
    same(got, ok.groupby(["scenario", "area", "month", "hour"]).agg(**rates, n_ok=("hour", "size")))


def test_unpriced_capacity(run):
    got, r = run(jobs.unpriced_capacity_report)
    marginal = (r.status == "ok") & r.plant_id.notna() & r.marginal_cost.isna()
    rows = r.assign(some=r.unpriced_mw > 0, marginal=marginal).groupby(["scenario", "area", "date"])
    same(got, rows.agg(max_unpriced_mw=("unpriced_mw", "max"), n_hours_unpriced=("some", "sum"), n_marginal_unpriced=("marginal", "sum")))


def test_distinct_marginal_plants(run):
    got, r = run(jobs.approx_distinct_marginal_plants)
    ok = r[r.status == "ok"].groupby(["scenario", "area", "month"]).agg(n=("plant_id", "nunique"), n_ok=("hour", "size")).reset_index()
    both = got.merge(ok, on=["scenario", "area", "month"])
    assert len(both) == len(ok) == len(got) and (both.n_ok_x == both.n_ok_y).all()
    assert (abs(both.n_plants - both.n) <= np.maximum(1, 0.1 * both.n)).all()


def test_box_by_season(run):
    got, r = run(jobs.emissions_box_by_season)
    names = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring", 6: "Summer", 7: "Summer", 8: "Summer",
             9: "Fall", 10: "Fall", 11: "Fall"}
    values = r.dropna(subset="co2_rate").assign(season=r.month.map(names)).groupby("season")["co2_rate"]
    found = got.set_index("season").sort_index()
    assert found.index.tolist() == ["Fall", "Spring", "Summer", "Winter"] and found["n"].tolist() == values.size().tolist()
    for column, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        np.testing.assert_allclose(found[column], values.quantile(q))


def fractional(rows: pd.DataFrame, keys: list[str], a: str, b: str) -> pd.DataFrame:
    pair = rows[a].notna() & rows[b].notna() & (rows[a] + rows[b] != 0)
    half = (rows[a] + rows[b]) / 2
    bias, error = ((rows[a] - rows[b]) / half).where(pair, 0.0), ((rows[a] - rows[b]).abs() / half).where(pair, 0.0)
    return rows.assign(e=error, b_=bias, pair=pair).groupby(keys).agg(mfe=("e", "mean"), mfb=("b_", "mean"), n=("e", "size"), n_pairs=("pair", "sum"))


def test_market_prices_beside_modeled_costs(run, small_dir):
    got, r = run(jobs.modeled_vs_market)
    wide = pd.read_parquet(os.path.join(small_dir, "market_prices.parquet")).drop_duplicates()
    long = wide.melt(["area", "date"], var_name="hour", value_name="lmp")
    long = long.assign(hour=long.hour.str[2:].astype(int), date=pd.to_datetime(long.date).dt.date)
    both = long.merge(r[["area", "date", "hour", "marginal_cost", "status"]], on=["area", "date", "hour"], how="outer")
    both = both.sort_values(["area", "date", "hour"])
    both["hour_index"] = both.groupby(["area", pd.to_datetime(both.date).dt.year]).cumcount() + 1
    same(got, both)
    got, _ = run(jobs.market_price_error)
    same(got, fractional(both.assign(month=pd.to_datetime(both.date).dt.month), ["area", "month"], "marginal_cost", "lmp"))


def test_must_run_share(spark, small_dir):
    residual = jobs.residual_load(spark, small_dir).toPandas()
    some = residual[residual.load_mw > 0].assign(month=lambda d: pd.to_datetime(d.date).dt.month)
    want = some.groupby(["area", "month"]).agg(load_mwh=("load_mw", "sum"), must_run_mwh=("must_run_mw", "sum"), n_hours=("hour", "size"))
    same(jobs.must_run_share_of_load(spark, small_dir).toPandas(), want.assign(share=want.must_run_mwh / want.load_mwh))


def test_source_checks_of_made_up_plants(spark):
    """Plants 1 to 5: sound, heat rate far off, absurd registry rate, no registry rate, no rate at all."""
    schema = ("plant_id long, year int, plant_name string, ba_code string, fuel string, capacity_mw double, heat_input double, "
              "heat_rate_raw double, heat_rate double, so2_rate double, co2_rate double, nox_rate double")
    plants = [(1, 10.0, 10.0), (2, 30.0, 30.0), (3, None, 10.0), (4, 9.0, 9.0), (5, None, None)]
    detail = spark.createDataFrame([(i, 2024, f"P{i}", "A", "GAS", 5.0, 50.0, raw, rate, 0.001, 0.5, None) for i, raw, rate in plants], schema)
    registry = spark.createDataFrame(
        [(1, 2024, 8000.0, 0.03, 0.4, 0.1), (2, 2024, 10000.0, None, 0.4, 0.1), (3, 2024, 200000.0, 0.01, None, 0.1), (4, 2024, None, 0.01, 0.4, 0.1),
         (5, 2024, 0.0, 0.02, 0.4, 0.1)], "plant_id long, year int, nominal_heat_rate double, so2_ton_mwh double, co2_ton_mwh double, nox_ton_mwh double")
    both = quality.fleet_with_registry(detail, registry).cache()
    differences = {r.plant_id: (r.hr_diff, r.hr_diff_frac) for r in quality.heat_rate_difference(both).collect()}
    assert differences == {1: (2000, 0.25), 2: (20000, 2.0), 3: (-190000, -0.95), 4: (None, None), 5: (None, None)}
    assert quality.missing_value_counts(both).first()[:] == ("A", 5, 2, 1, 1)
    assert {r.plant_id for r in quality.list_missing_heat_rates(both).collect()} == {4, 5}
    flags = {r.plant_id: (r.big_diff, r.huge_nominal, r.high_so2) for r in quality.screen_outliers(both).collect()}
    assert flags == {1: (False, False, True), 2: (True, False, False), 3: (True, True, False)}
    error = quality.heat_rate_fractional_error(both).first()
    gaps = [2000 / 9000, 20000 / 20000, -190000 / 105000]
    assert error[1:] == pytest.approx((sum(map(abs, gaps)) / 5, sum(gaps) / 5, 5, 3))
    pairs = {(r.plant_id, r.measure): (r.x, r.y) for r in quality.paired_source_values(both, 2.0).collect()}
    assert pairs[1, "heat_rate"] == (16.0, 10.0) and pairs[1, "so2"] == (0.06, 0.001) and pairs[1, "co2"] == (0.8, 0.5)
    assert (4, "heat_rate") not in pairs and not any(m == "nox" for _, m in pairs)


def test_coverage_has_every_plant_of_both_sources(spark, small_dir):
    got = jobs.source_coverage(spark, small_dir).toPandas()
    monitored = {(r.plant_id, r.year) for r in jobs.join_facility_emissions(spark, small_dir).collect()}
    registry = {(r.plant_id, r.year) for r in jobs.ingest_plant_registry(spark, small_dir).collect()}
    assert len(got) == len(monitored | registry)
    for row in got.itertuples():
        key = row.plant_id, row.year
        assert (row.in_monitored, row.in_registry) == (key in monitored, key in registry)


def test_gas_prices_by_name(spark, small_dir, tmp_path):
    rows = jobs.regional_receipts(spark, small_dir).toPandas()
    gas = rows[(rows.fuel_group == "Natural Gas") & rows.fuel_cost.notna()]
    want = gas.groupby(["fuel_group", "year", "month", "plant_name"])["fuel_cost"].mean().rename("mean_cost")
    names = sorted(gas.plant_name.unique())[:2] + ["no such plant"]
    same(jobs.pivot_gas_prices(spark, small_dir, names=names, out_dir=str(tmp_path)).toPandas(), want)
    wide = sinks.read_current(spark, str(tmp_path / "gas_prices_by_name")).toPandas().set_index(["year", "month"])
    assert len(wide) == len(gas[["year", "month"]].drop_duplicates()) and wide["no such plant"].isna().all()
    one = want.xs(names[0], level="plant_name").droplevel("fuel_group")
    assert wide[names[0]].dropna().sort_index().tolist() == pytest.approx(one.sort_index().tolist())


def test_chosen_hours_equal_the_full_run(spark, small_dir, stored, tmp_path):
    columns = list(dispatch.RESULT_COLUMNS)
    full = stored.toPandas()
    chosen = full[[(d, h) in HOURS for d, h in zip(full.date, full.hour, strict=True)]]
    same(jobs.compare_price_methods(spark, small_dir, hours=HOURS).toPandas(), chosen[columns])
    same(jobs.compare_dates(spark, small_dir, hours=HOURS).toPandas(), chosen[chosen.scenario == 2][columns])
    modes = jobs.compare_heat_rate_sources(spark, small_dir, hours=HOURS).toPandas()
    same(modes[modes.hr_mode == "monitored"][columns], chosen[chosen.scenario == 2][columns])
    assert (modes.hr_mode == "registry").sum() == (modes.hr_mode == "monitored").sum()
    area = full.area.iloc[0]
    same(jobs.single_area_marginal_run(spark, small_dir, area=area).toPandas(), full[(full.scenario == 2) & (full.area == area)][columns])


def test_snapshots_hold_the_stacks_of_their_hours(spark, small_dir, tmp_path):
    saved = jobs.write_stack_snapshots(spark, small_dir, hours=HOURS, out_dir=str(tmp_path))
    hours = [f"(date = '{d}' and hour = {h})" for d, h in HOURS]
    full = jobs.merit_order_stack(spark, small_dir).where(" or ".join(hours))
    same(saved.toPandas(), full.toPandas())
    folders = {d for d, _, files in os.walk(tmp_path) if any(f.endswith(".parquet") for f in files)}
    assert len(folders) == len(HOURS) * saved.select("area").distinct().count()


def test_fleet_is_stored_by_heat_rate_and_results_in_the_old_column_order(spark, small_dir, stored, tmp_path):
    rates = [(r.heat_rate is None, r.heat_rate) for r in jobs.build_fleet(spark, small_dir, out_dir=str(tmp_path)).collect()]
    assert rates == sorted(rates)
    path = sinks.write_result_layout(stored.where("scenario = 2"), str(tmp_path / "saved"))
    first = next(os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".csv"))
    with open(first) as f:
        assert f.readline().strip() == ("Hour,Day,Month,Year,System load (MW),ORIS ID,Fuel,Marginal Cost ($/MWh),"
                                        "CO2 emissions rate (tons/MWh),NOx emisisons rate (tons/MWh),SO2 emissions rate (tons/MWh)")
        assert f.readline().startswith("1,1,1,2024,")
