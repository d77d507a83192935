"""Queries without a SQL statement, checked against brute-force recomputation
in pandas from another job's output, or against an exact round trip."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import compare_frames
from gridmargin.plans import jobs


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return jobs.hourly_marginal_generators(spark, small_dir).toPandas()


def test_results_cover_every_hour_once(results):
    keys = results[["scenario", "area", "date", "hour"]]
    assert not keys.duplicated().any()
    per_area = keys.groupby("area").size()
    assert (per_area == 8784).all()  # the model year 2024 is a leap year


def test_heat_rate_diff_summary_matches_pandas(spark, small_dir):
    diff = jobs.heat_rate_difference(spark, small_dir).toPandas().dropna(subset=["hr_diff"])
    got = jobs.heat_rate_diff_summary(spark, small_dir).toPandas().set_index("ba_code").sort_index()
    g = diff.groupby("ba_code")["hr_diff"]
    want = pd.DataFrame({"n": g.count(), "mean": g.mean(), "stddev": g.std(ddof=1), "min": g.min(),
                         "q25": g.quantile(0.25), "median": g.median(), "q75": g.quantile(0.75),
                         "max": g.max()}).sort_index()
    assert list(got.index) == list(want.index)
    for c in want.columns:
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, equal_nan=True)


def test_heat_rate_histogram_counts_every_value(spark, small_dir):
    diff = jobs.heat_rate_difference(spark, small_dir).toPandas().dropna(subset=["hr_diff"])
    hist = jobs.heat_rate_diff_histogram(spark, small_dir).toPandas()
    assert (hist.groupby("ba_code").size() == 5).all()
    assert hist.groupby("ba_code")["count"].sum().to_dict() == diff.groupby("ba_code").size().to_dict()


def test_marginal_fuel_share_matches_counts(spark, small_dir, results):
    got = jobs.marginal_fuel_share(spark, small_dir).toPandas()
    total = results.groupby(["scenario", "area"]).size().rename("total")
    counts = results.dropna(subset=["fuel"]).groupby(["scenario", "area", "fuel"]).size().rename("n")
    want = counts.to_frame().join(total).reset_index()
    want["share"] = want["n"] / want["total"]
    merged = got.merge(want, on=["scenario", "area", "fuel"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    np.testing.assert_allclose(merged["share_x"], merged["share_y"], rtol=1e-12)


def test_monthly_marginal_emissions_matches_pandas(spark, small_dir, results):
    got = jobs.monthly_marginal_emissions(spark, small_dir).toPandas()
    r = results.assign(month=pd.to_datetime(results["date"]).dt.month)
    want = r.groupby(["scenario", "area", "month"])["co2_rate"].mean()
    got["month"] = pd.to_datetime(got["month_start"]).dt.month
    g = got.set_index(["scenario", "area", "month"])["mean_co2_rate"].reindex(want.index)
    np.testing.assert_allclose(g.astype(float), want.astype(float), rtol=1e-9, equal_nan=True)


def test_approx_quantiles_close_to_exact(spark, small_dir, results):
    got = jobs.approx_emissions_quantiles(spark, small_dir).toPandas()
    r = results.dropna(subset=["co2_rate"]).assign(month=pd.to_datetime(results["date"]).dt.month)
    assert len(got) > 0
    for row in got.itertuples():
        values = r[(r.area == row.area) & (r.month == row.month)]["co2_rate"].to_numpy()
        for column, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            # Equal values share a range of ranks; one of them must lie within 1% of the wanted rank.
            value = getattr(row, column)
            assert (values <= value).sum() >= (q - 0.01) * len(values)
            assert (values < value).sum() <= (q + 0.01) * len(values)


def test_supply_curve_steps_are_contiguous(spark, small_dir):
    steps = jobs.supply_curve_steps(spark, small_dir).toPandas()
    assert len(steps) > 0
    np.testing.assert_allclose(steps["right_mw"] - steps["left_mw"], steps["width_mw"], atol=1e-6)
    np.testing.assert_allclose((steps["right_mw"] + steps["left_mw"]) / 2, steps["mid_mw"], atol=1e-6)
    for _, g in steps.sort_values("merit_rank").groupby(["scenario", "area", "date", "hour"]):
        np.testing.assert_allclose(g["left_mw"].to_numpy()[1:], g["right_mw"].to_numpy()[:-1], atol=1e-6)
        assert g["left_mw"].iloc[0] == 0


def test_reload_round_trip(spark, small_dir, results):
    back = jobs.reload_marginal_results(spark, small_dir).toPandas()
    assert compare_frames(back, results[list(back.columns)]) == []


def test_method_disagreement_covers_every_hour(spark, small_dir, results):
    dis = jobs.method_disagreement(spark, small_dir).toPandas()
    assert len(dis) == len(results[["area", "date", "hour"]].drop_duplicates())
