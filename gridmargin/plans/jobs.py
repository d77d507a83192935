"""Runnable jobs: each reads a data folder and returns one result DataFrame.

Every job has the signature ``job(spark, data_dir, **params)``.  Jobs that
publish a table write it to a new folder under ``output_dir(spark, out_dir)``
and return the table read back, which also cuts the lineage of the plan that
produced it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig, check_methods
from gridmargin.operators import dispatch, fleet, output, quality, receipts, reports
from gridmargin.plans.model import Inputs, materialize, output_dir
from gridmargin.sources import ingest, sheets, sinks

# Hours whose full stacks are saved by default: hours ending 4 and 18 on the
# first day of January, April, July and October of the model year.
def default_snapshot_hours(year: int = DEFAULT.year) -> list[tuple[dt.date, int]]:
    return [(dt.date(year, m, 1), h) for m in (1, 4, 7, 10) for h in (4, 18)]


def _publish(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str,
             partition_by=(), sort_by=None) -> DataFrame:
    """Write ``df`` to ``<output>/<name>`` and return it read back."""
    return sinks.publish(df, os.path.join(output_dir(spark, out_dir), name), partition_by, sort_by)


def _report(spark: SparkSession, name: str, counts: DataFrame, out_dir: str | None) -> None:
    """Write a small count report next to the job's output."""
    sinks.write_table(counts, os.path.join(output_dir(spark, out_dir), "reports", name), fmt="json")


# ---------------------------------------------------------------------------
# Ingestion

def ingest_plant_registry(spark, data_dir, cfg: ModelConfig = DEFAULT, out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    return _publish(spark, inp.registry, out_dir, "plant_registry", partition_by=("year",))


def ingest_generators(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    raw = inp.raw("generators")
    _report(spark, "generators_rejected",
            ingest.rejected_generators(raw).agg(F.count("*").alias("n_rejected")), out_dir)
    return _publish(spark, inp.generators, out_dir, "generators")


def ingest_unit_facilities(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.facilities, out_dir, "unit_facilities", partition_by=("year",))


def ingest_unit_emissions(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.emissions, out_dir, "unit_emissions", partition_by=("year",))


def ingest_fuel_receipts(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    _report(spark, "fuel_cost_rejected", ingest.rejected_fuel_costs(inp.raw("fuel_receipts")), out_dir)
    return _publish(spark, inp.receipts, out_dir, "fuel_receipts", partition_by=("year", "month"))


def ingest_plant_regions(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.regions, out_dir, "plant_regions")


def ingest_generation_by_fuel(spark, data_dir, cfg: ModelConfig = DEFAULT, out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    _report(spark, "generation_resent", ingest.resent_generation_rows(inp.raw("generation_by_fuel")), out_dir)
    return _publish(spark, inp.generation, out_dir, "generation_by_fuel", partition_by=("date",))


def ingest_hourly_load(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.load, out_dir, "hourly_load", partition_by=("date",))


def ingest_market_prices(spark, data_dir, hours=tuple(range(1, 25)), out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.market(hours), out_dir, "market_prices")


def ingest_hub_prices(spark, data_dir, out_dir=None):
    inp = Inputs(spark, data_dir)
    return _publish(spark, inp.hub_long, out_dir, "hub_prices")


def ingest_gas_benchmark(spark, data_dir, cfg: ModelConfig = DEFAULT, out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    return _publish(spark, inp.benchmark, out_dir, "benchmark_prices")


def regional_receipts_from_sheets(spark, data_dir, region: str = DEFAULT.receipt_region):
    """One region's fuel receipts, read from raw sheet exports."""
    return sheets.regional_receipts(Inputs(spark, data_dir).raw("sheet_exports"), region)


def market_prices_from_sheets(spark, data_dir, hours=tuple(range(1, 25))):
    """Hourly market prices, read from raw sheet exports."""
    return sheets.market_prices(Inputs(spark, data_dir).raw("sheet_exports"), hours)


# ---------------------------------------------------------------------------
# Receipt pricing

def regional_receipts(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).regional


def monthly_fuel_price(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).monthly_price


def tiered_price_means(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).tiers


def impute_receipt_costs(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).imputed


def plant_month_price(spark, data_dir, cfg: ModelConfig = DEFAULT, out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    return _publish(spark, inp.plant_prices, out_dir, "plant_month_price",
                    sort_by=["plant_id", "year", "month"])


def drop_peak_receipts(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return receipts.drop_peak_receipts(Inputs(spark, data_dir, cfg).regional)


def pivot_gas_prices(spark, data_dir, cfg: ModelConfig = DEFAULT, names=(), out_dir=None):
    """Mean natural gas receipt cost by month and plant name.

    For the listed ``names`` a wide table is published too, with one column each.
    """
    prices = receipts.gas_prices_by_plant(Inputs(spark, data_dir, cfg).regional)
    if names:
        _publish(spark, receipts.pivot_gas_prices(prices, names), out_dir, "gas_prices_by_name")
    return prices


def plant_price_grid(spark, data_dir, cfg: ModelConfig = DEFAULT, date=None):
    inp = Inputs(spark, data_dir, cfg)
    return receipts.plant_price_grid(inp.registry, inp.benchmark, date)


def hub_price_gaps(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    return receipts.hub_price_gaps(inp.hub_long, inp.state_hubs, inp.hub_names, cfg.year)


def receipt_quality(spark, data_dir):
    inp = Inputs(spark, data_dir)
    return quality.receipt_quality(inp.raw("fuel_receipts"), inp.registry, inp.regions)


# ---------------------------------------------------------------------------
# Fleet

def net_retired_capacity(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    return fleet.net_retired_capacity(inp.registry, inp.generators, cfg)


def filter_active_plants(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    return fleet.filter_active_plants(inp.registry, cfg).select("plant_id", "year", "fuel", "capacity_factor")


def facility_heat_input(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return fleet.facility_heat_input(Inputs(spark, data_dir, cfg).facilities, cfg)


def dominant_unit_group(spark, data_dir):
    return fleet.dominant_unit_group(Inputs(spark, data_dir).emissions)


def facility_emissions(spark, data_dir):
    return fleet.facility_emissions(Inputs(spark, data_dir).emissions)


def join_facility_emissions(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    return fleet.join_facility_emissions(fleet.facility_heat_input(inp.facilities, cfg),
                                         fleet.facility_emissions(inp.emissions))


def plant_heat_rates(spark, data_dir, cfg: ModelConfig = DEFAULT, mode: str = "monitored"):
    return fleet.plant_heat_rates(Inputs(spark, data_dir, cfg).fleet_detail(mode))


def plant_emission_rates(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return fleet.plant_emission_rates(Inputs(spark, data_dir, cfg).fleet_detail())


FLEET_ORDER = ("heat_rate", "plant_id")


def _checked_fleet(spark, inp: Inputs, mode: str, out_dir, name: str = "fleet") -> DataFrame:
    """Build, validate (one row per plant and year) and publish the fleet."""
    f = inp.fleet(mode)
    back = sinks.publish(f, os.path.join(output_dir(spark, out_dir), name, mode), sort_by=FLEET_ORDER)
    dup = back.groupBy("plant_id", "year").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("fleet has more than one row for a plant and year")
    return back.select(*fleet.FLEET_COLUMNS)


def build_fleet(spark, data_dir, cfg: ModelConfig = DEFAULT, mode: str = "monitored", out_dir=None):
    return _checked_fleet(spark, Inputs(spark, data_dir, cfg), mode, out_dir)


def assign_gas_hub(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).plant_hubs()


def capacity_by_fuel(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    cap = fleet.net_retired_capacity(inp.registry, inp.generators, cfg).select("plant_id", "year", "capacity_mw")
    reg = fleet.filter_active_plants(inp.registry, cfg).join(cap, ["plant_id", "year"])
    return quality.capacity_by_fuel(reg, inp.fleet())


# ---------------------------------------------------------------------------
# Source checks

def _fleet_registry(spark, data_dir, cfg):
    inp = Inputs(spark, data_dir, cfg)
    return quality.fleet_with_registry(inp.fleet_detail("monitored"), inp.registry)


def source_coverage(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    mon = fleet.join_facility_emissions(fleet.facility_heat_input(inp.facilities, cfg),
                                        fleet.facility_emissions(inp.emissions))
    return quality.source_coverage(mon, inp.registry)


def heat_rate_difference(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.heat_rate_difference(_fleet_registry(spark, data_dir, cfg))


def heat_rate_diff_summary(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.heat_rate_diff_summary(_fleet_registry(spark, data_dir, cfg))


def heat_rate_diff_histogram(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.heat_rate_diff_histogram(_fleet_registry(spark, data_dir, cfg))


def heat_rate_diff_box_by_fuel(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.heat_rate_diff_box_by_fuel(_fleet_registry(spark, data_dir, cfg))


def heat_rate_fractional_error(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.heat_rate_fractional_error(_fleet_registry(spark, data_dir, cfg))


def missing_value_counts(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.missing_value_counts(_fleet_registry(spark, data_dir, cfg))


def list_missing_heat_rates(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.list_missing_heat_rates(_fleet_registry(spark, data_dir, cfg))


def screen_outliers(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return quality.screen_outliers(_fleet_registry(spark, data_dir, cfg), cfg)


def paired_source_values(spark, data_dir, cfg: ModelConfig = DEFAULT, x_factor: float = 1.0):
    return quality.paired_source_values(_fleet_registry(spark, data_dir, cfg), x_factor)


def validate_hourly_load(spark, data_dir, cfg: ModelConfig = DEFAULT, out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    findings = quality.validate_hourly_load(inp.raw("hourly_load"), cfg.year)
    out = _publish(spark, findings, out_dir, "load_findings")
    flagged = out.select("area", "date").distinct()
    sinks.write_table(flagged, os.path.join(output_dir(spark, out_dir), "load_quarantine"))
    return out


# ---------------------------------------------------------------------------
# Costs and dispatch

def plant_daily_costs(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(1, 2, 3)):
    inp = Inputs(spark, data_dir, cfg)
    from gridmargin.operators.costs import plant_daily_costs as select_costs
    return select_costs(inp.priced(methods))


def must_run_blocks(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return Inputs(spark, data_dir, cfg).observed_blocks.select("area", "date", "hour", "fuel", "capacity_mw",
                                                                "marginal_cost")


def residual_load(spark, data_dir, cfg: ModelConfig = DEFAULT):
    inp = Inputs(spark, data_dir, cfg)
    return dispatch.residual_load(inp.load, inp.blocks, cfg)


def must_run_share_of_load(spark, data_dir, cfg: ModelConfig = DEFAULT):
    return reports.must_run_share_of_load(residual_load(spark, data_dir, cfg))


def _stack(spark, inp: Inputs, methods, hours=None, fleet_df=None, priced=None) -> DataFrame:
    methods = check_methods(methods)
    hf = inp.hours_frame(hours) if hours is not None else None
    priced = priced_days(inp, methods, fleet_df, hours) if priced is None else priced
    return dispatch.merit_order_stack(priced, inp.stored_blocks if hours is None else inp.blocks,
                                      inp.scenarios(methods), inp.cfg, hf)


def merit_order_stack(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    inp = Inputs(spark, data_dir, cfg)
    return _stack(spark, inp, methods)


def write_stack_snapshots(spark, data_dir, cfg: ModelConfig = DEFAULT, hours=None, methods=(2,),
                          out_dir=None):
    inp = Inputs(spark, data_dir, cfg)
    hours = default_snapshot_hours(cfg.year) if hours is None else hours
    st = _stack(spark, inp, methods, hours)
    return sinks.publish_stack_snapshots(st.select(*dispatch.STACK_COLUMNS),
                                         os.path.join(output_dir(spark, out_dir), "snapshots"))


def supply_curve_steps(spark, data_dir, cfg: ModelConfig = DEFAULT, hours=None, methods=(2,)):
    inp = Inputs(spark, data_dir, cfg)
    hours = default_snapshot_hours(cfg.year) if hours is None else hours
    return dispatch.supply_curve_steps(_stack(spark, inp, methods, hours))


def priced_days(inp: Inputs, methods, fleet_df=None, hours=None) -> DataFrame:
    """Priced plant-days of a stored fleet.

    With ``hours`` only their dates are priced.
    """
    return inp.priced(methods, fleet_df, None if hours is None else [d for d, _ in hours])


def compute_results(spark, inp: Inputs, methods=(2,), hours=None, fleet_df=None, priced=None) -> DataFrame:
    """Marginal results for the given methods, optionally for listed hours."""
    methods = check_methods(methods)
    hf = inp.hours_frame(hours) if hours is not None else None
    priced = priced_days(inp, methods, fleet_df, hours) if priced is None else priced
    return dispatch.hourly_marginal_generators(priced, inp.stored_blocks if hours is None else inp.blocks,
                                               inp.load, inp.scenarios(methods), inp.cfg, hf)


def hourly_marginal_generators(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,),
                               run_name: str = "marginal_generators", out_dir=None):
    """Marginal block of every scenario, area and hour; written per run name."""
    inp = Inputs(spark, data_dir, cfg)
    fl = _checked_fleet(spark, inp, "monitored", out_dir)
    res = compute_results(spark, inp, methods, fleet_df=fl).select(*dispatch.RESULT_COLUMNS)
    return _published_results(res, output_dir(spark, out_dir), run_name)


def _published_results(res: DataFrame, root: str, run_name: str) -> DataFrame:
    """Publish results, and beside them the same rows as CSV in the saved layout."""
    back = sinks.publish_results(res, root, run_name)
    sinks.write_result_layout(back, os.path.join(root, "results_layout", run_name))
    return back


def single_area_marginal_run(spark, data_dir, cfg: ModelConfig = DEFAULT, area: str = "CRTO",
                             method: int = 2, run_name: str = "single_area", out_dir=None):
    """One area under one method for every hour of the year, with the area's fleet
    file, the default stack snapshots and the result file."""
    check_methods(method)
    inp = Inputs(spark, data_dir, cfg)
    root = output_dir(spark, out_dir)
    fl = sinks.publish(inp.fleet().where(F.col("ba_code") == area), os.path.join(root, run_name, "fleet"),
                       sort_by=FLEET_ORDER)
    load = inp.load.where(F.col("area") == area)
    methods = (method,)
    res = dispatch.hourly_marginal_generators(priced_days(inp, methods, fl), inp.stored_blocks, load,
                                              inp.scenarios(methods), cfg).select(*dispatch.RESULT_COLUMNS)
    snaps = _stack(spark, inp, methods, default_snapshot_hours(cfg.year), fleet_df=fl)
    sinks.publish_stack_snapshots(snaps.where(F.col("area") == area), os.path.join(root, run_name))
    back = sinks.publish_results(res, os.path.join(root, run_name), run_name)
    sinks.write_result_layout(back, os.path.join(root, run_name, "result_file"))
    return back


def compare_price_methods(spark, data_dir, cfg: ModelConfig = DEFAULT, hours=None, out_dir=None):
    """Results and stacks for listed hours under all three gas pricing methods."""
    hours = [(dt.date(cfg.year, 7, 1), 18)] if hours is None else hours
    return _compare(spark, data_dir, cfg, (1, 2, 3), hours, out_dir, "compare_price_methods")


def compare_dates(spark, data_dir, cfg: ModelConfig = DEFAULT, method: int = 2, hours=None, out_dir=None):
    """Results and stacks for a sparse list of hours under one method."""
    check_methods(method)
    hours = default_snapshot_hours(cfg.year) if hours is None else hours
    return _compare(spark, data_dir, cfg, (method,), hours, out_dir, "compare_dates")


def _compare(spark, data_dir, cfg, methods, hours, out_dir, name, mode="monitored"):
    inp = Inputs(spark, data_dir, cfg)
    priced = priced_days(inp, methods, materialize(inp.fleet(mode)), hours)
    res = compute_results(spark, inp, methods, hours, priced=priced).select(*dispatch.RESULT_COLUMNS)
    sinks.publish_stack_snapshots(_stack(spark, inp, methods, hours, priced=priced),
                                  os.path.join(output_dir(spark, out_dir), name, f"hr_mode={mode}"))
    return res


def compare_heat_rate_sources(spark, data_dir, cfg: ModelConfig = DEFAULT, method: int = 2,
                              hours=None, out_dir=None):
    """Results for listed hours with the fleet built from monitored heat input and
    from registry nominal heat rates."""
    check_methods(method)
    hours = default_snapshot_hours(cfg.year) if hours is None else hours
    parts = [_compare(spark, data_dir, cfg, (method,), hours, out_dir, "compare_heat_rate_sources", mode)
             .withColumn("hr_mode", F.lit(mode)) for mode in ("monitored", "registry")]
    return parts[0].unionByName(parts[1])


def _results(spark, data_dir, cfg, methods=(2,)):
    """Results stored once, so that reports reading them several times do not
    recompute the dispatch."""
    return materialize(compute_results(spark, Inputs(spark, data_dir, cfg), methods))


def method_disagreement(spark, data_dir, cfg: ModelConfig = DEFAULT):
    results = compute_results(spark, Inputs(spark, data_dir, cfg), (1, 2, 3))
    return reports.method_disagreement(results)


def hours_between(start: tuple[dt.date, int], end: tuple[dt.date, int]) -> list[tuple[dt.date, int]]:
    """Every (date, hour ending) from start to end, both included; each day has hours 1 to 24."""
    for _, hour in (start, end):
        if not 1 <= hour <= 24:
            raise ValueError(f"hour {hour} is not an hour ending from 1 to 24")
    if end[0] < start[0]:
        raise ValueError("the end date lies before the start date")
    days = [start[0] + dt.timedelta(d) for d in range((end[0] - start[0]).days + 1)]
    return [(d, h) for d in days for h in range(1, 25) if start <= (d, h) <= end]


def date_range_marginal_run(spark, data_dir, cfg: ModelConfig = DEFAULT, start=None, end=None,
                            method: int = 2, save_hours=None, run_name: str = "date_range", out_dir=None):
    """Marginal results of every area for each hour from ``start`` to ``end``.

    Both are a (date, hour ending) of the model year. The full stack is saved for those of ``save_hours``
    that lie inside the range.
    """
    methods = check_methods(method)
    start = start or (dt.date(cfg.year, 2, 28), 23)
    end = end or (dt.date(cfg.year, 3, 1), 2)
    hours = hours_between(start, end)
    if start[0].year != cfg.year or end[0].year != cfg.year:
        raise ValueError(f"the range must lie in {cfg.year}")
    saved = [h for h in (save_hours or [(dt.date(cfg.year, 8, 15), 18)]) if h in set(hours)]
    inp = Inputs(spark, data_dir, cfg)
    priced = priced_days(inp, methods, hours=hours or [start])
    res = compute_results(spark, inp, methods, hours, priced=priced).select(*dispatch.RESULT_COLUMNS)
    root = output_dir(spark, out_dir)
    if saved:
        sinks.publish_stack_snapshots(_stack(spark, inp, methods, saved, priced=priced), os.path.join(root, run_name))
    return _published_results(res, root, run_name)


def marginal_results_by_scenario_delta(spark, data_dir, cfg: ModelConfig = DEFAULT, base: int = 2, other: int = 3):
    """Where, and by how much, the gas price assumption moves the marginal unit."""
    results = compute_results(spark, Inputs(spark, data_dir, cfg), tuple(sorted({base, other})))
    return reports.scenario_delta(results, base, other)


def stack_depth_at_margin(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,), band: float = 5.0):
    """Capacity priced just above the marginal unit, per area and month."""
    inp = Inputs(spark, data_dir, cfg)
    priced = priced_days(inp, methods)
    results = materialize(compute_results(spark, inp, methods, priced=priced))
    return reports.stack_depth(results, dispatch.stack_parts(priced, inp.stored_blocks, inp.scenarios(methods), cfg), band, cfg)


def plant_capacity_factor_from_stack(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    """Hours, energy and capacity factor that the model gives each plant, beside its monitored output."""
    inp = Inputs(spark, data_dir, cfg)
    plants = materialize(inp.fleet())
    priced = priced_days(inp, methods, plants)
    results = materialize(compute_results(spark, inp, methods, priced=priced))
    ran = output.plant_output(priced, inp.stored_blocks, results, inp.scenarios(methods), cfg)
    return output.capacity_factors(plants, ran, results, cfg)


def avoided_emissions_by_source(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    """CO2, NOx and SO2 that wind, solar and other non-fossil output avoided, per area and month."""
    inp = Inputs(spark, data_dir, cfg)
    return reports.avoided_emissions(compute_results(spark, inp, methods), inp.stored_blocks, cfg)


# ---------------------------------------------------------------------------
# Reports over results

def marginal_fuel_share(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,), out_dir=None):
    share = reports.marginal_fuel_share(_results(spark, data_dir, cfg, methods))
    return _publish(spark, share, out_dir, "fuel_share/by_fuel")


def marginal_fuel_share_by_hour(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,), out_dir=None):
    share = reports.marginal_fuel_share(_results(spark, data_dir, cfg, methods), by_hour=True)
    return _publish(spark, share, out_dir, "fuel_share/by_hour_and_fuel")


def monthly_marginal_emissions(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.monthly_marginal_emissions(_results(spark, data_dir, cfg, methods))


def emissions_box_by_month(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.emissions_box_by_month(_results(spark, data_dir, cfg, methods))


def emissions_box_by_season(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.emissions_box_by_season(_results(spark, data_dir, cfg, methods))


def modeled_vs_market(spark, data_dir, cfg: ModelConfig = DEFAULT, scenario: int = 2):
    inp = Inputs(spark, data_dir, cfg)
    res = materialize(compute_results(spark, inp, (scenario,)))
    return reports.modeled_vs_market(res, inp.market(), scenario)


def market_price_error(spark, data_dir, cfg: ModelConfig = DEFAULT, scenario: int = 2):
    return reports.market_price_error(modeled_vs_market(spark, data_dir, cfg, scenario))


def marginal_frequency_by_plant(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.marginal_frequency_by_plant(_results(spark, data_dir, cfg, methods))


def marginal_emission_factors(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.marginal_emission_factors(_results(spark, data_dir, cfg, methods))


def approx_emissions_quantiles(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.approx_emissions_quantiles(_results(spark, data_dir, cfg, methods))


def approx_distinct_marginal_plants(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.approx_distinct_marginal_plants(_results(spark, data_dir, cfg, methods))


def unpriced_capacity_report(spark, data_dir, cfg: ModelConfig = DEFAULT, methods=(2,)):
    return reports.unpriced_capacity_report(_results(spark, data_dir, cfg, methods))


def reload_marginal_results(spark, data_dir, cfg: ModelConfig = DEFAULT, method: int = 2,
                            saved_path: str | None = None, out_dir=None):
    """Results reloaded from the historical result layout, with each row's area and pricing method.

    With ``saved_path`` an existing file is read; otherwise the job first saves
    the run of ``method`` in that layout and reloads it.
    """
    if saved_path is None:
        res = compute_results(spark, Inputs(spark, data_dir, cfg), (method,))
        folder = os.path.join(output_dir(spark, out_dir), "results_layout_reload", uuid.uuid4().hex)
        saved_path = sinks.write_result_layout(res, folder)
    return sinks.read_result_layout(spark, saved_path)
