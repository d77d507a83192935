"""Each job with a reference SQL statement returns the same rows as DuckDB
running that statement over the raw tables, on the small tables and on the
odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import compare_frames, duckdb_frame
from gridmargin.operators import dispatch_sql, fleet_sql, receipts_sql
from gridmargin.plans import jobs
from gridmargin.sources import ingest_sql

CASES = [
    (jobs.hourly_marginal_generators, dispatch_sql.HOURLY_MARGINAL_GENERATORS_SQL),
    (jobs.merit_order_stack, dispatch_sql.MERIT_ORDER_STACK_SQL),
    (jobs.plant_daily_costs, dispatch_sql.PLANT_DAILY_COSTS_SQL),
    (jobs.must_run_blocks, dispatch_sql.MUST_RUN_BLOCKS_SQL),
    (jobs.residual_load, dispatch_sql.RESIDUAL_LOAD_SQL),
    (jobs.build_fleet, fleet_sql.BUILD_FLEET_SQL),
    (jobs.net_retired_capacity, fleet_sql.NET_RETIRED_CAPACITY_SQL),
    (jobs.filter_active_plants, fleet_sql.FILTER_ACTIVE_PLANTS_SQL),
    (jobs.facility_heat_input, fleet_sql.FACILITY_HEAT_INPUT_SQL),
    (jobs.dominant_unit_group, fleet_sql.DOMINANT_UNIT_GROUP_SQL),
    (jobs.facility_emissions, fleet_sql.FACILITY_EMISSIONS_SQL),
    (jobs.join_facility_emissions, fleet_sql.JOIN_FACILITY_EMISSIONS_SQL),
    (jobs.plant_heat_rates, fleet_sql.PLANT_HEAT_RATES_SQL),
    (jobs.plant_emission_rates, fleet_sql.PLANT_EMISSION_RATES_SQL),
    (jobs.assign_gas_hub, fleet_sql.ASSIGN_GAS_HUB_SQL),
    (jobs.capacity_by_fuel, fleet_sql.CAPACITY_BY_FUEL_SQL),
    (jobs.ingest_plant_registry, ingest_sql.INGEST_PLANT_REGISTRY_SQL),
    (jobs.ingest_generators, ingest_sql.INGEST_GENERATORS_SQL),
    (jobs.ingest_unit_facilities, ingest_sql.INGEST_UNIT_FACILITIES_SQL),
    (jobs.ingest_unit_emissions, ingest_sql.INGEST_UNIT_EMISSIONS_SQL),
    (jobs.ingest_fuel_receipts, ingest_sql.INGEST_FUEL_RECEIPTS_SQL),
    (jobs.ingest_plant_regions, ingest_sql.INGEST_PLANT_REGIONS_SQL),
    (jobs.ingest_generation_by_fuel, ingest_sql.INGEST_GENERATION_BY_FUEL_SQL),
    (jobs.ingest_hourly_load, ingest_sql.INGEST_HOURLY_LOAD_SQL),
    (jobs.ingest_market_prices, ingest_sql.INGEST_MARKET_PRICES_SQL),
    (jobs.ingest_hub_prices, ingest_sql.INGEST_HUB_PRICES_SQL),
    (jobs.ingest_gas_benchmark, ingest_sql.INGEST_GAS_BENCHMARK_SQL),
    (jobs.regional_receipts, receipts_sql.REGIONAL_RECEIPTS_SQL),
    (jobs.monthly_fuel_price, receipts_sql.MONTHLY_FUEL_PRICE_SQL),
    (jobs.tiered_price_means, receipts_sql.TIERED_PRICE_MEANS_SQL),
    (jobs.impute_receipt_costs, receipts_sql.IMPUTE_RECEIPT_COSTS_SQL),
    (jobs.plant_month_price, receipts_sql.PLANT_MONTH_PRICE_SQL),
    (jobs.drop_peak_receipts, receipts_sql.DROP_PEAK_RECEIPTS_SQL),
    (jobs.plant_price_grid, receipts_sql.PLANT_PRICE_GRID_SQL),
    (jobs.hub_price_gaps, receipts_sql.HUB_PRICE_GAPS_SQL),
    (jobs.receipt_quality, receipts_sql.RECEIPT_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    got = job(spark, data_dir).toPandas()
    want = duckdb_frame(data_dir, sql)
    assert compare_frames(got, want) == []
