"""Reference SQL (DuckDB dialect) for the ingestion queries, over the raw tables."""

from gridmargin.operators.fleet_sql import UNIT_GROUP_CASE

INGEST_PLANT_REGISTRY_SQL = """
SELECT plant_id, year, plant_name, state, ba_code, fuel, primary_fuel, capacity_factor,
       nameplate_mw, nominal_heat_rate, co2_lb_mwh / 2000.0 AS co2_ton_mwh,
       so2_lb_mwh / 2000.0 AS so2_ton_mwh, nox_lb_mwh / 2000.0 AS nox_ton_mwh
FROM plant_registry WHERE plant_id IS NOT NULL"""

INGEST_GENERATORS_SQL = """
SELECT plant_id, generator_id, generator_mw, retirement_year FROM generators WHERE plant_id IS NOT NULL"""

INGEST_UNIT_FACILITIES_SQL = """
SELECT plant_id, unit_id, plant_name, state, county, fips_code, source_category, max_heat_input, year
FROM unit_facilities"""

INGEST_FUEL_RECEIPTS_SQL = """
SELECT year, month, plant_id, plant_name, state, purchase_type, fuel_group, energy_source,
       TRY_CAST(trim(fuel_cost_raw) AS DOUBLE) / 100.0 AS fuel_cost
FROM fuel_receipts"""

INGEST_PLANT_REGIONS_SQL = "SELECT DISTINCT plant_id, plant_name, nerc_region FROM plant_regions"

INGEST_HUB_PRICES_SQL = """
SELECT date, hub, price[1] AS price
  FROM (UNPIVOT (SELECT date, [COLUMNS(* EXCLUDE (date))] FROM hub_prices)
        ON COLUMNS(* EXCLUDE (date)) INTO NAME hub VALUE price)"""

INGEST_GAS_BENCHMARK_SQL = "SELECT date, price FROM benchmark_prices WHERE date < DATE '2025-01-01'"

INGEST_MARKET_PRICES_SQL = """
WITH d AS (SELECT DISTINCT * FROM market_prices)
SELECT area, date, h AS hour, day(date) AS day, month(date) AS month, year(date) AS year,
       [he01, he02, he03, he04, he05, he06, he07, he08, he09, he10, he11, he12,
        he13, he14, he15, he16, he17, he18, he19, he20, he21, he22, he23, he24][h] AS lmp
FROM d CROSS JOIN range(1, 25) r(h)"""

INGEST_UNIT_EMISSIONS_SQL = f"""
SELECT plant_id, unit_id, regexp_replace(unit_type, ' \\(.*\\)', '') AS unit_type_clean,
       {UNIT_GROUP_CASE} AS unit_group,
       gross_mwh, so2_tons, nox_tons, co2_short_tons, year
FROM unit_emissions"""

INGEST_GENERATION_BY_FUEL_SQL = """
SELECT DISTINCT area, datetime_beginning_utc, CAST(datetime_beginning_ept AS DATE) AS date,
       hour(datetime_beginning_ept) + 1 AS hour_ending, fuel_type, mw
FROM generation_by_fuel
WHERE fuel_type IN ('Hydro', 'Solar', 'Wind', 'Nuclear', 'Other Renewables', 'Storage')"""

INGEST_HOURLY_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM hourly_load)
SELECT area, date, h AS hour,
       [he01, he02, he03, he04, he05, he06, he07, he08, he09, he10, he11, he12,
        he13, he14, he15, he16, he17, he18, he19, he20, he21, he22, he23, he24][h] AS load_mw
FROM d CROSS JOIN range(1, 25) r(h)"""
