"""Reference SQL (DuckDB dialect) for the fleet queries, over the raw tables.

These statements restate what the fleet operators compute in plain SQL so
that tests can compare the Spark plans against an independent engine.
``FLEET_CTES`` defines the common table expressions up to ``fleet`` (one row
per plant and year, monitored heat-rate mode, model year 2024).
"""

# Unit type -> unit group, as a SQL CASE over the cleaned type.
UNIT_GROUP_CASE = """CASE regexp_replace(unit_type, ' \\(.*\\)', '')
    WHEN 'Combustion turbine' THEN 'Combustion turbine'
    WHEN 'Other turbine' THEN 'Combustion turbine'
    WHEN 'Combined cycle' THEN 'Combined cycle'
    WHEN 'Integrated gasification combined cycle' THEN 'IGCC'
    WHEN 'Tangentially-fired' THEN 'Coal boiler'
    WHEN 'Stoker' THEN 'Coal boiler'
    WHEN 'Cell burner boiler' THEN 'Coal boiler'
    WHEN 'Cyclone boiler' THEN 'Coal boiler'
    WHEN 'Other boiler' THEN 'Coal boiler'
    WHEN 'Circulating fluidized bed boiler' THEN 'Coal boiler'
    WHEN 'Bubbling fluidized bed boiler' THEN 'Coal boiler'
    WHEN 'Dry bottom wall-fired boiler' THEN 'Coal boiler'
    WHEN 'Dry bottom turbo-fired boiler' THEN 'Coal boiler'
    WHEN 'Dry bottom vertically-fired boiler' THEN 'Coal boiler'
    WHEN 'Wet bottom wall-fired boiler' THEN 'Coal boiler'
    WHEN 'Wet bottom turbo-fired boiler' THEN 'Coal boiler'
  END"""

FLEET_CTES = f"""
reg AS (
  SELECT * FROM plant_registry WHERE plant_id IS NOT NULL
),
retired AS (
  SELECT plant_id, SUM(CAST(generator_mw AS DECIMAL(28,6))) AS retired_dec
  FROM generators
  WHERE plant_id IS NOT NULL AND retirement_year IS NOT NULL AND retirement_year <= 2024
  GROUP BY plant_id
),
net_cap AS (
  SELECT r.plant_id, r.year, r.nameplate_mw,
         CAST(COALESCE(t.retired_dec, 0) AS DOUBLE) AS retired_mw,
         CASE WHEN CAST(r.nameplate_mw AS DECIMAL(28,6)) - COALESCE(t.retired_dec, 0) < 1 THEN 0.0
              ELSE CAST(CAST(r.nameplate_mw AS DECIMAL(28,6)) - COALESCE(t.retired_dec, 0) AS DOUBLE)
         END AS capacity_mw
  FROM reg r LEFT JOIN retired t ON r.plant_id = t.plant_id
),
heat AS (
  SELECT plant_id, year, COALESCE(SUM(max_heat_input), 0.0) AS heat_input, COUNT(*) AS n_units
  FROM unit_facilities
  WHERE source_category IN ('Electric Utility', 'Cogeneration', 'Small Power Producer')
  GROUP BY plant_id, year
),
units AS (
  SELECT *, {UNIT_GROUP_CASE} AS unit_group FROM unit_emissions
),
group_load AS (
  SELECT plant_id, year, unit_group, COALESCE(SUM(gross_mwh), 0.0) AS group_mwh
  FROM units WHERE unit_group IS NOT NULL GROUP BY plant_id, year, unit_group
),
dominant AS (
  SELECT plant_id, year, unit_group, group_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, year
                                 ORDER BY group_mwh DESC, unit_group ASC) AS rn
    FROM group_load) WHERE rn = 1
),
plant_emissions AS (
  SELECT t.*, d.unit_group FROM (
    SELECT plant_id, year,
           COALESCE(SUM(gross_mwh), 0.0) AS gross_mwh, COALESCE(SUM(so2_tons), 0.0) AS so2_tons,
           COALESCE(SUM(nox_tons), 0.0) AS nox_tons, COALESCE(SUM(co2_short_tons), 0.0) AS co2_short_tons
    FROM unit_emissions GROUP BY plant_id, year) t
  LEFT JOIN dominant d ON t.plant_id = d.plant_id AND t.year = d.year
),
monitored AS (
  SELECT COALESCE(h.plant_id, e.plant_id) AS plant_id, COALESCE(h.year, e.year) AS year,
         h.heat_input, h.n_units, e.gross_mwh, e.so2_tons, e.nox_tons, e.co2_short_tons,
         e.unit_group, h.plant_id IS NOT NULL AS in_facilities, e.plant_id IS NOT NULL AS in_emissions
  FROM heat h FULL OUTER JOIN plant_emissions e ON h.plant_id = e.plant_id AND h.year = e.year
),
active AS (
  SELECT r.plant_id, r.year, r.plant_name, r.state, r.ba_code, r.fuel, r.nominal_heat_rate,
         c.capacity_mw
  FROM reg r JOIN net_cap c ON r.plant_id = c.plant_id AND r.year = c.year
  WHERE (r.fuel = 'OIL' OR r.capacity_factor > 0.01) AND r.ba_code IS NOT NULL AND r.year = 2024
),
fleet_base AS (
  SELECT m.plant_id, m.year, a.plant_name, a.state, a.ba_code, a.fuel, m.unit_group,
         a.capacity_mw, m.heat_input, m.gross_mwh, a.nominal_heat_rate,
         CASE WHEN a.capacity_mw <> 0 THEN m.heat_input / a.capacity_mw END AS heat_rate_raw,
         CASE WHEN m.gross_mwh <> 0 THEN m.co2_short_tons * 0.907185 / m.gross_mwh END AS co2_raw,
         CASE WHEN m.gross_mwh <> 0 THEN m.so2_tons / m.gross_mwh END AS so2_raw,
         CASE WHEN m.gross_mwh <> 0 THEN m.nox_tons / m.gross_mwh END AS nox_raw
  FROM monitored m JOIN active a ON m.plant_id = a.plant_id AND m.year = a.year
  WHERE m.year = 2024
),
fuel_means AS (
  SELECT year, ba_code, fuel, AVG(heat_rate_raw) AS hr_mean,
         AVG(NULLIF(co2_raw, 0)) AS co2_mean, AVG(NULLIF(so2_raw, 0)) AS so2_mean,
         AVG(NULLIF(nox_raw, 0)) AS nox_mean
  FROM fleet_base WHERE fuel IS NOT NULL GROUP BY year, ba_code, fuel
),
fleet_detail AS (
  SELECT b.*, COALESCE(b.heat_rate_raw, m.hr_mean) AS heat_rate,
         b.heat_rate_raw IS NULL AND m.hr_mean IS NOT NULL AS imputed,
         COALESCE(NULLIF(b.co2_raw, 0), m.co2_mean) AS co2_rate,
         COALESCE(NULLIF(b.so2_raw, 0), m.so2_mean) AS so2_rate,
         COALESCE(NULLIF(b.nox_raw, 0), m.nox_mean) AS nox_rate
  FROM fleet_base b LEFT JOIN fuel_means m
    ON b.year = m.year AND b.ba_code = m.ba_code AND b.fuel = m.fuel
),
fleet AS (
  SELECT plant_id, year, plant_name, state, ba_code, fuel, unit_group, capacity_mw, heat_input,
         gross_mwh, heat_rate, co2_rate, so2_rate, nox_rate
  FROM fleet_detail
)"""

BUILD_FLEET_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM fleet"

NET_RETIRED_CAPACITY_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM net_cap"

FILTER_ACTIVE_PLANTS_SQL = """
SELECT plant_id, year, fuel, capacity_factor FROM plant_registry
WHERE plant_id IS NOT NULL AND (fuel = 'OIL' OR capacity_factor > 0.01)
"""

FACILITY_HEAT_INPUT_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM heat"

DOMINANT_UNIT_GROUP_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM dominant"

FACILITY_EMISSIONS_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM plant_emissions"

JOIN_FACILITY_EMISSIONS_SQL = f"WITH {FLEET_CTES}\nSELECT * FROM monitored"

PLANT_HEAT_RATES_SQL = f"""WITH {FLEET_CTES}
SELECT plant_id, year, 'monitored' AS mode, heat_rate_raw, heat_rate, imputed FROM fleet_detail"""

PLANT_EMISSION_RATES_SQL = f"""WITH {FLEET_CTES}
SELECT plant_id, year, co2_rate, so2_rate, nox_rate FROM fleet_detail"""

ASSIGN_GAS_HUB_SQL = f"""WITH {FLEET_CTES}
SELECT f.plant_id, f.year, f.state, h.hub,
       COALESCE(h.hub IN (SELECT column_name FROM (DESCRIBE hub_prices) WHERE column_name <> 'date'), FALSE)
         AS hub_priced
FROM fleet f LEFT JOIN state_hubs h ON f.state = h.state"""

CAPACITY_BY_FUEL_SQL = f"""WITH {FLEET_CTES},
both_sources AS (
  SELECT 'registry' AS source, r.ba_code, r.fuel, c.capacity_mw, r.plant_id
  FROM reg r JOIN net_cap c ON r.plant_id = c.plant_id AND r.year = c.year
  WHERE r.fuel = 'OIL' OR r.capacity_factor > 0.01
  UNION ALL
  SELECT 'fleet', ba_code, fuel, capacity_mw, plant_id FROM fleet
)
SELECT source, ba_code, fuel, FALSE AS is_total, SUM(capacity_mw) AS capacity_mw, COUNT(plant_id) AS n_plants
FROM both_sources GROUP BY source, ba_code, fuel
UNION ALL
SELECT source, ba_code, NULL, TRUE, SUM(capacity_mw), COUNT(plant_id)
FROM both_sources GROUP BY source, ba_code"""
