"""Reference SQL (DuckDB dialect) for ingestion and receipt pricing, over the
raw tables.  ``RECEIPT_CTES`` defines ``regional``, ``tiers``, ``imputed``,
``plant_prices`` and ``coal_month`` for region RFC and model year 2024.
"""

RECEIPT_CTES = """
region_rows AS (
  SELECT DISTINCT plant_id, plant_name, nerc_region FROM plant_regions WHERE nerc_region = 'RFC'
),
typed_receipts AS (
  SELECT year, month, plant_id, plant_name, state, purchase_type, fuel_group, energy_source,
         TRY_CAST(trim(fuel_cost_raw) AS DOUBLE) / 100.0 AS fuel_cost
  FROM fuel_receipts
),
regional AS (
  SELECT f.*, r.nerc_region
  FROM typed_receipts f JOIN region_rows r ON f.plant_id = r.plant_id AND f.plant_name = r.plant_name
),
tier1 AS (
  SELECT year, month, state, fuel_group, purchase_type, AVG(fuel_cost) AS m1
  FROM regional WHERE state IS NOT NULL AND fuel_group IS NOT NULL AND purchase_type IS NOT NULL
  GROUP BY ALL
),
tier2 AS (
  SELECT year, month, fuel_group, purchase_type, AVG(fuel_cost) AS m2
  FROM regional WHERE fuel_group IS NOT NULL AND purchase_type IS NOT NULL GROUP BY ALL
),
tier3 AS (
  SELECT year, month, fuel_group, AVG(fuel_cost) AS m3
  FROM regional WHERE fuel_group IS NOT NULL GROUP BY ALL
),
imputed AS (
  SELECT g.year, g.month, g.plant_id, g.plant_name, g.state, g.purchase_type, g.fuel_group,
         g.fuel_cost, COALESCE(g.fuel_cost, t1.m1, t2.m2, t3.m3) AS cost_filled,
         CASE WHEN g.fuel_cost IS NOT NULL THEN 0 WHEN t1.m1 IS NOT NULL THEN 1
              WHEN t2.m2 IS NOT NULL THEN 2 WHEN t3.m3 IS NOT NULL THEN 3 END AS fill_tier
  FROM regional g
  LEFT JOIN tier1 t1 ON g.year = t1.year AND g.month = t1.month AND g.state = t1.state
       AND g.fuel_group = t1.fuel_group AND g.purchase_type = t1.purchase_type
  LEFT JOIN tier2 t2 ON g.year = t2.year AND g.month = t2.month
       AND g.fuel_group = t2.fuel_group AND g.purchase_type = t2.purchase_type
  LEFT JOIN tier3 t3 ON g.year = t3.year AND g.month = t3.month AND g.fuel_group = t3.fuel_group
),
plant_prices AS (
  SELECT plant_id, state, year, month, AVG(cost_filled) AS plant_price, COUNT(*) AS n_receipts
  FROM imputed GROUP BY plant_id, state, year, month
),
coal_month AS (
  SELECT month, AVG(fuel_cost) AS coal_price FROM regional
  WHERE fuel_group = 'Coal' AND year = 2024 GROUP BY month
)"""

REGIONAL_RECEIPTS_SQL = f"WITH {RECEIPT_CTES}\nSELECT * FROM regional"

MONTHLY_FUEL_PRICE_SQL = f"""WITH {RECEIPT_CTES}
SELECT year, month, fuel_group, AVG(fuel_cost) AS mean_cost, COUNT(fuel_cost) AS n_reported
FROM regional WHERE fuel_group IS NOT NULL GROUP BY year, month, fuel_group"""

TIERED_PRICE_MEANS_SQL = f"""WITH {RECEIPT_CTES}
SELECT 1 AS tier, year, month, state, fuel_group, purchase_type, AVG(fuel_cost) AS mean_cost,
       COUNT(fuel_cost) AS n_reported
FROM regional WHERE state IS NOT NULL AND fuel_group IS NOT NULL AND purchase_type IS NOT NULL
GROUP BY year, month, state, fuel_group, purchase_type
UNION ALL
SELECT 2, year, month, NULL, fuel_group, purchase_type, AVG(fuel_cost), COUNT(fuel_cost)
FROM regional WHERE fuel_group IS NOT NULL AND purchase_type IS NOT NULL
GROUP BY year, month, fuel_group, purchase_type
UNION ALL
SELECT 3, year, month, NULL, fuel_group, NULL, AVG(fuel_cost), COUNT(fuel_cost)
FROM regional WHERE fuel_group IS NOT NULL GROUP BY year, month, fuel_group"""

IMPUTE_RECEIPT_COSTS_SQL = f"WITH {RECEIPT_CTES}\nSELECT * FROM imputed"

PLANT_MONTH_PRICE_SQL = f"WITH {RECEIPT_CTES}\nSELECT * FROM plant_prices"

DROP_PEAK_RECEIPTS_SQL = f"""WITH {RECEIPT_CTES}
SELECT * FROM regional WHERE fuel_cost < (SELECT MAX(fuel_cost) FROM regional)"""

PLANT_PRICE_GRID_SQL = """
SELECT r.plant_id, r.plant_name, r.state, r.ba_code, r.fuel, r.capacity_factor, r.nameplate_mw,
       b.date, b.price
FROM plant_registry r CROSS JOIN (SELECT * FROM benchmark_prices WHERE date < DATE '2025-01-01') b
WHERE r.plant_id IS NOT NULL AND r.primary_fuel = 'NG'"""

HUB_PRICE_GAPS_SQL = """
WITH long AS (
  SELECT date, hub, price[1] AS price
  FROM (UNPIVOT (SELECT date, [COLUMNS(* EXCLUDE (date))] FROM hub_prices)
        ON COLUMNS(* EXCLUDE (date)) INTO NAME hub VALUE price)
),
hubs AS (
  SELECT column_name AS hub FROM (DESCRIBE hub_prices) WHERE column_name <> 'date'
  UNION SELECT hub FROM state_hubs WHERE hub IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT h.hub, month(d.date) AS month, CAST(COUNT(*) AS INT) AS n_days,
       CAST(COUNT(l.price) AS INT) AS n_priced,
       CAST(COUNT(*) FILTER (WHERE l.hub IS NOT NULL AND l.price IS NULL) AS INT) AS n_null,
       CAST(COUNT(*) - COUNT(l.price) - COUNT(*) FILTER (WHERE l.hub IS NOT NULL AND l.price IS NULL) AS INT)
         AS n_absent
FROM hubs h CROSS JOIN days d LEFT JOIN long l ON l.hub = h.hub AND l.date = d.date
GROUP BY h.hub, month(d.date)"""

RECEIPT_QUALITY_SQL = """
WITH rows AS (
  SELECT *, COUNT(*) AS copies FROM fuel_receipts GROUP BY ALL
),
flags AS (
  SELECT r.*, TRY_CAST(trim(r.fuel_cost_raw) AS DOUBLE) IS NULL AS withheld,
         r.plant_id NOT IN (SELECT plant_id FROM plant_registry WHERE plant_id IS NOT NULL) AS unknown,
         r.plant_id IN (SELECT plant_id FROM plant_regions)
           AND NOT EXISTS (SELECT 1 FROM plant_regions g
                           WHERE g.plant_id = r.plant_id AND g.plant_name = r.plant_name) AS mismatch
  FROM rows r
)
SELECT year, month, fuel_group, SUM(copies) AS n_rows,
       SUM(CASE WHEN withheld THEN copies ELSE 0 END) AS n_withheld,
       SUM(CASE WHEN unknown THEN copies ELSE 0 END) AS n_unknown_plant,
       SUM(CASE WHEN mismatch THEN copies ELSE 0 END) AS n_name_mismatch,
       SUM(copies - 1) AS n_repeated
FROM flags GROUP BY year, month, fuel_group"""
