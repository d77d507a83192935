"""Reference SQL (DuckDB dialect) for costs, stacks and marginal units.

The SQL builds every hourly stack directly (all plants expanded to 24 hours
and ranked per hour), which is the straightforward statement of the merit
order that the Spark plan computes from daily ladders.  Method 2 (hub gas
prices), model year 2024.
"""

from gridmargin.operators.fleet_sql import FLEET_CTES
from gridmargin.operators.receipts_sql import RECEIPT_CTES

# Merit tie-break order of fuels; unlisted fuels and null rank last.
FUEL_RANK_CASE = """CASE fuel WHEN 'WIND' THEN 0 WHEN 'SOLAR' THEN 1 WHEN 'HYDRO' THEN 2
    WHEN 'NUCLEAR' THEN 3 WHEN 'GAS' THEN 4 WHEN 'COAL' THEN 5 WHEN 'OIL' THEN 6
    WHEN 'STORAGE' THEN 7 WHEN 'OTHER RENEWABLES' THEN 8 WHEN 'OTHF' THEN 9 ELSE 10 END"""

PRICE_CTES = f"""{FLEET_CTES},
{RECEIPT_CTES},
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
),
hub_long AS (
  SELECT date, hub, price[1] AS price
  FROM (UNPIVOT (SELECT date, [COLUMNS(* EXCLUDE (date))] FROM hub_prices)
        ON COLUMNS(* EXCLUDE (date)) INTO NAME hub VALUE price)
),
bench AS (SELECT date, price FROM benchmark_prices WHERE date < DATE '2025-01-01'),
plant_month AS (
  SELECT plant_id, year, month, AVG(plant_price) AS plant_price
  FROM plant_prices GROUP BY plant_id, year, month
),
plant_days AS (
  SELECT f.*, h.hub, d.date, month(d.date) AS month
  FROM fleet f LEFT JOIN state_hubs h ON f.state = h.state CROSS JOIN days d
),
price_inputs AS (
  SELECT p.*, hp.price AS hub_price, pm.plant_price,
         CASE p.fuel WHEN 'COAL' THEN c.coal_price WHEN 'GAS' THEN b.price
                     WHEN 'OIL' THEN 10.0 WHEN 'BIOMASS' THEN 2.0 WHEN 'NUCLEAR' THEN 7.5 END AS base_price
  FROM plant_days p
  LEFT JOIN bench b ON b.date = p.date
  LEFT JOIN coal_month c ON c.month = p.month
  LEFT JOIN hub_long hp ON hp.hub = p.hub AND hp.date = p.date
  LEFT JOIN plant_month pm ON pm.plant_id = p.plant_id AND pm.year = 2024 AND pm.month = p.month
),
priced AS (
  SELECT s.scenario, i.*,
         CASE s.scenario WHEN 1 THEN COALESCE(i.plant_price, i.base_price)
                         WHEN 2 THEN CASE WHEN i.fuel = 'GAS' THEN i.hub_price ELSE i.base_price END
                         ELSE i.base_price END AS fuel_price,
         CASE WHEN i.unit_group = 'Combustion turbine' THEN 7.0
              ELSE CASE i.fuel WHEN 'OIL' THEN 0.0 WHEN 'BIOMASS' THEN 5.0 WHEN 'NUCLEAR' THEN 2.0
                               WHEN 'COAL' THEN 5.0 WHEN 'GAS' THEN 3.0 ELSE 0.0 END END AS vom
  FROM price_inputs i CROSS JOIN (SELECT unnest(METHODS) AS scenario) s
),
costed AS (SELECT *, fuel_price * heat_rate + vom AS marginal_cost FROM priced)"""

BLOCK_CTES = """
gen_rows AS (
  SELECT DISTINCT area, datetime_beginning_utc, datetime_beginning_ept, fuel_type, mw
  FROM generation_by_fuel
  WHERE fuel_type IN ('Hydro', 'Solar', 'Wind', 'Nuclear', 'Other Renewables', 'Storage')
),
blocks AS (
  SELECT area, date, hour, fuel, capacity_mw, 0.0 AS marginal_cost FROM (
    SELECT area, CAST(datetime_beginning_ept AS DATE) AS date,
           hour(datetime_beginning_ept) + 1 AS hour, upper(fuel_type) AS fuel, mw AS capacity_mw,
           row_number() OVER (PARTITION BY area, CAST(datetime_beginning_ept AS DATE),
                                           hour(datetime_beginning_ept), upper(fuel_type)
                              ORDER BY datetime_beginning_utc) AS rn
    FROM gen_rows) WHERE rn = 1
)"""

LOAD_CTES = """
load_long AS (
  SELECT area, date, h AS hour,
         [he01, he02, he03, he04, he05, he06, he07, he08, he09, he10, he11, he12,
          he13, he14, he15, he16, he17, he18, he19, he20, he21, he22, he23, he24][h] AS load_mw
  FROM (SELECT DISTINCT * FROM hourly_load) CROSS JOIN range(1, 25) r(h)
),
load_areas AS (SELECT DISTINCT area FROM hourly_load),
spine AS (
  SELECT a.area, d.date, CAST(h AS INTEGER) AS hour
  FROM load_areas a CROSS JOIN days d CROSS JOIN range(1, 25) r(h)
)"""

STACK_CTES = f"""
elements AS (
  SELECT c.scenario, c.ba_code AS area, c.date, CAST(h AS INTEGER) AS hour, FALSE AS is_must_run,
         c.plant_id, c.plant_name, c.state, c.fuel, c.hub, c.unit_group, c.fuel_price, c.hub_price,
         c.heat_rate, c.vom, c.marginal_cost, c.capacity_mw, c.co2_rate, c.nox_rate, c.so2_rate
  FROM costed c CROSS JOIN range(1, 25) r(h)
  UNION ALL
  SELECT s.scenario, b.area, b.date, b.hour, TRUE, NULL, NULL, NULL, b.fuel, NULL, NULL, NULL, NULL,
         NULL, NULL, 0.0, b.capacity_mw, NULL, NULL, NULL
  FROM blocks b CROSS JOIN (SELECT unnest(METHODS) AS scenario) s
  WHERE year(b.date) = 2024
),
stack AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS merit_rank,
    SUM(COALESCE(CAST(capacity_mw AS DECIMAL(28,6)), 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS running_dec
  FROM (SELECT *, {FUEL_RANK_CASE} AS fuel_rank FROM elements)
  WINDOW w AS (PARTITION BY scenario, area, date, hour
               ORDER BY round(marginal_cost, 6) ASC NULLS LAST, fuel_rank ASC, plant_id ASC NULLS FIRST)
)"""

RESULT_CTES = f"""{PRICE_CTES},
{BLOCK_CTES},
{LOAD_CTES},
{STACK_CTES},
totals AS (
  SELECT scenario, area, date, hour, SUM(COALESCE(CAST(capacity_mw AS DECIMAL(28,6)), 0)) AS total,
         SUM(CASE WHEN marginal_cost IS NULL THEN COALESCE(CAST(capacity_mw AS DECIMAL(28,6)), 0) END) AS unpriced,
         COUNT(*) AS n_elements
  FROM elements GROUP BY scenario, area, date, hour
),
frame AS (
  SELECT s.scenario, p.area, p.date, p.hour, l.load_mw, t.total, t.unpriced, t.n_elements,
         CASE WHEN l.load_mw IS NULL THEN 'no_load'
              WHEN l.load_mw <= 0 THEN 'non_positive_load'
              WHEN t.n_elements IS NULL OR CAST(l.load_mw AS DECIMAL(28,6)) > t.total THEN 'over_capacity'
              ELSE 'ok' END AS status
  FROM spine p CROSS JOIN (SELECT unnest(METHODS) AS scenario) s
  LEFT JOIN load_long l ON l.area = p.area AND l.date = p.date AND l.hour = p.hour
  LEFT JOIN totals t ON t.scenario = s.scenario AND t.area = p.area AND t.date = p.date AND t.hour = p.hour
),
hits AS (
  SELECT * FROM (
    SELECT k.*, row_number() OVER (PARTITION BY k.scenario, k.area, k.date, k.hour ORDER BY k.merit_rank) AS rn
    FROM stack k JOIN frame f
      ON f.scenario = k.scenario AND f.area = k.area AND f.date = k.date AND f.hour = k.hour
    WHERE f.status = 'ok' AND k.running_dec >= CAST(f.load_mw AS DECIMAL(28,6)))
  WHERE rn = 1
),
results AS (
  SELECT CAST(f.scenario AS INTEGER) AS scenario, f.area, f.date, f.hour, day(f.date) AS day,
         month(f.date) AS month, year(f.date) AS year, f.load_mw, f.status,
         CASE WHEN h.is_must_run THEN NULL ELSE h.plant_id END AS plant_id,
         CASE WHEN h.is_must_run THEN 'Non-fossil' ELSE h.fuel END AS fuel,
         CASE WHEN h.is_must_run THEN 0.0 ELSE h.marginal_cost END AS marginal_cost,
         CASE WHEN h.is_must_run THEN 0.0 ELSE h.co2_rate END AS co2_rate,
         CASE WHEN h.is_must_run THEN 0.0 ELSE h.nox_rate END AS nox_rate,
         CASE WHEN h.is_must_run THEN 0.0 ELSE h.so2_rate END AS so2_rate,
         COALESCE(CAST(f.unpriced AS DOUBLE), 0.0) AS unpriced_mw
  FROM frame f LEFT JOIN hits h
    ON h.scenario = f.scenario AND h.area = f.area AND h.date = f.date AND h.hour = f.hour
)"""


def with_methods(sql: str, methods=(2,)) -> str:
    """Substitute the list of pricing methods into a statement."""
    return sql.replace("METHODS", "[" + ", ".join(str(int(m)) for m in methods) + "]")


PLANT_DAILY_COSTS_SQL = with_methods(f"""WITH {PRICE_CTES}
SELECT CAST(scenario AS INTEGER) AS scenario, plant_id, date, fuel, unit_group, hub, fuel_price,
       hub_price, heat_rate, vom, marginal_cost
FROM costed""", (1, 2, 3))

MUST_RUN_BLOCKS_SQL = f"WITH {BLOCK_CTES}\nSELECT * FROM blocks"

RESIDUAL_LOAD_SQL = f"""WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
),
{BLOCK_CTES},
{LOAD_CTES},
block_mw AS (
  SELECT area, date, hour, SUM(COALESCE(CAST(capacity_mw AS DECIMAL(28,6)), 0)) AS mw
  FROM blocks GROUP BY area, date, hour
)
SELECT p.area, p.date, p.hour, l.load_mw, COALESCE(CAST(b.mw AS DOUBLE), 0.0) AS must_run_mw,
       l.load_mw - COALESCE(CAST(b.mw AS DOUBLE), 0.0) AS residual_mw
FROM spine p
LEFT JOIN load_long l ON l.area = p.area AND l.date = p.date AND l.hour = p.hour
LEFT JOIN block_mw b ON b.area = p.area AND b.date = p.date AND b.hour = p.hour"""

HOURLY_MARGINAL_GENERATORS_SQL = with_methods(f"WITH {RESULT_CTES}\nSELECT * FROM results")

MERIT_ORDER_STACK_SQL = with_methods(f"""WITH {PRICE_CTES},
{BLOCK_CTES},
{STACK_CTES}
SELECT CAST(scenario AS INTEGER) AS scenario, area, date, hour, merit_rank, is_must_run, plant_id,
       plant_name, state, fuel, hub, unit_group, fuel_price, hub_price, heat_rate, vom,
       marginal_cost, capacity_mw, CAST(running_dec AS DOUBLE) AS running_mw
FROM stack""")
