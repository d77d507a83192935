"""Typed, cleaned views of the raw inputs.

Each function takes the raw table (as returned by ``tables.read_table``)
and returns the typed table the rest of the model works on.  Wide sheets
(one column per hour or per hub) become long tables with ``unpivot`` so that
all dates and hours are handled in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig
from gridmargin.functions.columns import (
    clean_unit_type, fuel_cost_rejected, parse_fuel_cost, unit_group,
)
from gridmargin.sources.tables import HOUR_COLUMNS, HOURS, hub_columns


def ingest_plant_registry(raw: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Plant rows with emission rates converted from lb/MWh to tons/MWh."""
    t = F.lit(cfg.pounds_per_ton)
    return raw.where(F.col("plant_id").isNotNull()).select(
        "plant_id", "year", "plant_name", "state", "ba_code", "fuel", "primary_fuel",
        "capacity_factor", "nameplate_mw", "nominal_heat_rate",
        (F.col("co2_lb_mwh") / t).alias("co2_ton_mwh"),
        (F.col("so2_lb_mwh") / t).alias("so2_ton_mwh"),
        (F.col("nox_lb_mwh") / t).alias("nox_ton_mwh"),
    )


def ingest_generators(raw: DataFrame) -> DataFrame:
    """Generator rows; the sheet's code row and other id-less rows are dropped by
    value, never by position."""
    return raw.where(F.col("plant_id").isNotNull()).select(
        "plant_id", "generator_id", "generator_mw", "retirement_year")


def rejected_generators(raw: DataFrame) -> DataFrame:
    """Rows dropped by ``ingest_generators``, for reporting."""
    return raw.where(F.col("plant_id").isNull())


def ingest_unit_facilities(raw: DataFrame) -> DataFrame:
    return raw.select("plant_id", "unit_id", "plant_name", "state", "county", "fips_code",
                      "source_category", "max_heat_input", "year")


def ingest_unit_emissions(raw: DataFrame) -> DataFrame:
    """Unit emissions with the unit type cleaned and mapped to a unit group."""
    cleaned = clean_unit_type(F.col("unit_type"))
    return raw.select(
        "plant_id", "unit_id", cleaned.alias("unit_type_clean"),
        unit_group(cleaned).alias("unit_group"),
        "gross_mwh", "so2_tons", "nox_tons", "co2_short_tons", "year")


def ingest_fuel_receipts(raw: DataFrame) -> DataFrame:
    """Receipts with cost parsed from cents to $/MMBtu; repeats are kept."""
    return raw.select(
        "year", "month", "plant_id", "plant_name", "state", "purchase_type",
        "fuel_group", "energy_source", parse_fuel_cost(F.col("fuel_cost_raw")).alias("fuel_cost"))


def rejected_fuel_costs(raw: DataFrame) -> DataFrame:
    """Count of cost texts that are neither a number, '.', nor empty."""
    return raw.agg(F.count_if(fuel_cost_rejected(F.col("fuel_cost_raw"))).alias("n_rejected"))


def ingest_plant_regions(raw: DataFrame) -> DataFrame:
    """Distinct (plant, exact name, region) rows of the receipt form's generator sheet."""
    return raw.select("plant_id", "plant_name", "nerc_region").distinct()


def ingest_generation_by_fuel(raw: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Observed non-fossil output, one row per (area, UTC hour, fuel type).

    Resent rows count once.  ``date`` and ``hour_ending`` come from the local
    start time, so the fall-back hour gives two rows of one local hour.
    """
    columns = ("area", "datetime_beginning_utc", "datetime_beginning_ept", "fuel_type", "mw")
    return fuel_output(raw.select(*columns).distinct(), cfg)


def fuel_output(raw: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """The rows of ``ingest_generation_by_fuel``, resent ones included."""
    ept = F.col("datetime_beginning_ept")
    return (raw.where(F.col("fuel_type").isin(list(cfg.must_run_fuel_types)))
            .select("area", "datetime_beginning_utc", F.to_date(ept).alias("date"),
                    (F.hour(ept) + 1).alias("hour_ending"), "fuel_type", "mw"))


def resent_generation_rows(raw: DataFrame) -> DataFrame:
    """Count of exact repeated rows in the hourly output table."""
    return raw.agg((F.count("*") - F.count_distinct(F.struct(*raw.columns))).alias("n_resent"))


def _unpivot_hours(df: DataFrame, value: str, hours) -> DataFrame:
    cols = [HOUR_COLUMNS[h - 1] for h in hours]
    long = df.unpivot(["area", "date"], cols, "hour_label", value)
    return long.select("area", "date",
                       F.substring("hour_label", 3, 2).cast("int").alias("hour"), value)


def ingest_hourly_load(raw: DataFrame) -> DataFrame:
    """Long load table: 24 rows per distinct (area, date), null hours kept."""
    return _unpivot_hours(raw.distinct(), "load_mw", HOURS)


def ingest_market_prices(raw: DataFrame, hours=HOURS) -> DataFrame:
    """Long market price table for the chosen hours ending."""
    hours = sorted({int(h) for h in hours})
    if any(h not in HOURS for h in hours):
        raise ValueError("hours must lie in 1..24")
    long = _unpivot_hours(raw.distinct(), "lmp", hours)
    return long.select("area", "date", "hour", F.dayofmonth("date").alias("day"),
                       F.month("date").alias("month"), F.year("date").alias("year"), "lmp")


def ingest_hub_prices(raw: DataFrame) -> DataFrame:
    """One row per trading day and hub; null prices kept, nothing carried forward."""
    hubs = hub_columns(raw)
    return raw.unpivot(["date"], hubs, "hub", "price").select("date", "hub", "price")


def ingest_gas_benchmark(raw: DataFrame, year: int = DEFAULT.year) -> DataFrame:
    """Benchmark prices strictly before 1 January of the year after the model year."""
    cutoff = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return raw.where(F.col("date") < cutoff).select("date", "price")


def ingest_state_hubs(raw: DataFrame) -> DataFrame:
    return raw.select("state", "hub")
