"""Declared schemas of the raw input tables and a validating reader.

Each table is read from ``<data_dir>/<name>.parquet`` (or ``.csv``).  Column
headers are matched after trimming surrounding spaces, required columns must
be present, and every column is cast to its declared type so that downstream
operators see one stable schema whatever the export looked like.  Only the
declared columns are selected, so Parquet scans prune the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOURS = tuple(range(1, 25))
HOUR_COLUMNS = tuple(f"he{h:02d}" for h in HOURS)

# name -> ordered (column, type); all listed columns are required.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "plant_registry": (
        ("plant_id", "bigint"), ("year", "int"), ("plant_name", "string"),
        ("state", "string"), ("ba_code", "string"), ("iso", "string"),
        ("primary_fuel", "string"), ("fuel", "string"), ("capacity_factor", "double"),
        ("nameplate_mw", "double"), ("nominal_heat_rate", "double"),
        ("co2_lb_mwh", "double"), ("so2_lb_mwh", "double"), ("nox_lb_mwh", "double"),
    ),
    "generators": (
        ("plant_id", "bigint"), ("generator_id", "string"), ("generator_mw", "double"),
        ("operating_year", "int"), ("retirement_year", "int"), ("status", "string"),
    ),
    "unit_facilities": (
        ("plant_id", "bigint"), ("plant_name", "string"), ("state", "string"),
        ("county", "string"), ("fips_code", "string"), ("source_category", "string"),
        ("unit_id", "string"), ("fuel_type_primary", "string"),
        ("fuel_type_secondary", "string"), ("commercial_operation_date", "string"),
        ("operating_status", "string"), ("max_heat_input", "double"), ("year", "int"),
    ),
    "unit_emissions": (
        ("plant_id", "bigint"), ("plant_name", "string"), ("state", "string"),
        ("county", "string"), ("unit_id", "string"), ("unit_type", "string"),
        ("gross_mwh", "double"), ("so2_tons", "double"), ("nox_tons", "double"),
        ("co2_short_tons", "double"), ("year", "int"),
    ),
    "fuel_receipts": (
        ("year", "int"), ("month", "int"), ("plant_id", "bigint"), ("plant_name", "string"),
        ("state", "string"), ("purchase_type", "string"), ("fuel_group", "string"),
        ("energy_source", "string"), ("fuel_cost_raw", "string"),
        ("gas_supply_contract_type", "string"), ("gas_delivery_contract_type", "string"),
    ),
    "plant_regions": (
        ("plant_id", "bigint"), ("plant_name", "string"), ("generator_id", "string"),
        ("nerc_region", "string"),
    ),
    "generation_by_fuel": (
        ("datetime_beginning_utc", "timestamp"), ("datetime_beginning_ept", "timestamp_ntz"),
        ("area", "string"), ("fuel_type", "string"), ("mw", "double"),
        ("is_renewable", "boolean"),
    ),
    "hourly_load": (("area", "string"), ("date", "date"))
    + tuple((c, "double") for c in HOUR_COLUMNS),
    "market_prices": (("area", "string"), ("date", "date"))
    + tuple((c, "double") for c in HOUR_COLUMNS),
    "state_hubs": (("state", "string"), ("hub", "string")),
    "benchmark_prices": (("date", "date"), ("price", "double")),
    "sheet_exports": (("file", "string"), ("sheet", "string"), ("line_no", "bigint"), ("line", "string")),
    # hub_prices is wide with one column per hub; only its date is required.
    "hub_prices": (("date", "date"),),
}

# Columns that may be absent in some exports; they are filled with null.
OPTIONAL = {
    "plant_registry": {"iso"},
    "generators": {"operating_year", "status"},
    "unit_facilities": {"fuel_type_secondary", "commercial_operation_date",
                        "operating_status", "fuel_type_primary"},
    "fuel_receipts": {"gas_supply_contract_type", "gas_delivery_contract_type"},
    "generation_by_fuel": {"is_renewable", "datetime_beginning_utc"},
}


class MissingColumnError(ValueError):
    """Raised when an input table lacks a required column."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their trimmed header text."""
    renames = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Trim headers, check required columns and cast to the declared schema."""
    df = trim_headers(df)
    schema = SCHEMAS[name]
    present = set(df.columns)
    optional = OPTIONAL.get(name, set())
    missing = [c for c, _ in schema if c not in present and c not in optional]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {missing}")
    cols = []
    for c, t in schema:
        if c in present:
            cols.append(F.col(f"`{c}`").cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    if name == "hub_prices":
        # Keep every hub column, typed as double.
        cols += [F.col(f"`{c}`").cast("double").alias(c) for c in df.columns if c != "date"]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", stored_as: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema, from another file name if ``stored_as`` is given."""
    path = table_path(data_dir, stored_as or name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return conform(df, name)


def hub_columns(hub_prices: DataFrame) -> list[str]:
    """Names of the hub price columns of a wide hub sheet."""
    return [c for c in hub_prices.columns if c != "date"]
