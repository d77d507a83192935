"""Lazy access to the model's inputs and derived tables.

``Inputs`` reads each raw table once (declared schema, validated headers)
and exposes the typed and derived tables the jobs combine.  Nothing here
collects rows; only small tables that several steps read are stored at once.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig, check_methods
from gridmargin.operators import costs, dispatch, fleet, receipts
from gridmargin.sources import fs, ingest, sheets
from gridmargin.sources.tables import hub_columns, read_table


# A task ranks the plant-days of so many plants and months in memory, under every pricing method of a run.
PLANT_MONTHS_PER_TASK = 10_000


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where jobs write their tables.

    An explicit ``out_dir`` wins; else ``spark.gridmargin.outputDir``; else a
    folder under the session's checkpoint directory.  A local session without
    either uses its SQL warehouse directory.  On a cluster that may be a folder
    of each machine, so one of the others must name shared storage.
    """
    if out_dir:
        return out_dir
    conf = spark.conf.get("spark.gridmargin.outputDir", None)
    if conf:
        return conf
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return os.path.join(ckpt, "gridmargin-output")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.gridmargin.outputDir or spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "gridmargin-output")


def materialize(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    Later plans start from stored rows, read only the columns they need, and
    never replay the upstream joins when an executor is lost.  The stored rows
    are deleted when the application ends.
    """
    spark = df.sparkSession
    path = os.path.join(output_dir(spark, out_dir), "_work", uuid.uuid4().hex)
    df.write.parquet(path)
    fs.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


class Inputs:
    """The raw and typed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT,
                 fmt: str = "parquet", stored_as: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.fmt = fmt
        # Tables that lie under another file name.
        self.stored_as = stored_as or {}
        self._raw: dict[str, DataFrame] = {}
        self._fleet: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name, self.fmt, self.stored_as.get(name))
        return self._raw[name]

    # Typed inputs -------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return ingest.ingest_plant_registry(self.raw("plant_registry"), self.cfg)

    @cached_property
    def generators(self) -> DataFrame:
        return ingest.ingest_generators(self.raw("generators"))

    @cached_property
    def facilities(self) -> DataFrame:
        return ingest.ingest_unit_facilities(self.raw("unit_facilities"))

    @cached_property
    def emissions(self) -> DataFrame:
        return ingest.ingest_unit_emissions(self.raw("unit_emissions"))

    @cached_property
    def receipts(self) -> DataFrame:
        return ingest.ingest_fuel_receipts(self.raw("fuel_receipts"))

    @cached_property
    def regions(self) -> DataFrame:
        return ingest.ingest_plant_regions(self.raw("plant_regions"))

    @cached_property
    def generation(self) -> DataFrame:
        return ingest.ingest_generation_by_fuel(self.raw("generation_by_fuel"), self.cfg)

    @cached_property
    def load(self) -> DataFrame:
        return ingest.ingest_hourly_load(self.raw("hourly_load"))

    def market(self, hours=tuple(range(1, 25))) -> DataFrame:
        return ingest.ingest_market_prices(self.raw("market_prices"), hours)

    @cached_property
    def hub_names(self) -> list[str]:
        # Column names come from the file schema, not from the data.
        return hub_columns(self.raw("hub_prices"))

    @cached_property
    def hub_long(self) -> DataFrame:
        return ingest.ingest_hub_prices(self.raw("hub_prices"))

    @cached_property
    def benchmark(self) -> DataFrame:
        return ingest.ingest_gas_benchmark(self.raw("benchmark_prices"), self.cfg.year)

    @cached_property
    def state_hubs(self) -> DataFrame:
        return ingest.ingest_state_hubs(self.raw("state_hubs"))

    # Receipt pricing -------------------------------------------------------
    @cached_property
    def regional(self) -> DataFrame:
        return receipts.regional_receipts(self.receipts, self.regions, self.cfg.receipt_region)

    @cached_property
    def monthly_price(self) -> DataFrame:
        return receipts.regional_month_prices(self.receipts, self.regions, self.cfg.receipt_region)

    @cached_property
    def tiers(self) -> DataFrame:
        return receipts.tiered_price_means(self.regional)

    @cached_property
    def imputed(self) -> DataFrame:
        # Stored first: three joins read the means, and each would scan the receipts again.
        return receipts.impute_receipt_costs(self.regional, materialize(self.tiers))

    @cached_property
    def plant_prices(self) -> DataFrame:
        return receipts.plant_month_price(self.imputed)

    # Prices are far fewer than the plant-days that several steps price again instead of storing them.
    @cached_property
    def stored_coal_price(self) -> DataFrame:
        # Dispatch needs no other fuel or year, so only these receipts are moved to meet their plants.
        coal = (F.col("fuel_group") == "Coal") & (F.col("year") == self.cfg.year)
        return materialize(self.monthly_price.where(coal))

    @cached_property
    def stored_plant_prices(self) -> DataFrame:
        return materialize(self.plant_prices)

    # Fleet ---------------------------------------------------------------
    def fleet_detail(self, mode: str = "monitored") -> DataFrame:
        if mode not in self._fleet:
            self._fleet[mode] = fleet.fleet_detail(self.registry, self.generators, self.facilities,
                                                   self.emissions, self.cfg, mode)
        return self._fleet[mode]

    def fleet(self, mode: str = "monitored") -> DataFrame:
        return self.fleet_detail(mode).select(*fleet.FLEET_COLUMNS)

    @cached_property
    def stored_fleet(self) -> DataFrame:
        return materialize(self.fleet())

    def plant_hubs(self, fleet_df: DataFrame | None = None) -> DataFrame:
        f = self.fleet() if fleet_df is None else fleet_df
        return fleet.assign_gas_hub(f, self.state_hubs, self.hub_names)

    # Dispatch ----------------------------------------------------------------
    def priced(self, methods=(2,), fleet_df: DataFrame | None = None, dates=None,
               hub_prices: DataFrame | None = None) -> DataFrame:
        """Priced plant-days, to be ranked where they are; ``fleet_df`` must be stored, since several steps read it."""
        f = self.stored_fleet if fleet_df is None else fleet_df
        methods = check_methods(methods)
        # Only method 1 needs plant prices, which take several passes over the receipts.
        plant_prices = self.stored_plant_prices if 1 in methods else None
        hubs = self.hub_long if hub_prices is None else hub_prices
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                    f.count() * 12 * len(methods) // PLANT_MONTHS_PER_TASK)
        return costs.priced_plant_days(f, self.state_hubs, hubs, self.benchmark, self.stored_coal_price, plant_prices,
                                       methods, self.cfg, dates, tasks)

    @cached_property
    def observed_blocks(self) -> DataFrame:
        """Must-run blocks of every date observed."""
        # A block takes one value of its hour, so resent rows need not be dropped first.
        return dispatch.must_run_blocks(ingest.fuel_output(self.raw("generation_by_fuel"), self.cfg), self.cfg)

    @cached_property
    def blocks(self) -> DataFrame:
        """Must-run blocks of the model year, for dispatch."""
        return self.observed_blocks.where(F.year("date") == self.cfg.year)

    @cached_property
    def stored_blocks(self) -> DataFrame:
        """The same blocks, summed up once for the steps of a whole year's dispatch that read them."""
        return materialize(self.blocks)

    def scenarios(self, methods) -> tuple:
        """The validated pricing methods that label the scenarios of a run."""
        return check_methods(methods)

    def hours_frame(self, hours) -> DataFrame:
        """A small (date, hour) table from a list of (date, hour) pairs."""
        rows = [(str(d), int(h)) for d, h in hours]
        return (self.spark.createDataFrame(rows, "d string, hour int")
                .select(F.to_date("d").alias("date"), "hour").distinct())


class LaterYearInputs(Inputs):
    """Inputs of a year after the one that the plant tables describe.

    Load, hourly output and hub prices come from tables of that year, fuel receipts from raw sheet exports.
    Plants and units are those of ``plant_data_year``, without the generators retired since.
    """

    YEARLY = ("hourly_load", "generation_by_fuel", "hub_prices")

    def __init__(self, spark: SparkSession, data_dir: str, year: int, cfg: ModelConfig = DEFAULT):
        super().__init__(spark, data_dir, replace(cfg, year=year, plant_data_year=cfg.fleet_year),
                         stored_as={t: f"{t}_{year}" for t in self.YEARLY})

    @cached_property
    def regional(self) -> DataFrame:
        return sheets.regional_receipts(self.raw("sheet_exports"), self.cfg.receipt_region)

    @cached_property
    def monthly_price(self) -> DataFrame:
        return receipts.monthly_fuel_price(self.regional)
