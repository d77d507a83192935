"""Fleet construction: one dispatchable plant row per monitored plant.

Units roll up to plants with partial (map-side) aggregation, retirements are
netted off the registry nameplate, and heat and emission rates are derived
from monitored totals.  Gaps are filled with the mean of the plant's fuel in
its balancing area; those means are computed with ``groupBy`` and joined back
rather than with an unbounded window, so a fuel group that holds a large
share of all plants never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig

FLEET_COLUMNS = ("plant_id", "year", "plant_name", "state", "ba_code", "fuel", "unit_group",
                 "capacity_mw", "heat_input", "gross_mwh", "heat_rate", "co2_rate",
                 "so2_rate", "nox_rate")


def net_retired_capacity(registry: DataFrame, generators: DataFrame,
                         cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Nameplate minus generators retired by the model year; below the floor is 0.

    Sums are exact decimals so that 100 − 99 is exactly 1.
    """
    dec = cfg.mw_type
    retired = (generators
               .where(F.col("plant_id").isNotNull() & F.col("retirement_year").isNotNull()
                      & (F.col("retirement_year") <= cfg.year))
               .groupBy("plant_id")
               .agg(F.sum(F.col("generator_mw").cast(dec)).alias("retired_dec")))
    retired_dec = F.coalesce(F.col("retired_dec"), F.lit(0).cast(dec))
    net = F.col("nameplate_mw").cast(dec) - retired_dec
    capacity = F.when(net < F.lit(cfg.min_net_capacity_mw), F.lit(0.0)).otherwise(net.cast("double"))
    return (registry.select("plant_id", "year", "nameplate_mw")
            .join(retired, "plant_id", "left")
            .select("plant_id", "year", "nameplate_mw",
                    retired_dec.cast("double").alias("retired_mw"),
                    capacity.alias("capacity_mw")))


def active_condition(cfg: ModelConfig = DEFAULT):
    return ((F.col("fuel") == F.lit(cfg.always_active_fuel))
            | (F.col("capacity_factor") > F.lit(cfg.min_capacity_factor))) == F.lit(True)


def filter_active_plants(registry: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Registry plants that burn oil or ran above the minimum capacity factor."""
    return registry.where(active_condition(cfg))


def facility_heat_input(facilities: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Sum of maximum hourly heat input over a plant's utility-class units."""
    return (facilities.where(F.col("source_category").isin(list(cfg.utility_categories)))
            .groupBy("plant_id", "year")
            .agg(F.coalesce(F.sum("max_heat_input"), F.lit(0.0)).alias("heat_input"),
                 F.count("*").alias("n_units")))


def dominant_unit_group(emissions: DataFrame) -> DataFrame:
    """Per plant, the mapped unit group with the most gross load; ties go to the
    alphabetically first group."""
    by_group = (emissions.where(F.col("unit_group").isNotNull())
                .groupBy("plant_id", "year", "unit_group")
                .agg(F.coalesce(F.sum("gross_mwh"), F.lit(0.0)).alias("group_mwh")))
    best = F.min(F.struct((-F.col("group_mwh")).alias("neg_mwh"), F.col("unit_group")))
    return (by_group.groupBy("plant_id", "year").agg(best.alias("b"))
            .select("plant_id", "year", F.col("b.unit_group").alias("unit_group"),
                    (-F.col("b.neg_mwh")).alias("group_mwh")))


def facility_emissions(emissions: DataFrame) -> DataFrame:
    """Annual totals per monitored plant with its dominant unit group."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    totals = (emissions.groupBy("plant_id", "year")
              .agg(total("gross_mwh"), total("so2_tons"), total("nox_tons"),
                   total("co2_short_tons")))
    groups = dominant_unit_group(emissions).select("plant_id", "year", "unit_group")
    return totals.join(groups, ["plant_id", "year"], "left")


def join_facility_emissions(heat_input: DataFrame, emissions_by_plant: DataFrame) -> DataFrame:
    """Full outer join of plant heat input and plant emissions."""
    h = heat_input.withColumn("in_facilities", F.lit(True))
    e = emissions_by_plant.withColumn("in_emissions", F.lit(True))
    return (h.join(e, ["plant_id", "year"], "full")
            .select("plant_id", "year", "heat_input", "n_units", "gross_mwh", "so2_tons",
                    "nox_tons", "co2_short_tons", "unit_group",
                    F.coalesce("in_facilities", F.lit(False)).alias("in_facilities"),
                    F.coalesce("in_emissions", F.lit(False)).alias("in_emissions")))


def raw_heat_rate(mode: str, cfg: ModelConfig = DEFAULT):
    """Heat rate in MMBtu/MWh before imputation."""
    if mode == "monitored":
        cap = F.col("capacity_mw")
        return F.when(cap != 0, F.try_divide(F.col("heat_input"), cap))
    if mode == "registry":
        nominal = F.col("nominal_heat_rate")
        kept = F.when(nominal <= F.lit(cfg.max_nominal_heat_rate), nominal)
        return F.abs(kept) / F.lit(1000.0)
    raise ValueError(f"unknown heat-rate mode {mode!r}; use 'monitored' or 'registry'")


def _impute_by_fuel(df: DataFrame, zero_is_valid: dict[str, bool]) -> DataFrame:
    """Fill each raw column from the mean of valid values of the plant's
    (year, ba_code, fuel) group.  A null fuel gets no group mean.

    All means come from one aggregate with a row per area and fuel, which is
    small enough to send to every task, so the plants are not shuffled for it.
    """
    keys = ["year", "ba_code", "fuel"]
    valid = {n: F.col(f"{n}_raw") if zero else F.when(F.col(f"{n}_raw") != 0, F.col(f"{n}_raw"))
             for n, zero in zero_is_valid.items()}
    means = (df.where(F.col("fuel").isNotNull())
             .groupBy(*keys)
             .agg(*[F.avg(v).alias(f"{n}_mean") for n, v in valid.items()]))
    out = df.join(F.broadcast(means), keys, "left")
    for name, value in valid.items():
        out = (out.withColumn(f"{name}_imputed", value.isNull() & F.col(f"{name}_mean").isNotNull())
               .withColumn(name, F.coalesce(value, F.col(f"{name}_mean")))
               .drop(f"{name}_mean"))
    return out


def fleet_detail(registry: DataFrame, generators: DataFrame, facilities: DataFrame,
                 emissions: DataFrame, cfg: ModelConfig = DEFAULT,
                 mode: str = "monitored") -> DataFrame:
    """Fleet with intermediate columns (raw rates and imputation flags).

    Inputs are the typed tables of ``sources.ingest``.
    """
    monitored = join_facility_emissions(facility_heat_input(facilities, cfg),
                                        facility_emissions(emissions))
    capacity = net_retired_capacity(registry, generators, cfg).select("plant_id", "year", "capacity_mw")
    reg = (filter_active_plants(registry, cfg)
           .where(F.col("ba_code").isNotNull() & (F.col("year") == cfg.fleet_year))
           .select("plant_id", "year", "plant_name", "state", "ba_code", "fuel",
                   "nominal_heat_rate")
           .join(capacity, ["plant_id", "year"]))
    plants = monitored.where(F.col("year") == cfg.fleet_year).join(reg, ["plant_id", "year"])
    gross = F.col("gross_mwh")
    plants = plants.select(
        "*",
        raw_heat_rate(mode, cfg).alias("heat_rate_raw"),
        F.try_divide(F.col("co2_short_tons") * F.lit(cfg.co2_short_to_metric), gross).alias("co2_rate_raw"),
        F.try_divide(F.col("so2_tons"), gross).alias("so2_rate_raw"),
        F.try_divide(F.col("nox_tons"), gross).alias("nox_rate_raw"),
    )
    plants = _impute_by_fuel(plants, {"heat_rate": True, "co2_rate": False, "so2_rate": False,
                                      "nox_rate": False})
    return plants.withColumn("mode", F.lit(mode))


def build_fleet(registry: DataFrame, generators: DataFrame, facilities: DataFrame,
                emissions: DataFrame, cfg: ModelConfig = DEFAULT,
                mode: str = "monitored") -> DataFrame:
    """The year's dispatchable fleet, one row per plant and year."""
    return fleet_detail(registry, generators, facilities, emissions, cfg, mode).select(*FLEET_COLUMNS)


def plant_heat_rates(detail: DataFrame) -> DataFrame:
    return detail.select("plant_id", "year", "mode", "heat_rate_raw", "heat_rate",
                         F.col("heat_rate_imputed").alias("imputed"))


def plant_emission_rates(detail: DataFrame) -> DataFrame:
    return detail.select("plant_id", "year", "co2_rate", "so2_rate", "nox_rate")


def assign_gas_hub(fleet: DataFrame, state_hubs: DataFrame, hub_names: list[str]) -> DataFrame:
    """Hub of each fleet plant's registry state; ``hub_priced`` tells whether the
    hub has a price column."""
    hubs = state_hubs.select("state", "hub")
    priced = F.col("hub").isin(list(hub_names)) if hub_names else F.lit(False)
    return (fleet.select("plant_id", "year", "state").join(hubs, "state", "left")
            .select("plant_id", "year", "state", "hub",
                    F.coalesce(priced, F.lit(False)).alias("hub_priced")))
