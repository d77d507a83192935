"""Fuel-receipt pricing: regional receipts, price means and cost imputation.

The receipt table is the largest plant table and is skewed (a single coal
plant can hold a large share of all rows).  Every aggregate here is a
``groupBy`` with partial aggregation, and the tier means are computed from
one finest-grain pre-aggregate, so the receipts are scanned and shuffled
once however many tiers are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT
from gridmargin.functions.columns import year_calendar

RECEIPT_COLUMNS = ("year", "month", "plant_id", "plant_name", "state", "purchase_type",
                   "fuel_group", "energy_source", "fuel_cost")

# Tier number -> grouping columns, finest first.
TIERS = {
    1: ("year", "month", "state", "fuel_group", "purchase_type"),
    2: ("year", "month", "fuel_group", "purchase_type"),
    3: ("year", "month", "fuel_group"),
}
TIER_COLUMNS = ("year", "month", "state", "fuel_group", "purchase_type")


def regional_receipts(receipts: DataFrame, regions: DataFrame,
                      region: str = DEFAULT.receipt_region) -> DataFrame:
    """Receipts of plants listed in ``region`` under exactly the same plant name."""
    return receipts.join(_listed_plants(regions, region), ["plant_id", "plant_name"]).select(*RECEIPT_COLUMNS, "nerc_region")


def _listed_plants(regions: DataFrame, region: str) -> DataFrame:
    return (regions.where(F.col("nerc_region") == F.lit(region))
            .select("plant_id", "plant_name", "nerc_region").distinct())


def monthly_fuel_price(regional: DataFrame) -> DataFrame:
    """Unweighted mean reported cost per month and fuel group, before imputation."""
    return (regional.where(F.col("fuel_group").isNotNull())
            .groupBy("year", "month", "fuel_group")
            .agg(F.avg("fuel_cost").alias("mean_cost"), F.count("fuel_cost").alias("n_reported")))


def regional_month_prices(receipts: DataFrame, regions: DataFrame, region: str = DEFAULT.receipt_region) -> DataFrame:
    """``monthly_fuel_price`` of ``regional_receipts``, from sums per plant.

    Receipts are summed up before they meet the region's plants, so only the sums are moved.
    """
    sums = (receipts.where(F.col("fuel_group").isNotNull())
            .groupBy("plant_id", "plant_name", "year", "month", "fuel_group")
            .agg(F.sum("fuel_cost").alias("s"), F.count("fuel_cost").alias("n")))
    return (sums.join(_listed_plants(regions, region), ["plant_id", "plant_name"])
            .groupBy("year", "month", "fuel_group").agg(F.sum("s").alias("s"), F.sum("n").alias("n_reported"))
            .select("year", "month", "fuel_group", F.when(F.col("n_reported") > 0, F.col("s") / F.col("n_reported")).alias("mean_cost"),
                    "n_reported"))


def tiered_price_means(regional: DataFrame) -> DataFrame:
    """Mean reported cost at three grains, from one finest-grain pre-aggregate.

    Rows with a null grouping value take no part in a tier that uses it.
    """
    base = (regional.groupBy(*TIER_COLUMNS)
            .agg(F.sum("fuel_cost").alias("s"), F.count("fuel_cost").alias("n")))
    parts = []
    for tier, keys in TIERS.items():
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        agg = (base.where(cond).groupBy(*keys)
               .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        parts.append(agg.select(
            F.lit(tier).alias("tier"),
            *[(F.col(k) if k in keys else F.lit(None).cast("string" if k in ("state", "fuel_group", "purchase_type") else "int")).alias(k)
              for k in TIER_COLUMNS],
            F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_cost"),
            F.col("n").alias("n_reported")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute_receipt_costs(regional: DataFrame, tiers: DataFrame | None = None) -> DataFrame:
    """Fill a missing receipt cost from the finest tier mean that has a value.

    A tier has at most a row per month, state, fuel and purchase type, however
    many receipts there are, so the means go to every task and the receipts
    stay where they are.
    """
    if tiers is None:
        tiers = tiered_price_means(regional)
    out = regional
    for tier, keys in TIERS.items():
        t = (tiers.where((F.col("tier") == tier) & F.col("mean_cost").isNotNull())
             .select(*keys, F.col("mean_cost").alias(f"m{tier}")))
        out = out.join(F.broadcast(t), list(keys), "left")
    filled = F.coalesce("fuel_cost", "m1", "m2", "m3")
    tier_used = (F.when(F.col("fuel_cost").isNotNull(), 0).when(F.col("m1").isNotNull(), 1)
                 .when(F.col("m2").isNotNull(), 2).when(F.col("m3").isNotNull(), 3))
    return out.select("year", "month", "plant_id", "plant_name", "state", "purchase_type",
                      "fuel_group", "fuel_cost", filled.alias("cost_filled"),
                      tier_used.cast("int").alias("fill_tier"))


def plant_month_price(imputed: DataFrame) -> DataFrame:
    """Mean filled cost per plant, state and month across all fuels bought."""
    return (imputed.groupBy("plant_id", "state", "year", "month")
            .agg(F.avg("cost_filled").alias("plant_price"), F.count("*").alias("n_receipts")))


def drop_peak_receipts(regional: DataFrame) -> DataFrame:
    """Receipts strictly below the single highest cost; null costs go too."""
    # The peak is a scalar subquery: computed once, then compared in the filter.
    peak = regional.agg(F.max("fuel_cost")).scalar()
    return regional.where(F.col("fuel_cost") < peak)


def gas_prices_by_plant(regional: DataFrame, fuel_group: str = "Natural Gas") -> DataFrame:
    """Mean reported receipt cost per fuel group, month and plant name."""
    return (regional.where((F.col("fuel_group") == F.lit(fuel_group)) & F.col("fuel_cost").isNotNull())
            .groupBy("fuel_group", "year", "month", "plant_name")
            .agg(F.avg("fuel_cost").alias("mean_cost")))


def pivot_gas_prices(prices: DataFrame, names) -> DataFrame:
    """Wide layout of ``gas_prices_by_plant``: a row per month, a column per listed plant name.

    The names are listed because the columns must be known when the plan is built.
    """
    return prices.groupBy("fuel_group", "year", "month").pivot("plant_name", list(names)).agg(F.first("mean_cost"))


def plant_price_grid(registry: DataFrame, benchmark: DataFrame, date=None) -> DataFrame:
    """Every registry gas plant (primary fuel NG) paired with every benchmark date.

    The output is the full product by definition.  The prices, at most one per
    calendar day, become one array that every plant row is expanded by.
    """
    gas = (registry.where(F.col("primary_fuel") == F.lit("NG"))
           .select("plant_id", "plant_name", "state", "ba_code", "fuel", "capacity_factor",
                   "nameplate_mw"))
    dates = benchmark.select("date", "price")
    if date is not None:
        dates = dates.where(F.col("date") == F.lit(date).cast("date"))
    prices = dates.agg(F.collect_list(F.struct("date", "price"))).scalar()
    return gas.select("*", F.inline(prices))


def hub_price_gaps(hub_long: DataFrame, state_hubs: DataFrame, hub_names: list[str],
                   year: int = DEFAULT.year) -> DataFrame:
    """Per hub and month: calendar days priced, null, or absent."""
    spark = hub_long.sparkSession
    named = state_hubs.where(F.col("hub").isNotNull()).select("hub")
    listed = spark.createDataFrame([(h,) for h in hub_names], "hub string") if hub_names \
        else named.limit(0)
    hubs = listed.unionByName(named).distinct()
    obs = hub_long.where(F.year("date") == year).select("date", "hub", "price")
    grid = hubs.withColumn("date", F.explode(year_calendar(year)))
    seen = obs.withColumn("seen", F.lit(True))
    joined = grid.join(seen, ["hub", "date"], "left")
    return (joined.groupBy("hub", F.month("date").alias("month"))
            .agg(F.count("*").cast("int").alias("n_days"),
                 F.count("price").cast("int").alias("n_priced"),
                 F.count_if(F.col("seen") & F.col("price").isNull()).cast("int").alias("n_null"))
            .withColumn("n_absent", (F.col("n_days") - F.col("n_priced") - F.col("n_null")).cast("int")))
