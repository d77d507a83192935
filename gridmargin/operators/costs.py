"""Plant fuel prices and marginal costs per day, for every pricing method.

Plant costs change at most daily, so they are computed at plant-day grain
and all requested methods are produced in one pass: every price lookup is
joined once, and the methods are then fanned out with ``explode`` of a
small literal array rather than by re-running the joins per method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig, check_methods
from gridmargin.functions.columns import int_values, literal_map, mw_steps

COST_COLUMNS = ("scenario", "plant_id", "date", "fuel", "unit_group", "hub", "fuel_price",
                "hub_price", "heat_rate", "vom", "marginal_cost")


def vom_expr(cfg: ModelConfig = DEFAULT):
    by_fuel = F.coalesce(literal_map(cfg.vom_by_fuel)[F.col("fuel")], F.lit(0.0))
    return F.when(F.col("unit_group") == F.lit(cfg.turbine_group), F.lit(cfg.turbine_vom)).otherwise(by_fuel)


def _month_prices(state_hubs: DataFrame, hub_long: DataFrame, benchmark: DataFrame, months, calendar) -> DataFrame:
    """Per hub and month, the dates of ``calendar`` with both gas prices; plants without a hub have a row of their own."""
    no_hub = state_hubs.sparkSession.range(1).select(F.lit(None).cast("string").alias("hub"))
    dates = (state_hubs.select("hub").union(no_hub).coalesce(1).distinct()
             .withColumn("month", F.explode(int_values(months))).withColumn("date", F.explode(calendar)))
    bench = benchmark.select("date", F.col("price").alias("bench_price"))
    hubs = hub_long.select("hub", "date", F.col("price").alias("hub_price"))
    # Hubs and calendar days are few, whatever the number of plants, so one task gathers them.
    return (dates.join(F.broadcast(bench), "date", "left").join(F.broadcast(hubs), ["hub", "date"], "left")
            .groupBy(F.col("hub").alias("price_hub"), F.col("month").alias("month_of_prices"))
            .agg(F.collect_list(F.struct("date", "bench_price", "hub_price")).alias("days")))


def priced_plant_days(fleet: DataFrame, state_hubs: DataFrame, hub_long: DataFrame,
                      benchmark: DataFrame, monthly_price: DataFrame, plant_prices: DataFrame | None,
                      methods=(1, 2, 3), cfg: ModelConfig = DEFAULT, dates=None, tasks: int | None = None) -> DataFrame:
    """Fleet plants x dates x methods with prices, VOM and marginal cost.

    Keeps the fleet columns the stack needs (area, capacity, rates, names).
    ``dates`` limits the work to listed days; the default is the whole year.

    Plants are dealt out by area and month to ``tasks`` tasks before they grow to
    plant-days, so a day's plants can be ranked where they are.  Plant prices, which
    only method 1 needs, join plants and months; daily prices have at most a row per
    calendar day and hub, or per month, whatever the number of plants, and go to every task.
    """
    methods = check_methods(methods)
    year = cfg.year
    tasks = tasks or int(fleet.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = range(1, 13) if dates is None else sorted({d.month for d in dates})
    plants = (fleet.join(F.broadcast(state_hubs.select("state", "hub")), "state", "left")
              .withColumnRenamed("ba_code", "area").withColumn("own", mw_steps(F.col("capacity_mw"), cfg))
              .withColumn("month", F.explode(int_values(months))))
    if 1 in methods:
        # Mean over states when a plant reported under several.
        pm = (plant_prices.where(F.col("year") == year)
              .groupBy("plant_id", F.col("month").alias("price_month"))
              .agg(F.avg("plant_price").alias("plant_price")))
        price_month = (F.lit(cfg.plant_price_month) if cfg.plant_price_month is not None
                       else F.col("month"))
        plants = plants.withColumn("price_month", price_month).join(pm, ["plant_id", "price_month"], "left").drop("price_month")
    plants = plants.repartition(tasks, "area", "month")
    # Plant-day grain: each row is expanded in place to the dates of its month, whose prices it meets at once.
    first = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    calendar = F.sequence(first, F.last_day(first)) if dates is None else F.filter(
        F.array(*[F.lit(d) for d in sorted(set(dates))]), lambda d: F.month(d) == F.col("month"))

    coal = (monthly_price.where((F.col("fuel_group") == "Coal") & (F.col("year") == year))
            .select("month", F.col("mean_cost").alias("coal_price")))
    daily = _month_prices(state_hubs, hub_long, benchmark, months, calendar)
    same = (F.col("hub").eqNullSafe(F.col("price_hub"))) & (F.col("month") == F.col("month_of_prices"))
    days = (plants.join(F.broadcast(coal), "month", "left").join(F.broadcast(daily), same)
            .select(*plants.columns, "coal_price", F.inline("days")))

    fixed = literal_map(cfg.fixed_fuel_prices)[F.col("fuel")]
    base = (F.when(F.col("fuel") == "COAL", F.col("coal_price"))
            .when(F.col("fuel") == "GAS", F.col("bench_price"))
            .otherwise(fixed))
    cols = {3: base}
    if 2 in methods:
        cols[2] = F.when(F.col("fuel") == "GAS", F.col("hub_price")).otherwise(base)
    if 1 in methods:
        cols[1] = F.coalesce(F.col("plant_price"), base)
    by_method = F.array(*[F.struct(F.lit(m).alias("scenario"), cols[m].cast("double").alias("fuel_price"))
                          for m in methods])
    out = days.withColumn("m", F.explode(by_method)).select(
        "*", F.col("m.scenario").alias("scenario"), F.col("m.fuel_price").alias("fuel_price")).drop("m")
    vom = vom_expr(cfg)
    return out.withColumn("vom", vom).withColumn(
        "marginal_cost", F.col("fuel_price") * F.col("heat_rate") + F.col("vom"))


def plant_daily_costs(priced: DataFrame) -> DataFrame:
    return priced.select(*COST_COLUMNS)


def carried_hub_prices(hub_long: DataFrame, max_age_days: int) -> DataFrame:
    """Hub prices of every day, taken from the latest priced day at most ``max_age_days`` before it."""
    days = F.sequence("date", F.date_add("date", max_age_days))
    return (hub_long.where(F.col("price").isNotNull())
            .select("hub", "price", F.col("date").alias("priced_on"), F.explode(days).alias("date"))
            .groupBy("date", "hub").agg(F.max_by("price", "priced_on").alias("price")))


def with_carbon_prices(priced: DataFrame, carbon_prices) -> DataFrame:
    """The plant-days once for each carbon price, in $ per metric ton of CO2.

    The scenario becomes the position of the price in ``carbon_prices``.  A plant without a known CO2 rate pays nothing.
    """
    choices = F.array(*[F.struct(F.lit(i).alias("scenario"), F.lit(float(p)).alias("carbon_price"))
                        for i, p in enumerate(carbon_prices)])
    charge = F.col("c.carbon_price") * F.coalesce("co2_rate", F.lit(0.0))
    return (priced.withColumn("c", F.explode(choices)).withColumn("scenario", F.col("c.scenario"))
            .withColumn("marginal_cost", F.col("marginal_cost") + charge).drop("c"))
