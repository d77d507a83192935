"""Summaries of marginal results: shares, monthly and seasonal statistics,
comparison with market prices, and scenario agreement.

Every report starts from the results table (one row per scenario, area and
hour) and first aggregates to a small grain; windows run only over those
aggregates or over bounded per-area-year partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig
from gridmargin.functions.columns import mw, mw_steps, steps, steps_to_mw
from gridmargin.operators.stats import box_stats, fractional_error

# Month -> season.
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}


def season_of(month_col):
    items = []
    for k, v in SEASONS.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)[month_col]


def _ok(results: DataFrame) -> DataFrame:
    return results.where(F.col("status") == "ok")


def marginal_fuel_share(results: DataFrame, by_hour: bool = False) -> DataFrame:
    """Rows per fuel over all result rows of the scenario and area (every status)."""
    keys = ["scenario", "area"] + (["hour"] if by_hour else [])
    counts = results.groupBy(*keys, "fuel").agg(F.count("*").alias("n_hours"))
    total = F.sum("n_hours").over(Window.partitionBy("scenario", "area"))
    return (counts.withColumn("total", total).where(F.col("fuel").isNotNull())
            .select(*keys, "fuel", "n_hours", (F.col("n_hours") / F.col("total")).alias("share")))


def monthly_marginal_emissions(results: DataFrame) -> DataFrame:
    """Mean CO2 rate per calendar month, every month between the first and last."""
    m = results.withColumn("month_start", F.trunc("date", "month"))
    stats = (m.groupBy("scenario", "area", "month_start")
             .agg(F.avg("co2_rate").alias("mean_co2_rate"), F.count("co2_rate").alias("n")))
    span = (m.groupBy("scenario", "area")
            .agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
            .select("scenario", "area", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                    .alias("month_start")))
    return (span.join(stats, ["scenario", "area", "month_start"], "left")
            .select("scenario", "area", "month_start", "mean_co2_rate",
                    F.coalesce("n", F.lit(0)).alias("n")))


def emissions_box_by_month(results: DataFrame) -> DataFrame:
    return box_stats(results.withColumn("month", F.month("date")), ["scenario", "area", "month"],
                     "co2_rate")


def emissions_box_by_season(results: DataFrame) -> DataFrame:
    return box_stats(results.withColumn("season", season_of(F.month("date"))),
                     ["scenario", "area", "season"], "co2_rate")


def modeled_vs_market(results: DataFrame, market: DataFrame, scenario: int = 2) -> DataFrame:
    """Market price beside modeled cost per hour, numbered in date-then-hour order."""
    r = (results.where(F.col("scenario") == scenario)
         .select("area", "date", "hour", "marginal_cost", "status"))
    p = market.select("area", "date", "hour", "lmp")
    both = p.join(r, ["area", "date", "hour"], "full")
    w = Window.partitionBy("area", F.year("date")).orderBy("date", "hour")
    return both.select("area", "date", "hour", F.row_number().over(w).alias("hour_index"),
                       "lmp", "marginal_cost", "status")


def market_price_error(compared: DataFrame) -> DataFrame:
    """Mean fractional error and bias of modeled cost against market price."""
    return fractional_error(compared.withColumn("month", F.month("date")), ["area", "month"],
                            "marginal_cost", "lmp")


def marginal_frequency_by_plant(results: DataFrame) -> DataFrame:
    ok = _ok(results)
    per = (ok.where(F.col("plant_id").isNotNull())
           .groupBy("scenario", "area", "plant_id")
           .agg(F.first("fuel", ignorenulls=True).alias("fuel"), F.count("*").alias("n_hours"),
                F.avg("marginal_cost").alias("mean_cost")))
    totals = ok.groupBy("scenario", "area").agg(F.count("*").alias("n_ok"))
    return (per.join(totals, ["scenario", "area"])
            .select("scenario", "area", "plant_id", "fuel", "n_hours",
                    (F.col("n_hours") / F.col("n_ok")).alias("share"), "mean_cost"))


def marginal_emission_factors(results: DataFrame) -> DataFrame:
    return (_ok(results).groupBy("scenario", "area", F.month("date").alias("month"), "hour")
            .agg(F.avg("co2_rate").alias("co2_rate"), F.avg("nox_rate").alias("nox_rate"),
                 F.avg("so2_rate").alias("so2_rate"), F.count("*").alias("n_ok")))


def method_disagreement(results: DataFrame) -> DataFrame:
    """Marginal block under each of methods 1-3 side by side, and whether they agree."""
    ok = F.col("status") == "ok"

    def pick(k, c):
        return F.max(F.when((F.col("scenario") == k) & ok, F.col(c))).alias(f"{c}_m{k}")
    aggs = []
    for c in ("fuel", "plant_id", "marginal_cost"):
        aggs += [pick(k, c) for k in (1, 2, 3)]
    aggs.append(F.count_if((F.col("scenario").isin(1, 2, 3)) & ok).alias("n_ok"))
    g = results.groupBy("area", "date", "hour").agg(*aggs)
    same = ((F.col("plant_id_m1").eqNullSafe(F.col("plant_id_m2")))
            & (F.col("plant_id_m1").eqNullSafe(F.col("plant_id_m3")))
            & (F.col("fuel_m1").eqNullSafe(F.col("fuel_m2")))
            & (F.col("fuel_m1").eqNullSafe(F.col("fuel_m3"))))
    return g.select(
        "area", "date", "hour", "fuel_m1", "fuel_m2", "fuel_m3", "plant_id_m1", "plant_id_m2",
        "plant_id_m3", F.col("marginal_cost_m1").alias("cost_m1"),
        F.col("marginal_cost_m2").alias("cost_m2"), F.col("marginal_cost_m3").alias("cost_m3"),
        ((F.col("n_ok") == 3) & same).alias("agree"))


def approx_emissions_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of CO2 rate (rank error 1/accuracy)."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    g = (results.where(F.col("co2_rate").isNotNull())
         .groupBy("scenario", "area", F.month("date").alias("month"))
         .agg(F.percentile_approx("co2_rate", probs, accuracy).alias("q"), F.count("*").alias("n")))
    return g.select("scenario", "area", "month",
                    *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)], "n")


def approx_distinct_marginal_plants(results: DataFrame, rsd: float = 0.02) -> DataFrame:
    return (_ok(results).groupBy("scenario", "area", F.month("date").alias("month"))
            .agg(F.approx_count_distinct("plant_id", rsd).alias("n_plants"),
                 F.count("*").alias("n_ok")))


def must_run_share_of_load(residual: DataFrame) -> DataFrame:
    r = residual.where(F.col("load_mw") > 0)
    return (r.groupBy("area", F.month("date").alias("month"))
            .agg(F.sum("load_mw").alias("load_mwh"), F.sum("must_run_mw").alias("must_run_mwh"),
                 F.count("*").alias("n_hours"))
            .select("area", "month", "load_mwh", "must_run_mwh",
                    (F.col("must_run_mwh") / F.col("load_mwh")).alias("share"), "n_hours"))


def unpriced_capacity_report(results: DataFrame) -> DataFrame:
    marginal_unpriced = ((F.col("status") == "ok") & F.col("plant_id").isNotNull()
                         & F.col("marginal_cost").isNull())
    return (results.groupBy("scenario", "area", "date")
            .agg(F.max("unpriced_mw").alias("max_unpriced_mw"),
                 F.count_if(F.col("unpriced_mw") > 0).alias("n_hours_unpriced"),
                 F.count_if(marginal_unpriced).alias("n_marginal_unpriced")))


def scenario_delta(results: DataFrame, base: int, other: int) -> DataFrame:
    """Marginal unit, cost and CO2 rate of every area-hour under two scenarios, and their differences.

    ``moved`` tells whether another plant or fuel is marginal.
    """
    def of(scenario: int, column: str, name: str):
        return F.max(F.when(F.col("scenario") == scenario, F.col(column))).alias(name)

    sides = [of(s, c, f"{side}_{n}") for c, n in (("plant_id", "plant_id"), ("fuel", "fuel"), ("marginal_cost", "cost"),
                                                 ("co2_rate", "co2_rate"))
             for side, s in (("base", base), ("other", other))]
    hours = results.groupBy("area", "date", "hour").agg(
        F.max("load_mw").alias("load_mw"), F.max("status").alias("status"), *sides)
    same = (F.col("base_plant_id").eqNullSafe(F.col("other_plant_id"))
            & F.col("base_fuel").eqNullSafe(F.col("other_fuel")))
    return hours.select(
        "area", "date", "hour", "load_mw", "status", "base_plant_id", "other_plant_id", "base_fuel", "other_fuel",
        "base_cost", "other_cost", F.round(F.col("other_cost") - F.col("base_cost"), 6).alias("cost_delta"),
        "base_co2_rate", "other_co2_rate",
        F.round(F.col("other_co2_rate") - F.col("base_co2_rate"), 6).alias("co2_delta"),
        ((F.col("status") == "ok") & ~same).alias("moved"))


def avoided_emissions(results: DataFrame, blocks: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Emissions that each non-fossil source avoided, valued at the hour's marginal rates, per area and month.

    Hours without a marginal unit or without all three of its rates are left out.  Storage that charges has
    negative output and lowers its sums.
    """
    rates = ["co2_rate", "nox_rate", "so2_rate"]
    valued = _ok(results).dropna(subset=rates).select("scenario", "area", "date", "hour", *rates)
    output = blocks.select("area", "date", "hour", F.col("fuel"), mw(F.col("capacity_mw"), cfg).alias("own"))
    avoided = [F.sum(F.col("own").cast("double") * F.col(rate)).alias(f"{rate[:3]}_t") for rate in rates]
    sums = (output.join(valued, ["area", "date", "hour"])
            .groupBy("scenario", "area", F.month("date").alias("month"), "fuel")
            .agg(F.count("*").alias("n_hours"), F.sum("own").cast("double").alias("mwh"), *avoided))
    return sums.withColumn("co2_per_mwh", F.when(F.col("mwh") != 0, F.col("co2_t") / F.col("mwh")))


def stack_depth(results: DataFrame, stack: DataFrame | Sequence[DataFrame], band: float, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Capacity that ranks after the marginal block and costs at most ``band`` more, per area and month.

    A block ranks after the marginal one if the blocks before it already meet the load.  ``stack`` may come in parts.  The
    marginal costs of an area and month come to its blocks as one row, since the hourly stack is too large to be moved.
    """
    keys = ["scenario", "area", "date", "hour"]
    ok = results.where(F.col("status") == "ok").select(*keys, "load_mw", F.round("marginal_cost", 6).alias("margin"))
    # Copies of an hour have one load.
    margins = (ok.where(F.col("margin").isNotNull()).groupBy("area", F.month("date").alias("month"), "scenario", "date")
               .agg(F.map_from_entries(F.collect_set(F.struct("hour", F.struct(
                   steps(F.col("load_mw"), cfg).alias("load"), F.round(F.col("margin") + band, 6).alias("most"))))).alias("hours"))
               .groupBy("area", "month").agg(F.map_from_entries(F.collect_list(F.struct(
                   F.struct("scenario", "date"), "hours"))).alias("days")))

    def depths(part: DataFrame) -> DataFrame:
        part = part if "month" in part.columns else part.withColumn("month", F.month("date"))
        own = mw_steps(F.col("capacity_mw"), cfg)
        at = F.try_element_at(F.try_element_at("days", F.struct("scenario", "date")), F.col("hour"))
        after = (F.round("marginal_cost", 6) <= F.col("at.most")) & (steps(F.col("running_mw"), cfg) - own >= F.col("at.load"))
        return (part.join(margins, ["area", "month"]).withColumn("at", at).where(after)
                .groupBy("area", "month", "scenario", "date", "hour").agg(F.sum(own).alias("own")).drop("month"))

    parts = [depths(p) for p in ([stack] if isinstance(stack, DataFrame) else stack)]
    after = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(steps_to_mw(F.sum("own"), cfg).alias("depth"))
    hours = ok.join(after, keys, "left").withColumn(
        "depth", F.when(F.col("margin").isNotNull(), F.coalesce("depth", F.lit(0.0))))
    return hours.groupBy("scenario", "area", F.month("date").alias("month")).agg(
        F.avg("depth").alias("mean_depth_mw"), F.min("depth").alias("min_depth_mw"), F.max("depth").alias("max_depth_mw"),
        F.avg(F.col("depth") / F.col("load_mw")).alias("mean_depth_share"),
        F.count("depth").alias("n_hours"), F.count_if(F.col("margin").isNull()).alias("n_unpriced"))


def modeled_vs_observed(modeled: DataFrame, observed: DataFrame, fuels) -> DataFrame:
    """Energy of each fuel as modeled and as observed, per area and month.

    ``modeled`` has a row per scenario, area and hour with a column of MW for each fuel, ``observed`` one per area,
    hour and fuel.  Hours without an observed value are left out.
    """
    values = F.array(*[F.struct(F.lit(f).alias("fuel"), F.col(f).alias("modeled")) for f in fuels])
    by_fuel = modeled.select("scenario", "area", "date", "hour", F.inline(values))
    seen = observed.where(F.col("capacity_mw").isNotNull()).select("area", "date", "hour", "fuel",
                                                                   F.col("capacity_mw").alias("observed"))
    return (by_fuel.join(seen, ["area", "date", "hour", "fuel"])
            .groupBy("scenario", "area", F.month("date").alias("month"), "fuel")
            .agg(F.count("*").alias("n_hours"), F.sum("modeled").alias("modeled_mwh"), F.sum("observed").alias("observed_mwh"),
                 F.avg(F.abs(F.col("modeled") - F.col("observed"))).alias("mean_abs_error_mw"))
            .withColumn("ratio", F.when(F.col("observed_mwh") != 0, F.col("modeled_mwh") / F.col("observed_mwh"))))


def unit_persistence(results: DataFrame) -> DataFrame:
    """Runs of hours in which one plant stays marginal, counted in the month in which they begin.

    Hour 1 follows hour 24 of the day before.  Hours without a marginal plant belong to no run.
    """
    hour = F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.col("hour")
    plants = results.where((F.col("status") == "ok") & F.col("plant_id").isNotNull()).select(
        "scenario", "area", "plant_id", "date", hour.alias("at"))
    # Within the hours of one plant, time minus position is the same all through a run.
    w = Window.partitionBy("scenario", "area", "plant_id").orderBy("at")
    runs = (plants.withColumn("run", F.col("at") - F.row_number().over(w))
            .groupBy("scenario", "area", "plant_id", "run").agg(F.min("date").alias("begins"), F.count("*").alias("hours")))
    return runs.groupBy("scenario", "area", F.month("begins").alias("month")).agg(
        F.count("*").alias("n_runs"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("longest_hours"))


def year_over_year(results: DataFrame, first: int, second: int) -> DataFrame:
    """Monthly means of marginal cost and rates of two years side by side, with the change of cost and CO2 rate."""
    names = {"cost": "marginal_cost", "co2": "co2_rate", "nox": "nox_rate", "so2": "so2_rate"}

    def ok(year: int):
        return (F.col("year") == year) & (F.col("status") == "ok")

    counts = [F.count_if(ok(y)).alias(f"n_ok_{y}") for y in (first, second)]
    means = [F.avg(F.when(ok(y), F.col(c))).alias(f"{n}_{y}") for n, c in names.items() for y in (first, second)]
    changes = [F.round(F.col(f"{n}_{second}") - F.col(f"{n}_{first}"), 6).alias(f"{n}_change") for n in ("cost", "co2")]
    return results.groupBy("area", "month").agg(*counts, *means).select("*", *changes)


def carbon_price_report(results: DataFrame, output: DataFrame, carbon_prices) -> DataFrame:
    """Marginal cost, emissions and output of coal and gas under each carbon price, per area and month.

    ``output`` has co2_t, coal_mwh and gas_mwh of every 'ok' hour.
    """
    totals = ("co2_t", "coal_mwh", "gas_mwh")
    price = F.get(F.array(*[F.lit(float(p)) for p in carbon_prices]), F.col("scenario")).alias("carbon_price")
    ok = F.col("status") == "ok"
    hours = results.select("scenario", "area", "date", "hour", "month", "status", "marginal_cost", "co2_rate")
    return (hours.join(output, ["scenario", "area", "date", "hour"], "left")
            .groupBy("scenario", "area", "month")
            .agg(F.count_if(ok).alias("n_ok"), F.avg(F.when(ok, F.col("marginal_cost"))).alias("mean_cost"),
                 F.avg(F.when(ok, F.col("co2_rate"))).alias("marginal_co2_rate"),
                 *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in totals])
            .select(price, "area", "month", "n_ok", "mean_cost", "marginal_co2_rate", *totals))


def moved_margin(results: DataFrame, old: int, new: int) -> DataFrame:
    """How the margin moves between two scenarios of the same hours, and how many hours gain priced capacity."""
    def of(scenario: int, column: str):
        return F.max(F.when(F.col("scenario") == scenario, F.col(column)))

    both = [of(s, c).alias(f"{side}_{c}") for side, s in (("old", old), ("new", new))
            for c in ("plant_id", "fuel", "marginal_cost", "co2_rate", "unpriced_mw")]
    hours = results.groupBy("area", "date", "hour").agg(F.max("month").alias("month"), F.max("status").alias("status"), *both)
    ok = F.col("status") == "ok"
    same = F.col("old_plant_id").eqNullSafe(F.col("new_plant_id")) & F.col("old_fuel").eqNullSafe(F.col("new_fuel"))

    def mean(column: str):
        return F.avg(F.when(ok, F.col(column)))

    return hours.groupBy("area", "month").agg(
        F.count_if(ok).alias("n_ok"), F.count_if(ok & (F.col("new_unpriced_mw") < F.col("old_unpriced_mw"))).alias("n_filled"),
        F.count_if(ok & ~same).alias("n_moved"), mean("old_marginal_cost").alias("old_cost"),
        mean("new_marginal_cost").alias("new_cost"), mean("old_co2_rate").alias("old_co2_rate"),
        mean("new_co2_rate").alias("new_co2_rate"))


# Size parameter of the daily sketches: merged ones stay within 0.5% of any rank.
SKETCH_SIZE = 800


def daily_emission_sketches(results: DataFrame) -> DataFrame:
    """A mergeable summary of each day's marginal CO2 rates, per scenario and area."""
    return (results.where(F.col("co2_rate").isNotNull()).groupBy("scenario", "area", "date")
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("co2_rate", SKETCH_SIZE).alias("sketch")))


def emission_quantiles(sketches: DataFrame, first, last) -> DataFrame:
    """Quantiles of the marginal CO2 rate from ``first`` to ``last``, both included, from daily summaries alone."""
    if last < first:
        raise ValueError(f"the last date {last} lies before the first date {first}")
    merged = (sketches.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("scenario", "area")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("scenario", "area", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{int(q * 100)}") for q in (0.1, 0.25, 0.5, 0.75, 0.9)], "n")


def load_change_report(results: DataFrame, output: DataFrame, changes) -> DataFrame:
    """What changes in load do to CO2, beside the estimate from marginal rates, per area and month.

    Scenario 0 holds the load as it is, scenario i + 1 the load after ``changes[i]`` percent; ``output`` has the co2_t
    of every 'ok' hour.
    """
    keys = ["area", "date", "hour"]
    hours = _ok(results).select("scenario", *keys, "load_mw", "co2_rate").join(output, ["scenario", *keys])
    old = hours.where("scenario = 0").select(*keys, F.col("load_mw").alias("old_mw"), F.col("co2_t").alias("old_t"),
                                             F.coalesce("co2_rate", F.lit(0.0)).alias("rate"))
    both = hours.where("scenario > 0").join(old, keys)
    change = F.get(F.array(*[F.lit(float(c)) for c in changes]), F.col("scenario") - 1).alias("change_percent")
    more = F.col("load_mw") - F.col("old_mw")
    return both.groupBy(change, "area", F.month("date").alias("month")).agg(
        F.count("*").alias("n_hours"), F.sum(more).alias("load_change_mwh"),
        F.sum(F.col("co2_t") - F.col("old_t")).alias("co2_change_t"), F.sum(more * F.col("rate")).alias("estimate_t"))


def charging_schedules(results: DataFrame, n: int = 4, evening: int = 18) -> DataFrame:
    """CO2 rate and cost of charging for n hours a day: in the evening, in the cheapest or in the cleanest hours.

    Values are compared after rounding to 6 decimals, and ties go to the earlier hour.  Days whose evening hours
    lack a cost or a rate count for no schedule.
    """
    if n < 1 or evening < 1 or evening + n > 25:
        raise ValueError("the evening hours must lie between 1 and 24")
    day = Window.partitionBy("scenario", "area", "date")

    def among_lowest(column: str):
        return F.row_number().over(day.orderBy(F.round(column, 6), "hour")) <= n

    in_evening = F.col("hour").between(evening, evening + n - 1)
    hours = (_ok(results).dropna(subset=["marginal_cost", "co2_rate"])
             .withColumn("whole", F.count_if(in_evening).over(day) == n)
             .withColumn("chosen", F.array(F.when(in_evening, "evening"), F.when(among_lowest("marginal_cost"), "cheapest"),
                                           F.when(among_lowest("co2_rate"), "cleanest")))
             .where("whole").select("*", F.explode(F.array_compact("chosen")).alias("schedule")))
    return hours.groupBy("scenario", "area", F.month("date").alias("month"), "schedule").agg(
        F.count_distinct("date").alias("n_days"), F.avg("co2_rate").alias("co2_rate"), F.avg("marginal_cost").alias("marginal_cost"))


def marginal_response(generation: DataFrame, results: DataFrame, fuel_types) -> DataFrame:
    """Share of each fossil fuel in hourly changes of fossil output, beside its share of modeled marginal hours.

    The observed share is the slope of the fuel's change on the change of all, over the hours in which each fuel of
    the area is known now and an hour before.
    """
    fuels = [t.upper() for t in fuel_types]
    rows = generation.where(F.col("fuel_type").isin(list(fuel_types)))
    used = rows.groupBy("area").agg(F.collect_set(F.upper("fuel_type")).alias("used"))
    hours = rows.groupBy("area", F.col("datetime_beginning_utc").alias("at")).agg(
        F.month(F.min("datetime_beginning_ept")).alias("month"),
        *[F.max(F.when(F.upper("fuel_type") == f, F.col("mw"))).alias(f) for f in fuels])
    w = Window.partitionBy("area").orderBy("at")
    follows = F.lag("at").over(w) == F.col("at") - F.expr("interval 1 hour")
    changes = hours.select("area", "month", F.when(follows, F.array(*[
        F.struct(F.lit(f).alias("fuel"), (F.col(f) - F.lag(f).over(w)).alias("change")) for f in fuels])).alias("all"))
    known = (changes.join(F.broadcast(used), "area")
             .withColumn("all", F.filter("all", lambda x: F.array_contains("used", x["fuel"])))
             .where(F.forall("all", lambda x: x["change"].isNotNull()))
             .withColumn("total", F.aggregate("all", F.lit(0.0), lambda s, x: s + x["change"])))
    observed = known.select("area", "month", "total", F.inline("all")).groupBy("area", "month", "fuel").agg(
        F.count("*").alias("n_hours"), F.regr_slope("change", "total").alias("observed_share"))
    fossil = _ok(results).where(F.col("fuel").isin(fuels)).groupBy("area", "month", "fuel").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("area", "month"))
    months = fossil.select("area", "month", "fuel", share.alias("share"))
    known_months = fossil.select("area", "month", F.lit(0.0).alias("none")).distinct()
    return (observed.join(months, ["area", "month", "fuel"], "left").join(known_months, ["area", "month"], "left")
            .select("area", "month", "fuel", "n_hours", "observed_share", F.coalesce("share", "none").alias("modeled_share")))
