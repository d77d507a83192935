"""Merit-order stacks and marginal units for every area and hour.

An hour's stack is the area's fleet priced for the day plus that hour's
zero-cost must-run blocks, ordered by (cost rounded, fuel order, plant id)
with must-run blocks first among exact ties.  Plant costs change only
daily, so the plan never sorts the 24x larger hourly stack.  A scenario is any
integer that tells one pricing of the plants from another:

* **Daily ladder.**  Plants are ranked once per (scenario, area, date) with
  an exact decimal running sum of MW.
* **Head.**  Must-run blocks cost 0, so only plants with a (rounded) cost at
  or below 0 can sort before or between them.  Those plants and the blocks
  form a small per-hour head that is ranked explicitly.
* **Tail.**  Every other plant sorts after all blocks, so its hourly rank and
  running MW are its daily values shifted by the hour's block count and block
  MW.  The marginal tail plant is the first whose running MW reaches the load
  that the blocks leave.

Plant-days outnumber all other rows by far.  They are dealt out by area and month
before they grow from plants to days, and are not moved after that: the hours of an
area and month come to them, gathered by day (``with_day_hours``).

Windows always use explicit ROWS frames; MW are summed and compared as whole numbers
of the smallest step, so a load landing exactly on a block edge is decided exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig
from gridmargin.functions.columns import (cost_key, day_hours, fuel_class, fuel_rank, int_values, mw_steps, steps,
                                         steps_to_mw, year_calendar)

STACK_COLUMNS = ("scenario", "area", "date", "hour", "merit_rank", "is_must_run", "plant_id",
                 "plant_name", "state", "fuel", "hub", "unit_group", "fuel_price", "hub_price",
                 "heat_rate", "vom", "marginal_cost", "capacity_mw", "running_mw")

RESULT_COLUMNS = ("scenario", "area", "date", "hour", "day", "month", "year", "load_mw", "status",
                  "plant_id", "fuel", "marginal_cost", "co2_rate", "nox_rate", "so2_rate",
                  "unpriced_mw")

# Plant columns carried from a priced plant-day row into the stack.
_PLANT_COLUMNS = ("plant_id", "plant_name", "state", "fuel", "hub", "unit_group", "fuel_price",
                  "hub_price", "heat_rate", "vom", "marginal_cost", "capacity_mw",
                  "co2_rate", "nox_rate", "so2_rate")
_PLANT_TYPES = {"plant_id": "bigint", "plant_name": "string", "state": "string", "fuel": "string",
                "hub": "string", "unit_group": "string"}

UNBOUNDED = Window.unboundedPreceding


def merit_order(cfg: ModelConfig = DEFAULT):
    """Sort expressions of the merit order (nulls of cost last, of plant id first)."""
    return [F.col("cost_key").asc_nulls_last(), F.col("fuel_rank").asc(),
            F.col("plant_id").asc_nulls_first()]


def must_run_blocks(generation: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Zero-cost non-fossil blocks per area, date, hour and fuel.

    Input is ``ingest_generation_by_fuel``.  A repeated local hour keeps the
    output of its earliest UTC time, or the lowest output where no time is known.
    """
    never = F.lit("9999-12-31 00:00:00").cast("timestamp")
    first = F.struct(F.coalesce("datetime_beginning_utc", never), F.col("mw"))
    hour = F.col("hour_ending") - 1 + F.lit(cfg.must_run_hour_offset)
    return (generation.withColumn("hour", hour)
            .where(F.col("hour").between(1, 24))
            .groupBy("area", "date", "hour", F.upper("fuel_type").alias("fuel"))
            .agg(F.min_by("mw", first).alias("capacity_mw"))
            .withColumn("marginal_cost", F.lit(0.0)))


def hour_spine(areas: DataFrame, year: int) -> DataFrame:
    """Every (area, date, hour ending 1..24) of ``year``.

    Each area row is expanded in place to its dates and hours, so no join
    is needed.
    """
    return (areas.select("area").distinct()
            .select("area", F.explode(year_calendar(year)).alias("date"))
            .select("area", "date", F.explode(day_hours()).alias("hour")))


def block_hours(blocks: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Per (area, date, hour): number of blocks, their total MW in steps (null as 0) and that of those above 0."""
    own = mw_steps(F.col("capacity_mw"), cfg)
    return (blocks.groupBy("area", "date", "hour")
            .agg(F.count("*").alias("n_blocks"), F.sum(own).alias("block_steps"), F.sum(F.greatest(own, F.lit(0))).alias("most_steps")))


def residual_load(load: DataFrame, blocks: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Load left for fossil plants after the must-run blocks, every area-hour."""
    spine = hour_spine(load, cfg.year)
    mr = block_hours(blocks, cfg)
    ld = load.select("area", "date", "hour", "load_mw")
    out = spine.join(ld, ["area", "date", "hour"], "left").join(mr, ["area", "date", "hour"], "left")
    must_run = F.coalesce(steps_to_mw(F.col("block_steps"), cfg), F.lit(0.0))
    return out.select("area", "date", "hour", "load_mw", must_run.alias("must_run_mw"),
                      (F.col("load_mw") - must_run).alias("residual_mw"))


def _keyed(df: DataFrame, cfg: ModelConfig) -> DataFrame:
    keyed = df.withColumn("cost_key", cost_key(F.col("marginal_cost"), cfg)).withColumn("fuel_rank", fuel_rank(F.col("fuel"), cfg))
    return keyed if "own" in df.columns else keyed.withColumn("own", mw_steps(F.col("capacity_mw"), cfg))


def _with_month(priced: DataFrame) -> DataFrame:
    return priced if "month" in priced.columns else priced.withColumn("month", F.month("date"))


def day_keys(priced: DataFrame) -> list[str]:
    """Columns that name one day's stack; plants without a scenario serve all of them."""
    return ["area", "month", *(["scenario"] if "scenario" in priced.columns else []), "date"]


def with_day_hours(plant_days: DataFrame, hours: DataFrame, *fields: str, before: Column | None = None,
                   upto: Column | None = None) -> DataFrame:
    """Plant-days with their day's ``hours``, an array of structs of ``fields``; days without any are left out.

    The days of an area and month, at most 31, meet its plant-days, so plant-days dealt out by area and month stay in place.
    ``before`` and ``upto`` are the running MW before and with a plant, in steps.  A plant that starts above the highest
    ``unmet`` load of its day, or ends below the lowest, is left out before the single hours are looked at.
    """
    ends = [] if before is None and upto is None else [F.min("unmet").alias("low"), F.max("unmet").alias("high")]
    days = (hours.groupBy("area", F.month("date").alias("month"), F.col("date").alias("day"))
            .agg(F.collect_set(F.struct(*fields)).alias("hours"), *ends))
    # As a range, the date is no key of the join, and plant-days need not be dealt out by it.
    found = plant_days.join(days, ["area", "month"]).where(F.col("date").between(F.col("day"), F.col("day")))
    if before is not None:
        found = found.where(before.isNull() | (before < F.col("high")))
    if upto is not None:
        found = found.where(upto >= F.col("low"))
    return found.drop("day", "low", "high")


def _head_condition():
    """Plants that can sort before or among the zero-cost must-run blocks."""
    return F.col("cost_key") <= 0


def plant_ladder(priced: DataFrame, cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Plants ranked once per (scenario, area, date) with exact running MW, in steps.

    ``segment`` is 'head' for plants whose rounded cost is at or below 0 (they
    can sort before or among the must-run blocks) and 'tail' for the rest.
    """
    priced = _with_month(priced)
    keys = day_keys(priced)
    w = Window.partitionBy(*keys).orderBy(*merit_order(cfg))
    own = ["own"] if "own" in priced.columns else []
    return (_keyed(priced.select(*keys, *_PLANT_COLUMNS, *own), cfg)
            .withColumn("segment", F.when(_head_condition(), "head").otherwise("tail"))
            .withColumn("plant_rank", F.row_number().over(w))
            .withColumn("running", F.sum("own").over(w.rowsBetween(UNBOUNDED, Window.currentRow))))


def _block_rows(blocks: DataFrame, scenarios, cfg: ModelConfig) -> DataFrame:
    """Must-run blocks as stack elements, one copy per scenario (none if ``scenarios`` is None)."""
    cols = [F.lit(None).cast(_PLANT_TYPES.get(c, "double")).alias(c)
            for c in _PLANT_COLUMNS if c not in ("fuel", "marginal_cost", "capacity_mw")]
    copies = [] if scenarios is None else [F.explode(int_values(scenarios)).alias("scenario")]
    return blocks.select(*copies, "area", "date", "hour", F.lit(True).alias("is_must_run"),
                         "fuel", "marginal_cost", "capacity_mw", *cols)


def _before_tail(cfg: ModelConfig) -> Column:
    """``_head_condition`` on a plain cost.

    Rounding is slow and moves a cost by less than 1, so most plants are told without it.
    """
    return (F.col("marginal_cost") < 1) & (cost_key(F.col("marginal_cost"), cfg) <= 0)


def stack_head(priced: DataFrame, blocks: DataFrame, scenarios,
               cfg: ModelConfig = DEFAULT, loads: DataFrame | None = None) -> DataFrame:
    """Ranked per-hour head: must-run blocks and plants costing at most 0.

    These are exactly the elements that precede every tail plant, so their
    per-hour rank and running sum are their final stack values.  Only the
    few non-positive-cost plants are expanded to hours.

    With ``loads`` (scenario, area, date, hour, load_steps) only these hours are
    ranked, once for each load.
    """
    keys = [k for k in ("scenario", "area", "date") if k in priced.columns]
    head_plants = (priced.where(_before_tail(cfg))
                   .select(*keys, F.explode(day_hours()).alias("hour"), F.lit(False).alias("is_must_run"), *_PLANT_COLUMNS))
    elems = head_plants.unionByName(_block_rows(blocks, scenarios if "scenario" in keys else None, cfg))
    stack = [*keys, "hour"]
    if loads is not None:
        elems, stack = elems.join(loads.distinct(), stack), loads.columns
    w = Window.partitionBy(*stack).orderBy(*merit_order(cfg))
    return (_keyed(elems, cfg).withColumn("merit_rank", F.row_number().over(w))
            .withColumn("running", F.sum("own").over(w.rowsBetween(UNBOUNDED, Window.currentRow))))


def stack_parts(priced: DataFrame, blocks: DataFrame, scenarios, cfg: ModelConfig = DEFAULT,
                hours: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Head and tail of the stacks of ``merit_order_stack``, each with the month as well."""
    priced = _with_month(priced)
    if hours is not None:
        hours = F.broadcast(hours.select("date", "hour").distinct())
        blocks = blocks.join(hours, ["date", "hour"], "left_semi")
        priced = priced.join(F.broadcast(hours.select("date").distinct()), "date", "left_semi")
    running = steps_to_mw(F.col("running"), cfg).alias("running_mw")
    head = stack_head(priced, blocks, scenarios, cfg).select(
        *[c for c in STACK_COLUMNS if c != "running_mw"], running, F.month("date").alias("month"))
    if hours is not None:
        head = head.join(hours, ["date", "hour"], "left_semi")
    # Tail plants: shift the daily rank and running MW by the hour's blocks.
    shifts = (block_hours(blocks, cfg).groupBy("area", F.month("date").alias("month"), "date")
              .agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n_blocks", "block_steps")))).alias("shifts"))
              .groupBy("area", "month").agg(F.map_from_entries(F.collect_list(F.struct("date", "shifts"))).alias("days")))
    tail = (plant_ladder(priced, cfg).where((F.col("segment") == "tail") & F.col("area").isNotNull())
            .join(shifts, ["area", "month"], "left").withColumn("shifts", F.try_element_at("days", F.col("date"))).drop("days")
            .withColumn("hour", F.explode(day_hours())))
    if hours is not None:
        tail = tail.join(hours, ["date", "hour"], "left_semi")
    tail = (tail.withColumn("shift", F.try_element_at("shifts", F.col("hour")))
            .withColumn("running", F.col("running") + F.coalesce("shift.block_steps", F.lit(0))))
    return head, tail.select(
        "scenario", "area", "date", "hour",
        (F.col("plant_rank") + F.coalesce("shift.n_blocks", F.lit(0))).cast("int").alias("merit_rank"),
        F.lit(False).alias("is_must_run"),
        *[c for c in _PLANT_COLUMNS if c not in ("co2_rate", "nox_rate", "so2_rate")], running, "month")


def merit_order_stack(priced: DataFrame, blocks: DataFrame, scenarios,
                      cfg: ModelConfig = DEFAULT, hours: DataFrame | None = None) -> DataFrame:
    """Full stack for every scenario, area and hour of the model year.

    ``hours`` optionally restricts the output to listed (date, hour) rows; the
    restriction is applied before the hourly expansion.
    """
    head, tail = stack_parts(priced, blocks, scenarios, cfg, hours)
    return head.select(*STACK_COLUMNS).unionByName(tail.select(*STACK_COLUMNS))


def hourly_stack_direct(priced: DataFrame, blocks: DataFrame, scenarios,
                        cfg: ModelConfig = DEFAULT) -> DataFrame:
    """Reference plan: expand every plant to 24 hours and rank each hour.

    Gives the same rows as ``merit_order_stack`` with 24x more sorting; kept
    to cross-check the daily plan on small inputs.
    """
    plants = (priced.select("scenario", "area", "date", *_PLANT_COLUMNS)
              .withColumn("hour", F.explode(day_hours()))
              .withColumn("is_must_run", F.lit(False)))
    elems = _keyed(plants.unionByName(_block_rows(blocks, scenarios, cfg)), cfg)
    w = Window.partitionBy("scenario", "area", "date", "hour").orderBy(*merit_order(cfg))
    return (elems.withColumn("merit_rank", F.row_number().over(w))
            .withColumn("running_mw", steps_to_mw(F.sum("own").over(w.rowsBetween(UNBOUNDED, Window.currentRow)), cfg))
            .select(*STACK_COLUMNS))


def _marginal_fields(prefix: str):
    return F.struct(F.col("is_must_run"), F.col("plant_id"), F.col("fuel"),
                    F.col("marginal_cost"), F.col("co2_rate"), F.col("nox_rate"),
                    F.col("so2_rate")).alias(prefix)


def hourly_marginal_generators(priced: DataFrame, blocks: DataFrame, load: DataFrame,
                               scenarios, cfg: ModelConfig = DEFAULT,
                               hours: DataFrame | None = None,
                               days: DataFrame | None = None) -> DataFrame:
    """Marginal block of every scenario, load area and hour of the model year.

    ``priced`` is the priced plant-day table (``costs.priced_plant_days``),
    ``blocks`` the must-run blocks, ``load`` the long hourly load table, with a
    column ``scenario`` if scenarios have loads of their own; plants without
    such a column are the same in all.
    ``hours`` optionally restricts the output to listed (date, hour) rows and
    ``days`` to listed (area, date) rows; both restrictions are applied to
    every input before any ranking.

    Plants are sorted once per day: each plant is handed the loads of the day's
    hours and keeps those that the plants before it cannot meet and it can.
    """
    priced = _with_month(priced)
    spine = hour_spine(load, cfg.year).withColumn("scenario", F.explode(int_values(scenarios)))
    load_areas = F.broadcast(load.select("area").distinct())
    if hours is not None:
        hours = F.broadcast(hours.select("date", "hour").distinct())
        spine = spine.join(hours, ["date", "hour"], "left_semi")
        blocks = blocks.join(hours, ["date", "hour"], "left_semi")
        priced = priced.join(F.broadcast(hours.select("date").distinct()), "date", "left_semi")
    if days is not None:
        days = days.select("area", "date").distinct()
        spine = spine.join(days, ["area", "date"], "left_semi")
        blocks = blocks.join(days, ["area", "date"], "left_semi")
        priced = priced.join(days, ["area", "date"], "left_semi")
        load = load.join(days, ["area", "date"], "left_semi")
    priced = priced.join(load_areas, "area", "left_semi")
    blocks = blocks.join(load_areas, "area", "left_semi")

    own = [c for c in ("scenario", "area", "date", "hour") if c in load.columns]
    known = (load.select(*own, "load_mw").join(block_hours(blocks, cfg), ["area", "date", "hour"], "left")
             .withColumn("load_steps", steps(F.col("load_mw"), cfg))
             .withColumn("unmet", F.col("load_steps") - F.coalesce("block_steps", F.lit(0))))

    # Tail: the first plant whose running MW reaches what the blocks leave of the load.
    w = Window.partitionBy(*day_keys(priced)).orderBy(*merit_order(cfg))
    tail = F.when(F.col("segment") == "tail", F.col("running"))
    # Running maxima stay exact even if some block of MW were negative.
    ladder = (plant_ladder(priced, cfg)
              .withColumn("reach", F.max(tail).over(w.rowsBetween(UNBOUNDED, Window.currentRow)))
              .withColumn("reach_before", F.max(tail).over(w.rowsBetween(UNBOUNDED, -1)))
              .where((F.col("segment") == "tail") & (F.col("reach_before").isNull() | (F.col("reach") > F.col("reach_before"))))
              .withColumn("is_must_run", F.lit(False)))
    asked = [c for c in ("scenario", "hour", "unmet") if c in known.columns]
    here = (F.col("h.unmet") <= F.col("reach")) & (F.col("reach_before").isNull() | (F.col("h.unmet") > F.col("reach_before")))
    if "scenario" in load.columns and "scenario" in priced.columns:
        here = here & (F.col("h.scenario") == F.col("scenario"))
    found = (with_day_hours(ladder, known.where("load_mw > 0"), *asked, before=F.col("reach_before"), upto=F.col("reach"))
             .withColumn("h", F.explode("hours")).where(here))
    plain = [c for c in ("scenario", "area", "date") if c in priced.columns and not (c == "scenario" and c in asked)]
    tail_hit = found.select(*plain, _marginal_fields("tail_m"), "h.*")

    day = [c for c in ("scenario", "area", "date") if c in priced.columns]
    steps_own = F.col("own") if "own" in priced.columns else mw_steps(F.col("capacity_mw"), cfg)
    totals = (priced.groupBy(*day_keys(priced)).agg(
        F.sum(steps_own).alias("plant_steps"), F.count("*").alias("n_plants"),
        F.sum(F.when(F.col("marginal_cost").isNull(), steps_own)).alias("unpriced_steps")).drop("month"))
    keys = ["scenario", "area", "date", "hour"]
    total = F.coalesce("plant_steps", F.lit(0)) + F.coalesce("block_steps", F.lit(0))
    has_stack = (F.coalesce("n_plants", F.lit(0)) + F.coalesce("n_blocks", F.lit(0))) > 0
    status = (F.when(F.col("load_mw").isNull(), "no_load")
              .when(F.col("load_mw") <= 0, "non_positive_load")
              .when(~has_stack | (F.col("load_steps") > total), "over_capacity")
              .otherwise("ok"))
    frame = spine.join(known, own, "left").join(totals, day, "left").withColumn("status", status)

    # Head: first head element whose running MW reaches the load, in the few hours in which one can.
    early = (priced.where(_before_tail(cfg)).groupBy(*day_keys(priced))
             .agg(F.sum(F.greatest(steps_own, F.lit(0))).alias("early_steps")).drop("month"))
    most = F.coalesce("early_steps", F.lit(0)) + F.coalesce("most_steps", F.lit(0))
    asking = known if "scenario" in known.columns else known.withColumn("scenario", F.explode(int_values(scenarios)))
    low = (asking.where("load_mw > 0").join(early, day, "left").where(F.col("load_steps") <= most)
           .select(*keys, "load_steps"))
    head_hit = (stack_head(priced, blocks, scenarios, cfg, low)
                .where(F.col("running") >= F.col("load_steps"))
                .groupBy(*keys, "load_steps")
                .agg(F.min_by(_marginal_fields("m"), F.col("merit_rank")).alias("head_m")))

    res = (frame.join(tail_hit, [k for k in (*keys, "unmet") if k in tail_hit.columns], "left")
           .join(head_hit, [*keys, "load_steps"], "left")
           .withColumn("m", F.when(F.col("status") == "ok", F.coalesce("head_m", "tail_m"))))
    must = F.col("m.is_must_run")

    def rate(c):
        return F.when(must, F.lit(0.0)).otherwise(F.col(f"m.{c}"))
    return res.select(
        F.col("scenario").cast("int").alias("scenario"), "area", "date",
        F.col("hour").cast("int").alias("hour"),
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
        F.year("date").alias("year"), "load_mw", "status",
        F.when(~must, F.col("m.plant_id")).alias("plant_id"),
        F.when(must, F.lit(cfg.must_run_label)).otherwise(F.col("m.fuel")).alias("fuel"),
        rate("marginal_cost").alias("marginal_cost"),
        rate("co2_rate").alias("co2_rate"), rate("nox_rate").alias("nox_rate"),
        rate("so2_rate").alias("so2_rate"),
        F.coalesce(steps_to_mw(F.col("unpriced_steps"), cfg), F.lit(0.0)).alias("unpriced_mw"))


def supply_curve_steps(stack: DataFrame) -> DataFrame:
    """Step geometry of each stack row: edges, midpoint, width, cost, previous cost."""
    w = Window.partitionBy("scenario", "area", "date", "hour").orderBy("merit_rank")
    right = F.col("running_mw")
    left = right - F.coalesce(F.col("capacity_mw"), F.lit(0.0))
    return stack.select(
        "scenario", "area", "date", "hour", "merit_rank",
        left.alias("left_mw"), right.alias("right_mw"), ((left + right) / 2).alias("mid_mw"),
        (right - left).alias("width_mw"), F.col("marginal_cost").alias("cost"),
        F.lag("marginal_cost", 1, 0.0).over(w).alias("prev_cost"),
        fuel_class(F.col("fuel")).alias("fuel_class"))
