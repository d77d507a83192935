"""Plant-days, the largest rows of the model, are ranked where they arise."""

import datetime as dt

from pyspark.sql import functions as F

from gridmargin.operators import costs, dispatch, receipts
from gridmargin.plans import jobs, model
from gridmargin.plans.model import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _moves(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if " Exchange " in line and "REPARTITION_BY_NUM" not in line]


def test_ranking_does_not_shuffle_plant_days(spark, small_dir):
    priced = Inputs(spark, small_dir).priced((2,))
    assert "REPARTITION_BY_NUM" in _plan(priced)
    assert _moves(dispatch.plant_ladder(priced)) == []


def test_hours_come_to_the_plant_days(spark, small_dir):
    inp = Inputs(spark, small_dir)
    hours = inp.load.where("load_mw > 0")
    alone = dispatch.with_day_hours(dispatch.plant_ladder(inp.priced((2,))), hours, "hour", "load_mw")
    assert alone.where("size(hours) > 24").count() == 0
    assert not [line for line in _moves(alone) if "scenario" in line or "plant_id" in line]


def test_full_stack_stays_where_its_plants_are(spark, small_dir):
    inp = Inputs(spark, small_dir)
    _, tail = dispatch.stack_parts(inp.priced((2,)), inp.blocks, (2,))
    assert not [line for line in _moves(tail) if "scenario" in line or "plant_id" in line]


def test_blocks_and_prices_are_summed_up_once(spark, small_dir):
    inp = Inputs(spark, small_dir)
    results = jobs.compute_results(spark, inp)
    assert "min_by" not in _plan(results.select("status")) and "generation_by_fuel" not in _plan(results)
    coal = inp.monthly_price.where("fuel_group = 'Coal' and year = 2024").collect()
    assert coal and sorted(inp.stored_coal_price.collect()) == sorted(coal)


def test_more_pricing_methods_get_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model, "PLANT_MONTHS_PER_TASK", 10)
    inp = Inputs(spark, small_dir)
    one, three = (inp.priced(methods).rdd.getNumPartitions() for methods in ((2,), (1, 2, 3)))
    assert 3 * one <= three <= 3 * one + 2


def test_plants_out_of_reach_of_every_load_leave_early(spark):
    day = dt.date(2024, 5, 1)
    plants = spark.createDataFrame([("A", 5, day, start, start + 10) for start in (0, 10, 20, 30, 40)],
                                   "area string, month int, date date, start long, end long")
    hours = spark.createDataFrame([("A", day, 1, 15), ("A", day, 2, 40)], "area string, date date, hour int, unmet long")
    near = dispatch.with_day_hours(plants, hours, "hour", "unmet", before=F.col("start"), upto=F.col("end"))
    assert sorted((r.start, len(r.hours)) for r in near.collect()) == [(10, 2), (20, 2), (30, 2)]
    assert dispatch.with_day_hours(plants, hours, "hour", "unmet").count() == 5


def test_resent_output_is_not_moved_twice(spark, small_dir):
    assert len(_moves(Inputs(spark, small_dir).blocks)) == 1


def test_receipts_are_summed_up_before_they_meet_their_region(spark):
    others = [(2, "B", 2024, 1, "Coal", 90.0), (1, "A", 2024, 2, "Coal", None), (1, "A", 2024, 1, None, 5.0)]
    sold = spark.createDataFrame([(1, "A", 2024, 1, "Coal", cost) for cost in (2.0, 3.0, 7.0, None)] + others,
                                 "plant_id long, plant_name string, year int, month int, fuel_group string, fuel_cost double")
    listed = spark.createDataFrame([(1, "A", "RFC"), (1, "A", "RFC"), (2, "B", "SERC")], "plant_id long, plant_name string, nerc_region string")
    prices = receipts.regional_month_prices(sold, listed, "RFC")
    assert sorted(tuple(r) for r in prices.collect()) == [(2024, 1, "Coal", 4.0, 3), (2024, 2, "Coal", None, 0)]
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [plant_id" in plan[plan.index("Join"):]


def test_only_hours_with_a_load_in_reach_are_ranked(spark, small_dir):
    priced = Inputs(spark, small_dir).priced((2,)).where("false")
    day = "'A' as area, date'2024-01-01' as date"
    blocks = spark.sql(f"select {day}, explode(array(1, 2, 3)) as hour, 'WIND' as fuel, 50d as capacity_mw, 0d as marginal_cost")
    loads = spark.sql(f"select 2 as scenario, {day}, 2 as hour, explode(array(10L, 20L)) as load_steps")
    ranked = dispatch.stack_head(priced, blocks, (2,), loads=loads)
    assert sorted((r.hour, r.load_steps, r.merit_rank) for r in ranked.collect()) == [(2, 10, 1), (2, 20, 1)]


def test_plants_without_a_hub_keep_their_days(spark):
    day = dt.date(2024, 2, 1)
    plants = spark.createDataFrame([(1, "OH"), (2, "HI")], "plant_id long, state string").selectExpr(
        "*", "'A' as ba_code", "'GAS' as fuel", "100d as capacity_mw", "10d as heat_rate", "'Combined cycle' as unit_group")
    hubs = spark.createDataFrame([("OH", "H")], "state string, hub string")
    prices = spark.createDataFrame([(day, "H", 2.0)], "date date, hub string, price double")
    coal = spark.createDataFrame([], "year int, month int, fuel_group string, mean_cost double")
    days = costs.priced_plant_days(plants, hubs, prices, prices.select("date", F.lit(4.0).alias("price")), coal, None, (2, 3))
    assert days.count() == 2 * 2 * 366
    got = {(r.plant_id, r.scenario): r.fuel_price for r in days.where(F.col("date") == day).collect()}
    assert got == {(1, 2): 2.0, (1, 3): 4.0, (2, 2): None, (2, 3): 4.0}


def test_days_meet_their_plants_as_rows(spark):
    day = dt.date(2024, 5, 1)
    plants = spark.createDataFrame([("A", 5, day), ("A", 5, dt.date(2024, 5, 2))], "area string, month int, date date")
    hours = spark.createDataFrame([("A", day, 1, 15)], "area string, date date, hour int, unmet long")
    found = dispatch.with_day_hours(plants, hours, "hour", "unmet")
    assert [r.date for r in found.collect()] == [day] and "map_from_entries" not in _plan(found)
