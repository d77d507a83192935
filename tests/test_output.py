"""Plant output, checked against a plain walk through every hour's full stack."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridmargin.plans import jobs

KEYS = ["scenario", "area", "date", "hour"]


def test_output_matches_a_walk_through_every_stack(spark, small_dir):
    got = jobs.plant_capacity_factor_from_stack(spark, small_dir).toPandas()
    assert not got.duplicated(["scenario", "plant_id"]).any()

    ok = jobs.hourly_marginal_generators(spark, small_dir).where("status = 'ok'").select(*KEYS, "load_mw")
    stack = jobs.merit_order_stack(spark, small_dir).join(ok, KEYS)
    reached = F.round("running_mw", 5) >= F.round("load_mw", 5)
    last = F.min(F.when(reached, F.col("merit_rank"))).over(Window.partitionBy(*KEYS))
    size = F.coalesce("capacity_mw", F.lit(0.0))
    mwh = F.when(F.col("merit_rank") < F.col("last"), size).when(
        F.col("merit_rank") == F.col("last"), F.col("load_mw") - F.col("running_mw") + size)
    walked = stack.withColumn("last", last).withColumn("mwh", F.coalesce(mwh, F.lit(0.0))).cache()
    gap = walked.groupBy(*KEYS).agg((F.sum("mwh") - F.first("load_mw")).alias("gap"))
    assert gap.agg(F.max(F.abs("gap"))).first()[0] < 1e-4  # all blocks together meet the load

    plants = walked.where("not is_must_run").groupBy("plant_id").agg(F.sum("mwh").alias("mwh")).toPandas()
    both = got.merge(plants, on="plant_id", how="outer")
    assert len(both) == len(got) and got["modeled_mwh"].sum() > 0
    assert both["modeled_mwh"].to_numpy() == pytest.approx(both["mwh"].fillna(0).to_numpy(), rel=1e-6, abs=1e-3)
