"""Writers and readers of model outputs.

All writes run on the executors (``DataFrameWriter``) and partition by the
columns a reader filters on.  A published table gets a new folder for each
run, and the file ``CURRENT`` beside them names the newest complete one.
A rerun therefore neither disturbs readers of an earlier result nor loses it
when it stops midway.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.sources import fs

# Saved result layout of the historical model, in its column order.  One
# header is misspelled there ("emisisons") and readers must accept it.
RESULT_LAYOUT = (
    ("hour", "Hour"), ("day", "Day"), ("month", "Month"), ("year", "Year"),
    ("load_mw", "System load (MW)"), ("plant_id", "ORIS ID"), ("fuel", "Fuel"),
    ("marginal_cost", "Marginal Cost ($/MWh)"),
    ("co2_rate", "CO2 emissions rate (tons/MWh)"),
    ("nox_rate", "NOx emisisons rate (tons/MWh)"),
    ("so2_rate", "SO2 emissions rate (tons/MWh)"),
)
# Header spellings accepted on reload, mapped to column names.
RESULT_HEADER_ALIASES = {
    "NOx emissions rate (tons/MWh)": "nox_rate",
}
RESULT_TYPES = {"scenario": "int", "area": "string", "hour": "int", "day": "int", "month": "int",
                "year": "int", "load_mw": "double", "plant_id": "bigint", "fuel": "string", "marginal_cost": "double",
                "co2_rate": "double", "nox_rate": "double", "so2_rate": "double"}


def write_table(df: DataFrame, path: str, partition_by=(), fmt: str = "parquet",
                sort_by=None) -> str:
    """Overwrite ``path`` with ``df``; returns the path."""
    if sort_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    elif partition_by:
        # Rows of a partition meet in few tasks, which writes few files; large partitions are split.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
    return path


def publish(df: DataFrame, path: str, partition_by=(), sort_by=None) -> DataFrame:
    """Write ``df`` to a new run folder under ``path``, make it the current one, and read it back."""
    spark, run = df.sparkSession, f"run-{uuid.uuid4().hex}"
    write_table(df, os.path.join(path, run), partition_by=partition_by, sort_by=sort_by)
    fs.write_text(spark, os.path.join(path, "CURRENT"), run)
    return spark.read.schema(df.schema).parquet(os.path.join(path, run)).select(*df.columns)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete run of a published table."""
    run = spark.read.text(os.path.join(path, "CURRENT")).first()[0]
    return spark.read.parquet(os.path.join(path, run))


def publish_results(results: DataFrame, out_dir: str, run_name: str) -> DataFrame:
    """Publish marginal results under ``out_dir/results/<run_name>``, by scenario and area."""
    return publish(results, os.path.join(out_dir, "results", run_name), ("scenario", "area"))


def write_result_layout(results: DataFrame, path: str) -> str:
    """Write results as CSV files in the historical layout, one folder per pricing method and area."""
    out = results.select("scenario", "area", *[F.col(c).alias(h) for c, h in RESULT_LAYOUT])
    ordered = out.repartition("scenario", "area").sortWithinPartitions("scenario", "area", "Year", "Month", "Day", "Hour")
    ordered.write.mode("overwrite").partitionBy("scenario", "area").option("header", True).csv(path)
    return path


def read_result_layout(spark: SparkSession, path: str) -> DataFrame:
    """Results saved in the historical layout.

    Pricing method and area come from the folders, and are null for files saved without them.  Columns
    with unknown headers are ignored.
    """
    headers = spark.read.option("header", True).csv(path).columns
    # Read as text, so that a folder named 001 stays an area of that name.
    raw = spark.read.schema(", ".join(f"`{h}` string" for h in headers)).option("header", True).csv(path)
    names = {h: c for c, h in RESULT_LAYOUT} | RESULT_HEADER_ALIASES | {"scenario": "scenario", "area": "area"}
    found = {names[c.strip()]: c for c in raw.columns if c.strip() in names}
    missing = [c for c, _ in RESULT_LAYOUT if c not in found]
    if missing:
        raise ValueError(f"saved results lack column(s) {missing}")
    return raw.select(*[(F.col(f"`{found[c]}`") if c in found else F.lit(None)).try_cast(t).alias(c)
                        for c, t in RESULT_TYPES.items()])


def publish_stack_snapshots(stack: DataFrame, out_dir: str) -> DataFrame:
    """One output folder per scenario, area, date and hour."""
    return publish(stack, os.path.join(out_dir, "stacks"), ("scenario", "area", "date", "hour"))
