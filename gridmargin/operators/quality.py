"""Source-data checks: coverage, heat-rate agreement, outliers, missing values,
capacity totals, load validation and receipt quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig
from gridmargin.functions.columns import parse_fuel_cost, year_calendar
from gridmargin.operators.dispatch import hour_spine
from gridmargin.operators.stats import box_stats, exact_quantiles, fractional_error
from gridmargin.sources.tables import HOUR_COLUMNS


def fleet_with_registry(detail: DataFrame, registry: DataFrame) -> DataFrame:
    """Monitored-mode fleet joined to its registry row, with the heat-rate difference."""
    reg = registry.select("plant_id", "year", "nominal_heat_rate", "so2_ton_mwh", "co2_ton_mwh",
                          "nox_ton_mwh")
    j = detail.drop("nominal_heat_rate").join(reg, ["plant_id", "year"], "left")
    diff = F.col("heat_rate") * 1000 - F.col("nominal_heat_rate")
    nominal = F.col("nominal_heat_rate")
    return (j.withColumn("hr_diff", diff)
            .withColumn("hr_diff_frac", F.when(nominal != 0, F.try_divide(F.col("hr_diff"), nominal))))


def source_coverage(monitored: DataFrame, registry: DataFrame) -> DataFrame:
    m = monitored.select("plant_id", "year", "heat_input", "gross_mwh", F.lit(True).alias("m"))
    r = registry.select("plant_id", "year", "ba_code", "fuel", "nameplate_mw", F.lit(True).alias("r"))
    return (m.join(r, ["plant_id", "year"], "full")
            .select("plant_id", "year", F.coalesce("m", F.lit(False)).alias("in_monitored"),
                    F.coalesce("r", F.lit(False)).alias("in_registry"), "ba_code", "fuel",
                    "nameplate_mw", "heat_input", "gross_mwh"))


def heat_rate_difference(fr: DataFrame) -> DataFrame:
    return fr.select("plant_id", "year", "ba_code", "fuel", "heat_rate", "nominal_heat_rate",
                     "hr_diff", "hr_diff_frac")


def heat_rate_diff_summary(fr: DataFrame) -> DataFrame:
    v = fr.where(F.col("hr_diff").isNotNull())
    moments = (v.groupBy("ba_code")
               .agg(F.avg("hr_diff").alias("mean"), F.stddev_samp("hr_diff").alias("stddev"),
                    F.min("hr_diff").alias("min"), F.max("hr_diff").alias("max")))
    q = exact_quantiles(v, ["ba_code"], "hr_diff", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return (q.join(moments, "ba_code")
            .select("ba_code", "n", "mean", "stddev", "min", "q25", "median", "q75", "max"))


def heat_rate_diff_histogram(fr: DataFrame, bins: int = 5) -> DataFrame:
    v = fr.where(F.col("hr_diff").isNotNull()).select("ba_code", "hr_diff")
    rng = (v.groupBy("ba_code").agg(F.min("hr_diff").alias("lo"), F.max("hr_diff").alias("hi"))
           .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    b = F.when(F.col("width") > 0,
               F.least(F.floor((F.col("hr_diff") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
               ).otherwise(F.lit(1)).cast("int")
    counts = v.join(F.broadcast(rng), "ba_code").groupBy("ba_code", b.alias("bin")).agg(F.count("*").alias("count"))
    all_bins = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (all_bins.join(counts, ["ba_code", "bin"], "left")
            .select("ba_code", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def heat_rate_diff_box_by_fuel(fr: DataFrame) -> DataFrame:
    return box_stats(fr, ["ba_code", "fuel"], "hr_diff")


def heat_rate_fractional_error(fr: DataFrame) -> DataFrame:
    return fractional_error(fr.withColumn("a", F.col("heat_rate") * 1000), ["ba_code"], "a",
                            "nominal_heat_rate")


def missing_value_counts(fr: DataFrame) -> DataFrame:
    return (fr.groupBy("ba_code")
            .agg(F.count("*").alias("n_plants"),
                 F.count_if(F.col("heat_rate_raw").isNull()).alias("n_missing_raw"),
                 F.count_if(F.col("heat_rate").isNull()).alias("n_missing_heat_rate"),
                 F.count_if(F.col("nominal_heat_rate").isNull()).alias("n_missing_nominal")))


def list_missing_heat_rates(fr: DataFrame) -> DataFrame:
    return (fr.where(F.col("heat_rate").isNull() | F.col("nominal_heat_rate").isNull())
            .select("plant_id", "year", "plant_name", "ba_code", "fuel", "heat_rate",
                    "nominal_heat_rate"))


def screen_outliers(fr: DataFrame, cfg: ModelConfig = DEFAULT, diff_limit: float = 15000.0,
                    so2_limit: float = 0.02) -> DataFrame:
    big = F.coalesce(F.abs(F.col("hr_diff")) > diff_limit, F.lit(False))
    huge = F.coalesce(F.col("nominal_heat_rate") > cfg.max_nominal_heat_rate, F.lit(False))
    so2 = F.coalesce(F.col("so2_ton_mwh") > so2_limit, F.lit(False))
    return (fr.select("plant_id", "year", "plant_name", "fuel", "capacity_mw", "heat_input",
                      "heat_rate", "nominal_heat_rate", "so2_ton_mwh", big.alias("big_diff"),
                      huge.alias("huge_nominal"), so2.alias("high_so2"))
            .where(F.col("big_diff") | F.col("huge_nominal") | F.col("high_so2")))


def paired_source_values(fr: DataFrame, x_factor: float = 1.0) -> DataFrame:
    """Registry (x) and monitored (y) values per plant and measure, complete pairs only."""
    pairs = F.array(
        F.struct(F.lit("heat_rate").alias("measure"), (F.col("nominal_heat_rate") / 1000).alias("x"),
                 F.col("heat_rate").alias("y")),
        F.struct(F.lit("so2").alias("measure"), F.col("so2_ton_mwh").alias("x"), F.col("so2_rate").alias("y")),
        F.struct(F.lit("co2").alias("measure"), F.col("co2_ton_mwh").alias("x"), F.col("co2_rate").alias("y")),
        F.struct(F.lit("nox").alias("measure"), F.col("nox_ton_mwh").alias("x"), F.col("nox_rate").alias("y")))
    return (fr.select("plant_id", "year", "fuel", F.explode(pairs).alias("p"))
            .select("plant_id", "year", F.col("p.measure").alias("measure"), "fuel",
                    (F.col("p.x") * F.lit(x_factor)).alias("x"), F.col("p.y").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def capacity_by_fuel(registry_active: DataFrame, fleet: DataFrame) -> DataFrame:
    """Capacity per fuel and in total, in the filtered registry and the fleet."""
    both = (registry_active.select(F.lit("registry").alias("source"), "ba_code", "fuel", "capacity_mw", "plant_id")
            .unionByName(fleet.select(F.lit("fleet").alias("source"), "ba_code", "fuel", "capacity_mw", "plant_id")))
    g = (both.groupingSets([["source", "ba_code", "fuel"], ["source", "ba_code"]], "source", "ba_code", "fuel")
         .agg(F.sum("capacity_mw").alias("capacity_mw"), F.count("plant_id").alias("n_plants"),
              F.grouping("fuel").alias("gf")))
    return g.select("source", "ba_code", "fuel", (F.col("gf") == 1).alias("is_total"),
                    "capacity_mw", "n_plants")


def validate_hourly_load(raw_load: DataFrame, year: int = DEFAULT.year) -> DataFrame:
    """Every problem of the wide load input: missing dates, repeated rows,
    null hours and non-positive hours."""
    copies = raw_load.groupBy(*raw_load.columns).agg(F.count("*").alias("copies"))
    repeated = (copies.where(F.col("copies") > 1)
                .select("area", "date", F.lit(None).cast("int").alias("hour"),
                        F.lit("repeated_row").alias("issue"), F.col("copies").alias("n")))
    long = copies.unpivot(["area", "date"], list(HOUR_COLUMNS), "hl", "load_mw") \
        .select("area", "date", F.substring("hl", 3, 2).cast("int").alias("hour"), "load_mw")
    bad = long.select(
        "area", "date", "hour",
        F.when(F.col("load_mw").isNull(), "null_load").when(F.col("load_mw") <= 0, "non_positive")
        .alias("issue")).where(F.col("issue").isNotNull()).distinct() \
        .withColumn("n", F.lit(None).cast("bigint"))
    areas = raw_load.select("area").distinct()
    missing = (areas.withColumn("date", F.explode(year_calendar(year)))
               .join(raw_load.select("area", "date"), ["area", "date"], "left_anti")
               .select("area", "date", F.lit(None).cast("int").alias("hour"),
                       F.lit("missing_date").alias("issue"), F.lit(None).cast("bigint").alias("n")))
    return missing.unionByName(repeated).unionByName(bad)


def receipt_quality(raw_receipts: DataFrame, registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly counts of withheld costs, unknown plants, name mismatches and repeats."""
    cols = raw_receipts.columns
    rows = raw_receipts.groupBy(*cols).agg(F.count("*").alias("copies"))
    known = registry.select("plant_id").distinct().withColumn("known", F.lit(True))
    listed = regions.select("plant_id").distinct().withColumn("listed", F.lit(True))
    named = regions.select("plant_id", "plant_name").distinct().withColumn("named", F.lit(True))
    j = (rows.join(known, "plant_id", "left").join(listed, "plant_id", "left")
         .join(named, ["plant_id", "plant_name"], "left"))
    cost = parse_fuel_cost(F.col("fuel_cost_raw"))
    c = F.col("copies")
    return (j.groupBy("year", "month", "fuel_group")
            .agg(F.sum(c).alias("n_rows"),
                 F.sum(F.when(cost.isNull(), c).otherwise(0)).alias("n_withheld"),
                 F.sum(F.when(F.col("known").isNull(), c).otherwise(0)).alias("n_unknown_plant"),
                 F.sum(F.when(F.col("listed") & F.col("named").isNull(), c).otherwise(0)).alias("n_name_mismatch"),
                 F.sum(c - 1).alias("n_repeated")))


def repair_load(load: DataFrame, year: int, factor: float = 2.0) -> DataFrame:
    """Every hour of the year with its reported load, what is wrong with it, and a value to use instead.

    An hour is expected to be like the median of the same hour 7, 14, 21 and 28 days before and after, as far
    as these report a positive load.  ``issue`` is missing, non_positive, high (above ``factor`` times the expected
    load), low (below the expected load divided by ``factor``) or null; ``repaired_mw`` is only given with an issue.
    """
    weeks = F.array(*[F.lit(7 * w) for w in (-4, -3, -2, -1, 1, 2, 3, 4)])
    near = (load.where(F.col("load_mw") > 0).select("area", "date", "hour", "load_mw", F.explode(weeks).alias("days"))
            .groupBy("area", F.date_add("date", F.col("days")).alias("date"), "hour").agg(F.median("load_mw").alias("expected")))
    keys = ["area", "date", "hour"]
    hours = hour_spine(load, year).join(load.select(*keys, F.col("load_mw").alias("reported_mw")), keys, "left").join(near, keys, "left")
    reported, expected = F.col("reported_mw"), F.col("expected")
    issue = (F.when(reported.isNull(), "missing").when(reported <= 0, "non_positive")
             .when(reported > expected * factor, "high").when(reported < expected / factor, "low"))
    return hours.withColumn("issue", issue).select(
        *keys, "reported_mw", "issue", F.when(F.col("issue").isNotNull(), expected).alias("repaired_mw"))
