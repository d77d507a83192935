"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT, ModelConfig

# Unit type (after removing a parenthesised note) -> unit group.  Types not
# listed map to null.
UNIT_GROUPS = {
    "Combustion turbine": "Combustion turbine",
    "Other turbine": "Combustion turbine",
    "Combined cycle": "Combined cycle",
    "Integrated gasification combined cycle": "IGCC",
    "Tangentially-fired": "Coal boiler",
    "Stoker": "Coal boiler",
    "Cell burner boiler": "Coal boiler",
    "Cyclone boiler": "Coal boiler",
    "Other boiler": "Coal boiler",
    "Circulating fluidized bed boiler": "Coal boiler",
    "Bubbling fluidized bed boiler": "Coal boiler",
    "Dry bottom wall-fired boiler": "Coal boiler",
    "Dry bottom turbo-fired boiler": "Coal boiler",
    "Dry bottom vertically-fired boiler": "Coal boiler",
    "Wet bottom wall-fired boiler": "Coal boiler",
    "Wet bottom turbo-fired boiler": "Coal boiler",
}


def literal_map(pairs) -> Column:
    """A literal MapType column from (key, value) pairs."""
    items = []
    for k, v in pairs:
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def clean_unit_type(c: Column) -> Column:
    """Remove everything from the first ' (' to the last ')' (greedy)."""
    return F.regexp_replace(c, r" \(.*\)", "")


def unit_group(cleaned_type: Column) -> Column:
    """Map a cleaned unit type to its group; exact and case-sensitive."""
    return literal_map(UNIT_GROUPS.items())[cleaned_type]


def decimal_text(raw: Column) -> Column:
    """Text as a double if it is a plain decimal number, else null.

    A cast alone would also take NaN, Infinity and suffixes such as 12d.
    """
    t = F.trim(raw)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def parse_fuel_cost(raw: Column) -> Column:
    """Cents/MMBtu text -> $/MMBtu double; '.', empty and junk give null."""
    return F.try_divide(decimal_text(raw), F.lit(100.0))


def fuel_cost_rejected(raw: Column) -> Column:
    """True for cost text that is neither a number, '.', nor empty."""
    t = F.trim(raw)
    return raw.isNotNull() & (t != ".") & (t != "") & decimal_text(raw).isNull()


def fuel_rank(fuel: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """Position of a fuel in the merit tie-break order; unlisted and null last."""
    order = cfg.merit_fuel_order
    ranked = literal_map((f, i) for i, f in enumerate(order))[fuel]
    return F.coalesce(ranked, F.lit(len(order)))


def cost_key(cost: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """Cost as ranked: rounded so that float noise cannot swap two plants."""
    return F.round(cost, cfg.cost_rank_decimals)


def mw(c: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """MW as an exact decimal; null counts as 0 in running sums."""
    return F.coalesce(c.cast(cfg.mw_type), F.lit(0).cast(cfg.mw_type))


def steps(c: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """MW as a whole number of the smallest step told apart, which sums exactly and fast."""
    return (c.cast(cfg.mw_type) * F.lit(10 ** cfg.mw_decimals)).cast("bigint")


def mw_steps(c: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """MW in steps; null counts as 0 in running sums."""
    return F.coalesce(steps(c, cfg), F.lit(0))


def steps_to_mw(c: Column, cfg: ModelConfig = DEFAULT) -> Column:
    """MW of a number of steps."""
    return c.cast("double") / F.lit(float(10 ** cfg.mw_decimals))


def fuel_class(fuel: Column) -> Column:
    """Fuel class used for supply-curve colouring; everything else is OTHER."""
    named = ["WIND", "SOLAR", "HYDRO", "NUCLEAR", "GAS", "COAL", "OIL"]
    return F.when(fuel.isin(named), fuel).otherwise(F.lit("OTHER"))


def calendar_parts(date: Column) -> list[Column]:
    return [F.dayofmonth(date).alias("day"), F.month(date).alias("month"),
            F.year(date).alias("year")]


def year_calendar(year: int) -> Column:
    """Array of every calendar date of ``year``; explode it to add a date column."""
    return F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                      F.make_date(F.lit(year), F.lit(12), F.lit(31)))


def day_hours() -> Column:
    """Array of the hours ending 1..24 of a day."""
    return F.sequence(F.lit(1), F.lit(24))


def int_values(values) -> Column:
    """Array literal of a short list of integers (such as pricing methods)."""
    return F.array(*[F.lit(int(v)) for v in values])
