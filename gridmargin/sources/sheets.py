"""Tables read from raw sheet exports, kept as one row per text line.

A sheet begins with preamble lines and may end with notes.  Lines are CSV:
fields with commas or quotes are quoted, quotes are doubled, and empty fields
are null.  Lines are split with column expressions, so a file of any size is
shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.config import DEFAULT
from gridmargin.functions.columns import calendar_parts, decimal_text, parse_fuel_cost
from gridmargin.sources.tables import HOURS

RECEIPTS, GENERATORS, PRICES = "Fuel Receipts and Costs", "Generator Data", "Market Prices"
_ID = "Plant Id"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as an array; spaces are kept, empty fields are null."""
    # With a comma in front, every field starts with one, the first and empty ones too.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))

    def unquoted(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(raw, unquoted)


def plant_lines(lines: DataFrame, sheet: str, columns: dict[str, str]) -> DataFrame:
    """Data lines of a sheet whose columns are known by header text.

    ``columns`` maps header texts to result names.  The header of a file is its
    first line with a field 'Plant Id'; data lines follow it and have digits
    there.  Returns file, line_no, plant_id and the columns asked for, as text.
    """
    split = lines.where(F.col("sheet") == sheet).select("file", "line_no", csv_fields(F.col("line")).alias("fields"))
    named = split.withColumn("names", F.transform("fields", lambda f: F.trim(f))).where(F.array_contains("names", _ID))
    headers = named.groupBy("file").agg(F.min("line_no").alias("header_no"), F.min_by("names", "line_no").alias("names"))

    def field(name: str) -> Column:
        return F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)

    plant = F.trim(field(_ID))
    # There is one header a file, so the lines can stay where they are.
    return (split.join(F.broadcast(headers), "file")
            .where((F.col("line_no") > F.col("header_no")) & plant.rlike("^[0-9]+$"))
            .select("file", "line_no", plant.try_cast("bigint").alias("plant_id"),
                    *[field(header).alias(name) for header, name in columns.items()]))


def regional_receipts(lines: DataFrame, region: str = DEFAULT.receipt_region) -> DataFrame:
    """Receipts of plants that the generator sheets list in ``region`` under exactly the same name."""
    plants = plant_lines(lines, GENERATORS, {"Plant Name": "plant_name", "NERC Region": "region"})
    listed = plants.where(F.col("region") == region).select("plant_id", "plant_name").distinct()
    receipts = plant_lines(lines, RECEIPTS, {
        "YEAR": "year", "MONTH": "month", "Plant Name": "plant_name", "Plant State": "state",
        "Purchase Type": "purchase_type", "FUEL_GROUP": "fuel_group", "ENERGY_SOURCE": "energy_source",
        "FUEL_COST": "cost"})
    return receipts.join(listed, ["plant_id", "plant_name"], "left_semi").select(
        "file", "line_no", F.trim("year").try_cast("int").alias("year"), F.trim("month").try_cast("int").alias("month"),
        "plant_id", "plant_name", "state", "purchase_type", "fuel_group", "energy_source",
        parse_fuel_cost(F.col("cost")).alias("fuel_cost"))


def market_prices(lines: DataFrame, hours=HOURS) -> DataFrame:
    """One row per area, date and kept hour ending, from sheets whose columns are known by position.

    Fields are the area, a label, the date as month/day/year and 24 prices.  Of
    several lines of one area and date, the first by file and line number counts.
    """
    hours = sorted({int(h) for h in hours})
    if any(h not in HOURS for h in hours):
        raise ValueError("hours must lie in 1..24")
    split = lines.where(F.col("sheet") == PRICES).select("file", "line_no", csv_fields(F.col("line")).alias("fields"))
    written, parts = F.trim(F.get("fields", F.lit(2))), r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    date = F.when(written.rlike(parts), F.regexp_replace(written, parts, "$3-$1-$2").try_cast("date"))
    days = (split.select(F.get("fields", F.lit(0)).alias("area"), date.alias("date"), "fields", "file", "line_no")
            .where("area is not null and date is not null")
            .groupBy("area", "date").agg(F.min_by("fields", F.struct("file", "line_no")).alias("fields")))
    long = days.select("area", "date", "fields", F.explode(F.array(*map(F.lit, hours))).alias("hour"))
    return long.select("area", "date", "hour", *calendar_parts(F.col("date")),
                       decimal_text(F.get("fields", F.col("hour") + 2)).alias("lmp"))
