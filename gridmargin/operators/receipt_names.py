"""Plant names that receipts spell differently from the region sheet, matched by edit distance.

The score of two names is 1 - d / n: d is the number of single-character edits between them and n the length of
the longer one.  Comparing every name with every other would grow with their product.  Instead, a listed name of b
characters is cut into more pieces than a good match may have edits.  Going through the pieces from the left, there is
a first one by which fewer edits than pieces have passed.  This piece, number i from 0, stands unchanged in the other
name, with exactly i edits before it and the rest behind it, which leaves few places where it can be.  Names meet on
such pieces only, and no pair at or above the wanted score is lost.  Pairs are scored where they meet, so that those
below that score are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TINY = 1e-9


def plain_name(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _pieces(length: Column, edits: float) -> Column:
    """Pieces (number, start, size) of a name of this length; ``edits`` is the share of edits that a match may have."""
    count = F.floor(length * edits + _TINY).cast("int") + 1

    def piece(i: Column) -> Column:
        start = F.floor(i * length / count).cast("int")
        end = F.floor((i + 1) * length / count).cast("int")
        return F.struct(i.alias("piece"), start.alias("start"), (end - start).alias("size"))

    return F.transform(F.sequence(F.lit(0), count - 1), piece)


def _places(names: DataFrame, min_score: float) -> DataFrame:
    """The pieces that each name may share with listed names of every fitting length."""
    share, size = 1 - min_score, F.length("name")
    shortest, longest = F.ceil(size * min_score - _TINY).cast("int"), F.floor(size / min_score + _TINY).cast("int")
    tried = names.select("name", F.explode(F.sequence(shortest, longest)).alias("length"))
    tried = tried.select("name", "length", F.inline(_pieces(F.col("length"), share / min_score)))
    most = F.floor(F.greatest(size, F.col("length")) * share + _TINY).cast("int")
    # As many edits as pieces stand before a piece, and at most the others behind it.
    before, behind, shift = F.col("piece"), most - F.col("piece"), size - F.col("length")
    first = F.col("start") + F.greatest(-before, shift - behind, -F.col("start"))
    last = F.least(F.col("start") + F.least(before, shift + behind), size - F.col("size"))
    places = F.when((behind >= 0) & (first <= last), F.sequence(first, last))
    tried = tried.select("name", "length", "piece", "size", F.explode(places).alias("at"))
    return tried.select("name", "length", "piece", F.substring("name", F.col("at") + 1, F.col("size")).alias("text"))


def _scored_pairs(names: DataFrame, listed: DataFrame, min_score: float) -> DataFrame:
    """The pairs of ``similar_names``, once for every piece that they meet on."""
    if not 0.5 < min_score <= 1:
        raise ValueError("min_score must lie above 0.5 and be at most 1")
    share = 1 - min_score
    edits = share / min_score  # most edits of a match, as a share of the listed name's length
    size = F.length("name")
    cut = listed.select(F.col("name").alias("listed_name"), size.alias("length"), F.inline(_pieces(size, edits)))
    keys = cut.select("listed_name", "length", "piece", F.substring("listed_name", F.col("start") + 1, F.col("size")).alias("text"))

    pairs = _places(names, min_score).join(keys, ["length", "piece", "text"])
    longer = F.greatest(F.length("name"), F.length("listed_name"))
    score = F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein("name", "listed_name") / longer)
    return pairs.select("name", "listed_name", score.alias("score")).where(F.col("score") >= min_score - _TINY)


def similar_names(names: DataFrame, listed: DataFrame, min_score: float) -> DataFrame:
    """name, listed_name and score of all pairs that score at least ``min_score``; both inputs have distinct names."""
    return _scored_pairs(names, listed, min_score).distinct()


def _closest_names(names: DataFrame, listed: DataFrame, min_score: float) -> DataFrame:
    """Of the pairs of ``similar_names``, those with the highest score of their name."""
    place = F.rank().over(Window.partitionBy("name").orderBy(F.desc("score")))
    return _scored_pairs(names, listed, min_score).withColumn("place", place).where("place = 1").drop("place").distinct()


def match_names(receipts: DataFrame, regions: DataFrame, min_score: float = 0.8) -> DataFrame:
    """Each (plant_id, plant_name) of the receipts that the region sheet lacks, with its likeliest plant there.

    The highest score wins, then the receipt's own plant_id, the lowest plant_id and the first name.  Without a
    score of at least ``min_score`` the match is null.
    """
    plants = regions.select("plant_id", "plant_name").distinct()
    counted = receipts.groupBy("plant_id", "plant_name").agg(F.count("*").alias("n_receipts"))
    unknown = counted.join(plants, ["plant_id", "plant_name"], "left_anti").withColumn("name", plain_name(F.col("plant_name")))
    known = plants.select(F.col("plant_id").alias("matched_plant_id"), F.col("plant_name").alias("matched_name"),
                          plain_name(F.col("plant_name")).alias("listed_name"))
    names, listed = unknown.select("name").distinct(), known.select(F.col("listed_name").alias("name")).distinct()
    # Nothing beats an equal name, so only the others are searched for.
    equal = names.join(listed, "name", "left_semi").select("name", F.col("name").alias("listed_name"), F.lit(1.0).alias("score"))
    best = equal.unionByName(_closest_names(names.join(listed, "name", "left_anti"), listed, min_score))
    # Many plants share a name on both sides, so a name's plants are summed up before the receipts' plants meet them.
    found = best.join(known, "listed_name")
    winner = found.groupBy("name").agg(F.min(F.struct("matched_plant_id", "matched_name")).alias("best"),
                                       F.max("score").alias("score"), F.count_distinct("matched_plant_id").alias("n_plants"))
    own = found.groupBy("name", F.col("matched_plant_id").alias("plant_id")).agg(F.min("matched_name").alias("own_name"))
    matched = unknown.where(F.col("plant_id").isNotNull()).join(winner, "name").join(own, ["name", "plant_id"], "left")
    is_own = F.col("own_name").isNotNull()
    matched = matched.select("plant_id", "plant_name",
                             F.when(is_own, F.col("plant_id")).otherwise(F.col("best.matched_plant_id")).alias("matched_plant_id"),
                             F.coalesce("own_name", "best.matched_name").alias("matched_name"), "score",
                             is_own.alias("same_plant"), "n_plants")
    return unknown.drop("name").join(matched, ["plant_id", "plant_name"], "left")
