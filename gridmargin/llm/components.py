"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.storage import stored


#: Links are few beside the documents, so each step writes no more pieces than they need.
_ROWS_EACH = 500_000


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in the links (a, b).

    Alternates two steps until nothing changes: every id hands its larger neighbours to the smallest id
    next to it, then its smaller ones. Each step is a grouped minimum and a join, so no neighbourhood is
    ever gathered in one task, and the number of steps grows with the logarithm of the longest path.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(ordered.distinct()), None
    parts = 1 + now.count() // _ROWS_EACH
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if mark == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = mark
        both = now.union(now.select("b", "a"))
        near = _lowest(both).select("a", F.least("a", "lowest").alias("lowest"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        large = large.distinct().coalesce(parts)
        small = large.join(_lowest(large), "a")
        now = stored(
            small.select(F.col("b").alias("a"), F.col("lowest").alias("b")).where("a <> b")
            .union(small.select("a", "lowest")).distinct().coalesce(parts)
        )
