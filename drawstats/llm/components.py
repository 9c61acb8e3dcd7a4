"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored


def _toward_smallest(links: DataFrame, *, larger_only: bool) -> DataFrame:
    """Link each ``v`` beside ``u`` to the smallest node of ``u``'s neighbourhood."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = links.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", "m"))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` has the columns ``u`` and ``v``; direction, repeats and self-links
    do not matter, and an empty table gives an empty result.  Each pass is a
    pre-aggregated minimum and a join, so no neighbourhood is gathered in one
    task.  The number of passes grows with the logarithm of the longest chain.
    """
    state = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s"))
    links = stored(
        links.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "links",
    )
    before = links.select(state.alias("s")).first()
    while before[0]["n"]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both, larger_only=True)
        links = stored(_toward_smallest(large, larger_only=False), "links")
        after = links.select(state.alias("s")).first()
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
