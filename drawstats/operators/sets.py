"""Operators on the set of each draw: encodings, value runs and carry-overs.

Everything inside one draw is computed with array functions on the draw's
row, so it needs no shuffle.  Carry-overs pair each draw with the draw
numbered just before it through an equi-join on (series_id, draw_id), whose
keys are unique, so no key is hot however large a series is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_MASK_UNIVERSE = 63


def set_mask(items: str = "items") -> Column:
    """Sum of 2^(item-1) over the items, as a long; needs N <= 63."""
    return F.expr(f"aggregate({items}, 0L, (acc, x) -> acc | shiftleft(1L, x - 1))")


def indicator(items: Column, universe_size: Column) -> Column:
    """N characters; character i is '1' when item i is in the set."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), universe_size),
            lambda i: F.when(F.array_contains(items, i), F.lit("1")).otherwise(F.lit("0")),
        ),
        "",
    )


def value_runs(sorted_items: Column) -> Column:
    """Maximal runs of consecutive integers in an ascending array.

    Returns array<struct<first_item:int, length:int>> in item order.  Run
    starts and run ends are found independently (an item starts a run when
    its predecessor is not one less, and ends one when its successor is not
    one more); the k-th start pairs with the k-th end.  Every lambda reads
    the items by position only, so a draw costs a few passes over its items.
    """
    n = F.size(sorted_items)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    starts = F.filter(
        positions,
        lambda i: (i == 1) | (F.element_at(sorted_items, F.greatest(i - 1, F.lit(1))) + 1 != F.element_at(sorted_items, i)),
    )
    ends = F.filter(
        positions,
        lambda i: (i == n) | (F.element_at(sorted_items, F.least(i + 1, n)) != F.element_at(sorted_items, i) + 1),
    )
    runs = F.zip_with(
        starts,
        ends,
        lambda s, e: F.struct(
            F.element_at(sorted_items, s).alias("first_item"), (e - s + 1).cast("int").alias("length")
        ),
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<first_item:int,length:int>>"))


def run_lengths(runs: Column) -> Column:
    return F.transform(runs, lambda r: r["length"])


def legacy_run_lengths(runs: Column, universe_size: Column) -> Column:
    """Lengths of the runs touching neither item 1 nor item N."""
    kept = F.filter(
        runs,
        lambda r: (r["first_item"] != 1) & (r["first_item"] + r["length"] - 1 != universe_size),
    )
    return F.transform(kept, lambda r: r["length"])


def width_histogram(draws: DataFrame, lengths: Column) -> DataFrame:
    """Per series and width, the number of draws with a run of that width."""
    return (
        draws.select("series_id", F.explode(F.array_distinct(lengths)).alias("width"))
        .groupBy("series_id", "width")
        .agg(F.count(F.lit(1)).alias("draws"))
    )


def consecutive_pairs(clean: DataFrame) -> DataFrame:
    """Each clean draw d beside clean draw d-1: adds ``prev_items`` and ``shared``."""
    previous = clean.select(
        "series_id", (F.col("draw_id") + 1).alias("draw_id"), F.col("items").alias("prev_items")
    )
    return clean.join(previous, ["series_id", "draw_id"], "inner").withColumn(
        "shared", F.array_intersect("items", "prev_items")
    )


def carryovers(clean: DataFrame) -> DataFrame:
    """(series_id, draw_id, item) for items in both draw d and draw d-1."""
    return consecutive_pairs(clean).select(
        "series_id", "draw_id", F.explode("shared").alias("item")
    )


def repeated_sets(clean: DataFrame) -> DataFrame:
    """Sets held by two or more clean draws of a series."""
    return (
        clean.groupBy("series_id", "items")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("draw_id").alias("first_id"),
            F.max("draw_id").alias("last_id"),
        )
        .filter(F.col("times") >= 2)
    )

