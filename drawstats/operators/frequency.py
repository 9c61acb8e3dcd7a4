"""Item frequency and recency: now, as of an earlier draw, and along a range.

Frequency counts the clean draws holding an item; latency is the number of
draw ids since the item was last drawn (0 when it is in the latest draw).  An
item is atypical when it is both rarer and staler than expected:
``frequency * N < M * K`` and ``latency * K >= N``, compared as exact
integers.  Every statistic is keyed by series, and never-drawn items of the
universe 1..N are filled in with frequency 0.

All counts are grouped aggregates with map-side partial aggregation, so a hot
series costs one row per map task and item in the shuffle, not one per draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.operators import replay
from drawstats.operators.ordinals import expand_range


def occurrences(clean: DataFrame, *more: str) -> DataFrame:
    """One row per clean draw and item: (series_id, draw_id, item), after the columns ``more``."""
    return clean.select(*more, "series_id", "draw_id", F.explode("items").alias("item"))


def series_extent(clean: DataFrame) -> DataFrame:
    """Per series: N, K and M, the largest clean draw id."""
    return clean.groupBy("series_id").agg(
        F.max("universe_size").alias("universe_size"),
        F.max("draw_size").alias("draw_size"),
        F.max("draw_id").alias("latest_id"),
    )


def universe(extent: DataFrame) -> DataFrame:
    """Every item 1..N of every series of ``extent``."""
    return extent.withColumn(
        "item", F.explode(F.sequence(F.lit(1), F.col("universe_size")))
    )


def atypical(frequency: Column, latency: Column, as_of: Column) -> Column:
    n = F.col("universe_size").cast("long")
    k = F.col("draw_size").cast("long")
    flag = (frequency * n < as_of * k) & (latency * k >= n)
    return F.when(F.col("draw_size").isNotNull(), flag)


def stats_as_of(clean: DataFrame, cut: DataFrame) -> DataFrame:
    """Item statistics over the clean draws with ``draw_id <= as_of``.

    ``cut`` holds one (series_id, as_of) per series.  Returns
    (series_id, as_of, item, frequency, latency, atypical, universe_size,
    draw_size, last_seen) for every item 1..N.
    """
    scoped = clean.join(cut, "series_id").filter(F.col("draw_id") <= F.col("as_of"))
    per_item = occurrences(scoped).groupBy("series_id", "item").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("draw_id").alias("last_seen")
    )
    extent = series_extent(clean).drop("latest_id").join(cut, "series_id")
    grid = universe(extent).join(per_item, ["series_id", "item"], "left")
    frequency = F.coalesce(F.col("frequency"), F.lit(0)).cast("long")
    latency = (F.col("as_of") - F.coalesce(F.col("last_seen"), F.lit(0))).cast("long")
    return (
        grid.withColumn("frequency", frequency)
        .withColumn("latency", latency)
        .withColumn("atypical", atypical(F.col("frequency"), F.col("latency"), F.col("as_of")))
    )


def item_stats(clean: DataFrame) -> DataFrame:
    """Current statistics, with the expected frequency and latency."""
    cut = clean.groupBy("series_id").agg(F.max("draw_id").alias("as_of"))
    stats = stats_as_of(clean, cut)
    k = F.col("draw_size").cast("double")
    n = F.col("universe_size").cast("double")
    return stats.withColumn(
        "expected_frequency", F.when(k.isNotNull(), F.col("as_of") * k / n)
    ).withColumn("expected_latency", F.when(k.isNotNull(), n / k))


def as_of_back(clean: DataFrame, back: int) -> DataFrame:
    """Per series, the largest clean draw id at most ``back`` ids before M."""
    latest = clean.groupBy("series_id").agg(F.max("draw_id").alias("_m"))
    return (
        clean.select("series_id", "draw_id")
        .join(latest, "series_id")
        .filter(F.col("draw_id") <= F.col("_m") - back)
        .groupBy("series_id")
        .agg(F.max("draw_id").alias("as_of"))
    )


def last_ids(clean: DataFrame, count: int) -> DataFrame:
    """Clean draws with ids in max(1, M-count+1)..M, the default range."""
    latest = clean.groupBy("series_id").agg(F.max("draw_id").alias("_m"))
    return (
        clean.join(latest, "series_id")
        .filter(F.col("draw_id") >= F.greatest(F.lit(1), F.col("_m") - (count - 1)))
        .drop("_m")
    )


def _up_to_ranges(clean: DataFrame, ranges: Sequence[tuple[int, int | None]]) -> DataFrame:
    """The clean draws up to the end of each range, with its place in ``ranges`` as ``request`` and whether they are ``_inside`` it.

    Only a series' latest draw can be moved into a range by clamping its ends to 1..M, so
    draws are told apart by their own id, and M is looked up by draw, not by series.
    """
    latest = clean.groupBy("series_id").agg(F.max("draw_id").alias("draw_id")).withColumn("_latest", F.lit(True))
    ends = []
    for request, (first, last) in enumerate(ranges):
        low = max(1, first if last is None else min(first, last))
        high = None if last is None else max(1, first, last)
        ends.append(F.struct(F.lit(request).alias("request"), F.lit(low).cast("long").alias("_low"), F.lit(high).cast("long").alias("_high")))
    draw, to_latest = F.col("draw_id"), F.col("_high").isNull()
    inside = (draw >= F.col("_low")) | (F.col("_latest").isNotNull() & (to_latest | (draw >= 1)))
    asked = clean.join(latest, ["series_id", "draw_id"], "left").select("*", F.inline(F.array(*ends)))
    return asked.filter(to_latest | (draw <= F.col("_high"))).withColumn("_inside", inside).drop("_latest", "_low", "_high")


def ids_between(clean: DataFrame, ranges: Sequence[tuple[int, int | None]]) -> DataFrame:
    """Clean draws of each range, from its first id to its last, or to the latest draw.

    ``request`` is the range's place in ``ranges``, counted from 0.

    The ends may come in either order, and each is clamped to 1..M, so a
    series that ends before the range gives its latest draw.
    """
    return _up_to_ranges(clean, ranges).filter("_inside").drop("_inside")


def ids_before(clean: DataFrame, ranges: Sequence[tuple[int, int | None]]) -> DataFrame:
    """Clean draws before each range of :func:`ids_between`."""
    return _up_to_ranges(clean, ranges).filter("not _inside").drop("_inside")


def running_totals(clean: DataFrame, block: int) -> DataFrame:
    """What every series had drawn before each block of ``block`` draw ids.

    One row per series and block up to its latest draw: ``totals`` holds the
    frequency and the last draw of every item 1..N over all earlier blocks.
    Stored once, it answers any earlier draw from one row and one block of draws.
    """
    blk = F.floor(F.col("draw_id") / block)
    drawn = occurrences(clean).groupBy("series_id", "item", blk.alias("block"))
    drawn = drawn.agg(F.count(F.lit(1)).alias("_f"), F.max("draw_id").alias("_l"))
    extent = series_extent(clean)
    grid = universe(expand_range(extent, F.lit(0), F.floor(F.col("latest_id") / block), "block"))
    before = Window.partitionBy("series_id", "item").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    filled = grid.join(drawn, ["series_id", "item", "block"], "left").select(
        "series_id", "block", "universe_size", "draw_size", "item",
        F.coalesce(F.sum("_f").over(before), F.lit(0)).alias("frequency"), F.max("_l").over(before).alias("last_seen"),
    )
    return filled.groupBy("series_id", "block", "universe_size", "draw_size").agg(
        F.sort_array(F.collect_list(F.struct("item", "frequency", "last_seen"))).alias("totals")
    )


def stats_from_totals(totals: DataFrame, clean: DataFrame, cut: DataFrame, block: int) -> DataFrame:
    """:func:`stats_as_of` for each (series_id, as_of) of ``cut``, from the stored :func:`running_totals`.

    Reads one row of totals for each of them, and the draws of the block that holds ``as_of``.
    """
    cut = cut.withColumn("block", F.floor(F.col("as_of") / block))
    own = clean.withColumn("block", F.floor(F.col("draw_id") / block)).join(cut, ["series_id", "block"]).filter("draw_id <= as_of")
    recent = own.select("series_id", "as_of", "draw_id", F.explode("items").alias("item")).groupBy("series_id", "as_of", "item")
    recent = recent.agg(F.count(F.lit(1)).alias("_f"), F.max("draw_id").alias("_l"))
    rows = totals.join(cut, ["series_id", "block"]).select("series_id", "as_of", "universe_size", "draw_size", F.inline("totals"))
    joined = rows.join(recent, ["series_id", "as_of", "item"], "left")
    last_seen = F.greatest("_l", "last_seen")
    return (
        joined.withColumn("frequency", F.col("frequency") + F.coalesce("_f", F.lit(0)))
        .withColumn("latency", F.col("as_of") - F.coalesce(last_seen, F.lit(0)))
        .withColumn("atypical", atypical(F.col("frequency"), F.col("latency"), F.col("as_of")))
        .drop("_f", "_l", "last_seen")
    )


def timeline(clean: DataFrame, in_range: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Item statistics at every draw of ``in_range``, a contiguous part of the clean draws.

    With a ``request`` column, every request has a range of its own.  ``before`` has the
    draws before the range, which are looked up in ``clean`` if not given.

    Draws before the range are folded into one aggregate per item; inside the
    range each block of draws starts from the totals before it, so the history is
    aggregated once, not once per draw.  ``peak_latency`` is the running maximum of
    latency from the range's first draw.
    """
    request = [c for c in ("request",) if c in in_range.columns]
    if before is None:
        start = in_range.groupBy("series_id").agg(F.min("draw_id").alias("_lo"))
        before = clean.join(start, "series_id").filter(F.col("draw_id") < F.col("_lo"))
    earlier = (
        occurrences(before, *request)
        .groupBy(*request, "series_id", "item")
        .agg(F.count(F.lit(1)).alias("_f0"), F.max("draw_id").alias("_l0"))
    )
    out = replay.snapshots(in_range, earlier)
    return out.withColumn("atypical", atypical(F.col("frequency"), F.col("latency"), F.col("as_of")))


def backtest(clean: DataFrame) -> DataFrame:
    """How often atypical and other items came up in the draw that followed.

    Each item 1..N at each draw but the first is a case, judged by the draws before
    it alone.  Returns (series_id, atypical, cases, hits, hit_rate, expected_rate);
    series whose draws have no fixed size give no row.
    """
    counts = replay.cases(clean.filter("draw_size IS NOT NULL")).groupBy("series_id", "atypical").agg(
        F.sum("cases").alias("cases"), F.sum("hits").alias("hits"), F.max("expected_rate").alias("expected_rate")
    )
    return counts.select("series_id", "atypical", "cases", "hits", (F.col("hits") / F.col("cases")).alias("hit_rate"), "expected_rate")


def stats_by_key(events: DataFrame, keys: list[str], number: str, items: str) -> DataFrame:
    """Frequency, last event and latency of every item of every history.

    ``events`` has one row per event; ``keys`` name its history (a null is a
    value like any other), ``number`` orders a history and ``items`` holds the
    event's items.  Events without items count towards the latest number only.
    """
    per_item = (
        events.select(*keys, number, F.explode_outer(F.array_distinct(items)).alias("item"))
        .groupBy(*keys, "item")
        .agg(F.count(F.lit(1)).alias("frequency"), F.max(number).alias("last_seen"))
    )
    latest = F.max("last_seen").over(Window.partitionBy(*keys))  # over one row per item
    return per_item.withColumn("latency", latest - F.col("last_seen")).filter("item IS NOT NULL")


def latency_rank(stats: DataFrame) -> DataFrame:
    """Rank 1..N by ascending latency; among ties the higher item first."""
    w = Window.partitionBy("series_id").orderBy(F.col("latency").asc(), F.col("item").desc())
    return stats.withColumn("rank", F.row_number().over(w))


def item_status(clean: DataFrame, stats: DataFrame) -> DataFrame:
    """'atypical', else 'repeat' or 'drawn' at latency 0, else 'none'.

    'repeat' means the item is also in the clean draw numbered M-1.
    """
    previous = (
        occurrences(clean.join(stats.select("series_id", "as_of").distinct(), "series_id")
                    .filter(F.col("draw_id") == F.col("as_of") - 1))
        .select("series_id", "item", F.lit(True).alias("_in_prev"))
    )
    joined = stats.join(previous, ["series_id", "item"], "left")
    status = (
        F.when(F.col("atypical"), F.lit("atypical"))
        .when((F.col("latency") == 0) & F.col("_in_prev").isNotNull(), F.lit("repeat"))
        .when(F.col("latency") == 0, F.lit("drawn"))
        .otherwise(F.lit("none"))
    )
    return joined.withColumn("status", status).drop("_in_prev")
