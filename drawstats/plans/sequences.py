"""Jobs over a stored history folder: trials, waits and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.operators import frequency as FR
from drawstats.operators import replay
from drawstats.operators import sequences as S
from drawstats.operators.ordinals import DEFAULT_BLOCK, number_rows
from drawstats.plans.frequency import clean_blocks
from drawstats.session import pinned

ITEM = ["series_id", "item"]
SERIES = ["series_id"]


def positioned_history(spark: SparkSession, base: str) -> DataFrame:
    """Clean draws numbered 1, 2, ... per series (``pos``), shared by a job's branches when enabled."""
    return pinned(S.with_positions(clean_blocks(spark, base)))


def item_waits_df(spark: SparkSession, base: str, **options) -> DataFrame:
    """The item waits of the history, shared when enabled: most statistics read them twice.

    ``options`` are those of :func:`drawstats.operators.replay.item_waits`.
    """
    return pinned(replay.item_waits(clean_blocks(spark, base), **options))


def item_streaks_df(spark: SparkSession, base: str) -> DataFrame:
    """Every streak of an item, with its first and last draw."""
    return pinned(replay.item_streaks(clean_blocks(spark, base)))


def item_trials(spark: SparkSession, base: str) -> DataFrame:
    """Every item of the universe against every clean draw: hit or miss.

    The grid is generated per draw row, so it needs no join and no shuffle.
    """
    p = positioned_history(spark, base)
    grid = p.select(
        "series_id", "pos", "draw_id", "items",
        F.explode(F.sequence(F.lit(1), F.col("universe_size"))).alias("item"),
    )
    return grid.select(
        "series_id", "item", "pos", "draw_id", F.array_contains("items", F.col("item")).alias("hit")
    )


def award_trials(spark: SparkSession, base: str) -> DataFrame:
    """Whether each clean draw had a top-tier winner."""
    t = S.award_trials(positioned_history(spark, base))
    return t.select("series_id", "pos", "draw_id", "hit")


def item_waits(spark: SparkSession, base: str) -> DataFrame:
    """Trials from one appearance of each item to the next."""
    return item_waits_df(spark, base).select("series_id", "item", "ordinal", "end_pos", "wait")


def award_waits(spark: SparkSession, base: str) -> DataFrame:
    """Trials between draws with a top-tier winner."""
    t = S.award_trials(positioned_history(spark, base)).filter("hit")
    w = S.waits(t, SERIES)
    return w.select("series_id", "ordinal", "end_pos", "draw_id", "wait")


def waits_to_rth(spark: SparkSession, base: str) -> DataFrame:
    """Waits to the second and third appearance of each item."""
    bw = S.block_waits(item_waits_df(spark, base, orders=[2, 3]), ITEM, [2, 3])
    return bw.select("series_id", "item", F.col("r").cast("int").alias("r"), "ordinal", "end_pos", "wait")


def item_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive draws holding each item."""
    return item_streaks_df(spark, base).select("series_id", "item", "ordinal", "start_pos", "length")


def waits_with_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each item wait beside the streak ending at the same draw."""
    w = item_waits_df(spark, base)
    s = item_streaks_df(spark, base)
    return S.waits_with_streaks(w, s, ITEM).select(
        "series_id", "item", "end_pos", "wait", "streak_start", "streak_length"
    )


def award_streaks(spark: SparkSession, base: str, min_length: int = 2) -> DataFrame:
    """Runs of consecutive awarded draws, numbered before the length filter."""
    t = S.award_trials(positioned_history(spark, base)).filter("hit")
    w = S.waits(t, SERIES)
    runs = S.streaks(
        w,
        SERIES,
        extra={
            "first_id": F.min("draw_id"),
            "first_date": F.min_by("draw_date", "pos"),
            "last_id": F.max("draw_id"),
            "last_date": F.max_by("draw_date", "pos"),
            "winners": F.sum("winners_1"),
        },
    )
    return (
        runs.filter(F.col("length") >= min_length)
        .withColumnRenamed("ordinal", "streak")
        .withColumn("per_draw", F.col("winners") / F.col("length"))
    )


def award_streak_report(spark: SparkSession, base: str) -> DataFrame:
    """Award streaks of two or more draws with span, dates and winner totals."""
    return award_streaks(spark, base).select(
        "series_id", "streak", "first_id", "first_date", "last_id", "last_date",
        "length", "winners", "per_draw",
    )


def ranked_streaks(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """The award streak report as text rows, by ascending winner total, or the first ``limit`` of each series.

    A streak's rank is its ordinal among those of the same total, numbered in
    blocks, after all streaks of smaller totals, so a series with very many
    streaks is not sorted in one task.
    """
    s = award_streaks(spark, base)
    by_total = [*SERIES, "winners"]
    smaller = Window.partitionBy(*SERIES).orderBy("winners").rowsBetween(Window.unboundedPreceding, -1)
    totals = s.groupBy(*by_total).agg(F.count(F.lit(1)).alias("_n"))
    totals = totals.select(*by_total, F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_before"))
    ranked = number_rows(s, by_total, "streak", out="_within").join(totals, by_total)
    ranked = ranked.withColumn("rank", F.col("_within") + F.col("_before"))
    ranked = ranked if limit is None else ranked.filter(F.col("rank") <= limit)
    return ranked.select(
        "series_id",
        "rank",
        "streak",
        "first_id",
        F.date_format("first_date", "dd-MM-yyyy").alias("first_date"),
        "last_id",
        F.date_format("last_date", "dd-MM-yyyy").alias("last_date"),
        "length",
        "winners",
        F.round(F.col("winners").cast("decimal(38,6)") / F.col("length"), 2)
        .cast("decimal(38,2)")
        .cast("string")
        .alias("per_draw"),
    )


def wait_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per item: hits, last hit, rate and wait statistics."""
    return S.wait_summary(item_waits_df(spark, base), ITEM).select(
        "series_id", "item", "hits", "last_pos", "rate", "max_wait", "mean_wait", "sd_wait"
    )


def record_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per item: the longest completed absence."""
    return S.record_latency(item_waits_df(spark, base), ITEM)


def streak_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per item: streak count, mean, deviation, maximum and multi-draw count."""
    return S.streak_summary(item_streaks_df(spark, base), ITEM).select(
        "series_id", "item", "streaks", "mean_length", "sd_length", "max_length", "multi"
    )


def streak_report_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two or more draws holding an item, from the item's longest run down.

    Ranks come from the counts of each length in blocks of runs, so no item's runs are sorted in one task.
    """
    runs = item_streaks_df(spark, base).filter("length >= 2").withColumnRenamed("ordinal", "streak")
    runs = runs.withColumn("_blk", F.floor(F.col("streak") / DEFAULT_BLOCK))
    block = [*ITEM, "length", "_blk"]
    earlier = Window.partitionBy(*ITEM).orderBy(F.desc("length"), "_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    totals = totals.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("streak"))
    return runs.join(totals, block).select(
        *ITEM, "streak", "first_id", "first_date", "last_id", "last_date", "length",
        (within + F.col("_before")).cast("long").alias("rank"),
    )


def longest_absences(spark: SparkSession, base: str, count: int = 10) -> DataFrame:
    """The ``count`` longest absences of any item in each series, with their first and last draws."""
    p = positioned_history(spark, base)
    extent = p.groupBy("series_id").agg(F.max("pos").alias("trials"), F.max("universe_size").alias("universe_size"))
    # An absence among the longest of its series is among the longest of the block in which it ends.
    ended = item_waits_df(spark, base, longest=count)
    found = S.absences(item_waits_df(spark, base), FR.universe(extent).select(*ITEM, "trials"), ITEM, ended)
    longest = Window.partitionBy("series_id").orderBy(F.desc("length"), "start_pos", "item")
    top = found.withColumn("rank", F.row_number().over(longest)).filter(F.col("rank") <= count)
    for end, pos in (("first", "start_pos"), ("last", "end_pos")):
        dated = p.select("series_id", F.col("pos").alias(pos), F.col("draw_id").alias(f"{end}_id"), F.col("draw_date").alias(f"{end}_date"))
        top = top.join(dated, ["series_id", pos])
    return top.select("series_id", "rank", "item", "first_id", "first_date", "last_id", "last_date", "length", "lasting")
