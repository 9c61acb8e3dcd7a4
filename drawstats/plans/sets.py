"""Jobs over a stored history folder: set encodings, value runs, carry-overs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.operators import frequency as FR
from drawstats.operators import sets as ST
from drawstats.plans.frequency import clean_history


def draw_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """One row per clean draw and drawn item."""
    return FR.occurrences(clean_history(spark, base))


def set_masks(spark: SparkSession, base: str) -> DataFrame:
    """Each clean draw's set as a bit mask, for universes of at most 63 items."""
    clean = clean_history(spark, base).filter(F.col("universe_size") <= ST.MAX_MASK_UNIVERSE)
    return clean.select("series_id", "draw_id", ST.set_mask("items").alias("mask"))


def indicator_strings(spark: SparkSession, base: str) -> DataFrame:
    """Each clean draw as a 0/1 string, item 1 first and item N first."""
    clean = clean_history(spark, base)
    low = ST.indicator(F.col("items"), F.col("universe_size"))
    return clean.select("series_id", "draw_id", low.alias("low_first")).withColumn(
        "high_first", F.reverse("low_first")
    )


def _with_runs(spark: SparkSession, base: str) -> DataFrame:
    return clean_history(spark, base).withColumn("_runs", ST.value_runs(F.col("items")))


def value_runs(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of adjacent item values inside each clean draw.

    Draws without a run are left out after the runs are laid out.  A plain ``inline`` would
    have Spark look for them first, and sort a draw's items again for every item it compares.
    """
    runs = _with_runs(spark, base).select("series_id", "draw_id", F.inline_outer("_runs"))
    return runs.filter("first_item IS NOT NULL").select("series_id", "draw_id", "first_item", "length")


def value_run_profile(spark: SparkSession, base: str) -> DataFrame:
    """Number of value runs per draw and their lengths as text."""
    r = _with_runs(spark, base)
    return r.select(
        "series_id",
        "draw_id",
        F.size("_runs").alias("runs"),
        F.array_join(ST.run_lengths(F.col("_runs")), " ").alias("lengths"),
    )


def value_run_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per series and width, the draws with a run of exactly that width."""
    r = _with_runs(spark, base)
    return ST.width_histogram(r, ST.run_lengths(F.col("_runs"))).select(
        "series_id", F.col("width").cast("int"), "draws"
    )


def value_run_histogram_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The width histogram ignoring runs that touch item 1 or item N."""
    r = _with_runs(spark, base)
    lengths = ST.legacy_run_lengths(F.col("_runs"), F.col("universe_size"))
    return ST.width_histogram(r, lengths).select("series_id", F.col("width").cast("int"), "draws")


def carryovers(spark: SparkSession, base: str) -> DataFrame:
    """Items present in both a clean draw and the draw numbered just before."""
    return ST.carryovers(clean_history(spark, base))


def carryover_counts(spark: SparkSession, base: str) -> DataFrame:
    return (
        ST.carryovers(clean_history(spark, base))
        .groupBy("series_id", "item")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def carryover_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Carry-overs per item, with the series mean over items that have any."""
    counts = carryover_counts(spark, base)
    per_series = Window.partitionBy("series_id")
    return counts.withColumn("mean_times", F.avg("times").over(per_series))


def carryover_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Draw pairs by overlap size, zero-filled over max(0, 2K-N)..K."""
    clean = clean_history(spark, base).filter(F.col("draw_size").isNotNull())
    pairs = ST.consecutive_pairs(clean).select("series_id", F.size("shared").alias("overlap"))
    counts = pairs.groupBy("series_id", "overlap").agg(F.count(F.lit(1)).alias("draws"))
    means = pairs.groupBy("series_id").agg(F.avg("overlap").alias("mean_overlap"))
    extent = FR.series_extent(clean)
    lowest = F.greatest(F.lit(0), 2 * F.col("draw_size") - F.col("universe_size"))
    grid = extent.select(
        "series_id", F.explode(F.sequence(lowest, F.col("draw_size"))).alias("overlap")
    )
    return (
        grid.join(counts, ["series_id", "overlap"], "left")
        .join(means, "series_id", "left")
        .select(
            "series_id",
            F.col("overlap").cast("int"),
            F.coalesce(F.col("draws"), F.lit(0)).cast("long").alias("draws"),
            "mean_overlap",
        )
    )


def repeated_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets drawn more than once within a series, with how often and when."""
    return ST.repeated_sets(clean_history(spark, base)).select(
        "series_id", "items", "times", "first_id", "last_id"
    )


def pair_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """How often every two items were drawn together, against what chance would give."""
    clean = clean_history(spark, base)
    pairs = F.flatten(
        F.transform("items", lambda a: F.transform(F.filter("items", lambda b: b > a), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    )
    keys = ["series_id", "item_a", "item_b"]
    seen = clean.select("series_id", "draw_id", F.inline(pairs)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("times"), F.max("draw_id").alias("last_id")
    )
    series = clean.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("d"), F.first("universe_size").cast("long").alias("n"), F.first("draw_size").cast("long").alias("k")
    )
    universe = series.withColumn("item_a", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).filter("item_a < n")
    universe = universe.withColumn("item_b", F.explode(F.sequence(F.col("item_a") + 1, F.col("n").cast("int"))))
    expected = F.expr("double(d) * k * (k - 1) / (double(n) * (n - 1))")
    times = F.coalesce("times", F.lit(0)).cast("long")
    return universe.join(seen, keys, "left").select(
        *keys, times.alias("times"), "last_id", expected.alias("expected"), (times / F.nullif(expected, F.lit(0.0))).alias("lift")
    )
