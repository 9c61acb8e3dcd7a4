"""Jobs over a stored history folder: frequency and recency.

Each job takes a Spark session and the folder holding the history tables and
returns a DataFrame with the job's documented columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.operators import clean as C
from drawstats.operators import frequency as FR
from drawstats.operators import replay
from drawstats.session import pinned
from drawstats.sources.tables import History


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """The clean draws of a history folder, shared by a job's branches when enabled.

    Most jobs read the clean history in several branches (per-series extents,
    per-item counts, block summaries); sharing it runs the deduplication
    shuffle once instead of once per branch.
    """
    h = History(spark, base)
    return pinned(C.clean_draws(h.draws, h.series))


#: Tasks for each part in which the draws are read: a part is too much for a task that sorts its draws.
TASKS_PER_PART = 8


def clean_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The clean draws in whole blocks of draw ids, as :mod:`drawstats.operators.replay` takes them.

    The number of tasks follows the size of the table, so a task's share does not grow with it.
    """
    h = History(spark, base)
    tasks = TASKS_PER_PART * h.draws.rdd.getNumPartitions()
    return pinned(C.clean_draws(C.in_blocks(h.draws, replay.BLOCK, tasks), h.series))


def item_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per series and item: frequency, latency, atypical flag and expectations."""
    stats = FR.item_stats(clean_history(spark, base))
    return stats.select(
        "series_id",
        "item",
        "frequency",
        "latency",
        "atypical",
        "expected_frequency",
        "expected_latency",
    )


def item_stats_as_of(spark: SparkSession, base: str, back: int = 100) -> DataFrame:
    """Item statistics as they stood ``back`` draw ids before the latest draw."""
    clean = clean_history(spark, base)
    stats = FR.stats_as_of(clean, FR.as_of_back(clean, back))
    return stats.select("series_id", "as_of", "item", "frequency", "latency", "atypical")


def item_status(spark: SparkSession, base: str) -> DataFrame:
    """Each item as 'atypical', 'repeat', 'drawn' or 'none'."""
    clean = clean_history(spark, base)
    return FR.item_status(clean, FR.item_stats(clean)).select("series_id", "item", "status")


def latency_rank(spark: SparkSession, base: str) -> DataFrame:
    """Items ranked by current latency, freshest first."""
    stats = FR.item_stats(clean_history(spark, base))
    return FR.latency_rank(stats).select("series_id", "item", "latency", "rank")


def item_timeline(spark: SparkSession, base: str, count: int = 100) -> DataFrame:
    """Item statistics at every clean draw of the last ``count`` draw ids."""
    clean = clean_history(spark, base)
    tl = FR.timeline(clean, FR.last_ids(clean, count))
    return tl.select("series_id", "as_of", "item", "frequency", "latency", "atypical")


#: Draw ids per row of the stored running totals.
TOTALS_BLOCK = 1000


def write_running_totals(spark: SparkSession, base: str, target: str, block: int = TOTALS_BLOCK) -> None:
    """Store what every series had drawn before each block of draws, for :func:`item_stats_at`."""
    FR.running_totals(clean_history(spark, base), block).write.partitionBy("series_id").parquet(target)


def item_stats_at(spark: SparkSession, base: str, totals: str, at: DataFrame, block: int = TOTALS_BLOCK) -> DataFrame:
    """Item statistics as they stood at each ``(series_id, as_of)`` of ``at``, earlier history not read again.

    ``totals`` is the folder that :func:`write_running_totals` wrote.  Of the draws, only
    those of the asked blocks are deduplicated and counted.
    """
    h = History(spark, base)
    asked = at.select("series_id", F.floor(F.col("as_of") / block).alias("_block")).distinct()
    near = h.draws.withColumn("_block", F.floor(F.col("draw_id") / block)).join(asked, ["series_id", "_block"], "left_semi")
    stored = spark.read.schema(TOTALS).parquet(totals)
    stats = FR.stats_from_totals(stored, C.clean_draws(near, h.series), at.select("series_id", "as_of"), block)
    return stats.select("series_id", "as_of", "item", "frequency", "latency", "atypical")


def peak_latency(spark: SparkSession, base: str, count: int = 100) -> DataFrame:
    """Running maximum of latency from the first draw of the range."""
    clean = clean_history(spark, base)
    tl = FR.timeline(clean, FR.last_ids(clean, count))
    return tl.select("series_id", "as_of", "item", "peak_latency")


def history_replay(spark: SparkSession, base: str, count: int = 100) -> DataFrame:
    """Timeline, peak latency and the draw's rollover flag in one table."""
    clean = clean_history(spark, base)
    tl = FR.timeline(clean, FR.last_ids(clean, count))
    return tl.select(*REPLAY_COLUMNS, _rollover())


TOTALS = (
    "series_id long, block long, universe_size int, draw_size int, "
    "totals array<struct<item: int, frequency: long, last_seen: long>>"
)
REPLAY_COLUMNS = ["series_id", "as_of", "item", "frequency", "latency", "atypical", "peak_latency"]


def _rollover() -> Column:
    return (F.coalesce(F.col("winners_1"), F.lit(0)) <= 0).alias("rollover")


#: First and last draw of each requested range; no last draw means the latest.
REPLAY_RANGES = {"from": (1000, None), "between": (260, 201)}


def replay_draw_range(spark: SparkSession, base: str, ranges: dict[str, tuple[int, int | None]] = REPLAY_RANGES) -> DataFrame:
    """The replay over each requested range of draw ids instead of the latest ones."""
    clean = clean_history(spark, base)
    spans = list(ranges.values())
    tl = FR.timeline(clean, FR.ids_between(clean, spans), FR.ids_before(clean, spans))
    request = F.get(F.array(*map(F.lit, ranges)), "request")  # a name is longer to pass on than its place
    return tl.select(request.alias("request"), *REPLAY_COLUMNS, _rollover())


def write_draw_range_replay(
    spark: SparkSession, base: str, target: str, ranges: dict[str, tuple[int, int | None]] = REPLAY_RANGES
) -> None:
    """Write the replay of the requested ranges to a new table, partitioned by request and series."""
    replay_draw_range(spark, base, ranges).write.partitionBy("request", "series_id").parquet(target)


def item_stats_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Which products each store sells in each type of basket, how often, and how long ago."""
    baskets = History(spark, base).baskets.dropDuplicates(["basket_id"])
    stats = FR.stats_by_key(baskets, ["store_id", "basket_type"], "basket_no", "items")
    return stats.select("store_id", "basket_type", "item", "frequency", "last_seen", "latency")


def write_history_replay(spark: SparkSession, base: str, target: str, count: int = 100) -> None:
    """Write the replay table, partitioned by series, for the animation."""
    history_replay(spark, base, count).write.mode("overwrite").partitionBy("series_id").parquet(
        target
    )


def atypical_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Whether items that were rarer and staler than expected came up more often in the next draw."""
    return FR.backtest(clean_blocks(spark, base))
