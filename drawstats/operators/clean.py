"""The clean history: one current, valid record per (series_id, draw_id).

A draw can land several times: exact copies when a batch is loaded twice, and
corrections landed later in another batch.  The current record of a key is the
one landed last (a null ``landed_at`` counts as earliest), then the one of the
largest batch.  That record is kept only if it passes the integrity rules of
its series; a failing current record removes the draw, it never falls back to
an older version.

Deduplication ranks the records of each (series_id, draw_id).  Every task drops
all but its latest record of a draw before the shuffle, and no group can grow
beyond the number of versions of one draw.  Jobs that go on to work on blocks of
consecutive draws have them dealt out by block first, so both share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.sources.tables import DRAWS

KEY = ["series_id", "draw_id"]

#: Column with the number of a draw's block.
BLOCK = "_blk"

# Integrity rules in the order they are reported; the first failing one is
# the record's reason.
REASONS = [
    "superseded",
    "null_items",
    "null_item",
    "out_of_range",
    "repeated_item",
    "wrong_size",
    "null_date",
]


def _earliest():
    """A timestamp before any landing, standing in for a null landed_at."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def landing_order() -> Column:
    """Sort key of a record's version: landed_at (nulls earliest), batch_id."""
    return F.struct(F.coalesce(F.col("landed_at"), _earliest()).alias("t"), F.col("batch_id").alias("b"))


def current_records(draws: DataFrame) -> DataFrame:
    """The latest-landed record of every (series_id, draw_id).

    Each task keeps only its latest record of a draw before the shuffle, and columns
    that a job does not use are never read.
    """
    block = [c for c in (BLOCK,) if c in draws.columns]  # named first, so that draws dealt out by block stay where they are
    latest = Window.partitionBy("series_id", *block, "draw_id").orderBy(landing_order().desc())
    ranked = draws.withColumn("_version", F.row_number().over(latest)).filter("_version = 1")
    return ranked.select([c for c in [*DRAWS.fieldNames(), *block] if c in draws.columns])


def in_blocks(draws: DataFrame, size: int, tasks: int | None = None) -> DataFrame:
    """Number the blocks of ``size`` consecutive draw ids, and deal them out whole to ``tasks`` tasks, if given."""
    blocks = draws.withColumn(BLOCK, F.floor(F.col("draw_id") / size).cast("long"))
    return blocks if tasks is None else blocks.repartition(tasks, "series_id", BLOCK)


def rule_failure(universe: Column, size: Column) -> Column:
    """First failing integrity rule of a record, or null when it is valid.

    Expects ``items`` and ``draw_date`` columns; ``universe`` is N and
    ``size`` is K (null when draws may hold any number of items).
    """
    items = F.col("items")
    return (
        F.when(items.isNull(), F.lit("null_items"))
        .when(F.exists(items, lambda x: x.isNull()), F.lit("null_item"))
        .when(
            F.exists(items, lambda x: (x < 1) | (x > universe)) | universe.isNull(),
            F.lit("out_of_range"),
        )
        .when(F.size(F.array_distinct(items)) != F.size(items), F.lit("repeated_item"))
        .when(size.isNotNull() & (F.size(items) != size), F.lit("wrong_size"))
        .when(F.col("draw_date").isNull(), F.lit("null_date"))
    )


def with_series(df: DataFrame, series: DataFrame, how: str = "inner") -> DataFrame:
    """Attach N and K of each row's series.

    ``series`` has one row per series; the join strategy is left to the
    optimizer, which broadcasts it only when its measured size is below the
    broadcast threshold.
    """
    return df.join(
        series.select("series_id", "universe_size", "draw_size"), "series_id", how
    )


def clean_draws(draws: DataFrame, series: DataFrame) -> DataFrame:
    """Current, valid draws with items in ascending order, plus N and K."""
    current = with_series(current_records(draws), series)
    ok = rule_failure(F.col("universe_size"), F.col("draw_size")).isNull()
    return current.filter(ok).withColumn("items", F.sort_array("items"))


def record_reasons(draws: DataFrame, series: DataFrame) -> DataFrame:
    """Every distinct stored record with its first failing rule, or null.

    Exact copies count once.  Records of an unlisted series are out of range.  A record is 'superseded' when another record of
    the same key landed later.  Versions of one key are few, so the window
    over (series_id, draw_id) is bounded whatever the size of a series.
    """
    distinct = draws.dropDuplicates()
    w = Window.partitionBy(*KEY).orderBy(landing_order().desc())
    ranked = with_series(distinct, series, "left").withColumn("_rank", F.rank().over(w))
    reason = F.when(F.col("_rank") > 1, F.lit("superseded")).otherwise(
        rule_failure(F.col("universe_size"), F.col("draw_size"))
    )
    return ranked.withColumn("reason", reason).drop("_rank")
