"""Waiting times, block waits and streaks of Bernoulli series.

A series of trials is stored sparsely as its hits: (keys, pos), where ``pos``
numbers the trials 1, 2, ... .  Waits count trials from one hit to the next
(the first wait is the first hit's position, trailing misses give nothing);
streaks are maximal runs of consecutive hit positions.  ``pos`` is the dense
ordinal of a draw in its series, while reports carry the true draw id, so
missing draw ids never shift a wait.

Predecessors and ordinals come from :mod:`drawstats.operators.ordinals`, so
no window ever spans a whole series; streaks are the gaps-and-islands
grouping on ``pos - ordinal``, an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.operators.ordinals import DEFAULT_BLOCK, link_rows, number_rows


def with_positions(clean: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Number each series' clean draws 1, 2, ... by ascending draw_id."""
    return number_rows(clean, ["series_id"], "draw_id", out="pos", block=block)


def item_hits(positioned: DataFrame) -> DataFrame:
    """Hits of every item: (series_id, item, pos, draw_id), with N and K."""
    return positioned.select(
        "series_id", "pos", "draw_id", "universe_size", "draw_size", F.explode("items").alias("item")
    )


def waits(hits: DataFrame, keys: Sequence[str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """(keys, ordinal, end_pos, wait, ...) for every hit, in order."""
    linked = link_rows(hits, keys, "pos", ordinal="ordinal", prev="_prev", block=block)
    return linked.withColumn("end_pos", F.col("pos")).withColumn(
        "wait", F.col("pos") - F.col("_prev")
    ).drop("_prev")


def _block_end(r: int, wait: Column) -> Column:
    """The block of ``r`` waits that ends at a hit, or null at the hits between."""
    block = F.struct(F.lit(int(r)).alias("r"), (F.col("ordinal") / r).cast("long").alias("ordinal"), "end_pos", wait.alias("wait"))
    return F.when(F.col("ordinal") % r == 0, block)


def block_waits(
    waits_df: DataFrame, keys: Sequence[str], orders: Sequence[int], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Waits to the r-th hit: sums of non-overlapping blocks of r waits.

    Block j ends at hit j*r, so its wait is the distance to the r-th hit before
    it, or to the start for the first; an incomplete last block is dropped.  Waits
    that bring these distances in columns ``wait_r`` are only laid out.  Else hits
    are taken in runs of ``block``, and only the last ones of a run are also sent
    to the next, which looks back at them.
    """
    keys, most = list(keys), max(orders)
    if all(f"wait_{r}" in waits_df.columns for r in orders):
        ends = [_block_end(r, F.col(f"wait_{r}")) for r in orders]
        return waits_df.select(*keys, F.inline(F.array(*ends))).filter("r is not null")
    run = [F.floor((F.col("ordinal") - 1 + ahead) / F.lit(block)).cast("long") for ahead in (0, most)]
    hits = waits_df.select(*keys, "ordinal", "end_pos", run[0].alias("_own"), F.explode(F.sequence(*run)).alias("_run"))
    w = Window.partitionBy(*keys, "_run").orderBy("ordinal")
    ends = [_block_end(r, F.col("end_pos") - F.coalesce(F.lag("end_pos", int(r)).over(w), F.lit(0))) for r in orders]
    found = hits.select(*keys, "_own", "_run", F.array(*ends).alias("_ends")).filter("_own = _run")
    # Hits that end no block of an order are dropped after the array is laid out, which is compiled, unlike a filter on arrays.
    return found.select(*keys, F.inline("_ends")).filter("r is not null")


def streaks(
    waits_df: DataFrame, keys: Sequence[str], block: int = DEFAULT_BLOCK, extra: dict | None = None
) -> DataFrame:
    """Maximal runs of consecutive hit positions: (keys, ordinal, start_pos, length).

    Consecutive hits share ``pos - ordinal``.  ``extra`` maps output names to
    aggregate columns computed over each streak's hits.
    """
    keys = list(keys)
    island = (F.col("pos") - F.col("ordinal")).alias("_island")
    aggs = [F.min("pos").alias("start_pos"), F.count(F.lit(1)).alias("length")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    runs = waits_df.groupBy(*keys, island).agg(*aggs).drop("_island")
    return number_rows(runs, keys, "start_pos", out="ordinal", block=block)


def waits_with_streaks(waits_df: DataFrame, streaks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each wait beside the streak ending at the same position, else nulls."""
    ends = streaks_df.select(
        *keys,
        (F.col("start_pos") + F.col("length") - 1).alias("end_pos"),
        F.col("start_pos").alias("streak_start"),
        F.col("length").alias("streak_length"),
    )
    return waits_df.join(ends, [*keys, "end_pos"], "left")


def wait_summary(waits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hits, last hit, rate and the max, mean and sample deviation of waits."""
    return (
        waits_df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.max("end_pos").alias("last_pos"),
            F.max("wait").alias("max_wait"),
            F.avg("wait").alias("mean_wait"),
            F.stddev_samp("wait").alias("sd_wait"),
        )
        .withColumn("rate", F.col("hits") / F.col("last_pos"))
    )


def record_latency(waits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Longest completed absence: the largest wait minus one."""
    return waits_df.groupBy(*keys).agg((F.max("wait") - 1).alias("record"))


def streak_summary(streaks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation and maximum of streak lengths."""
    return streaks_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("streaks"),
        F.avg("length").alias("mean_length"),
        F.stddev_samp("length").alias("sd_length"),
        F.max("length").alias("max_length"),
        F.count_if(F.col("length") > 1).alias("multi"),
    )


def award_trials(positioned: DataFrame) -> DataFrame:
    """One trial per clean draw: a hit when it had a top-tier winner."""
    return positioned.withColumn("hit", F.coalesce(F.col("winners_1"), F.lit(0)) > 0)


def absences(waits_df: DataFrame, trials: DataFrame, keys: Sequence[str], ended: DataFrame | None = None) -> DataFrame:
    """Maximal runs of misses: (keys, start_pos, end_pos, length, lasting).

    ``trials`` has (keys, trials), the number of trials of every series, so those
    without a hit are one absence.  ``lasting`` marks a run up to the last trial.
    ``ended`` has the waits whose runs are wanted, if not those of all.
    """
    keys = list(keys)
    over = (waits_df if ended is None else ended).filter("wait > 1").select(
        *keys, (F.col("end_pos") - F.col("wait") + 1).alias("start_pos"), (F.col("end_pos") - 1).alias("end_pos"), F.lit(False).alias("lasting")
    )
    last_hit = waits_df.groupBy(*keys).agg(F.max("end_pos").alias("_last"))
    since = trials.join(last_hit, keys, "left").select(
        *keys, (F.coalesce("_last", F.lit(0)) + 1).alias("start_pos"), F.col("trials").alias("end_pos"), F.lit(True).alias("lasting")
    )
    return over.unionByName(since.filter("start_pos <= end_pos")).withColumn("length", F.col("end_pos") - F.col("start_pos") + 1)
