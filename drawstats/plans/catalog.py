"""Catalog of user-registered 0/1 series and the analyses exposed over it.

A registration stores a label and a packed 0/1 string.  The latest
registration of a label replaces earlier ones; strings that are empty or hold
any other character are rejected.  Exactly one accepted label is active: the
latest registered among those flagged active.  Choosing the series to study
is a ``WHERE label = ...`` on the views, never a write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.operators import packing as PK
from drawstats.operators import sequences as S
from drawstats.plans.frequency import clean_history
from drawstats.session import scratch_path
from drawstats.sources.tables import History

LABEL = ["label"]

#: Characters of a registered string that are split at a time.
PIECE = 4096


def registrations(spark: SparkSession, base: str) -> DataFrame:
    """Latest registration per label with its rejection reason and active flag."""
    latest = PK.latest_registrations(History(spark, base).packed_series)
    checked = latest.withColumn("reason", PK.rejection(F.col("bits"))).withColumn(
        "accepted", F.col("reason").isNull()
    )
    chosen = (
        checked.filter(F.col("accepted") & F.col("active"))
        .agg(F.max_by("label", F.struct("registered_at", "label")).alias("_chosen"))
    )
    return checked.crossJoin(chosen).withColumn(
        "active", F.coalesce(F.col("label") == F.col("_chosen"), F.lit(False))
    ).drop("_chosen")


def accepted_series(spark: SparkSession, base: str) -> DataFrame:
    return registrations(spark, base).filter("accepted").select("label", "bits")


def register_series(spark: SparkSession, base: str) -> DataFrame:
    """One catalog row per label: accepted, reason, length, head, tail, active."""
    reg = registrations(spark, base)
    shown = F.when(F.col("accepted"), F.col("bits"))
    return reg.select(
        "label", "accepted", "reason", *PK.describe(shown), "active"
    )


def unpack_trials(spark: SparkSession, base: str) -> DataFrame:
    """One trial row per position of every accepted series."""
    return PK.unpack(accepted_series(spark, base), LABEL)


def _waits(spark: SparkSession, base: str) -> DataFrame:
    return S.waits(PK.hit_positions(accepted_series(spark, base), LABEL), LABEL)


def registered_waits(spark: SparkSession, base: str) -> DataFrame:
    """Waiting times of every accepted registered series."""
    return _waits(spark, base).select("label", "ordinal", "end_pos", "wait")


def registered_block_waits(spark: SparkSession, base: str, orders=(2, 3)) -> DataFrame:
    """Waits to the r-th hit of every accepted registered series."""
    return S.block_waits(_waits(spark, base), LABEL, list(orders)).select(
        "label", F.col("r").cast("int").alias("r"), "ordinal", "end_pos", "wait"
    )


def registered_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of hits of every accepted registered series."""
    return S.streaks(_waits(spark, base), LABEL).select("label", "ordinal", "start_pos", "length")


def registered_waits_with_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each wait beside the streak ending at the same position."""
    w = _waits(spark, base)
    return S.waits_with_streaks(w, S.streaks(w, LABEL), LABEL).select(
        "label", "end_pos", "wait", "streak_start", "streak_length"
    )


def register_views(spark: SparkSession, base: str) -> None:
    """Expose the catalog and its analyses as named temporary views."""
    register_series(spark, base).createOrReplaceTempView("registered_series")
    registered_waits(spark, base).createOrReplaceTempView("registered_waits")
    registered_block_waits(spark, base).createOrReplaceTempView("registered_block_waits")
    registered_streaks(spark, base).createOrReplaceTempView("registered_streaks")
    registered_waits_with_streaks(spark, base).createOrReplaceTempView(
        "registered_waits_with_streaks"
    )


#: SQL table functions over the views: name, returned columns and the view they read.
TABLE_FUNCTIONS = {
    "waits_of": ("ordinal BIGINT, end_pos BIGINT, wait BIGINT", "registered_waits"),
    "block_waits_of": ("r INT, ordinal BIGINT, end_pos BIGINT, wait BIGINT", "registered_block_waits"),
    "streaks_of": ("ordinal BIGINT, start_pos BIGINT, length BIGINT", "registered_streaks"),
    "waits_with_streaks_of": (
        "end_pos BIGINT, wait BIGINT, streak_start BIGINT, streak_length BIGINT",
        "registered_waits_with_streaks",
    ),
}


def register_functions(spark: SparkSession, base: str) -> None:
    """Make the views and a table function on each, so SQL can ask for one label.

    For example ``SELECT * FROM waits_of('my series') WHERE wait > 5``.
    """
    register_views(spark, base)
    for name, (columns, view) in TABLE_FUNCTIONS.items():
        chosen = ", ".join(c.split()[0] for c in columns.split(", "))
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted STRING) RETURNS TABLE ({columns}) "
            f"RETURN SELECT {chosen} FROM {view} WHERE label = wanted"
        )


def check_tracked(tracked: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare registered series with the clean draws that they follow.

    Returns (tracking_id, series_id, item, compared, wrong, first_wrong, behind):
    draws with a character, those with the wrong one and the first of them, and the
    draws after the last character.
    """
    drawn = clean.select("series_id", "draw_id", "items", "winners_1")
    wrong = F.col("_c") != F.when(_followed(), "1").otherwise("0")
    # The short table of strings gives very many characters, so they must not be broadcast.
    compared = _characters(tracked).hint("merge").join(drawn, ["series_id", "draw_id"]).groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(wrong).alias("wrong"), F.min(F.when(wrong, F.col("draw_id"))).alias("first_wrong")
    )
    ends = tracked.select("tracking_id", "series_id", (F.col("first_draw_id") + F.length("bits")).alias("_end"))
    behind = drawn.select("series_id", "draw_id").join(ends, "series_id").filter("draw_id >= _end").groupBy("tracking_id").agg(F.count(F.lit(1)).alias("behind"))
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("compared", "wrong")]
    return (
        tracked.join(compared, "tracking_id", "left")
        .join(behind, "tracking_id", "left")
        .select("tracking_id", "series_id", "item", *counted, "first_wrong", F.coalesce("behind", F.lit(0)).alias("behind"))
    )


def _characters(tracked: DataFrame) -> DataFrame:
    """Every character ``_c`` of the registered strings with its draw id, split piece by piece."""
    followed = ["tracking_id", "series_id", "item"]
    pieces = F.regexp_extract_all("bits", F.lit(f"(?s).{{1,{PIECE}}}"), 0)
    split = tracked.select(*followed, "first_draw_id", F.posexplode(pieces).alias("_piece", "_text"))
    chars = split.select(*followed, (F.col("first_draw_id") + F.col("_piece") * PIECE).alias("_first"), F.posexplode(F.split("_text", "", -1)).alias("_i", "_c"))
    return chars.filter("_c <> ''").select(*followed, (F.col("_first") + F.col("_i")).alias("draw_id"), "_c")


def _followed() -> Column:
    """Whether a draw holds the followed ``item``, or has a top-tier winner if that is null."""
    return F.when(F.col("item").isNull(), F.coalesce(F.col("winners_1") > 0, F.lit(False))).otherwise(F.array_contains("items", F.col("item")))


def renew_tracked(tracked: DataFrame, clean: DataFrame) -> DataFrame:
    """``tracked`` with ``bits`` packed anew, from its first draw id to the latest clean draw."""
    drawn = clean.select("series_id", "draw_id", "items", "winners_1")
    latest = drawn.groupBy("series_id").agg(F.max("draw_id").alias("_m"))
    followed = tracked.select("tracking_id", "series_id", "item", "first_draw_id")
    hits = drawn.join(followed, "series_id").filter(_followed() & (F.col("draw_id") >= F.col("first_draw_id")))
    hits = hits.select("tracking_id", (F.col("draw_id") - F.col("first_draw_id") + 1).alias("pos"))
    length = F.greatest(F.coalesce(F.col("_m") - F.col("first_draw_id") + 1, F.lit(0)), F.lit(0))
    lengths = followed.join(latest, "series_id", "left").select("tracking_id", length.alias("length"))
    return tracked.drop("bits").join(PK.pack(hits, lengths, ["tracking_id"]), "tracking_id").select(tracked.columns)


def refresh_registered_series(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check every registered series against the stored draws, and write all of them renewed to ``out``.

    Without ``out`` the renewed table goes to a new folder under the checkpoint folder.
    """
    latest = Window.partitionBy("tracking_id").orderBy(F.desc("registered_at"), F.desc("bits"))
    tracked = History(spark, base).tracked_series.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").drop("_n")
    clean = clean_history(spark, base)
    renew_tracked(tracked, clean).write.parquet(out or scratch_path(spark, "renewed-series"))
    return check_tracked(tracked, clean)
