"""Jobs over a stored history folder: ranges, awards, summaries, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.operators import frequency as FR
from drawstats.operators import packing as PK
from drawstats.operators import sequences as S
from drawstats.operators.ordinals import running
from drawstats.plans.frequency import clean_history
from drawstats.plans.sequences import positioned_history


def awarded():
    """A top-tier winner: winners_1 above 0, a null counting as none."""
    return F.coalesce(F.col("winners_1"), F.lit(0)) > 0


def select_draw_range(spark: SparkSession, base: str, count: int = 100) -> DataFrame:
    """Clean draws among the last ``count`` draw ids of each series."""
    return FR.last_ids(clean_history(spark, base), count).select("series_id", "draw_id", "draw_date")


def award_status(spark: SparkSession, base: str) -> DataFrame:
    """Each clean draw flagged as awarded or as a rollover."""
    return clean_history(spark, base).select(
        "series_id", "draw_id", awarded().alias("awarded"), (~awarded()).alias("rollover")
    )


def recent_awards(spark: SparkSession, base: str, count: int = 12) -> DataFrame:
    """Award flags of the clean draws among the last ``count`` draw ids."""
    return FR.last_ids(clean_history(spark, base), count).select(
        "series_id", "draw_id", awarded().alias("awarded")
    )


def latest_draw(spark: SparkSession, base: str) -> DataFrame:
    """The newest clean draw of each series, by id and by date."""
    clean = clean_history(spark, base)
    agg = clean.groupBy("series_id").agg(
        F.max_by(F.struct("draw_id", "draw_date", "items"), F.col("draw_id")).alias("d"),
        F.max_by(F.col("draw_id"), F.struct("draw_date", "draw_id")).alias("by_date_id"),
    )
    return agg.select("series_id", "d.draw_id", "d.draw_date", "d.items", "by_date_id")


def history_summary(spark: SparkSession, base: str, after: int = 0) -> DataFrame:
    """Per series: clean draws, latest id, top-tier winners and awards after an id."""
    clean = clean_history(spark, base)
    later = F.col("draw_id") > after
    return clean.groupBy("series_id").agg(
        F.count_distinct("draw_id").alias("draws"),
        F.max("draw_id").alias("latest_id"),
        F.coalesce(F.sum(F.when(later, F.coalesce(F.col("winners_1"), F.lit(0)))), F.lit(0))
        .cast("long")
        .alias("top_winners"),
        F.count_if(later & awarded()).alias("awarded"),
    )


def award_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Award rate by the latest id and by the last award's position."""
    p = positioned_history(spark, base)
    agg = p.groupBy("series_id").agg(
        F.count_if(awarded()).alias("hits"),
        F.max("draw_id").alias("_m"),
        F.max(F.when(awarded(), F.col("pos"))).alias("last_hit_pos"),
    )
    return agg.select(
        "series_id",
        "hits",
        (F.col("hits") / F.col("_m")).alias("rate_by_latest"),
        "last_hit_pos",
        (F.col("hits") / F.col("last_hit_pos")).alias("rate_by_last_hit"),
    )


def pack_trials(spark: SparkSession, base: str) -> DataFrame:
    """Each item's trial series as one 0/1 string in draw order."""
    p = positioned_history(spark, base)
    hits = S.item_hits(p).select("series_id", "item", "pos")
    extent = p.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("length"), F.max("universe_size").alias("universe_size")
    )
    lengths = FR.universe(extent).select("series_id", "item", "length")
    packed = PK.pack(hits, lengths, ["series_id", "item"])
    return packed.select("series_id", "item", "bits", *PK.describe(F.col("bits")))


def yearly_prize_balance(spark: SparkSession, base: str) -> DataFrame:
    """Revenue taken and prizes paid per series and calendar year, exact to the cent."""
    money = [
        F.coalesce(F.col(f"winners_{t}").cast("decimal(19,0)") * F.col(f"payout_{t}"), F.lit(0).cast("decimal(38,2)"))
        for t in range(1, 6)
    ]
    sums = clean_history(spark, base).groupBy("series_id", F.year("draw_date").alias("year")).agg(
        F.count(F.lit(1)).alias("draws"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        *[F.sum(m).cast("decimal(38,2)").alias(f"_tier_{t}") for t, m in enumerate(money, 1)],
    )
    prizes = sum((F.col(f"_tier_{t}") for t in range(2, 6)), F.col("_tier_1")).cast("decimal(38,2)")
    share = prizes.cast("double") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0))
    return sums.select(
        "series_id", "year", "draws", "revenue", prizes.alias("prizes"), F.col("_tier_1").alias("top_prizes"), share.alias("paid_share")
    )


def sales_by_rollovers(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and award rate per series by the number of draws since the last award.

    A draw right after an award has no rollovers; before the first award all
    earlier draws count.
    """
    last_award = {"_award": ("max", F.when(awarded(), F.col("pos")))}
    p = running(positioned_history(spark, base), ["series_id"], "pos", last_award, inclusive=False)
    rollovers = F.col("pos") - 1 - F.coalesce("_award", F.lit(0))
    sums = p.groupBy("series_id", rollovers.alias("rollovers")).agg(
        F.count(F.lit(1)).alias("draws"),
        F.count_if(awarded()).alias("awards"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count("revenue").alias("_known"),
    )
    mean = F.col("revenue").cast("double") / F.nullif(F.col("_known"), F.lit(0))
    return sums.select(
        "series_id", "rollovers", "draws", "awards", (F.col("awards") / F.col("draws")).alias("award_rate"), "revenue", mean.alias("mean_revenue")
    )
