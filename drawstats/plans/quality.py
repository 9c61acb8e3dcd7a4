"""Jobs over a stored history folder: validation and data-quality audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.operators import clean as C
from drawstats.operators import quality as Q
from drawstats.plans.frequency import clean_history
from drawstats.plans.ingest import VALUE_COLUMNS, parsed_pages
from drawstats.sources import store as ST
from drawstats.sources.tables import History


def validate_draws(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct stored record with its first failing rule, or null."""
    h = History(spark, base)
    return C.record_reasons(h.draws, h.series).select("series_id", "draw_id", "batch_id", "reason")


def run_validate_draws(spark: SparkSession, base: str, target: str) -> None:
    """Write the valid records to a clean store and the rest to a quarantine store."""
    h = History(spark, base)
    checked = C.record_reasons(h.draws, h.series).drop("universe_size", "draw_size")
    checked = checked.checkpoint(eager=True)
    ST.write_table(checked.filter(F.col("reason").isNull()).drop("reason"), target, "draws")
    ST.write_table(checked.filter(F.col("reason").isNotNull()), target, "quarantine")


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per series and reason, the quarantined distinct records and extra copies."""
    h = History(spark, base)
    reasons = C.record_reasons(h.draws, h.series).filter(F.col("reason").isNotNull())
    per_reason = reasons.groupBy("series_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
    all_rows = h.draws.groupBy("series_id").agg(F.count(F.lit(1)).alias("_all"))
    distinct_rows = h.draws.dropDuplicates().groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    copies = all_rows.join(distinct_rows, "series_id").select(
        "series_id", (F.col("_all") - F.col("_distinct")).alias("copies")
    )
    return per_reason.join(copies, "series_id", "left").select(
        "series_id", "reason", "rows", F.coalesce("copies", F.lit(0)).cast("long").alias("copies")
    )


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Winner places and deletion requests whose draw is not stored at all."""
    h = History(spark, base)
    return Q.orphans(h.winners, h.draws, "winners").unionByName(
        Q.orphans(h.deletion_requests, h.draws, "deletion_requests")
    )


def missing_draw_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every id between 1 and the latest stored id with no stored row."""
    return Q.missing_ids(History(spark, base).draws)


def missing_draw_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The missing ids as maximal ranges."""
    return Q.id_gaps(History(spark, base).draws)


def expected_draw_date(spark: SparkSession, base: str) -> DataFrame:
    """At each refresh run, the date a draw should exist by, against the stored one."""
    h = History(spark, base)
    runs = Q.expected_date(h.refresh_runs, h.series)
    clean = C.clean_draws(h.draws, h.series)
    out = Q.stored_as_of(runs, clean)
    return out.select(
        "run_id", "series_id", "expected_date", "stored_date",
        F.datediff("expected_date", "stored_date").alias("lag_days"),
    )


def _winner_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per clean draw, its published ``winners`` and its stored ``places``."""
    h = History(spark, base)
    places = h.winners.groupBy(*C.KEY).agg(F.count(F.lit(1)).alias("places"))
    return C.clean_draws(h.draws, h.series).join(places, C.KEY, "left").select(
        *C.KEY, F.coalesce("winners_1", F.lit(0)).alias("winners"), F.coalesce("places", F.lit(0)).alias("places")
    )


def reconcile_winner_counts(spark: SparkSession, base: str) -> DataFrame:
    """Whether every draw has as many stored winner places as published winners."""
    lost = F.col("winners") - F.col("places")
    return _winner_counts(spark, base).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("draws"),
        F.sum("winners").alias("winners"),
        F.sum("places").alias("places"),
        F.count_if(lost > 0).alias("short_draws"),
        F.sum(F.greatest(lost, F.lit(0))).alias("lost_places"),
        F.count_if(lost < 0).alias("surplus_draws"),
        F.sum(F.greatest(-lost, F.lit(0))).alias("extra_places"),
    )


def write_winner_count_differences(spark: SparkSession, base: str, target: str) -> None:
    """Write the draws whose places and winners differ in number to a new table."""
    _winner_counts(spark, base).filter("winners <> places").write.parquet(target)


def reconcile_pages_with_store(spark: SparkSession, base: str) -> DataFrame:
    """Every field of every draw on which the latest page and the store disagree."""
    fields = [c for c in VALUE_COLUMNS if c not in C.KEY]

    def text(column: str) -> Column:
        if column == "items":
            return F.array_join(F.transform(F.array_sort(column), lambda x: x.cast("string")), " ", "null")
        return F.col(column).cast("string")

    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.select(*C.KEY, F.struct(*[text(c).alias(c) for c in fields]).alias(name))

    newest = F.struct("fetched_at", "page_id", "row_no")
    published = parsed_pages(spark, base).filter("draw_id IS NOT NULL").groupBy(*C.KEY).agg(
        F.max_by(F.struct(*fields), newest).alias("r")
    )
    published = published.select(*C.KEY, "r.*")
    both = texts(C.current_records(History(spark, base).draws), "s").join(texts(published, "p"), C.KEY)
    pairs = [F.struct(F.lit(c).alias("field"), F.col(f"s.{c}").alias("stored"), F.col(f"p.{c}").alias("published")) for c in fields]
    return both.select(*C.KEY, F.inline(F.array(*pairs))).filter(~F.col("stored").eqNullSafe(F.col("published")))


def history_at_runs(spark: SparkSession, base: str) -> DataFrame:
    """How many due draws each refresh run could not see yet, or saw in a form corrected since."""
    h = History(spark, base)
    return Q.history_at(h.refresh_runs, clean_history(spark, base), h.draws)
