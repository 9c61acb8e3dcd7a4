"""Data-quality audits of a stored history.

Gap audits work from the sorted distinct ids of each series through the
blocked predecessor helper, so a long series is never one task, and only the
gaps themselves are expanded into ids.  Freshness is an as-of lookup done by
bucketing time into days: each run sees the best draw landed on earlier days
through a running maximum over one row per day, and the best one landed
earlier on its own day through one over that day's landing times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawstats.operators.clean import KEY
from drawstats.operators.ordinals import DEFAULT_BLOCK, expand_range, link_rows


def id_gaps(draws: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of missing ids in 1..M: (series_id, first_id, last_id, ids)."""
    ids = draws.select(*KEY).distinct()
    linked = link_rows(ids, ["series_id"], "draw_id", ordinal=None, prev="_prev", block=block)
    gaps = linked.filter(F.col("draw_id") - F.col("_prev") > 1)
    return gaps.select(
        "series_id",
        (F.col("_prev") + 1).alias("first_id"),
        (F.col("draw_id") - 1).alias("last_id"),
        (F.col("draw_id") - F.col("_prev") - 1).alias("ids"),
    )


def missing_ids(draws: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every missing id in 1..M of each series."""
    gaps = id_gaps(draws, block)
    return expand_range(gaps, F.col("first_id"), F.col("last_id"), "draw_id").select("series_id", "draw_id")


def orphans(child: DataFrame, draws: DataFrame, name: str) -> DataFrame:
    """Keys of ``child`` with no draws row at all, with their row counts."""
    parents = draws.select(*KEY).distinct()
    return (
        child.join(parents, KEY, "left_anti")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("child"), *KEY, "rows")
    )


def expected_date(runs: DataFrame, series: DataFrame) -> DataFrame:
    """The latest scheduled draw date at each run's time.

    A date counts when its ISO weekday is scheduled, and the run's own date
    counts only at or after the draw time; a series without a draw time
    draws all day, so its expected date is the run's date.
    """
    joined = runs.join(series.select("series_id", "draw_weekdays", "draw_time"), "series_id")
    days = F.transform(
        F.split(F.regexp_replace("draw_weekdays", r"\s", ""), ","), lambda d: d.try_cast("int")
    )
    run_day = F.to_date("run_at")
    after_time = F.date_format("run_at", "HH:mm") >= F.col("draw_time")
    candidates = F.filter(
        F.sequence(F.lit(0), F.lit(7)),
        lambda off: F.array_contains(days, F.weekday(F.date_sub(run_day, off)) + 1)
        & ((off > 0) | after_time),
    )
    expected = F.when(F.col("draw_time").isNull(), run_day).otherwise(
        F.date_sub(run_day, F.try_element_at(candidates, F.lit(1)))
    )
    return joined.withColumn("expected_date", expected)


def stored_as_of(runs: DataFrame, clean: DataFrame) -> DataFrame:
    """Per run, the date of the largest-id clean draw landed by ``run_at``."""
    # A record with no landing time cannot be shown to have landed by a run.
    landed = clean.filter(F.col("landed_at").isNotNull()).select(
        "series_id",
        F.col("landed_at").alias("_t"),
        F.struct("draw_id", "draw_date").alias("_best"),
    ).withColumn("_day", F.to_date("_t"))
    # Draws land in batches, so there are far fewer landing times than draws.
    per_time = landed.groupBy("series_id", "_day", "_t").agg(F.max("_best").alias("_best"))
    per_day = per_time.groupBy("series_id", "_day").agg(F.max("_best").alias("_best"))
    run_days = runs.select("series_id", F.to_date("run_at").alias("_day")).distinct()
    timeline = per_day.unionByName(
        run_days.withColumn("_best", F.lit(None).cast(per_day.schema["_best"].dataType))
    )
    before = Window.partitionBy("series_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        timeline.groupBy("series_id", "_day")
        .agg(F.max("_best").alias("_best"))
        .withColumn("_earlier", F.max("_best").over(before))
        .select("series_id", "_day", "_earlier")
    )
    keyed = runs.withColumn("_day", F.to_date("run_at"))
    moments = keyed.select("series_id", "_day", F.col("run_at").alias("_t"), "run_id").unionByName(
        per_time, allowMissingColumns=True
    )
    # The default frame takes in all rows of the same moment.
    so_far = Window.partitionBy("series_id", "_day").orderBy("_t")
    same_day = moments.withColumn("_today", F.max("_best").over(so_far)).filter("run_id IS NOT NULL").select("run_id", "_today")
    out = keyed.join(prefix, ["series_id", "_day"], "left").join(same_day, "run_id", "left")
    best = F.greatest("_earlier", "_today")
    return out.withColumn("stored_date", best["draw_date"]).drop("_day", "_earlier", "_today")


def history_at(runs: DataFrame, clean: DataFrame, draws: DataFrame) -> DataFrame:
    """What was missing or later corrected at each of ``runs`` (run_id, series_id, run_at).

    A draw is due from the day after its date, is late until its first record
    lands, and is to be corrected from then until its current one lands.  These
    spans meet the runs day by day, so only runs inside a span are ever paired with it.
    """
    first = draws.groupBy("series_id", "draw_id").agg(F.min("landed_at").alias("_first"))
    due_from = F.date_add("draw_date", 1).cast("timestamp_ntz")
    landed = clean.select("series_id", "draw_id", "draw_date", "landed_at").join(first, ["series_id", "draw_id"]).filter("_first IS NOT NULL")
    span = lambda late, start, end: F.struct(F.lit(late).alias("late"), start.alias("start"), end.alias("end"))
    spans = landed.select(
        "series_id", "draw_id", F.inline(F.array(span(True, due_from, F.col("_first")), span(False, F.greatest(due_from, "_first"), F.col("landed_at"))))
    ).filter("start < end")
    days = spans.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    runs = runs.select("run_id", "series_id", "run_at", F.to_date("run_at").alias("day")).distinct()
    open_spans = runs.join(days, ["series_id", "day"]).filter("start <= run_at AND run_at < end").groupBy("run_id", "series_id", "run_at").agg(
        F.count_if("late").alias("late"), F.min(F.when(F.col("late"), F.col("draw_id"))).alias("first_late"), F.count_if(~F.col("late")).alias("corrected")
    )
    # Draws of each day, with the days of runs among them; a window row is a day, not a draw.
    dated = landed.groupBy("series_id", F.col("draw_date").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    dated = dated.unionByName(runs.select("series_id", "day", F.lit(0).cast("long").alias("_n"))).groupBy("series_id", "day").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("series_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    due = dated.filter("day IS NOT NULL").select("series_id", "day", F.sum("_n").over(earlier).alias("due"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        runs.join(due, ["series_id", "day"], "left")
        .join(open_spans, ["run_id", "series_id", "run_at"], "left")
        .select("run_id", "series_id", zero("due"), zero("late"), "first_late", zero("corrected"))
    )
