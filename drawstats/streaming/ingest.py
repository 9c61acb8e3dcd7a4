"""Continuous ingest of landed delimited draw files.

Landed files (rows of file_name, line_no, line) stream in from a landing
folder.  Each micro-batch is parsed and validated by the same rules as the
batch load, and its valid draw versions above the stored high-water mark are
written to ``candidates/batch=<epoch>`` in the store, with their occurrence
rows beside them and the rejected lines in ``quarantine``.  Writing each
epoch to its own folder with overwrite makes a replayed epoch idempotent.

The ingested history is read by reducing the candidates to one row per
(series_id, draw_id), keeping the version of the lexicographically largest
file name and then the highest line number.  That reduction does not depend
on arrival order or on how files were cut into micro-batches, so a draw
arriving again, in a later batch or a '.retry' copy, is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawstats.operators import clean as C
from drawstats.sources import delimited as DL
from drawstats.sources.tables import DRAW_LINES, DRAW_VALUES, History

VALUE_COLUMNS = [f.name for f in DRAW_VALUES.fields]


def _marks_path(store: str) -> str:
    return f"{store.rstrip('/')}/marks.parquet"


def freeze_marks(spark: SparkSession, base: str, store: str) -> None:
    """Store each series' high-water mark once, before the stream starts.

    Every micro-batch reads this small table instead of rescanning the
    stored history.
    """
    h = History(spark, base)
    marks = C.clean_draws(h.draws, h.series).groupBy("series_id").agg(F.max("draw_id").alias("mark"))
    marks.write.mode("overwrite").parquet(_marks_path(store))


def _process(spark: SparkSession, base: str, store: str, text: bool):
    series = History(spark, base).series.select("series_id", "universe_size", "draw_size")

    def handle(batch: DataFrame, epoch: int) -> None:
        from drawstats.plans.ingest import line_failure

        rows = DL.split_lines(DL.text_lines(batch) if text else batch).join(series, "series_id", "left")
        checked = DL.typed_fields(rows, F.col("draw_size"), strict=False).withColumn(
            "reason", line_failure()
        )
        marks = spark.read.parquet(_marks_path(store))
        valid = (
            checked.filter(F.col("reason").isNull())
            .withColumn("items", F.sort_array("items"))
            .join(marks, "series_id", "left")
            .filter(F.col("draw_id") > F.coalesce(F.col("mark"), F.lit(0)))
            .select(*VALUE_COLUMNS, "file_name", "line_no")
        )
        root = store.rstrip("/")
        valid.write.mode("overwrite").parquet(f"{root}/candidates/batch={epoch}")
        valid.select(
            "series_id", "draw_id", "file_name", "line_no", F.explode("items").alias("item")
        ).write.mode("overwrite").parquet(f"{root}/occurrences/batch={epoch}")
        checked.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "series_id", "reason", "line"
        ).write.mode("overwrite").parquet(f"{root}/quarantine/batch={epoch}")

    return handle


def start(
    spark: SparkSession,
    landing: str,
    base: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    text: bool = False,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``store``.

    Landed files are Parquet tables of lines, or the text files themselves with ``text``.

    ``base`` holds the stored history (for the marks) and the series table.
    Restarting with the same ``checkpoint`` resumes after the last committed
    micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = DL.text_files(reader, landing) if text else reader.schema(DRAW_LINES).parquet(landing)
    writer = lines.writeStream.foreachBatch(_process(spark, base, store, text)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_draws(spark: SparkSession, store: str) -> DataFrame:
    """The ingested draws: one row per (series_id, draw_id)."""
    candidates = spark.read.parquet(f"{store.rstrip('/')}/candidates")
    fields = [c for c in VALUE_COLUMNS if c not in C.KEY]
    best = candidates.groupBy(*C.KEY).agg(
        F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("r")
    )
    return best.select(*C.KEY, *[F.col(f"r.{c}").alias(c) for c in fields])


def ingested_occurrences(spark: SparkSession, store: str) -> DataFrame:
    """Occurrence rows of the ingested draws' winning versions."""
    root = store.rstrip("/")
    candidates = spark.read.parquet(f"{root}/candidates")
    winners = candidates.groupBy(*C.KEY).agg(
        F.max(F.struct("file_name", "line_no")).alias("w")
    ).select(*C.KEY, "w.file_name", "w.line_no")
    occ = spark.read.parquet(f"{root}/occurrences")
    return occ.join(winners, [*C.KEY, "file_name", "line_no"], "left_semi").select(
        "series_id", "draw_id", "item"
    )
