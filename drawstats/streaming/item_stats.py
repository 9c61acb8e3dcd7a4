"""Item frequency and last-seen draw, kept current as draw records stream in.

Draw records may repeat exactly, and a draw may be corrected later by a record landed
after it.  Two streams share the work, each with its own checkpointed state:

* The *changes* stream keeps the current record of every draw, by blocks of draw ids.
  When a micro-batch changes a block, it writes the new count and last draw of just those
  items in which the block now differs.  A copy changes nothing, and a correction takes
  back the items of the record that it replaces.
* The *totals* stream keeps one state per series and item: the item's count in every
  block.  It applies each change as the difference to the block's count before, and the
  last-seen draw is the last one of the highest block that still has the item.

The file sink and the file source between them pass every change on exactly once.
Arrival order never matters, as records are compared by their landing and changes by
their block's version.  Latency is derived on read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from drawstats.operators import clean as C
from drawstats.sources.tables import DRAWS, History

#: Draw ids whose records share one state; bounds what a change reads and writes.
BLOCK = 1024

#: Stands for "any item", so that its last-seen draw is the latest clean draw of a series.
ANY_ITEM = 0

CHANGES = "series_id long, item int, block long, version long, count long, last long"
TOTALS = "series_id long, item int, frequency long, last_seen long"
_RECORDS = "version long, draw_ids array<long>, landed array<string>, batches array<long>, items array<string>"
_BLOCKS = "blocks array<long>, versions array<long>, counts array<long>, lasts array<long>"


def _by_item(records: dict[int, tuple[str, int, str | None]]) -> dict[int, tuple[int, int]]:
    """How many valid draws of a block hold each item, and the last of them."""
    found: dict[int, tuple[int, int]] = defaultdict(lambda: (0, 0))
    for draw_id, (_, _, items) in records.items():
        if items is not None:
            for item in [ANY_ITEM, *map(int, filter(None, items.split(",")))]:
                count, last = found[item]
                found[item] = (count + 1, max(last, draw_id))
    return found


def _block_changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new records into a block of draws and tell in which items it changed."""
    version, *columns = state.get if state.exists else (0, [], [], [], [])
    records = {draw_id: tuple(record) for draw_id, *record in zip(*columns)}
    before = _by_item(records)
    for part in parts:
        for draw_id, *record in part[["draw_id", "landed", "batch_id", "items"]].itertuples(index=False, name=None):
            if draw_id not in records or tuple(record[:2]) > records[draw_id][:2]:
                records[draw_id] = tuple(record)
    after = _by_item(records)
    changed = sorted(item for item in {*before, *after} if before[item] != after[item])
    state.update((version + 1, list(records), *map(list, zip(*records.values()))))
    rows = [(key[0], item, key[1], version + 1, *after[item]) for item in changed]
    yield pd.DataFrame(rows, columns=["series_id", "item", "block", "version", "count", "last"])


def _item_totals(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the changes of blocks to the totals of one item."""
    held = {block: values for block, *values in zip(*state.get)} if state.exists else {}
    frequency = sum(count for _, count, _ in held.values())
    for part in parts:
        for block, version, count, last in part[["block", "version", "count", "last"]].itertuples(index=False, name=None):
            known, earlier, _ = held.get(block, (0, 0, 0))
            if version > known:
                frequency += count - earlier
                held[block] = (version, count, last)
    state.update((list(held), *map(list, zip(*held.values()))))
    last_seen = max((last for _, count, last in held.values() if count), default=0)
    yield pd.DataFrame([(*key, frequency, last_seen)], columns=["series_id", "item", "frequency", "last_seen"])


def _triggered(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_changes(
    spark: SparkSession,
    landing: str,
    base: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the changes stream from ``landing``; ``base`` holds the series table."""
    reader = spark.readStream.schema(DRAWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = C.with_series(reader.parquet(landing), History(spark, base).series)
    valid = C.rule_failure(F.col("universe_size"), F.col("draw_size")).isNull()
    # Text of a fixed width sorts like the time itself, and a null comes first.
    landed = F.coalesce(F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(""))
    items = F.when(valid, F.array_join("items", ","))
    rows = records.select(
        "series_id", F.floor(F.col("draw_id") / BLOCK).alias("block"), "draw_id", landed.alias("landed"), "batch_id", items.alias("items")
    )
    changes = rows.groupBy("series_id", "block").applyInPandasWithState(_block_changes, CHANGES, _RECORDS, "append", "NoTimeout")
    writer = changes.writeStream.format("parquet").option("path", f"{store.rstrip('/')}/changes")
    return _triggered(writer.option("checkpointLocation", f"{checkpoint}/changes"), available_now).start()


def start_totals(spark: SparkSession, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the totals stream over the changes written to ``store``."""
    root = store.rstrip("/")
    changes = spark.readStream.schema(CHANGES).parquet(f"{root}/changes")
    totals = changes.groupBy("series_id", "item").applyInPandasWithState(_item_totals, TOTALS, _BLOCKS, "update", "NoTimeout")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/totals/batch={epoch}")

    writer = totals.writeStream.outputMode("update").foreachBatch(handle)
    return _triggered(writer.option("checkpointLocation", f"{checkpoint}/totals"), available_now).start()


def catch_up(
    spark: SparkSession, landing: str, base: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in all that has landed since the last call and return when the totals are current."""
    start_changes(spark, landing, base, store, checkpoint, max_files_per_trigger).awaitTermination()
    start_totals(spark, store, checkpoint).awaitTermination()


def current_stats(spark: SparkSession, store: str) -> DataFrame:
    """(series_id, item, frequency, last_seen, latency) for drawn items."""
    written = spark.read.schema(f"{TOTALS}, batch long").parquet(f"{store.rstrip('/')}/totals")
    latest = F.max_by(F.struct("frequency", "last_seen"), "batch").alias("t")
    totals = written.groupBy("series_id", "item").agg(latest).select("series_id", "item", "t.*")
    newest = totals.where(F.col("item") == ANY_ITEM).select("series_id", F.col("last_seen").alias("_m"))
    drawn = totals.where((F.col("item") != ANY_ITEM) & (F.col("frequency") > 0))
    return drawn.join(newest, "series_id").withColumn("latency", F.col("_m") - F.col("last_seen")).drop("_m")
