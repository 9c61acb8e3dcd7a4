"""Text files as a source, stored running totals and SQL functions over registered series."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from drawstats.plans import catalog, frequency, ingest
from drawstats.sources.tables import History
from drawstats.streaming import ingest as stream
from tests.history import draw_row, series_row, write_tables


@pytest.mark.parametrize("separator", ["|", ";", "\t"])
def test_written_files_load_back(spark, scratch, separator):
    base = write_tables(
        spark, f"{scratch}/base",
        series=[series_row(1, 9, 2), series_row(2, 9, None)],
        draws=[draw_row(1, 1, [4, 3], 1), draw_row(1, 2, [1, 2]), draw_row(2, 1, []), draw_row(2, 2, [5]), draw_row(2, 3, [7, 6, 5])],
    )
    ingest.run_write_delimited(spark, base, f"{scratch}/files", separator)
    with open(f"{scratch}/files/series_id=2/broken.txt", "w") as file:
        file.write("\n1\nx" + separator * 16 + "\n")
    ingest.run_load_delimited(spark, f"{scratch}/files", f"{scratch}/loaded", separator)
    columns = [c for c in ingest.VALUE_COLUMNS if c != "items"]
    items = F.sort_array("items").alias("items")
    loaded = spark.read.parquet(f"{scratch}/loaded/draws.parquet").select(*columns, items)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, History(spark, base).draws.select(*columns, items).collect()))
    bad = spark.read.parquet(f"{scratch}/loaded/quarantine_lines.parquet").collect()
    assert {(r.file_name.rpartition("/")[2], r.line_no, r.reason) for r in bad} == {("broken.txt", 2, "wrong_field_count"), ("broken.txt", 3, "bad_field")}


def test_exchanged_files_are_read_once(spark, scratch):
    draws = [
        draw_row(1, 1, [4, 3]), draw_row(1, 1, [4, 3]), draw_row(1, 2, [1, 2], winners_1=None), draw_row(1, 3, [1, None]),
        draw_row(2, 1, []), draw_row(2, 2, None), draw_row(2, 3, [7, 6, 5]),
    ]
    base = write_tables(spark, f"{scratch}/base", series=[series_row(1, 9, 2), series_row(2, 9, None)], draws=draws)
    got = ingest.exchange_draw_files(spark, base)
    rows = {(r.series_id, r.draw_id, tuple(r["items"]), r.winners_1, r.payout_3) for r in got.collect()}
    assert rows == {(1, 1, (3, 4), 0, None), (1, 2, (1, 2), None, None), (2, 1, (), 0, None), (2, 3, (5, 6, 7), 0, None)}
    assert got.count() == 4
    # No line number is asked for, so the lines are not read again to count those before each part.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_text_files_stream_in(spark, scratch):
    written = write_tables(spark, f"{scratch}/written", series=[series_row(1, 9, 2)], draws=[draw_row(1, i, [i, 9]) for i in (1, 2, 3)])
    ingest.run_write_delimited(spark, written, f"{scratch}/files")
    base = write_tables(spark, f"{scratch}/base", series=[series_row(1, 9, 2, source="files")], draws=[draw_row(1, 1, [1, 9])])
    stream.freeze_marks(spark, base, f"{scratch}/store")
    stream.start(spark, f"{scratch}/files", base, f"{scratch}/store", f"{scratch}/checkpoint", text=True).awaitTermination()
    got = stream.ingested_draws(spark, f"{scratch}/store").collect()
    assert {(r.draw_id, tuple(r["items"]), r.draw_date) for r in got} == {(i, (i, 9), dt.date(2021, 1, 4 + i)) for i in (2, 3)}


@pytest.mark.parametrize("block", [3, 1000])
def test_stored_totals_answer_any_draw(spark, scratch, block):
    draws = [draw_row(1, i, [1 + i % 3, 4 + i % 2]) for i in (1, 2, 3, 5, 8, 9, 12)] + [draw_row(2, 7, [1, 2, 3])]
    base = write_tables(spark, f"{scratch}/base", series=[series_row(1, 6, 2), series_row(2, 4, None)], draws=draws)
    frequency.write_running_totals(spark, base, f"{scratch}/totals", block)
    asked = [(1, d) for d in range(1, 13)] + [(2, 7)]
    got = frequency.item_stats_at(spark, base, f"{scratch}/totals", spark.createDataFrame(asked, "series_id long, as_of long"), block)
    expected = set()
    for series, as_of in asked:
        held = [(r[1], r[3]) for r in draws if r[0] == series and r[1] <= as_of]
        for item in range(1, {1: 6, 2: 4}[series] + 1):
            seen = [d for d, items in held if item in items]
            latency = as_of - max(seen, default=0)
            flag = (len(seen) * 6 < as_of * 2 and latency * 2 >= 6) if series == 1 else None
            expected.add((series, as_of, item, len(seen), latency, flag))
    assert {tuple(r) for r in got.collect()} == expected


def test_sql_functions_answer_for_one_label(spark, scratch):
    at = dt.datetime(2021, 1, 1)
    base = write_tables(spark, scratch, packed_series=[("mine", "0110100", None, True, at), ("other", "111", None, True, at)])
    catalog.register_functions(spark, base)
    assert [tuple(r) for r in spark.sql("SELECT * FROM waits_of('mine') ORDER BY ordinal").collect()] == [(1, 2, 2), (2, 3, 1), (3, 5, 2)]
    assert [tuple(r) for r in spark.sql("SELECT start_pos, length FROM streaks_of('mine') ORDER BY 1").collect()] == [(2, 2), (5, 1)]
    assert [tuple(r) for r in spark.sql("SELECT * FROM block_waits_of('mine')").collect()] == [(2, 1, 3, 3), (3, 1, 5, 5)]
    labels = "SELECT label, w.end_pos, w.streak_length FROM registered_series s, LATERAL waits_with_streaks_of(s.label) w WHERE s.active"
    assert {tuple(r) for r in spark.sql(labels).collect()} in ({("mine", 2, None), ("mine", 3, 2), ("mine", 5, 1)}, {("other", 1, None), ("other", 2, None), ("other", 3, 3)})
