"""Ingest, validation, audits and streams on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from drawstats.functions.parsing import ANY_DATES, parse_amount, parse_date
from drawstats.plans import catalog, frequency, ingest, quality, sets
from drawstats.sources.tables import DRAW_LINES, DRAWS, History
from drawstats.streaming import ingest as stream_ingest
from drawstats.streaming import item_stats as stream_stats
from tests.history import draw_row, series_row, write_tables

ITEMS = list(range(1, 16))


def test_missing_ids_and_carryovers(spark, scratch):
    base = write_tables(
        spark, scratch,
        draws=[draw_row(1, 3, ITEMS), draw_row(1, 4, ITEMS), draw_row(1, 7, ITEMS)],
        series=[series_row(1)],
    )
    assert sorted(r.draw_id for r in quality.missing_draw_ids(spark, base).collect()) == [1, 2, 5, 6]
    ranges = sorted((r.first_id, r.last_id, r.ids) for r in quality.missing_draw_ranges(spark, base).collect())
    assert ranges == [(1, 2, 2), (5, 6, 2)]
    assert {r.draw_id for r in sets.carryovers(spark, base).collect()} == {4}


def test_validation_reasons(spark, scratch):
    early = dt.datetime(2021, 1, 1)
    later = dt.datetime(2021, 2, 1)
    rows = [
        draw_row(1, 1, [0] + ITEMS[1:]),
        draw_row(1, 2, ITEMS[:-1] + [26]),
        draw_row(1, 3, ITEMS[:-1] + [1]),
        draw_row(1, 4, ITEMS[:-1] + [None]),
        draw_row(1, 5, ITEMS, date=None),
        draw_row(1, 6, ITEMS, landed=early, batch=1),
        draw_row(1, 6, ITEMS, landed=later, batch=2),
        draw_row(1, 6, ITEMS, landed=later, batch=2),
        draw_row(1, 7, None),
        draw_row(1, 8, ITEMS[:-1]),
    ]
    # draw 5 gets a null date by passing an explicit null below
    rows[4] = rows[4][:2] + (None,) + rows[4][3:]
    base = write_tables(spark, scratch, draws=rows, series=[series_row(1)])
    got = {(r.draw_id, r.batch_id): r.reason for r in quality.validate_draws(spark, base).collect()}
    assert got == {
        (1, 0): "out_of_range", (2, 0): "out_of_range", (3, 0): "repeated_item", (4, 0): "null_item",
        (5, 0): "null_date", (6, 1): "superseded", (6, 2): None, (7, 0): "null_items",
        (8, 0): "wrong_size",
    }
    summary = {(r.reason): (r.rows, r.copies) for r in quality.quarantine_summary(spark, base).collect()}
    assert summary["superseded"] == (1, 1) and summary["out_of_range"] == (2, 1)


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [("07/05/2021", "1.234.567,89"), ("2021.05.07", "12.50"), ("31/02/2021", "abc"), ("", "")],
        "d string, a string",
    )
    rows = df.select(parse_date(F.col("d"), ANY_DATES).alias("d"), parse_amount(F.col("a")).alias("a")).collect()
    assert [r.d for r in rows] == [dt.date(2021, 5, 7), dt.date(2021, 5, 7), None, None]
    assert [r.a for r in rows] == [Decimal("1234567.89"), Decimal("12.50"), None, None]


def test_place_normalization(spark, scratch):
    # Made-up places, including a decomposed accent, a blank and the text NULL.
    winners = [(1, 1, "  são josé dos campos ", " sp "), (1, 1, " ", "mg"),
               (1, 1, "null", ""), (1, 1, "Barucá", "MG"), (1, 1, "Barucá", "MG")]
    base = write_tables(spark, scratch, winners=winners, series=[series_row(1)])
    keyed = [(r.city, r.state) for r in ingest.normalize_winner_places(spark, base).collect()]
    assert keyed.count(("BARUCÁ", "MG")) == 2
    assert ("SÃO JOSÉ DOS CAMPOS", "SP") in keyed and (None, "MG") in keyed and (None, None) in keyed
    shown = [(r.city, r.state) for r in ingest.normalize_winner_places_legacy(spark, base).collect()]
    assert ("São José dos Campos", "SP") in shown


def test_expected_draw_date(spark, scratch):
    runs = [
        (1, 1, dt.datetime(2021, 5, 9, 21, 0), 1, "ok"),
        (2, 1, dt.datetime(2021, 5, 10, 19, 59), 1, "ok"),
        (3, 1, dt.datetime(2021, 5, 10, 20, 0), 1, "ok"),
        (4, 1, dt.datetime(2021, 5, 11, 8, 0), 1, "ok"),
    ]
    base = write_tables(spark, scratch, refresh_runs=runs, series=[series_row(1)])
    got = {r.run_id: r.expected_date for r in quality.expected_draw_date(spark, base).collect()}
    assert got == {1: dt.date(2021, 5, 8), 2: dt.date(2021, 5, 8), 3: dt.date(2021, 5, 10),
                   4: dt.date(2021, 5, 10)}


def _cells(draw_id, winners_1, places_cell, bg=True):
    items = "".join(f"<td>{i:02d}</td>" for i in ITEMS)
    tail = "".join("<td>1</td>" for _ in range(4)) + "".join("<td>1,00</td>" for _ in range(8))
    attr = ' bgcolor=#FFFFFF' if bg else ""
    return (f"<tr{attr}><td>{draw_id}</td><td>07/05/2021</td>{items}<td>1.234,56</td>"
            f"<td>{winners_1}</td><td>{places_cell}</td>{tail}</tr>\r\n")


def test_html_extraction(spark, scratch):
    nested = "<table><tr><td>Campo Alto</td><td>mg</td></tr><tr><td></td><td>SP</td></tr></table>"
    page = ("<html><body><table border=1><tr><th>C1</th></tr>" + _cells(1, 2, nested)
            + _cells(2, 0, "&nbsp") + _cells(3, 0, "") + "</table></body></html>")
    legacy = ("<html><body><table><tr><th>C1</th></tr>" + _cells(4, 1, nested, bg=False)
              + "</table></body></html>")
    fetched = dt.datetime(2021, 5, 8)
    pages = [(1, 1, fetched, "u1", page), (2, 1, fetched, "u2", legacy)]
    base = write_tables(spark, scratch, result_pages=pages, series=[series_row(1, source="pages")])
    draws = {(r.page_id, r.draw_id): r for r in ingest.extract_draws(spark, base).collect()}
    assert set(draws) == {(1, 1), (1, 2), (1, 3), (2, 4)}
    assert draws[(1, 1)].items == ITEMS and draws[(1, 1)].revenue == Decimal("1234.56")
    assert draws[(1, 1)].winners_2 == 1 and draws[(1, 1)].special_pool == Decimal("1.00")
    places = sorted((r.page_id, r.draw_id, r.ordinal, r.city, r.state)
                    for r in ingest.extract_winners(spark, base).collect())
    assert places == [(1, 1, 1, "CAMPO ALTO", "MG"), (1, 1, 2, None, "SP"),
                      (2, 4, 1, "CAMPO ALTO", "MG"), (2, 4, 2, None, "SP")]
    cleaned = ingest.clean_page_markup(spark, base).filter("page_id = 1").first().html
    assert "bgcolor" not in cleaned and "\r" not in cleaned and "</body>" not in cleaned


def _line(draw_id, date="2021-05-07", items=ITEMS, amount="10.00"):
    fields = [str(draw_id), date, *[str(i) for i in items], amount, "1", "2", "3", "4", "5",
              *["1.00"] * 5, "0.00", "2.00", "3.00"]
    return "|".join(fields)


def test_delimited_load_is_idempotent(spark, scratch):
    # Made-up landed lines: a BOM, a CR, a comma amount, a bad date, a short line, a retry copy.
    name = "landing/series=1/batch-1.psv"
    lines = [
        (name, 1, "﻿" + _line(3) + "\r"),
        (name, 2, _line(4, date="07/05/2021", amount="1.234,50")),
        (name, 3, _line(5, date="31/02/2021")),
        (name, 4, "6|2021-05-07|1|2"),
        (name, 5, "   "),
        (name + ".retry", 1, _line(3)),
    ]
    source = write_tables(spark, f"{scratch}/source", draw_lines=lines,
                          draws=[draw_row(1, 2, ITEMS)], series=[series_row(1, source="files")])
    typed = {r.line_no: r for r in ingest.read_delimited_draws(spark, source).collect() if r.file_name == name}
    assert typed[1].ok and not typed[2].ok and typed[2].raw is not None and 5 not in typed
    new = sorted(r.draw_id for r in ingest.refresh_from_files(spark, source).collect())
    assert new == [3, 4]
    store = f"{scratch}/store"
    write_tables(spark, store, draws=[draw_row(1, 2, ITEMS)], series=[series_row(1, source="files")])
    assert ingest.run_refresh_from_files(spark, source, store) == 2
    assert ingest.run_refresh_from_files(spark, source, store) == 0
    stored = History(spark, store).draws
    assert stored.count() == 3 and stored.filter("draw_id = 4").first().revenue == Decimal("1234.50")


def test_delimited_round_trip(spark, scratch):
    base = write_tables(spark, scratch, draws=[draw_row(1, 1, ITEMS)], series=[series_row(1)])
    line = ingest.write_delimited_draws(spark, base).first().line
    lines = spark.createDataFrame([("landing/series=1/x.psv", 1, line)], DRAW_LINES)
    back_base = write_tables(spark, f"{scratch}/back", draw_lines=lines.collect(), series=[series_row(1)])
    back = ingest.read_delimited_draws(spark, back_base).first()
    assert back.ok and back.draw_id == 1 and back.items == ITEMS and back.special_pool == Decimal("7.00")


def test_delete_draws(spark, scratch):
    draws = [draw_row(1, 1, ITEMS), draw_row(1, 1, ITEMS), draw_row(1, 2, ITEMS)]
    winners = [(1, 1, "A", "B"), (1, 1, "A", "B"), (1, 2, "C", "D")]
    requests = [(1, 1, 1, dt.datetime(2021, 1, 1), None), (2, 1, 1, dt.datetime(2021, 1, 2), "again"),
                (3, 1, 9, dt.datetime(2021, 1, 3), None)]
    base = write_tables(spark, f"{scratch}/h", draws=draws, winners=winners,
                        deletion_requests=requests, series=[series_row(1)])
    counts = {r.draw_id: (r.draw_rows, r.winner_rows) for r in ingest.delete_draws(spark, base).collect()}
    assert counts == {1: (2, 2), 9: (0, 0)}
    ingest.run_delete_draws(spark, base, f"{scratch}/after")
    after = History(spark, f"{scratch}/after")
    assert after.draws.count() == 1 and after.winners.count() == 1


def test_registered_series(spark, scratch):
    t0 = dt.datetime(2021, 1, 1)
    rows = [
        ("a", "0001101011011", None, True, t0),
        ("a", "1111", None, False, t0 - dt.timedelta(days=1)),
        ("b", "0000\n", "made-up stray newline", True, t0),
        ("c", "", None, True, t0),
        ("d", "1010", None, True, t0 - dt.timedelta(days=2)),
    ]
    base = write_tables(spark, scratch, packed_series=rows)
    cat = {r.label: r for r in catalog.register_series(spark, base).collect()}
    assert cat["a"].accepted and cat["a"].length == 13 and cat["a"].active
    assert cat["b"].reason == "bad_character" and cat["c"].reason == "empty"
    assert not cat["d"].active
    waits = [(r.end_pos, r.wait) for r in catalog.registered_waits(spark, base).filter("label = 'a'")
             .orderBy("ordinal").collect()]
    assert waits == [(4, 4), (5, 1), (7, 2), (9, 2), (10, 1), (12, 2), (13, 1)]


def test_streams_equal_batch_after_restart(spark, scratch):
    name = "landing/series=1/batch-{}.psv"
    lines = [(name.format(i % 3), i, _line(i + 10)) for i in range(1, 13)]
    lines.append((name.format(0) + ".retry", 1, _line(11)))
    source = write_tables(spark, f"{scratch}/source", draw_lines=lines,
                          draws=[draw_row(1, 5, ITEMS)], series=[series_row(1, source="files")])
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    frame = spark.createDataFrame(lines, DRAW_LINES)
    for i in range(3):
        frame.filter(F.col("file_name").startswith(name.format(i))).coalesce(1).write.parquet(
            f"{landing}/part-{i}"
        )
    # Files land in subfolders; the stream reads them through a glob.
    store, check = f"{scratch}/store", f"{scratch}/check"
    stream_ingest.freeze_marks(spark, source, store)
    first = stream_ingest.start(spark, f"{landing}/part-0", source, store, check)
    first.awaitTermination()
    second = stream_ingest.start(spark, f"{landing}/part-*", source, store, check, max_files_per_trigger=1)
    second.awaitTermination()
    streamed = stream_ingest.ingested_draws(spark, store).select("series_id", "draw_id", "items")
    batch = ingest.refresh_from_files(spark, source).select("series_id", "draw_id", "items")
    assert streamed.count() == 12 and streamed.exceptAll(batch).count() == 0
    assert stream_ingest.ingested_occurrences(spark, store).count() == 12 * 15

    draws = [draw_row(1, i, ITEMS if i % 2 else list(range(11, 26))) for i in range(1, 7)]
    draws.append(draw_row(1, 3, list(range(11, 26)), landed=dt.datetime(2022, 1, 1), batch=5))
    draws.append(draws[0])
    records = f"{scratch}/records"
    for i, chunk in enumerate([draws[:4], draws[4:]]):
        spark.createDataFrame(chunk, DRAWS).coalesce(1).write.parquet(f"{records}/part-{i}")
    sbase = write_tables(spark, f"{scratch}/sbase", draws=draws, series=[series_row(1)])
    stream_stats.catch_up(spark, f"{records}/part-*", sbase, f"{scratch}/sstore", f"{scratch}/scheck", max_files_per_trigger=1)
    got = {(r.item, r.frequency, r.last_seen, r.latency)
           for r in stream_stats.current_stats(spark, f"{scratch}/sstore").collect()}
    batch_stats = {(r.item, r.frequency, r.latency)
                   for r in frequency.item_stats(spark, sbase).filter("frequency > 0").collect()}
    assert {(i, f, lat) for i, f, _, lat in got} == batch_stats
    assert (1, 2, 5, 1) in got and (16, 4, 6, 0) in got and (11, 6, 6, 0) in got
