"""Jobs that write: the update cycle and the repair from pages, each run twice."""

from __future__ import annotations

import datetime as dt

from drawstats.plans import ingest
from drawstats.sources.tables import DRAWS, History
from drawstats.streaming import item_stats
from tests.history import draw_row, series_row, write_tables


def page(*draws: int) -> str:
    """A made-up result page with two items a draw; each draw has one winner, in Olinda."""
    nested = "<table><tr><td>Olinda</td><td>pe</td></tr></table>"
    cells = "<td>1</td><td>2</td><td>10,00</td><td>1</td><td>{}</td>" + "<td>0</td>" * 4 + "<td>1,00</td>" * 8
    return "".join(f'<tr bgcolor="x"><td>{d}</td><td>0{d}/02/2021</td>{cells.format(nested)}</tr>' for d in draws)


def test_update_and_backfill(spark, scratch):
    at = dt.datetime(2021, 3, 1)
    line = "|".join(["5", "2021-02-05", "3", "4", "10.00", *["0"] * 5, *["1.00"] * 8])
    base = write_tables(
        spark, f"{scratch}/base",
        series=[series_row(1, 5, 2, source="pages")],
        draws=[draw_row(1, 1, [1, 2]), draw_row(1, 2, [1, 9]), draw_row(1, 3, [3, 4])],
        winners=[(1, 2, "stray", None)],
        result_pages=[(1, 1, at, "u", page(1, 2, 4))],
        draw_lines=[("series=1.txt", 1, line), ("series=1.txt", 2, "broken")],
    )

    # Draw 2 is stored with an item out of range, draw 4 is not stored.
    assert {(r.draw_id, r.gap) for r in ingest.backfill_from_pages(spark, base).collect()} == {(2, "invalid"), (4, "new")}
    repaired = f"{scratch}/repaired"
    assert ingest.run_backfill_from_pages(spark, base, base, repaired) == 2
    assert {tuple(r) for r in History(spark, repaired).winners.collect()} == {(1, 2, "OLINDA", "PE"), (1, 4, "OLINDA", "PE")}
    assert ingest.run_backfill_from_pages(spark, base, repaired, f"{scratch}/again") == 0

    expected = [(1, 2, 5, dt.date(2021, 2, 5), 1, 2)]  # draws 4 and 5 come in, and 2 has no valid record
    assert [tuple(r) for r in ingest.daily_update(spark, base).collect()] == expected
    assert [tuple(r) for r in ingest.run_daily_update(spark, base, base).collect()] == expected
    stored = History(spark, base).draws.count(), History(spark, base).winners.count()
    assert stored == (5, 2)
    assert [r.appended for r in ingest.run_daily_update(spark, base, base).collect()] == [0]
    assert (History(spark, base).draws.count(), History(spark, base).winners.count()) == stored
    assert spark.read.parquet(f"{base}/quarantine_lines.parquet").count() == 1


def test_streamed_totals_take_corrections_back(spark, scratch):
    """Each landing is a stop and a restart; a correction may remove an item from its last draw."""
    late = dt.datetime(2022, 1, 1)
    landings = [
        [draw_row(1, 1, [1, 2]), draw_row(1, 2, [2, 3]), draw_row(1, 5000, [3, 4]), draw_row(9, 1, [1, 2])],
        [draw_row(1, 5000, [3, 4]), draw_row(1, 2, [1, 5], landed=late)],  # a copy and a correction
        [draw_row(1, 5000, [4, 99], landed=late), draw_row(1, 2, [2, 3])],  # an invalid correction, and an old record again
    ]
    expected = [
        {(1, 1, 1, 4999), (2, 2, 2, 4998), (3, 2, 5000, 0), (4, 1, 5000, 0)},
        {(1, 2, 2, 4998), (2, 1, 1, 4999), (3, 1, 5000, 0), (4, 1, 5000, 0), (5, 1, 2, 4998)},
        {(1, 2, 2, 0), (2, 1, 1, 1), (5, 1, 2, 0)},
    ]
    base = write_tables(spark, f"{scratch}/base", series=[series_row(1, 6, 2)])
    for i, (rows, totals) in enumerate(zip(landings, expected)):
        spark.createDataFrame(rows, DRAWS).coalesce(1).write.parquet(f"{scratch}/landing/part-{i}")
        item_stats.catch_up(spark, f"{scratch}/landing/part-*", base, f"{scratch}/store", f"{scratch}/checkpoint")
        got = item_stats.current_stats(spark, f"{scratch}/store").collect()
        assert {(r["item"], r.frequency, r.last_seen, r.latency) for r in got} == totals
        assert all(r.series_id == 1 for r in got)
