"""Registered series that follow stored draws: check, renewal and second check."""

from __future__ import annotations

from drawstats.plans import catalog
from drawstats.plans.frequency import clean_history
from drawstats.sources.tables import History
from tests.history import draw_row, series_row, write_tables


def test_renewed_series_agree_with_the_draws(spark, data_root, scratch):
    base, out = f"{data_root}/sf0.01", f"{scratch}/renewed"
    before = catalog.refresh_registered_series(spark, base, out)
    assert before.filter("wrong > 0").count() and before.filter("behind > 0").count()
    renewed = spark.read.parquet(out)
    after = catalog.check_tracked(renewed, clean_history(spark, base))
    assert after.count() == before.count()
    assert after.filter("wrong > 0 OR behind > 0").count() == 0
    assert after.filter("compared > 0").count() == renewed.filter("bits <> ''").count()


def test_long_strings_are_compared_without_a_broadcast(spark, scratch):
    """A made-up string of several pieces with one wrong, one stray and no character for the last draw."""
    ids = [1, catalog.PIECE, catalog.PIECE + 1, 2 * catalog.PIECE + 5, 2 * catalog.PIECE + 6]
    bits = ["0"] * ids[3]
    bits[0], bits[ids[1] - 1], bits[ids[3] - 1] = "1", "1", "\n"
    base = write_tables(
        spark, f"{scratch}/base", series=[series_row(1, 9, 2)], draws=[draw_row(1, i, [3, 4]) for i in ids],
        tracked_series=[(1, "made up", 1, 3, 1, "".join(bits), None)],
    )
    checked = catalog.check_tracked(History(spark, base).tracked_series, clean_history(spark, base))
    assert [tuple(r) for r in checked.collect()] == [(1, 1, 3, 4, 2, ids[2], 1)]
    assert "SortMergeJoin [series_id" in checked._jdf.queryExecution().sparkPlan().toString()
