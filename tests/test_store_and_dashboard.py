"""The partitioned store, appended pages, corrected places and the item dashboard."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from drawstats.functions.special import clopper_pearson
from drawstats.plans import frequency, ingest, sequences, stats
from drawstats.sources.tables import History
from tests.history import draw_row, series_row, write_tables
from tests.test_updates import page

ITEM = ["series_id", "item"]


def files(folder):
    return {os.path.join(root, n) for root, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_deletion_rewrites_only_its_series(spark, scratch):
    draws = [draw_row(s, d, [1, 2]) for s in (1, 2, 3) for d in (1, 2)]
    base = write_tables(spark, f"{scratch}/base", draws=draws, series=[series_row(1)], winners=[(1, 1, "a", "b"), (1, 2, "a", "b"), (2, 1, "a", "b")])
    store = f"{scratch}/store"
    ingest.partition_history(spark, base, store)
    before = files(store)
    requests = spark.createDataFrame([(1, 1), (3, 1), (3, 2), (9, 9)], "series_id long, draw_id long")
    for _ in range(2):  # the second time there is nothing left to remove
        ingest.run_delete_in_place(spark, store, requests)
        left = History(spark, store)
        assert sorted((r.series_id, r.draw_id) for r in left.draws.collect()) == [(1, 2), (2, 1), (2, 2)]
        assert sorted((r.series_id, r.draw_id) for r in left.winners.collect()) == [(1, 2), (2, 1)]
    assert left.draws.columns == History(spark, base).draws.columns
    assert {f for f in before if "series_id=2" in f} <= files(store) and {f for f in before if "series_id=3" in f}.isdisjoint(files(store))
    plan = left.draws.filter("series_id = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series_id" in plan


def test_append_takes_published_draws_once(spark, scratch):
    pages = [(1, 1, dt.datetime(2021, 3, 1), "u", page(1, 2, 4, 5))]
    base = write_tables(spark, scratch, series=[series_row(1, 5, 3, source="pages")], draws=[draw_row(1, 2, [1, 2, 3])], result_pages=pages)
    listed = {r.draw_id for r in ingest.append_new_draws(spark, base).collect()}
    assert ingest.run_append_new(spark, base, base) == len(listed) == 2
    assert ingest.run_append_new(spark, base, base) == 0  # though their sets are too small to raise the mark
    assert {r.draw_id for r in History(spark, base).draws.collect()} == {2} | listed


def test_places_are_corrected(spark, scratch):
    winners = [(1, 1, " belo horisonte", "mg"), (1, 2, None, None), (1, 3, "BELO HORIZONTE", "MG "), (1, 4, "São Paulo", ""), (1, 4, "São Paulo", "")]
    base = write_tables(spark, scratch, winners=winners)
    fixes = spark.createDataFrame([("Belo Horisonte", "Belo Horizonte")], "wrong string, right string")
    got = ingest.normalize_winner_places(spark, base, fixes)
    city = "BELO HORIZONTE"
    assert sorted(map(tuple, got.fillna("-").collect())) == [(1, 1, city, "MG"), (1, 2, "-", "-"), (1, 3, city, "MG"), *[(1, 4, "SÃO PAULO", "-")] * 2]
    shown = ingest.normalize_winner_places_legacy(spark, base, fixes).filter("draw_id = 1").first()
    assert (shown.city, shown.state) == ("Belo Horizonte", "MG")


def test_dashboard_values(spark, scratch):
    sets = {1: [1, 2], 2: [1, 3], 4: [2, 3], 5: [1, 3]}
    base = write_tables(spark, scratch, series=[series_row(1, 5, 2)], draws=[draw_row(1, d, s) for d, s in sets.items()])
    got = {r["item"]: tuple(r)[2:] for r in stats.item_dashboard(spark, base).collect()}
    # Frequencies 3, 2, 3, 0, 0 and latencies 0, 1, 0, 5, 5 at draw 5; their hinges are 0, 2, 3 and 0, 1, 5.
    assert got == {
        1: (3, 0, False, 1, 2, 3, 1, "drawn", False),
        2: (2, 1, False, 1, 3, 2, 2, "none", False),
        3: (3, 0, False, 1, 1, 3, 1, "repeat", False),
        4: (0, 5, True, None, 5, 1, 3, "atypical", False),
        5: (0, 5, True, None, 4, 1, 3, "atypical", False),
    }


def test_dashboard_agrees_with_its_parts(spark, data_root):
    base = f"{data_root}/sf0.001"
    parts = frequency.item_stats(spark, base).select(*ITEM, "frequency", "latency", "atypical")
    parts = parts.join(sequences.record_latency(spark, base), ITEM, "left").join(frequency.latency_rank(spark, base).drop("latency"), ITEM)
    parts = parts.join(stats.quartile_bands(spark, base).select(*ITEM, "freq_band", "lat_band"), ITEM).join(frequency.item_status(spark, base), ITEM)
    parts = parts.join(stats.uniformity_test(spark, base).select("series_id", F.col("reject").alias("uniformity_reject")), "series_id", "left")
    board = stats.item_dashboard(spark, base)
    parts = parts.select(board.columns)
    assert board.exceptAll(parts).count() == 0 == parts.exceptAll(board).count()
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (board, parts)]
    assert shuffles[0] < shuffles[1] / 3


def test_missing_counts_give_missing_intervals():
    low, high = clopper_pearson(np.array([np.nan, 5.0]), np.array([10.0, 10.0]))
    assert np.isnan(low[0]) and np.isnan(high[0]) and 0.18 < low[1] < 0.19 and 0.81 < high[1] < 0.82


def test_ranked_streaks_can_be_limited(spark, data_root):
    base = f"{data_root}/sf0.001"
    whole, first = sequences.ranked_streaks(spark, base), sequences.ranked_streaks(spark, base, limit=2)
    assert first.exceptAll(whole.filter("rank <= 2")).count() == 0 and first.count() == whole.filter("rank <= 2").count() > 0
    order = {(r.series_id, r["rank"]): (r.winners, r.streak) for r in whole.collect()}
    assert all(order[s, r] > order[s, r - 1] for s, r in order if r > 1)
