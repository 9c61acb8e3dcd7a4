"""Waits and replays over several blocks of draws, against a plain count over made-up draws."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from drawstats.operators import frequency as FR
from drawstats.operators import inference as INF
from drawstats.operators import replay
from drawstats.plans import frequency, sequences, stats
from drawstats.sources.tables import History
from tests.history import draw_row, series_row, write_tables


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    rng = random.Random(3)
    ids = sorted(rng.sample(range(1, 3 * replay.BLOCK), 60)) + [3 * replay.BLOCK + 1]
    draws = {i: sorted(rng.sample(range(1, 7), 2)) for i in ids}
    folder = str(tmp_path_factory.mktemp("history"))
    return write_tables(spark, folder, series=[series_row(1, 7, 2)], draws=[draw_row(1, i, x) for i, x in draws.items()]), draws


def test_replay_over_blocks(spark, history):
    base, draws = history
    first = sorted(draws)[10]
    expected, frequencies, last, peak = set(), [0] * 8, [0] * 8, [0] * 8
    for i, items in draws.items():
        for item in range(1, 8):
            if item in items:
                frequencies[item], last[item] = frequencies[item] + 1, i
            if i >= first:
                peak[item] = max(peak[item], i - last[item])
                expected.add((i, item, frequencies[item], i - last[item], peak[item]))
    got = frequency.replay_draw_range(spark, base, {"from": (first, None)})
    assert {tuple(r) for r in got.select("as_of", "item", "frequency", "latency", "peak_latency").collect()} == expected
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().optimizedPlan().toString()


def test_ranges_take_the_latest_draw_of_shorter_series(spark):
    ids = {1: [-2, 0, 1, 2, 5, 6, 9], 2: [1, 2, 3], 3: [-4, -1], 4: [7], 5: [1, 20]}
    clean = spark.createDataFrame([(s, d) for s, own in ids.items() for d in own], "series_id long, draw_id long")
    ranges = [(5, None), (8, 4), (2, 2), (-3, 1), (0, None), (30, 25), (6, -1), (-5, -2)]
    inside, before = set(), set()
    for request, (first, last) in enumerate(ranges):
        for series, own in ids.items():
            ends = sorted(max(own) if end is None and i else max(1, min(end, max(own))) for i, end in enumerate((first, last)))
            held = [d for d in own if ends[0] <= d <= ends[1]]
            inside |= {(request, series, d) for d in held}
            before |= {(request, series, d) for d in own if held and d < held[0]}
    columns = ["request", "series_id", "draw_id"]
    assert {tuple(r) for r in FR.ids_between(clean, ranges).select(columns).collect()} == inside
    asked = {r[:2] for r in inside}
    assert {tuple(r) for r in FR.ids_before(clean, ranges).select(columns).collect() if r[:2] in asked} == before


def test_more_ranges_need_no_more_shuffles(spark, history):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows only after a run
    try:
        plans = [
            frequency.replay_draw_range(spark, history[0], ranges)._jdf.queryExecution().executedPlan().toString()
            for ranges in ({"a": (9, None)}, {"a": (9, None), "b": (40, 7), "c": (3, 5)})
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    one, three = (plan.count("Exchange hashpartitioning") for plan in plans)
    assert one == three


def test_waits_over_blocks(spark, history, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK", 7)
    base, draws = history
    expected, hits, last = set(), [0] * 8, [0] * 8
    for pos, items in enumerate(draws.values(), start=1):
        for item in items:
            hits[item] += 1
            expected.add((1, item, hits[item], pos, pos - last[item]))
            last[item] = pos
    assert {tuple(r) for r in sequences.item_waits(spark, base).collect()} == expected


def _runs(draws):
    """Every run of draws that hold an item: item, ordinal, first and last position."""
    found = []
    for item in range(1, 8):
        at = [pos for pos, items in enumerate(draws.values(), start=1) if item in items]
        starts = [pos for pos in at if pos - 1 not in at]
        found += [(item, n, a, next(p for p in range(a, len(draws) + 2) if p not in at) - 1) for n, a in enumerate(starts, start=1)]
    return found


@pytest.mark.parametrize("size", [1, 2, 7])
def test_streaks_over_blocks(spark, history, monkeypatch, size):
    monkeypatch.setattr(replay, "BLOCK", size)
    base, draws = history
    expected = {(1, item, n, first, last - first + 1) for item, n, first, last in _runs(draws)}
    got = sequences.item_streaks(spark, base)
    assert {tuple(r) for r in got.collect()} == expected
    # Hits are not grouped into runs afterwards.
    assert "_island" not in got._jdf.queryExecution().analyzed().toString()


def test_report_of_streaks_over_blocks(spark, history, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK", 7)
    monkeypatch.setattr(sequences, "DEFAULT_BLOCK", 3)
    base, draws = history
    ids, expected = list(draws), set()
    for item in range(1, 8):
        own = sorted((first - last, n, ids[first - 1], ids[last - 1]) for i, n, first, last in _runs(draws) if i == item and last > first)
        expected |= {(item, n, first, last, 1 - minus, rank) for rank, (minus, n, first, last) in enumerate(own, start=1)}
    got = sequences.streak_report_by_item(spark, base).select("item", "streak", "first_id", "last_id", "length", "rank")
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("size", [1, 7, 1024])
def test_longest_absences_over_blocks(spark, history, monkeypatch, size):
    monkeypatch.setattr(replay, "BLOCK", size)
    base, draws = history
    ids, found = list(draws), []
    for item in range(1, 8):
        at = [0] + [pos for pos, items in enumerate(draws.values(), start=1) if item in items] + [len(draws) + 1]
        found += [(a + 1 - b, a + 1, item, ids[a], ids[b - 2]) for a, b in zip(at, at[1:]) if b - a > 1]
    expected = {(rank, item, first, last, -minus) for rank, (minus, _, item, first, last) in enumerate(sorted(found)[:4], start=1)}
    got = sequences.longest_absences(spark, base, count=4).select("rank", "item", "first_id", "last_id", "length")
    assert {tuple(r) for r in got.collect()} == expected


def test_outliers_are_chosen_within_blocks(spark, history, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK", 7)
    base, _ = history
    waits = sequences.item_waits(spark, base).collect()
    box = {r.item: r for r in stats.wait_box_stats(spark, base).collect()}
    expected = {tuple(w) for w in waits if not box[w.item].lower_whisker <= w.wait <= box[w.item].upper_whisker}
    got = stats.wait_outliers(spark, base)
    assert expected and {tuple(r) for r in got.collect()} == expected
    # The whiskers go to the blocks, and no wait is sorted to meet them.
    assert got._jdf.queryExecution().analyzed().toString().splitlines()[1].split()[1] == "FlatMapCoGroupsInArrow"


@pytest.mark.parametrize("size", [1, 7, 1024])
def test_waits_to_rth_over_blocks(spark, history, monkeypatch, size):
    monkeypatch.setattr(replay, "BLOCK", size)
    base, draws = history
    expected = set()
    for item in range(1, 8):
        at = [0] + [pos for pos, items in enumerate(draws.values(), start=1) if item in items]
        expected |= {(item, r, n // r, at[n], at[n] - at[n - r]) for r in (2, 3) for n in range(r, len(at), r)}
    got = sequences.waits_to_rth(spark, base)
    assert {tuple(r)[1:] for r in got.collect()} == expected
    # Hits are not sent out once more to look back at earlier ones.
    assert "lag(" not in got._jdf.queryExecution().analyzed().toString()


def test_fits_count_waits_within_blocks(spark, history, monkeypatch):
    monkeypatch.setattr(replay, "BLOCK", 7)
    base, _ = history
    expected = Counter((w.item, w.r, w.wait) for w in sequences.waits_to_rth(spark, base).collect())
    counts = replay.wait_counts(frequency.clean_blocks(spark, base), [2, 3]).groupBy("item", "r", "wait").sum("times")
    assert {tuple(r)[:3]: r[3] for r in counts.collect()} == expected
    assert "lag(" not in stats.fitting_order_groups(spark, base)._jdf.queryExecution().analyzed().toString()


def test_waits_to_rth_filter_no_arrays(spark, history):
    """Filters on arrays are not compiled, and every hit would pass one."""
    assert "filter(array(" not in sequences.waits_to_rth(spark, history[0])._jdf.queryExecution().optimizedPlan().toString()


def test_waits_are_counted_once_for_a_fit(spark):
    values = spark.range(40).selectExpr("id % 2 as k", "id % 7 as x", "1 as r", "0.25D as p").repartition(3)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after a run
    try:
        plan = INF.goodness_of_fit(values, ["k"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Range (") == 1


#: Jobs that lay out waits or replays, none of which may sort or shuffle every drawn item for it.
JOBS = [
    sequences.item_waits,
    stats.box_plot_stats,
    stats.kruskal_wallis_streaks,
    sequences.waits_with_streaks,
    stats.wait_outliers,
    sequences.item_streaks,
    sequences.streak_summary,
    sequences.longest_absences,
    sequences.streak_report_by_item,
    stats.smallest_fitting_order,
    stats.fitting_order_groups,
    sequences.waits_to_rth,
    frequency.atypical_backtest,
    stats.kruskal_wallis_waits,
    stats.wait_box_stats,
    stats.ecdf_vs_geometric,
    stats.geometric_fit,
    sequences.wait_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_waits_come_from_blocks_of_draws(spark, history, job):
    assert "FlatMapCoGroupsInArrow" in job(spark, history[0])._jdf.queryExecution().optimizedPlan().toString()


#: Jobs whose tasks sort draws, so that a task's share of them must not grow with the table.
SHARED = [
    sequences.streak_summary,
    frequency.atypical_backtest,
    stats.wait_box_stats,
    stats.kruskal_wallis_waits,
    stats.ecdf_vs_geometric,
    stats.geometric_fit,
    sequences.wait_summary,
]


@pytest.mark.parametrize("job", SHARED, ids=lambda job: job.__name__)
def test_tasks_follow_the_parts_of_the_draws(spark, history, job):
    plan = job(spark, history[0])._jdf.queryExecution().analyzed().toString()
    parts = History(spark, history[0]).draws.rdd.getNumPartitions()
    assert "RepartitionByExpression [series_id" in plan and f", {frequency.TASKS_PER_PART * parts}" in plan
