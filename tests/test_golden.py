"""Golden cases: a known 0/1 series, four known draws and small statistics."""

from __future__ import annotations

import pytest
from drawstats.operators import inference as INF
from drawstats.operators import sequences as S
from drawstats.plans import frequency, sets, stats
from tests.history import golden_history

SERIES = "0001101011011"


def hits_of(spark, bits, label="g"):
    rows = [(label, i + 1) for i, c in enumerate(bits) if c == "1"]
    return spark.createDataFrame(rows, "label string, pos long")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_history(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize("block", [2, 3, 1 << 20])
def test_waits_streaks_and_blocks(spark, block):
    w = S.waits(hits_of(spark, SERIES), ["label"], block)
    assert sorted((r.ordinal, r.end_pos, r.wait) for r in w.collect()) == [
        (1, 4, 4), (2, 5, 1), (3, 7, 2), (4, 9, 2), (5, 10, 1), (6, 12, 2), (7, 13, 1)
    ]
    st = S.streaks(w, ["label"], block)
    assert sorted((r.ordinal, r.start_pos, r.length) for r in st.collect()) == [
        (1, 4, 2), (2, 7, 1), (3, 9, 2), (4, 12, 2)
    ]
    bw = S.block_waits(w, ["label"], [2, 3]).collect()
    assert sorted((r.ordinal, r.end_pos, r.wait) for r in bw if r.r == 2) == [(1, 5, 5), (2, 9, 4), (3, 12, 3)]
    assert sorted((r.ordinal, r.end_pos, r.wait) for r in bw if r.r == 3) == [(1, 7, 7), (2, 12, 5)]
    ws = S.waits_with_streaks(w, st, ["label"]).collect()
    assert sorted(((r.streak_start, r.streak_length, r.end_pos, r.wait) for r in ws), key=lambda t: t[2]) == [
        (None, None, 4, 4), (4, 2, 5, 1), (7, 1, 7, 2), (None, None, 9, 2), (9, 2, 10, 1),
        (None, None, 12, 2), (12, 2, 13, 1),
    ]
    assert S.record_latency(w, ["label"]).first().record == 3


def test_edge_series(spark):
    none = hits_of(spark, "0000")
    assert S.waits(none, ["label"]).count() == 0
    full = S.waits(hits_of(spark, "1111"), ["label"])
    assert sorted(r.wait for r in full.collect()) == [1, 1, 1, 1]
    assert [(r.start_pos, r.length) for r in S.streaks(full, ["label"]).collect()] == [(1, 4)]
    once = S.waits(hits_of(spark, "1000"), ["label"])
    assert S.record_latency(once, ["label"]).first().record == 0


def test_golden_draws(spark, golden):
    masks = {r.draw_id: r.mask for r in sets.set_masks(spark, golden).collect()}
    assert masks == {1: 32767, 2: 33553408, 3: 25852631, 4: 32767}
    profile = {r.draw_id: r.lengths for r in sets.value_run_profile(spark, golden).collect()}
    assert profile[3] == "3 1 2 1 4 1 1 2" and profile[1] == "15"
    strings = {r.draw_id: r.high_first for r in sets.indicator_strings(spark, golden).collect()}
    assert strings[3] == "1100010100111101011010111"
    hist = sorted((r.width, r.draws) for r in sets.value_run_histogram(spark, golden).collect())
    assert hist == [(1, 1), (2, 1), (3, 1), (4, 1), (15, 3)]
    legacy = sorted((r.width, r.draws) for r in sets.value_run_histogram_legacy(spark, golden).collect())
    assert legacy == [(1, 1), (2, 1), (4, 1)]
    overlaps = {r.overlap: r.draws for r in sets.carryover_histogram(spark, golden).collect()}
    assert overlaps[5] == 1 and overlaps[8] == 1 and overlaps[11] == 1 and sum(overlaps.values()) == 3
    repeated = sets.repeated_sets(spark, golden).collect()
    assert [(r.items, r.times, r.first_id, r.last_id) for r in repeated] == [(list(range(1, 16)), 2, 1, 4)]


def test_golden_item_stats(spark, golden):
    rows = {r.item: (r.frequency, r.latency, r.atypical) for r in frequency.item_stats(spark, golden).collect()}
    for item in (16, 17, 19, 21, 22, 23):
        assert rows[item] == (1, 2, True)
    for item in (4, 6, 9):
        assert rows[item] == (2, 0, False)
    for item in (18, 20, 24, 25):
        assert rows[item] == (2, 1, False)
    for item in (12, 13, 14, 15):
        assert rows[item] == (4, 0, False)
    test = stats.uniformity_test(spark, golden).first()
    assert test.statistic == pytest.approx(10.833333, abs=1e-6)
    assert test.df == 24 and test.p_value == pytest.approx(0.990152, abs=1e-6)


def test_geometric_fit_of_golden_waits(spark):
    rows = [("s", w - 1, 1, 0.6) for w in [4, 1, 2, 2, 1, 2, 1]]
    fit = INF.goodness_of_fit(spark.createDataFrame(rows, "s string, x long, r int, p double"), ["s"]).first()
    assert fit.pearson == pytest.approx(2.732143, abs=1e-6) and fit.pearson_df == 3
    assert fit.pearson_p == pytest.approx(0.434793, abs=1e-6)
    assert fit.lr == pytest.approx(4.087653, abs=1e-6) and fit.lr_df == 2
    assert fit.lr_p == pytest.approx(0.129532, abs=1e-6)


def test_binomial_helpers():
    from drawstats.functions.special import binom_two_sided, clopper_pearson

    assert binom_two_sided(7, 13, 0.6) == pytest.approx(0.778645, abs=1e-6)
    low, high = clopper_pearson(7, 13)
    assert low == pytest.approx(0.251345, abs=1e-6) and high == pytest.approx(0.807768, abs=1e-6)
