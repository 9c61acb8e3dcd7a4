"""One odd value must not stop a job, and jobs read no more than they need."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawstats.functions.special import betainc, binom_two_sided
from drawstats.operators import inference
from drawstats.plans import frequency, sets, stats
from drawstats.session import SHARE_INTERMEDIATES
from tests.history import draw_row, series_row, write_tables


def test_fit_survives_a_very_long_wait(spark):
    waits = [(1, x, 1, 0.6) for x in [0] * 60 + [1] * 25 + [2] * 10 + [5_000]] + [(2, x, 1, 0.5) for x in [0] * 50 + [1] * 25 + [2] * 25]
    got = {r.k: r for r in inference.goodness_of_fit(spark.createDataFrame(waits, "k int, x long, r int, p double"), ["k"]).collect()}
    assert got[1].pearson_p == 0 and got[1].reject and got[1].cells == 5_001
    assert got[2].pearson == pytest.approx(0.0, abs=1e-9) and got[2].pearson_df == 2 and not got[2].reject


def test_rate_of_one_has_no_statistic(spark):
    rates = spark.createDataFrame([(1, 5, 5, 1.0), (2, 4, 10, 0.5), (2, 6, 10, 0.5)], "k int, x long, n long, p double")
    got = {r.k: r.statistic for r in inference.proportions(rates, ["k"], F.col("p")).collect()}
    assert got[1] is None and got[2] == pytest.approx(0.8)


def test_binomial_tails():
    assert betainc(2.0, 3.0, 0.4)[0] == pytest.approx(0.5248)
    assert betainc(1e5, 2e5, 1 / 3)[0] == pytest.approx(0.5, abs=1e-3)
    # P(X >= 900) twice, for 1,000 fair trials, from exact integers.
    from math import comb

    exact = 2 * sum(comb(1000, k) for k in range(900, 1001)) / 2**1000
    assert binom_two_sided(np.array([900.0]), np.array([1000.0]), np.array([0.5]))[0] == pytest.approx(exact, rel=1e-9)


def test_item_stats_reads_only_what_it_needs(spark, data_root):
    plan = frequency.item_stats(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "revenue" not in plan.split("Relation")[0] and "payout_1" not in plan.split("Relation")[0]


def test_items_are_sorted_once_for_value_runs(spark, scratch):
    draws = [
        draw_row(1, 1, [5, 1, 2, 9, 4]), draw_row(1, 1, [5, 1, 2, 9, 4]), draw_row(1, 2, []), draw_row(1, 3, None),
        draw_row(1, 4, [3, None]), draw_row(1, 5, [9]), draw_row(2, 1, [1]),
    ]
    base = write_tables(spark, scratch, series=[series_row(1, 9, None)], draws=draws)
    shared = spark.conf.get(SHARE_INTERMEDIATES)
    spark.conf.set(SHARE_INTERMEDIATES, "false")  # kept draws would hide where they are sorted
    try:
        runs = sets.value_runs(spark, base)
    finally:
        spark.conf.set(SHARE_INTERMEDIATES, shared)
    assert sorted(map(tuple, runs.collect())) == [(1, 1, 1, 2), (1, 1, 4, 2), (1, 1, 9, 1), (1, 5, 9, 1)]
    assert runs._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 1


def test_periods_and_order_groups(spark, data_root):
    base = f"{data_root}/sf0.001"
    years = stats.uniformity_test_by_period(spark, base)
    assert years.groupBy("series_id", "year").count().where("count > 1").count() == 0 and years.count() > 0
    groups = stats.fitting_order_groups(spark, base)
    single = stats.smallest_fitting_order(spark, base).where("fit_order is not null").select("series_id", "fit_order", "item")
    assert groups.select("series_id", "fit_order", F.explode("items").alias("item")).exceptAll(single).count() == 0
    assert groups.agg(F.sum(F.size("items"))).first()[0] == single.count()
