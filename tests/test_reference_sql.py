"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from drawstats.plans import catalog, draws, frequency, ingest, quality, sequences, sets, stats
from drawstats.plans.reference_sql import REFERENCE_SQL, STATISTIC_SQL
from tests.compare import assert_same, duck

JOBS = {
    "atypical_backtest": frequency.atypical_backtest,
    "longest_absences": sequences.longest_absences,
    "sales_by_rollovers": draws.sales_by_rollovers,
    "history_at_runs": quality.history_at_runs,
    "refresh_registered_series": catalog.refresh_registered_series,
    "replay_draw_range": frequency.replay_draw_range,
    "item_stats_by_key": frequency.item_stats_by_key,
    "award_ecdf_vs_geometric": stats.award_ecdf_vs_geometric,
    "box_plot_stats": stats.box_plot_stats,
    "reconcile_winner_counts": quality.reconcile_winner_counts,
    "winners_by_place": ingest.winners_by_place,
    "exchange_winner_files": ingest.exchange_winner_files,
    "streak_report_by_item": sequences.streak_report_by_item,
    "pair_frequencies": sets.pair_frequencies,
    "yearly_prize_balance": draws.yearly_prize_balance,
    "item_stats": frequency.item_stats,
    "item_stats_as_of": frequency.item_stats_as_of,
    "latency_rank": frequency.latency_rank,
    "award_hit_rate": draws.award_hit_rate,
    "repeated_sets": sets.repeated_sets,
    "carryovers": sets.carryovers,
    "carryover_frequencies": sets.carryover_frequencies,
    "draw_occurrences": sets.draw_occurrences,
    "set_masks": sets.set_masks,
    "award_status": draws.award_status,
    "recent_awards": draws.recent_awards,
    "select_draw_range": draws.select_draw_range,
    "latest_draw": draws.latest_draw,
    "history_summary": draws.history_summary,
    "item_waits": sequences.item_waits,
    "award_waits": sequences.award_waits,
    "waits_to_rth": sequences.waits_to_rth,
    "item_streaks": sequences.item_streaks,
    "wait_summary": sequences.wait_summary,
    "record_latency": sequences.record_latency,
    "streak_summary": sequences.streak_summary,
    "carryover_histogram": sets.carryover_histogram,
    "missing_draw_ids": quality.missing_draw_ids,
    "missing_draw_ranges": quality.missing_draw_ranges,
    "orphan_rows": quality.orphan_rows,
    "delete_draws": ingest.delete_draws,
    "open_history": ingest.open_history,
    "validate_draws": quality.validate_draws,
    "quarantine_summary": quality.quarantine_summary,
    "item_status": frequency.item_status,
    "item_timeline": frequency.item_timeline,
    "peak_latency": frequency.peak_latency,
    "history_replay": frequency.history_replay,
    "value_runs": sets.value_runs,
    "value_run_profile": sets.value_run_profile,
    "value_run_histogram": sets.value_run_histogram,
    "value_run_histogram_legacy": sets.value_run_histogram_legacy,
    "item_trials": sequences.item_trials,
    "award_trials": sequences.award_trials,
    "indicator_strings": sets.indicator_strings,
    "pack_trials": draws.pack_trials,
    "waits_with_streaks": sequences.waits_with_streaks,
    "award_streak_report": sequences.award_streak_report,
    "five_number_frequency": stats.five_number_frequency,
    "wait_box_stats": stats.wait_box_stats,
    "wait_outliers": stats.wait_outliers,
    "ecdf_vs_geometric": stats.ecdf_vs_geometric,
    "register_series": catalog.register_series,
    "normalize_winner_places": ingest.normalize_winner_places,
    "unpack_trials": catalog.unpack_trials,
    "registered_waits": catalog.registered_waits,
    "registered_streaks": catalog.registered_streaks,
    "registered_waits_with_streaks": catalog.registered_waits_with_streaks,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, base), duck(base), REFERENCE_SQL[name])


STATISTIC_JOBS = {
    "award_wait_report": stats.award_wait_report,
    "uniformity_test": stats.uniformity_test,
    "uniformity_test_corrected": stats.uniformity_test_corrected,
    "proportions_test_pooled": stats.proportions_test_pooled,
    "proportions_test_fixed": stats.proportions_test_fixed,
    "geometric_fit": stats.geometric_fit,
    "kruskal_wallis_waits": stats.kruskal_wallis_waits,
    "kruskal_wallis_streaks": stats.kruskal_wallis_streaks,
    "negative_binomial_fit": stats.negative_binomial_fit,
    "award_geometric_fit": stats.award_geometric_fit,
    "carryover_uniformity_test": stats.carryover_uniformity_test,
}


def test_every_statistic_has_a_job():
    assert set(STATISTIC_SQL) == set(STATISTIC_JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATISTIC_JOBS))
def test_statistics_match_reference(spark, data_root, folder, name):
    """Test statistics and degrees of freedom; p-values come from the chi-square tail."""
    base = f"{data_root}/{folder}"
    con = duck(base)
    columns = con.sql(STATISTIC_SQL[name]).columns
    assert_same(STATISTIC_JOBS[name](spark, base).select(*columns), con, STATISTIC_SQL[name])
