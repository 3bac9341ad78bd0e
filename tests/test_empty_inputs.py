"""Test that jobs that fit models, iterate or write output handle empty inputs, such as a league with no games yet."""

from __future__ import annotations

from functools import partial

from longshot.jobs import get_all_jobs
from longshot.runtime import run_concurrently
from longshot.schemas import RAW_SCHEMAS
from tests.samples import write_raw

EMPTY_OUTPUT_JOBS = """
    ingest_stat_endpoints union_point_dist upsert_ratings merge_result_corrections publish_tables
    incremental_clean_games resolve_name_chains resolve_team_identities suggest_name_matches feature_histograms
    feature_pca refine_seed_bands choose_cluster_count walk_forward_backtest archetype_stability league_archetypes
    similar_underdogs upset_logistic upset_forest bracket_cheat_sheet stream_ingest_responses stream_archetype_scoring
    stream_upset_tally carry_new_fields cluster_chosen_features bracket_advance_odds
""".split()
FIXED_ROW_COUNTS = {
    "run_cleaning": 7,
    "run_analysis": 14,
    "underdog_funnel": 6,
    "mapping_distinct_counts": 3,
    "upset_gap_sensitivity": 15,
    "prune_collinear_features": 19,
    "outcome_comparison": 16,
    "feature_significance": 16,
    "bootstrap_mean_gaps": 16,
}


def test_jobs_handle_empty_tables(spark, tmp_path):
    source = write_raw(tmp_path, **dict.fromkeys(RAW_SCHEMAS, ()))
    jobs = get_all_jobs()

    def count_rows(name):
        return len(jobs[name](spark, source).collect())

    expected = dict.fromkeys(EMPTY_OUTPUT_JOBS, 0) | FIXED_ROW_COUNTS
    assert (
        run_concurrently(spark, {name: partial(count_rows, name) for name in expected})
        == expected
    )
