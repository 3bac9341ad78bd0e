"""End-to-end analysis: data quality checks, feature profiles and all cluster reports from a single fit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.jobs import job
from longshot.models.kmeans import KMeansSettings
from longshot.models.scaling import standardize
from longshot.operators import distributions, matchups, outcomes, profiling
from longshot.operators.quality import count_table_rows
from longshot.plans.analysis.matchups import build_matchups
from longshot.plans.archetypes.reports import ArchetypeReports
from longshot.runtime import run_concurrently, create_local_df
from longshot.sources.tables import TableFolder, resolve_output_folder

log = logging.getLogger(__name__)


def _write_checks(games: DataFrame, output: TableFolder) -> dict[str, DataFrame]:
    check_reports = output.write_all(
        {
            "feature_null_counts": profiling.count_nulls(games),
            "validate_features": profiling.validate_features(games),
        }
    )
    for check in check_reports["validate_features"].filter("NOT passed").collect():
        log.warning(
            "Check %s fails for %d of %d",
            check.check_name,
            check.n_failing,
            check.n_checked,
        )
    return check_reports


def _write_profiles(games: DataFrame, output: TableFolder) -> dict[str, DataFrame]:
    return output.write_all(
        {
            "feature_histograms": distributions.feature_histograms(games),
            "feature_correlations": profiling.feature_correlations(games),
            "feature_means": profiling.feature_means(matchups.reframe_underdog(games)),
        }
    )


def _write_comparison(
    underdog_games: DataFrame, output: TableFolder
) -> dict[str, DataFrame]:
    comparison = outcomes.outcome_comparison(
        outcomes.describe_features_by_outcome(underdog_games)
    )
    return output.write_all({"outcome_comparison": comparison})


def _write_archetypes(
    underdog_games: DataFrame, output: TableFolder, settings: KMeansSettings
) -> dict[str, DataFrame]:
    reports = ArchetypeReports(standardize(underdog_games), settings)
    return output.write_all(
        {
            "cluster_underdogs": reports.assignments(),
            "underdog_archetypes": reports.summary(),
            "archetype_centers": reports.centres(),
            "archetype_seed_means": reports.seed_means(),
            "archetype_top_features": reports.top_features(),
            "archetype_examples": reports.examples(),
            "feature_importance": reports.importance(),
            "archetype_profiles": reports.profiles(),
        }
    )


@job
def analyse_matchups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Write all reports from stored matchups and return each report's row count and input game count.

    `source` is read as a Parquet path if it contains a slash, and otherwise as a published table such
    as `longshot.matchups`. Failed checks are logged and do not stop the run.
    """
    output = resolve_output_folder(spark, target, "reports")
    games = matchups.drop_seed_pair(
        spark.read.parquet(source) if "/" in source else spark.table(source)
    )
    underdog_games = matchups.underdog_games(games)

    check_reports = _write_checks(games, output)
    reports_by_input = run_concurrently(
        spark,
        {
            "contests": lambda: check_reports | _write_profiles(games, output),
            "underdog_games": lambda: _write_comparison(underdog_games, output),
            "model_games": lambda: _write_archetypes(underdog_games, output, settings),
        },
    )
    game_counts = games.agg(
        F.count("*").alias("contests"),
        F.count_if(matchups.has_underdog()).alias("underdog_games"),
        F.count_if(matchups.has_underdog() & matchups.has_all_features()).alias(
            "model_games"
        ),
    ).first()
    row_counts = count_table_rows(
        {
            name: table
            for reports in reports_by_input.values()
            for name, table in reports.items()
        }
    )
    summary_rows = [
        (name, row_counts[name], game_counts[input_name])
        for input_name, reports in reports_by_input.items()
        for name in reports
    ]
    return create_local_df(
        spark, summary_rows, "report string, n_rows bigint, n_games bigint"
    )


@job
def run_analysis(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Build and write the matchups from the raw tables, then write all reports to the same folder."""
    output = resolve_output_folder(spark, target, "reports")
    output.write_parquet("matchups", build_matchups(spark, source))
    return analyse_matchups(spark, output.path_of("matchups"), output.path, settings)
