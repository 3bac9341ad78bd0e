"""Score a new season with models that were not trained on that season's data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import FEATURES
from longshot.jobs import job
from longshot.models import bracket
from longshot.models.archetypes import ArchetypeModel
from longshot.models.kmeans import KMeansSettings
from longshot.models.logistic import LogisticModel
from longshot.models.scaling import standardize
from longshot.operators import matchups
from longshot.operators.cleaning import NO_SIDE_PREFIX, attach_names, filter_seasons
from longshot.operators.ordering import add_group_row_number
from longshot.plans.archetypes.reports import model_games, load_model_games_with_row_ids
from longshot.plans.study import Study
from longshot.rules import NEW_SEASON, Seasons
from longshot.runtime import (
    checkpoint,
    run_concurrently,
    create_local_df,
    new_fallback_output_path,
)
from longshot.sources.tables import resolve_output_folder

log = logging.getLogger(__name__)


def saved_model(
    spark: SparkSession, study: Study, folder: str | None
) -> ArchetypeModel:
    """Load the archetype model from `folder`, first fitting and saving one if none exists.

    Fitting requires a `study` created with `numbered=True`.
    """
    folder = folder or new_fallback_output_path(spark, "model")
    if ArchetypeModel.load(spark, folder) is None:
        ArchetypeModel.fit(standardize(study.underdog_games())).save(spark, folder)
    return ArchetypeModel.load(spark, folder)


@job
def fit_archetype_model(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit the archetype model, save it as the latest version in the `model` folder, and return its clusters."""
    fitted_model = ArchetypeModel.fit(model_games(spark, source), settings)
    fitted_model.save(spark, model or new_fallback_output_path(spark, "model"))
    cluster_rows = zip(
        range(len(fitted_model.centres)),
        fitted_model.upset_rates,
        fitted_model.centres,
        strict=True,
    )
    return create_local_df(
        spark,
        cluster_rows,
        "cluster_id bigint, upset_rate double, centre array<double>",
    )


def _score_new_games(
    spark: SparkSession, study: Study, folder: str | None, games: DataFrame
) -> DataFrame:
    """Score new games, checkpointing them concurrently with loading or fitting the model."""
    tasks = {
        "model": partial(saved_model, spark, study, folder),
        "games": partial(checkpoint, games),
    }
    results = run_concurrently(spark, tasks)
    return results["model"].score(results["games"])


@job
def score_new_season(
    spark: SparkSession, source: str, model: str | None = None, season: int = NEW_SEASON
) -> DataFrame:
    """Assign a season's underdogs to the archetypes in the `model` folder and add the historical upset rates."""
    study = Study.of(spark, source, numbered=True)
    game_columns = ("game_id", "dog_team", "fav_team")
    games = study.numbered_underdog_games(Seasons(season, season)).selectExpr(
        *game_columns, *FEATURES
    )
    return _score_new_games(spark, study, model, games).select(
        *game_columns, "seed_diff", "cluster_id", "sq_distance", "past_upset_rate"
    )


@job
def bracket_cheat_sheet(
    spark: SparkSession, source: str, model: str | None = None, season: int = NEW_SEASON
) -> DataFrame:
    """Rank each league's opening-round underdogs by their archetype's historical upset rate.

    Pairings are derived from the seedings, so the season's game results are not required.
    """
    study = Study.of(spark, source, numbered=True)
    season_range = Seasons(season, season)
    pairings = matchups.build_opening_pairings(
        filter_seasons(study.seedings, season_range)
    ).drop("w_seed", "l_seed")
    games = matchups.underdog_games(
        matchups.join_entrants(pairings, study.entrants(season_range))
    )
    games = games.withColumnsRenamed(
        {"l_team_id": "dog_team_id", "w_team_id": "fav_team_id"}
    )

    pairing_columns = (
        "league_id",
        "region",
        "dog_team_id",
        "fav_team_id",
        "dog_team",
        "fav_team",
    )
    scored = _score_new_games(
        spark, study, model, games.selectExpr(*pairing_columns, *FEATURES)
    )
    picks = scored.select(
        *pairing_columns, "seed_diff", "cluster_id", "past_upset_rate"
    )
    sort_order = [F.desc("past_upset_rate"), "seed_diff", "dog_team_id", "fav_team_id"]
    return add_group_row_number(picks, ["league_id"], sort_order, "pick_rank")


@job
def bracket_advance_odds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    season: int = NEW_SEASON,
) -> DataFrame:
    """Compute each seeded team's pre-tournament probability of winning each round, including the final.

    Games are treated as independent and predicted by the logistic model; toss-ups are 50/50. Seedings with a
    malformed code, and leagues with more than two teams in a slot, are excluded and written to `left_out_seedings`.
    """
    study = Study.of(spark, source)
    season_range = Seasons(season, season)
    bracket_slots = checkpoint(
        bracket.assign_bracket_slots(filter_seasons(study.seedings, season_range))
    )
    excluded = bracket_slots.filter("problem IS NOT NULL").select(
        "league_id", "team_id", "seed_code", "problem"
    )
    excluded = resolve_output_folder(spark, target, "odds").write_parquet(
        "left_out_seedings", excluded
    )
    for problem, *counts in (
        excluded.groupBy("problem")
        .agg(F.count("*"), F.count_distinct("league_id"))
        .collect()
    ):
        log.warning("Left out %d seedings in %d leagues: %s", *counts, problem)

    valid_seedings = attach_names(
        bracket_slots.filter("problem IS NULL"), study.teams, NO_SIDE_PREFIX
    )
    teams = valid_seedings.join(
        study.entrants(season_range).drop("team_name"), ["season", "team_id"], "left"
    )
    return bracket.predict_advancement(
        teams, LogisticModel.fit(load_model_games_with_row_ids(spark, source))
    )
