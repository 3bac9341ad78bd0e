"""Upset aggregations by seed, tournament, team and coach. The input is games with seeds and upset flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.tournament import game_sort_keys, upset_aggregates
from longshot.operators.graphs import resolve_chains
from longshot.operators.joins import skew_safe_join
from longshot.operators.matchups import filter_underdogs, has_underdog
from longshot.operators.reshaping import unpivot_team_sides
from longshot.rules import BOTTOM_SEED, TOURNAMENT_KEY
from longshot.runtime import checkpoint

ENTRANT_KEY = (*TOURNAMENT_KEY, "team_id")


def upset_rate(games: DataFrame) -> DataFrame:
    return games.agg(*upset_aggregates())


def compute_funnel(
    games: DataFrame, stages: Mapping[str, Column], first_stage_no: int = 1
) -> DataFrame:
    """Count the games and upsets remaining after each successive filter, in a single pass."""
    cumulative_filter, stage_structs = F.lit(True), []
    for stage_no, (stage, condition) in enumerate(stages.items(), start=first_stage_no):
        cumulative_filter &= condition
        stage_structs.append(
            F.struct(
                F.lit(stage_no).cast("bigint").alias("stage_no"),
                F.lit(stage).alias("stage"),
                F.count_if(cumulative_filter).alias("n_games"),
                F.count_if(cumulative_filter & (F.col("upset") == 1)).alias("n_upsets"),
            )
        )
    counts = games.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )
    return counts.selectExpr(
        "*",
        "n_games - n_upsets AS n_non_upsets",
        "try_divide(n_upsets, n_games) AS upset_rate",
    )


def _seed_pairing_columns() -> list[Column]:
    return [
        F.least("w_seed", "l_seed").alias("fav_seed"),
        F.greatest("w_seed", "l_seed").alias("dog_seed"),
    ]


def seed_pairing_upsets(games: DataFrame) -> DataFrame:
    """Compute the upset rate and the underdog's mean score margin for each seed pairing."""
    mean_margin = F.expr(
        "avg(if(upset = 1, w_score - l_score, l_score - w_score)) AS mean_dog_margin"
    )
    return (
        filter_underdogs(games)
        .groupBy(*_seed_pairing_columns())
        .agg(*upset_aggregates(), mean_margin)
    )


def tournament_surprise(games: DataFrame) -> DataFrame:
    """Compare each tournament's upset count with the count expected from its seed pairings.

    `surprise` is the z-score of the upset count, or null if the variance is zero.
    """
    pairing_counts = checkpoint(
        filter_underdogs(games)
        .groupBy(*TOURNAMENT_KEY, *_seed_pairing_columns())
        .agg(*upset_aggregates())
    )
    baseline_rates = pairing_counts.groupBy("fav_seed", "dog_seed").agg(
        F.expr("sum(n_upsets) / sum(n_games) AS chance")
    )
    excess_upsets = "sum(n_upsets - n_games * chance)"
    variance = "sum(n_games * chance * (1 - chance))"
    # Safe to broadcast: seeds have two digits, so there are fewer than 5,000 pairings.
    return (
        pairing_counts.join(F.broadcast(baseline_rates), ["fav_seed", "dog_seed"])
        .groupBy(*TOURNAMENT_KEY)
        .agg(
            F.sum("n_games").alias("n_games"),
            F.sum("n_upsets").alias("n_upsets"),
            F.expr("sum(n_games * chance) AS expected_upsets"),
            F.expr(f"try_divide({excess_upsets}, sqrt({variance})) AS surprise"),
        )
    )


def upset_cube(games: DataFrame) -> DataFrame:
    """Compute upset rates by league, season and round with all subtotals; null marks a rolled-up dimension.

    Games are pre-aggregated so that the cube expands one row per group instead of one per game.
    """
    dimensions = (*TOURNAMENT_KEY, "round_name")
    count_exprs = {
        "n_games": F.count("*"),
        "n_underdog_games": F.count_if(has_underdog()),
        "n_upsets": F.sum("upset"),
    }
    group_counts = games.groupBy(*dimensions).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    cube = group_counts.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    return cube.selectExpr(
        "*",
        "n_upsets / n_games AS upset_rate",
        "try_divide(n_upsets, n_underdog_games) AS dog_win_rate",
    )


def upset_gap_sensitivity(
    games: DataFrame, max_gap: int = BOTTOM_SEED - 1
) -> DataFrame:
    """Compute upset counts and rates for each seed gap threshold from 1 to `max_gap`."""
    margin_counts = games.groupBy(F.expr("w_seed - l_seed AS margin")).agg(
        F.count("*").alias("n")
    )
    gap_structs = ", ".join(
        f"struct({gap}L AS min_gap, coalesce(sum(n) FILTER (WHERE abs(margin) >= {gap}), 0) AS n_eligible, "
        f"coalesce(sum(n) FILTER (WHERE margin >= {gap}), 0) AS n_upsets)"
        for gap in range(1, max_gap + 1)
    )
    return (
        margin_counts.agg(
            F.expr(f"array({gap_structs}) AS gaps"), F.sum("n").alias("n_games")
        )
        .select(F.inline("gaps"), "n_games")
        .withColumn("dog_win_rate", F.try_divide("n_upsets", "n_eligible"))
        .withColumn("upset_rate", F.try_divide("n_upsets", "n_games"))
        .drop("n_games")
    )


def cinderella_runs(games: DataFrame, min_upsets: int = 2) -> DataFrame:
    """Return teams that upset at least `min_upsets` distinct opponents in a tournament, with their last round."""
    opponent_results = (
        unpivot_team_sides(games, own=("team_id", "seed"), opposing=("team_id", "seed"))
        .groupBy(*ENTRANT_KEY, "seed", "opponent_team_id", "opponent_seed")
        .agg(
            F.expr("any(won) AS beat"),
            F.expr("any(won AND upset = 1) AS upset"),
            F.max(F.struct(*game_sort_keys(), "won", "round_name")).alias("last_game"),
        )
    )
    runs = opponent_results.groupBy(*ENTRANT_KEY, F.col("seed").alias("seed_num")).agg(
        F.count_if("beat").alias("n_wins"),
        F.count_if("upset").alias("n_upsets"),
        F.expr("min(opponent_seed) FILTER (WHERE beat) AS best_seed_beaten"),
        F.expr("max(last_game).round_name AS last_round"),
        F.expr("max(last_game).won AS won_last"),
    )
    return runs.filter(F.col("n_upsets") >= min_upsets)


def count_seeded_team_wins(games: DataFrame) -> DataFrame:
    """Count the distinct opponents each seeded team beat in each tournament, as `n_wins`."""
    team_games = unpivot_team_sides(
        games, own=("team_id", "seed"), opposing=("team_id",)
    ).filter("seed IS NOT NULL")
    return team_games.groupBy(*ENTRANT_KEY, "seed").agg(
        F.expr("count(DISTINCT if(won, opponent_team_id, NULL)) AS n_wins")
    )


def coach_wins_over_seed(appearances: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each coach's wins with the mean wins of teams with the same seeds.

    `appearances` is the output of `count_seeded_team_wins` with team names attached.
    """
    coaches = ratings.select("team_name", "season", "coach").distinct()
    coach_seed_totals = checkpoint(
        skew_safe_join(appearances, coaches, ["team_name", "season"])
        .groupBy("coach", "seed")
        .agg(F.count("*").alias("n_appearances"), F.sum("n_wins").alias("n_wins"))
    )
    seed_baselines = coach_seed_totals.groupBy("seed").agg(
        F.expr("sum(n_wins) / sum(n_appearances) AS usual_wins")
    )
    # Safe to broadcast: seeds have two digits, so there are at most 100 rows.
    return (
        coach_seed_totals.filter("coach IS NOT NULL")
        .join(F.broadcast(seed_baselines), "seed")
        .groupBy("coach")
        .agg(
            F.sum("n_appearances").alias("n_appearances"),
            F.sum("n_wins").alias("n_wins"),
            F.expr("sum(n_appearances * usual_wins) AS expected_wins"),
        )
        .withColumn("win_ratio", F.try_divide("n_wins", "expected_wins"))
    )


def elimination_chains(games: DataFrame) -> DataFrame:
    """Link each team to the first opponent that beat it, and follow the chain to an unbeaten team, counting upsets."""
    first_loss = F.min(
        F.when(~F.col("won"), F.struct(*game_sort_keys(), "opponent_team_id", "upset"))
    )
    eliminations = (
        unpivot_team_sides(games, opposing=("team_id",))
        .groupBy(*ENTRANT_KEY)
        .agg(first_loss.alias("loss"))
        .selectExpr(
            *ENTRANT_KEY,
            "loss.opponent_team_id AS eliminated_by",
            "bigint(loss IS NOT NULL) AS n_steps",
            "coalesce(loss.upset, 0) AS n_upsets",
        )
    )
    chains = resolve_chains(
        eliminations,
        "team_id",
        "eliminated_by",
        totals=("n_steps", "n_upsets"),
        within=TOURNAMENT_KEY,
    )
    return chains.selectExpr(
        *ENTRANT_KEY, "eliminated_by", "chain_end AS champion_id", "n_steps", "n_upsets"
    )
