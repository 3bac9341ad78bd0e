"""Compute each team's exact probability of winning each bracket round from pairwise win probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.batches import to_matrix
from longshot.features import FEATURES, SEED_DIFF, WIN_PCT_DIFF
from longshot.functions.tournament import is_seed_code
from longshot.models.logistic import LogisticModel
from longshot.operators.joins import skew_safe_join
from longshot.rules import MAIN_DRAW, TOSS_UP_GAP

# Regions, and seed lines within a region, in bracket order: adjacent entries play each other first.
REGIONS = "WXYZ"
SEED_LINE_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
MAX_TEAMS_IN_SLOT = 2

_TEAM_COLUMNS = ["league_id", "team_id", "team_name", "seed_num"]
_TEAM_FEATURE_EXPRS = {
    WIN_PCT_DIFF: "try_divide(wins, wins + losses)",
    SEED_DIFF: "seed_num",
}


def assign_bracket_slots(seedings: DataFrame) -> DataFrame:
    """Deduplicate one season's parsed seedings and add a zero-based `slot` and any exclusion reason in `problem`."""
    line_index = F.array_position(F.lit(list(SEED_LINE_ORDER)), F.col("seed_num")) - 1
    slot = (F.instr(F.lit(REGIONS), F.col("region")) - 1) * len(
        SEED_LINE_ORDER
    ) + line_index
    with_slots = seedings.distinct().withColumn(
        "slot", F.when(is_seed_code("seed_code"), slot)
    )
    slot_counts = (
        with_slots.filter("slot IS NOT NULL").groupBy("league_id", "slot").count()
    )
    max_slot_counts = slot_counts.groupBy("league_id").agg(
        F.max("count").alias("fullest")
    )
    reason = F.when(F.isnull("slot"), "malformed code").when(
        F.col("fullest") > MAX_TEAMS_IN_SLOT, "crowded league"
    )
    return (
        skew_safe_join(with_slots, max_slot_counts, ["league_id"])
        .withColumn("problem", reason)
        .drop("fullest")
    )


def compute_advance_probabilities(
    slots: np.ndarray, win_probs: np.ndarray
) -> np.ndarray:
    """Return the probability of winning each main-draw round, shaped (round, team), from pairwise `win_probs`."""
    off_diagonal = ~np.eye(len(slots), dtype=bool)
    advance_probs = [np.ones(len(slots))]
    # The highest differing bit of two slots gives the round they meet in. Teams sharing a slot meet in a play-in.
    matchup_round = np.frexp(slots[:, None] ^ slots)[1]
    for round_index in range(len(MAIN_DRAW) + 1):
        opponents = off_diagonal & (matchup_round == round_index)
        advance_probs.append(
            advance_probs[-1]
            * np.where(
                opponents.any(axis=1), (opponents * win_probs) @ advance_probs[-1], 1
            )
        )
    return np.array(advance_probs[2:])


def predict_advancement(teams: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Return one win probability per team and round, or no rows if `model` is None.

    `teams` must include slots, names and profiles. A bracket has at most 128 teams, so each is
    computed in a single task.
    """

    def predict_league(league_teams: pa.Table) -> pa.Table:
        league_teams = league_teams.sort_by("team_id")
        feature_matrix = to_matrix(league_teams, FEATURES)
        feature_diffs = feature_matrix[:, None] - feature_matrix
        upset_probs = model.chances(feature_diffs)
        seed_gaps = feature_diffs[..., FEATURES.index(SEED_DIFF)]
        win_probs = np.select(
            [seed_gaps > TOSS_UP_GAP, seed_gaps < -TOSS_UP_GAP],
            [upset_probs, 1 - upset_probs.T],
            0.5,
        )
        advance_probs = compute_advance_probabilities(
            league_teams["slot"].to_numpy(), win_probs
        )
        rows = league_teams.select(_TEAM_COLUMNS).take(
            np.tile(np.arange(len(league_teams)), len(MAIN_DRAW))
        )
        rounds = pa.array(np.repeat(list(MAIN_DRAW), len(league_teams)))
        return rows.append_column("round_name", rounds).append_column(
            "win_probability", pa.array(advance_probs.ravel())
        )

    feature_exprs = (
        f"{_TEAM_FEATURE_EXPRS.get(name, name.replace('diff_', 'rank_'))} AS {name}"
        for name in FEATURES
    )
    output_schema = f"{teams.select(_TEAM_COLUMNS).schema.toDDL()}, round_name string, win_probability double"
    team_features = teams.filter(F.lit(model is not None)).selectExpr(
        *_TEAM_COLUMNS, "slot", *feature_exprs
    )
    return team_features.groupBy("league_id").applyInArrow(
        predict_league, output_schema
    )
