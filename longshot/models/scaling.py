"""Standardize features to z-scores, the input to every model."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.features import FEATURES, SEED_DIFF
from longshot.functions.basics import constant
from longshot.operators.matchups import ROLES, has_all_features
from longshot.operators.reshaping import aggregate_by_feature
from longshot.runtime import checkpoint, create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and population standard deviation over `n_games` games. Constant features scale to 0."""

    n_games: int
    means: list[float]
    deviations: list[float]
    features: tuple[str, ...] = FEATURES

    @property
    def z_scores(self) -> list[str]:
        return [f"z_{feature}" for feature in self.features]

    def standardize(self, games: DataFrame) -> DataFrame:
        """Add `z_<feature>` for every feature."""
        z_score_exprs = (
            (
                f"({name} - {mean!r}D) / {stddev!r}D AS z_{name}"
                if stddev
                else f"0D AS z_{name}"
            )
            for name, mean, stddev in zip(
                self.features, self.means, self.deviations, strict=True
            )
        )
        return games.selectExpr("*", *z_score_exprs)

    def standardize_array(self, values: np.ndarray) -> np.ndarray:
        return (values - self.means) / np.where(
            self.deviations, self.deviations, np.inf
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.features, self.means, self.deviations, strict=True)
        return create_local_df(
            spark, rows, "feature string, mean_value double, std_value double"
        )

    def restore_units(self, centroids: DataFrame) -> DataFrame:
        """Add `raw_value` by converting `z` back to the original units of the feature at `feature_pos`."""
        feature_index = F.col("feature_pos").cast("int")
        mean, stddev = (
            constant(values, "array<double>")[feature_index]
            for values in (self.means, self.deviations)
        )
        return centroids.withColumn("raw_value", F.col("z") * stddev + mean)


def stddev_pop_sql(column: str) -> str:
    """Return SQL for the population standard deviation, forced to 0 for a constant column to avoid rounding error."""
    return f"if(min({column}) < max({column}), stddev_pop({column}), 0D)"


def fit_scalers(
    games: DataFrame, by: str, features: Sequence[str] = FEATURES
) -> dict[int, FeatureScaler]:
    """Fit one scaler per group in a single pass. Intended for a small number of groups."""
    moments = aggregate_by_feature(
        games,
        features,
        [by],
        n_games="count(*)",
        mean="avg(value)",
        deviation=stddev_pop_sql("value"),
    )
    rows_by_group = defaultdict(list)
    for row in sorted(moments.collect(), key=lambda row: features.index(row.feature)):
        rows_by_group[row[by]].append(row)
    return {
        group: FeatureScaler(
            rows[0].n_games,
            [row.mean for row in rows],
            [row.deviation for row in rows],
            tuple(features),
        )
        for group, rows in rows_by_group.items()
    }


@dataclass(frozen=True)
class ModelGames:
    """Materialized underdog games with no missing features, along with their z-scores and the fitted scaler."""

    games: DataFrame
    scaling: FeatureScaler
    n_left_out: int


def materialize_games(underdog_games: DataFrame, features: Sequence[str]) -> DataFrame:
    """Checkpoint the model input. Models scan it many times, so repartition to remove any skew left by joins."""
    columns = dict.fromkeys(
        ["game_id", "league_id", "season", *ROLES, "upset", *features, SEED_DIFF]
    )
    return checkpoint(
        underdog_games.selectExpr(*columns)
        .repartition("game_id")
        .sortWithinPartitions("game_id")
    )


def scale_games(games: DataFrame, features: Sequence[str]) -> ModelGames:
    """Standardize the materialized games that have all `features`, and log how many are excluded."""
    scalers = fit_scalers(
        games.withColumn("is_whole", has_all_features(features)), "is_whole", features
    )
    empty_scaler = FeatureScaler(
        0, [0.0] * len(features), [0.0] * len(features), tuple(features)
    )
    scaler = scalers.get(True, empty_scaler)
    n_excluded = scalers.get(False, empty_scaler).n_games
    if n_excluded:
        log.warning(
            "%d underdog games lack a feature and are left out; %d remain",
            n_excluded,
            scaler.n_games,
        )
    return ModelGames(
        scaler.standardize(games.filter(has_all_features(features))), scaler, n_excluded
    )


def standardize(
    underdog_games: DataFrame, features: Sequence[str] = FEATURES
) -> ModelGames:
    """Standardize `features` across all leagues and seasons. The underdog games must have a `game_id`."""
    return scale_games(materialize_games(underdog_games, features), features)
