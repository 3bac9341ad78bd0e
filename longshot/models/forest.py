"""A Spark ML random forest that predicts whether an underdog wins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.features import FEATURES, SEED_DIFF
from longshot.operators.ordering import add_group_row_number

# Bootstrap sampling is per partition, so partitioning must depend only on the data to be reproducible.
GAMES_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The minimum leaf size is large because upsets are noisy."""

    trees: int = 40
    depth: int = 6
    min_leaf_games: int = 20
    seed: int = 42


def _assemble_features(games: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        games
    )


def train_forest(
    games: DataFrame, settings: ForestSettings = ForestSettings()
) -> RandomForestClassificationModel | None:
    """Train a reproducible random forest on the unscaled features, or return None if `games` is empty."""
    n_games = games.count()
    if not n_games:
        return None
    n_partitions = max(MIN_PARTITIONS, math.ceil(n_games / GAMES_PER_PARTITION))
    partitioned = games.repartition(n_partitions, "game_id").sortWithinPartitions(
        "game_id"
    )
    labelled = partitioned.select(
        *FEATURES,
        F.col("upset").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_games,
        seed=settings.seed,
    )
    return classifier.fit(_assemble_features(labelled))


def predict_upset_probabilities(
    model: RandomForestClassificationModel | None, games: DataFrame
) -> DataFrame:
    """Add `upset_probability` to the games, or return no rows if `model` is None."""
    if model is None:
        return games.limit(0).withColumn(
            "upset_probability", F.lit(None).cast("double")
        )
    predictions = model.transform(_assemble_features(games))
    return predictions.select(
        *games.columns, vector_to_array("probability")[1].alias("upset_probability")
    )


def calibrate_probabilities(
    predictions: DataFrame, upset_rate: float | None
) -> DataFrame:
    """Linearly rescale `upset_probability` towards 0 or 1 so that its mean equals `upset_rate`.

    Trees isolate a heavily duplicated game in its own leaf, so its contribution to the training base
    rate would otherwise be lost. Calibration preserves the ranking of the predictions and does not
    use their labels.
    """
    prob = F.col("upset_probability")
    mean = predictions.agg(F.avg(prob)).first()[0]
    if mean is None or mean == upset_rate:
        return predictions
    calibrated = (
        prob * (upset_rate / mean)
        if upset_rate < mean
        else 1 - (1 - prob) * ((1 - upset_rate) / (1 - mean))
    )
    return predictions.withColumn("upset_probability", calibrated)


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score for `upset_probability`, and ROC AUC for a seed-gap baseline.

    AUC is computed exactly from the rank sum of the upsets, using the average rank for ties.
    """
    scores = predictions.selectExpr(
        "game_id",
        "upset",
        f"""stack(2,
            'forest', upset_probability, pow(upset_probability - upset, 2),
            'seed_gap', double(-{SEED_DIFF}), NULL
        ) AS (forecast, score, error)""",
    )
    score_groups = add_group_row_number(
        scores, ["forecast"], ["score", "game_id"], "place"
    ).groupBy("forecast", "score")
    agg_exprs = (
        "count(*) AS n",
        "double(sum(upset)) AS won",
        "avg(place) AS place",
        "sum(error) AS error",
    )
    score_groups = score_groups.agg(*map(F.expr, agg_exprs))
    mann_whitney_u = "sum(won * place) - sum(won) * (sum(won) + 1) / 2"
    return score_groups.groupBy("forecast").agg(
        F.expr("sum(n) AS n_games"),
        F.expr(f"try_divide({mann_whitney_u}, sum(won) * sum(n - won)) AS roc_area"),
        F.expr("sum(error) / sum(n) AS brier"),
    )
