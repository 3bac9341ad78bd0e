"""A logistic regression model that predicts whether an underdog wins.

With seventeen terms, Newton's method converges to the exact minimum in about six passes over the games.
Spark ML's solver needs several times as many and is a few digits less precise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from longshot.batches import sum_batches, to_matrix
from longshot.features import FEATURES, Z_SCORES
from longshot.models.scaling import ModelGames, FeatureScaler
from longshot.runtime import cached, create_local_df

TERMS = ("intercept", *FEATURES)
L2_PENALTY = 0.0005
MAX_ITERATIONS = 100

# Convergence is quadratic near the minimum: the remaining error is about the square of the last step.
STEP_TOLERANCE = 1e-6


def _compute_loss_gradient_hessian(
    games: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    """Return sums over all games as stacked rows: the log loss (repeated across row 0), gradient and Hessian."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        design = np.column_stack([np.ones(len(batch)), to_matrix(batch, Z_SCORES)])
        labels = batch["upset"].to_numpy()
        log_odds = design @ coefficients
        probs = np.exp(-np.logaddexp(0, -log_odds))
        loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        hessian = (design.T * probs * (1 - probs)) @ design
        return np.vstack(
            [np.full(len(TERMS), loss), (probs - labels) @ design, hessian]
        )

    return sum_batches(games, compute_batch_sums, (len(TERMS) + 2, len(TERMS)))


def _minimise_loss(
    games: DataFrame, n_games: int, upset_rate: float, l2_penalty: float
) -> np.ndarray:
    penalties = np.array([0, *[l2_penalty] * len(FEATURES)])
    best_coefs = np.array([np.log(upset_rate / (1 - upset_rate)), *[0] * len(FEATURES)])
    best_loss, step = np.inf, np.zeros(len(TERMS))
    for _ in range(MAX_ITERATIONS):
        candidate_coefs = best_coefs + step
        means = _compute_loss_gradient_hessian(games, candidate_coefs) / n_games
        loss = means[0, 0] + penalties @ candidate_coefs**2
        if loss > best_loss and not np.isclose(loss, best_loss):
            step /= 2
            continue
        best_coefs, best_loss = candidate_coefs, loss
        step = -np.linalg.solve(
            means[2:] + 2 * np.diag(penalties), means[1] + 2 * penalties * best_coefs
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return best_coefs + step
    raise RuntimeError(
        f"The logistic model has not settled after {MAX_ITERATIONS} passes"
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with `coefficients` for `TERMS` on the z-score scale and the training set's `upset_rate`."""

    scaling: FeatureScaler
    coefficients: np.ndarray
    upset_rate: float

    @classmethod
    def fit(
        cls, model_games: ModelGames, l2_penalty: float = L2_PENALTY
    ) -> LogisticModel | None:
        """Minimise the mean log loss plus `l2_penalty` times the sum of squared feature coefficients.

        Returns None unless both classes are present.
        """
        scaler = model_games.scaling
        with cached(model_games.games.selectExpr("upset", *Z_SCORES)) as games:
            upset_rate = games.selectExpr("avg(upset)").first()[0]
            if upset_rate in (None, 0, 1):
                return None
            return cls(
                scaler,
                _minimise_loss(games, scaler.n_games, upset_rate, l2_penalty),
                upset_rate,
            )

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict upset probabilities from unscaled features on the last axis, using the base rate where any is NaN."""
        log_odds = (
            self.coefficients[0]
            + self.scaling.standardize_array(features) @ self.coefficients[1:]
        )
        return np.nan_to_num((1 + np.tanh(log_odds / 2)) / 2, nan=self.upset_rate)


def compute_odds_ratios(
    model_games: ModelGames, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Return the upset odds ratio per standard deviation of each feature, holding the others constant.

    Returns no rows if only one class is present.
    """
    model = LogisticModel.fit(model_games, l2_penalty)
    odds_ratios = zip(TERMS, np.exp(model.coefficients), strict=True) if model else ()
    rows = [(term, ratio, model_games.scaling.n_games) for term, ratio in odds_ratios]
    return create_local_df(
        model_games.games.sparkSession,
        rows,
        "term string, odds_ratio double, n_games bigint",
    )
