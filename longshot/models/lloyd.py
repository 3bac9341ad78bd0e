"""Lloyd's algorithm for a single k-means problem, where each step takes one pass over the games.

Tasks compute partial statistics with `tally`, and `advance` updates the state from the merged result.
A restart with a missing centroid samples one from all games using k-means++; the others run Lloyd
iterations until they converge. Sampling is keyed on game ids, so it does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from longshot.models import arrays

# When k equals the number of seed bands, the first restart is initialized from the bands.
N_BANDS = 5

# Centroid updates are scaled by this factor. Any factor below 2 still lowers the cost in every
# pass (Drezner, 1992), and this value needs about half as many passes as a factor of 1.
OVER_RELAXATION_FACTOR = 1.8

# Squared distance below which a point is treated as identical to a centroid.
_SAME_POINT_TOLERANCE = 1e-10

# Per active restart: sums by cluster, lowest game id by cluster, and the best k-means++ candidate as (key, point).
ClusterStats = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge_tallies(one: ClusterStats, other: ClusterStats) -> ClusterStats:
    return (
        one[0] + other[0],
        np.minimum(one[1], other[1]),
        np.where(one[2][:, :1] <= other[2][:, :1], one[2], other[2]),
    )


def _hash_to_uniform(ids: np.ndarray, salt: list[int]) -> np.ndarray:
    """Map each id to a uniform value in (0, 1) with a salted multiply-xorshift hash."""
    hashes = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(salt).integers(0, 2**64, 3, np.uint64) | 1:
        hashes = (hashes + 1) * multiplier
        hashes ^= hashes >> 32
    return ((hashes >> 12) + 0.5) / 2**52


@dataclass
class LloydState:
    """State of a k-means fit. Arrays are indexed by restart, cluster and feature; missing centroids are NaN.

    `trial` holds the centroids for the next assignment step, and `anchors` those of the last completed
    one. `centres` (the cluster means), `sizes`, `costs` and `first_ids` describe that last assignment.
    """

    trial: np.ndarray
    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    first_ids: np.ndarray
    n_passes: np.ndarray
    can_draw: np.ndarray
    unsettled: np.ndarray
    seed: int
    tolerance: float
    max_passes: int
    overshoot: float = OVER_RELAXATION_FACTOR
    step: int = 0

    @classmethod
    def begin(
        cls, shape: tuple[int, int, int], seed: int, tolerance: float, max_passes: int
    ) -> LloydState:
        per_cluster = *np.zeros((2, *shape[:2])), np.zeros(shape[:2], np.int64)
        per_restart = (
            np.zeros(shape[0], int),
            np.ones(shape[0], bool),
            np.arange(shape[0]),
        )
        return cls(
            *np.full((3, *shape), np.nan),
            *per_cluster,
            *per_restart,
            seed,
            tolerance,
            max_passes,
        )

    @classmethod
    def from_bands_alone(cls, n_features: int, max_passes: int) -> LloydState:
        """Create a state for standard Lloyd iterations from the seed bands, without reinitializing empty clusters."""
        return replace(
            cls.begin((1, N_BANDS, n_features), 0, 0, max_passes),
            can_draw=np.zeros(1, bool),
            overshoot=1,
        )

    @property
    def is_finished(self) -> bool:
        return not len(self.unsettled)

    def _uses_bands(self, restart: int) -> bool:
        return self.step == restart == 0 and self.trial.shape[1] == N_BANDS

    def _draws(self, restart: int) -> bool:
        return self.can_draw[restart] and np.isnan(self.trial[restart]).any()

    def tally(
        self,
        game_ids: np.ndarray,
        bands: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray,
    ) -> ClusterStats:
        """Compute partial cluster statistics for a batch of games.

        Each cluster's sums are, in order: weight, squared norms, features and reassigned weight. The last
        is the total weight that the previous assignment's means would reassign, stored under cluster 0.
        """
        restarts = self.unsettled
        n_clusters = self.trial.shape[1]
        sq_norms = arrays.squared_norms(points)
        prev_centroids = (self.anchors, self.centres) if self.n_passes.any() else ()
        labels, *prev_labels = arrays.find_nearest_centroids(
            points,
            np.stack(
                [centroids[restarts] for centroids in (self.trial, *prev_centroids)]
            ),
        )
        if self._uses_bands(0):
            labels[0] = bands
        terms = np.column_stack(
            [np.ones(len(game_ids)), sq_norms, points, np.zeros(len(game_ids))]
        )
        terms *= weights[:, None]
        sums = arrays.cluster_sums(labels, n_clusters, terms)
        if prev_labels:
            anchor_labels, centre_labels = prev_labels
            sums[:, 0, -1] = (anchor_labels != centre_labels) @ weights
        first_ids = np.full((len(restarts), n_clusters), np.iinfo(np.int64).max)
        candidates = np.full((len(restarts), 1 + points.shape[1]), np.inf)
        for i, restart in enumerate(restarts):
            np.minimum.at(first_ids[i], labels[i], game_ids)
            if self._draws(restart):
                # Taking the minimum key samples a game in proportion to its weighted squared distance.
                distances = np.nan_to_num(
                    arrays.partial_squared_distances(points, self.trial[restart]).min(
                        axis=0
                    )
                    + sq_norms,
                    posinf=1,
                )
                exp_samples = -np.log(
                    _hash_to_uniform(game_ids, [self.seed, restart, self.step])
                )
                keys = np.where(
                    distances > _SAME_POINT_TOLERANCE,
                    exp_samples
                    / weights
                    / np.maximum(distances, _SAME_POINT_TOLERANCE),
                    np.inf,
                )
                candidates[i] = keys.min(), *points[keys.argmin()]
        return sums, first_ids, candidates

    def advance(self, stats: ClusterStats) -> None:
        is_active = [
            self._advance_start(*args)
            for args in zip(self.unsettled, *stats, strict=True)
        ]
        self.unsettled = self.unsettled[is_active]
        self.step += 1

    def _advance_start(
        self,
        restart: int,
        sums: np.ndarray,
        first_ids: np.ndarray,
        candidate: np.ndarray,
    ) -> bool:
        """Apply one update step to a restart and return whether it needs another pass."""
        centroids, sizes = self.trial[restart], sums[:, 0]
        means = sums[:, 2:-1] / np.where(sizes > 0, sizes, np.nan)[:, None]
        if self._uses_bands(restart):
            centroids[:] = means
            return True
        if self._draws(restart):
            self.can_draw[restart] = np.isfinite(candidate[0])
            if self.can_draw[restart]:
                centroids[np.isnan(centroids[:, 0]).argmax()] = candidate[1:]
                return True
        can_converge = self.n_passes[restart] and (
            self.sizes[restart].all() or not self.can_draw[restart]
        )
        if can_converge and sums[0, -1] <= self.tolerance * sizes.sum():
            return False

        relaxation = self.overshoot if self.n_passes[restart] and sizes.all() else 1
        self.anchors[restart], self.centres[restart] = centroids, means
        self.sizes[restart], self.first_ids[restart] = sizes, first_ids
        self.costs[restart] = np.fmax(
            sums[:, 1] - sizes * np.square(means).sum(axis=1), 0
        )
        self.trial[restart] = means + (relaxation - 1) * (means - centroids)
        self.n_passes[restart] += 1
        return bool(self.n_passes[restart] < self.max_passes)

    def cheapest(self, by_size: bool) -> tuple[np.ndarray, ...]:
        """Return the ids, anchors, centres, sizes and costs of the lowest-cost restart's non-empty clusters.

        If `by_size` is true, clusters are sorted by descending size, then by lowest game id.
        """
        best = np.round(self.costs.sum(axis=1) / self.sizes.sum(axis=1), 10).argmin()
        sizes = self.sizes[best]
        order = (
            np.lexsort((self.first_ids[best], -sizes))
            if by_size
            else np.arange(len(sizes))
        )
        non_empty = order[sizes[order] > 0]
        return non_empty, *(
            values[best, non_empty]
            for values in (self.anchors, self.centres, self.sizes, self.costs)
        )
