"""Near-duplicate detection for embeddings using multi-probe LSH on the E8 lattice.

Each hash table randomly projects a unit vector to a few eight-dimensional blocks and decodes
every block to its nearest E8 point (Conway and Sloane, 1982; Jegou et al., 2008). This gives the
vector's home cell. The neighbouring cells with the closest boundaries are also probed. Candidate
pairs that collide in a cell are verified by exact cosine similarity.

Identical vectors are deduplicated before hashing. Large cells are split into tiles of bounded size,
and each tile emits only link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import find_run_offsets, rebatch_by_key
from longshot.llm.exchange import find_duplicate_keys
from longshot.llm.frames import Scratch
from longshot.operators.graphs import find_connected_components
from longshot.operators.joins import skew_safe_join
from longshot.operators.ordering import add_global_row_number

_VECTORS_PER_CHUNK = 256


@dataclass(frozen=True)
class LatticeSettings:
    """LSH settings. Vectors are linked when their cosine similarity is at least `threshold`.

    The projections are scaled so that two vectors at the threshold differ by `jitter` lattice units
    per coordinate. More `blocks` make cells more selective; more `tables` and `probes` raise recall.
    """

    threshold: float = 0.93
    tables: int = 12
    blocks: int = 3
    probes: int = 6
    jitter: float = 0.15
    tile_size: int = 1024
    seed: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The cosine threshold must lie between 0 and 1")


def e8_neighbours() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to a point's adjacent Voronoi cells."""
    axes = np.eye(8)
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points, checking both cosets: integer points with an even sum, and those shifted by 1/2."""

    def nearest_d8(coords: np.ndarray) -> np.ndarray:
        rounded = np.rint(coords)
        is_max_error = np.abs(coords - rounded).argmax(
            axis=-1, keepdims=True
        ) == np.arange(8)
        has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 == 1
        return rounded + (is_max_error & has_odd_sum) * np.where(
            coords >= rounded, 1, -1
        )

    integer = nearest_d8(points)
    half_integer = nearest_d8(points - 0.5) + 0.5
    errors = [
        np.sum((points - candidate) ** 2, axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _LshTables:
    """Hash tables for vectors of a given dimension. A cell's key is a random linear form of its lattice points."""

    def __init__(self, dimensions: int, settings: LatticeSettings):
        rng = np.random.default_rng([settings.seed, dimensions])
        self._shape = (settings.tables, settings.blocks, 8)
        self._probes = settings.probes
        self._projection = np.rint(
            256 * rng.standard_normal((dimensions, np.prod(self._shape)))
        )
        self._scale = (
            settings.jitter / np.sqrt(2 - 2 * settings.threshold) / 256 / 2**20
        )
        self._shifts = rng.uniform(0, 2, self._shape)
        self._forms = rng.integers(-(2**63), 2**63, self._shape)
        self._origins = rng.integers(-(2**63), 2**63, (settings.tables, 1))
        self._neighbours = e8_neighbours()
        self._key_steps = (
            self._forms @ (2 * self._neighbours.T).astype(np.int64)
        ).reshape(settings.tables, -1)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell keys for each table, home cell first.

        Both matrix products use integer values, so they are exact and every task computes the same cells.
        """
        points = (
            np.rint(unit_vectors * 2**20) @ self._projection * self._scale
        ).reshape(-1, *self._shape) + self._shifts
        lattice_points = nearest_e8(points)
        keys = ((2 * lattice_points).astype(np.int64) * self._forms).sum(axis=(2, 3))[
            ..., None
        ] + self._origins
        probe_scores = np.rint((points - lattice_points) * 2**18).reshape(
            -1, 8
        ).astype("f4") @ self._neighbours.T.astype("f4")
        probe_scores = probe_scores.reshape(len(unit_vectors), len(self._forms), -1)
        cells = [keys]
        for _ in range(self._probes):
            best_probe = probe_scores.argmax(axis=2, keepdims=True)
            np.put_along_axis(probe_scores, best_probe, -np.inf, axis=2)
            cells.append(
                keys + np.take_along_axis(self._key_steps[None], best_probe, axis=2)
            )
        return np.concatenate(cells, axis=2)


def hash_cells(vectors: pa.Array, settings: LatticeSettings) -> np.ndarray:
    """Return cell keys with shape (vectors, tables, 1 + probes), home cell first. Vectors may differ in length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    cells = np.empty((len(vectors), settings.tables, 1 + settings.probes), np.int64)
    for length in np.unique(lengths):
        tables = _LshTables(length, settings)
        indices = np.flatnonzero(lengths == length)
        for chunk in np.split(
            indices, range(_VECTORS_PER_CHUNK, len(indices), _VECTORS_PER_CHUNK)
        ):
            cells[chunk] = tables.cells(_normalize_rows(vectors.take(chunk)))
    return cells


def _find_cell_collisions(nodes: DataFrame, settings: LatticeSettings) -> DataFrame:
    """Return (`node`, `cell`, `table`, `home`) for each entry in a cell with multiple entries."""
    cells_per_table = 1 + settings.probes
    cells_per_node = settings.tables * cells_per_table

    def hash_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cells = (
            hash_cells(batch["embedding"], settings)
            ^ batch["scope"].to_numpy()[:, None, None]
        )
        return (
            np.add.outer(
                batch["node"].to_numpy() * cells_per_node, np.arange(cells_per_node)
            ).ravel(),
            cells.ravel() & ~1,
        )

    embeddings = nodes.select("node", "scope", "embedding")
    return find_duplicate_keys(
        embeddings,
        hash_batch,
        nodes.count() * cells_per_node,
        between_owners=False,
        cut=iter,
    ).selectExpr(
        f"owner DIV {cells_per_node} AS node",
        "key AS cell",
        f"owner % {cells_per_node} DIV {cells_per_table} AS table",
        f"owner % {cells_per_table} = 0 AS home",
    )


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _verify_candidates(
    settings: LatticeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """In each tile, compare query vectors (`visits`) with home-cell vectors (`resides`) that have higher node IDs.

    A link is counted only in the first table in which the pair collides, so counts can be summed directly.
    """
    for batch in rebatch_by_key(batches, "tile"):
        nodes, first_rows, local_ids = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        vectors = batch["embedding"].take(first_rows)
        n_copies = batch["n_copies"].to_numpy()[first_rows]
        cells = hash_cells(vectors, settings)
        tables = batch["table"].to_numpy()
        is_target, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("resides", "visits")
        )
        n_links = np.zeros(len(nodes), np.int64)
        forest = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            members = local_ids[start:end]
            unit_vectors = _normalize_rows(vectors.take(members))
            queries = np.flatnonzero(is_query[start:end])
            targets = np.flatnonzero(is_target[start:end])
            is_similar = (
                unit_vectors[queries] @ unit_vectors[targets].T >= settings.threshold
            )
            left, right = np.nonzero(
                is_similar & (members[queries, None] < members[targets])
            )
            left, right = queries[left], targets[right]
            for earlier_cells in cells[members, : tables[start]].transpose(1, 2, 0):
                already_seen = (earlier_cells[:, left] == earlier_cells[0, right]).any(
                    axis=0
                )
                left = left[~already_seen]
                right = right[~already_seen]
                if not len(left):
                    break
            if len(left):
                np.add.at(
                    n_links,
                    members[np.append(left, right)],
                    n_copies[members[np.append(right, left)]],
                )
                forest.append(
                    np.stack(
                        [members, members[_label_components(len(members), left, right)]]
                    )
                )
        roots = _label_components(len(nodes), *np.hstack(forest))
        yield pa.record_batch(
            {"node": nodes, "other": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _assign_tiles(collisions: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each cell's home entries into columns and all its entries into rows, forming a grid of tiles."""
    cells = (
        collisions.groupBy("cell")
        .agg(
            F.expr(f"ceil(count(*) / {tile_size}) AS n_rows"),
            F.expr(f"ceil(count_if(home) / {tile_size}) AS n_columns"),
            F.expr("min(node) < max(if(home, node, NULL)) AS has_pair"),
        )
        .filter("has_pair")
    )
    row_tiles = (
        "transform(sequence(0, n_columns - 1), other -> row * n_columns + other)"
    )
    column_tiles = (
        "transform(sequence(0, n_rows - 1), other -> other * n_columns + column)"
    )
    return (
        skew_safe_join(collisions, cells, ["cell"], "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_rows) AS row",
            "pmod(xxhash64(node), n_columns) AS column",
        )
        .selectExpr(
            "*",
            f"explode(if(home, array_union({row_tiles}, {column_tiles}), {row_tiles})) AS place",
        )
        .selectExpr(
            "xxhash64(cell, place) AS tile",
            "node",
            "table",
            "home AND place % n_columns = column AS resides",
            "place DIV n_columns = row AS visits",
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: LatticeSettings = LatticeSettings()
) -> DataFrame:
    """Link rows of `vectors` (`vec_id`, `embedding`, `label`) with equal labels and high cosine similarity.

    Every row gets `n_links` (the number of directly linked rows), `component_id` (the minimum ID in its
    connected component) and `kept` (whether it has that ID). There are no false positives. With the
    default settings, recall is over 93% at the threshold and higher for more similar pairs.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked to each
    other, and a row with a null ID is kept only if no row with an ID is linked to it. Other columns
    are ignored, and empty input produces empty output.
    """
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    dedup_key = F.when(
        is_valid,
        F.struct(F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")),
    )
    keyed_vectors = vectors.select(
        "vec_id",
        "embedding",
        F.xxhash64("label").alias("scope"),
        dedup_key.alias("identity"),
    )
    with Scratch(vectors.sparkSession) as temp_store:
        duplicate_groups = keyed_vectors.filter("identity IS NOT NULL").groupBy(
            "identity", "scope", "embedding"
        )
        nodes = add_global_row_number(
            duplicate_groups.agg(F.count("*").alias("n_copies")), ["identity"], "node"
        )
        tiles = _assign_tiles(
            temp_store.keep(_find_cell_collisions(nodes, settings)), settings.tile_size
        )
        tiles = tiles.join(nodes.drop("identity", "scope"), "node")
        tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        edges = temp_store.keep(
            tiles.mapInArrow(
                partial(_verify_candidates, settings),
                "node bigint, other bigint, n_links bigint",
            )
        )

        node_stats = nodes.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        node_stats = node_stats.join(
            find_connected_components(edges.select("node", "other")), "node", "left"
        ).selectExpr(
            "identity",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
        members = temp_store.keep(
            skew_safe_join(
                keyed_vectors.select("vec_id", "identity"),
                node_stats,
                ["identity"],
                "inner",
            )
        )
        component_ids = members.groupBy("root").agg(
            F.min("vec_id").alias("component_id")
        )
        invalid_rows = keyed_vectors.filter("identity IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = (
            skew_safe_join(members, component_ids, ["root"])
            .select(*invalid_rows.columns)
            .union(invalid_rows)
        )
        return Scratch(vectors.sparkSession).keep(
            result.withColumn("kept", F.expr("vec_id <=> component_id"))
        )
