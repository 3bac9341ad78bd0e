"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

The scheme is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Sets are
grouped into bands by size, which bounds the Hamming distance between similar sets. For each band,
the shingle domain is hashed into parts, and each part into three cells. A set generates a signature
from its shingles in every pair of cells in a part. Changing all three signatures of a part takes two
differing shingles, and there are enough parts that similar sets must share at least one signature.

Two optimizations prevent quadratic work on boilerplate and large duplicate clusters. Neither
introduces false negatives:

- A set is indexed only by its rarest signatures, just enough that the allowed differences cannot
  change all of them (prefix filtering).
- Sets sharing a signature are first compared with a single leader. After that, only sets that are
  still in different components are compared with each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.basics import constant
from longshot.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_group_indices,
    mix64,
    to_struct_array,
)
from longshot.llm.exchange import find_duplicate_keys
from longshot.llm.frames import Scratch, row_key, with_struct_fields
from longshot.llm.words import (
    WHITESPACE_UNCASED,
    TokenizedTexts,
    apply_text_udf,
    text_portions,
)
from longshot.operators.graphs import find_connected_components
from longshot.operators.joins import skew_safe_join
from longshot.operators.merging import deduplicate_by_key

CELLS_PER_PART = 3
# Just over half a part per allowed difference is sufficient. Extra parts let a set skip its frequent signatures.
PARTS_PER_DIFFERENCE = 0.65
SPARE_PARTS = 3
# A signature is encoded as ((hash * parts + part) * MAX_BANDS + band) * 2.
MAX_BANDS = 64

# Candidates are verified in blocks of about this many shingles. A fixed weight is added to each
# set's shingle count, which also bounds the number of sets per block.
SHINGLES_PER_BLOCK = 200_000
MIN_SET_WEIGHT = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def band_limits(self) -> list[int]:
        """Return the maximum set size of each band. Matching sets are at most one band apart."""
        growth = max(1.5, (100 / self.percent) ** 2)
        limits = [8]
        while limits[-1] < 1 << 31:
            limits.append(math.ceil(limits[-1] * growth))
        return limits

    def band_parts(self) -> list[int]:
        max_distances = (
            2 * limit * (100 - self.percent) // (100 + self.percent)
            for limit in self.band_limits()
        )
        return [
            math.ceil(PARTS_PER_DIFFERENCE * distance) + SPARE_PARTS
            for distance in max_distances
        ]


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A non-empty text with too few words is one shingle."""
    words = TokenizedTexts.of(texts, WHITESPACE_UNCASED)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.text_bounds[1:], padding), 0)
    shingles = np.zeros(max(len(hashes) - shingle_words + 1, 0), np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    sets = []
    for start, end in pairwise(sizes_to_offsets(words.counts + padding).tolist()):
        doc_shingles = np.sort(shingles[start : max(start, end - shingle_words + 1)])
        sets.append(
            np.append(
                doc_shingles[:1],
                doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
            )
        )
    return sets


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit hash of each set, split into two 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def signatures(
    sets: list[np.ndarray], settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and signatures for all sets.

    A pair is matched in the band of its larger set, so each set generates signatures for its own band
    and that of its largest possible match. Sets so small that they only match identical sets generate none.
    """
    sizes = np.array(list(map(len, sets)))
    max_match_size = sizes * 100 // settings.percent
    min_band, max_band = np.searchsorted(
        settings.band_limits(), [sizes, max_match_size]
    )
    set_indices, band_offsets = expand_group_indices(
        np.where(max_match_size > sizes, max_band - min_band + 1, 0)
    )
    bands = min_band[set_indices] + band_offsets
    n_parts = np.array(settings.band_parts())[bands]
    n_cells = n_parts * CELLS_PER_PART

    shingles = np.concatenate(
        [np.empty(0, np.uint64), *(sets[index] for index in set_indices)]
    )
    cells = (shingles >> 33).astype(np.int64) * np.repeat(
        n_cells, sizes[set_indices]
    ) >> 31
    cell_sums = np.zeros(n_cells.sum(), np.uint64)
    np.add.at(
        cell_sums,
        cells + np.repeat(sizes_to_offsets(n_cells)[:-1], sizes[set_indices]),
        shingles,
    )
    cell_sums = cell_sums.reshape(-1, CELLS_PER_PART)
    leave_one_out_sums = (cell_sums.sum(axis=1, keepdims=True) - cell_sums).ravel()

    set_band_indices, omitted_cells = expand_group_indices(n_cells)
    hashes = (mix64(leave_one_out_sums + omitted_cells.astype(np.uint64)) >> 9).astype(
        np.int64
    )
    hashes_with_part = (
        hashes - hashes % n_parts[set_band_indices] + omitted_cells // CELLS_PER_PART
    )
    return (
        set_indices[set_band_indices],
        (hashes_with_part * MAX_BANDS + bands[set_band_indices]) * 2,
    )


def _fingerprint_texts(settings: JaccardSettings, texts: pa.Array) -> pa.Array:
    sets = compute_shingle_sets(texts, settings.shingle_words)
    owner_hashes, check_hashes = _hash_sets(sets)
    return to_struct_array(
        n_shingles=np.array(list(map(len, sets))),
        owner=owner_hashes,
        check=check_hashes,
    )


def _compute_signatures(
    settings: JaccardSettings, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    sets = compute_shingle_sets(batch["text"], settings.shingle_words)
    set_indices, keys = signatures(sets, settings)
    return _hash_sets(sets)[0][set_indices], keys


def _verify_tile(
    settings: JaccardSettings, tile: pa.Table, texts: pa.Table
) -> pa.Table:
    """Compare each probe set in a tile with its candidates and return edges between the `root`s of matching sets."""
    texts = texts.sort_by("node")
    nodes = texts["node"].to_numpy()
    roots = texts["root"].to_numpy().copy()
    batches = text_portions(texts.to_batches())
    sets = [
        shingle_set
        for batch in batches
        for shingle_set in compute_shingle_sets(batch["text"], settings.shingle_words)
    ]
    sizes = np.array(list(map(len, sets)))
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(shingle_ids, sizes_to_offsets(sizes)[1:-1])

    is_candidate_pair = np.zeros((len(nodes), len(nodes)), bool)
    for candidate_group in tile["meetings"][0]:
        is_candidate_pair[
            np.ix_(
                *(nodes.searchsorted(side.values) for side in candidate_group.values())
            )
        ] = True
    in_probe = np.zeros(len(unique_shingles), bool)
    for probe in np.flatnonzero(is_candidate_pair.any(axis=1)):
        candidates = np.flatnonzero(is_candidate_pair[probe] & (roots != roots[probe]))
        is_candidate_pair[candidates, probe] = False
        if len(candidates):
            in_probe[sets[probe]] = True
            hits = in_probe[
                np.concatenate([sets[candidate] for candidate in candidates])
            ]
            in_probe[sets[probe]] = False
            intersection_sizes = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = 100 * intersection_sizes >= settings.percent * (
                sizes[probe] + sizes[candidates] - intersection_sizes
            )
            roots_to_merge = np.union1d(roots[candidates[is_match]], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": texts["root"], "other": roots}).filter(
        texts["root"].to_numpy() != roots
    )


def _build_prefix_index(
    shared_signatures: DataFrame,
    sets: DataFrame,
    settings: JaccardSettings,
    temp_store: Scratch,
) -> DataFrame:
    """Index each set (`node`) by those of its rarest signatures (`key`) that also occur in another set.

    Signatures are globally ordered by frequency. For any pair of sets, every signature before the
    first shared one must have been changed by a differing shingle. A set is therefore indexed by a
    signature only if all its earlier ones can be changed within the maximum distance for a match.
    """
    percent = settings.percent
    band = (F.shiftright("key", 1) % MAX_BANDS).cast("int")
    n_parts = constant(settings.band_parts(), "array<bigint>")[F.col("band")]
    band_limit = constant(settings.band_limits(), "array<bigint>")[F.col("band")]
    max_match_size = F.least(band_limit, F.expr(f"n_shingles * 100 DIV {percent}"))
    max_distance = F.floor(
        (F.col("n_shingles") + max_match_size) * (100 - percent) / (100 + percent)
    )
    postings = temp_store.keep(
        shared_signatures.groupBy("owner", band.alias("band"))
        .agg(F.collect_set("key").alias("keys"))
        .join(sets, "owner")
        .withColumn("spare", 2 * n_parts - max_distance)
        .filter("size(keys) >= spare")
        .select("node", "n_shingles", "band", "spare", F.explode("keys").alias("key"))
    )
    postings_with_counts = skew_safe_join(
        postings, postings.groupBy("key").agg(F.count("*").alias("holders")), ["key"]
    )

    set_window = Window.partitionBy("node", "band")
    frequency_desc = (F.desc("holders"), "key")
    rank_in_part = F.row_number().over(
        Window.partitionBy("node", "band", "part").orderBy(*frequency_desc)
    )
    # One differing shingle can change a part's two rarer signatures; changing the third takes another.
    difference_cost = rank_in_part.isin(1, CELLS_PER_PART).cast("int")
    return (
        postings_with_counts.repartition("node", "band")
        .withColumn("part", F.expr(f"key DIV {2 * MAX_BANDS}") % n_parts)
        .withColumn("cost", difference_cost)
        .withColumn("cost", F.sum("cost").over(set_window.orderBy(*frequency_desc)))
        .withColumn(
            "centrality", F.sum("holders").over(set_window) / F.col("n_shingles")
        )
        .filter("cost >= spare")
        .select("key", "node", "n_shingles", "centrality")
    )


def _assign_blocks(prefix_index: DataFrame, temp_store: Scratch) -> DataFrame:
    """Return one row per indexed `node` with its `block` and postings (`filings`), each a `key` and a `leads` flag.

    A signature's leader is the set with the highest centrality, i.e. the most overlap with other sets.
    Sets with the same top-ranked leader are co-located so that a dense cluster spans few blocks.
    """
    leaders = prefix_index.groupBy("key").agg(
        F.max(F.struct("centrality", "node")).alias("leader"), F.count("*").alias("n")
    )
    nodes, total_weight = temp_store.keep_and_measure(
        skew_safe_join(prefix_index, leaders.filter("n > 1"), ["key"], "inner")
        .groupBy("node", (F.col("n_shingles") + MIN_SET_WEIGHT).alias("weight"))
        .agg(
            F.expr("max(leader).node AS site"),
            F.expr("collect_list(struct(key, leader.node = node AS leads)) AS filings"),
        ),
        "sum(weight)",
    )
    block_counts = nodes.groupBy("site").agg(
        F.ceil(F.sum("weight") / SHINGLES_PER_BLOCK).alias("n_blocks")
    )
    block_expr = f"pmod(hash(site) + pmod(xxhash64(node), n_blocks), {total_weight // SHINGLES_PER_BLOCK + 1}) AS block"
    return temp_store.keep(
        skew_safe_join(nodes, block_counts, ["site"]).selectExpr(
            "node", block_expr, "filings"
        )
    )


def _links(
    members: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Verify each probe (`seeks`) against the other members with the same `key`, one block pair per task.

    Candidate pairs are never materialized as rows, and a text is shuffled once per block in which it has candidates.
    """
    posting_lists = members.groupBy("key", "block").agg(
        F.expr("sort_array(collect_list(if(seeks, node, NULL))) AS seekers"),
        F.expr("sort_array(collect_list(node)) AS members"),
    )
    probe_lists = posting_lists.filter("size(seekers) > 0").selectExpr(
        "key", "block AS own_block", "seekers"
    )
    tiles = skew_safe_join(
        posting_lists.drop("seekers"), probe_lists, ["key"], "inner"
    ).groupBy("own_block", "block")
    tiles = tiles.agg(F.collect_set(F.struct("seekers", "members")).alias("meetings"))
    nodes_expr = (
        "explode(array_distinct(flatten(meetings.seekers || meetings.members))) AS node"
    )
    tile_texts = tiles.selectExpr(
        "own_block AS row", "block AS column", nodes_expr
    ).join(texts, "node")
    cogrouped = tiles.groupBy("own_block", "block").cogroup(
        tile_texts.groupBy("row", "column")
    )
    return cogrouped.applyInArrow(
        lambda tile, texts: _verify_tile(settings, tile, texts),
        "node bigint, other bigint",
    )


def _assign_probe_roles(members: DataFrame) -> DataFrame:
    """Return members of signatures spanning multiple `root`s, marking those outside the largest component as probes."""
    multi_root_keys = (
        members.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.expr("max(struct(count, root)).root AS main_root"),
            F.count("*").alias("n_roots"),
        )
        .filter("n_roots > 1")
    )
    return skew_safe_join(members, multi_root_keys, ["key"], "inner").withColumn(
        "seeks", F.expr("root != main_root")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _find_connected_components(
    docs: DataFrame, sets: DataFrame, n_shingles: int, settings: JaccardSettings
) -> DataFrame:
    """Return the component `root` of every set (`node`) that is connected to a set with a lower ID."""
    with Scratch(docs.sparkSession) as temp_store:
        shared_signatures = find_duplicate_keys(
            docs.select("text"),
            partial(_compute_signatures, settings),
            n_shingles,
            between_owners=True,
        )
        nodes = _assign_blocks(
            temp_store.keep(
                _build_prefix_index(shared_signatures, sets, settings, temp_store)
            ),
            temp_store,
        )
        candidate_sets = sets.join(nodes, "node", "semi").select("row_key", "node")
        texts = docs.select(row_key().alias("row_key"), "text").join(
            candidate_sets, "row_key"
        )
        texts = temp_store.keep(
            deduplicate_by_key(texts.select("node", "text"), ["node"])
        )

        first_pass_members = nodes.selectExpr(
            "node", "block", "inline(filings)"
        ).withColumnRenamed("leads", "seeks")
        roots = find_connected_components(
            _links(
                first_pass_members, texts.withColumn("root", F.col("node")), settings
            )
        )
        members = _with_root(nodes, roots).selectExpr(
            "node", "root", "block", "inline(filings)"
        )
        new_edges = _links(
            temp_store.keep(_assign_probe_roles(members)),
            _with_root(texts, roots),
            settings,
        )
        new_edges, n_new_edges = temp_store.keep_and_measure(new_edges)
        return (
            find_connected_components(roots.union(new_edges)) if n_new_edges else roots
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) to a connected component of near-duplicates.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. The result contains each row's `doc_id`,
    `row_key`, `n_shingles`, `component_id` (the lowest ID in its group), `group_size` and
    `is_first`, which flags the document with that ID.

    A null or blank text has no shingles and forms a singleton group. Identical rows are treated like
    other duplicates and all get the same flag. Null IDs sort last, so they are chosen only if a group has
    no other ID. Texts are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprint_col = apply_text_udf(
        partial(_fingerprint_texts, settings),
        "n_shingles bigint, owner bigint, check bigint",
        "text",
    )
    with Scratch(docs.sparkSession) as temp_store:
        fingerprints, n_shingles = temp_store.keep_and_measure(
            with_struct_fields(
                docs.select("doc_id", row_key().alias("row_key"), "text"),
                fingerprint_col,
            ).drop("text"),
            "sum(n_shingles)",
        )
        non_empty_docs = fingerprints.filter("n_shingles > 0")
        sets = non_empty_docs.groupBy("owner", "check", "n_shingles").agg(
            F.min("row_key").alias("row_key")
        )
        sets = temp_store.keep(sets.withColumn("node", F.monotonically_increasing_id()))
        sets_with_root = _with_root(
            sets, _find_connected_components(docs, sets, n_shingles, settings)
        )
        members = temp_store.keep(
            skew_safe_join(
                non_empty_docs,
                sets_with_root.select("owner", "check", "root"),
                ["owner", "check"],
            )
        )
        groups = members.groupBy("root").agg(
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"),
            F.count("*").alias("group_size"),
        )
        doc_cols = "doc_id", "row_key", "n_shingles"
        grouped_docs = skew_safe_join(members, groups, ["root"]).selectExpr(
            *doc_cols,
            "first.doc_id AS component_id",
            "group_size",
            "first.row_key = row_key AS is_first",
        )
        empty_docs = fingerprints.filter("n_shingles = 0").selectExpr(
            *doc_cols, "doc_id", "1L", "true"
        )
        return Scratch(docs.sparkSession).keep(grouped_docs.union(empty_docs))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the lowest ID in each `find_near_duplicate_groups` group. All rows without words are kept."""
    representatives = find_near_duplicate_groups(docs, settings).filter("is_first")
    representatives = representatives.groupBy("row_key").agg(
        F.expr("count_if(n_shingles > 0) > 1 AS repeated")
    )
    retained_docs = docs.select(
        row_key().alias("row_key"), F.struct("*").alias("doc")
    ).join(representatives, "row_key")
    deduplicated = (
        retained_docs.filter("repeated")
        .groupBy("row_key")
        .agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    )
    return (
        retained_docs.filter("NOT repeated")
        .select("doc")
        .union(deduplicated.select("doc"))
        .select("doc.*")
    )
