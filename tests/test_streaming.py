"""Test that streaming jobs match batch results regardless of micro-batch boundaries, input order, and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from longshot.jobs import get_all_jobs
from longshot.plans.archetypes.scoring import score_new_season
from longshot.runtime import create_local_df
from longshot.streaming.plumbing import KeyedTable, StreamConfig
from longshot.streaming.results_feed import stream_dedup_results
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import make_raw_table, read_raw, result, write_raw


@pytest.fixture(scope="module")
def awkward_source(tiny_source, tmp_path_factory):
    return write_edge_case_tables(tiny_source, tmp_path_factory.mktemp("awkward"))


def delete_last_commit(target: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in target.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_stream_with_restart(spark, job_name, table, full_source, work_dir, **options):
    """Run a job on two of three shuffled chunks of `table`, simulate a crash, and restart after adding the third."""
    tables = read_raw(full_source)
    rows = tables.pop(table)
    random.Random(4).shuffle(rows)
    source = write_raw(work_dir / "raw", **tables)
    input_dir = work_dir / "raw" / f"{table}.parquet"
    target = work_dir / "out"
    input_dir.mkdir()

    def write_chunks_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                make_raw_table(table, rows[chunk_id::3]),
                input_dir / f"portion-{chunk_id}.parquet",
            )
        return get_all_jobs()[job_name](
            spark, source, str(target), StreamConfig(files_per_batch=1), **options
        )

    write_chunks_and_run(0, 1)
    delete_last_commit(target)
    return write_chunks_and_run(2)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest_responses", "api_responses"),
        ("stream_latest_ratings", "api_responses"),
        ("stream_fetch_health", "api_responses"),
        ("stream_dedup_results", "game_results"),
        ("stream_team_runs", "game_results"),
    ],
)
def test_stream_matches_reference_after_restart(
    spark, awkward_source, tmp_path, name, table
):
    actual_df = run_stream_with_restart(spark, name, table, awkward_source, tmp_path)
    assert_same_rows(actual_df, run_reference_query(name, awkward_source))


def test_each_upset_emits_exactly_one_alert(spark, awkward_source, tmp_path):
    upset_counts_df = run_stream_with_restart(
        spark, "stream_upset_tally", "game_results", awkward_source, tmp_path
    )
    assert_same_rows(
        upset_counts_df, run_reference_query("stream_upset_tally", awkward_source)
    )
    upset_row_ids = (
        run_reference_query("result_upsets", awkward_source)
        .to_pandas()
        .query("upset == 1")
        .row_id
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/upset_alerts"), "row_id"
    ) == sorted(zip(upset_row_ids))


def test_stream_scoring_matches_batch_without_duplicates(spark, small_source, tmp_path):
    cluster_stats_df = run_stream_with_restart(
        spark, "stream_archetype_scoring", "game_results", small_source, tmp_path
    )
    batch_pdf = score_new_season(
        spark, small_source, model=f"{tmp_path}/out/model"
    ).toPandas()
    for query_name, columns in {
        "result_game_ids": ["game_id", "row_id"],
        "result_upsets": ["row_id", "upset"],
    }.items():
        batch_pdf = batch_pdf.merge(
            run_reference_query(query_name, small_source).to_pandas()[columns]
        )
    scored_df = spark.read.parquet(f"{tmp_path}/out/scored_games")
    assert collect_sorted_rows(scored_df, "row_id", "cluster_id") == sorted(
        zip(batch_pdf.row_id, batch_pdf.cluster_id, strict=True)
    )
    expected_pdf = (
        batch_pdf.groupby("cluster_id")
        .upset.agg(["count", "sum"])
        .reindex(range(5), fill_value=0)
    )
    assert collect_sorted_rows(
        cluster_stats_df, "cluster_id", "n_games", "n_upsets"
    ) == list(expected_pdf.itertuples(name=None))


def test_keyed_table_skips_replayed_batches_and_compacts_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["team"], max_change_folders=3)
    for batch_id, changes in [
        (0, {1: 1, 2: 1}),
        (1, {1: 2}),
        (1, {1: 99}),
        (2, {3: 1}),
        (3, {2: None}),
    ]:
        table.upsert(
            create_local_df(spark, changes.items(), "team int, wins int"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, None), (3, 1)]
    assert len(table.changes.parts) == 2


def test_polling_job_updates_table_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "game_results.parquet"
    target = tmp_path / "out"
    input_dir.mkdir()

    def write_and_await_commit(batch_id, game):
        pq.write_table(make_raw_table("game_results", [game]), tmp_path / "landing")
        (tmp_path / "landing").rename(input_dir / f"{batch_id}.parquet")
        deadline = time.monotonic() + 120
        while not (target / f"checkpoints/games/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        config = StreamConfig(poll_seconds=1, state_partitions=2)
        future = pool.submit(
            stream_dedup_results, spark, str(tmp_path), str(target), config
        )
        try:
            write_and_await_commit(0, result(2, 10, 11))
            write_and_await_commit(1, result(1, 11, 10))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        future.result(), "row_id", "w_team_id", "n_versions", "was_overturned"
    ) == [(2, 10, 2, True)]
    assert len(list(target.glob("checkpoints/games/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
