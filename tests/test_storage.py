from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from longshot.runtime import new_shared_path, get_shared_folder, create_local_df
from longshot.schemas import RAW_SCHEMAS
from longshot.sources.storage import Journal
from longshot.sources.tables import TableFolder, scan_csv
from longshot.sources.versioned import VersionedTable
from tests.comparing import collect_sorted_rows
from tests.samples import make_raw_df

# Synthetic strings that incorrect CSV options would corrupt on a round trip.
EDGE_CASE_STRINGS = ["a,b", '"', '""', '\\"', "\\", " x ", " ", "\t"]
EDGE_CASE_STRINGS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#x",
    "null",
    "東京 🏀",
    "x" * 30_000,
]


def test_csv_and_parquet_round_trip_after_overwrite(spark, tmp_path):
    rows = [
        {"season": index, "arena": text, "arena_state": text}
        for index, text in enumerate([*EDGE_CASE_STRINGS, None, ""])
    ]
    teams_df = make_raw_df(spark, "raw_teams", rows)
    folder = TableFolder(spark, str(tmp_path))
    folder.write_csv_parquet("raw_teams", teams_df.union(teams_df))
    write_result = folder.write_csv_parquet("raw_teams", teams_df.repartition(3))
    assert write_result.parquet_bytes > 0 and write_result.csv_bytes > 60_000
    assert collect_sorted_rows(write_result.rows) == collect_sorted_rows(teams_df)
    assert collect_sorted_rows(
        folder.read_as_stored("raw_teams", "csv")
    ) == collect_sorted_rows(teams_df.replace("", None))


def test_empty_write_preserves_existing_files(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    seedings_df = make_raw_df(spark, "seedings", [{"team_id": 1}])
    assert not folder.write_csv_parquet(
        "seedings", seedings_df.limit(0)
    ).was_written and not any(tmp_path.iterdir())
    folder.write_csv_parquet("seedings", seedings_df)
    paths_before = sorted(tmp_path.rglob("*"))
    assert folder.write_csv_parquet("seedings", seedings_df.limit(0)).rows.isEmpty()
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "seedings.csv"
    path.write_bytes(b"team_id,note,seed_code,season,league_id\r\n7,1.5,W01,2020,1\r\n")
    assert collect_sorted_rows(TableFolder(spark, str(tmp_path))["seedings"]) == [
        (1, 2020, "W01", 7)
    ]
    assert collect_sorted_rows(scan_csv(spark, str(path))) == [(7, 1.5, "W01", 2020, 1)]
    path.write_text("team_id\nseven\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        scan_csv(spark, str(path), RAW_SCHEMAS["seedings"]).collect()


def test_missing_inputs_are_reported_unless_optional(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="seedings, team_list"):
        TableFolder(spark, str(tmp_path)).require("seedings", "team_list")
    assert (
        scan_csv(
            spark, str(tmp_path / "none.csv"), RAW_SCHEMAS["seedings"], missing_ok=True
        ).schema
        == RAW_SCHEMAS["seedings"]
    )


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="season")
    table.replace(
        create_local_df(spark, [(2020, 1), (2021, 2)], "season bigint, x bigint"),
        load=1,
    )
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "2021L AS season", "if(id = 7, raise_error('lost'), id) AS x"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(failing_df, load=2)
    reopened = VersionedTable(spark, str(tmp_path), partition_by="season")
    assert reopened.note == {"load": 1} and collect_sorted_rows(reopened.read()) == [
        (2020, 1),
        (2021, 2),
    ]

    reopened.replace(create_local_df(spark, [(2021, 5)], "season bigint, x bigint"))
    assert (
        collect_sorted_rows(reopened.read()) == [(2020, 1), (2021, 5)]
        and reopened.parts["20"] == table.parts["20"]
    )
    assert collect_sorted_rows(reopened.read([21, 99], version=1)) == [(2021, 2)]


def test_journal_reads_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    stale_journal = Journal(spark, str(tmp_path))
    for version in range(1, 10):
        Journal(spark, str(tmp_path)).add({"number": version})
        assert Journal(spark, str(tmp_path)).read() == {"number": version}
    with pytest.raises(FileExistsError):
        stale_journal.add({})


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert new_shared_path(spark, "any").startswith(get_shared_folder(spark))
    stub_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    stub_session = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///a/"}
    )
    assert get_shared_folder(stub_session) == "hdfs:///a"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
