"""Test the output written by ingest and cleaning jobs. Inputs are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest

from longshot.plans.archetypes.full_analysis import analyse_matchups
from longshot.plans.cleaning.publishing import publish_clean_folder
from longshot.plans.cleaning.tables import carry_new_fields, run_cleaning
from longshot.plans.ingest.answers import (
    ingest_stat_endpoints,
    ingest_team_directory,
    point_dist_table,
    response_schema_drift,
    run_ingest,
    union_point_dist,
)
from longshot.plans.ingest.files import load_result_files, load_team_files
from longshot.schemas import RAW_SCHEMAS
from longshot.sources.tables import TableFolder
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import START, make_response, make_delivery, write_raw


def test_ingest_keeps_latest_valid_response_per_page_and_reports_skipped(
    spark, tmp_path, caplog
):
    responses = [
        make_response(1, [{"team_name": "Superseded", "season": 2020}]),
        make_response(
            2,
            '[{"team_name": "First", "team_name": "Last", "season": "2020", "wins": "N/A"}]',
        ),
        make_response(3, '[{"team_name": "Cut'),
        make_response(4, [{"team_name": "Refused"}], http_status=503),
        make_response(5, [{"team_name": "Older despite its id"}], fetched_at=START),
        make_response(6, [{"team_name": "Too early"}], request_year=2001),
        make_response(7, [{"team_name": "Withdrawn"}], endpoint="height"),
        make_response(8, [], endpoint="height"),
    ]
    source = write_raw(tmp_path / "raw", api_responses=responses)
    target = tmp_path / "out"
    for _ in range(2):
        summary_df = run_ingest(spark, source, str(target))
        assert collect_sorted_rows(summary_df.filter("n_rows > 0")) == [
            ("ratings", 1, 45, 2020, 2020)
        ]
    assert {path.name for path in target.iterdir()} == {
        "ratings.csv",
        "ratings.parquet",
        "skipped_responses.parquet",
    }
    assert collect_sorted_rows(
        TableFolder(spark, str(target))["raw_ratings"], "team_name", "wins"
    ) == [("Last", None)]
    skipped_df = spark.read.parquet(f"{target}/skipped_responses.parquet")
    assert collect_sorted_rows(skipped_df, "response_id", "problem") == [
        (3, "broken"),
        (4, "refused"),
    ]
    assert "Skipped 1 responses: broken" in caplog.text


def test_undocumented_schema_is_inferred_from_all_seasons(spark, tmp_path):
    records_2020 = [
        {"team_name": "A", "share": 1, "rank": 3, "a.b `c`": "x"},
        {"share": 2.5, "rank": "N/A", "Rank": 9},
    ]
    records_2021 = [{"team_name": "A", "rank": "4", "league_id": 8, "": None}]
    responses = [
        make_response(1, records_2020, endpoint="pointdist"),
        make_response(2, records_2021, endpoint="pointdist", request_year=2021),
    ]
    source = write_raw(tmp_path, api_responses=responses)
    point_dist_df = point_dist_table(spark, source)
    assert dict(point_dist_df.dtypes[4:-1]) == {
        "_": "double",
        "Rank": "bigint",
        "a.b `c`": "string",
        "league_id_": "bigint",
        "rank_": "bigint",
        "share": "double",
    }
    assert collect_sorted_rows(point_dist_df, "request_year", "share", "rank_") == [
        (2020, 1.0, 3),
        (2020, 2.5, None),
        (2021, None, 4),
    ]
    assert collect_sorted_rows(
        run_ingest(spark, source).filter("n_rows > 0"), "n_rows", "n_columns"
    ) == [(3, 11)]


def test_wide_schema_preserves_all_fields(spark, tmp_path):
    fields = {f"field_{i}": i for i in range(5_001)}
    source = write_raw(
        tmp_path,
        api_responses=[
            make_response(1, [{"team_name": "A", **fields}], endpoint="pointdist")
        ],
    )
    assert (
        dict(
            collect_sorted_rows(
                union_point_dist(spark, source), "field_name", "field_value"
            )
        )
        == fields
    )
    assert collect_sorted_rows(ingest_stat_endpoints(spark, source, source)) == [
        ("point_dist", 1, 2020, 1, 1)
    ]
    assert pyarrow.parquet.read_table(
        f"{source}/point_dist.parquet", columns=list(fields)
    ).to_pylist() == [fields]


def test_numbers_in_string_columns_are_preserved_verbatim(spark, tmp_path):
    tokens = [
        "1.50",
        "1e2",
        "12345678901234567890.5",
        "-1E999",
        "7",
        "true",
        '{"a":1.5,"b":["}",2.5]}',
    ]
    objects = ", ".join(
        f'{{"arena": "\\":1.0", "season": {i}, "coach" : {token}}}'
        for i, token in enumerate(tokens)
    )
    source = write_raw(
        tmp_path, api_responses=[make_response(1, f"[{objects}]", endpoint="teams")]
    )
    teams_df = ingest_team_directory(spark, source)
    assert collect_sorted_rows(teams_df, "season", "coach", "arena") == [
        (i, token, '":1.0') for i, token in enumerate(tokens)
    ]


def test_new_fields_propagate_to_clean_tables_regardless_of_name_or_value(
    spark, tmp_path
):
    team = {"team_name": "A", "season": 2020, "league_id": 9}
    objects = [
        team | {"pace": 1.5, "Wins": "3", "a.b": "N/A", "team_season": [1]},
        {"pace": 2, "a.b": 7},
    ]
    source = write_raw(
        tmp_path,
        api_responses=[
            make_response(1, objects),
            make_response(2, [team], endpoint="teams"),
        ],
    )
    assert collect_sorted_rows(
        carry_new_fields(spark, source, source).drop("table_name", "league_id")
    ) == [
        (None, "Wins", None, None),
        (None, "a.b", 7, None),
        (None, "pace", 2, None),
        (None, "team_season", None, None),
        ("A_2020", "Wins", 3, None),
        ("A_2020", "a.b", None, "N/A"),
        ("A_2020", "pace", 1.5, None),
        ("A_2020", "team_season", None, "[1]"),
    ]
    dtypes = dict(spark.read.parquet(f"{source}/clean/ratings.parquet").dtypes)
    assert (dtypes["pace"], dtypes["Wins_"], dtypes["a.b"]) == (
        "double",
        "bigint",
        "string",
    ) and "adj_em" not in dtypes


def test_loading_team_files_does_not_overwrite_provider_teams(spark, tmp_path):
    files = [make_delivery(1, "team_id,team_name\n1,Listed", file_kind="teams")]
    source = write_raw(
        tmp_path,
        api_responses=[make_response(1, [{"coach": "X"}], endpoint="teams")],
        csv_drops=files,
    )
    ingest_team_directory(spark, source, source)
    load_team_files(spark, source, source)
    assert collect_sorted_rows(TableFolder(spark, source)["raw_teams"], "coach") == [
        ("X",)
    ]


def test_parquet_table_with_missing_column_raises(spark, tiny_source, tmp_path):
    seedings_df = TableFolder(spark, tiny_source)["seedings"]
    seedings_df.write.partitionBy("league_id").parquet(
        str(tmp_path / "whole/seedings.parquet")
    )
    assert (
        TableFolder(spark, str(tmp_path / "whole"))["seedings"].count()
        == seedings_df.count()
    )
    seedings_df.drop("seed_code").write.parquet(str(tmp_path / "seedings.parquet"))
    with pytest.raises(ValueError, match="has no column seed_code"):
        TableFolder(spark, str(tmp_path))["seedings"]


def test_schema_drift_distinguishes_quoted_and_unquoted_values(spark, tmp_path):
    body = '[{"x": 1}, {"x": "1"}, {"x": "say \\"s\\""}, {"x": 1, "x": null}, '
    body += '{"x": {"y": 1, "y": 2}}, {"x": -1e999}, {}]'
    responses = [
        make_response(1, body),
        make_response(2, "[{}]", request_year=1990),
        make_response(3, '[{"cut": "' + '\\"' * 200_000),
    ]
    source = write_raw(tmp_path, api_responses=responses)
    assert collect_sorted_rows(response_schema_drift(spark, source)) == [
        ("ratings", 1990, "x", 1, 1, 0, 0, 0, 0),
        ("ratings", 2020, "x", 7, 1, 1, 2, 2, 1),
    ]


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    csv_text = "l_team_id,season,w_team_id\n2,2020,1\n\n2,2020\n2,x,1\n,2020,1\n"
    load_result_files(
        spark,
        write_raw(
            tmp_path, csv_drops=[make_delivery(1, csv_text), make_delivery(2, None)]
        ),
        str(tmp_path),
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}_results.parquet")
        for name in ("delivered", "quarantined")
    )
    assert collect_sorted_rows(valid_df, "line_no", "w_team_id", "w_score") == [
        (2, 1, None)
    ]
    assert collect_sorted_rows(quarantined_df, "line_no", "line_text", "problem") == [
        (4, "2,2020", "shape"),
        (5, "2,x,1", "type"),
        (6, ",2020,1", "key"),
    ]


def test_end_to_end_from_raw_csv_to_catalog_tables_and_reports(
    spark, tiny_source, tmp_path, caplog
):
    raw_dir, clean_dir, published_dir = (
        str(tmp_path / name) for name in ("raw", "clean", "published")
    )
    Path(raw_dir).mkdir()
    with pytest.raises(FileNotFoundError, match="game_results, seedings.*raw_teams"):
        run_cleaning(spark, raw_dir, clean_dir)
    for name in RAW_SCHEMAS:
        pyarrow.csv.write_csv(
            pyarrow.parquet.read_table(f"{tiny_source}/{name}.parquet"),
            f"{raw_dir}/{name}.csv",
        )

    assert_same_rows(
        run_cleaning(spark, raw_dir, clean_dir),
        run_reference_query("run_cleaning", tiny_source),
    )
    assert (
        "fit no bracket format" in caplog.text
        and "that the provider does not know" in caplog.text
    )
    for _ in range(2):
        counts_df = publish_clean_folder(
            spark, clean_dir, published_dir, database="from_csv"
        )
        assert_same_rows(counts_df, run_reference_query("publish_tables", tiny_source))
    assert_same_rows(
        spark.table("from_csv.matchups"),
        run_reference_query("build_matchups", tiny_source),
    )
    assert (
        analyse_matchups(spark, "from_csv.matchups", str(tmp_path / "reports"))
        .filter("n_rows > 0")
        .count()
        == 14
    )
