from __future__ import annotations

import pytest

from longshot.cli import build_parser, get_job_arguments, main
from longshot.jobs import get_all_jobs
from longshot.models.kmeans import KMeansSettings
from longshot.rules import Seasons
from tests.comparing import assert_same_rows, run_reference_query


def options(*argv):
    return get_job_arguments(build_parser().parse_args(argv))


def test_every_job_is_listed_in_help_and_parses_with_defaults():
    parser = build_parser()
    help_text = parser.format_help()
    for name in get_all_jobs():
        assert name in help_text
        get_job_arguments(parser.parse_args([name, "raw"]))


def test_cli_options_map_to_job_arguments():
    fit_args = options("underdog_archetypes", "raw", "--clusters", "4", "--seed", "1")
    assert fit_args == {"settings": KMeansSettings(4, seed=1)}
    ingest_args = options(
        "run_ingest", "raw", "--target", "out", "--first-season", "2020"
    )
    assert ingest_args == {
        "target": "out",
        "seasons": Seasons(2020, 2025),
        "new_fields": False,
    }
    assert options("archetype_profiles", "raw", "--names", '{"0": "Grinders"}')[
        "names"
    ] == {"0": "Grinders"}
    assert options("incremental_clean_games", "raw", "--cutoffs", "2020-01-01")[
        "cutoffs"
    ] == ["2020-01-01"]


def test_job_writes_target_tables_and_output(spark, tiny_source, tmp_path, capsys):
    main(
        [
            "clean_seeds",
            tiny_source,
            "--target",
            f"{tmp_path}/clean",
            "--output",
            f"{tmp_path}/result",
            "--show",
            "2",
        ]
    )
    assert "team_season" in capsys.readouterr().out
    assert (tmp_path / "clean/tournament_seeds.csv").is_dir()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_reference_query("clean_seeds", tiny_source),
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["upset_rate", str(tmp_path)])
    assert "Missing input" in capsys.readouterr().err
