"""Jobs that write the clean tables in both CSV and Parquet format."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.basics import constant, quoted
from longshot.functions.json_text import cast_json_value
from longshot.functions.tournament import is_seed_code, upset_aggregates
from longshot.jobs import job
from longshot.operators.cleaning import clean_stat_table
from longshot.operators.names import find_unmatched_by_table
from longshot.operators.quality import summarize_tables
from longshot.operators.reshaping import union_with_label
from longshot.plans.ingest.answers import ingest_endpoints
from longshot.plans.study import Study
from longshot.rules import FETCHED_SEASONS, UNKNOWN, Seasons
from longshot.runtime import new_shared_path, run_concurrently
from longshot.schemas import CLEAN_SCHEMAS, NUMBER, PRUNED_COLUMNS, TEXT
from longshot.sources.responses import DOCUMENTED_ENDPOINTS
from longshot.sources.tables import TableFolder, resolve_output_folder

log = logging.getLogger(__name__)

TOURNAMENT_INPUTS = ("game_results", "seedings", "team_list", "name_crosswalk")
TOURNAMENT_TABLES = ("tournament_games", "tournament_seeds")


def _write_seeds(study: Study, output: TableFolder) -> DataFrame:
    malformed = (
        study.seedings.filter(~is_seed_code("seed_code"))
        .agg(F.count("*"), F.max("seed_code"))
        .first()
    )
    if malformed[0]:
        log.warning("%d seedings have a malformed seed code, such as %r", *malformed)
    return output.write_csv_parquet(
        "tournament_seeds", study.seeds, made_from=study.seedings
    ).rows


def _write_games(study: Study, output: TableFolder) -> DataFrame:
    games = study.games.select(CLEAN_SCHEMAS["tournament_games"].names)
    written_games = output.write_csv_parquet(
        "tournament_games", games, made_from=study.results
    ).rows
    unknown_count = F.expr(
        f"count(DISTINCT if(round_name = '{UNKNOWN}', league_id, NULL), season) AS n_unknown"
    )
    totals = written_games.agg(*upset_aggregates(), unknown_count).first()
    if totals.n_unknown:
        log.warning(
            "%d tournaments fit no bracket format; their rounds are '%s'",
            totals.n_unknown,
            UNKNOWN,
        )
    log.info(
        "%d of %d games are upsets (%.1f%%)",
        totals.n_upsets,
        totals.n_games,
        100 * (totals.upset_rate or 0),
    )
    return written_games


def _build_write_steps(
    tables: dict[str, DataFrame], output: TableFolder
) -> dict[str, Callable[[], DataFrame]]:
    """Build one `run_concurrently` task per table that writes it as CSV and Parquet and reads it back."""

    def write_table(name: str) -> DataFrame:
        return output.write_csv_parquet(name, tables[name]).rows

    return {name: partial(write_table, name) for name in tables}


def _build_stat_tables(raw: TableFolder) -> dict[str, DataFrame]:
    """Clean the provider tables using their stored schemas, to preserve new columns and detect missing ones."""
    return {
        name: clean_stat_table(raw.read_as_stored(f"raw_{name}"), name)
        for name in PRUNED_COLUMNS
    }


def write_clean_tables(raw: TableFolder, output: TableFolder) -> dict[str, DataFrame]:
    """Write the six clean tables and the current crosswalk, then read them back."""
    raw.require(*TOURNAMENT_INPUTS, *(f"raw_{name}" for name in PRUNED_COLUMNS))
    study = Study(raw, numbered=True)
    tasks = {
        "tournament_games": partial(_write_games, study, output),
        "tournament_seeds": partial(_write_seeds, study, output),
        **_build_write_steps(
            {**_build_stat_tables(raw), "team_name_mapping": raw["name_crosswalk"]},
            output,
        ),
    }
    return run_concurrently(raw.spark, tasks)


@job
def clean_seeds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return `tournament_seeds`: parsed seed codes, the provider's team names and join keys."""
    return _write_seeds(
        Study.of(spark, source), resolve_output_folder(spark, target, "clean")
    )


@job
def clean_games(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return `tournament_games`: results with ids, seeds, names, rounds, upset flags and join keys."""
    return _write_games(
        Study.of(spark, source, numbered=True),
        resolve_output_folder(spark, target, "clean"),
    )


@job
def clean_stat_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the four provider tables, pruned to ranks and keyed by team and season, and return each row's ranks."""
    output = resolve_output_folder(spark, target, "clean")
    written_tables = run_concurrently(
        spark,
        _build_write_steps(_build_stat_tables(TableFolder(spark, source)), output),
    )

    def select_ranks(df: DataFrame) -> DataFrame:
        rank_columns_sql = ", ".join(
            f"`{column}`" for column in df.columns if column.startswith("rank_")
        )
        return df.selectExpr(
            "league_id",
            "team_season",
            (
                "conf_short"
                if "conf_short" in df.columns
                else "string(NULL) AS conf_short"
            ),
            f"{len(df.columns)}L AS n_columns",
            f"cast(array({rank_columns_sql}) AS array<bigint>) AS ranks",
        )

    return union_with_label(
        {name: select_ranks(df) for name, df in written_tables.items()}, "table_name"
    )


@job
def carry_new_fields(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Seasons = FETCHED_SEASONS,
) -> DataFrame:
    """Ingest landed API responses into `raw` and clean them into `clean`, preserving fields added by the provider.

    Returns one row per clean row and new field, with the value as a number if possible and as a string otherwise.
    """
    target = target or new_shared_path(spark, "new-fields")
    raw = ingest_endpoints(
        spark, source, f"{target}/raw", DOCUMENTED_ENDPOINTS, seasons, new_fields=True
    )
    clean_tables = {
        name: clean_stat_table(df, name, keep_new_measures=True)
        for name, df in raw.items()
    }
    written_tables = run_concurrently(
        spark, _build_write_steps(clean_tables, TableFolder(spark, f"{target}/clean"))
    )

    def unpivot_new_fields(df: DataFrame) -> DataFrame:
        new_fields = [field for field in df.schema if "key" in field.metadata]
        values = F.array(
            *(F.col(quoted(field.name)).cast("string") for field in new_fields)
        ).cast("array<string>")
        is_text = constant(
            [field.dataType == TEXT for field in new_fields], "array<boolean>"
        )[F.col("pos")]
        numeric_value = F.when(is_text, cast_json_value("col", NUMBER)).otherwise(
            F.col("col").try_cast(NUMBER)
        )
        return df.select("league_id", "team_season", F.posexplode(values)).select(
            "league_id",
            "team_season",
            constant([field.metadata["key"] for field in new_fields], "array<string>")[
                F.col("pos")
            ].alias("field_name"),
            numeric_value.alias("number_value"),
            F.when(numeric_value.isNull(), F.col("col")).alias("text_value"),
        )

    return union_with_label(
        {name: unpivot_new_fields(df) for name, df in written_tables.items()},
        "table_name",
    )


@job
def run_cleaning(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all clean tables, audit their team names, and return a summary of each written table.

    Names with no provider match do not fail the job; they are written to `audit/unmatched_names`.
    """
    raw = TableFolder(spark, source)
    output = resolve_output_folder(spark, target, "clean")
    tables = write_clean_tables(raw, output)
    unmatched = find_unmatched_by_table(
        {name: tables[name] for name in TOURNAMENT_TABLES}, tables["four_factors"]
    )
    counts = dict(
        output.write_parquet("audit/unmatched_names", unmatched)
        .groupBy("table_name")
        .count()
        .collect()
    )
    for name, count in counts.items():
        log.warning("%s has %d team names that the provider does not know", name, count)
    n_unmatched = constant(
        {name: counts.get(name, 0) for name in TOURNAMENT_TABLES}, "map<string,bigint>"
    )
    return summarize_tables(tables).withColumn(
        "n_unmatched", n_unmatched[F.col("table_name")]
    )
