"""Declared schemas of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(table_schema: StructType, *names: str) -> StructType:
    return StructType([field for field in table_schema if field.name not in names])


def _build_stat_schema(measures: str, **extra_columns: DataType) -> StructType:
    """Build a provider table schema with a value column and a rank column (1 is best) per measure."""
    columns = dict(
        league_id=INTEGER,
        team_name=TEXT,
        season=INTEGER,
        data_through=TEXT,
        **extra_columns,
    )
    for measure in measures.split():
        columns |= {measure: NUMBER, f"rank_{measure}": INTEGER}
    return schema(**columns, request_year=INTEGER)


RAW_SCHEMAS = {
    "game_results": schema(
        row_id=INTEGER,
        league_id=INTEGER,
        season=INTEGER,
        day_num=INTEGER,
        w_team_id=INTEGER,
        w_score=INTEGER,
        l_team_id=INTEGER,
        l_score=INTEGER,
        received_at=TIME,
    ),
    "seedings": schema(
        league_id=INTEGER, season=INTEGER, seed_code=TEXT, team_id=INTEGER
    ),
    "team_list": schema(
        team_id=INTEGER,
        league_id=INTEGER,
        team_name=TEXT,
        first_season=INTEGER,
        last_season=INTEGER,
    ),
    "name_crosswalk": schema(results_name=TEXT, stats_name=TEXT),
    "raw_ratings": _build_stat_schema(
        "adj_em pythag luck sos soso sosd ncsos apl_off apl_def conf_apl_off conf_apl_def "
        "oe de tempo adj_oe adj_de adj_tempo",
        conf_short=TEXT,
        coach=TEXT,
        event_name=TEXT,
        provider_seed=INTEGER,
        wins=INTEGER,
        losses=INTEGER,
    ),
    "raw_four_factors": _build_stat_schema(
        "efg_pct to_pct or_pct ft_rate defg_pct dto_pct dor_pct dft_rate oe de tempo adj_oe adj_de adj_tempo",
        conf_only=TEXT,
    ),
    "raw_height": _build_stat_schema(
        "avg_hgt hgt_eff hgt5 hgt4 hgt3 hgt2 hgt1 experience bench continuity",
        conf_short=TEXT,
    ),
    "raw_teams": schema(
        league_id=INTEGER,
        team_name=TEXT,
        season=INTEGER,
        provider_team_id=INTEGER,
        conf_short=TEXT,
        coach=TEXT,
        arena=TEXT,
        arena_city=TEXT,
        arena_state=TEXT,
    ),
    "api_responses": schema(
        response_id=INTEGER,
        league_id=INTEGER,
        endpoint=TEXT,
        request_year=INTEGER,
        page_key=TEXT,
        attempt=INTEGER,
        fetched_at=TIME,
        http_status=INTEGER,
        body=TEXT,
    ),
    "csv_drops": schema(
        file_id=INTEGER,
        league_id=INTEGER,
        file_kind=TEXT,
        landed_at=TIME,
        file_text=TEXT,
    ),
}


def _get_value_and_metadata_columns(table: str) -> tuple[str, ...]:
    return (
        *(field.name for field in RAW_SCHEMAS[table] if field.dataType == NUMBER),
        "data_through",
        "request_year",
    )


# Columns dropped from each provider table during cleaning. Ratings also drops the six rank
# columns duplicated in four_factors.
PRUNED_COLUMNS = {
    "ratings": (
        *_get_value_and_metadata_columns("raw_ratings"),
        *(
            "rank_oe",
            "rank_de",
            "rank_tempo",
            "rank_adj_oe",
            "rank_adj_de",
            "rank_adj_tempo",
        ),
    ),
    "four_factors": (*_get_value_and_metadata_columns("raw_four_factors"), "conf_only"),
    "height": _get_value_and_metadata_columns("raw_height"),
    "teams": ("coach", "arena", "arena_city", "arena_state"),
}

CLEAN_SCHEMAS = {
    "tournament_games": schema(
        game_id=INTEGER,
        league_id=INTEGER,
        season=INTEGER,
        w_team_id=INTEGER,
        w_score=INTEGER,
        l_team_id=INTEGER,
        l_score=INTEGER,
        w_seed=INTEGER,
        w_team_name=TEXT,
        l_seed=INTEGER,
        l_team_name=TEXT,
        round_name=TEXT,
        seed_diff=INTEGER,
        upset=INTEGER,
        w_team_season=TEXT,
        l_team_season=TEXT,
    ),
    "tournament_seeds": schema(
        league_id=INTEGER,
        season=INTEGER,
        team_id=INTEGER,
        team_name=TEXT,
        seed_num=INTEGER,
        region=TEXT,
        team_season=TEXT,
    ),
    **{
        name: drop_fields(RAW_SCHEMAS[f"raw_{name}"], *pruned).add("team_season", TEXT)
        for name, pruned in PRUNED_COLUMNS.items()
    },
}

DECLARED_SCHEMAS = {
    **RAW_SCHEMAS,
    **CLEAN_SCHEMAS,
    "team_name_mapping": RAW_SCHEMAS["name_crosswalk"],
}
