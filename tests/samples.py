"""Builders for small test inputs. All teams, responses and files created here are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from longshot.features import FEATURES, SEED_DIFF
from longshot.schemas import RAW_SCHEMAS

START = datetime(2025, 7, 1)


def make_raw_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table_name]))


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_raw_table(table_name, rows), RAW_SCHEMAS[table_name]
    )


def write_raw(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_raw_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_raw(source: str) -> dict[str, list[dict]]:
    return {
        table_name: pq.read_table(f"{source}/{table_name}.parquet").to_pylist()
        for table_name in RAW_SCHEMAS
    }


def result(row_id: int, winner: int, loser: int, **other: object) -> dict:
    game = {
        "row_id": row_id,
        "league_id": 1,
        "season": 2020,
        "day_num": 1,
        "w_team_id": winner,
        "l_team_id": loser,
    }
    return (
        game
        | {
            "w_score": 70,
            "l_score": 60,
            "received_at": START + timedelta(minutes=row_id),
        }
        | other
    )


def make_response(response_id: int, body: object, **other: object) -> dict:
    request = {
        "league_id": 1,
        "endpoint": "ratings",
        "request_year": 2020,
        "page_key": "all",
    }
    fetch_metadata = {
        "attempt": 1,
        "fetched_at": START + timedelta(minutes=response_id),
        "http_status": 200,
    }
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        **request,
        **fetch_metadata,
        "body": text,
    } | other


def make_delivery(file_id: int, text: str | None, **other: object) -> dict:
    metadata = {
        "file_id": file_id,
        "league_id": 1,
        "file_kind": "results",
        "landed_at": START + timedelta(hours=file_id),
    }
    return metadata | {"file_text": text} | other


def make_underdog_df(
    spark: SparkSession, feature_matrix: np.ndarray, **overrides: object
) -> DataFrame:
    """Build underdog games from a feature matrix, rounding its last column to a seed difference of at least 2."""
    games = pd.DataFrame(feature_matrix, columns=FEATURES, dtype=float)
    games[SEED_DIFF] = games[SEED_DIFF].round().clip(lower=2).astype("int64")
    game_defaults = {
        "game_id": np.arange(len(games)) + 1,
        "league_id": 1,
        "season": 2020,
        "upset": np.arange(len(games)) % 2,
    }
    team_defaults = {
        "fav_seed": 1,
        "dog_seed": games[SEED_DIFF] + 1,
        "fav_team": "Alpha",
        "dog_team": "Beta",
    }
    return spark.createDataFrame(
        pa.Table.from_pandas(games.assign(**game_defaults | team_defaults | overrides))
    )


def make_synthetic_clusters(
    sizes: Iterable[int], seed: int = 0, spread: float = 0.3
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shuffled feature matrix of well-separated clusters and each row's cluster label."""
    rng = np.random.default_rng(seed)
    sizes = list(sizes)
    labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    centroids = rng.uniform(3, 15, (len(sizes), len(FEATURES)))
    return (
        centroids[labels] + rng.normal(0, spread, (len(labels), len(FEATURES))),
        labels,
    )
