"""Integration tests for the reports and the corpus pipeline, run on the sample tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from longshot.definitions import build_definition_query
from longshot.llm import reports
from longshot.llm.frames import Scratch
from longshot.llm.tables import TABLE_COLUMNS, read_table
from longshot.runtime import create_local_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_text


def run_reference_query(name: str, source: str, **table_overrides):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            if table in table_overrides:
                connection.register(table, table_overrides[table].toArrow())
            else:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
                )
        return connection.sql(build_definition_query(name)).to_arrow_table()


@pytest.mark.parametrize(
    "report", [reports.near_duplicate_groups, reports.benchmark_overlap]
)
def test_report_matches_reference_sql(spark, small_source, report):
    assert_same_rows(
        report(spark, small_source), run_reference_query(report.__name__, small_source)
    )


def test_chat_digests_match_reference_sql(spark, small_source):
    turns_df = read_table(spark, small_source, "conversations")
    assert_same_rows(
        reports.chat_digests(turns_df),
        run_reference_query("chat_digests", small_source),
    )


def test_license_scan_and_chat_formatting_use_no_python_udfs(spark, tiny_source):
    turns_df = read_table(spark, tiny_source, "conversations")
    for result_df in reports.license_findings(spark, tiny_source), reports.chat_digests(
        turns_df
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_classifiers_agree_with_held_out_labels(spark, small_source):
    labels_df = read_table(spark, small_source, "labels")
    held_out_df = (
        reports.toxicity_scores(spark, small_source)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(F.expr("avg(int(predicted = toxic))")).first()[0] > 0.95
    quality_df = reports.document_quality(spark, small_source).join(labels_df, "doc_id")
    keep_rates = dict(
        quality_df.groupBy("quality").agg(F.expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_every_pipeline_stage_takes_effect(spark, small_source):
    with Scratch(spark) as store:
        results = [read_table(spark, small_source, "documents")]
        for _, stage in corpus_pipeline.STAGES:
            results.append(store.keep(stage(spark, results[-1], small_source)))
        (
            raw_df,
            filtered_df,
            deduplicated_df,
            trimmed_df,
            decontaminated_df,
            mixed_df,
        ) = results

        assert all(df.dtypes == raw_df.dtypes for df in results[:-1])
        assert (
            raw_df.count()
            > filtered_df.count()
            > deduplicated_df.count()
            >= trimmed_df.count()
            > decontaminated_df.count()
            > raw_df.count() / 2
        )
        assert set(
            run_reference_query(
                "near_duplicate_groups", small_source, documents=deduplicated_df
            )["group_size"].to_pylist()
        ) == {1}
        tokenized = [
            row.text.split()
            for row in trimmed_df.where("n_chars = length(text)").collect()
        ]
        passage_counts = Counter(
            passage
            for words in tokenized
            for passage in set(zip(*(words[i:] for i in range(51))))
        )
        assert (
            len(tokenized) == trimmed_df.count() and max(passage_counts.values()) == 1
        )
        assert not any(
            run_reference_query(
                "benchmark_overlap", small_source, documents=decontaminated_df
            )["contaminated"].to_pylist()
        )
        n_words = [
            sum(len(row.text.split()) for row in df.collect())
            for df in (decontaminated_df, mixed_df)
        ]
        assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [None, -5, -4, -4]),
        ("near_duplicates", [None, -5, -4, -2, -1]),
        ("repeated_passages", [None, -5, -2, -1]),
        ("decontamination", [None, -5, -4, -4, -2, -1]),
        ("mixing", [None, None, -5, -4, -4, -4, -4]),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, tiny_source, name, kept_ids
):
    rows = [
        (-1, None, None, None, None),
        (-2, "", "aa", "a", 0),
        *[(-4, generate_text(4, 90), "aa", "a", None)] * 2,
    ]
    rows += [
        (None, generate_text(3, 20), None, "a", 7),
        (-5, generate_text(5, 30_000), "aa", None, 1),
    ]
    docs = create_local_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    colliding_columns = ["doc", "row_key", "keep", "kept_text", "matches", "size"]
    docs = docs.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
    stage = dict(corpus_pipeline.STAGES)[name]
    assert collect_sorted_rows(
        stage(spark, docs, tiny_source), "doc_id", *colliding_columns
    ) == [(doc_id, *["mine"] * 6) for doc_id in kept_ids]
    assert stage(spark, docs.limit(0), tiny_source).collect() == []
