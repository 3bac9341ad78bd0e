"""Prepare a training corpus: filter by quality, deduplicate, remove repeated passages, decontaminate, and mix sources.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All stages process texts without truncation, pass extra columns through regardless of their names,
and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm import decontamination, jaccard, mixing, quality, repeats
from longshot.llm.frames import Scratch
from longshot.llm.repeats import MIN_PASSAGE_BYTES, MIN_PASSAGE_WORDS
from longshot.llm.tables import read_table, read_trusted_ids
from longshot.session import build_session


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under language models trained on the trusted documents.

    Null texts and texts with no words are also dropped. Duplicate rows get the same result, and a null
    language is treated as a separate language.
    """
    return quality.drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Duplicate rows are reduced to one, and null IDs sort last. Null texts and texts with no words are all kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages, and drop documents left blank as a result.

    Duplicate rows count as repeats of each other. Null and empty texts are kept, and `n_chars` is recomputed.
    """
    texts_df = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    deduplicated_df = repeats.remove_repeats(
        texts_df, repeats.RepeatSettings(MIN_PASSAGE_BYTES), MIN_PASSAGE_WORDS
    )
    retained_df = deduplicated_df.filter(
        (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"\S")
    )
    n_chars = F.length("kept_text").cast("long")
    updated_doc = (
        F.col("doc").withField("text", F.col("kept_text")).withField("n_chars", n_chars)
    )
    return retained_df.select(updated_doc.alias("doc")).select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are verbatim benchmark text.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target.

    Rows are numbered in `copy`, overwriting any existing column of that name. Null is treated as a
    separate source, and duplicate rows all count. Null texts and texts with no words are excluded.
    """
    return mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    temp_store = Scratch(spark)
    for _, stage in STAGES:
        docs = temp_store.keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
