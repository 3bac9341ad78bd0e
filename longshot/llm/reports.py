"""Reports that run each operator on a full corpus table and return one summary row per record.

Where possible, a `.sql` file named after the report expresses the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm import (
    chat,
    decontamination,
    html_text,
    jaccard,
    lattice,
    licenses,
    mixing,
    quality,
    repeats,
    toxicity,
)
from longshot.llm.frames import row_key
from longshot.llm.tables import read_table, read_trusted_ids


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    docs = read_table(spark, source, "documents")
    model = toxicity.fit_documents(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document the minimum id in its connected component, linking pairs with Jaccard similarity >= 0.8."""
    groups = jaccard.find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words sampled from each document for a 1.5-epoch data mix."""
    docs = read_table(spark, source, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses detected in each document. Base findings are phrases that explicitly name a license."""

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    findings = licenses.scan_licenses(read_table(spark, source, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["notice"] < len(licenses.LICENSE_NAME_PHRASES)
    )
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.expr("bigint(size(base)) AS n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        F.expr("coalesce(array_max(spans.score), 0D) AS score"),
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings that share a label and have cosine similarity >= 0.93."""
    return lattice.find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report the effect of removing all repeats of at least 400 bytes from each document, and flag shorter ones.

    Fifty words often fall below that threshold, so a duplicated passage can remain after removal.
    `n_passage_bytes` counts all bytes, removed or not, in repeats of over 50 words or at least 250 bytes.
    """
    docs = read_table(spark, source, "documents")
    passage_settings = repeats.RepeatSettings(repeats.MIN_PASSAGE_BYTES)
    passages = repeats.count_repeated_bytes(
        docs, passage_settings, repeats.MIN_PASSAGE_WORDS
    )
    deduplicated = repeats.remove_repeats(docs).withColumn("row_key", row_key())
    digests = deduplicated.selectExpr(
        "row_key",
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return digests.join(passages, "row_key", "left").selectExpr(
        *digests.drop("row_key").columns,
        "coalesce(n_repeated, 0) AS n_passage_bytes",
        "n_repeated IS NOT NULL AS has_repeated_passage",
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans that the loss applies to."""
    return chat.format_chats(read_table(spark, source, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-span text parsed back from the output."""
    formatted = chat.format_chats(turns).withColumns(
        {
            "turns": chat.parse_chats(F.col("formatted")),
            "trained": chat.extract_trained_text(
                F.col("formatted"), F.col("loss_spans")
            ),
        }
    )
    return formatted.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's perplexity under models trained on high-quality documents, and whether to keep it."""
    docs = read_table(spark, source, "documents")
    return quality.score_quality(docs, read_trusted_ids(spark, source)).drop("row_key")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's verbatim overlap with the benchmark, with a count and hash of the matched item ids."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return html_text.extract_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "title", "text"
    )
