"""Filter out low-quality text by its perplexity under language models trained on trusted text.

A model underestimates perplexity on its own training data. The corpus is therefore split into two folds
by a hash of the text, and each fold is scored by models trained on the other fold's trusted documents.
Trusted and untrusted documents then get comparable scores, so the trusted ones calibrate the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.llm.frames import Scratch, row_key
from longshot.llm.kneser_ney import KneserNey
from longshot.operators.joins import skew_safe_join

# Broadcast up to this many trusted ids. Above this limit, the join shuffles the texts instead.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class QualitySettings:
    """A text is rejected if its perplexity exceeds this `quantile` of the trusted texts in its language.

    Short texts give noisy scores, so each score is first smoothed with `prior_tokens` tokens of median log perplexity.
    """

    quantile: float = 0.995
    prior_tokens: int = 20


def _cross_score_folds(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    fold = F.crc32(F.coalesce("text", F.lit(""))) % 2
    fold_scores = []
    score_store = Scratch(docs.sparkSession)
    for held_out_fold in range(2):
        with Scratch(docs.sparkSession) as count_store:
            model = KneserNey.fit(
                docs.filter(fold != held_out_fold).join(trusted_ids, "doc_id", "semi"),
                count_store,
            )
            scores = model.score(docs.filter(fold == held_out_fold))
            fold_scores.append(score_store.keep(scores.drop("text")))
    return fold_scores[0].union(fold_scores[1])


def score_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score each row of `docs` (`doc_id`, `text`, `lang`), given the `doc_id`s of `trusted` documents.

    Returns `doc_id`, `row_key`, `lang`, `trusted`, `n_tokens`, `perplexity`, the smoothed
    `adjusted_perplexity`, the per-language `threshold` and a `keep` flag.

    A null or blank text is rejected. A text that cannot be evaluated because its language has no
    trusted text is kept with a null perplexity or threshold. Null is treated as its own language,
    a text exactly at the threshold is kept, and duplicate rows get identical results. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    trusted_ids, n_trusted = Scratch(docs.sparkSession).keep_and_measure(
        trusted.select("doc_id").distinct()
    )
    if n_trusted <= MAX_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed_docs = docs.select(
        "doc_id", "text", "lang", row_key().alias("row_key"), has_words.alias("worded")
    )
    scores = skew_safe_join(
        _cross_score_folds(keyed_docs, trusted_ids),
        trusted_ids.withColumn("trusted", F.lit(True)),
        ["doc_id"],
    )
    scores = scores.withColumns(
        {"trusted": F.col("trusted").isNotNull(), "language": F.xxhash64("lang")}
    )
    scores = Scratch(docs.sparkSession).keep(scores)

    def with_quantile(
        df: DataFrame, metric_col: str, quantile: float, output_col: str
    ) -> DataFrame:
        """Add the per-language `quantile` of `metric_col` over trusted rows as `output_col`.

        Values are rounded up to three decimals so the exact percentile counts only a few thousand distinct values.
        """
        quantiles = (
            df.filter("trusted")
            .groupBy("language")
            .agg(F.percentile(F.expr(f"ceil({metric_col} * 1000)"), quantile))
        )
        return skew_safe_join(
            df,
            quantiles.toDF("language", output_col).withColumn(
                output_col, F.col(output_col) / 1000
            ),
            ["language"],
        )

    smoothing_sql = f"(n_tokens * log_perplexity + {settings.prior_tokens} * usual) / (n_tokens + {settings.prior_tokens})"
    smoothed = with_quantile(scores, "log_perplexity", 0.5, "usual").withColumn(
        "blend", F.expr(smoothing_sql)
    )
    return with_quantile(smoothed, "blend", settings.quantile, "cut").selectExpr(
        "doc_id",
        "row_key",
        "lang",
        "trusted",
        "n_tokens",
        "exp(log_perplexity) AS perplexity",
        "exp(blend) AS adjusted_perplexity",
        "exp(cut) AS threshold",
        "worded AND coalesce(blend <= cut, true) AS keep",
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` flags as `keep`, unchanged."""
    accepted_keys = (
        score_quality(docs, trusted, settings)
        .filter("keep")
        .selectExpr("row_key", "xxhash64(lang) AS language")
    )
    keyed_docs = docs.select(
        row_key().alias("row_key"),
        F.xxhash64("lang").alias("language"),
        F.struct("*").alias("doc"),
    )
    return keyed_docs.join(accepted_keys, ["row_key", "language"], "semi").select(
        "doc.*"
    )
