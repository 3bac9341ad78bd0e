"""Apply a chat template to training conversations using only native Spark expressions.

Consecutive turns with the same role are merged into one block:

    <|im_start|>role\\ntext<|im_sep|>next text<|im_end|>\\n

Control strings in a role or text are escaped by inserting a backslash after their first character,
even if backslashes are already there. All other text is unchanged, and `parse_chats` reverses the formatting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<|im_start|>"
BETWEEN = "<|im_sep|>"
CLOSE = "<|im_end|>"
ROLE_LINE_BREAK = "<|newline|>"
# The template's own markers, plus strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    OPEN,
    BETWEEN,
    CLOSE,
    ROLE_LINE_BREAK,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

_BLOCK_END = CLOSE + "\n"
_CONTROL_FIRST_CHAR = (
    "[" + re.escape("".join(sorted({token[0] for token in CONTROL_STRINGS}))) + "]"
)
_CONTROL_LOOKAROUND = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)
_CONTROL_START = f"({_CONTROL_FIRST_CHAR})(?:{_CONTROL_LOOKAROUND})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_START + r"\\", "$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into blocks of consecutive same-role turns, each with a `role` and its `texts`."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), extended_block
        )
        return F.when(last_block["role"] == turn["role"], merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_turn_segments(blocks: Column, trained_role: str) -> Column:
    """Build one segment per turn, with its escaped `text`, `before` and `after` markers, and `trained` flag."""

    def build_block_segments(block: Column) -> Column:
        role = F.replace(escape(block["role"]), F.lit("\n"), F.lit(ROLE_LINE_BREAK))
        return F.transform(
            block["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, F.concat(F.lit(OPEN), role, F.lit("\n")))
                .otherwise(BETWEEN)
                .alias("before"),
                escape(text).alias("text"),
                F.when(index == F.size(block["texts"]) - 1, _BLOCK_END)
                .otherwise("")
                .alias("after"),
                (block["role"] == trained_role).alias("trained"),
            ),
        )

    return F.flatten(F.transform(blocks, build_block_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["before"])
        length = F.length(segment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(segment["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + F.length(segment["after"])).alias("end"),
            spans.alias("spans"),
        )

    zero_value = F.expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, length: int>>) AS spans)"
    )
    return F.aggregate(segments, zero_value, accumulate_spans)["spans"]


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) into one row per conversation.

    Each row has `conv_id`, the `formatted` text and `loss_spans`: the zero-based `start` and `length`,
    in code points, of each text from `trained_role`. Like any document, a row must fit in one task's memory.
    For very long logs, set `turns_per_part` to get one row per `part` spanning that many turn numbers.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    turn_struct = "struct(turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    part_cols = (
        [F.floor(F.col("turn") / turns_per_part).alias("part")]
        if turns_per_part
        else []
    )
    return (
        turns.groupBy("conv_id", *part_cols)
        .agg(F.expr(f"sort_array(collect_list({turn_struct})) AS turns"))
        .withColumn(
            "pieces",
            _build_turn_segments(
                _merge_consecutive_turns(F.col("turns")), trained_role
            ),
        )
        .withColumn(
            "formatted",
            F.expr(
                "array_join(transform(pieces, p -> p.before || p.text || p.after), '')"
            ),
        )
        .withColumn("loss_spans", _compute_loss_spans(F.col("pieces")))
        .drop("turns", "pieces")
    )


def parse_chats(formatted: Column) -> Column:
    """Parse a formatted conversation back into its turns (`role`, `text`)."""

    def parse_block(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(
            block,
            F.length(role) + 2,
            F.length(block) - F.length(role) - 1 - len(_BLOCK_END),
        )
        role = unescape(F.replace(role, F.lit(ROLE_LINE_BREAK), F.lit("\n")))
        return F.transform(
            F.split(body, re.escape(BETWEEN)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.filter(F.split(formatted, re.escape(OPEN)), lambda block: block != ""),
            parse_block,
        )
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in each loss span, and concatenate the results without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")
