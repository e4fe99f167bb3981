"""Convert conversations to training examples using only built-in DataFrame functions.

Each turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline.
Text is escaped by adding a backslash after any `<` followed by zero or more backslashes and a `|`.
This escapes every `<|...|>` control token, leaves all other text unchanged, and is reversed by
removing one backslash. Roles are URL-encoded, which does not affect standard role names.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import sanitize_text
from tillbook.runtime import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_TASK = 16


def expand_replies(turns_df: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Build one example per `target_role` turn, with all preceding turns as context.

    Each example has `conv_id`, `n_turns`, `is_whole` (whether it covers the full conversation), the
    formatted `text`, and the span of the reply text as `loss_start` (zero-based, in code points)
    and `loss_length`. If a conversation does not end with a reply, an extra example covers the full
    conversation so that no turn is lost. It has an empty loss span and `is_reply` set to false.

    Examples stay in their conversation's partition unless it is long enough to be split across
    tasks, as flagged by `is_shared`. Regrouping unsplit examples by `conv_id` needs no shuffle.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns, null roles and texts become empty strings, and rows with a null `conv_id` form
    one conversation. The last example contains the full conversation, which must fit in one row.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text(),
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    is_reply = last_turn.role == target_role
    examples_df = _explode_examples(conversations_df, target_role).select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        is_reply.alias("is_reply"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
        "is_shared",
        F.array_join(F.slice("written", 1, F.col("n_turns")), "").alias("text"),
        F.when(is_reply, F.length(escape(last_turn.text)))
        .otherwise(0)
        .alias("loss_length"),
    )
    loss_start = F.length("text") - len(TURN_END) - F.col("loss_length")
    return examples_df.select(
        *examples_df.columns[:-1], loss_start.alias("loss_start"), "loss_length"
    )


def escape(text: Column) -> Column:
    """Escape all `<|...|>` control tokens in `text`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the `role` and unescaped `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_and_text = F.split(turn, "\n", 2)
        role = F.substr(header_and_text[0], F.lit(len(TURN_START) + 1))
        text = unescape(header_and_text[1])
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def _format_turn(turn: Column) -> Column:
    header = F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))
    return F.concat(header, escape(turn.text), F.lit(TURN_END))


def _explode_examples(conversations_df: DataFrame, target_role: str) -> DataFrame:
    """Explode conversations into one row per example.

    Each row has `n_turns` and at least that many raw (`turns`) and formatted (`written`) turns.
    """

    def get_end_position(turn: Column, idx: Column) -> Column:
        return F.when(
            (turn.role == target_role) | (idx + 1 == F.size("turns")), idx + 1
        )

    end_positions = F.array_compact(F.transform("turns", get_end_position))
    with_ends_df = conversations_df.withColumns(
        {"ends": end_positions, "all_turns": F.size("turns")}
    )
    is_long = F.size("ends") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_TASK))
    chunked_df = (
        with_ends_df.filter(is_long)
        .withColumn("share", F.explode(chunk_starts))
        .withColumn("ends", F.slice("ends", F.col("share"), EXAMPLES_PER_TASK))
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
        .repartition(
            get_shuffle_partitions(conversations_df.sparkSession), "conv_id", "share"
        )
    )
    return (
        with_ends_df.filter(~is_long)
        .withColumn("is_shared", F.lit(False))
        .union(chunked_df.drop("share").withColumn("is_shared", F.lit(True)))
        .withColumn("written", F.transform("turns", _format_turn))
        .withColumn("n_turns", F.explode("ends"))
    )
