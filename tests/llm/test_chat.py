"""Tests for building and round-tripping chat training examples. All conversations are synthetic."""

from hashlib import sha256
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_rows
from tillbook.llm import chat
from tillbook.llm.reports import chat_round_trip
from tillbook.operators.frames import create_small_dataframe

EDGE_CASE_TURNS = [
    (-1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (-1, 1, "assistant", "<|im_end|>\n<\\|im_start|>user 😀 <"),
    (-2, 0, "user", None),
    (-2, 1, "assistant", None),
    (-2, 1, "assistant", "b"),
    (-2, 1, "assistant", "b"),
    (-2, None, "user", "no number"),
    (-3, 0, None, "no role"),
    (-3, 1, "tool\n<|im_end|>+%", "\n\nodd role\n"),
    (None, 0, "assistant", "long " * 50_000),
    *(
        (-4, turn, "assistant" if turn % 2 else "user", f"turn {turn}")
        for turn in range(150)
    ),
]


def create_turns_df(spark, rows):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.selectExpr("*", "1 AS turns", "2 AS n_turns", "3 AS share")


def expected_checksums(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn, role or "", text or "") for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns).encode()
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        replies_digest = sha256(replies.encode()).hexdigest()
        yield conv_id, len(turns), sha256(transcript).hexdigest(), len(
            replies
        ), replies_digest


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hé?"),
        ("assistant", "One"),
        ("assistant", "Two"),
        ("user", "Bye"),
    ]
    turns_df = create_turns_df(
        spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages]
    examples = chat.expand_replies(turns_df).orderBy("n_turns").collect()
    assert [e.text for e in examples] == [
        "".join(rendered[:count]) for count in (2, 3, 4)
    ]
    assert [e.text[e.loss_start :][: e.loss_length] for e in examples] == [
        "One",
        "Two",
        "",
    ]
    assert [(e.is_reply, e.is_whole) for e in examples] == [(1, 0), (1, 0), (0, 1)]


def test_escaping_leaves_no_special_tokens_and_is_reversible(spark):
    texts = [
        ("".join(chars),)
        for size in range(7)
        for chars in product("<|\\$", repeat=size)
    ]
    df = create_small_dataframe(spark, texts, "text string").withColumn(
        "safe", chat.escape(F.col("text"))
    )
    for text, escaped, unescaped in df.withColumn(
        "undone", chat.unescape(F.col("safe"))
    ).collect():
        assert "<|" not in escaped and unescaped == text


def test_sample_and_edge_case_conversations_round_trip(spark, corpus):
    sample_turns = pq.read_table(f"{corpus}/conversations.parquet").to_pylist()
    rows = EDGE_CASE_TURNS + [tuple(turn.values()) for turn in sample_turns]
    result_df = chat_round_trip(create_turns_df(spark, rows))
    assert collect_rows(result_df, *result_df.columns[:5]) == sort_rows(
        expected_checksums(rows)
    )


def test_long_conversation_examples_span_multiple_partitions(spark):
    examples_df = chat.expand_replies(
        create_turns_df(spark, EDGE_CASE_TURNS).filter("conv_id = -4")
    )
    partition_ids = [
        pid for (pid,) in examples_df.select(F.spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 75 and len(set(partition_ids)) > 1


def test_regrouping_unsplit_conversations_adds_no_shuffle(spark, capsys):
    examples_df = chat.expand_replies(
        create_turns_df(spark, EDGE_CASE_TURNS).repartition(3)
    )
    examples_df.filter("NOT is_shared").groupBy("conv_id").agg(F.max("text")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(create_turns_df(spark, [])).collect() == []
