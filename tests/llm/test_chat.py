"""Test prefix-target examples with explicit cases and round trips. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.support import uses_python_udf
from ticktrail.llm.chat import audit_examples, expand_replies, parse_turns
from ticktrail.session import create_local_dataframe


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.repartition(3).selectExpr(
        "*", "'own' AS example", "'own' AS end", "0 AS whole"
    )


def get_loss_span_text(example):
    return example.text[example.loss_start : example.loss_end]


def test_each_reply_yields_one_example_prefixed_by_prior_turns(spark):
    messages = zip(
        ["system", "user", "assistant", "assistant", "user"],
        ["S", "Q😀", "A", "B", "bye"],
    )
    turns_df = turns(
        spark,
        [(1, turn, *msg) for turn, msg in enumerate(messages)] + [(2, 0, "user", "?")],
    )
    first, second = expand_replies(turns_df).orderBy("example").collect()
    assert first.text == (
        "<|im_start|>system\nS<|im_end|>\n<|im_start|>user\nQ😀<|im_end|>\n"
        "<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert second.text == f"{first.text}<|im_start|>assistant\nB<|im_end|>\n"
    assert [(get_loss_span_text(row), row.n_turns) for row in (first, second)] == [
        ("A", 3),
        ("B", 4),
    ]

    all_examples_df = expand_replies(
        turns_df, keep_unanswered=True, train_turn_end=True
    )
    assert [
        (get_loss_span_text(row), row.is_complete)
        for row in sorted(all_examples_df.collect())
    ] == [
        ("A<|im_end|>", False),
        ("B<|im_end|>", False),
        ("", True),
        ("", True),
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\\n",
        "n",
        "\n",
        "\r",
        "é😀",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(300)
    }
    conversations[-1] = [("user", "long " * 200_000), ("assistant", "<|" * 50_000)]
    rows = [
        (conv_id, turn, *msg)
        for conv_id, messages in conversations.items()
        for turn, msg in enumerate(messages)
    ]
    audit_df = audit_examples(expand_replies(turns(spark, rows), keep_unanswered=True))
    assert not uses_python_udf(audit_df)
    actual = {row.conv_id: row[1:5] for row in audit_df.collect()}
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        target_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, target_text)
        ]
        assert actual[conv_id] == (
            len(messages),
            digests[0],
            len(target_text),
            digests[1],
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    tied_turns = [(1, "user", "b"), (1, "user", "a"), (1, "user", "a")]
    rows = [(None, "assistant", None), *tied_turns, (0, None, "x")]
    examples_df = expand_replies(turns(spark, [(None, *row) for row in rows]))
    (example,) = examples_df.withColumn("said", parse_turns(F.col("text"))).collect()
    assert example.said == [
        ("", "x"),
        *(("user", text) for text in "aab"),
        ("assistant", ""),
    ]
    assert (example.conv_id, get_loss_span_text(example)) == (None, "")


def test_empty_table(spark):
    assert audit_examples(expand_replies(turns(spark, []))).collect() == []
