"""Tests for prefix-target training examples. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from logwarden.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    conflicting_cols = (
        "turns rendered n_turns loss_start conv part size count range serial".split()
    )
    return turns.withColumns(dict.fromkeys(conflicting_cols, lit(0)))


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo 🙂"),
        ("user", "</turn>"),
        ("assistant", "<says>"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "Bye")])] + [
        (2, 0, "user", "?")
    ]
    first, second = (
        chat.expand_conversations(make_turns_df(spark, rows))
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.text
        == "<turn>user<says>Hi</turn>\n<turn>assistant<says>Héllo 🙂</turn>\n"
    )
    assert second.text == first.text + (
        "<turn>user<says><\\/turn></turn>\n<turn>assistant<says><\\says></turn>\n"
    )
    targets = [row.text[row.loss_start :][: row.loss_length] for row in (first, second)]
    assert targets == ["Héllo 🙂", "<\\says>"]


@pytest.mark.parametrize("part_turns", [chat.TURNS_PER_PART, 5])
def test_random_conversations_round_trip(spark, part_turns):
    rng = random.Random(10)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<says>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "$1",
        "ok",
        "日",
    ]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 9)))] * 9]
        )

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", generate_text()]),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [
        (99, n, ("user", "assistant")[n % 2], "long " * 300) for n in range(200)
    ]
    expected = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        ((c, t is None, t or 0, r or "", s or "") for c, t, r, s in rows),
        key=lambda row: row[1:],
    ):
        expected[conv_id].append((role, text))
    examples = chat.expand_conversations(make_turns_df(spark, rows), True, part_turns)
    actual = chat.reconstruct_conversations(examples).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in actual} == expected
    for row in actual:
        assert row.trained == "".join(
            s for role, s in expected[row.conv_id] if role == "assistant"
        )


def test_concatenated_parts_match_unsplit_examples(slicing):
    roles = ["user", "assistant", "assistant"]
    turn_counts = {None: 23, 1: 4, 2: 5, 3: 8, 4: 90}
    rows = [
        (c, 7 * n, roles[n % 3], f"<says>{n}")
        for c, k in turn_counts.items()
        for n in range(k)
    ]
    turns = make_turns_df(slicing, rows + [(4, 14, "assistant", "again")] * 40)

    def collect_examples(part_turns):
        examples = defaultdict(lambda: ["", ""])
        expanded = chat.expand_conversations(turns, part_turns=part_turns).collect()
        for row in sorted(expanded, key=lambda row: row.part):
            assert row.text.count(chat.TURN_END) <= part_turns
            example = examples[row.conv_id, row.n_turns, row.is_last]
            example[0] += row.text
            example[1] += row.text[row.loss_start :][: row.loss_length]
        return examples

    assert collect_examples(4) == collect_examples(1000)


def test_long_conversation_does_not_skew_partitions(slicing):
    turns = slicing.range(0, 3000, 1, 6).selectExpr(
        "1 AS conv_id", "least(id, 1500) AS turn", "'assistant' AS role", "'ok' AS text"
    )
    examples = chat.expand_conversations(turns, part_turns=20)
    per_task = examples.select(
        spark_partition_id().alias("task"), length("text").alias("n")
    )
    sizes = [size for _, size in per_task.groupBy("task").sum("n").collect()]
    assert sum(sizes) == len("<turn>assistant<says>ok</turn>\n") * 3000 * 3001 // 2
    assert max(sizes) < sum(sizes) / 8


def test_empty_input(spark):
    assert (
        chat.reconstruct_conversations(
            chat.expand_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
