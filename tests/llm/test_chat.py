"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from framelake.llm.chat import (
    END,
    SEPARATOR,
    START,
    format_conversations,
    loss_texts,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_transcripts(transcripts_df):
    formatted = col("formatted")
    parts_df = transcripts_df.orderBy("conv_id", "part").select(
        "conv_id",
        parse_turns(formatted, col("role_before")),
        loss_texts(formatted, col("loss_spans")),
    )
    conversations = {}
    for conv_id, conv_parts in groupby(parts_df.collect(), lambda row: row.conv_id):
        _, turns, target_texts = zip(*conv_parts)
        conversations[conv_id] = sum(turns, []), sum(target_texts, [])
    return conversations


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "Ho😀"),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "<|im_end|>"),
    ]
    rows.append((1, 4, "assistant", "Bye"))
    transcript = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).first()
    assert transcript.formatted == (
        "<|im_start|>user\nHi<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHo😀<|im_sep|>Bye<|im_end|>\n"
    )
    targets = [
        transcript.formatted[start:][:length] for start, length in transcript.loss_spans
    ]
    assert targets == ["Ho😀", "Bye"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        START,
        END,
        SEPARATOR,
        "<|br|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "é",
        "assistant",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", fuzz_text()]),
            fuzz_text(),
        )
        for conv_id in range(200)
        for turn in range(rng.randrange(1, 8))
    ]
    rows += [
        (200, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "<|" * 500_000])
    ]
    shuffled_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    conversations = parse_transcripts(format_conversations(shuffled_df))
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role, text or "") for _, _, role, text in conv_rows]
        assert conversations.pop(conv_id) == (
            turns,
            [t for r, t in turns if r == "assistant"],
        )
    assert not conversations


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 1, None, None),
        (None, 0, "user", "twice"),
        (None, 0, "user", "twice"),
    ]
    conflicting_cols = dict.fromkeys(
        ["part", "messages", "formatted", "ranges"], lit(1)
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_cols)
    texts = ["twice", "twice", "", "a", "b", "last"]
    expected = [("user" if text else "", text) for text in texts]
    assert parse_transcripts(format_conversations(turns_df)) == {None: (expected, [])}
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    roles = ["user", "assistant", "assistant"]
    large_conv = [
        (1, 10**15 + 1000 * n, roles[n % 3], f"turn {n}") for n in range(1000)
    ]
    rows = [
        *large_conv,
        (1, None, "user", "unnumbered"),
        (2, 0, "user", "a"),
        (2, 10**9, "user", "b"),
    ]
    rows += [(None, 0, "user", "again")] * 300
    parts_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=50
    )
    sizes = parts_df.select("is_whole", F.size(parse_turns(col("formatted")))).collect()
    assert max(size for _, size in sizes) <= 50 and [
        s for is_whole, s in sizes if is_whole
    ] == [2]
    conversations = parse_transcripts(parts_df)
    assert conversations[1][0] == [row[2:] for row in rows[:1001]]
    assert conversations[None][0] == [("user", "again")] * 300


def test_concatenated_parts_match_unsplit_transcript_and_loss_mask(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "", "a\nb"]
    texts = ["", "hi", "é\n", SEPARATOR, END]
    sizes = {None: 9, 1: 23, 2: 4, 3: 16}
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles) if conv_id else "assistant",
            rng.choice(texts),
        )
        for conv_id, size in sizes.items()
        for turn in range(size)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    unsplit_transcripts = format_conversations(turns_df).collect()
    for part_size in (1, 4):
        parts = (
            format_conversations(turns_df, turns_per_part=part_size)
            .orderBy("part")
            .collect()
        )
        for expected in unsplit_transcripts:
            conv_parts, text, spans = (
                [p for p in parts if p.conv_id == expected.conv_id],
                "",
                [],
            )
            for part in conv_parts:
                spans += [
                    (len(text) + start, length) for start, length in part.loss_spans
                ]
                text += part.formatted
            assert (text, spans) == (expected.formatted, expected.loss_spans)
            starts = range(0, sizes[expected.conv_id], part_size)
            assert [part.part for part in conv_parts] == list(range(len(starts)))


def test_formatting_uses_no_python_udfs_and_shuffles_once(spark, data_dir):
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    plan = get_physical_plan(format_conversations(turns_df))
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
