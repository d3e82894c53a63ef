"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from caredesk.llm.chat import ChatTemplate, audit_examples, expand_replies
from caredesk.session import create_local_df
from tests.support import assert_rows_equal

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    *"<[\\|>$\n😀",
    "/s>",
    "<\\/s>",
    "<\\\\|turn|>",
    "INST]",
    " ok ",
]


def make_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["chat", "stretch", "example_no"], lit("extra"))
    )


def group_conversations(rows) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_rows(make_text) -> list[tuple]:
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", "system", None]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn - 1, None]),
            rng.choice(roles),
            make_text(rng),
        )
        for conv_id in [None, *range(60)]
        for turn in range(rng.randint(1, 12))
    ]


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_each_reply_has_full_history_and_own_loss_mask(spark, turns_per_part):
    rows = random_rows(lambda rng: rng.choice(["", None, "é😀", "plain words"]))
    parts_df = expand_replies(make_turns_df(spark, rows), turns_per_part=turns_per_part)
    actual = defaultdict(lambda: ["", None])
    for part in parts_df.sort("example_no", "part_no").collect():
        example = actual[part.conv_id, part.example_no]
        assert example[1] is None
        if part.loss_start is not None:
            example[1] = (
                len(example[0]) + part.loss_start,
                len(example[0]) + part.loss_end,
            )
        example[0] += part.text

    expected = {}
    for conv_id, turns in group_conversations(rows).items():
        history, example_no = "", 0
        for role, text in turns:
            history += f"<|turn|>{role}<|says|>{text}</s>"
            end = len(history) - len("</s>")
            is_reply = role == "assistant"
            expected[conv_id, example_no] = [
                history,
                (end - len(text), end) if is_reply else None,
            ]
            example_no += is_reply
    assert actual == expected


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_adversarial_long_and_duplicate_turns_round_trip(spark, turns_per_part):
    rows = random_rows(lambda rng: "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))))
    rows += [
        (99, 0, "</s><|says|>", "x" * 400_000),
        *[(99, 1, "assistant", "twice")] * 2,
    ]
    audit_df = audit_examples(
        expand_replies(make_turns_df(spark, rows), TEMPLATE, turns_per_part)
    )
    expected = {}
    for conv_id, turns in group_conversations(rows).items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(replies),
            sha256_hex(replies),
        )
    assert {row.conv_id: row[1:5] for row in audit_df.collect()} == expected


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_audit_counts_every_part_in_any_order(spark, turns_per_part):
    rows = random_rows(lambda rng: rng.choice(["", None, "é😀", "plain words"]))
    parts_df = expand_replies(make_turns_df(spark, rows), TEMPLATE, turns_per_part)
    totals_df = parts_df.groupBy("conv_id").agg(
        F.sum(length("text")), F.max("n_examples")
    )
    audit_df = audit_examples(parts_df)
    assert_rows_equal(
        audit_df["conv_id", "formatted_chars", "n_examples"], totals_df.collect()
    )
    assert_rows_equal(
        audit_examples(parts_df.repartition(3, "example_no")), audit_df.collect()
    )


def test_escaped_text_contains_no_control_strings(spark):
    rng = random.Random(10)
    texts = [("".join(rng.choices(FRAGMENTS, k=6)),) for _ in range(2000)] + [
        ("a < b \\ [c]",)
    ]
    escaped_col = TEMPLATE.escape(col("text"))
    df = create_local_df(spark, texts, "text string")
    *adversarial_rows, benign_row = df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect()
    assert benign_row[0] == benign_row[1]
    for text, escaped, unescaped in adversarial_rows:
        assert unescaped == text and not any(
            control in escaped for control in TEMPLATE.controls
        )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="<<end>>")


def test_empty_input_returns_no_rows(spark):
    assert audit_examples(expand_replies(make_turns_df(spark, []))).collect() == []
