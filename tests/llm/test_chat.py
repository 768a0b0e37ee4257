"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from careerlake.llm import chat, chat_template, jobs
from tests.brute_force import group_by
from tests.llm.support import generate_prose, table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    read_input,
    collect_tuples,
)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = []
    for conv_id, turns in group_by(rows, lambda row: row[0]).items():
        turns = sorted(
            (index is None, index, role or "", text or "")
            for _, index, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def assert_round_trip(windows, rows: list[tuple]) -> None:
    digests = chat.compute_conversation_digests(windows)
    assert_same_rows(digests.select(digests.columns[:5]), reference_digests(rows))


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"<[]>/\\\n$😀",
        "INST",
        "s>",
        "\\\\",
        "$1",
        " ok ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_escape_is_reversible_and_only_affects_control_strings(spark):
    plain_text = r"a[0] < b <span> \[x\] [inst]"
    texts = frame(
        spark,
        "text string",
        [(text,) for text in [plain_text, *generate_adversarial_texts(3000)]],
    )
    escaped = chat_template.escape(col("text"))
    result = texts.select("text", escaped, chat_template.unescape(escaped))
    for text, escaped_text, restored in collect_tuples(result):
        assert restored == text and (escaped_text == text or text != plain_text)
        assert not any(
            control in escaped_text for control in chat_template.CONTROL_STRINGS
        )


def test_format_windows_matches_hand_computed_example(spark):
    texts = ["S", "u1", "a1", "u2", "a2", "u3", "a3"]
    roles = ["system", *["user", "assistant"] * 3]
    turns = table(
        spark, "conversations", [(1, *turn) for turn in zip(range(7), roles, texts)]
    )
    first, second = collect_dicts(
        chat.format_windows(turns, budget=16, history=6).sort("first_turn")
    )
    assert (
        first["text"]
        == "<s>[SYS]S[/SYS][INST]u1[/INST][ANS]a1</s>[INST]u2[/INST][ANS]a2</s>"
    )
    assert (
        second["text"]
        == "<s>[SYS]S[/SYS][INST]u2[/INST][ANS]a2</s>[INST]u3[/INST][ANS]a3</s>"
    )
    assert first["loss_spans"] == [
        {"start": 35, "length": 2},
        {"start": 61, "length": 2},
    ]
    assert second["loss_spans"] == [{"start": 61, "length": 2}]
    assert (second["first_turn"], second["n_repeated"], second["tokens"]) == (5, 3, 16)
    with_stop_tokens = chat.parse_windows(chat.format_windows(turns, learn_stop=True))
    assert collect_tuples(with_stop_tokens.select("loss_text")) == [
        ("a1</s>a2</s>a3</s>",)
    ]


def test_conversations_round_trip_through_windows(spark, sample):
    rows = [tuple(row.values()) for row in read_input(sample, "conversations")]
    assert_round_trip(jobs.chat_windows(spark, sample, budget=300, history=100), rows)


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "", "tool", "[TEXT]</s>"]
    rows = [
        (i % 40, i, rng.choice(roles), text)
        for i, text in enumerate(generate_adversarial_texts(400))
    ]
    rows += [
        (None, 0, "user", None),
        (None, None, "assistant", ""),
        (None, 0, "assistant", "b"),
    ]
    rows += [
        (50, 0, "system", generate_prose(0, 500)),
        (50, 1, "assistant", generate_prose(1, 50_000)),
    ]
    rows += [(51, 1, "assistant", "same")] * 2 + [(51, 1, "assistant", "other")]
    assert_round_trip(
        chat.format_windows(table(spark, "conversations", rows), 60, 20), rows
    )


def test_conversation_spanning_many_partitions_respects_token_budget(spark):
    rng = random.Random(2)
    rows = [(1, 0, "system", "be brief")]
    for i in range(1, 4001):
        num_words = rng.choice(
            [0, 1, 3, 6, 12, 30, 70] if i % 20 == 0 else [0, 1, 3, 6]
        )
        rows.append((1, i, "user" if i % 2 else "assistant", f"{i}" + " w" * num_words))
    windows = chat.format_windows(
        table(spark, "conversations", rows), budget=60, history=20
    )
    assert_round_trip(windows, rows)

    parsed = collect_dicts(
        windows.withColumn("turns", chat_template.parse_turns("text"))
    )
    for window in parsed:
        system, *turns = window["turns"]
        token_counts = [len(turn["text"].split()) + 2 for turn in turns]
        turn_numbers = [int(turn["text"].split()[0]) for turn in turns]
        assert system == {"role": "system", "text": "be brief"}
        assert turn_numbers == list(range(turn_numbers[0], turn_numbers[-1] + 1))
        assert window["tokens"] == 5 + sum(token_counts) and window["over_budget"] == (
            sum(token_counts) > 55
        )
        assert len(turns) == 1 if window["over_budget"] else turns[0]["role"] == "user"
        assert sum(token_counts[: max(window["n_repeated"] - 1, 0)]) <= 20
    assert sum(window["n_repeated"] > 1 for window in parsed) > len(parsed) / 3


def test_history_must_be_less_than_budget(spark):
    with pytest.raises(ValueError):
        chat.format_windows(table(spark, "conversations", []), budget=10, history=10)
