import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from classmill.llm import queries
from classmill.llm.chat import INSTRUCT, ChatTemplate, Role, format_chats
from classmill.llm.chat_audit import audit_chats
from tests.llm.support import documents, get_final_plan, sort_rows, collect_sorted_rows

# All chat turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TAGGED_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|turn|>user\n", "<|end|>\n", ("assistant",), may_start=True),
        "assistant": Role(
            "<|turn|>assistant\n", "<|end|>\n", ("user",), loss=True, may_end=True
        ),
    },
    other=("<|role|>", "<|text|>", "<|end|>\n"),
    controls=("<|turn|>", "<|end|>", "<|role|>", "<|text|>"),
)


def reference_digests(rows):
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is not None, n, role or "", text or "")
            for i, n, role, text in rows
            if i == conv_id
        )
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return sort_rows(digests)


def test_adds_markers_escapes_and_loss_flags(spark):
    turns = documents(
        spark, [(1, 7, "assistant", "a\\b</s>"), (1, 3, "user", "[INST]")], TURN_SCHEMA
    )
    [chat] = format_chats(turns).collect()
    assert (
        chat.text == r"<s>[INST][\INST][/INST][ANSWER]a\\b<\/s></s>" and chat.complete
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [r"a\\b<\/s>"]
    [chat] = format_chats(turns, replace(INSTRUCT, loss_on_closer=True)).collect()
    assert [segment.text for segment in chat.segments if segment.loss] == [
        r"a\\b<\/s>",
        "</s>",
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_state_machine_reports_out_of_order_turns_across_parts(spark, turns_per_part):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "-": None,
    }
    expected = {
        "suata": ([], True),
        "uau": ([], False),
        "auua": ([0, 2], True),
        "uasuax-": ([2, 5, 6], False),
    }
    rows = [
        (i, 10**n, roles[code], "hi")
        for i, role_codes in enumerate(expected)
        for n, code in enumerate(role_codes)
    ]
    parts = format_chats(
        documents(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
    )
    actual = parts.groupBy("conv_id").agg(
        F.sort_array(F.flatten(F.collect_list("out_of_order"))), F.max("complete")
    )
    assert collect_sorted_rows(actual) == [
        (i, *outcome) for i, outcome in enumerate(expected.values())
    ]


@pytest.mark.parametrize("template", [INSTRUCT, TAGGED_TEMPLATE])
def test_round_trips_adversarial_texts_edge_cases_and_large_conversation(
    spark, template
):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        *(c[:3] for c in template.controls),
        "\\",
        "\n",
        "\r",
        "$0",
        "<",
        "[",
        "🙂",
        "user",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(300)] + [
        None,
        "long " * 100_000,
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "".join(template.other) + "\\",
    ]
    rows = [
        (
            rng.choice([0, 0, None, n % 40]),
            rng.choice([n, n, 5, None]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate(texts)
    ]
    rows += rows[:20]
    formatted_df = format_chats(
        documents(spark, rows, TURN_SCHEMA), template, turns_per_part=16
    )
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 16
    assert collect_sorted_rows(
        audit_chats(formatted_df, template), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_large_conversation_is_spread_across_partitions_despite_outlier_turn_number(
    spark, many_partitions
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in [*range(1999), 2**62 + 1]
    ]
    formatted_df = format_chats(documents(spark, rows, TURN_SCHEMA), turns_per_part=16)
    parts = formatted_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert parts.groupby("task").n_turns.sum().max() < len(rows) / 3
    assert collect_sorted_rows(
        audit_chats(formatted_df), *DIGEST_COLUMNS, "n_out_of_order"
    ) == [(*reference_digests(rows)[0], 0)]


def test_short_conversations_are_shuffled_once(spark, folder):
    formatted_df = format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
    assert get_final_plan(formatted_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("control", ["]x", "INST", "[INST] ", "abab", "#", "a\\b"])
def test_rejects_template_with_ambiguous_control_string(control):
    with pytest.raises(ValueError, match="Control strings"):
        replace(INSTRUCT, controls=(*INSTRUCT.controls, control))


def test_empty_input_returns_no_chats(spark):
    assert audit_chats(format_chats(documents(spark, [], TURN_SCHEMA))).collect() == []


def test_query_preserves_all_turns(spark, folder, table):
    rows = list(
        table("conversations")[["conv_id", "turn", "role", "text"]].itertuples(
            index=False
        )
    )
    assert collect_sorted_rows(
        queries.formatted_conversations(spark, folder), *DIGEST_COLUMNS
    ) == reference_digests(rows)
