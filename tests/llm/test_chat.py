"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT
from tests.support import to_multiset, create_df
from tillwatch.llm.chat import (
    ChatTemplate,
    Role,
    build_chat_segments,
    validate_turns,
    render_chats,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def test_loss_applies_only_to_assistant_text(spark):
    turns = create_df(
        spark, SCHEMA, [(1, 7, "assistant", "Hello"), (1, 2, "user", "Hi")]
    )
    chat = render_chats(build_chat_segments(turns)).first()
    assert (
        chat.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [
        (segment.segment_no, segment.text) for segment in chat.segments if segment.loss
    ] == [(5, "Hello")]
    assert chat.problem is None


def test_state_machine_validates_role_order(either_spark):
    expected = {
        "sua": None,
        "uattaua": None,
        "uau": "unfinished",
        "aua": "out_of_order",
        "uua": "out_of_order",
        "uasua": "out_of_order",
        "uxa": "unknown_role",
    }
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    chats = render_chats(build_chat_segments(create_df(either_spark, SCHEMA, rows)))
    assert to_multiset(chats.select("conv_id", "problem")) == to_multiset(
        enumerate(expected.values())
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(either_spark):
    rows = [
        (None, None, "assistant", None),
        (None, 1, "user", "b"),
        (None, 1, "user", "b"),
        (None, 1, None, "c"),
    ]
    turns = create_df(either_spark, SCHEMA, rows).selectExpr(
        "*", "0 AS position", "0 AS state_1", "0 AS problem"
    )
    assert to_multiset(validate_turns(turns)) == to_multiset(
        [
            (None, 1, "", "c", "unknown_role"),
            (None, 2, "user", "b", "out_of_order"),
            (None, 3, "user", "b", "out_of_order"),
            (None, 4, "assistant", "", None),
        ]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[T]", "[/T]")])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    parts = [
        *template.controls,
        "\\",
        "\n",
        "<",
        "|",
        "[",
        "$1",
        "%",
        "😀",
        "user",
        " ",
    ]
    messages = [
        ["".join(rng.choices(parts, k=rng.randrange(size))) for size in (3, 9)]
        for _ in range(300)
    ]
    messages.append(["user", LONG_TEXT])
    turns = create_df(
        spark,
        SCHEMA,
        [(0, turn, role, text) for turn, (role, text) in enumerate(messages)],
    )
    chat = render_chats(build_chat_segments(turns, template), template)
    formatted, parsed = chat.select(
        "formatted", template.parse(F.col("formatted"))
    ).first()
    assert [formatted.count(control) for control in template.controls] == [
        len(messages),
        len(messages),
        0,
    ]
    assert list(map(list, parsed)) == messages


def test_template_supports_custom_roles_and_loss_mask(spark):
    roles = {
        "ask": Role(("answer",), initial=True),
        "answer": Role((), final=True, trained=True),
    }
    template = ChatTemplate("<s>", "</s>", train_on_end=True, roles=roles)
    segments = build_chat_segments(
        create_df(spark, SCHEMA, [(1, 0, "ask", "?"), (1, 1, "answer", "</s>")]),
        template,
    )
    assert to_multiset(segments.where("loss").select("text", "problem")) == to_multiset(
        [("<\\/s>", None), ("</s>", None)]
    )
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate("##", "</s>")


def test_formatting_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    chats = render_chats(
        build_chat_segments(create_df(spark, SCHEMA, [(1, 0, "user", "Hi")]))
    )
    chats.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert render_chats(build_chat_segments(create_df(spark, SCHEMA, []))).isEmpty()
