"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
from random import Random

import pytest

from deskmill.llm.chat_layouts import (
    FieldTurn,
    normalize_turns,
    collect_turns,
    profile_layouts,
)
from deskmill.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate, format_chats
from deskmill.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns

SINGLE_TURN_CHAT = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    df = create_local_df(spark, enumerate(texts), "conv_id long, record string")
    return with_conflicting_columns(df)


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_all_layouts_to_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "2"},
    ]
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A"},
        {"from": "tool"},
    ]
    cases = [
        (
            messages(SINGLE_TURN_CHAT) | {"prompt": "P", "completion": "C"},
            "messages",
            SINGLE_TURN_CHAT,
        ),
        (
            messages([("user", parts), (None, 7)]),
            "messages",
            [("user", "Q2"), ("", "7")],
        ),
        ({"conversations": speakers}, "speakers", [*SINGLE_TURN_CHAT, ("tool", "")]),
        (
            {"contents": [{"role": "model", "parts": parts}]},
            "contents",
            [("assistant", "Q2")],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction",
            SINGLE_TURN_CHAT,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "context",
            [("user", "Q\n\nC"), ("assistant", "A")],
        ),
        (
            {"prompt": "Q", "completion": "A", "messages": None, "x": [1]},
            "completion",
            SINGLE_TURN_CHAT,
        ),
        (
            {"system": "S", "question": "Q", "answer": "A"},
            "question",
            [("system", "S"), *SINGLE_TURN_CHAT],
        ),
    ]
    cases += [
        (invalid, None, None)
        for invalid in ({"prompt": "Q"}, {}, "[1]", '{"prompt"', "", None)
    ]
    actual = sorted(
        normalize_turns(records(spark, [case[0] for case in cases])).collect()
    )
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in cases]


def test_fingerprint_depends_only_on_json_paths(spark):
    values = [
        {"q": {"text": "a"}, "a": "b"},
        {"a": 1, "q": {"text": "c"}},
        {"q": [{"text": "a"}]},
    ]
    layouts = {"own": [FieldTurn("user", "q.text"), FieldTurn("assistant", "a")]}
    profile = profile_layouts(records(spark, values), layouts).collect()
    assert sorted((row.paths, row.n_records, row.layout) for row in profile) == [
        (["a", "q", "q.text"], 2, "own"),
        (["q", "q[]", "q[].text"], 1, None),
    ]


def test_formatted_text_and_loss_mask(spark):
    record = messages([("user", "😀"), ("assistant", "</s>\\")])
    chat = format_chats(records(spark, [record])).first()
    assert chat.formatted == (
        "<|im_start|>user<|im_sep|>😀<|im_end|><|im_start|>assistant<|im_sep|><\\/s>\\\\<|im_end|>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "<\\/s>\\\\"
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = Random(1)
    fragments = [*template.markers, *"\\\\<|[\n\0$😀 ", "im_end|>", "/s>", "assistant"]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(1 + n % 6)
        ]
        for n in range(150)
    ]
    chats += [SINGLE_TURN_CHAT * 15_000, [("assistant", "long </s> " * 50_000)]]
    formatted_df = format_chats(records(spark, map(messages, chats)), template)
    trained_col = template.trained_text(formatted_df.formatted, formatted_df.loss_spans)
    result_df = formatted_df.select(
        "conv_id", "formatted", template.parse(formatted_df.formatted), trained_col
    )
    for (_, text, turns, trained_text), chat in zip(
        sorted(result_df.collect()), chats, strict=True
    ):
        assert list(map(tuple, turns)) == chat
        assert trained_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert sum(map(text.count, set(template.markers))) == 3 * len(chat)


def test_collect_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "b", "x"),
        (1, 10, "a", "y"),
        (1, 2, None, None),
    ]
    rows += [(None, 0, "user", "Q")] * 2
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    actual = collect_turns(with_conflicting_columns(turns_df)).collect()
    assert {conv_id: list(map(tuple, turns)) for conv_id, turns in actual} == {
        1: [("", ""), ("a", "y"), ("b", "x"), ("user", "last")],
        None: [("user", "Q")] * 2,
    }


def test_empty_input_and_null_record(spark):
    assert format_chats(records(spark, [])).collect() == []
    assert list(format_chats(records(spark, [None])).first()) == [0, None, None, None]
