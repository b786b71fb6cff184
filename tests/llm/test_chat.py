"""Tests for chat layout normalization and turn injection prevention. All chats are synthetic."""

import json
from random import Random

import pytest

from tests.build import create_df, listed, ordered
from tillbook.llm.chat import (
    RecordLayout,
    ChatTemplate,
    TurnSpec,
    format_chats,
    parse_formatted_chats,
    records_from_rows,
)

EXCHANGE = [("user", "Add 1\n\nand 1"), ("assistant", "2")]
USER_PROMPT = EXCHANGE[0][1]
RECORDS = {
    "turns": {"turns": [{"role": role, "text": text} for role, text in EXCHANGE]},
    "messages": {
        "meta": {"tags": ["maths"]},
        "messages": [
            {
                "role": "user",
                "content": [{"text": "Add 1"}, {"image": 1}, {"text": "and 1"}],
            },
            {"content": "2", "role": "assistant"},
        ],
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": USER_PROMPT},
            {"from": "gpt", "value": 2},
        ]
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": [{"text": USER_PROMPT}]},
            {"role": "model", "parts": [{"text": "2"}]},
        ]
    },
    "instruction_output": {"instruction": "Add 1", "input": "and 1", "output": "2"},
    "instruction_response": {
        "instruction": USER_PROMPT,
        "context": "",
        "response": "2",
    },
    "prompt_completion": {"prompt": USER_PROMPT, "completion": "2", "system": None},
    "question_answer": {"answer": 2, "question": USER_PROMPT},
}


def create_records_df(spark, json_records):
    rows = [(*row, 0) for row in enumerate(json_records)]
    return create_df(spark, "n int, record string, layout int", rows)


def test_all_layouts_produce_same_turns_and_loss_mask(spark):
    formatted_df = format_chats(
        create_records_df(spark, map(json.dumps, RECORDS.values()))
    )
    assert set(listed(formatted_df, "formatted")) == {
        (f"<s>[INST]{USER_PROMPT}[/INST][ANSWER]2</s>",)
    }
    actual = listed(
        parse_formatted_chats(formatted_df).orderBy("n"), "layout", "turns", "loss_text"
    )
    assert actual == [(name, EXCHANGE, "2") for name in RECORDS]


def test_fingerprint_depends_on_json_paths_not_values(spark):
    json_records = [
        '{"a":[{"b":1}],"c":1}',
        '{"c":"x","a":[{"b":2},{"b":3}]}',
        '{"a":{"b":1},"c":1}',
    ]
    first, second, third = listed(
        format_chats(create_records_df(spark, json_records)).orderBy("n"), "fingerprint"
    )
    assert first == second != third


def test_retains_unparseable_records_and_supports_custom_layouts(spark):
    edge_case_df = create_records_df(
        spark, [None, "", "{cut", "[1]", '{"q": {"t": "hi \\ud800"}}']
    )
    assert (
        listed(parse_formatted_chats(format_chats(edge_case_df)), "layout", "turns")
        == [(None, None)] * 5
    )
    custom_layout_df = format_chats(
        edge_case_df,
        layouts=[RecordLayout("own", ["q.t"], [TurnSpec(["q.t"], "user")])],
    )
    assert listed(custom_layout_df.filter("n = 4"), "formatted") == [
        ("<s>[INST]hi ?[/INST]",)
    ]
    assert format_chats(create_records_df(spark, [])).count() == 0


def test_control_tokens_in_text_and_roles_round_trip():
    template, rng = ChatTemplate(), Random(1)
    fragments = "</s> <s> [INST] [/INST] [SAYS] [ANSWER] \\ [ < INST] /s>".split()

    def random_text():
        return "".join(rng.choices([*fragments, "é😊", "\n"], k=rng.randrange(6)))

    for _ in range(3000):
        turns = [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(3)
        ]
        formatted, spans = template.render(turns)
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert template.parse(formatted) == turns
        assert formatted.count("</s>") == len(assistant_texts)
        assert [
            template.unescape(formatted[start:end]) for start, end in spans
        ] == assistant_texts


@pytest.mark.parametrize(
    "markers", [{"user": ("U:", "<e>")}, dict.fromkeys("ab", ("<t>", "<e>"))]
)
def test_rejects_ambiguous_template_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers=markers)


def test_orders_rows_by_turn_and_splits_long_conversations(spark):
    long_text = "word " * 500_000
    rows = [(1, 1, "assistant", long_text), *((1, 0, "user", text) for text in "baa")]
    rows += [(1, 5, None, None), (None, None, "user", "last"), (None, 2, "tool", "")]
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    parsed_df = parse_formatted_chats(
        format_chats(records_from_rows(turns_df, turns_per_record=4))
    )
    assert [
        (row[0], row[2]) for row in ordered(parsed_df, "conv_id", "part", "turns")
    ] == [
        (None, [("tool", "")]),
        (None, [("user", "last")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", long_text)]),
        (1, [("", "")]),
    ]
