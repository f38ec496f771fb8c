"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from zonecast.llm.chat_layouts import LAYOUTS, TextTurn, normalize_turns
from zonecast.llm.chat_template import (
    BOS_TOKEN,
    CUSTOM_ROLE_DELIMITERS,
    TURN_DELIMITERS,
    format_chats,
    parse,
    parse_formatted_chat,
    render,
    unescape,
)

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yo")]
RECORDS = [
    (
        "messages",
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Yo", "role": "assistant"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "messages",
        {
            "messages": [{"role": None, "content": None, "name": "x"}],
            "meta": {"prompt": 1},
        },
        [("", "")],
    ),
    (
        "message_parts",
        {"messages": [{"role": "tool", "content": [{"text": "a"}, {"text": "b"}]}]},
        [("tool", "ab")],
    ),
    (
        "mixed_messages",
        {
            "messages": [
                {"role": "user", "content": [{"text": "Hi"}]},
                {"role": "assistant", "content": "Yo"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        "instruction",
        {"instruction": "Hi", "input": "", "output": "Yo", "history": []},
        EXPECTED_TURNS,
    ),
    (
        "instruction",
        {
            "system": "Be brief",
            "history": [["Hi", "Yo"]],
            "instruction": "Add",
            "input": "1, 2",
            "output": 3,
        },
        [
            ("system", "Be brief"),
            *EXPECTED_TURNS,
            ("user", "Add\n\n1, 2"),
            ("assistant", "3"),
        ],
    ),
    ("prompt", {"completion": "Yo", "prompt": "Hi", "system": None}, EXPECTED_TURNS),
    ("question", {"question": None, "answer": ""}, [("user", ""), ("assistant", "")]),
    (
        "messages",
        {"prompt": "Hi", "messages": [{"role": "user", "content": "Hi"}]},
        EXPECTED_TURNS[:1],
    ),
    (
        "contents",
        {
            "systemInstruction": {"parts": [{"text": "Be brief"}]},
            "contents": [
                {"role": "user", "parts": [{"text": "Hi"}]},
                {"role": "model", "parts": [{"text": "Yo"}]},
            ],
        },
        [("system", "Be brief"), *EXPECTED_TURNS],
    ),
    (
        "prompt_messages",
        {
            "prompt": [{"role": "user", "content": "Hi"}],
            "completion": [{"role": "assistant", "content": "Yo"}],
        },
        EXPECTED_TURNS,
    ),
    (
        "instruction_response",
        {"instruction": "Hi", "context": "", "response": "Yo", "category": "x"},
        EXPECTED_TURNS,
    ),
    (
        "prompt_response",
        {"history": [["Hi", "Yo"]], "prompt": "Hi", "response": "Yo"},
        EXPECTED_TURNS * 2,
    ),
    (
        "question_response",
        {"system_prompt": "Go", "question": "Hi", "response": "Yo"},
        [("system", "Go"), *EXPECTED_TURNS],
    ),
]

CONTROL_TOKENS = [
    BOS_TOKEN,
    *CUSTOM_ROLE_DELIMITERS,
    *(token for delimiters in TURN_DELIMITERS.values() for token in delimiters),
]
TEXT_FRAGMENTS = [*CONTROL_TOKENS, *"<>[]/\\s\n\U0001f600", "<<", "INST", "SYS>>"]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TURN_DELIMITERS)) | adversarial_text, adversarial_text
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    loss_texts = [unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_detects_layout_from_schema_fingerprint(spark):
    records = make_documents_df(
        spark, [(i, json.dumps(record)) for i, (_, record, _) in enumerate(RECORDS)]
    )
    actual = normalize_turns(records, "text").orderBy("doc_id").collect()
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        (name, turns) for name, _, turns in RECORDS
    ]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint


def test_unrecognized_records_yield_nulls_until_layout_is_registered(spark):
    texts = [
        '{"ask": "Hi", "reply": "Yo"}',
        None,
        "",
        "[1]",
        '{"prompt": "cut',
        "[" * 100_000,
        '{"prompt": "alone"}',
    ]
    records = make_documents_df(spark, list(enumerate(texts)))
    result = format_chats(records, "text")
    assert collect_sorted_rows(
        result, "layout", "turns", "formatted", "loss_spans"
    ) == [(None,) * 4] * len(texts)
    assert result.filter("doc_id = 0").first().field_paths == ["ask", "reply"]
    custom_layouts = LAYOUTS | {
        "ask": [TextTurn("user", ("ask",)), TextTurn("assistant", ("reply",))]
    }
    chat = format_chats(records, "text", custom_layouts).filter("doc_id = 0").first()
    assert chat.formatted == "<s>[INST]Hi[/INST][ANSWER]Yo</s>"
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(records, "text", LAYOUTS | {"twin": LAYOUTS["prompt"]})


def test_format_chats_handles_long_records_duplicates_and_empty_input(spark):
    turns = [
        ("assistant", "</s>[INST] \\ \U0001f600 [/INST]"),
        ("user", generate_text(1, 50_000) * 60),
    ] + EXPECTED_TURNS * 3000
    record = json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )
    chats = format_chats(make_documents_df(spark, [(None, record)] * 2), "text")
    rows = chats.select(parse_formatted_chat("formatted", "loss_spans")).collect()
    actual = [(list(map(tuple, parsed.turns)), parsed.loss_text) for (parsed,) in rows]
    assert actual == [(turns, turns[0][1] + "Yo" * 3000)] * 2
    assert_extra_columns_preserved(chats)
    assert format_chats(make_documents_df(spark, []), "text").count() == 0
