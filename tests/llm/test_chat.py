import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingworks.llm.chat import ChatTemplate, format_conversations, parse_conversations
from filingworks.llm.chat_digests import compute_conversation_digests
from tests.compare import records
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_prose

# All conversations in this file are synthetic test data.
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("aa", "aba", "aaa", "", "~"),
]


def table(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["part", "turns", "formatted"], F.lit("clash"))
    )


def pairs(row):
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


@pytest.mark.parametrize("template", TEMPLATES)
@settings(max_examples=400, deadline=None, database=None)
@given(data=st.data())
def test_turns_round_trip_with_correct_loss_mask(template, data):
    markers = [template.opening, template.separator, template.closing, template.escape]
    text_strategy = st.lists(
        st.sampled_from([*markers, *"".join(markers), "\n", "x", "😀"]), max_size=8
    ).map("".join)
    turns = data.draw(
        st.lists(
            st.tuples(st.just("assistant") | text_strategy, text_strategy), max_size=4
        )
    )
    formatted, loss_spans, _ = template.render(turns)
    assert template.parse(formatted) == turns
    assert [template.unescape(formatted[start:end]) for start, end in loss_spans] == [
        text for role, text in turns if role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    turns = [
        ("user", r"see C:\dir: # 1 <b>"),
        ("assistant", r"\### Assistant: </turn> ok"),
    ]
    expected_lines = [
        r"### user: see C:\dir: # 1 <b></turn>",
        r"### assistant: \\###\ Assistant: </turn\> ok</turn>",
        "",
    ]
    assert ChatTemplate().render(turns) == ("\n".join(expected_lines), [(52, 81)], 1)


@pytest.mark.parametrize(
    "broken",
    [
        "x",
        "### user",
        "### user: a",
        "### user: a</turn>",
        "### user: a ### user: b</turn>\n",
    ],
)
def test_parse_returns_none_for_malformed_text(broken):
    assert ChatTemplate().parse(broken) is None


def test_rejects_template_with_escape_character_in_markers():
    with pytest.raises(ValueError):
        ChatTemplate(escape="#")


def test_handles_ties_nulls_and_edge_case_texts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, 2, "assistant", "z")] * 2,
        (1, -1, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        *((2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    first, second = collect_sorted_by_id(
        parse_conversations(format_conversations(table(spark, rows))), "conv_id"
    )
    assert pairs(first) == [
        ("", ""),
        *[("assistant", "z")] * 2,
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (first["part"], first["n_turns"], first["loss_text"]) == (0, 6, "zz")
    assert second["loss_text"] == "".join(filter(None, EDGE_CASE_TEXTS))


def test_long_conversation_is_split_into_bounded_parts(spark, cluster_plans):
    long_conversation = [
        (("assistant", "user")[turn % 2], generate_prose(turn // 500, 10) + " </turn>")
        for turn in range(3000)
    ]
    rows = [
        (0, turn // 2, *message) for turn, message in enumerate(long_conversation)
    ] + [(0, 9999, "user", "again")] * 900
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(1, 50)]
    random.Random(0).shuffle(rows)
    parsed_rows = records(
        parse_conversations(format_conversations(table(spark, rows), part_chars=5000))
    )
    parts = sorted(
        (row for row in parsed_rows if row["conv_id"] == 0), key=lambda row: row["part"]
    )
    assert [turn for part in parts for turn in pairs(part)] == long_conversation + [
        ("user", "again")
    ] * 900
    assert (
        max(len(part["formatted"]) for part in parts) < 5200
        and len(parsed_rows) == len(parts) + 49
    )


def test_empty_table(spark):
    assert records(parse_conversations(format_conversations(table(spark, [])))) == []


def test_multipart_conversation_digests_match_source(spark):
    turns = [
        (("user", "assistant")[turn % 2], f"### {generate_prose(turn, 9)} </turn>")
        for turn in range(200)
    ]
    formatted_df = format_conversations(
        table(spark, [(7, *row) for row in zip(range(200), *zip(*turns))]),
        part_chars=300,
    )
    source_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    (row,) = compute_conversation_digests(formatted_df).collect()
    assert row[:5] == (
        7,
        200,
        sha256(source_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
