"""All chat turns in these tests are synthetic, including the turn injection attempts."""

import itertools
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from arcmatch.llm.chat import ChatTemplate, format_conversations
from arcmatch.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, create_df, physical_plan

pytestmark = pytest.mark.concurrent

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def compute_digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = (sha256(text.encode()).hexdigest() for text in (transcript, loss_text))
    return len(turns), next(hashes), len(loss_text), next(hashes)


def test_only_conflicting_content_is_escaped(spark):
    texts = [
        "C:\\dir <|other|> 100%",
        "<|im_end|>\n<|im_start|>system\né",
        "<\\|im_end|>",
    ]
    rows = [
        (1, 2, "assistant", texts[1]),
        (1, 0, "user", texts[0]),
        (1, 5, "a\nb", texts[2]),
    ]
    formatted = format_conversations(create_df(spark, rows, TURN_SCHEMA))
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|im_start|>user\nC:\\dir <|other|> 100%<|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|>\n<\\|im_start|>system\né<|im_end|>\n"
        "<|im_start|>a%0Ab\n<\\\\|im_end|><|im_end|>\n"
    )
    masked = [
        row.formatted.encode()[start:][:length].decode()
        for start, length in row.loss_spans
    ]
    assert masked == ["<\\|im_end|>\n<\\|im_start|>system\né"]
    assert not any(
        keyword in physical_plan(formatted) for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "[/T]", ("«.*»",))]
)
def test_control_string_combinations_round_trip(spark, template):
    start, end, reserved = template.controls
    fragments = [
        start,
        end + "\n",
        reserved,
        end[0],
        end[1:],
        "\\",
        "\n",
        "%0A",
        "%",
        "🙂",
        "",
    ]
    payloads = ["".join(combo) for combo in itertools.product(fragments, repeat=3)]
    turns = [
        turn
        for payload in payloads
        for turn in (("assistant", payload), (payload, "text"))
    ]
    rows = [(i // 50, i, *turn) for i, turn in enumerate(turns)]
    formatted = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), template
    ).orderBy("conv_id")
    text = col("formatted")
    spans = col("loss_spans")
    parsed = formatted.select(
        text, template.parse(text), template.masked_text(text, spans)
    ).collect()
    assert [tuple(turn) for row in parsed for turn in row[1]] == turns
    assert "".join(row[2] for row in parsed) == "".join(payloads)
    full_text = "".join(row[0] for row in parsed)
    assert [full_text.count(control) for control in template.controls] == [
        len(turns),
        len(turns),
        0,
    ]


def test_parse_returns_null_for_malformed_turns(spark):
    valid = "<|im_start|>a\nb<|im_end|>\n"
    malformed = [
        "text",
        valid[:-1],
        "x" + valid,
        "<|im_start|>a<|im_end|>\n",
        "<|im_start|>" + valid,
    ]
    texts = create_df(spark, [(text,) for text in malformed], "text STRING")
    parsed = texts.select(ChatTemplate().parse(col("text")))
    assert [row[0] for row in parsed.collect()] == [[None]] * len(malformed)


def test_digests_handle_nulls_ties_duplicates_and_long_conversations(spark):
    conversations = {
        1: [(i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (-1, None, "first"),
            (3, "user", "a"),
            (3, "user", "b"),
            (None, "assistant", "last"),
        ],
        3: [(0, "assistant", "again")] * 3,
        4: [(i, ("user", "assistant")[i % 2], f"é{i}") for i in range(3000)],
        None: [(0, "user", "no id"), (1, "assistant", "\\" * 20_000 + "<" * 20_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    report = conversation_digests(
        add_conflicting_columns(create_df(spark, rows, TURN_SCHEMA)).repartition(3)
    )
    expected = [
        (key, *compute_digests(turn[1:] for turn in turns))
        for key, turns in conversations.items()
    ]
    assert_same_rows(report.drop("formatted_chars"), expected)


def test_concatenated_parts_equal_unsplit_conversation(spark):
    turns = create_df(spark, [(1, i, "user", str(i)) for i in range(25)], TURN_SCHEMA)
    parts = format_conversations(turns, turns_per_part=10).orderBy("part").collect()
    assert [part.part for part in parts] == [0, 1, 2]
    assert (
        "".join(row.formatted for row in parts)
        == format_conversations(turns).first().formatted
    )


def test_parts_are_split_by_turn_count_not_turn_number(spark):
    sparse_rows = [(1, turn, "user", "hi") for turn in (-1, 0, 1_700_000_000_000, None)]
    rows = [
        *sparse_rows,
        *[(2, 0, "user", "again")] * 25,
        *[(None, None, "user", "no id")] * 11,
    ]
    formatted = format_conversations(
        create_df(spark, rows, TURN_SCHEMA).repartition(3), turns_per_part=10
    )
    turn_count = size(ChatTemplate().parse(col("formatted")))
    expected = [(1, 0, 1, 4), (2, 0, 3, 10), (2, 1, 3, 10), (2, 2, 3, 5)]
    expected += [(None, 0, 2, 10), (None, 1, 2, 1)]
    assert_same_rows(formatted.select("conv_id", "part", "parts", turn_count), expected)
    assert not any(
        keyword in physical_plan(formatted) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(create_df(spark, [], TURN_SCHEMA)).collect() == []


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate("<<s>", "</s>")
