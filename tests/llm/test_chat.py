"""Tests for chat formatting. All conversations are synthetic."""

import math
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ordertide.llm.chat import format_conversations, with_text_parts
from ordertide.llm.chat_audit import audit_conversations
from ordertide.llm.chat_template import (
    ChatFormat,
    Flattener,
    Text,
    parse_turns,
    unescape,
)
from ordertide.llm.queries import BYTE_LEVEL_TOKENIZER
from tests.compare import assert_rows
from tests.llm.made_up import load_reference_tokenizer, prose

pytestmark = pytest.mark.usefixtures("tokenizer_files")

CONTROL_STRINGS = "<|turn|> <|end|> <|image|> </s> <s> [INST] [/INST] <<SYS>>".split()
adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<|>[\n/s😀"]), max_size=8
).map("".join)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"


@given(
    turns=st.lists(
        st.tuples(
            adversarial_texts | st.just("assistant"),
            st.lists(adversarial_texts, max_size=3),
        )
    )
)
def test_roles_and_text_cannot_inject_control_tokens(turns):
    flattener = Flattener(ChatFormat())
    for role, texts in turns:
        flattener.visit_turn(role, map(Text, texts))
    text = flattener.text()
    assert list(parse_turns(text)) == [(role, "".join(texts)) for role, texts in turns]
    assert text.count("<|") == 3 * len(turns)
    assert not any(control in text for control in CONTROL_STRINGS[2:])
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in flattener.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "audio", "seconds": math.nan},
        None,
    ]
    answer = [
        {"text": "See"},
        {"type": "image", "uri": "d.png"},
        {"type": "text", "text": "this."},
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
    )
    (row,) = format_conversations(turns, BYTE_LEVEL_TOKENIZER).collect()
    assert row.text == (
        "<|turn|>user<|content|>Compare <|image|><|audio|><|document|><|audio|><|end|>"
        "<|turn|>assistant<|content|>See<|image|>this.<|end|><|turn|>user<|content|><|end|>"
    )
    attachment_tokens = [
        ("a.png", 3),
        ("b.wav", 51),
        ("c.pdf", 1536),
        (None, 256),
        ("d.png", 256),
    ]
    assert [(a.uri, a.tokens) for a in row.attachments] == attachment_tokens
    assert all(row.text.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments)
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See", "this."]
    words = ["user", "Compare ", "assistant", "See", "this.", "user"]
    text_tokens = sum(
        len(encoding.ids)
        for encoding in load_reference_tokenizer(BYTE_LEVEL_TOKENIZER).encode_batch(
            words
        )
    )
    assert row.n_tokens == text_tokens + 9 + sum(
        tokens for _, tokens in attachment_tokens
    )
    assert (row.n_turns, row.whole) == (3, True)


def parse_conversation(rows, conv_id):
    conv_rows = [row for row in rows if row.conv_id == conv_id]
    conv_rows.sort(key=lambda row: (row.segment is None, row.segment, row.piece))
    return list(parse_turns("".join(row.text for row in conv_rows)))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = prose(1, 200_000)
    input_rows = [
        (1, None, "user", "no number"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns = with_text_parts(
        spark.createDataFrame(input_rows, TURNS_SCHEMA).withColumn("parts", lit(1))
    )
    turns = turns.withColumns(
        dict.fromkeys(["segment", "count", "conversation"], lit("own"))
    )
    rows = format_conversations(turns, BYTE_LEVEL_TOKENIZER).collect()
    assert parse_conversation(rows, 1) == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "no number")),
    ]
    assert parse_conversation(rows, None) == [("assistant", long_text)]
    assert {row.conv_id for row in rows if row.whole} == {None}


def test_splits_long_conversation_without_losing_turns(spark):
    lengths = {1: 50, 2: 8, 3: 2}
    input_rows = [
        (conv, n, "user", f"turn {n}") for conv in lengths for n in range(lengths[conv])
    ]
    turns = with_text_parts(spark.createDataFrame(input_rows, TURNS_SCHEMA))
    rows = format_conversations(
        turns, BYTE_LEVEL_TOKENIZER, segment_turns=10, piece_chars=100
    ).collect()
    assert max(row.n_turns for row in rows) == 3
    assert {row.conv_id for row in rows if row.whole} == {3}
    for conv_id in 1, 2, 3:
        assert parse_conversation(rows, conv_id) == [
            turn[2:] for turn in input_rows if turn[0] == conv_id
        ]


def test_audit_is_independent_of_conversation_splitting(spark):
    messages = [("user", "</s>"), ("assistant", "é \\<|end|>")] * 10
    input_rows = [(1, n, *turn) for n, turn in enumerate(messages)] + [
        (None, 0, *messages[1])
    ]
    turns = with_text_parts(spark.createDataFrame(input_rows, TURNS_SCHEMA))
    formatted = format_conversations(
        turns, BYTE_LEVEL_TOKENIZER, segment_turns=7, piece_chars=100
    )

    def build_expected_row(conv_id, conv_turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(conv_turns), next(digests), len(loss_text), next(digests)

    actual = audit_conversations(formatted).drop("formatted_chars", "n_tokens")
    assert_rows(
        actual,
        [build_expected_row(1, messages), build_expected_row(None, messages[1:2])],
    )


def test_handles_empty_input(spark):
    turns = with_text_parts(spark.createDataFrame([], TURNS_SCHEMA))
    assert format_conversations(turns, BYTE_LEVEL_TOKENIZER).collect() == []


def test_replaces_invalid_utf8_bytes_in_role(spark):
    # Deliberately corrupt input: 0xFF is not a valid UTF-8 start byte.
    turns = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, string(X'61FF') AS role, 'b' AS text"
    )
    formatted = format_conversations(with_text_parts(turns), BYTE_LEVEL_TOKENIZER)
    assert formatted.first().text == "<|turn|>a\ufffd<|content|>b<|end|>"
