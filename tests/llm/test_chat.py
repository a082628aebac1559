"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lullwatch.llm.chat import (
    ChatTemplate,
    PageWriter,
    format_conversations,
    compute_conversation_digests,
    text_parts,
)
from tests.llm.samples import documents
from tests.support import assert_same_rows

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string"
PARTS_SCHEMA = """parts array<struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>>"""
FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "|image|>",
    "é🙂",
    "\n",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.lists(EDGE_CASE_TEXT, max_size=3)), max_size=4
    )
)
def test_arbitrary_roles_and_texts_round_trip(turns):
    writer = PageWriter(TEMPLATE)
    for role, parts in turns:
        writer.visit_turn(role, [{"type": "text", "text": part} for part in parts])
    formatted = writer.page()[1]
    assert list(TEMPLATE.parse(formatted)) == [
        (role, "".join(parts)) for role, parts in turns
    ]
    assert sum(map(formatted.count, TEMPLATE.controls)) == 3 * len(turns)


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="<<end>>")


def test_attachments_render_as_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "See <|image|>:"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "video", "uri": "c.mp4"},
        {"type": "audio", "seconds": float("nan")},
    ]
    assistant_parts = [
        {"text": "Hé"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
        {"text": "done"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, None, None),
    ]
    [page] = format_conversations(
        documents(spark, rows, f"{TURNS_SCHEMA}, {PARTS_SCHEMA}")
    ).collect()
    assert page.text == (
        "<s>user<|content|>See <\\|image|>:<|image|><|audio|><|attachment|><|audio|></s>"
        "<s>assistant<|content|>Hé<|document|>done</s><s><|content|></s>"
    )
    assert [
        (attachment.type, attachment.uri, attachment.n_tokens)
        for attachment in page.attachments
    ] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("video", "c.mp4", 1),
        ("audio", None, 1),
        ("document", "d.pdf", 512),
    ]
    assert all(
        page.text.startswith("<|", attachment.start) for attachment in page.attachments
    )
    assert [page.text[start:end] for start, end in page.loss_spans] == ["Hé", "done"]
    assert (page.n_turns, page.attachment_tokens) == (3, 555)


@pytest.mark.parametrize("limits", [{}, {"section_turns": 7, "page_chars": 100}])
def test_edge_case_and_long_conversations_round_trip(spark, limits):
    ordered_turns_by_id = {
        1: [
            (n, ("user", "assistant")[n % 2], f"</s>[INST] {n} [/INST]")
            for n in range(-3, 200)
        ],
        2: [
            (0, None, "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (None, "user", "c"),
        ],
        3: [
            (0, "assistant", None),
            (1, "assistant", ""),
            (2, "assistant", "🙂<s>" * 100_000),
        ],
        None: [(5, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns_by_id.items()
        for turn in reversed(turns)
    ]
    turns_df = documents(spark, rows, f"{TURNS_SCHEMA}, text string").withColumn(
        "parts", text_parts()
    )
    pages_df = format_conversations(turns_df, **limits)
    expected = []
    for conv_id, turns in ordered_turns_by_id.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    digests_df = compute_conversation_digests(pages_df)
    assert_same_rows(digests_df.select(digests_df.columns[:5]), expected)
    assert (pages_df.count() > 50) == bool(limits)


def test_empty_input_returns_no_rows(spark):
    pages_df = format_conversations(
        documents(spark, [], f"{TURNS_SCHEMA}, {PARTS_SCHEMA}")
    )
    assert compute_conversation_digests(pages_df).isEmpty()
