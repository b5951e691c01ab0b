"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from bandwatch.llm.chat import (
    format_conversations,
    locate_turns,
    parse_tagged,
    tagged,
    unescape_control_tokens,
)
from bandwatch.llm.chat_audit import audit_conversations
from tests.llm.corpora import with_conflicting_columns

FRAGMENTS = [
    "<",
    ">",
    "\\",
    "/",
    "turn",
    "role",
    "</turn>",
    "<turn><role>",
    "\n",
    "0",
    "1",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
CHAT = [
    ("user", " hi "),
    ("assistant", "<think>hm</think>hi"),
    ("user", "hi"),
    ("assistant", "<think>so</think>0"),
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def extract_turn_contents(template) -> tuple[list[str], bool]:
    text, spans, rewrites_history = locate_turns(CHAT, template)
    return [text[start:stop] for *_, start, stop in spans], rewrites_history


def expected_audit_row(conv_id: int | None, chat: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
    assistant_text = "".join(text for role, text in chat if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return (
        conv_id,
        len(chat),
        digests[0],
        len(assistant_text),
        digests[1],
        len(tagged(chat)),
    )


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
def test_control_token_injection_cannot_add_or_remove_turns(chat):
    text, spans, rewrites_history = locate_turns(chat, tagged)
    assert parse_tagged(text) == chat and not rewrites_history
    assert [text[start:stop] for start, stop, *_ in spans] == [
        tagged([turn]) for turn in chat
    ]
    assert [unescape_control_tokens(text[start:stop]) for *_, start, stop in spans] == [
        content for _, content in chat
    ]


def test_locates_turns_when_template_adds_preamble_and_trims_text():
    def template(chat):
        return "<s>" + "".join(f"### {role}: {text.strip()}\n" for role, text in chat)

    assert extract_turn_contents(template) == (
        [text.strip() for _, text in CHAT],
        False,
    )


def test_detects_template_that_drops_earlier_reasoning():
    def template(chat):
        contents = [text.rpartition("</think>")[2] for _, text in chat[:-1]] + [
            chat[-1][1]
        ]
        return "".join(f"[{role}]{text}\n" for (role, _), text in zip(chat, contents))

    assert extract_turn_contents(template) == (
        [" hi ", "hi", "hi", "<think>so</think>0"],
        True,
    )


def test_detects_template_that_truncates_history():
    assert extract_turn_contents(lambda chat: tagged(chat[-2:])) == (
        ["", "", "hi", "<think>so</think>0"],
        True,
    )


def test_loss_mask_covers_only_assistant_content(spark):
    rows = [(1, n, *turn) for n, turn in enumerate(CHAT)]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    loss_texts = [
        row.text[span.content_start : span.content_stop]
        for span in row.spans
        if span.loss
    ]
    assert loss_texts == [CHAT[1][1], CHAT[3][1]]
    assert row.text == tagged(CHAT) and not row.rewrites_history


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    long_chat = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(700)]
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
        ],
        *[(1, -300, None, "first"), (1, 0, "assistant", None), (None, 0, "user", "x")],
        *[(None, 10**12, "assistant", "</turn>" * 200_000)],
        *((2, 3 * n, *turn) for n, turn in enumerate(long_chat)),
    ]
    examples = format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows[::-1]))
    )
    part_sizes = (
        examples.filter("conv_id = 2")
        .orderBy("part")
        .selectExpr("size(spans)")
        .collect()
    )
    assert [size for (size,) in part_sizes] == [64] * 10 + [60]
    assert set(audit_conversations(examples).collect()) == {
        expected_audit_row(
            1,
            [
                ("", "first"),
                ("assistant", ""),
                *(("user", x) for x in ("a", "a", "b", "last")),
            ],
        ),
        expected_audit_row(None, [("user", "x"), ("assistant", "</turn>" * 200_000)]),
        expected_audit_row(2, long_chat),
    }


def test_empty_table(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
