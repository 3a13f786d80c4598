"""Tests for rebuilding messages from event logs and for chat template round trips. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmetrics.llm.chat import EVENT_TYPES, Template, audit, format_conversations
from tests.support.results import rows

SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_TYPES.items())
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ROLE]",
    "[SAYS]",
    "[/SAYS]",
    *"\\<>[]/s\n😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
        max_size=5,
    )
)
def test_template_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    template = Template()
    text, spans = template.render(turns)
    assert list(template.parse(text)) == turns
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        template.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_template_settings():
    assert Template(train_on_closing=True).render([("assistant", "ok</s>")]) == (
        "<s>ok<\\/s></s>",
        [(3, 14)],
    )
    with pytest.raises(ValueError, match="control string"):
        Template({"user": ("<u>", "<u>>")})


def test_applies_deltas_edits_regenerations_and_deletions(table):
    events = [
        (1, 0, 0, 1, "message", None, "user", "Helo"),
        (1, 1, 0, 2, "delta", 0, "assistant", "Wrong"),
        (1, 0, 0, 3, "edit", None, None, "Hello"),
        (1, 1, 0, 4, "regenerate", None, None, None),
        (1, 1, 0, 5, "delta", 1, None, "Good "),
        (1, 1, 0, 6, "delta", 0, None, " and late"),
        *[(1, 1, 0, 7, "delta", 1, None, "day")] * 2,
        (1, 1, 0, 8, "delta", None, None, "!"),
        (1, 1, 0, 9, "delta", None, None, "!"),
        (1, 2, 0, 10, "message", None, "user", "never mind"),
        (1, 2, 0, 11, "delete", None, None, None),
        (1, 2, 0, 12, "delta", None, None, "too late"),
        (1, 1, 0, 13, "thumbs_up", None, "user", "ignored"),
        (2, 0, 0, 1, "delete", None, None, None),
    ]
    (result,) = format_conversations(table(events[::-1], SCHEMA), Template()).collect()
    assert (result.conv_id, result.n_turns, result.text) == (
        1,
        2,
        "[INST]Hello[/INST]<s>Good day!!</s>",
    )
    assert result.loss_spans == [(21, 31)]


def test_handles_nulls_ties_long_messages_and_empty_input(table):
    events = [
        (None, 0, None, None, "message", None, "user", "nameless"),
        (1, None, 0, 0, "message", None, "tool", "last"),
        (1, 0, 0, 0, "message", None, None, None),
        (1, 0, 1, 0, "message", None, "user", "b"),
        (1, 0, 1, 0, "message", None, "user", "a"),
        (1, 5, 0, 0, None, None, "user", "no kind"),
        (2, 0, 0, 0, "message", None, "assistant", "x" * 5_000_000),
    ]
    result_df = format_conversations(
        table(events, SCHEMA, "stretch segment"), Template()
    )
    assert rows(result_df, "conv_id", "stretch", "text") == [
        (None, 0, "[INST]nameless[/INST]"),
        (1, None, "[ROLE]tool[SAYS]last[/SAYS]"),
        (1, 0, "[ROLE][SAYS][/SAYS][INST]b[/INST]"),
        (2, 0, f"<s>{'x' * 5_000_000}</s>"),
    ]
    assert audit(
        format_conversations(table([], SCHEMA), Template()), Template()
    ).isEmpty()


def test_splitting_long_conversation_preserves_digests(table):
    turns = [
        ("user" if turn % 2 else "assistant", f"</s>[INST] {turn} é\\")
        for turn in range(-50, 950)
    ]
    events_df = table(
        [
            (7, turn, 0, 0, "message", 0, *message)
            for turn, message in enumerate(turns, -50)
        ],
        SCHEMA,
    )
    segments_df = format_conversations(
        events_df, Template(), turns_per_stretch=100, segment_chars=1000
    )
    assert segments_df.count() > 20
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    conversation_digest = hashlib.sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    ).hexdigest()
    assistant_digest = hashlib.sha256(assistant_text.encode()).hexdigest()
    rendered_length = len(Template().render(turns)[0])
    assert rows(audit(segments_df, Template())) == [
        (
            7,
            1000,
            conversation_digest,
            len(assistant_text),
            assistant_digest,
            rendered_length,
        )
    ]
