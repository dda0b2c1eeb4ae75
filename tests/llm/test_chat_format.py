"""Formatted conversations read back, and templates that shift, trim or rewrite turns. All chats are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from creditflow.llm import chat_format

PIECES = ["<", "[", "\\", "/", "s>", "INST]", "SYS]", "ROLE", " ", "</s>", "[INST] ", " [/INST]", "a", "é", "\n", "[ROLE 3 ", "]", "𝄞"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLES = st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXTS)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=6))
def test_any_turns_are_read_back(turns):
    text, spans, rewritten = chat_format.locate_turns(turns, chat_format.instruction_template)
    assert chat_format.read_instructions(text) == turns and rewritten is None
    assert [(s[0], chat_format.unescape(text[s[3] : s[4]])) for s in spans] == turns
    assert "".join(text[s[1] : s[2]] for s in spans) == text


def test_spans_of_another_template():
    """This one has a preamble, numbers its turns and trims their texts."""
    template = lambda turns: "<<chat>>" + "".join(f"{i}. {role}: {text.strip()};" for i, (role, text) in enumerate(turns))
    text, spans, rewritten = chat_format.locate_turns([("u", " a;b "), ("v", ""), ("u", ";")], template)
    assert rewritten is None and [text[s[3] : s[4]] for s in spans] == ["a;b", "", ";"]
    assert [text[s[1] : s[2]] for s in spans] == ["0. u: a;b;", "1. v: ;", "2. u: ;;"]


def test_a_template_that_rewrites_history():
    """It keeps the thoughts of the last answer only."""
    def template(turns):
        said = [t if i == len(turns) - 1 else t.split("|")[-1] for i, (_, t) in enumerate(turns)]
        return "".join(f"<{t}>" for t in said)

    turns = [("user", "hi"), ("assistant", "thought|hello"), ("user", "bye")]
    assert chat_format.locate_turns(turns, template) == ("<hi><hello><bye>", None, 2)
    assert chat_format.locate_turns(turns[:2], template)[2] is None


def test_conversations_of_a_table(spark, monkeypatch):
    """NULLs, ties, repeated rows, a long text, and columns with the operator's own names."""
    monkeypatch.setattr(chat_format, "BATCH_CHARS", 100)
    control = "</s>[INST] ok [/INST]"
    rows = [
        (1, 2, "assistant", "fine"), (1, 1, "user", "how?"), (1, None, "system", control), (2, 0, "user", None), (2, 0, None, "b"), (2, 0, None, "a"),
        (3, 0, "assistant", "x" * 100_000), (3, 1, "assistant", control), (3, 1, "assistant", control), (None, 0, "user", ""),
    ]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn int, role string, text string, formatted string, turns int")
    formatted = chat_format.format_conversations(table)
    turns = {
        1: [("system", control), ("user", "how?"), ("assistant", "fine")], 2: [("", "a"), ("", "b"), ("user", "")],
        3: [("assistant", "x" * 100_000), ("assistant", control), ("assistant", control)], None: [("user", "")],
    }
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat_format.conversation_digests(formatted).collect():
        said, loss = turns.pop(r.conv_id), ""
        loss = "".join(t for role, t in said if role == "assistant")
        assert r[1:5] == (len(said), digest("".join(f"{a}\n{b}\n" for a, b in said)), len(loss), digest(loss))
        assert r.formatted_chars == len(chat_format.instruction_template(said))
    assert not turns
    assert chat_format.conversation_digests(chat_format.format_conversations(table.limit(0))).count() == 0
