"""Training texts of conversations, with the span of every turn and a loss mask.

A chat template is a black box that turns a list of turns into one text. To
find where each turn went, the conversation is rendered turn by turn: what a
prefix of turns adds to the output before it is its last turn's span. Inside
the span, two renderings with different probe texts show where the turn's own
text stands. A template that changes earlier output when a turn is added, such as
one that drops old answers, is detected in the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

SPANS = "array<struct<role string, start int, stop int, text_start int, text_stop int>>"
#: Conversations are rendered in batches of about so many characters.
BATCH_CHARS = 8 << 20

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|SYS\]|ROLE\b))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|SYS\]|ROLE\b))")
_FRAMES = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": (" ", "</s>")}


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its first character."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """User and system turns in brackets, answers closed by ``</s>``; other roles are named in their brackets."""
    out = []
    for role, text in turns:
        head, tail = _FRAMES.get(role) or (f"[ROLE {len(escape(role))} {escape(role)}] ", " [/ROLE]")
        out += [head, escape(text), tail]
    return "".join(out)


def read_instructions(formatted: str) -> list[Turn]:
    """The turns that :func:`instruction_template` was given, from its output alone."""
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, (head, _) in _FRAMES.items() if formatted.startswith(head, at)), None)
        if role is None:
            size = re.compile(r"\[ROLE (\d+) ").match(formatted, at)
            name = formatted[size.end() : size.end() + int(size[1])]
            role, start, tail = unescape(name), size.end() + len(name) + 2, " [/ROLE]"
        else:
            start, tail = at + len(_FRAMES[role][0]), _FRAMES[role][1]
        stop = formatted.index(tail, start)
        turns.append((role, unescape(formatted[start:stop])))
        at = stop + len(tail)
    return turns


def locate_turns(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple] | None, int | None]:
    """The rendered conversation, each turn's spans, and the first turn that changes what stood before it.

    A span has the turn's role, where its output starts and stops, and where
    its text does. If a turn changes earlier output there are no spans.
    """
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        whole = template(turns[: i + 1])
        if not whole.startswith(before):
            return template(turns), None, i
        probes = [template([*turns[:i], (role, probe)]) for probe in "ab"]
        head = next((j for j in range(len(before), len(probes[0])) if probes[0][j] != probes[1][j]), len(before))
        tail = len(probes[0]) - head - 1
        spans.append((role, len(before), len(whole), head, max(head, len(whole) - tail)))
        before = whole
    return before, spans, None


def format_conversations(df: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``spans`` and ``rewritten_at``.

    ``df`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored. Turns are ordered by ``turn``, NULL first, equal ones by role
    and text; repeated rows count each. NULL roles and texts are empty. Rows with
    a NULL ``conv_id`` are one conversation. Whole texts are rendered; positions in ``spans`` are
    code points. If the template rewrites history, ``rewritten_at`` is the
    number (from 0) of the first turn that does so, and ``spans`` is NULL.

    A conversation becomes one value, so it has to fit into a task. Its work
    grows with the square of its turns, as each prefix is rendered.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = df.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    kind = df.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, size, first = batch.column("conv_id"), [], 0, 0
            for i, cell in enumerate(batch.column("turns"), 1):
                rows.append(locate_turns([(t["role"], t["text"]) for t in cell.as_py()], template))
                size += len(rows[-1][0])
                if size > BATCH_CHARS or i == len(ids):
                    yield _rows(ids.slice(first, i - first), rows)
                    rows, size, first = [], 0, i

    return turns.mapInArrow(run, f"conv_id {kind}, formatted string, spans {SPANS}, rewritten_at int")


def _rows(ids: pa.Array, rows: list) -> pa.RecordBatch:
    names = ["role", "start", "stop", "text_start", "text_stop"]
    spans = pa.list_(pa.struct([(names[0], pa.string()), *[(n, pa.int32()) for n in names[1:]]]))
    return pa.RecordBatch.from_arrays([
        ids, pa.array([r[0] for r in rows], pa.string()),
        pa.array([None if r[1] is None else [dict(zip(names, s, strict=True)) for s in r[1]] for r in rows], spans), pa.array([r[2] for r in rows], pa.int32()),
    ], ["conv_id", "formatted", "spans", "rewritten_at"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a trainer reads back from the output of :func:`format_conversations` with the default template.

    ``turns_sha256`` is over role and text of each turn, each followed by a
    line feed, as parsed from the formatted text alone. ``loss_chars`` and
    ``loss_sha256`` are over the texts that the mask marks for the loss, those of the assistant.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted"), batch.column("spans"), strict=True):
                text = text.as_py()
                turns = read_instructions(text)
                loss = "".join(unescape(text[s["text_start"] : s["text_stop"]]) for s in spans.as_py() if s["role"] == "assistant")
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                out.append((len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
            columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *kinds])

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(run, schema)
