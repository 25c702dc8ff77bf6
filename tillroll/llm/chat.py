"""Formatting conversations with a template that is a black box.

A template is a function from a list of turns to one string. To learn where each turn ends up, successive
prefixes of a conversation are rendered, and each output is compared with the one before: what it adds is the
span of the new turn. A template that changes what it wrote earlier is detected, and its conversations are
flagged, since no span in them can be trusted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

OUTPUT_SCHEMA = ("conv_id long, formatted string, rewrites boolean, "
                 "turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>")

_OPEN = {"user": "[INST] ", "assistant": " "}
_CLOSE = {"user": " [/INST]", "assistant": " </s>"}
# A control string with any number of backslashes after its first character: "[INST]", "<\\/s>", "[\\/INST]".
_CONTROL = re.compile(r"([\[<])(\\*)(?=/?INST\]|/?s>|/?ROLE )")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(?=/?INST\]|/?s>|/?ROLE )")
_OTHER_ROLE = re.compile(r"<ROLE (.*?)> ", re.DOTALL)


def escape(text: str) -> str:
    """Break control strings by one more backslash, so that ``unescape`` gives back exactly ``text``."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _parts(role: str) -> tuple[str, str]:
    if role in _OPEN:
        return _OPEN[role], _CLOSE[role]
    name = role.replace("\\", "\\\\").replace(">", "\\g")
    return f"<ROLE {name}> ", " </ROLE >"


def instruction_template(turns: list[Turn]) -> str:
    """``[INST] question [/INST] answer </s>``; turns of other roles carry the role's name."""
    return "".join(opened + escape(text) + closed for role, text in turns for opened, closed in [_parts(role)])


def read_turn(span: str) -> tuple[str, int, int]:
    """Role of one rendered turn of ``instruction_template``, and where its (escaped) text starts and ends."""
    named = _OTHER_ROLE.match(span)
    if named:
        role = re.sub(r"\\(.)", lambda m: ">" if m[1] == "g" else m[1], named[1])
        return role, named.end(), len(span) - len(" </ROLE >")
    role = "user" if span.startswith(_OPEN["user"]) else "assistant"
    return role, len(_OPEN[role]), len(span) - len(_CLOSE[role])


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and the span of each turn, or None if the template rewrites history.

    Each prefix must render to the beginning of the next one's output.
    """
    output, spans = template([]), []
    for n in range(1, len(turns) + 1):
        longer = template(turns[:n])
        if not longer.startswith(output):
            return template(turns), None
        spans.append((len(output), len(longer)))
        output = longer
    return output, spans


def format_conversations(conversations: DataFrame, template: Template = instruction_template,
                         read: Callable[[str], tuple[str, int, int]] = read_turn,
                         learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its formatted text and, by turn, role, span, span of the text, loss mask.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn; other columns are
    ignored. Turns are ordered by ``turn``, then role and text, and repeated rows are turns of their own. Null
    texts and roles are empty; rows with a null id make one conversation. Positions count code points. The loss
    covers the texts of ``learned_roles``. If the template rewrites history, ``rewrites`` is true and ``turns``
    is null.
    """

    def formatted(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("turn", "role", "text"))),
                      key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""))
        output, spans = locate_turns([(role or "", text or "") for _, role, text in rows], template)
        turns = None
        if spans is not None:
            turns = []
            for start, end in spans:
                role, text_start, text_end = read(output[start:end])
                turns.append({"role": role, "start": start, "end": end, "text_start": start + text_start,
                              "text_end": start + text_end, "loss": role in learned_roles})
        turn_type = pa.list_(pa.struct([("role", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")], ("loss", pa.bool_())]))
        return pa.table({"conv_id": pa.array([table["conv_id"][0].as_py()], pa.int64()), "formatted": pa.array([output], pa.string()),
                         "rewrites": [spans is None], "turns": pa.array([turns], turn_type)})

    kept = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
    return kept.groupBy("conv_id").applyInArrow(formatted, OUTPUT_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped texts under the loss mask, one after the other.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = [(t["role"], unescape(row["formatted"][t["text_start"]:t["text_end"]]), t["loss"]) for t in row["turns"] or ()]
                learned = "".join(text for _, text, loss in turns if loss)
                whole = "".join(f"{role}\n{text}\n" for role, text, _ in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(row["formatted"])))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
