"""Chat conversations as training text: typed parts, control marks, a loss mask, and a way back."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What a part of a message is: its type, its text, where an attachment lies, and its size
#: (``width``/``height`` in pixels, ``seconds``, ``pages``).
PART = "struct<type:string,text:string,uri:string,width:long,height:long,seconds:double,pages:long>"
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1000

_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


class Attachment(NamedTuple):
    """A part that is no text, the place of its placeholder, and the tokens that it expands to."""

    turn: int
    type: str
    uri: str | None
    start: int
    tokens: int


def escape(text: str) -> str:
    """``text`` without control marks: each ``<|`` gets a backslash in the middle, or one more."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Writer:
    """Visits the parts of a conversation in order and builds its text, loss spans and attachments."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = self.turn = 0
        self.raw: list[str] = []
        self.loss: list[dict] = []
        self.attachments: list[Attachment] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def flush(self) -> None:
        """Neighbouring texts are escaped together, as a control mark may lie across them."""
        self.write(escape("".join(self.raw)))
        self.raw.clear()

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.raw.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 1) / PATCH_PIXELS) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * TOKENS_PER_PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.flush()
        self.attachments.append(Attachment(self.turn, part["type"], part["uri"], self.length, tokens))
        self.write(f"<|{part['type']}_{len(self.attachments)}|>")

    def message(self, role: str, parts: list[dict]) -> None:
        self.write(START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n")
        start = self.length
        for part in parts:
            self.visit(part)
        self.flush()
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(END + "\n")
        self.turn += 1


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation; attachments show as their placeholders."""
    line = lambda role: re.sub(r"\\(.)", lambda m: {"n": "\n"}.get(m[1], m[1]), role)
    return [(line(unescape(m[1])), unescape(m[2])) for m in _TURN.finditer(formatted)]


OUTPUT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        (
            "attachments",
            pa.list_(
                pa.struct(
                    [
                        ("turn", pa.int64()),
                        ("type", pa.string()),
                        ("uri", pa.string()),
                        ("start", pa.int64()),
                        ("tokens", pa.int64()),
                    ]
                )
            ),
        ),
    ]
)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(at, 500).to_pylist():
                writer = Writer()
                for message in row["messages"]:
                    writer.message(message["role"], message["content"])
                attachments = [a._asdict() for a in writer.attachments]
                out.append((row["conv_id"], "".join(writer.pieces), writer.loss, attachments))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), OUTPUT)], schema=OUTPUT)


def text_parts(text: Column) -> Column:
    """The content of a message that is only text."""
    names = re.findall(r"(\w+):(\w+)", PART)
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*(values.get(n, F.lit(None)).cast(t).alias(n) for n, t in names)))


def format_conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, content_col: str) -> DataFrame:
    r"""One training text for each conversation: ``(conv_id, formatted, loss_spans, attachments)``.

    ``content_col`` is an array of typed parts (``PART``).  Each message reads
    ``<|im_start|>role``, a new line, its content, ``<|im_end|>`` and a new
    line.  Images, audio and documents become numbered placeholders; their
    places, sources and token counts are listed.  ``loss_spans`` covers the
    content of assistant messages, in characters.  ``<|`` inside texts is
    escaped, and ``read_turns`` gets roles and texts back unchanged.

    Messages go by turn, those of one turn by role and content.  Null texts,
    roles and contents are empty; parts of unknown type count as text; rows
    without a conversation id make up one conversation.
    """
    content = F.coalesce(F.col(content_col), F.array().cast(f"array<{PART}>"))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
            content.alias("content"),
        ).alias("message"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    return grouped.mapInArrow(
        _format,
        "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>, "
        "attachments array<struct<turn:long,type:string,uri:string,start:long,tokens:long>>",
    )
