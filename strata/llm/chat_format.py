"""Formatting conversations of typed content parts as training text.

A turn's content is a list of parts: text, image, audio or document.  A visitor writes text as it is and puts a numbered
placeholder for anything else, in order; the attachment's reference and the number of tokens that the placeholder
expands to are recorded beside the text.  Control strings such as ``<|im_end|>`` inside texts are escaped, so that only
the template can begin or end a turn, and ``read_turns`` gets every text back unchanged.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 600.0}  # units: image patches, seconds, pages
PARTS = "array<struct<kind string, text string, ref string, units double>>"
FORMATTED = ("conv_id long, formatted string, loss_spans array<struct<start long, end long>>, "
             "attachments array<struct<kind string, ref string, tokens long>>")
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``: a backslash goes in between, one more where there are some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape``, and without line breaks."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


class PartVisitor:
    """Flattens content parts into text, collecting the attachments of one conversation."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, parts: Iterable[dict]) -> str:
        """The parts in order.  Neighbouring texts are escaped as one, since a control string may lie across both."""
        out: list[str] = []
        for attached, run in itertools.groupby(parts, lambda part: part["kind"] in TOKENS_PER_UNIT):
            out += map(self.visit_attachment, run) if attached else [escape("".join(p["text"] or "" for p in run))]
        return "".join(out)

    def visit_attachment(self, part: dict) -> str:
        tokens = math.ceil(max(part["units"] or 0.0, 0.0) * TOKENS_PER_UNIT[part["kind"]])
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens})
        return f"<|{part['kind']}_{len(self.attachments)}|>"


def format_turns(turns: Iterable[dict]) -> tuple[str, list[dict], list[dict]]:
    """The text of one conversation, the spans of code points that bear loss, and its attachments."""
    visitor, pieces, spans, at = PartVisitor(), [], [], 0
    for turn in turns:
        head = f"{START}{escape_line(turn['role'] or '')}\n"
        body = visitor.visit(turn["parts"] or [])
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(pieces), spans, visitor.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, as they were before formatting; placeholders stand for attachments."""
    return [(unescape_line(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns(conv_id, turn, role, parts)``, formatted in the order of ``turn``.

    ``parts`` is an array of ``(kind, text, ref, units)``; a part of no known kind counts as text.  Null texts, roles and
    lists of parts are empty.  Turns with equal numbers are ordered by role and content, and repeated rows stay repeated.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (code points from, to: the assistant's texts) and ``attachments``
    (kind, reference and expanded token count, in the order of their placeholders).  A conversation is one training
    example and as such is held in memory whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turns(turns) for turns in batch.column(1).to_pylist()]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in
                                    enumerate((pa.string(), pa.list_(span), pa.list_(attachment))))],
                ["conv_id", "formatted", "loss_spans", "attachments"])

    parts = F.col("parts").cast(PARTS).alias("parts")
    grouped = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", "role", parts).alias("turn"))
    return grouped.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).mapInArrow(run, FORMATTED)


def text_parts(text: Column) -> Column:
    """A plain text as a list of one content part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.cast("string").alias("ref"),
                            nothing.cast("double").alias("units"))).cast(PARTS)
