"""Formatting of conversations for training, with the spans a model learns from."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstream.llm.chat_template import compile_template, unescape

# Marks turns with control strings, which the texts themselves can't hold once escaped.
TURNS = """{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>\
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}<|end|>
{% endfor %}"""
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)

# A longer conversation goes on in another row, so that none has to fit in memory.
PART_CHARS = 16 << 20

_PARTS = "conv_id long, part int, formatted string, loss_spans array<struct<start:int,end:int>>"
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Render conversations given as one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part`` (0, and further parts of a very long
    conversation), ``formatted`` and ``loss_spans`` (code points of
    ``formatted`` that stand in a generation block). Turns follow their number, those without
    one first; equal numbers follow role and text, and repeated rows all stay.
    A null role or text is empty. Turns without a ``conv_id`` form one conversation.
    """
    compile_template(template)  # a faulty template fails here, not in a task

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        for conv_id, rows in groupby(_rows(batches, "conv_id", "role", "text"), lambda row: row[0]):
            part, texts, spans, length = 0, [], [], 0
            for piece in run((role or "", text or "") for _, role, text in rows):
                if piece is not None:
                    texts.append(piece[0])
                    if piece[1]:
                        spans.append({"start": length, "end": length + len(piece[0])})
                    length += len(piece[0])
                elif length >= PART_CHARS:
                    yield _part(conv_id, part, texts, spans)
                    part, texts, spans, length = part + 1, [], [], 0
            if texts or not part:
                yield _part(conv_id, part, texts, spans)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_gathered(render), _PARTS)


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover the turns from the output of ``format_conversations`` with the
    template ``TURNS``, and describe each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text,
    newline for each turn), ``loss_chars`` and ``loss_sha256`` (of all text
    under the loss spans, unescaped) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_rows(batches, "conv_id", "formatted", "loss_spans"), lambda row: row[0]):
            n_turns = loss_chars = formatted_chars = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for _, formatted, spans in parts:
                formatted_chars += len(formatted)
                for role, text in _TURN.findall(formatted):
                    n_turns += 1
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in spans:
                    learned = unescape(formatted[span["start"]:span["end"]])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars}

    return formatted.mapInArrow(_gathered(read), _DIGESTS)


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _part(conv_id: int | None, part: int, texts: list[str], spans: list[dict]) -> dict:
    return {"conv_id": conv_id, "part": part, "formatted": "".join(texts), "loss_spans": spans}


def _gathered(function):
    """Send the dicts a function yields as batches of about a part's size."""

    def run(batches):
        held, chars = [], 0
        for row in function(batches):
            held.append(row)
            chars += len(row.get("formatted", "")) + 200
            if chars >= 1 << 20:
                yield _batch(held)
                held, chars = [], 0
        if held:
            yield _batch(held)

    return run


_TYPES = {"conv_id": pa.int64(), "part": pa.int32(), "formatted": pa.string(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
          "loss_spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
          "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, _TYPES[name]) for name in rows[0]]))
