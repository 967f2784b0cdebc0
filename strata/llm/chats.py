"""Formatting conversations as training texts, and reading them back."""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.chat_templates import BREAK, compile_template, many_lines, unescape

TURNS_TEMPLATE = """\
{% for message in messages %}<|im_start|>{{ message.role|one_line|escape }}
{% if message.role == 'assistant' %}{% generation %}{{ message.text|escape }}{% endgeneration %}\
{% else %}{{ message.text|escape }}{% endif %}<|im_end|>
{% endfor %}"""
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

# A formatted conversation is cut between two messages once a part has so many characters.
PART_CHARS = 1 << 20
_PARTS = "conv_id long, part int, text string, learned array<struct<start:int,end:int>>"


def _rows(batches, *columns):
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def format_conversations(messages: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """``conv_id, part, text, learned`` from rows of ``conv_id, turn, role, text``.

    The messages of a conversation are rendered by turn; rows of the same turn follow each
    other by role and text, rows without a turn come first, and repeated rows are repeated
    messages. A null role or text is empty. Rows without a ``conv_id`` form one conversation.
    ``learned`` lists the character ranges that the template marks as generated.
    A long conversation comes in numbered parts, so that memory is bounded by the longest message."""
    compile_template(template)  # reports errors before any task runs

    def formatted(batches):
        render = compile_template(template)
        for name, rows in groupby(_rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
            part, texts, learned, length = 0, [], [], 0
            for piece in render({"role": role or "", "text": text or ""} for _, role, text in rows):
                if piece is not BREAK:
                    text, marked = piece
                    texts.append(text)
                    if marked:
                        learned.append({"start": length, "end": length + len(text)})
                    length += len(text)
                elif length >= PART_CHARS:
                    yield name, part, "".join(texts), learned
                    part, texts, learned, length = part + 1, [], [], 0
            if texts or not part:
                yield name, part, "".join(texts), learned

    ordered = messages.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_batched(formatted, _PARTS_TYPE), _PARTS)


_PARTS_TYPE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int32()),
        ("text", pa.string()),
        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)
_DIGEST_TYPE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _batched(rows_of, schema: pa.Schema, size: int = 256):
    """Turn a function that yields tuples into one that yields batches of up to ``size`` rows, or about a million characters."""

    def batched(batches):
        held, weight = [], 0
        for row in rows_of(batches):
            held.append(row)
            weight += sum(len(x) for x in row if isinstance(x, str))
            if len(held) >= size or weight >= PART_CHARS:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
                held, weight = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)

    return batched


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted parts hold by the standard template.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and
    ``loss_sha256`` the marked texts, both as they were before escaping."""

    def digested(batches):
        for name, parts in groupby(_rows(batches, "conv_id", "text", "learned"), key=lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, learned in parts:
                chars += len(text)
                for turn in _TURN.finditer(text):
                    n_turns += 1
                    turns.update(f"{many_lines(unescape(turn[1]))}\n{unescape(turn[2])}\n".encode())
                for span in learned:
                    marked = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(marked)
                    loss.update(marked.encode())
            yield name, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(_batched(digested, _DIGEST_TYPE), schema)


def formatted_digests(messages: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the result."""
    return read_back(format_conversations(messages))
