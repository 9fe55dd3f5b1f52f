"""Chat formatting by columnar byte assembly.

A whole batch of turns becomes one buffer: the lengths of all headers, roles,
texts and ends give every piece its place, and one indexed copy fills the
buffer. Control strings inside texts are escaped, so a text can never open or
close a turn, and reading the result back gives the texts as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import offsets_of, ranges
from pricelab.llm.common import body

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
_TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def _role(role: str) -> Column:
    """A role on one line: null is empty, line breaks are written as backslash n."""
    return escaped(F.replace(F.replace(body(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescaped(role))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The raw bytes behind a string column and the offsets of its values."""
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets_of(column)


def assemble(conv: pa.Array, role: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """Format turns, which come in order, into one row for each conversation."""
    n = len(conv)
    fixed = np.frombuffer(START + BREAK + END, np.uint8)
    (roles, role_at), (texts, text_at) = _bytes(role), _bytes(text)
    source = np.concatenate([fixed, roles, texts])
    begins, lengths = np.zeros((n, 5), np.int64), np.zeros((n, 5), np.int64)
    begins[:, [0, 2, 4]] = [0, len(START), len(START + BREAK)]
    lengths[:, [0, 2, 4]] = [len(START), len(BREAK), len(END)]
    begins[:, 1], lengths[:, 1] = len(fixed) + role_at[:-1], np.diff(role_at)
    begins[:, 3], lengths[:, 3] = len(fixed) + len(roles) + text_at[:-1], np.diff(text_at)
    buffer = source[ranges(begins.ravel(), lengths.ravel())]

    same = pc.equal(conv[1:], conv[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    null = conv.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, ~(same | (null[1:] & null[:-1]))))
    turn_end = np.cumsum(lengths.sum(axis=1))
    starts = np.append(0, turn_end)[first]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(starts, len(buffer)).astype(np.int32)), pa.py_buffer(buffer))

    learned = np.flatnonzero(pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learned, "right") - 1
    text_end = turn_end[learned] - len(END) - starts[owner]
    spans = np.column_stack([text_end - lengths[learned, 3], text_end]).ravel()
    pairs = pa.FixedSizeListArray.from_arrays(pa.array(spans, pa.int64()), 2).cast(pa.list_(pa.int64()))
    mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()), pairs)
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), pa.array(np.diff(np.append(first, n)), pa.int64()), formatted, mask], ["conv_id", "n_turns", "formatted", "loss_spans"])


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format whole conversations; the last one of a batch waits for what follows."""
    waiting: list[pa.RecordBatch] = []

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        return assemble(*(table.column(c).combine_chunks() if table.column(c).num_chunks != 1 else table.column(c).chunk(0) for c in ("conv_id", "role", "text")))

    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id")
        last = conv[-1].as_py()
        if waiting and waiting[-1].column("conv_id")[-1].as_py() == last == conv[0].as_py():
            waiting.append(batch)
            continue
        other = pc.not_equal(conv, conv[-1]) if last is not None else conv.is_valid()
        others = np.flatnonzero(other.fill_null(True).to_numpy(zero_copy_only=False))
        cut = int(others[-1]) + 1 if len(others) else 0
        ready = [*waiting, *([batch.slice(0, cut)] if cut else [])]
        if ready:
            yield joined(ready)
        waiting = [batch.slice(cut)]
    if waiting:
        yield joined(waiting)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One training text for each conversation, and where its loss counts.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    Turns come in the order of ``turn`` (null last), equal ones by role and text,
    and repeated rows are turns of their own. A null text or role is empty. Rows
    with a null conv_id are one conversation.

    Returns conv_id, n_turns, formatted and loss_spans: the first and last byte
    (exclusive) of each assistant text in ``formatted``.
    """
    ready = conversations.select("conv_id", "turn", _role("role").alias("role"), escaped(body()).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "text"]
    rows = ready.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_assembled, f"conv_id {kind}, n_turns bigint, formatted string, loss_spans array<array<bigint>>")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(_read_role(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the result back and fingerprint it.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (all text under the loss spans, joined)
    and formatted_chars.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column("formatted").cast(pa.binary()).to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(formatted)
                loss = b"".join(unescaped(formatted[a:b]) for a, b in spans)
                whole = b"".join(part + b"\n" for turn in turns for part in turn)
                rows.append((len(turns), hashlib.sha256(whole).hexdigest(), len(loss.decode("utf-8", "replace")), hashlib.sha256(loss).hexdigest(), len(formatted.decode("utf-8", "replace"))))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 5, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return format_chats(conversations).mapInArrow(digests, schema)
