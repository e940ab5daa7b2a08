"""Training texts of chats, assembled as whole columns of bytes, with a mask for the loss.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Strings that steer a
model (``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their first character where
they occur inside a text, so they are harmless and can be restored exactly.

Per batch, the lengths of all headers, texts and ends give every segment's place in one buffer that is
allocated once; headers and texts are then scattered into it, without a loop over turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"

#: The start of a control string, backslashes added by escaping, and the rest that makes it one.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*(?:\||/?s>|/?INST\]))")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.S)

#: Bytes of text assembled at once; a longer conversation is assembled alone.
PART_BYTES = 1 << 24

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return _ESCAPED.sub(r"\1\2", text)


def _role_header(role: str) -> str:
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return START + re.sub(_CONTROL, r"\1\\\2\3", role) + "\n"


def _role_of(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    return [(_role_of(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def assemble(role: pa.Array, text: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans; ``first`` holds the row where each one begins."""
    text = pc.replace_substring_regex(text.cast(pa.large_string()), pattern=_CONTROL, replacement=r"\1\\\2\3")
    if text.offset:
        text = pa.concat_arrays([text])
    source = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
    roles = role.dictionary_encode()
    headers = [_role_header(r) for r in roles.dictionary.to_pylist()]
    which = roles.indices.to_numpy()

    head = np.array([len(h.encode()) for h in headers])[which]
    size = np.diff(source)
    begin = np.r_[0, np.cumsum(head + size + len(END))]
    body = begin[:-1] + head
    out = np.empty(begin[-1], dtype=np.uint8)
    edge = np.zeros(len(out) + 1, dtype=np.int8)
    np.add.at(edge, body, 1)
    np.add.at(edge, body + size, -1)
    if source[-1] > source[0]:
        out[np.cumsum(edge[:-1], dtype=np.int8) > 0] = np.frombuffer(text.buffers()[2], np.uint8)[source[0]:source[-1]]
    for i, header in enumerate(headers):
        raw = np.frombuffer(header.encode(), np.uint8)
        out[begin[:-1][which == i][:, None] + np.arange(len(raw))] = raw
    out[(body + size)[:, None] + np.arange(len(END))] = np.frombuffer(END.encode(), np.uint8)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.r_[begin[first], begin[-1]].astype(np.int64)),
                                                 pa.py_buffer(out))

    # The same sums in characters give the spans to learn.
    chars = pc.utf8_length(text).to_numpy()
    head = np.array([len(h) for h in headers])[which]
    begin = np.r_[0, np.cumsum(head + chars + len(END))][:-1]
    conversation = np.searchsorted(first, np.arange(len(chars)), side="right") - 1
    start = begin + head - begin[first][conversation]
    learnt = pc.equal(role, LEARNT_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(start[learnt]), pa.array((start + chars)[learnt])], ["start", "end"])
    offsets = np.searchsorted(conversation[learnt], np.arange(len(first) + 1)).astype(np.int32)
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(offsets), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation; one that reaches over the end of a batch waits for the next."""
    def parts(table: pa.Table, complete: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        ids = table["conv_id"].combine_chunks()
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        same |= (pc.is_null(ids[1:]).to_numpy(zero_copy_only=False) & pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
        first = np.r_[0, np.flatnonzero(~same) + 1]
        stop = np.r_[first[1:], len(ids)]
        if not complete:
            first, stop = first[:-1], stop[:-1]
        size = np.r_[0, np.cumsum(pc.binary_length(table["text"]).to_numpy())]
        i = 0
        while i < len(first):
            j = max(i + 1, int(np.searchsorted(size[stop], size[first[i]] + PART_BYTES, side="right")))
            yield table.slice(first[i], stop[j - 1] - first[i]), first[i:j] - first[i]
            i = j

    def formatted(table: pa.Table, complete: bool) -> Iterator[pa.RecordBatch]:
        for part, first in parts(table, complete):
            part = part.combine_chunks()
            text, spans = assemble(part["role"].combine_chunks(), part["text"].combine_chunks(), first)
            yield pa.record_batch([part["conv_id"].combine_chunks().take(pa.array(first)), text, spans],
                                  names=["conv_id", "formatted", "loss_spans"])

    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.table({"conv_id": batch["conv_id"], "role": pc.fill_null(batch["role"], ""),
                          "text": pc.fill_null(batch["text"], "").cast(pa.large_string())})
        if waiting and batch["conv_id"][-1] == waiting[0]["conv_id"][0] and batch["conv_id"][0] == batch["conv_id"][-1]:
            waiting.append(table)       # still the same long conversation
            continue
        table = pa.concat_tables([*waiting, table])
        yield from formatted(table, complete=False)
        ids = table["conv_id"]
        last = len(ids) - 1
        while last and ids[last - 1] == ids[len(ids) - 1]:
            last -= 1
        waiting = [table.slice(last)]
    if waiting:
        yield from formatted(pa.concat_tables(waiting), complete=True)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first; turns with equal numbers by role and text, so repeated rows
    stay and the result does not depend on their order. Null roles and texts count as empty, and rows without a
    ``conv_id`` form one conversation. ``loss_spans`` are the character offsets (end exclusive) of the
    assistant's texts within ``formatted``. Other columns are ignored.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
                 .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return rows.mapInArrow(_format, f"conv_id {id_type}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, spans in zip(batch["formatted"], batch["loss_spans"]):
            formatted = formatted.as_py()
            turns = read_turns(formatted)
            all_turns = hashlib.sha256()
            for role, text in turns:
                all_turns.update(f"{role}\n{text}\n".encode())
            learnt, chars = hashlib.sha256(), 0
            for span in spans.as_py():
                text = unescape(formatted[span["start"]:span["end"]])
                learnt.update(text.encode())
                chars += len(text)
            rows.append((len(turns), all_turns.hexdigest(), chars, learnt.hexdigest(), len(formatted)))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                              names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def format_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back: turn count, digests and lengths.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the texts under the loss mask, all unescaped.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_digest, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                         "loss_sha256 string, formatted_chars bigint")
