r"""Conversations as training texts with a loss mask, put together by columns.

Each turn becomes ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed.  Only the texts of the assistant count for the loss.  Texts
can't end a turn or start one: a backslash is added between ``<`` and ``|``,
behind any that are there, and taken away on reading.  Roles have ``\`` and
line feeds written as ``\\`` and ``\n``.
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

START, END = "<|im_start|>", "<|im_end|>\n"
_FORMATTED = "conv_id long, formatted string, loss array<struct<start:long,length:long>>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\1\\|")


def _escaped_roles(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")


def _assemble(parts: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``parts`` (equally long arrays) interleaved row by row, and where each part begins."""
    views, lengths = [], []
    for part in parts:
        part = part.cast(pa.large_binary())
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        views.append((data[offsets[0] : offsets[-1]], offsets - offsets[0]))
        lengths.append(np.diff(offsets))
    begins = np.concatenate([[0], np.cumsum(np.stack(lengths, axis=1).ravel())])
    out = np.empty(begins[-1], np.uint8)
    for column, ((data, offsets), length) in enumerate(zip(views, lengths)):
        to = begins[column :: len(parts)][: len(length)]
        out[np.repeat(to - offsets[:-1], length) + np.arange(len(data))] = data
    return out, begins


def _formatted(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Whole conversations, whose turns lie next to each other, as texts with loss spans."""
    ids, roles, texts = (rows.column(name) for name in ("conv_id", "role", "text"))
    constant = lambda value: pa.array([value], pa.string()).take(pa.array(np.zeros(len(ids), np.int64)))
    out, begins = _assemble([constant(START), _escaped_roles(roles), constant("\n"), _escaped(texts), constant(END)])
    key = np.stack([np.asarray(pc.fill_null(ids, 0)), np.asarray(ids.is_null())])
    first = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
    bounds = begins[::5][np.append(first, len(ids))]
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    # The loss counts code points from the start of its conversation.
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(roles, "assistant"), False)))
    start, end = points[begins[learned * 5 + 3]], points[begins[learned * 5 + 4]]
    of = np.searchsorted(first, learned, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - points[bounds[of]]), pa.array(end - start)], names=["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted.cast(pa.string()), loss], ["conv_id", "formatted", "loss"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; the last conversation of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    open_id = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        last = ids[-1].as_py()
        others = ids.is_valid() if last is None else pc.fill_null(pc.not_equal(ids, last), True)
        cut = pc.sum(others).as_py()  # the rows are sorted, so the last conversation is at the end
        if cut or held and open_id != last:
            yield _formatted(_joined([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
        open_id = last
    if held:
        yield _formatted(_joined(held))


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format the rows ``conv_id, turn, role, text`` of each conversation in order of turn.

    Returns a row per conversation: ``conv_id, formatted`` and ``loss``, the
    spans of ``formatted`` (in code points) that hold the assistant's texts.
    Null texts and roles are empty.  Null turns come first; rows of one turn
    are ordered by role and text, and repeated rows stay.  Rows without a
    conversation id form one conversation.  Other columns are not read.  A
    conversation is one string, so it can't exceed Spark's 2 GB for a value.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(_conversations, _FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted conversation, as they were."""
    plain_role = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(plain_role(role), read_text(text)) for role, text in _TURN.findall(formatted)]


def read_text(escaped: str) -> str:
    """A turn's text as it was before formatting."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", escaped)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of conversations, read back from their formatted texts.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line
    feed for each turn), ``loss_chars, loss_sha256`` (of all text under the
    loss mask, as it was) and ``formatted_chars``.
    """

    @F.arrow_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    def digest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, losses in batches:
            rows = []
            for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
                turns = read_turns(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(read_text(text[span["start"] : span["start"] + span["length"]]) for span in loss)
                sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
                rows.append({"n_turns": len(turns), "turns_sha256": sha(whole), "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(text)})
            yield pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    read: Column = digest.asNondeterministic()("formatted", "loss")
    return formatted.select("conv_id", read.alias("digest")).select("conv_id", "digest.*")
