"""Numpy views of Arrow text columns, for work on whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
#: The white space of all word rules here: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
WHITE = b" \t\n\x0b\f\r"
#: Lower case for A-Z only, as a table for bytes.translate.
TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def ascii_lower(text: str | Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case; null becomes empty."""

    @F.arrow_udf("string")
    def lower(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts, "")
            _, offsets, data = texts.buffers()
            small = pa.py_buffer(data.to_pybytes().translate(TO_LOWER)) if data is not None else None
            yield pa.Array.from_buffers(texts.type, len(texts), [None, offsets, small], offset=texts.offset)

    return lower.asNondeterministic()(text)  # keeps Spark from running it twice in one query


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of ``texts``, about ``most`` bytes at a time.

    A row is never split, so a slice is larger when one text is.  Nulls count
    as empty texts.  Offsets start at zero and have one entry more than rows.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings between neighbouring ``offsets``, without copying."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each part between ``offsets``, and bytes and offsets of the distinct parts."""
    found = binary_array(data, offsets).dictionary_encode()
    distinct = found.dictionary
    codes = found.indices.to_numpy(zero_copy_only=False)
    _, starts, own = distinct.buffers()
    starts = np.frombuffer(starts, np.int64)[: len(distinct) + 1] if len(distinct) else np.zeros(1, np.int64)
    own = np.frombuffer(own, np.uint8) if own is not None and own.size else np.zeros(0, np.uint8)
    return codes, own, starts


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; words never cross rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends


def per_row(values: np.ndarray, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum for each row of ``values`` that lie at rising byte ``positions``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    at = np.searchsorted(positions, offsets)
    return total[at[1:]] - total[at[:-1]]


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each 64-bit number (SplitMix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
