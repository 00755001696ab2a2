"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are compared around anchors.  The anchors are the words of a
covering code, made of perfect codes over parts of the 64 bits: every
fingerprint has one home anchor within the covering radius.  A fingerprint is
also copied to every anchor within the radius plus the permitted difference,
so it meets each of its neighbours at the neighbour's home.  Equal
fingerprints are one row throughout, so groups of copies add nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import ascii_lower, text_slices, word_bounds
from clicktrail.llm.components import connected_components, smallest_of_groups
from clicktrail.session import ensure_checkpoint_dir

#: Perfect codes: length, generator polynomial (as bits) and covering radius.
GOLAY = (23, 0b101011100011, 3)
HAMMING = (15, 0b10011, 1)
HASH_SEED = 42
#: Hashes whose bits are added up at a time; their sum takes 512 bytes for each.
_SUMMED = 1 << 15


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash (long) of the word shingles of a text; 0 without words, as for null.

    Shingles are ``shingle`` words joined by a space, repeats included; a
    shorter text is one shingle.  A bit is set if it is set in more than half
    of the shingles' XXH64 hashes.
    """

    def of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, ends = word_bounds(data, offsets)
        words = np.searchsorted(starts, offsets)
        # Words with one space behind each: shingles are then parts of one buffer.
        lengths = ends - starts
        to = np.concatenate([[0], np.cumsum(lengths + 1)])
        inside = np.repeat(starts - to[:-1], lengths + 1) + np.arange(to[-1])
        joined = data.take(inside, mode="clip")
        joined[to[1:] - 1] = 32
        joined = memoryview(joined.tobytes())
        last = np.minimum(np.arange(len(starts)) + shingle, np.repeat(words[1:], np.diff(words)))
        full = (last - np.arange(len(starts)) == shingle) | np.isin(np.arange(len(starts)), words[:-1])
        begin, end = to[:-1][full], to[last[full]] - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))
        row = np.searchsorted(offsets, starts[full], side="right") - 1
        first = np.flatnonzero(np.diff(row, prepend=-1))
        result = np.zeros(len(offsets) - 1, np.uint64)
        if len(first):
            ones = np.zeros((len(first), 64), np.int64)
            for begin in range(0, len(hashes), _SUMMED):
                part = hashes[begin : begin + _SUMMED].astype("<u8").view(np.uint8).reshape(-1, 8)
                cuts = np.union1d(begin, first[(first > begin) & (first < begin + _SUMMED)])
                bits = np.unpackbits(part, axis=1, bitorder="little")
                ones[np.searchsorted(first, cuts, side="right") - 1] += np.add.reduceat(bits, cuts - begin, axis=0, dtype=np.int64)
            total = np.diff(first, append=len(row))
            result[row[first]] = np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").ravel()
        return result.view(np.int64)

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *[of(*part) for part in text_slices(texts, 1 << 21)]]))

    return fingerprints.asNondeterministic()(text)


@cache
def _code(length: int, generator: int, radius: int, beyond: int) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Tables of a perfect cyclic code: the remainder of each value of its upper
    and lower bits is found by ``_remainder``; for each remainder and each
    excess up to ``beyond``, the patterns that lead from a value to the code
    words at that distance over the radius (within it, for no excess)."""
    checks = generator.bit_length() - 1
    patterns = [[[] for _ in range(1 << checks)] for _ in range(beyond + 1)]
    units = []
    for bit in range(length):
        rest = 1 << bit
        for high in range(length - 1, checks - 1, -1):
            if rest >> high & 1:
                rest ^= generator << high - checks
        units.append(rest)
    for weight in range(radius + beyond + 1):
        for places in combinations(range(length), weight):
            rest = value = 0
            for place in places:
                rest, value = rest ^ units[place], value | 1 << place
            patterns[max(0, weight - radius)][rest].append(value)
    return np.array(units), [[np.array(p, np.uint64) for p in level] for level in patterns]


def _remainder(values: np.ndarray, units: np.ndarray) -> np.ndarray:
    rest = np.zeros(len(values), np.int64)
    for bit, unit in enumerate(units.tolist()):
        rest ^= unit * (values >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
    return rest


def anchors(fingerprints: np.ndarray, distance: int, codes: Sequence[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors that fingerprints belong to or visit: row, anchor and whether it is the home."""
    shifts = np.concatenate([[0], np.cumsum([length for length, _, _ in codes])]).tolist()
    parts = [fingerprints >> np.uint64(shift) & np.uint64((1 << length) - 1) for shift, (length, _, _) in zip(shifts, codes)]
    tables = [_code(*code, distance) for code in codes]
    rests = [_remainder(part, units) for part, (units, _) in zip(parts, tables)]
    rows, found, homes = [], [], []
    for excess in product(range(distance + 1), repeat=len(codes)):
        if sum(excess) > distance:
            continue
        row, anchor = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.uint64)
        for level, part, rest, shift, (_, patterns) in zip(excess, parts, rests, shifts, tables):
            counts = np.array([len(p) for p in patterns[level]])
            begins, flat = np.cumsum(counts) - counts, np.concatenate(patterns[level])
            n = counts[rest[row]]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            pattern = flat[np.repeat(begins[rest[row]], n) + nth]
            row, anchor = np.repeat(row, n), np.repeat(anchor, n)
            anchor |= (part[row] ^ pattern) << np.uint64(shift)
        rows.append(row)
        found.append(anchor)
        homes.append(np.full(len(row), not any(excess)))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(homes)


def _visits(distance: int, codes: Sequence[tuple[int, int, int]]):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).astype(np.int64)
            for first in range(0, len(values), 2000):
                part = values[first : first + 2000]
                row, anchor, home = anchors(part.view(np.uint64), distance, codes)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(part[row]), pa.array(home)], ["anchor", "fp", "home"])

    return visit


def near_fingerprints(fps: DataFrame, distance: int = 2, codes: Sequence[tuple[int, int, int]] = (GOLAY, GOLAY, HAMMING)) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in at most ``distance`` bits.

    With more codes an anchor has fewer fingerprints, but each visits more anchors.
    """
    spread = fps.select("fp").mapInArrow(_visits(distance, codes), "anchor long, fp long, home boolean")
    homes, guests = spread.filter("home").select("anchor", F.col("fp").alias("a")), spread.select("anchor", F.col("fp").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return homes.join(guests, "anchor").filter(near).select("a", "b")


def _with_roots(fps: DataFrame, distance: int) -> DataFrame:
    """``fps`` with ``root``, a fingerprint that stands for the group of ``fp``."""
    groups = connected_components(near_fingerprints(fps, distance))
    return fps.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that chains of similar fingerprints connect.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group.  Two fingerprints are
    linked if they differ in at most ``distance`` bits; equal ones always are,
    those of texts without words (null, empty) included.  A null id belongs to
    its text's group and names it only if the group has no other id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(ascii_lower(text_col), shingle).alias("fp")).checkpoint()
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    of = smallest_of_groups(_with_roots(smallest, distance), "root", "fp", "least").withColumnRenamed("least", "component_id")
    return rows.join(of, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def largest_of_groups(docs: DataFrame, key_col: str, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the largest id in each group of ``simhash_groups``, by its unique key.

    Of rows that repeat this id, the largest key decides.  Returns ``key_col``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.col(key_col).alias("key")).alias("last"), fingerprint(ascii_lower(text_col), shingle).alias("fp"))
    largest = rows.groupBy("fp").agg(F.max("last").alias("last")).checkpoint()
    return _with_roots(largest, distance).groupBy("root").agg(F.max("last").alias("last")).select(F.col("last.key").alias(key_col))
