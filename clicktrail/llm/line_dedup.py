"""Removal of lines that many documents share.

Each document's distinct line keys are exploded and hashed, the documents of
each hash are counted, and a document that holds common lines is put together
again without them, in the order of its lines.  Only ids and hashes are
shuffled for the count; texts move once, to meet their lists of lines to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import TO_LOWER, WHITE
from clicktrail.llm.components import PARTS, part_of


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """MD5 of a line's key, or None for a key of under ``min_chars`` code points."""
    key = line.strip(WHITE).translate(TO_LOWER)
    if len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.md5(key, usedforsecurity=False).digest()


def _line_digests(min_chars: int):
    @F.arrow_udf("array<binary>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Digests of the distinct line keys of each text."""
        for texts in batches:
            rows = [{_digest(line, min_chars) for line in (text or b"").split(b"\n")} - {None} for text in texts.cast(pa.binary()).to_pylist()]
            yield pa.array([sorted(row) for row in rows], pa.list_(pa.binary()))

    return digests.asNondeterministic()


def _without_lines(min_chars: int):
    @F.arrow_udf("struct<text:string,n_dropped:long>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Texts without the lines whose keys have the given digests; null where there are none."""
        for texts, drops in batches:
            kept, dropped = [], []
            for text, drop in zip(texts.cast(pa.binary()).to_pylist(), drops.to_pylist()):
                lines, drop = (text or b"").split(b"\n"), set(drop or ())
                stay = [line for line in lines if _digest(line, min_chars) not in drop] if drop else lines
                kept.append(b"\n".join(stay) if drop else None)
                dropped.append(len(lines) - len(stay))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], names=["text", "n_dropped"])

    return without.asNondeterministic()


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and without the case
    of A-Z; keys under ``min_chars`` code points always stay.  The document
    with the largest id that holds a common line keeps all its copies.

    Returns the columns of ``docs`` with the new text, then ``n_lines``
    (before) and ``n_dropped``, which replace columns of those names.  A null
    text is one empty line and comes back empty.  Rows that repeat an id count
    as one document.  Rows without an id aren't counted and stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(_line_digests(min_chars)(text_col)).alias("line"))
    held = held.select("id", "line", part_of("id"))
    common = held.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last")).filter(F.col("n") >= min_docs)
    # A very common line is in many documents: each part of them meets a copy of the line's row.
    common = common.select("line", "last", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    drops = held.join(common, ["line", "part"]).filter("id < last").groupBy("id").agg(F.collect_set("line").alias("drop"))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*rest).alias("row"), text.alias("text"))
    rows = rows.join(drops, "id", "left")
    changed = _without_lines(min_chars)(F.when(F.col("drop").isNotNull(), F.col("text")), F.col("drop"))
    rows = rows.select("row", "text", changed.alias("new"))
    columns = [F.coalesce("new.text", "text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in rest]
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return rows.select(*columns, n_lines.cast("long").alias("n_lines"), F.col("new.n_dropped").alias("n_dropped"))
