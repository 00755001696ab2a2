"""Exact duplicates by sorting whole texts.

Sampled splitters deal the texts out to ranges, an external sort inside each
range places equal texts next to each other, and each text is compared in
full with its neighbour.  Ranges are also cut inside a large group of equal
texts, so no group has to fit in one task; the few groups that reach the edge
of a range are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import ascii_lower
from clicktrail.session import ensure_checkpoint_dir

_SORTED = "doc_id long, text_sha256 string, run long, keep_id long, group_size long, first boolean, edge boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted range with the run of equal texts that each belongs to.

    A run's first row is the one to keep.  Of a run that is still open only
    ids and digests are held, never texts.
    """
    number = TaskContext.get().partitionId() << 33
    last, held_ids, held_digests, opening = None, [], [], True

    def finished(ids: list, digests: list, lengths: np.ndarray, first_run: int, closing: bool) -> pa.RecordBatch:
        ids, digests = pa.concat_arrays(ids), pa.concat_arrays(digests)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        of = np.repeat(np.arange(len(lengths)), lengths)
        first = np.zeros(len(ids), bool)
        first[starts] = True
        edge = np.zeros(len(lengths), bool)
        edge[0], edge[-1] = opening, edge[-1] or closing or (opening and len(lengths) == 1)
        columns = [ids, digests, pa.array(first_run + of), ids.take(pa.array(starts[of])), pa.array(lengths[of]), pa.array(first), pa.array(edge[of])]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_sha256", "run", "keep_id", "group_size", "first", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, texts = batch.column(0), batch.column(1), batch.column(2)
        new = np.ones(len(texts), bool)
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or last != texts[0].as_py()
        last = texts[-1].as_py()
        begins = np.flatnonzero(new)
        if not len(begins):
            held_ids.append(ids)
            held_digests.append(digests)
            continue
        cut = int(begins[-1])
        held = sum(map(len, held_ids))
        if held + cut:
            bounds = np.unique(np.concatenate([[0], begins + held]))
            yield finished([*held_ids, ids[:cut]], [*held_digests, digests[:cut]], np.diff(bounds), number, False)
            number, opening = number + len(bounds) - 1, False
        held_ids, held_digests = [ids[cut:]], [digests[cut:]]
    if held_ids:
        yield finished(held_ids, held_digests, np.array([sum(map(len, held_ids))]), number, True)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``smallest``
    or ``largest`` id of the group), ``group_size``, ``kept`` (true for one
    row of each group) and ``text_sha256`` of the lower-cased text.  A null
    text counts as empty.  Of rows that repeat an id and a text one is kept;
    a null id is kept only where a group has no other.  Other columns are
    not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), ascii_lower(text_col).alias("text"))
    rows = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    best = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    # Splitters hold the start of a text and its digest, so they stay small however long texts are.
    order = [F.substring("text", 1, 16), F.col("text_sha256"), best]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = ranged.mapInArrow(_runs, _SORTED).checkpoint()
    # At most two runs of a range reach its edge, so this table has two rows per partition at most.
    rank = F.struct(F.col("keep_id").isNotNull(), (-F.col("keep_id") if keep == "smallest" else F.col("keep_id")), "run")
    edges = runs.filter("edge and first").groupBy("text_sha256").agg(
        F.max_by("keep_id", rank).alias("all_keep"), F.max_by("run", rank).alias("keep_run"), F.sum("group_size").alias("all_size")
    )
    joined = runs.join(F.broadcast(edges.withColumn("edge", F.lit(True))), ["text_sha256", "edge"], "left")
    return joined.select(
        "doc_id",
        F.when(F.col("keep_run").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("first") & (F.coalesce("keep_run", "run") == F.col("run"))).alias("kept"),
        "text_sha256",
    )
