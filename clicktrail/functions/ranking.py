"""Ranking helpers: global top-k, per-group top-k, paging and global row numbers.

None of these puts an unbounded set of rows into one task:

* :func:`top_n` sorts with ``TakeOrderedAndProject`` (each task keeps its
  own best ``n``) and only numbers the ``n`` survivors.
* :func:`top_n_per_group` filters ``row_number() <= n``; Catalyst turns that
  into a partial ``WindowGroupLimit`` before the shuffle, so a group holding
  a third of all rows still ships at most ``n`` rows per map task.
* :func:`global_rank` numbers an unlimited ordered result with a range
  shuffle and per-partition offsets instead of a window without partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the record number within its
# partition in the low 33 bits and the partition index above them.
_ROW_BITS = 33


def require_positive(n: int, name: str = "n") -> int:
    """Reject leaderboard sizes below 1."""
    if n is None or int(n) < 1:
        raise ValueError(f"{name} must be at least 1, got {n!r}")
    return int(n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` (int)."""
    n = require_positive(n)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group in ``order`` with a 1-based rank."""
    n = require_positive(n)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= n)


def page(df: DataFrame, order: Sequence[Column], page_index: int, size: int, rank_col: str = "rank") -> DataFrame:
    """Rows ``page*size+1 .. page*size+size`` of ``order``, ranked from 1.

    Uses ``offset``/``limit`` on a sort, which plans as a bounded top-k: each
    task keeps ``(page+1)*size`` rows.  Deep pages cost accordingly.
    """
    if page_index < 0:
        raise ValueError("page must be zero or more")
    size = require_positive(size, "size")
    start = page_index * size
    rows = df.orderBy(*order).offset(start).limit(size)
    return rows.withColumn(
        rank_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long")
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` in ``order`` from 1, without a single-task window.

    The rows are range-partitioned and sorted on ``order``; each row's rank
    is the number of rows in earlier partitions plus its place in its own
    partition.  Partition sizes form a table with one row per partition,
    which is small by construction and broadcast.

    The sorted, tagged rows are checkpointed to the session's checkpoint
    folder (eagerly: this runs a job) so that the sizes and the rows come
    from one materialised layout, whatever adaptive execution decides, and
    a lost executor does not force the sort to be redone.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    tagged = (
        sorted_rows.withColumn("_rid", rid)
        .withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
        .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    ranked = tagged.join(F.broadcast(starts), "_part").withColumn(
        rank_col, (F.col("_start") + F.col("_pos") + 1).cast("long")
    )
    return ranked.drop("_rid", "_part", "_pos", "_start")
