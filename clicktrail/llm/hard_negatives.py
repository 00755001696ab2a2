"""Hard negatives: vectors of other labels that score almost as high as a true match.

Vectors are dealt to pages by label and first coordinate, and every page packs
its own into an R-tree with the sort-tile-recursive rule (Leutenegger, Lopez and
Edgington, 1997).  The bounding box of a leaf limits each product of
coordinates, so their sum limits the scores found inside.  A search opens the
most promising leaf first and leaves out those that can't reach the wanted
window of scores or lie strictly below the last place of its list so far.
Anchors meet the pages in blocks, and the lists of all pages are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import ensure_checkpoint_dir

#: Most vectors of a page, and most queries that meet a page in one task.
PAGE_ROWS = 1 << 16
_LEAF_ROWS = 512
_QUERIES_AT_ONCE = 4096
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_EXACT = 2.0**53  # whole numbers up to here have an exact double


def _codes(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Whole-number coordinates, a row per vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    codes = np.zeros((len(lengths), lengths.max(initial=0)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    codes[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(scale * values)
    return codes


def _tiles(rows: np.ndarray, keys: list[np.ndarray], leaf: int) -> Iterator[np.ndarray]:
    """Leaves of at most ``leaf`` rows: sort by the first key, cut into slabs, go on in each with the next key."""
    leaves = -(-len(rows) // leaf)
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    size = leaf if len(keys) == 1 else leaf * -(-leaves // int(np.ceil(leaves ** (1 / len(keys)))))
    for start in range(0, len(rows), size):
        slab = rows[start : start + size]
        if len(slab) <= leaf:
            yield slab
        else:
            yield from _tiles(slab, keys[1:], leaf)


class PackedTree:
    """Vectors of one page in leaves with bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, leaf: int = _LEAF_ROWS):
        widest = np.argsort(-np.ptp(codes, axis=0), kind="stable")[: int(np.ceil(np.log2(max(len(ids) / leaf, 1))))]
        leaves = list(_tiles(np.arange(len(ids)), [labels, *codes.T[widest]], leaf))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.codes = ids[order], labels[order], codes[order]
        self.bounds = np.cumsum([0, *map(len, leaves)])
        starts = self.bounds[:-1]
        self.low, self.high = (f.reduceat(self.codes, starts, axis=0) for f in (np.minimum, np.maximum))
        self.first_label, self.last_label = (f.reduceat(self.labels, starts) for f in (np.minimum, np.maximum))

    def search(self, own: np.ndarray, labels: np.ndarray, codes: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows for each query, among those of its label (``same``) or of the others.

        A row counts if its score is in ``[low, high]`` and its id isn't the
        query's ``own``.  Higher scores come first, then smaller ids.  Returns
        query numbers, ids and scores.
        """
        width = max(codes.shape[1], self.codes.shape[1])
        pad = lambda table: np.pad(table, ((0, 0), (0, width - table.shape[1])))
        wanted, mine = pad(codes), pad(self.codes)
        exact = width * np.abs(wanted).max(initial=0) * np.abs(mine).max(initial=0) < _EXACT
        label = labels[:, None]
        fits = (self.first_label <= label) & (label <= self.last_label) if same else (self.first_label != label) | (self.last_label != label)
        most = np.broadcast_to(high.astype(float)[:, None], fits.shape)
        if exact:  # each coordinate's product lies between those with the box's two sides
            up, down, top, bottom = np.maximum(wanted, 0), np.minimum(wanted, 0), pad(self.high).T, pad(self.low).T
            most = np.minimum(up @ top + down @ bottom, most)
            fits &= (most >= low[:, None]) & (up @ bottom + down @ top <= high[:, None])
        else:  # coordinates beyond a double's whole numbers: open every leaf, multiply with Python's integers
            wanted, mine = (np.vectorize(int, otypes=[object])(table) if table.size else table.astype(object) for table in (wanted, mine))
        most = np.where(fits, most, -np.inf)
        queue = np.argsort(-most, axis=1, kind="stable")

        best = [np.zeros(0, np.int64)] * 3  # query, score, id
        bar = low.copy()  # a score below can't enter the query's list
        for turn in range(queue.shape[1]):
            leaf = queue[:, turn]
            promise = most[np.arange(len(leaf)), leaf]
            waiting = np.flatnonzero((promise >= bar) & (promise > -np.inf))
            if not len(waiting):
                break
            parts = [best]
            for number in np.unique(leaf[waiting]):
                query, rows = waiting[leaf[waiting] == number], slice(self.bounds[number], self.bounds[number + 1])
                scores = wanted[query] @ mine[rows].T
                if not exact:
                    scores = np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64)
                good = (scores >= bar[query, None].astype(scores.dtype)) & (scores <= high[query, None].astype(scores.dtype))
                good &= ((self.labels[rows] == labels[query, None]) == same) & (self.ids[rows] != own[query, None])
                at, row = np.nonzero(good)
                parts.append([query[at], scores[at, row].astype(np.int64), self.ids[rows][row]])
            query, score, found = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((found, ~score, query))  # ~ turns the order of whole numbers around
            query, score, found = query[order], score[order], found[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            bar[query[place == k - 1]] = score[place == k - 1]
            best = [x[place < k] for x in (query, score, found)]
        return best[0], best[2], best[1]


def _matches(queries: DataFrame, pages: DataFrame, blocks: int, scale: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best vectors for each query: ``anchor_id, positive_id, rank, found, score``.

    ``queries`` has ``anchor_id, positive_id, label, vector, low, high`` and the
    ``page`` to search; of a query's rows, one for each page, the lists are merged.
    """

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "found", "score"]
        parts = [[np.zeros(0, np.int64)] * 4]
        if len(asked) and len(held):
            column = lambda table, name: table[name].to_numpy().astype(np.int64)
            tree = PackedTree(column(held, "id"), column(held, "label"), _codes(held["vector"], scale))
            for start in range(0, len(asked), _QUERIES_AT_ONCE):
                some = asked.slice(start, _QUERIES_AT_ONCE)
                anchor, positive, label, low, high = (column(some, name) for name in ("anchor_id", "positive_id", "label", "low", "high"))
                query, found, score = tree.search(anchor, label, _codes(some["vector"], scale), low, high, same, k)
                parts.append([anchor[query], positive[query], found, score])
        return pa.table([np.concatenate(x) for x in zip(*parts)], names=names)

    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)).alias("block")
    own = [F.col(name).alias(name) for name in pages.columns]  # or Spark would take them for the queries' columns
    held = pages.select(*own, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
    lists = queries.select("*", block).groupBy("page", "block").cogroup(held.groupBy("page", "block"))
    found = lists.applyInArrow(search, "anchor_id long, positive_id long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Negatives for training pairs of each anchor and its closest vectors of the same label.

    A score is the inner product of two vectors whose coordinates are the whole
    numbers ``floor(scale * x)``.  Each row that ``is_anchor`` picks gets its
    ``positives`` best other rows of its label, and for each of them the
    ``negatives`` best rows of other labels that score from ``window[0]`` to
    ``window[1]`` percent of the positive.  Ties go to smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows take no part if id, label or vector is null, or a
    coordinate is null or not finite.  Shorter vectors count as ending in
    zeros.  Where rows repeat an id, each can be found, none by an anchor with
    that id, and the anchor is the one with the smallest label, then vector.
    Scores beyond a long are held at its limits.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < F.lit(float("inf"))))
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = vectors.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchor)

    n_rows = vectors.count()
    n_pages = max(-(-n_rows // PAGE_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))  # work for every core
    pages = rows.repartitionByRange(n_pages, "label", F.get("vector", F.lit(0)), "id").withColumn("page", F.spark_partition_id()).checkpoint()
    anchors = pages.filter("is_anchor").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = anchors.select("anchor_id", "own.*").checkpoint()
    n_anchors = anchors.count()
    pages = pages.drop("is_anchor")

    # A page is asked for positives only if it holds the anchor's label.
    where = pages.select("label", "page").distinct()
    every = [F.lit(0).cast("long").alias("positive_id"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")]
    close = _matches(anchors.select("*", *every).join(where, "label"), pages, -(-n_anchors // PAGE_ROWS) or 1, scale, True, positives)
    pairs = close.select("anchor_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).distinct().checkpoint()

    score, (least, most) = F.col("positive_score").cast("decimal(20,0)"), window
    low, high = F.ceil(score * least / 100).cast("long").alias("low"), F.floor(score * most / 100).cast("long").alias("high")
    asked = pairs.select("anchor_id", "positive_id", low, high).filter("low <= high").join(anchors, "anchor_id")
    asked = asked.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages.agg(F.coalesce(F.max("page"), F.lit(0))).first()[0]))))
    found = _matches(asked, pages, -(-n_anchors * positives // PAGE_ROWS) or 1, scale, False, negatives)
    return found.join(pairs, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
