"""A training mix that takes words from each source in proportion to target weights.

The texts of a source are packed end to end and cut into blocks of a fixed
number of words.  Each source gets as many slots in the mix as its target
asks for, and a multinomial draw deals them to the output shards: a shard's
share of a source is random while the source's total stays exact.  A source's
slots run through a pseudorandom permutation of its block numbers, again and
again if it has more slots than blocks, and slots meet blocks in a join by
number.  Nothing depends on the order or partitions of the input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.buffers import mix64, text_slices, word_bounds

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_ROWS = 10_000
_SLOT_CHUNK = 100_000


def _key(source: str) -> Column:
    """A key for joins by source: never null, and empty only for a null source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source: ``source, source_size``.  In code point
    order, null last, sources take ``weights`` in turn.  Together they get
    ``share`` times all words; no target exceeds ``most`` times its source,
    and what that frees goes to the others by weight.
    """
    if share > most:
        raise ValueError("the share can't exceed the most that each source may give")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # a row per source
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(listed, (place - 1) % len(weights) + 1)).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in this order as the common level (words per unit of weight) rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    open_ = ranked.withColumn("level", level).withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    first = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return open_.select("source", "source_size", F.coalesce(first * F.col("weight"), F.col("cap")).alias("target"))


def _permuted(index: str | Column, size: str | Column, seed: int) -> Column:
    """Place of ``index`` in a pseudorandom permutation of the numbers below ``size``."""

    @F.arrow_udf("long")
    def permute(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for indices, sizes in batches:
            at, size = (np.asarray(x).astype(np.uint64) for x in (indices, sizes))
            half = np.uint64(1) + np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
            low = (np.uint64(1) << half) - np.uint64(1)
            todo = np.arange(len(at))
            while len(todo):  # a Feistel network permutes a power of four; walk on until back below size
                left, right, mask = at[todo] >> half[todo], at[todo] & low[todo], low[todo]
                for turn in range(4):
                    keyed = mix64(right + (size[todo] << np.uint64(20)) + np.uint64(seed * 8 + turn))
                    left, right = right, left ^ (keyed & mask)
                at[todo] = left << half[todo] | right
                todo = todo[at[todo] >= size[todo]]
            yield pa.array(at.astype(np.int64))

    return permute.asNondeterministic()(index, size)


def shard_counts(key: str | Column, n_slots: str | Column, shards: int, seed: int) -> Column:
    """How many of a source's slots each shard gets: a multinomial draw that depends on the source's key and the seed only."""

    @F.arrow_udf("array<long>")
    def draw(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, totals in batches:
            rows = zip(keys.to_pylist(), totals.to_pylist())
            drawn = [np.random.default_rng([seed, k % 2**64]).multinomial(n, np.full(shards, 1 / shards)).tolist() for k, n in rows]
            yield pa.array(drawn, pa.list_(pa.int64()))

    return draw.asNondeterministic()(F.xxhash64(key), n_slots)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, block: int = 128, shards: int = 64, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", carried: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Choose which words of ``docs`` go into the mix.

    Returns two tables.  ``rows`` has one row per input row: ``doc_id, size``
    (words), ``source, source_size, target, place``.  ``pieces`` has one row
    per piece of a text in a slot of the mix: ``source, place, doc_id, shard,
    slot, first`` (word) and ``n_words``.  ``source`` and ``place`` together
    name an input row.  Texts that are null or without words have no pieces;
    a null source is a source of its own.  The columns ``carried`` of ``docs``
    come last in ``pieces``; others are not read.
    """
    order = [F.xxhash64(F.lit(seed), "doc_id", *carried), *map(F.col, ("doc_id", "size", *carried))]
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    key = _key(source_col)
    sized = docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), words.alias("size"), *carried).checkpoint()
    counted = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / _BUCKET_ROWS).alias("n_buckets"))
    source = F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("source")
    targets = source_targets(counted.select(source, "source_size"), weights, share, most)
    targets = targets.withColumn("key", _key("source"))

    # Running totals in two steps, so that no task has to hold a whole source: over buckets, then within each.
    dealt = sized.join(counted.select("key", "n_buckets"), "key").withColumn("bucket", F.pmod(order[0], "n_buckets")).drop("n_buckets")
    dealt = dealt.repartition("key", "bucket")  # or a join by source would leave each source in one task
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = dealt.groupBy("key", "bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    buckets = buckets.select("key", "bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("words", "n")])
    within = Window.partitionBy("key", "bucket").orderBy(*order)
    begin = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("nth", F.row_number().over(within)).withColumn("begin", begin).join(buckets, ["key", "bucket"])
    placed = placed.select("key", "doc_id", "size", (F.col("nth") + F.col("n_before")).alias("place"), (F.col("begin") + F.col("words_before")).alias("begin"), *carried).checkpoint()

    end = F.col("begin") + F.col("size")
    cut = placed.filter("size > 0").withColumn("number", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))))
    first, last = F.greatest("begin", F.col("number") * block), F.least(end, (F.col("number") + 1) * block)
    blocks = cut.select("key", "number", "place", "doc_id", (first - F.col("begin")).alias("first"), (last - first).alias("n_words"), *carried)

    sizes = targets.filter("source_size > 0").withColumn("n_blocks", F.ceil(F.col("source_size") / block))
    sizes = sizes.select("key", "n_blocks", F.round(F.col("n_blocks") * F.col("target") / F.col("source_size")).cast("long").alias("n_slots"))
    counts = sizes.filter("n_slots > 0").withColumn("counts", shard_counts("key", "n_slots", shards, seed))
    dealt_out = counts.select("key", "n_blocks", "counts", F.posexplode("counts").alias("shard", "count")).filter("count > 0")
    begin = F.aggregate(F.slice("counts", 1, F.col("shard")), F.lit(0).cast("long"), lambda total, n: total + n)
    ranges = dealt_out.select("key", "n_blocks", "shard", begin.alias("begin"), (begin + F.col("count")).alias("end"))
    # A few rows that grow into all slots: spread them by number, since they look too small to Spark to be worth it.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.explode(F.sequence("begin", F.col("end") - 1, F.lit(_SLOT_CHUNK).cast("long")))
    chunks = ranges.withColumn("start", chunk).repartition(spread, "key", "start")
    slots = chunks.withColumn("slot", F.explode(F.sequence("start", F.least(F.col("start") + _SLOT_CHUNK, "end") - 1)))
    slots = slots.select("key", "slot", "shard", _permuted(F.col("slot") % F.col("n_blocks"), "n_blocks", seed).alias("number"))
    pieces = blocks.hint("merge").join(slots, ["key", "number"]).select(source, "place", "doc_id", "shard", "slot", "first", "n_words", *carried)
    return placed.join(targets, "key").select("doc_id", "size", "source", "source_size", "target", "place"), pieces


def taken_words(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``rows`` with the words that the mix takes from each, repeats counted, as ``taken``,
    and the ``shards`` they go to, in order."""
    found = [F.sum("n_words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards")]
    taken = pieces.groupBy(_key("source").alias("key"), "place").agg(*found)
    keyed = rows.withColumn("key", _key("source")).join(taken, ["key", "place"], "left")
    return keyed.select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixed_texts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of the mix: a row with the columns of ``docs`` for each piece, shard by shard.

    A piece runs up to the first word of the next, so pieces hold the white
    space behind their words.  Texts are found by ``id_col``, the same column of
    both tables, which must be unique among the rows with words; rows where it
    is null give no text.
    """

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            row, result = 0, []
            lists = lists.to_pylist()
            for data, offsets in text_slices(texts):
                starts, _ = word_bounds(data, offsets)
                words = np.searchsorted(starts, offsets)
                for i in range(len(offsets) - 1):
                    own = np.append(starts[words[i] : words[i + 1]], offsets[i + 1])
                    own[0] = offsets[i]
                    ends = len(own) - 1
                    result.append([data[own[min(p["first"], ends)] : own[min(p["first"] + p["n_words"], ends)]].tobytes() for p in lists[row]])
                    row += 1
            yield pa.array(result, pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    wanted = pieces.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "first", "n_words"))).alias("pieces"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("row")).join(wanted, "id")
    cuts = F.arrays_zip(F.col("pieces.shard").alias("shard"), cut.asNondeterministic()(F.col("row")[text_col], F.col("pieces")).alias("text"))
    texts = rows.select("row", F.inline(cuts).alias("shard", "text")).hint("rebalance", "shard")  # splits shards too large for a task
    return texts.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
