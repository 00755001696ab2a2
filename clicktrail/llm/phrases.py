"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting (Brin, Motwani, Ullman and Tsur,
1997).  The texts are dealt to a few shards, which are scanned in turn, again and
again.  Words are counted from the first scan on.  A longer phrase joins in as
soon as the phrases without its last and without its first word have both
reached the threshold, and is counted until the scans have come round to where
it began, so that every count covers all texts.  Lengths are counted side by
side: few scans are needed beyond those for the words alone.

Which phrases have reached the threshold, and after which scan, is told to the
tasks in a table of fixed size with a slot for each hash.  Phrases that share a
slot only make others join early; no count changes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.buffers import SPACE, binary_array, distinct_parts, mix64, text_slices, word_bounds
from clicktrail.session import new_work_dir

_SLOT_BITS = 24
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 255
#: Lower case for A-Z, a space for tabs, and a line feed for all that ends a piece of text.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _plain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in lower case, with one space between words and line feeds between pieces, and their words counted."""
    for batch in batches:
        row = 0
        for data, offsets in text_slices(batch["text"]):
            data = _PLAIN[data]
            starts, _ = word_bounds(data, offsets)
            double = np.zeros(len(data), bool)
            double[1:] = SPACE[data[1:]] & SPACE[data[:-1]] & (data[1:] == 32)
            kept = np.concatenate([[0], np.cumsum(~double)])
            texts = binary_array(data[~double], kept[offsets]).cast(pa.large_string()).cast(pa.string())
            words = np.diff(np.searchsorted(starts, offsets))
            yield pa.record_batch([batch["shard"].slice(row, len(texts)), batch["lang"].slice(row, len(texts)), texts, pa.array(words)], ["shard", "lang", "text", "n_words"])
            row += len(texts)


def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _phrase_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Slots of phrases, as the scans find them from the hashes of their words."""
    for phrases in batches:
        hashes = [sum(_word_hash(w) * int(_STEP) ** n for n, w in enumerate(p.encode().split(b" "))) % 2**64 for p in phrases.to_pylist()]
        yield pa.array(_slots(np.array(hashes, np.uint64)))


def _count_slice(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, reached: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[tuple]:
    """Phrases to count in this scan: length, scan after which they joined, language, text, count."""
    starts, ends = word_bounds(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(data == 10), starts) + row
    word, own, bounds = distinct_parts(data[~SPACE[data]], np.concatenate([[0], np.cumsum(ends - starts)]))
    text = own.tobytes()
    hashed = np.array([_word_hash(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.uint64)[word] if len(word) else np.zeros(0, np.uint64)

    at = np.arange(len(starts))  # places whose phrase of the present length may be counted, now or in another scan
    hashes, joined = hashed, np.zeros(len(at), np.uint8)
    for length in range(1, longest + 1):
        if length > 1:
            since = np.full(len(starts) + 1, _NEVER, np.uint8)  # when the phrase one word shorter had reached the threshold, by place
            since[at] = np.maximum(joined, reached[_slots(hashes)])
            both = np.maximum(since[at], since[at + 1])
            last = np.minimum(at + length - 1, len(starts) - 1)
            on = (both != _NEVER) & (at + length <= len(starts)) & (piece[last] == piece[at])
            at, joined, last = at[on], both[on], last[on]
            hashes = hashes[on] + hashed[last] * _STEP ** np.uint64(length - 1)
        now = np.flatnonzero((joined < scan) & (scan <= joined.astype(np.int64) + shards))
        first, size = starts[at[now]], ends[at[now] + length - 1] - starts[at[now]]
        cuts = np.concatenate([[0], np.cumsum(size)])
        code, own, bounds = distinct_parts(data[np.repeat(first - cuts[:-1], size) + np.arange(cuts[-1])], cuts)
        _, place, count = np.unique(langs[row[at[now]]] * len(bounds) + code, return_index=True, return_counts=True)
        yield length, joined[now[place]], langs[row[at[now[place]]]], binary_array(own, bounds).take(pa.array(code[place])), count


def _scan(texts: DataFrame, told: Broadcast, scan: int, shards: int, longest: int) -> DataFrame:
    """Counts of all phrases that take part in this scan: ``lang, phrase, words, joined, f``.

    ``told`` has the slots whose phrases had reached the threshold, and after which scan.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.full(1 << _SLOT_BITS, _NEVER, np.uint8)
        slots, scans = told.value
        reached[slots] = scans
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch["text"]):
                langs = batch["lang"].slice(done, len(offsets) - 1).dictionary_encode()
                done += len(offsets) - 1
                for length, joined, lang, phrases, f in _count_slice(data, offsets, langs.indices.to_numpy().astype(np.int64), reached, scan, shards, longest):
                    texts = phrases.cast(pa.large_string()).cast(pa.string())
                    columns = [langs.dictionary.take(pa.array(lang)), texts, pa.array(np.full(len(f), length, np.int32)), pa.array(joined.astype(np.int32)), pa.array(f.astype(np.int64))]
                    yield pa.record_batch(columns, ["lang", "phrase", "words", "joined", "f"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, joined int, f long")


def frequent_phrases(docs: DataFrame, threshold: int, longest: int = 5, shards: int = 2, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``threshold`` times or more in a language.

    Returns ``lang, phrase, words, f`` and, for all languages, ``lang, n`` with
    the number of their words.
    """
    spark = docs.sparkSession
    if shards * longest >= _NEVER:
        raise ValueError("too many shards for the longest phrase")
    work = new_work_dir(spark, "phrases")
    rows = docs.select(F.floor(F.rand(0) * shards).cast("int").alias("shard"), F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    kept = os.path.join(work, "texts")
    schema = "shard int, lang string, text string, n_words long"
    rows.mapInArrow(_plain_texts, schema).write.partitionBy("shard").parquet(kept)
    texts = spark.read.schema(schema).parquet(kept)

    reached = np.full(1 << _SLOT_BITS, _NEVER, np.uint8)  # the scan after which a slot's phrase had reached the threshold
    slot = F.arrow_udf(_phrase_slots, "long")
    state, scan, last = None, 0, 0
    while scan < last + shards:
        scan += 1
        slots = np.flatnonzero(reached != _NEVER).astype(np.uint32)
        told = spark.sparkContext.broadcast((slots, reached[slots]))
        counts = _scan(texts.filter(F.col("shard") == (scan - 1) % shards), told, scan, shards, longest)
        counts = counts if state is None else counts.unionByName(state)
        counts = counts.groupBy("lang", "phrase", "words", "joined").agg(F.sum("f").alias("f"))
        # Phrases that have been all the way round below the threshold are done with.
        open_ = (F.col("f") >= threshold) | (F.col("joined") + shards > scan)
        path = os.path.join(work, f"scan-{scan}")
        counts.filter(open_).write.parquet(path)
        state = spark.read.schema("lang string, phrase string, words int, joined int, f long").parquet(path)
        told.destroy()

        new = state.filter((F.col("f") >= threshold) & (F.col("words") < longest)).select((slot("phrase") + 1).alias("slot"))  # Spark's bitmaps begin at 1
        new = new.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        for bucket, bits in new.collect():  # at most 2**_SLOT_BITS bits
            some = reached[(bucket - 1) * 2**15 : bucket * 2**15]
            fresh = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool) & (some == _NEVER)
            some[fresh] = scan
            last = scan if fresh.any() else last
    return state.filter(F.col("f") >= threshold).select("lang", "phrase", "words", "f"), texts.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, most: int = 2000, share: int = 100, shards: int = 2, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two to ``longest`` words in each language.

    Texts in lower case (A-Z) are cut at ``.,;:!?`` and line ends, then at
    spaces and tabs; phrases don't reach over a cut of the first kind.  A phrase
    found ``a`` times is cut in two, found ``l`` and ``r`` times; of all cuts the
    lowest ``floor(1000 * a * n / (l * r))`` is its score, with ``n`` words in
    the language.  A phrase is left out if a longer one with all its words has
    ``share`` percent of its count.  Higher scores come first, then higher
    counts, then phrases in byte order.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A null text has no
    words, and a null language is ``und``.  Repeated rows count each.
    """
    found, totals = frequent_phrases(docs, threshold, longest, shards, text_col, lang_col)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    long_ = found.filter("words > 1")
    cuts = long_.select("lang", "phrase", "words", F.col("f").alias("a"), cut)
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("words") - F.col("k")))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    big = lambda name: F.col(name).cast("decimal(18,0)")
    scored = cuts.join(totals, "lang").withColumn("top", F.lit(1000).cast("decimal(4,0)") * big("a") * big("n")).withColumn("under", big("l") * big("r"))
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("top div under").alias("score"), "k", "l", "r")).alias("low"))

    sides = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase")
    longer = found.filter("words > 2").select("lang", "f", sides).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "low.l", "low.r", "n", "low.score")
