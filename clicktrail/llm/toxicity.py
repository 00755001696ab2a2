"""A toxicity score learned from confirmed toxic texts and unlabelled ones.

Few texts are ever labelled, and those not marked as toxic may still be.  So the
classifiers learn from positive and unlabelled examples (Kiryo, Niu, du Plessis
and Sugiyama, 2017): the risk of unlabelled texts, taken as clean, is corrected
by the share of toxic ones among them, and whenever the estimate for the clean
part falls below zero, the step goes the other way.

A text is described by how often its words begin in certain ways, relative to
its length.  Which beginnings count is decided on the same sample.  Several
classifiers are trained side by side, each on unlabelled texts of its own, and
their scores are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import TO_LOWER, text_slices
from clicktrail.session import new_work_dir

#: Lengths in bytes of the beginnings; a word's end is one more byte, so short words count in full as well.
PREFIXES = range(3, 9)
_LETTER = np.zeros(256, np.uint8)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_LETTER[128:] = 1
_LOWER = np.frombuffer(TO_LOWER, np.uint8)


def _mask(length: int) -> np.uint64:
    return np.uint64(2 ** (8 * length) - 1)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First eight bytes of each word and its end, as one number, and the word's row."""
    data = _LOWER[data]
    letter = np.zeros(len(data) + 1, bool)
    letter[1:] = _LETTER[data]
    first = letter[1:] & ~letter[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = letter[heads + 1]
    starts = np.flatnonzero(first)
    row = np.searchsorted(offsets, starts, side="right") - 1
    padded = np.concatenate([data, np.full(8, 32, np.uint8)])
    codes, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for n in range(8):
        byte = padded[starts + n]
        letter_here = (_LETTER[byte] == 1) & (starts + n < offsets[row + 1])
        codes |= np.where(inside, np.where(letter_here, byte, 32), 0).astype(np.uint64) << np.uint64(8 * n)
        inside &= letter_here
    return codes, row


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and unlabelled texts each beginning of a word occurs."""
    for batch in batches:
        toxic, done = batch["toxic"].to_numpy(zero_copy_only=False), 0
        for data, offsets in text_slices(batch["text"]):
            codes, row = _word_starts(data, offsets)
            marked = toxic[done : done + len(offsets) - 1]
            done += len(offsets) - 1
            rows = max(len(marked), 1)
            place, distinct = pd.factorize(np.concatenate([codes & _mask(n) for n in PREFIXES]))
            once = pd.unique(place * rows + np.tile(row, len(PREFIXES)))
            counts = [pa.array(np.bincount(once[which] // rows, minlength=len(distinct))) for which in (marked[once % rows], ~marked[once % rows])]
            yield pa.record_batch([pa.array(distinct.view(np.int64)), *counts], ["code", "toxic", "others"])


def text_rates(texts: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """For each text, the words per hundred that begin with each of the ``chosen`` (rising) codes, 3 at most."""
    may = np.zeros(1 << 16, bool)
    may[(chosen & np.uint64(0xFFFF)).astype(np.int64)] = True
    parts = [np.zeros((0, len(chosen)))]
    for data, offsets in text_slices(texts):
        codes, row = _word_starts(data, offsets)
        rows = len(offsets) - 1
        words = np.bincount(row, minlength=rows)
        found = may[(codes & np.uint64(0xFFFF)).astype(np.int64)]
        codes, row = codes[found], row[found]
        counts = np.zeros(rows * len(chosen))
        for n in PREFIXES:
            own = codes & _mask(n)
            own, at = (own[codes > _mask(n - 1)], row[codes > _mask(n - 1)])  # shorter words were counted in full
            place = np.minimum(np.searchsorted(chosen, own), len(chosen) - 1)
            hit = chosen[place] == own
            counts += np.bincount(at[hit] * len(chosen) + place[hit], minlength=len(counts))
        parts.append(np.minimum(100 * counts.reshape(rows, -1) / np.maximum(words, 20)[:, None], 3))
    return np.concatenate(parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_nonnegative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, batch: int = 256, rate: float = 0.05, decay: float = 1e-4, seed: int = 0) -> np.ndarray:
    """Weights, the constant last, of a logistic classifier with the lowest non-negative risk.

    ``prior`` is the share of toxic rows among the unlabelled.  Steps follow Adam.
    """
    rng = np.random.default_rng(seed)
    toxic, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = toxic[rng.integers(len(toxic), size=batch)], unlabelled[rng.integers(len(unlabelled), size=2 * batch)]
        sp, su = _sigmoid(p @ weights), _sigmoid(u @ weights)
        clean_risk = -np.log1p(-su).mean() + prior * np.log1p(-sp).mean()
        clean = su @ u / len(u) - prior * (sp @ p) / len(p)
        slope = prior * ((sp - 1) @ p) / len(p) + clean if clean_risk >= 0 else -clean
        slope = slope + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _train(rows: DataFrame, chosen: np.ndarray, prior: float, members: int) -> np.ndarray:
    """Weights of each classifier, trained in tasks of their own on a part of the sample."""

    def fit(key: tuple, group: pa.Table) -> pa.Table:
        toxic = group["toxic"].to_numpy()
        rates = text_rates(group["text"].combine_chunks(), chosen)
        weights = fit_nonnegative(rates[toxic], rates[~toxic], prior, seed=key[0].as_py()) if toxic.any() and not toxic.all() else np.zeros(0)
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float64()))})

    every = F.sequence(F.lit(0), F.lit(members - 1))
    own = F.when(F.col("toxic"), every).otherwise(F.array(F.pmod("draw", F.lit(members)).cast("int")))
    fitted = rows.select("toxic", "text", F.explode(own).alias("member")).groupBy("member").applyInArrow(fit, "weights array<double>")
    return np.array([r[0] for r in fitted.collect() if r[0]])  # a short row for each classifier


def score_toxicity(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3, most_toxic: int = 4000, most_unlabelled: int = 16000, members: int = 4, features: int = 1000,
                   certainty: float = 5.0, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Score every text from 0 (clean) to 1 (toxic): ``doc_id, score, predicted``.

    ``labels`` has ``doc_id, toxic``.  The classifiers learn from a sample: at
    most ``most_toxic`` texts labelled 1, and at most ``most_unlabelled`` others
    taken regardless of labels.  The share of toxic texts is that of the labels.
    Beginnings of words count if they are ``certainty`` standard deviations more
    frequent in toxic texts, at most ``features`` of them.  ``predicted`` is 1
    from a score of ``cutoff`` on.

    Null and empty texts are scored as texts without telling words.  Rows that
    repeat an id are scored each.  Without any toxic label all scores are 0;
    labels that are null don't count.  The columns ``carried`` come last.
    """
    spark = docs.sparkSession
    known = labels.filter("toxic is not null").select(F.col("doc_id").alias("id"), "toxic")
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0

    draw = F.xxhash64(F.lit(13), "id").alias("draw")
    ids = docs.select(F.col(id_col).alias("id")).filter("id is not null").distinct()
    first = lambda rows, most: rows.select("id", draw).orderBy("draw", "id").limit(most)
    toxic = first(ids.join(known.filter("toxic = 1"), "id", "left_semi"), most_toxic)
    sample = toxic.withColumn("toxic", F.lit(True)).unionByName(first(ids, most_unlabelled).withColumn("toxic", F.lit(False)))
    path = os.path.join(new_work_dir(spark, "toxicity"), "sample")  # its ids, most_toxic + most_unlabelled at most, are broadcast
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a small table, but much work
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").repartition(spread, "draw").write.parquet(path)
    sample = spark.read.schema("id long, text string, draw long, toxic boolean").parquet(path)

    n = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    weights, chosen = np.zeros((0, 1)), np.zeros(0, np.uint64)
    if n.get(True) and n.get(False):
        seen = sample.select("toxic", "text").mapInArrow(_beginnings, "code long, toxic long, others long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
        usual = (F.col("others") + 0.5) / (n[False] + 1)
        excess = (F.col("toxic") / n[True] - usual) / F.sqrt(usual * (1 - usual) / n[True])
        best = seen.filter("toxic >= 3").withColumn("excess", excess).filter(F.col("excess") >= certainty).orderBy(F.desc("excess"), "code").limit(features)
        chosen = np.sort(np.array([r.code for r in best.collect()], np.int64).view(np.uint64))
        weights = _train(sample, chosen, share, members) if len(chosen) else weights

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not len(weights):
                yield pa.array(np.full(len(texts), share))
                continue
            yield pa.array(_sigmoid(text_rates(texts, chosen) @ weights[:, :-1].T + weights[:, -1]).mean(axis=1))

    scored = docs.select(F.col(id_col).alias("doc_id"), score.asNondeterministic()(text_col).alias("score"), *carried)
    return scored.select("doc_id", "score", (F.col("score") >= cutoff).cast("int").alias("predicted"), *carried)
