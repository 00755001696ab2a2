"""Quality rules whose cutoffs limit how many good documents they reject.

Labelled documents decide the cutoffs, for each kind of documents (stratum) on
its own.  One rule after the other lowers its cutoff in fixed steps, and the
good labelled documents that the cutoffs meet on their way are counted, lost or
spared.  What is passed before the m-th of them is a tolerance region of m
statistically equivalent blocks (Tukey, 1947; Fraser, 1951): a binomial tail
tells how sure it is to hold less than the tolerated share of all good
documents, whatever their distribution.  So all rules together have the whole
share, and a rule that meets no good document leaves the others all they need.
Of the cutoffs passed, the one that best separates the labelled documents is
used, and a rule without any rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.buffers import SPACE, distinct_parts, per_row, text_slices, word_bounds
from clicktrail.session import ensure_checkpoint_dir

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: What each rule measures, from 0 (best) to 1, given a text's statistics.
RULES = {"symbols": ("n_symbols", "word_chars"), "repeated_lines": ("n_dup_lines", "n_words"), "repeated_words": ("n_repeat_words", "n_words")}
#: Candidate cutoffs are the multiples of 1 / STEPS below 1.
STEPS = 50


def _again(codes: np.ndarray) -> np.ndarray:
    """Whether each code was there before."""
    return pd.Series(codes).duplicated().to_numpy()


def slice_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The statistics named in STATS, for each UTF-8 text between ``offsets``."""
    at = np.arange(len(data))
    starts, ends = word_bounds(data, offsets)
    inside = ~SPACE[data]
    chars = at[inside & ((data & 0xC0) != 0x80)]
    symbols = at[_SYMBOL[data]]

    # Lines, as parts of the text without its line feeds.
    feeds = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets, feeds + 1]))
    begins = begins[begins <= len(data)]
    codes, _, distinct = distinct_parts(data[data != 10], begins - np.searchsorted(feeds, begins))
    worded = np.diff(np.searchsorted(starts, begins)) > 0
    row = np.searchsorted(offsets, begins[:-1], side="right") - 1
    line = begins[:-1][worded]
    same_line = _again((row * len(distinct) + codes)[worded])

    # Windows of three words that stay in one text, and those that come again.
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    word, _, distinct = distinct_parts(data[inside], lengths)
    repeated = np.zeros(len(word), bool)
    if len(word) > 2:
        row = np.searchsorted(offsets, starts, side="right") - 1
        pair = pd.factorize(word[:-1].astype(np.int64) * len(distinct) + word[1:])[0]
        three = pd.factorize(pair[:-1] * len(distinct) + word[2:])[0]
        window = pd.factorize(three * len(offsets) + row[2:])[0]
        own = row[2:] == row[:-2]
        often = own & (np.bincount(window[own], minlength=len(window))[window] > 1)
        for shift in range(3):
            repeated[shift : len(repeated) - 2 + shift] |= often
    count = lambda places: np.diff(np.searchsorted(places, offsets))
    return [count(starts), count(chars), count(symbols), per_row(same_line, line, offsets), per_row(repeated, starts, offsets)]


def text_stats(text: str | Column) -> Column:
    """Struct of the statistics in STATS for a text column; all are 0 for null."""

    @F.arrow_udf(f"struct<{','.join(f'{name}:long' for name in STATS)}>")
    def stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [slice_stats(data, offsets) for data, offsets in text_slices(texts)] or [[np.zeros(0, np.int64)] * len(STATS)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], names=list(STATS))

    return stats.asNondeterministic()(text)


def most_rejected(n: int, tolerated: float, level: float) -> int:
    """Largest k for which at most k of n good documents rejected certifies a rate below ``tolerated``; -1 if none does."""
    total, k = 0.0, -1
    while k + 1 <= n:
        i = k + 1
        log = math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(tolerated) + (n - i) * math.log1p(-tolerated)
        total += math.exp(log)
        if total > level:
            return k
        k = i
    return k


def choose_cutoff(good: Sequence[int], bad: Sequence[int], limit: int, cost: float) -> tuple[int | None, int]:
    """The step from which on a rule rejects, given labelled documents by step of the rule's measure.

    The cutoff is lowered until it meets the good document number ``limit``.
    Also returns how many it met.
    """
    best, chosen, lost = 0.0, None, 0
    for step in range(len(good) - 1, 0, -1):
        lost, caught = sum(good[step:]), sum(bad[step:])
        if lost >= limit:
            return chosen, limit
        if caught - cost * lost > best:
            best, chosen = caught - cost * lost, step
    return chosen, lost


def score_quality(docs: DataFrame, labels: DataFrame, strata: Sequence[str], tolerated: float = 0.02, level: float = 0.05, cost: float = 20.0,
                  min_words: int = 50, max_repeated: float = 0.5, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                  carried: Sequence[str] = ()) -> DataFrame:
    """Judge every document by base rules and by certified cutoffs.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad).  ``strata`` lists the
    values of ``stratum_col`` with cutoffs of their own; all others, null
    among them, share one more stratum.  In each, and up to ``level``
    probability of error overall, at most the share ``tolerated`` of good
    documents that pass the base rules is rejected.  A good document lost
    weighs as much as ``cost`` bad ones caught.

    Returns one row per input row: ``doc_id``, the statistics in STATS,
    ``base_failed`` (under ``min_words`` words, or more than ``max_repeated``
    of them in repeated windows) and ``kept``.  Null texts have no words and
    fail.  Where labels repeat an id, each counts.  The columns ``carried`` of
    ``docs`` come last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = F.col(stratum_col).isin(list(strata))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.when(known, F.col(stratum_col)).alias("stratum"), text_stats(text_col).alias("stats"), *carried)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = rows.select("doc_id", "stratum", "stats.*", *carried).withColumn("base_failed", failed).checkpoint()  # a few numbers per document
    measure = {rule: F.least(F.floor(STEPS * F.col(part) / F.greatest(whole, F.lit(1))), F.lit(STEPS - 1)) for rule, (part, whole) in RULES.items()}

    judged = rows.filter("not base_failed").join(labels.select("doc_id", "quality").filter("quality is not null"), "doc_id")
    judged = judged.select("stratum", "quality", *STATS).checkpoint()
    rejected, blocks = F.lit(False), {}
    for done, rule in enumerate(RULES):
        counts = judged.filter(~rejected).groupBy("stratum", "quality", measure[rule].alias("step")).count()
        seen = {}
        for stratum, quality, step, n in counts.collect():  # at most strata x 2 x STEPS rows
            seen.setdefault(stratum, ([0] * STEPS, [0] * STEPS))[quality != 1][step] += n
        for stratum, (good, bad) in seen.items():
            if done == 0:
                blocks[stratum] = most_rejected(sum(good), tolerated, level / (len(strata) + 1)) + 1
            cutoff, met = choose_cutoff(good, bad, math.ceil(blocks[stratum] / (len(RULES) - done)), cost)
            blocks[stratum] -= met
            if cutoff is not None:
                rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (measure[rule] >= cutoff))
    return rows.select("doc_id", *STATS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), *carried)
