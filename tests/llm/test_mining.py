"""Hard negatives, phrases and toxicity: against plain loops, and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import hard_negatives, phrases, toxicity
from llm.conftest import ODD_TEXTS


def _negatives(rows):
    """Hard negatives by sorting all rows for every anchor."""
    fine = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, l, v in sorted((r for r in fine if r[0] % 10 == 0), key=lambda r: (r[0], r[1], r[2])):
        anchors.setdefault(i, (l, v))
    result = Counter()
    for a, (label, vector) in anchors.items():
        ranked = sorted((-max(min(sum(x * y for x, y in zip(vector, v)), 2**63 - 1), -(2**63)), i, l) for i, l, v in fine if i != a)
        positives = {(i, -s) for s, i, l in [r for r in ranked if r[2] == label][:3]}
        for p, score in positives:
            near = [(i, -s) for s, i, l in ranked if l != label and 30 * score <= -100 * s <= 90 * score][:4]
            result.update((a, p, n + 1, i, score, s) for n, (i, s) in enumerate(near))
    return result


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_hard_negatives(spark, scale):
    rng = random.Random(11)
    near = lambda: [round(rng.uniform(-0.3, 1), 2) * scale for _ in range(6)]
    rows = [(i, rng.randrange(3), near()) for i in range(400)] + [(1000 + i, 1, [0.5 * scale] * 6) for i in range(150)]
    rows += [(10, 2, near()), (11, 0, near()), (11, 0, near()), (2000, 9, near()), (2010, 0, [0.0] * 6), (2020, 1, [0.7 * scale]), (2030, 1, [])]
    rows += [(None, 1, near()), (2040, None, near()), (2050, 1, None), (2060, 1, [1.0, None]), (2070, 1, [math.nan]), (2080, 2, [math.inf, 1.0])]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "vec_id long, label int, embedding array<double>, id string, page int, score int")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4)
    assert Counter(tuple(r) for r in got.collect()) == _negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("same", [True, False])
def test_tree_search_in_many_leaves(same):
    rng = np.random.default_rng(12)
    codes, labels, ids = np.floor(40 * rng.normal(size=(900, 5))), rng.integers(4, size=900), rng.permutation(900)
    tree = hard_negatives.PackedTree(ids, labels, codes, leaf=16)
    assert np.diff(tree.bounds).max() <= 16 and len(tree.low) < 90
    low, high = np.full(50, -3000), rng.integers(0, 4000, size=50)
    query, found, score = tree.search(ids[:50], labels[:50], codes[:50], low, high, same, 7)
    for q in range(50):
        scores = codes @ codes[q]
        fits = [(-s, i) for s, i, l in zip(scores, ids, labels) if (l == labels[q]) == same and i != ids[q] and low[q] <= s <= high[q]]
        assert [(-s, i) for s, i in zip(score[query == q], found[query == q])] == sorted(fits)[:7]


def _collocations(rows, threshold, most):
    found, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {k: f for k, f in found.items() if f >= threshold and len(k[1]) > 1}
    listed = defaultdict(list)
    for (lang, words), a in often.items():
        inside = [f for (g, longer), f in often.items() if g == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if max(inside, default=0) < a:
            cuts = [(1000 * a * total[lang] // (found[lang, words[:k]] * found[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            listed[lang].append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    return {(g or "und", n + 1, p.decode(), -a, l, r, total[g], -s) for g, rows in listed.items() for n, (s, a, p, l, r) in enumerate(sorted(rows)[:most])}


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations(docs, shards):
    rng = random.Random(13)
    words = ["new", "York", "city", "über", "a", "b", "c", "in one", "%"]
    texts = ["".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["New York city council of ministers"] * 40 + ODD_TEXTS
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts]
    table = docs([(n, t, "s", lang) for n, (t, lang) in enumerate(rows)])
    got = phrases.collocations(table.withColumn("phrase", F.lit("x")).withColumn("shard", F.lit(9)), threshold=12, most=60, shards=shards).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _collocations(rows, 12, 60)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    found = spark.createDataFrame([("en", "a", 1, 3 * 10**12), ("en", "b", 1, 7 * 10**11), ("en", "a b", 2, 6 * 10**11)], "lang string, phrase string, words int, f long")
    totals = spark.createDataFrame([("en", 9 * 10**15 + 1)], "lang string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (found, totals))
    a, l, r, n = 6 * 10**11, 3 * 10**12, 7 * 10**11, 9 * 10**15 + 1
    assert [tuple(x) for x in phrases.collocations(None).collect()] == [("en", 1, "a b", a, l, r, n, 1000 * a * n // (l * r))]


def test_toxicity_on_held_out_texts(spark, docs):
    # Invented words stand for insults.
    rng = random.Random(14)
    usual, rude = [f"{a}{b}" for a in ("lo", "mi", "ta", "re") for b in ("nar", "gus", "pel", "dim", "sor")], ["grumwit", "Snotfang", "blegh"]
    toxic = {i: rng.random() < 0.2 for i in range(1500)}
    texts = [(i, " ".join(rng.choice(rude if toxic[i] and rng.random() < 0.1 else usual) for _ in range(rng.randrange(60, 200)))) for i in toxic]
    odd = [(5000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "grumwit " * 30), (7, texts[7][1])]
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(0, 1500, 2)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    table = docs(texts + odd).withColumn("toxic", F.lit("x")).withColumn("draw", F.lit(1))
    got = toxicity.score_toxicity(table, labels, members=2).collect()
    assert len(got) == len(texts) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 1500 and r.doc_id % 2]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)
    assert {r.predicted for r in got if r.doc_id is None} == {1} and not any(r.predicted for r in got if r.doc_id in (5000, 5001, 5002))
    clean = toxicity.score_toxicity(table, labels.limit(0)).collect()
    assert len(clean) == len(got) and {r.score for r in clean} == {0.0}
    assert toxicity.score_toxicity(table.limit(0), labels).count() == 0
