"""Operators that look at each text by itself, against libraries and plain loops."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.llm import quality, sampled_pieces, token_counts
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _random_texts(seed, n):
    """Invented texts from parts that meet in awkward ways."""
    rng = random.Random(seed)
    parts = ["'s", "'re", "'r", "ve", "s", " ", "  ", "\n", "\t", "\u3000", "1", "é", "字", "!", "?", "<|endoftext|>", "<|", "▁", "🙂", "the", "tion", "#", "a b c "]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_token_counts_equal_the_library(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = ODD_TEXTS + _random_texts(1, 2000)
    rows = token_counts.count_tokens(docs(enumerate(texts)), token_counts.load_counter(path), 1024).collect()
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)


def test_an_emptied_transducer_counts_the_same(tokenizers):
    import numpy as np

    counter = token_counts.load_counter(os.path.join(tokenizers, "byte_bpe_50k.json"))
    data = np.frombuffer("unbelievable tokenisation of words".encode(), np.uint8)
    offsets = np.array([0, len(data)])
    first = counter.counts(data, offsets)
    counter.pieces.most_states = 1
    assert counter.counts(data, offsets) == first == counter.counts(data, offsets)


def _stats(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_stats_equal_a_plain_loop(docs):
    texts = ODD_TEXTS + _random_texts(2, 500) + ["a b c"] * 3
    got = docs(enumerate(texts)).select("doc_id", quality.text_stats("text").alias("s")).select("doc_id", "s.*").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: _stats(t) for i, t in enumerate(texts)}


def test_binomial_bound_is_exact():
    from math import comb

    for n, rate, level in ((200, 0.05, 0.01), (50, 0.02, 0.05), (1000, 0.01, 0.001)):
        tail = [sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)) for k in range(n + 1)]
        assert quality.most_rejected(n, rate, level) == max([k for k, p in enumerate(tail) if p <= level], default=-1)


def test_cutoffs_catch_bad_documents_and_spare_good_ones(spark, docs):
    # Invented documents: the bad ones are full of symbols.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    good, bad = (lambda: " ".join(word() for _ in range(60))), (lambda: " ".join(word() + "###" for _ in range(60)))
    rows = [(i, bad() if i % 4 == 0 else good(), "s", "en" if i % 2 else None) for i in range(4000)]
    table = docs([*rows, (None, good()), (4001, None), (4001, None)])
    labels = spark.createDataFrame([(i, int(i % 4 != 0), "odd") for i in range(2000)] + [(None, 1, "odd"), (7, None, "odd")], "doc_id long, quality int, stratum string")
    got = quality.score_quality(table, labels, ["en"], tolerated=0.05).collect()
    assert len(got) == 4003
    unseen = [r for r in got if r.doc_id is not None and 2000 <= r.doc_id < 4000]
    assert all(r.kept == (r.doc_id % 4 != 0) for r in unseen)
    assert [(r.base_failed, r.kept) for r in got if r.doc_id == 4001] == [(True, False)] * 2
    # Too few labels certify nothing, so only the base rules reject.
    few = quality.score_quality(table, labels.limit(0), ["en"]).collect()
    assert all(r.kept != r.base_failed for r in few)


def test_a_few_hundred_labels_certify_cutoffs(spark, docs):
    # Invented documents: bad ones are full of symbols or repeat a line; in "fr", one good one has some symbols as well.
    rng = random.Random(4)
    line = lambda end="": " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + end for _ in range(20))
    good, symbols = (lambda: "\n".join(line() for _ in range(3))), (lambda: "\n".join(line("###") for _ in range(3)))
    lines = lambda: "\n".join([*(line() for _ in range(3)), *["a"] * 9])
    kinds = [(lang, kind) for lang, n in (("es", 240), ("fr", 450), ("de", 220)) for kind in [good] * n + [symbols, lines] * 30]
    rows = [(i, kind(), "s", lang) for i, (lang, kind) in enumerate(kinds * 2)]
    labels = [(i, int(kind is good)) for i, (_, kind) in enumerate(kinds)]
    rows.append((len(rows), "\n".join(line("#") for _ in range(3)), "s", "fr"))
    labels.append((len(rows) - 1, 1))
    got = quality.score_quality(docs(rows), spark.createDataFrame(labels, "doc_id long, quality int"), ["de", "en", "es", "fr"]).collect()
    kept = {(*kinds[r.doc_id % len(kinds)], r.kept) for r in got if len(kinds) <= r.doc_id < 2 * len(kinds)}
    assert {(lang, kind) for lang, kind, stays in kept if not stays} == {("es", symbols), ("es", lines), ("fr", symbols), ("fr", lines)}
    assert {(lang, kind) for lang, kind, stays in kept if stays} == {("es", good), ("fr", good), ("de", good), ("de", symbols), ("de", lines)}


def test_good_documents_are_spared_as_often_as_promised():
    rng = random.Random(5)
    for n, blocks in ((228, 1), (418, 3)):
        assert quality.most_rejected(n, 0.02, 0.01) + 1 == blocks > quality.most_rejected(n - 1, 0.02, 0.01) + 1
    # Three independent measures, spread evenly over the steps; bad documents tempt every rule to reject all it may.
    n, failures, trials = 500, 0, 2000
    for _ in range(trials):
        left, passed, rest = quality.most_rejected(n, 0.1, 0.05) + 1, 1.0, [[rng.randrange(1000) for _ in range(3)] for _ in range(n)]
        for rule in range(3):
            good = [0] * 1000
            for measures in rest:
                good[measures[rule]] += 1
            cutoff, met = quality.choose_cutoff(good, [1] * 1000, -(-left // (3 - rule)), 0.0)
            left -= met
            if cutoff is not None:
                passed *= cutoff / 1000
                rest = [m for m in rest if m[rule] < cutoff]
        failures += 1 - passed > 0.1
    assert failures / trials < 0.065


@pytest.fixture(scope="module")
def model(tokenizers):
    return sampled_pieces.PieceModel(os.path.join(tokenizers, "piece_bpe_32k.model"))


def test_sampled_pieces_decode_to_the_text(docs, tokenizers, model):
    from sentencepiece import SentencePieceProcessor

    texts = ODD_TEXTS + _random_texts(4, 1000)
    table = docs([*enumerate(texts), (None, "no id")])
    coded = sampled_pieces.encode_documents(table, model)
    got = {r.doc_id: r for r in coded.collect()}
    library = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert all(r.lossless for r in got.values()) and len(got) == len(texts) + 1
    assert all(got[i].pieces is None if t is None else library.decode(got[i].pieces) == t for i, t in enumerate(texts))
    decoded = {r.doc_id: r.text for r in coded.select("doc_id", sampled_pieces.decode_pieces("pieces", model).alias("text")).collect()}
    assert decoded == dict(enumerate(texts)) | {None: "no id"}
    # The same whatever the partitions, and different for another seed.
    again = {r.doc_id: r.pieces for r in sampled_pieces.encode_documents(table.repartition(5), model).collect()}
    assert again == {i: r.pieces for i, r in got.items()}
    assert again != {r.doc_id: r.pieces for r in sampled_pieces.encode_documents(table, model, seed=1).collect()}


def test_segmentations_come_as_often_as_they_weigh(spark, model):
    n, text = 20_000, " then"
    drawn = spark.range(n).select(sampled_pieces.sample_pieces(F.lit(text[1:]), "id", model).alias("c")).groupBy("c.pieces").count().collect()
    piece = {model.text[i]: i for i in model.plain}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for size in range(1, len(rest) + 1):
            if (i := piece.get(rest[:size].encode())) is not None:
                for others, weight in ways(rest[size:]):
                    yield (i, *others), weight * 2.718281828459045 ** model.weight[i]

    weights = dict(ways(text))
    total = sum(weights.values())
    seen = {tuple(r.pieces): r["count"] for r in drawn}
    assert set(seen) <= set(weights)
    assert all(abs(seen.get(w, 0) / n - weight / total) < 0.02 for w, weight in weights.items())
