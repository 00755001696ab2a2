"""Operators that compare or combine documents, against plain loops over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from clicktrail.llm import exact_dedup, line_dedup, mixing, sharding, simhash
from clicktrail.llm.components import connected_components, smallest_of_groups
from llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_are_even_and_stable(spark, docs):
    names = [f"n{i}" for i in range(7)]
    table = sharding.fill_table(names, 701)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = sharding.fill_table(names[:-1], 701)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.25 * 701  # most slots of the other shards stay
    rows = docs([(i, "t") for i in range(500)] + [(3, "t"), (None, "t"), (None, "u")]).withColumn("shard", F.lit("old")).withColumn("slot", F.lit(1))
    placed = sharding.assign_shards(rows, ["doc_id"], names, 701)
    assert placed.columns == [c for c in rows.columns if c != "shard"] + ["shard"]
    of = defaultdict(set)
    for r in placed.collect():
        of[r.doc_id].add(r.shard)
    assert len(of) == 501 and all(len(s) == 1 for s in of.values())
    for wrong in (["a", "a"], []):
        with pytest.raises(ValueError):
            sharding.fill_table(wrong, 701)
    with pytest.raises(ValueError):
        sharding.fill_table(names, 700)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, docs, keep):
    # One text holds a third of the rows, so its group spreads over several ranges.
    texts = ODD_TEXTS + ["Hot Text"] * 100 + ["hot text"] * 50 + [f"text {i % 60}" for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "one"), (None, "hot text"), (None, "nobody's")]
    got = exact_dedup.exact_duplicates(docs(rows), keep).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(lower(t).encode()).hexdigest()].append(i)
    best = {k: (min if keep == "smallest" else max)([i for i in v if i is not None], default=None) for k, v in groups.items()}
    assert len(got) == len(rows)
    assert all((r.keep_id, r.group_size) == (best[r.text_sha256], len(groups[r.text_sha256])) for r in got)
    kept = [(r.text_sha256, r.doc_id) for r in got if r.kept]
    assert sorted(kept, key=str) == sorted(best.items(), key=str)


def test_common_lines(docs):
    common = "This line is in many documents"
    rows = [(i, f"own line of document number {i}\n {common.upper() if i % 2 else common}\t\nshort") for i in range(6)]
    rows += [(10, f"{common}\nlast\n{common}"), (2, common), (None, common), (11, None), (12, ""), (13, "twice is not enough, it needs three"), (14, "twice is not enough, it needs three")]
    rows += [(20 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = line_dedup.drop_common_lines(docs(rows).withColumn("n_lines", F.lit("old"))).collect()
    where = defaultdict(set)
    key = lambda line: lower(line).strip(" \t\n\x0b\f\r")
    for i, t in rows:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                where[key(line)].add(i)
    last = {k: max(v) for k, v in where.items() if len(v) >= 3}
    want = []
    for i, t in rows:
        lines = (t or "").split("\n")
        stay = [x for x in lines if i is None or last.get(key(x), i) == i]
        want.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got), key=str) == sorted(want, key=str)
    assert sum(w[3] for w in want) == 7


def _fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_very_long_texts(spark):
    texts = ["a b c d", " ".join(str(n * n % 1013) for n in range(80_000)), "", "e f g", " ".join(str(n % 97) for n in range(32_770))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = {r[0]: r[1] % 2**64 for r in rows.select("id", simhash.fingerprint("text")).collect()}
    assert got == {n: _fingerprint(text) for n, text in enumerate(texts)}


def test_simhash_groups(docs):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    near = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 400, 10)]
    texts = ODD_TEXTS + near + [" ".join(f"v{rng.randrange(10**6)}" for _ in range(30)) for _ in range(100)]
    rows = [*enumerate(texts), (3, near[0]), (None, near[1]), (None, "alone without an id")]
    got = simhash.simhash_groups(docs(rows)).collect()
    prints = [(i, _fingerprint(t)) for i, t in rows]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter(prints)
    distinct = {f: f for _, f in prints}

    def root(f):
        while distinct[f] != f:
            f = distinct[f]
        return f

    for a in list(distinct):
        for b in list(distinct):
            if (a ^ b).bit_count() <= 2:
                distinct[root(a)] = root(b)
    least = {}
    for i, f in prints:
        if i is not None:
            least[root(f)] = min(i, least.get(root(f), i))
    assert all(r.component_id == least.get(root(r.fingerprint % 2**64)) for r in got)
    assert len({r.component_id for r in got}) < len(texts) - 30


def test_every_part_of_a_group_gets_its_smallest_value(spark):
    rows = [(n % 3 if n % 5 else 7, n, 1000 - n) for n in range(400)] + [(9, 999, None)]
    got = smallest_of_groups(spark.createDataFrame(rows, "g long, m long, v long"), "g", "m", "v").collect()
    least = {g: min((v for h, _, v in rows if h == g and v is not None), default=None) for g, _, _ in rows}
    assert sorted((r.m, r.v) for r in got) == sorted((m, least[g]) for g, m, _ in rows)


@pytest.mark.parametrize("codes", [(simhash.GOLAY, simhash.GOLAY), (simhash.GOLAY, simhash.GOLAY, simhash.HAMMING)])
def test_anchors_lose_no_pair(spark, codes):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(4)} | {0, 2**64 - 1, 1 << 63}
    signed = {v: v - (v >> 63 << 64) for v in values}
    pairs = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed.values()], "fp long"), 2, codes).collect()
    want = {tuple(sorted((signed[a], signed[b]))) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    assert len(pairs) == len(want) and {(r.a, r.b) for r in pairs} == want


def test_components_of_chains_and_stars(spark):
    order = list(range(300))
    random.Random(7).shuffle(order)
    links = list(zip(order[:200], order[1:200])) + [(order[200], x) for x in order[201:]] + [(-5, -9)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: min(order[:200]) for n in order[:200]} | {n: min(order[200:]) for n in order[200:]} | {-5: -9, -9: -9}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _targets(sizes, weights, share, most):
    """Raise all targets by weight, stopping each at its cap, until the total is reached."""
    weight = {s: weights[n % len(weights)] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        step = left / sum(weight[s] for s in open_)
        for s in open_:
            add = min(step * weight[s], most * sizes[s] - target[s])
            target[s], left = target[s] + add, left - add
    return target


def test_source_mix(docs, monkeypatch):
    rng = random.Random(8)
    sources = ["hot"] * 5 + ["B", "a", "é", "", None]
    rows = [(i, " ".join(f"{i}-{n}" for n in range(rng.randrange(400))), rng.choice(sources)) for i in range(400)]
    rows += [(1000, None, "empty"), (1001, " \n", "empty"), (1002, None, "B"), (1002, None, "B")]
    table = docs(rows)
    found, pieces = mixing.mix_sources(table, (5, 2, 1), 1.5, block=16)
    got = mixing.taken_words(found, pieces).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = Counter()
    for i, _, s in rows:
        sizes[s] += size[i]
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    target = _targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert all(r["size"] == size[r.doc_id] and r.taken <= 2 * r["size"] and r.source_size == sizes[r.source] for r in got)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 32 for s in sizes)
    again = mixing.taken_words(*mixing.mix_sources(table.repartition(7), (5, 2, 1), 1.5, block=16)).collect()
    assert sorted(again, key=str) == sorted(got, key=str)
    # The draw deals each source's slots to the shards, about evenly, and decides where documents go.
    slots = Counter(((r.source or "-"), r.shard) for r in pieces.select("source", "slot", "shard").distinct().collect())
    for source in {s for s, _ in slots}:
        own = [slots[source, shard] for shard in range(64)]
        mean = sum(own) / 64
        assert 0.3 * mean < sum((n - mean) ** 2 for n in own) / 63 < 2.5 * mean
    monkeypatch.setattr(mixing, "shard_counts", lambda key, n_slots, shards, seed: F.array(n_slots, *[F.lit(0).cast("long")] * (shards - 1)))
    undrawn = mixing.taken_words(*mixing.mix_sources(table, (5, 2, 1), 1.5, block=16))
    assert {n for r in undrawn.collect() for n in r.shards} == {0} < {n for r in got for n in r.shards}
    # The pieces' texts hold the words that were counted, in their documents' order.
    texts = mixing.mixed_texts(table, pieces)
    assert texts.columns == table.columns
    words = Counter()
    for r in texts.collect():
        own = r.text.split()
        at = [int(w.split("-")[1]) for w in own]
        assert own and all(w.startswith(f"{r.doc_id}-") for w in own) and at == list(range(at[0], at[0] + len(at)))
        words[r.doc_id] += len(own)
    assert words == Counter({r.doc_id: r.taken for r in got if r.taken})
