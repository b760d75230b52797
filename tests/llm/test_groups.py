"""Near-duplicates and shards against brute force over small tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from stockpulse.llm import groups, pivot_index, sharding, simhash


def reach(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, n) for n in range(200, 300)] + [(5, 5)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    found = dict(groups.components(spark.createDataFrame(links, "a long, b long")).collect())
    links = [link for link in links if link[0] != link[1]]
    want = reach({n for link in links for n in link}, links)
    assert found == want
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    for r in simhash.add_fingerprints(odd_docs).collect():
        assert r.fingerprint % 2**64 == plain_print(r.text), r.text


def test_simhash_links_equal_brute_force(spark, monkeypatch):
    """Random prints, chains of near ones, a large ball and copies; small blocks split groups."""
    monkeypatch.setattr(groups, "BLOCK", 20)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(300):
        prints.append(prints[rng.randrange(len(prints))] ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}))
    prints += [prints[0] ^ 1 << a ^ 1 << b for a in range(20) for b in range(a)] + [0] * 50
    rows = [(i, v - (v >> 63 << 64), "x") for i, v in enumerate(prints)]
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long, component_id string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == reach(range(len(prints)), links)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(1)).count() == 1


def test_probes_reach_every_near_pair():
    """Any two prints within the distance agree in the bits of some probe."""
    rng = np.random.default_rng(4)
    sample = rng.integers(0, 2**63, 500).astype(np.uint64) * np.uint64(2)
    for n in (10, 10**6, 10**10):
        masks = [m for _, m in simhash.plan_probes(sample, n)]
        for _ in range(3000):
            apart = sum({1 << int(b) for b in rng.integers(0, 64, 3)})
            assert any(apart & m == 0 for m in masks)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 25)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 24))
    vecs = np.concatenate([base, base[:30] + rng.normal(size=(30, 24)) * 0.25, base[3] + rng.normal(size=(90, 24)) * 0.15, base[:5], base[:5] * 2]).astype(np.float32)
    rows = [(i, [float(x) for x in v], i % 2 if i < 90 else 1) for i, v in enumerate(vecs)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3, [float("inf")] + [1.0] * 23]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[3][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vecs.astype(float) / np.linalg.norm(vecs.astype(float), axis=1, keepdims=True)
    links = [(i, j) for i in range(len(vecs)) for j in range(len(vecs)) if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    count, root = Counter(i for i, _ in links), reach([r[0] for r in rows], links)
    found = pivot_index.near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted((r[0], count[r[0]], root[r[0]]) for r in rows)
    assert pivot_index.near_duplicate_vectors(table.limit(0)).count() == 0


def test_shards_match_the_mixture(spark, odd_docs):
    rows = [(i, "hot" if i % 3 else None if i % 2 else f"s{i % 5}", "own") for i in range(1000)]
    dealt = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string, shard string"), "doc_id", "source", 16).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in dealt:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert sorted(r.doc_id for r in dealt) == list(range(1000))
    assert {len(s) for s in slots.values()} == {62, 63} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    totals = Counter(r[1] for r in rows)
    assert all(abs(mixture[k, s] - n / 16) <= 2 for s, n in totals.items() for k in range(16))
    few = sharding.interleave(odd_docs, "doc_id", "source", 5)
    assert few.count() == odd_docs.count() and max(Counter(r.shard for r in few.collect()).values()) == -(-odd_docs.count() // 5)
    assert sharding.interleave(odd_docs.limit(0), "doc_id", "source", 5).count() == 0


def test_pivot_lists_thin_out_and_keep_near_vectors():
    """Random vectors meet less often with more pivots; close ones nearly always meet."""
    rng = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a, other = unit(rng.normal(size=(2000, 64))), unit(rng.normal(size=(2000, 64)))
    side = rng.normal(size=a.shape)
    near = 0.94 * a + (1 - 0.94**2) ** 0.5 * unit(side - (side * a).sum(axis=1, keepdims=True) * a)
    meetings = []
    for pivots in (256, 1024, 4096):
        reference = pivot_index.spread_pivots(unit(rng.normal(size=(pivots, 64))), pivots)
        keys, close, far = (pivot_index.list_keys(v, reference) for v in (a, near, other))
        shared = lambda x, y: np.array([len(set(p) & set(q)) for p, q in zip(x.tolist(), y.tolist())])
        assert (shared(keys, close) > 0).mean() > 0.95
        meetings.append(np.mean([shared(keys, np.roll(far, i, axis=0)).mean() for i in range(20)]))
    assert meetings[0] > 2 * meetings[1] > 4 * meetings[2]
