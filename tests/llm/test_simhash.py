"""SimHash groups against a plain comparison of all pairs. All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from signalyard.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                group = [group[b] if g == group[a] else g for g in group]
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one", "one TWO", "a b c", "A\tb  c", "x" * 200_000, "Été été ÉTÉ fin"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choice(base) for _ in range(rng.randrange(1, 60))) for _ in range(60)] + texts[20:24]
    ids = [None if i in (3, 30) else i for i in range(len(texts))]
    rows = [(i, t, "mine") for i, t in zip(ids, texts)] + [(50, texts[50], "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = [tuple(r) for r in simhash.near_copy_groups(docs).collect()]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = plain_groups(prints)
    first = [min((rows[b][0] for b in range(len(rows)) if group[b] == group[a] and rows[b][0] is not None), default=None) for a in range(len(rows))]
    assert Counter(found) == Counter((rows[a][0], f"{prints[a]:016x}", first[a]) for a in range(len(rows)))
    assert len(set(first)) < len({*prints}) < len(rows)


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 7)  # so that cells have several tiles
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for c in centres for _ in range(20)} | {0, 1, 2**64 - 1, 2**63})
    prints = [p % 2**64 for p in prints]
    nodes = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "node long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(nodes).collect()]
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[root(a)] = root(b)
    group = plain_groups(prints)
    assert len({root(p) for p in prints}) == len(set(group))
    assert len({(root(p), g) for p, g in zip(prints, group)}) == len(set(group))


def test_a_tile_of_near_copies_gives_few_links():
    near = np.array([1 << i for i in range(64)], np.uint64)  # any two differ in two bits
    a, b = simhash.tile_links(near, near)
    assert len(a) == 63 and set(b.tolist()) == {1}


def test_spark_hashes_shingles_alike(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two three")).alias("h")).first()
    assert row["h"] % 2**64 == simhash.shingle_hashes(b"ONE two  three")[0]


def test_no_documents(spark):
    assert simhash.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
