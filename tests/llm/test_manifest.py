"""Merkle proofs against a tree built plainly in memory. All texts here are made up for the tests."""

import random
import zlib
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from signalyard.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def climb(nodes):
    """The root over some nodes, and for each of them its siblings per level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 3 * 3
            path.append(("".join(nodes[run:at[i]]), "".join(nodes[at[i] + 1:run + 3])))
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted([(r[0] is not None, r[0] or 0, leaf(r, r[4]), r) for r in rows if r[1] == s], key=lambda x: x[:3]) for s in sources}
    subroots = {s: climb([x[2] for x in trees[s]]) for s in sources}
    root, upper = climb([subroots[s][0] for s in sources])
    out = Counter()
    for s, above in zip(sources, upper):
        for (_, _, own, r), path in zip(trees[s], subroots[s][1]):
            changed = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[4] is not None
            folded = leaf(r, r[4].replace("\n", "")) if changed else own
            for left, right in path + above:
                folded = H(left, folded, right)
            out[r[0], own, subroots[s][0], root, H(*[x for step in path + above for x in step]), folded, folded == root] += 1
    return out


def prove(spark, rows, *count):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, tree string")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    return Counter(map(tuple, manifest.prove_documents(docs, F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))), *count).collect()))


def test_proofs_match_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {"web": 200, "Été": 9, "": 10, None: 28, "one": 1, **{f"s{i}": 1 + i % 4 for i in range(12)}}
    rows = [(i, s, rng.choice(["en", None]), rng.choice([5, None]), rng.choice([None, "", "a\nb", "plain é", "x\n" * 50]), "mine")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    rows += rows[:3] + [(None, "web", None, None, None, "mine")]
    assert prove(spark, rows, 2) == expected(rows)  # blocks of 9 leaves, so that larger trees have several bands


def test_small_collections(spark):
    one = [(7, "a", "en", 1, "x\ny", "mine")]
    for rows in (one, one + [(8, None, None, None, None, "mine")], [(i, "a", "en", 1, "x", "mine") for i in range(731)]):
        assert prove(spark, rows) == expected(rows)
    assert not prove(spark, [])
