"""Hard negatives against a plain search of all rows. All vectors here are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from signalyard.llm import negatives


def expected(rows):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = Counter()
    for at, (anchor, query, label) in enumerate(good):
        if anchor is None or anchor % 10:
            continue
        scored = sorted((-dot(query, v), i is None, i or 0, i, other) for k, (i, v, other) in enumerate(good) if k != at)
        for minus, _, _, positive, _ in [s for s in scored if s[4] == label][:5]:
            hard = [(i, -s) for s, _, _, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            for rank, (negative, score) in enumerate(hard, 1):
                out[anchor, positive, rank, negative, -minus, score] += 1
    return out


def test_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 7)  # so that there are several blocks of anchors
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(400):
        c = rng.randrange(5)
        size = rng.choice([0.1, 1, 1, 3])
        rows.append((i, [size * (x + rng.gauss(0, 0.6)) for x in centres[c]], rng.choice([c, c, c, 9])))
    rows += [(20, None, 1), (30, [1.0] * 8, None), (40, [1.0, None] * 4, 2), (50, [math.nan] * 8, 2), (60, [math.inf] * 8, 2),
             (70, [0.0] * 8, 3), (80, [], 3), (90, [0.5, 0.25], 2), (None, [1.0] * 8, 4), (1000, [1.0] * 8, 77)] + rows[:25] + rows[5:8] * 20
    frame = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<double>, label int, score string").repartition(3)
    assert Counter(map(tuple, negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == expected(rows)


def test_pruning_loses_nothing_and_prunes():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(3000, 6)) * rng.choice([0.2, 1.0, 2.0], (3000, 1)))
    bucket = negatives.Bucket(vectors, *[np.arange(3000)] * 3)
    for query in vectors[:50]:
        scores = vectors @ query
        for least in (np.sort(scores)[-5], 0.0, -1000.0, scores.min()):
            assert set(np.flatnonzero(scores >= least)) <= set(bucket.candidates(query, least))
    vectors *= 256 / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    alike = negatives.Bucket(vectors, *[np.arange(3000)] * 3)
    assert sum(len(alike.candidates(query, np.sort(vectors @ query)[-5])) for query in vectors[:50]) < 0.1 * 50 * 3000


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
