import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestat.llm import centroids
from carestat.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>"


def _by_hand(rows, k, rounds, dimensions):
    """Plain loops over Python integers."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(usable, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centers = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        members = [[] for _ in centers]
        for _, v in usable:
            members[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centers)]
    found = [(i, *nearest(v)) for i, v in usable]
    inertia = [sum(d for _, d, n in found if n == c) for c in range(len(centers))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((str(i), n, d, inertia[n], sum(inertia), digests[n]) for i, d, n in found)


@pytest.mark.parametrize("digits, chunk", [(3, 1 << 16), (3, 50), (0, 1 << 16)])
def test_equals_plain_loops(spark, monkeypatch, digits, chunk):
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    pick = random.Random(5)
    rows = [(i, [float(np.float32(round(pick.gauss(i % 5, 0.4), digits))) for _ in range(7)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)] + [rows[7], rows[7]]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 6), (2003, [None] + [1.0] * 6), (2004, [math.nan] * 7), (2005, [math.inf] * 7),
             (None, [0.25] * 7), (2006, [-0.0] * 7)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("cluster", F.lit("own")).repartition(4)
    found = centroid_clusters(vectors, k=6, rounds=4, dimensions=7).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == _by_hand(rows, 6, 4, 7)


def test_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], SCHEMA)
    assert {r["vec_id"]: r["distance"] for r in centroid_clusters(few, dimensions=2).collect()} == {1: 0, 2: 0}
    assert centroid_clusters(few.where("false"), dimensions=2).count() == 0


def test_blocks_widen_where_subvectors_repeat():
    pick = np.random.default_rng(1)
    assert centroids._widest(pick.integers(-500, 500, (4000, 8)))[0] == 1
    assert centroids._widest(pick.integers(0, 2, (4000, 8)))[0] == 8
