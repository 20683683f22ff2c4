"""Clusters against a plain run over Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanload.llm import clusters as C


def plain(rows, k, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        out = []
        for i, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, far.index(min(far)), min(far)))
        return out
    for _ in range(rounds):
        groups = {}
        for (_, c, _), (_, v) in zip(assign(), kept):
            groups.setdefault(c, []).append(v)
        for c, vs in groups.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    return assign(), centroids


def vectors(n=300):
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + r.gauss(0, 0.4) for x in r.choice(centres)]) for i in range(n)]
    rows += [(n, None), (n + 1, []), (n + 2, [1.0] * 63), (n + 3, [None] + [1.0] * 63), (n + 4, [math.nan] * 64),
             (n + 5, [math.inf] + [0.0] * 63), (n + 6, [0.0] * 64), (n + 7, [-0.0001] * 64), (n + 8, [9000.0] * 64)]
    return rows + [(n + 10 + i, rows[5][1]) for i in range(150)]


@pytest.mark.parametrize("k,rounds", [(8, 10), (5, 1), (3, 0)])
def test_clusters_equal_a_plain_run(spark, monkeypatch, k, rounds):
    monkeypatch.setattr(C, "ROWS", 50)
    rows = vectors()
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = C.cluster(df.repartition(5), k, rounds, seed=3)
    want, centroids = plain(rows, k, rounds, 3)
    assert got.centroids.tolist() == centroids
    assert sorted(map(tuple, got.rows.collect())) == want


def test_ties_go_to_the_smaller_number():
    same = np.array([[2] * 64, [4] * 64, [2] * 64, [0] * 64]) @ C.WALSH.T
    number, far = C.nearest(np.array([[2] * 64, [3] * 64, [1] * 64]) @ C.WALSH.T, same)
    assert number.tolist() == [0, 0, 0] and (far // 64).tolist() == [0, 64, 64]


def test_few_vectors_and_empty_tables(spark, tmp_path):
    one = spark.createDataFrame([(4, [0.5] * 64), (5, None)], "vec_id long, embedding array<float>")
    one.write.parquet(f"{tmp_path}/one/embeddings.parquet")
    row, = C.embedding_clusters(spark, f"{tmp_path}/one").collect()
    assert tuple(row) == (4, 0, 0, 0, 0, hashlib.sha256(b",".join([b"512"] * 64)).hexdigest())
    one.where(F.lit(False)).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert C.embedding_clusters(spark, f"{tmp_path}/none").count() == 0
