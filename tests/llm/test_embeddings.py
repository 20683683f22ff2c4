"""Graph search against comparing all vectors."""

import numpy as np
import pytest

from cleanload.llm import embeddings as V


def made_up(seed, n, d=16):
    r = np.random.default_rng(seed)
    vectors = [r.normal(size=d) for _ in range(n)]
    for base in vectors[:40]:
        for _ in range(r.choice([1, 2, 5])):
            vectors.append(base * r.uniform(0.5, 2) + r.normal(size=d) * r.choice([0, 0.02, 0.04, 0.06]) * np.linalg.norm(base) / 4)
    vectors += [vectors[0] + r.normal(size=d) * 0.01 for _ in range(200)]
    return [x.astype(np.float32).tolist() for x in vectors]


def plain(rows):
    sound = {i: np.array(v, np.float64) for i, v, label in rows if v and label is not None
             and None not in v and np.isfinite(v).all() and any(v)}
    labels, low, links = {i: label for i, _, label in rows}, {i: i for i, _, _ in rows}, dict.fromkeys((r[0] for r in rows), 0)

    def find(i):
        while low[i] != i:
            i = low[i]
        return i
    for a in sorted(sound):
        for b in sound:
            if a < b and labels[a] == labels[b] and len(sound[a]) == len(sound[b]):
                if sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b]) >= 0.98:
                    links[a], links[b] = links[a] + 1, links[b] + 1
                    x, y = find(a), find(b)
                    low[max(x, y)] = min(x, y)
    return {i: (links[i], find(i)) for i in low}


@pytest.mark.parametrize("shard_rows", [150, 50_000])
def test_links_equal_comparing_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(V, "SHARD_ROWS", shard_rows)
    vectors = made_up(1, 400)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, vectors[0][:5], vectors[0][:5]]
    rows = [(7 * i % 10007, v, i % 2) for i, v in enumerate(vectors + odd)] + [(20000, vectors[0], None), (20001, vectors[0], 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in V.similar_vectors(table).collect()}
    want = plain(rows)
    assert got.keys() == want.keys() and all(r.kept == (i == r.component_id) for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum((r.n_links, r.component_id) == want[i] for i, r in got.items()) >= 0.99 * len(want)


def test_graph_search_has_high_recall():
    r = np.random.default_rng(2)
    x = r.normal(size=(6000, 32)) + 3 * r.normal(size=(60, 32))[r.integers(0, 60, 6000)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = V.Graph(x)
    ids, _ = graph.search(graph.fast[:300], 64)
    truth = np.argsort(-(x[:300] @ x.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), truth.tolist())]) > 0.9


def test_other_shards_search_a_weak_graph_widely():
    r = np.random.default_rng(3)
    x, queries = r.normal(size=(3000, 16)), r.normal(size=(1000, 16))
    queries[1] = x[2999]  # the only near duplicate, and not among the audited queries
    x, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, queries))
    graph = V.Graph(x)
    graph.layers[-1][:] = -1  # most vectors can't be reached
    pairs = graph.similar(queries, 0.98, graph.audit(graph.vectors, 0.98))
    assert (1, 2999) in zip(*(p.tolist() for p in pairs))


def test_empty_table(spark):
    assert V.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
