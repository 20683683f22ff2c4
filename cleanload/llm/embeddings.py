"""Near-duplicate embeddings through small-world graphs.

Vectors of one label are dealt to shards of bounded size, and each shard becomes
a hierarchical navigable small-world graph.  Every shard of a label searches
every graph of that label.  A search keeps a beam of the nearest vectors seen;
beams are widened until an audit of sampled vectors against the whole shard finds
its recall high enough.  A graph is first audited with its own vectors, which should
at least find themselves; other shards search it with no narrower beam.  Vectors with more near duplicates than the beam holds, and
all of a shard that fails every audit, are compared with the whole shard.  What is found is checked by cosine
in double precision, and links are joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.entity import connected_components
from ..sources.tables import checkpoint_root

SIMILARITY = 0.98
SHARD_ROWS = 50_000
LINKS = 16
TOP = 128
LAYER = 16
BEAMS = (32, 64, 128)
AUDITED = 100
RECALL = 0.99
AT_ONCE = 512


class Graph:
    """Unit vectors, with links to near ones in layers.

    Vectors come in random order and a layer holds the first ones, ``LAYER``
    times fewer than the layer below, down to ``TOP`` that are simply compared.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors, self.fast = vectors, vectors.astype(np.float32)
        self.layers = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > TOP:
                sizes.append(max(sizes[-1] // LAYER, TOP))
            for size in reversed(sizes):
                self.add_layer(size)

    def add_layer(self, size: int) -> None:
        links = np.full((size, LINKS), -1, np.int32)
        done = len(self.layers[-1]) if self.layers else size
        if self.layers:
            links[:done] = self.layers[-1]
        else:
            near = np.broadcast_to(np.arange(size, dtype=np.int32), (size, size)).copy()
            links[:] = self.choose(np.arange(size), near)
        self.layers.append(links)
        while done < size:
            new = np.arange(done, min(size, done + min(done, AT_ONCE)))
            near, _ = self.search(self.fast[new], BEAMS[0])
            # Vectors that are added together also meet each other.
            beside = np.argsort(-(self.fast[new] @ self.fast[new].T), axis=1)[:, :LINKS + 1] + done
            links[new] = self.choose(new, np.hstack([near, beside]))
            self.link_back(links, new)
            done = new[-1] + 1

    def link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Offer new vectors to those they link to."""
        to, source = links[new].ravel(), np.repeat(new, LINKS)
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        targets, first, times = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, times)
        for start in range(0, times.max(), LINKS):
            offered = np.full((len(targets), LINKS), -1, np.int32)
            now = (place >= start) & (place < start + LINKS)
            offered[np.repeat(np.arange(len(targets)), times)[now], place[now] - start] = source[now]
            some = (targets >= 0) & (offered[:, 0] >= 0)
            links[targets[some]] = self.choose(targets[some], np.hstack([links[targets[some]], offered[some]]))

    def choose(self, own: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``LINKS`` of the near vectors, in different directions first."""
        out = np.full((len(own), LINKS), -1, np.int32)
        for at in range(0, len(own), AT_ONCE):
            mine, ids = own[at:at + AT_ONCE], np.sort(near[at:at + AT_ONCE], axis=1)
            rows = np.arange(len(mine))
            others = self.fast[ids]
            score = np.einsum("rcd,rd->rc", others, self.fast[mine])
            score[(ids < 0) | (ids == mine[:, None])] = -9
            score[:, 1:][ids[:, 1:] == ids[:, :-1]] = -9
            rank = score.copy()
            for k in range(LINKS):
                best = rank.argmax(1)
                out[at + rows, k] = np.where(rank[rows, best] > -8, ids[rows, best], -1)
                hidden = np.einsum("rcd,rd->rc", others, others[rows, best]) > score
                rank[hidden & (rank > -2)] -= 4  # behind the chosen one: only if there is room
                rank[rows, best] = -9
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors seen from each query and their similarity, best first."""
        top = self.fast[:len(self.layers[0])]
        first = queries @ top.T
        ids = np.argsort(-first, axis=1)[:, :8].astype(np.int32)
        for k, links in enumerate(self.layers):
            if k or len(self.layers) == 1:
                ids, near = self.walk(queries, links, ids, beam if links is self.layers[-1] else 8)
        return ids, near

    def walk(self, queries: np.ndarray, links: np.ndarray, ids: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows, step = np.arange(len(queries))[:, None], max(4, beam // 8)
        near = np.where(ids < 0, -9, np.einsum("rcd,rd->rc", self.fast[ids], queries))
        done = ids < 0
        while not done.all():
            next_ = np.argsort(done, axis=1, kind="stable")[:, :step]
            more = np.where(done[rows, next_][:, :, None], -1, links[ids[rows, next_]]).reshape(len(queries), -1)
            done[rows, next_] = True
            found = np.where(more < 0, -9, np.einsum("rcd,rd->rc", self.fast[more], queries))
            ids, near = np.hstack([ids, more]), np.hstack([near, found])
            done = np.hstack([done, more < 0])
            order = np.argsort(ids, axis=1, kind="stable")
            again = np.zeros(ids.shape, bool)
            again[rows, order[:, 1:]] = ids[rows, order[:, 1:]] == ids[rows, order[:, :-1]]
            near[again], done[again] = -9, True
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
        return np.where(near > -8, ids, -1), near

    def scan(self, queries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """All vectors at least as similar, by comparing with every one."""
        return np.nonzero(queries @ self.vectors.T >= similarity)

    def audit(self, queries: np.ndarray, similarity: float, least: int = BEAMS[0]) -> int:
        """The narrowest beam from ``least`` on that finds what sampled queries should; 0 if none does."""
        sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        row, hit = self.scan(queries[sample], similarity)
        truth = set(zip(sample[row].tolist(), hit.tolist()))
        for beam in BEAMS[BEAMS.index(least):]:
            seen = set(zip(*(x.tolist() for x in self.beams(queries, sample, beam, similarity))))
            if len(truth & seen) >= RECALL * len(truth):
                return beam
        return 0

    def similar(self, queries: np.ndarray, similarity: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, vector)`` pairs at least as similar as asked; ``least`` is the
        beam that the audit of the graph's own vectors gave."""
        beam = least and self.audit(queries, similarity, least)
        return self.beams(queries, np.arange(len(queries)), beam, similarity)

    def beams(self, queries: np.ndarray, which: np.ndarray, beam: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for at in range(0, len(which), AT_ONCE):
            now = which[at:at + AT_ONCE]
            full = np.ones(len(now), bool)
            if beam:
                ids, near = self.search(queries[now].astype(np.float32), beam)
                full = near[:, -1] >= similarity - 1e-4 if ids.shape[1] == beam else full & False
                row, place = np.nonzero((near >= similarity - 1e-4) & ~full[:, None])
                row, hit = now[row], ids[row, place]
                sure = np.einsum("rd,rd->r", queries[row], self.vectors[hit]) >= similarity
                found.append((row[sure], hit[sure]))
            row, hit = self.scan(queries[now[full]], similarity)
            found.append((now[full][row], hit))
        return tuple(np.concatenate(x) for x in zip(*found))


def build_shard(shard: pa.Table, similarity: float) -> pa.Table:
    """One row with a shard's ids, unit vectors, graph and the beam that it needs."""
    ids = shard["vec_id"].to_numpy()
    vectors = np.array(shard["vector"].to_pylist(), np.float64)
    vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
    order = np.random.default_rng(0).permutation(len(ids))
    graph = Graph(vectors[order])
    return pa.table({"label": shard["label"][:1], "size": pa.array([vectors.shape[1]], pa.int32()),
                     "shard": shard["shard"][:1], "ids": pa.array([ids[order].tobytes()]),
                     "vectors": pa.array([graph.vectors.tobytes()]),
                     "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary())),
                     "beam": pa.array([graph.audit(graph.vectors, similarity)], pa.int32())})


def search_shards(similarity: float):
    def search(batches):
        for batch in batches:
            for r in batch.to_pylist():
                own, ids = np.frombuffer(r["own_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                graph = Graph(np.frombuffer(r["vectors"]).reshape(-1, r["size"]),
                              [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in r["layers"]])
                row, hit = graph.similar(np.frombuffer(r["own_vectors"]).reshape(-1, r["size"]), similarity, r["beam"])
                other = own[row] != ids[hit]
                row, hit = row[other], hit[other]
                # Components within these two shards: every vector takes the least id next to it until none changes.
                every, place = np.unique(np.concatenate([own, ids]), return_inverse=True)
                a, b = place[row], place[len(own) + hit]
                root, before = np.arange(len(every)), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, a, root[b])
                    np.minimum.at(root, b, root[a])
                    root = root[root]
                links = np.zeros(len(every), np.int64)
                np.add.at(links, a, 1)
                yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(links), pa.array(every[root])],
                                                 ["vec_id", "n_links", "root"])
    return search


def similar_vectors(table: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``table``.

    ``table`` has a unique integer ``vec_id``, an ``embedding`` and a ``label``.
    Vectors link within their label only.  A vector links with nothing if it or
    its label is NULL, if it is empty or zero, or if it holds a NULL, NaN or
    infinite component; vectors of different length never link.
    """
    checkpoint_root(table.sparkSession)
    sound = F.expr("forall(vector, x -> x is not null and x > double('-inf') and x < double('inf'))"
                   " and exists(vector, x -> x != 0)")
    rows = (table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("label").isNotNull() & sound).withColumn("size", F.size("vector")))
    shards = rows.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = rows.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
    kind = table.schema["label"].dataType.simpleString()
    graphs = dealt.select("vec_id", "label", "size", "shard", "vector").groupBy("label", "size", "shard").applyInArrow(
        lambda shard: build_shard(shard, similarity),
        f"label {kind}, size int, shard long, ids binary, vectors binary, layers array<binary>, beam int").checkpoint()
    own = graphs.select("label", "size", F.col("shard").alias("own"), F.col("ids").alias("own_ids"),
                        F.col("vectors").alias("own_vectors"))
    found = (own.join(graphs, ["label", "size"]).repartition("label", "size", "own", "shard")
             .mapInArrow(search_shards(similarity), "vec_id long, n_links long, root long").checkpoint())
    edges = found.where("vec_id != root").select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(edges.select(F.col("src").alias("vec_id")).union(edges.select("dst")), edges, "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (table.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
