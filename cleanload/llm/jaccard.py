"""Exact near-duplicate documents by a Jaccard join in metric space.

A document is the set of its five-word shingles; two documents link when the
Jaccard similarity of their sets is at least 0.8, that is, when their Jaccard
distance, which is a metric, is at most 0.2.

1. Space is first cut around the rarest shingles.  Sets are ordered rarest
   shingle first; two linked sets must share one of their first
   ``n - ceil(0.8 n) + 1`` shingles, so a document joins the regions of those
   and no others.  Shingles that occur once form no region.
2. Each region picks the member with the fewest shingles of its own as pivot.
   All members that meet one pivot form its cell.  They keep what tells them from
   the pivot: by those differences any two of them can be compared exactly.
3. Members within 0.2 of the pivot are linked through it.  A member beyond can
   only link with members whose distance to the pivot differs by at most 0.2:
   this window, boundary documents included, is joined next, by a pivot of its
   own or, once few members lie beyond all pivots, directly.  What counts as few
   grows each round, so cells that pivots can't thin out end as well.

Documents with equal sets count as one throughout, so thousands of copies cost
one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.entity import connected_components
from ..sources.tables import checkpoint_root
from .counts import bits_for, corpus_levels
from .words import WordHashes, portions, texts, windows

SHINGLE = 5
FEW = 64
BLOCK = 256
GROWTH = 8


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The hashed shingle set of a text, sorted; A-Z count as a-z."""
    words = text.lower().split()
    return np.unique(windows(hashes.of(words), min(SHINGLE, len(words)) or 1))


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(id, n, own, digest, regions, shingles)`` for every document.

    ``own`` counts the shingles that no other document has, and ``regions`` are
    the shared ones at one of which the document must meet any partner.  The set
    itself is kept only where there are any.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def items(batch):
        hashes = WordHashes()
        return (shingles(t, hashes) for t in texts(batch))

    levels = docs.sparkSession.sparkContext.broadcast(corpus_levels(rows.select("text"), items, bits=bits_for(rows)))

    def ordered(batches):
        hashes = WordHashes()
        for batch in portions(batches):
            out = []
            for t in texts(batch):
                found = shingles(t, hashes)
                n = len(found)
                level = levels.value.of(found)
                first = np.lexsort((found, level))[:n - -(-4 * n // 5) + 1] if n else np.empty(0, np.int64)
                shared = found[first[level[first] > 0]]
                out.append((n, int(np.count_nonzero(level == 0)), xxhash.xxh3_128_digest(found.tobytes()),
                            shared.view(np.int64), found.tobytes() if len(shared) else None))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 5, kinds))],
                ["id", "n", "own", "digest", "regions", "shingles"])

    return rows.mapInArrow(ordered, "id long, n long, own long, digest binary, regions array<long>, shingles binary")


def around_pivots(members: DataFrame) -> DataFrame:
    """Cell members with ``apart``, the shingles that only one of ``mine`` and
    ``pivots`` holds, and how far that puts them from the pivot."""
    own = ["cell", "id", "n", "own", "via", "pivot", "m"]

    def differ(batches):
        for batch in portions(batches):
            apart = [np.setxor1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True)
                     for x, y in zip(batch.column("mine"), batch.column("pivots"))]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, own), pa.array([len(x) for x in apart], pa.int64()),
                 pa.array([x.tobytes() for x in apart], pa.binary())], [*own, "size", "apart"])

    found = members.select(*own, "mine", "pivots").mapInArrow(
        differ, ", ".join(f"{c} long" for c in [*own, "size"]) + ", apart binary")
    # |x or y| = (n + m + size) / 2, so similarity 0.8 is 9 * size <= n + m.
    near = 9 * F.col("size") <= F.col("n") + F.col("m")
    return found.select("cell", "id", "n", "own", "via", "pivot", "size", "apart", near.alias("near"),
                        (2 * F.col("size") / (F.col("n") + F.col("m") + F.col("size"))).alias("distance"))


class Block(NamedTuple):
    """Members of a cell side by side; ``owner`` says whose each entry of ``apart`` is."""
    id: np.ndarray
    n: np.ndarray
    via: np.ndarray  # -1 for none
    size: np.ndarray
    away: np.ndarray
    apart: np.ndarray
    owner: np.ndarray

    @classmethod
    def read(cls, members: pa.StructArray) -> "Block":
        size = members.field("size").to_numpy()
        return cls(members.field("id").to_numpy(), members.field("n").to_numpy(),
                   members.field("via").fill_null(-1).to_numpy(), size, members.field("away").to_numpy(zero_copy_only=False),
                   np.frombuffer(b"".join(members.field("apart").to_pylist()), np.uint64), np.arange(len(size)).repeat(size))


def block_links(x: Block, y: Block) -> Iterator[tuple[int, int]]:
    """Links from members of ``x`` to members of ``y`` that no pivot connects with them,
    one to each group that pivots have connected already."""
    ends = np.cumsum(x.size)
    for i in np.flatnonzero(x.away):
        own = x.apart[ends[i] - x.size[i]:ends[i]]  # sorted
        total = x.n[i] + y.n
        fits = (~y.away | (x.id[i] < y.id)) & ((x.via[i] < 0) | (x.via[i] != y.via)) & (x.id[i] != y.id)
        fits &= (9 * abs(x.size[i] - y.size) <= total) & (10 * np.minimum(x.n[i], y.n) >= 8 * np.maximum(x.n[i], y.n))
        if not fits.any():
            continue
        at = np.searchsorted(own, y.apart)
        shared = np.bincount(y.owner[own.take(at, mode="clip") == y.apart], minlength=len(y.id)) if len(own) else 0
        linked = np.flatnonzero(fits & (9 * (x.size[i] + y.size - 2 * shared) <= total))
        group = np.where(y.via[linked] < 0, -1 - linked, y.via[linked])
        for j in linked[np.unique(group, return_index=True)[1]]:
            yield int(x.id[i]), int(y.id[j])


def cell_links(cells: DataFrame) -> DataFrame:
    """Links between members of a cell that no pivot connects, compared directly.

    Members lie in blocks of about ``BLOCK``, and blocks are joined, so no pair of
    members is ever a row.  ``members`` is the size of the cell."""
    def blocks(rows, name):
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
        return rows.groupBy("cell", block.alias(f"{name}_block")).agg(
            F.collect_list(F.struct("id", "n", "via", "size", "away", "apart")).alias(name))

    def link(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                x, y = (Block.read(batch.column(c)[i].values) for c in ("x", "y"))
                found = list(block_links(x, y))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["src", "dst"])

    pairs = blocks(cells.where("away"), "x").join(blocks(cells, "y"), "cell").select("x", "y")
    return pairs.mapInArrow(link, "src long, dst long")


def region_links(places: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that connect all linked documents of ``places``.

    ``places`` has the regions of each document and ``sets`` its shingles, which
    only move for documents that meet a pivot.

    Links between two documents that both link to a pivot are left out, since
    the pivot connects them.
    """
    def first(*cells):
        # The hash makes regions with the same members agree on a pivot.
        return F.min(F.struct(F.col("own"), F.xxhash64("id"), F.col("id"), *cells))

    members = places.select("id", "n", "own", F.explode("regions").alias("region"))
    place = F.struct("own", F.xxhash64("id"), "id", "n")  # as ``first`` orders them
    regions = members.groupBy("region").agg(F.min(place).alias("p"), F.max(place).alias("q"), F.count("*").alias("size"))
    # Most regions have two members, which the aggregate names already.  They can't link if they differ much in
    # size, and there is nobody else to compare them with.
    two = regions.where("size = 2 and 10 * least(p.n, q.n) >= 8 * greatest(p.n, q.n)").select("q.id", F.col("p.id").alias("pivot"))
    # Naming ``q`` here as well lets both uses share one aggregate.
    more = regions.where("size > 2 and p.id != q.id").select("region", F.col("p.id").alias("pivot"))
    met = two.union(members.join(more, "region").where("id != pivot").select("id", "pivot")).distinct()
    cells = around_pivots(
        met.join(sets.select("id", "n", "own", F.col("shingles").alias("mine")), "id")
        .join(sets.select(F.col("id").alias("pivot"), F.col("n").alias("m"), F.col("shingles").alias("pivots")), "pivot")
        .withColumns({"cell": F.col("pivot"), "via": F.lit(None).cast("long")})).checkpoint()
    links, few = [], FEW
    while True:
        links.append(cells.where("near").select(F.col("id").alias("src"), F.col("pivot").alias("dst")))
        # ``via`` names members that pivots connect: the cell itself, or a later pivot not connected to it so far.
        home = F.expr("near and (pivot = cell or via <=> cell)")
        pivot = cells.groupBy("cell").agg(F.max(home).alias("home"), F.min(F.when(~F.col("near"), F.col("distance")))
                                          .alias("closest"))
        # 1e-9 keeps rounding from closing a window on a document at its very edge.
        left = cells.join(pivot, "cell").where("not near or distance >= closest - 0.2 - 1e-9").withColumn(
            "via", F.expr("if(near and home, cell, coalesce(via, if(near, pivot, null)))")).withColumn(
            "away", F.coalesce(F.col("via") != F.col("cell"), F.lit(True))).drop("home", "closest")
        left = left.join(left.groupBy("cell").agg(F.count_if("away").alias("beyond"), F.count("*").alias("members"))
                         .where("beyond > 0"), "cell")
        links.append(cell_links(left.where(F.col("beyond") <= few)).checkpoint())
        large = left.where(F.col("beyond") > few)
        new = large.where("away").groupBy("cell").agg(first(F.col("n"), F.col("apart")).alias("p"))
        cells = around_pivots(
            large.drop("pivot").join(new, "cell").where("id != p.id")
            .select("cell", "id", "n", "own", "via", F.col("p.id").alias("pivot"), F.col("p.n").alias("m"),
                    F.col("apart").alias("mine"), F.col("p.apart").alias("pivots"))).checkpoint()
        if cells.isEmpty():
            break
        few *= GROWTH
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key that links lead to, the document's own
    included.  A NULL, empty or blank text has no shingles and links with
    nothing; a text of fewer than five words is one shingle.  Keys are unique.
    """
    checkpoint_root(docs.sparkSession)
    found = shingle_sets(docs, key, text).checkpoint()
    equal = found.where("n > 0").groupBy("digest").agg(F.min("id").alias("same_as"))
    first = found.where("n > 0").select("id", "digest").join(equal, "digest").select("id", "same_as").checkpoint()
    sets = found.where("shingles is not null")
    places = sets.select("id", "n", "own", "regions").join(first.where("id = same_as").select("id"), "id")
    links = region_links(places, sets)
    nodes = links.select(F.col("src").alias("same_as")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links, "same_as")
    joined = first.join(groups, "same_as", "left").select("id", F.coalesce("component", "same_as").alias("component_id"))
    return (found.select("id", F.col("n").alias("n_shingles")).join(joined, "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)
