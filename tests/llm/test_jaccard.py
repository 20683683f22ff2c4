"""The metric-space join against comparing all pairs."""

import sys
from pathlib import Path

import pyarrow as pa
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents

from cleanload.llm import jaccard as J
from cleanload.llm import words


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                low[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("few,block", [(0, 256), (64, 256), (64, 5)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, few, block):
    monkeypatch.setattr(J, "BLOCK", block)
    monkeypatch.setattr(J, "FEW", few)
    monkeypatch.setattr(J, "GROWTH", 8 if few else 1)
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, region string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in J.near_duplicates(docs).collect()}
    want = groups(rows)
    assert got == want and len({c for _, c in want.values()}) < len(rows) - 20
    kept = J.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_empty_table(spark):
    assert J.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_sketch_grows_with_the_corpus(spark):
    """With two cells an item, 1 - exp(-1/2) of single items meet another one, however many there are."""
    import numpy as np

    from cleanload.llm import counts
    for n in (2_000, 2_000_000):
        docs = spark.range(n // 1000).selectExpr("id", "repeat('abcde ', 1000) AS text")

        def items(batch):
            for i in batch.column("id").to_pylist():
                yield counts.mix(np.arange(1000, dtype=np.uint64) + np.uint64(i * 1000))
        bits = counts.bits_for(docs)
        levels = counts.corpus_levels(docs, items, bits=bits)
        seen = levels.of(counts.mix(np.arange(n, dtype=np.uint64)))
        assert np.count_nonzero(seen) < 0.4 * n and bits < 24


def test_large_batches_are_answered_in_pieces():
    """A task never holds the shingles of thousands of texts at once."""
    batch = pa.record_batch({"text": [f"text {i}" for i in range(2500)]})
    parts = list(words.portions(iter([batch, batch.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [1000, 1000, 500] and pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
