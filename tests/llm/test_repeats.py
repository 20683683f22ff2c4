"""Repeated windows against a plain index of every window."""

import hashlib
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents

from cleanload.llm import counts
from cleanload.llm import repeats as R
from cleanload.llm.words import mix


def plain(rows):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for at in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][at:at + 13]), i)
    for i, words in split.items():
        gone = {j for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < i for j in range(at, at + 13)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("held", [200, R.HELD])
def test_removed_words_equal_a_plain_index(spark, monkeypatch, held):
    monkeypatch.setattr(R, "HELD", held)
    rows = documents(2)
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_words long").repartition(5)
    got = R.cut_repeats(docs, keep=["doc_id", "n_words"]).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("sha")).collect()
    want = plain(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == want and sum(w[1] for w in want.values()) > 1000
    left = {r.doc_id: r.text for r in R.without_repeats(docs).collect()}
    assert left == {i: left[i] if want[i][1] else t for i, t in rows if not 0 < want[i][0] == want[i][1]}


def test_empty_table(spark):
    assert R.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_table_of_repeats_takes_one_bit_a_cell(spark):
    docs = spark.range(3000).selectExpr("id % 2000 AS text").repartition(3)

    def items(batch):
        yield mix(batch.column("text").to_numpy().astype(np.uint64))

    one, two = (counts.corpus_levels(docs, items, 20, sketch_rows=2, width=w) for w in (1, 2))
    every = mix(np.arange(2000, dtype=np.uint64))
    assert len(one.packed) == (2 << 20) // 8 and 2 * len(one.packed) == len(two.packed)
    assert (one.of(every) == (two.of(every) > 0)).all() and one.of(every[:1000]).all() and one.of(every[1000:]).sum() < 20


def test_rows_of_windows_hold_no_more_than_they_need(spark):
    """Place and second hash share a column, so a window moves as four numbers."""
    keys = np.arange(3, dtype=np.uint64)
    rows = R._settle([(keys, keys << np.uint64(32), np.array([5, 6, 7]), np.array([1, 2, 3]))])
    assert rows.num_columns == 4 and [x & 0xFFFFFFFF for x in rows.column("at").to_pylist()] == [1, 2, 3]
