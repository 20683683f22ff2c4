"""Repeated byte strings against a plain index of every string."""

import hashlib
import random
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents

from cleanload.llm import suffixes as S


def plain(rows):
    data = {i: (t or "").encode() for i, t in rows}
    times = Counter(t[at:at + 200] for t in data.values() for at in range(len(t) - 199))
    out = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for at in range(len(t) - 199):
            if times[t[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest())
    return out


def odd_texts():
    r = random.Random(8)
    passage = "".join(r.choice("abcdé\0 ") for _ in range(400))
    yield from ("z" * 199, "z" * 200, "z" * 201, "ab" * 150, passage[:199], passage[:210] + "\0" * 9, passage + "\0" * 300)
    for n in (199, 200, 201, 202, 260):
        at = r.randrange(100)
        yield f"{r.random()}" + passage[at:at + n] + f"{r.random()}"


@pytest.mark.parametrize("held", [40, S.HELD])
def test_removed_bytes_equal_a_plain_index(spark, monkeypatch, held):
    monkeypatch.setattr(S, "HELD", held)
    rows = [(i, t) for i, t in documents(9, n=40) if len(t or "") < 30000] + [(10**6 + i, t) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    got = S.cut_strings(docs, keep=["doc_id", "kept"]).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha")).collect()
    want = plain(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == want and sum(w[1] for w in want.values()) > 5000


def test_merge_keeps_order_and_shared_lengths():
    r = random.Random(3)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(7)).ljust(200, b"c") for _ in range(r.randrange(30))) for _ in range(5)]

    def coded(run):
        before = None
        for s in run:
            yield (0 if before is None else next((i for i in range(200) if s[i] != before[i]), 200)), s
            before = s
    took, out = [0] * 5, []
    for run, shared in S.merged([coded(x) for x in runs]):
        out.append(runs[run][took[run]])
        took[run] += 1
        if len(out) > 1:
            assert shared == next((i for i in range(200) if out[-1][i] != out[-2][i]), 200)
    assert out == sorted(s for run in runs for s in run)


def test_empty_table(spark):
    assert S.cut_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
