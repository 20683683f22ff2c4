"""The draw towards a target against plain loops over words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cleanload.llm import resampling as R

ROWS = [(5, None), (6, ""), (7, " -- \n"), (8, "one"), (9, "É é\x00x ÀB aB_c-d 12 12"), (10, "it's " * 40), (10, "it's " * 40),
        (11, "word " * 70_000), *[(i, " ".join(f"w{i * j % 97}" for j in range(i % 50))) for i in range(20, 260)]]
TARGET = [(1, "W3 w5 w7 it s"), (2, None), (3, "w3 w5 w3 w5 w0")]


def plain(rows, target, longest, buckets, percent, seed):
    def runs(text):
        low = "".join(c.lower() if c < "\x80" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(runs(text)[1])
    for _, text in target:
        t.update(runs(text)[1])
    s_all, t_all = s.total() + buckets, t.total() + buckets
    out, able = [], []
    for key, text in rows:
        n, found = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((key, n, len(found), weight, score))
        if n >= 20:
            able.append((-score, key))
    return out, sorted(able)[:len(able) * percent // 100]


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_draw_equals_plain_loops(spark, monkeypatch, longest, buckets):
    monkeypatch.setattr(R, "BATCH_BYTES", 500)
    docs = spark.createDataFrame([(i, t, "own") for i, t in ROWS], "doc_id long, text string, rank string").repartition(5)
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    got = R.resample(docs, target, percent=30, seed=9, longest=longest, buckets=buckets).collect()
    want, drawn = plain(ROWS, TARGET, longest, buckets, 30, 9)
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    ranks = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank)
    assert ranks == [(n, *d) for n, d in enumerate(drawn, 1)] and len(ranks) > 30


def test_empty_tables_and_no_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30), (None, None)], "doc_id long, text string")
    assert R.resample(none, some, percent=10, seed=1).count() == 0
    assert [r.rank for r in R.resample(some, none, percent=10, seed=1).collect()] == [None, None]
    assert sorted(r.rank or 0 for r in R.resample(some, none, percent=100, seed=1).collect()) == [0, 1]
