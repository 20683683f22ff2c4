"""Packing: every token once, no gaps, close to the least number of sequences."""

import os
import random
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents

from cleanload.llm import packing as P

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], P.TOKENIZER)
ODD = ["<|endoftext|> x<|endoftext|>y", "a b c", "ΣΑΣ ΟΔΟΣ Σ", "é ́x", "don't I'll 123 4,5!!", "日本語 テスト　x"]


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(TOKENIZER)
    rows = documents(3) + [(10**6 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = defaultdict(list)
    for r in P.token_pieces(docs, TOKENIZER, size=100).orderBy("doc_id", "piece").collect():
        assert r.piece == len(got[r.doc_id]) // 100 and r.start == len(got[r.doc_id]) and r.length == len(r.ids) // 4
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: encoder.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}


def test_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame(documents(4) * 2, "doc_id long, text string").withColumn("offset", F.lit("own"))
    rows = P.packed_documents(docs, TOKENIZER).collect()
    whole = P.token_pieces(docs, TOKENIZER).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids) for r in rows) == Counter(
        (r.doc_id, r.piece, r.start, r.length, r.ids) for r in whole)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= P.SEQUENCE
    assert len(ends) <= -(-sum(ends.values()) // P.SEQUENCE) + 1


def test_places_come_with_a_checksum(spark, tmp_path):
    docs = spark.createDataFrame(documents(5), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.piece): r.ids_crc32 for r in P.document_packing(spark, str(tmp_path)).collect()}
    assert got == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in P.token_pieces(docs, TOKENIZER).collect()}


def test_plan_uses_every_piece_and_few_sequences():
    r = random.Random(1)
    for spread in (5, 60, 2000):
        counts = Counter(min(4096, max(1, int(r.lognormvariate(6, 1)))) // spread * spread + 1 for _ in range(20000))
        steps = P.plan(counts)
        used = Counter()
        for lengths, times in steps:
            assert sum(lengths) <= 4096
            for n in lengths:
                used[n] += times
        assert used == counts and len(steps) <= 2 * len(counts)
        assert sum(s.times for s in steps) <= best_fit(counts)


@pytest.mark.parametrize("counts, sequences", [
    ({1: 4096}, 1), ({1: 10_000, 3: 5000}, 7), (dict.fromkeys([2700, 2650, 1390, 700, 696, 56], 1), 2),
    (dict.fromkeys([2067, 1786, 1668, 1651, 1647, 1203, 832, 762], 1), 3), ({}, 0)])
def test_no_sequence_too_many(counts, sequences):
    assert sum(s.times for s in P.plan(counts)) == sequences


def test_few_pieces_get_the_least_number_of_sequences():
    r = random.Random(2)
    for _ in range(400):
        size = r.choice([20, 101, 4096])
        lengths = [r.randint(1, r.choice([size, size // 2])) for _ in range(r.randint(1, 9))]
        steps = P.plan(Counter(lengths), size)
        assert Counter(n for s in steps for n in s.lengths * s.times) == Counter(lengths)
        assert all(sum(s.lengths) <= size for s in steps)
        assert sum(s.times for s in steps) == fewest(lengths, size) >= P.least_sequences(Counter(lengths), size)


def test_best_fit_places_pieces_one_by_one():
    r = random.Random(3)
    for top in (30, 900, 4096):
        counts = Counter(r.randint(1, top) for _ in range(3000))
        steps = P.best_fit(counts, 4096)
        assert Counter(n for s in steps for n in s.lengths * s.times) == counts
        assert sum(s.times for s in steps) == best_fit(counts)


def fewest(lengths, size):
    """The least number of sequences, from all subsets of the pieces."""
    best = [(0, 0)]  # sequences and tokens in the last one
    for chosen in range(1, 1 << len(lengths)):
        ways = []
        for i, n in enumerate(lengths):
            if chosen >> i & 1:
                full, last = best[chosen ^ 1 << i]
                ways.append((full, last + n) if full and last + n <= size else (full + 1, n))
        best.append(min(ways))
    return best[-1][0]


def best_fit(counts):
    """Sequences that best fit needs, longest piece first."""
    room = Counter()
    for n in sorted(counts.elements(), reverse=True):
        at = next((r for r in range(n, 4097) if room[r] > 0), 4096)
        if room[at] > 0:
            room[at] -= 1
        room[at - n] += 1
    return sum(room.values())


def test_empty_table(spark):
    assert P.packed_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
