"""Licence scans against trying every block with every template."""

import random
import re
import time

import pytest

from cleanload.llm import licenses as L

ODD = [None, "", " .,- ", "CC BY", "cc-by cc by", "general public licence general public license", "All Rights RESERVED!",
       "ccby", "é cc by é", "Licensed under CC BY-NC 4.0.", "All rights\n\n* reserved. all rights reserved",
       "Released under MIT", "license " * 900 + "mit released under the", "the the the the the the"]


def made_up():
    r, words = random.Random(4), [w for t in L.TEMPLATES for w in t.lower().split()]
    for t in L.TEMPLATES:
        for _ in range(6):
            block = t.lower().split()
            for _ in range(r.randrange(5)):
                block[r.randrange(len(block))] = r.choice(words)
            yield " ".join(["start", *block, "end", *r.choices(words, k=r.randrange(40))])


def plain(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    at = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.encode().split()]
          for p, label in L.PHRASES.items()}
    base, every, best = {k for k, v in at.items() if v}, [i for v in at.values() for i in v], 0.0
    labels = set(base)
    for t, label in L.TEMPLATES.items():
        own = re.findall(rb"[0-9a-z]+", t.lower().encode())
        naming = {w.lower().encode() for w in t.split() if w.isupper()}
        for i in range(-len(own), len(words)):
            block = set(words[max(i, 0):i + len(own)])
            share = len(set(own) & block) / len(set(own))
            if share >= 0.8 - 1e-9 and {w for n in naming for w in re.findall(rb"[0-9a-z]+", n)} <= block:
                labels.add(label)
                best = max(best, share)
    return (len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), pytest.approx(1.0 if base else best))


def test_scan_equals_trying_every_block(spark):
    rows = list(enumerate([*ODD, *made_up()]))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in rows], "doc_id long, text string, score double")
    got = {r.doc_id: tuple(r)[1:] for r in L.scan_licenses(docs).drop("blocks").collect()}
    assert got == {i: plain(t) for i, t in rows}
    assert len({g[5] for g in got.values()}) > 8


def test_every_block_has_its_place(spark):
    notice = "released under the mit license"
    docs = spark.createDataFrame([(1, f"{notice} a b c d e f {notice} x all rights reserved")], "doc_id long, text string")
    blocks = [tuple(b) for b in L.scan_licenses(docs).first().blocks]
    assert [b for b in blocks if b[3] == 1] == [(0, 5, "mit", 1), (11, 5, "mit", 1), (17, 3, "reserved", 1)]
    assert (1, 5, "mit", 0.8) in blocks and (10, 5, "mit", 0.8) in blocks


@pytest.mark.parametrize("notice,label", [
    ("Released under the BSD license.", "bsd"), ("Released under the MIT license.", "mit"),
    ("Licensed under the MIT license, version 2.0", "mit"), ("Licensed under the Apache License, Version 2.0", "apache"),
    ("Licensed under CC BY-SA 4.0", "cc-by,cc-by-sa"), ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("Licensed under CC BY 4.0", "cc-by"), ("Released under the ISC license", "")])
def test_a_notice_gets_no_neighbouring_label(spark, notice, label):
    docs = spark.createDataFrame([(1, f"some words before it {notice} and some more after")], "doc_id long, text string")
    assert L.scan_licenses(docs).first().labels == label


def test_a_phrase_repeated_many_times(spark):
    docs = spark.createDataFrame([(1, "cc by " * 200_000)], "doc_id long, text string")
    start = time.perf_counter()
    row = L.scan_licenses(docs).drop("blocks").first()
    assert (row.n_base, row.first_word, row.last_word) == (200_000, 0, 399_998)
    assert time.perf_counter() - start < 60


def test_empty_table(spark):
    assert L.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
