"""Finding licence notices in documents.

A notice is a template, taken as a set of words.  A text block is a run of as
many consecutive words as the template has, and it matches if it holds at least
``CONTAINMENT`` of them, those that name the licence included.  The join of all blocks with all templates is exact:

* The words of the templates are counted over the whole corpus and each
  template is ordered rarest word first.  A matching block holds ``k`` of the
  ``n`` words, so it holds one of the first ``n - k + 1`` (prefix filter).
* Only blocks around such a word are looked at.  A block with fewer than ``k``
  different words is too short (length filter), and one whose first word in
  that order is too far down has too few left (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import texts

CONTAINMENT = 0.8
BLOCK = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Customary wording of licence notices, and their labels.  Words in capitals name the
#: licence: a block without them is another one's notice.
TEMPLATES = {
    "licensed under the APACHE license version 2.0": "apache",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions": "mit",
    "released under the BSD license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this work is licensed under the GNU GENERAL public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the GNU GENERAL public license": "gpl",
    "this source code form is subject to the terms of the MOZILLA public license": "mpl",
    "licensed under a creative commons ATTRIBUTION license": "cc-by",
    "licensed under CC BY 4.0": "cc-by",
    "licensed under CC BY NC 4.0": "cc-by-nc",
    "licensed under CC BY SA 4.0": "cc-by-sa",
    "licensed under CC BY ND 4.0": "cc-by-nd",
    "dedicated to the public domain under CC0": "cc0",
}

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z as a-z."""
    return text.translate(LETTERS).split()


def word_counts(rows: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts each word of a small vocabulary occurs."""
    def count(batches):
        found = Counter()
        for batch in batches:
            for t in texts(batch):
                found.update(vocabulary.intersection(plain_words(t)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    counts = rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}  # no more rows than the templates have words


class Templates:
    """Templates with their words ordered rarest first, filed by their first ones."""

    def __init__(self, templates: dict[str, str], counts: dict[bytes, int], containment: float):
        self.filed: dict[bytes, list[tuple]] = {}
        for text, label in templates.items():
            words = sorted(set(plain_words(text.encode())), key=lambda w: (counts.get(w, 0), w))
            needed = math.ceil(containment * len(words) - 1e-9)
            size = len(plain_words(text.encode()))
            naming = set(plain_words(" ".join(w for w in text.split() if w.isupper()).encode()))
            for place, w in enumerate(words[:len(words) - needed + 1]):
                self.filed.setdefault(w, []).append((place, words, needed, size, label, naming))

    def scan(self, words: list[bytes]) -> dict[tuple[int, int, str], float]:
        """Start, length and label of all matching blocks, each with its containment."""
        out: dict[tuple[int, int, str], float] = {}
        hits = self.filed.keys() & words if len(words) < 50 else set(self.filed).intersection(words)
        for w in hits:
            at = -1
            for _ in range(words.count(w)):
                at = words.index(w, at + 1)
                for place, template, needed, size, label, naming in self.filed[w]:
                    # Words before this place in the order have their own turn.
                    rest = set(template[place:])
                    if len(rest.intersection(words[max(at - size + 1, 0):at + size])) < needed:
                        continue
                    for start in range(max(at - size + 1, 0), at + 1):
                        held = set(template).intersection(words[start:start + size])
                        if (shared := len(held)) >= needed and naming <= held:
                            block = start, min(size, len(words) - start), label
                            out[block] = max(out.get(block, 0), shared / len(template))
        return out


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Where a phrase starts, in words; ``joined`` has one space around each word."""
    out, counted, before = [], 0, 0
    at = joined.find(b" " + phrase + b" ")
    while at >= 0:
        before += joined.count(b" ", counted, at)
        counted = at
        out.append(before)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return out


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """One row for every row of ``docs``: its key, ``n_words``, the number of
    places of the phrases with the first and last, their labels, all labels,
    ``score``, the best containment of a template or phrase, and ``blocks``, every
    place where one matches: start and length in words, label and containment.

    A NULL, empty or blank text has no words, no labels and score 0.
    """
    templates = TEMPLATES if templates is None else templates
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vocabulary = {w for t in templates for w in plain_words(t.encode())}
    filed = Templates(templates, word_counts(rows.select("text"), vocabulary), containment)

    def scan(batches):
        for batch in batches:
            out = []
            for t in texts(batch):
                words = plain_words(t)
                joined = b" " + b" ".join(words) + b" "
                found = {label: places(joined, phrase.encode()) for phrase, label in PHRASES.items()}
                base = {label for label, at in found.items() if at}
                at = [x for p in found.values() for x in p]
                blocks = filed.scan(words)
                more = {label for _, _, label in blocks}
                score = 1.0 if base else max(blocks.values(), default=0.0)
                blocks.update(((x, len(phrase.split()), label), 1.0) for phrase, label in PHRASES.items() for x in found[label])
                out.append((len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                            ",".join(sorted(base | more)), score,
                            [dict(zip(BLOCK.names, (*block, share))) for block, share in sorted(blocks.items())]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 8, kinds))],
                ["key", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double, blocks array<struct<start: long, "
                                 "length: long, label: string, containment: double>>").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet")).drop("blocks")
