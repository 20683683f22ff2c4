"""Sampled segmentations: they spell the text, differ, and follow their probabilities."""

import os
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

sys.path.insert(0, str(Path(__file__).parent))
from corpus import documents

from cleanload.llm import segmentation as S

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], S.MODEL)
ODD = [" ", "   two  spaces ", "line\nbreak\t", "日本語 𝄞 é́", "a", "▁ real", "<0x41> <s>", "x" * 3000, "no" * 900 + " end"]


def all_ways(vocabulary, word):
    """Every segmentation of one word with its probability."""
    pieces = {p: s for p, s in zip((vocabulary.pieces[i] for i in vocabulary.ids), vocabulary.scores)}
    ways = [((), 0.0, 0)]
    done = {}
    while ways:
        path, log, at = ways.pop()
        if at == len(word):
            done[path] = log
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in pieces:
                ways.append(((*path, word[at:end]), log + pieces[word[at:end]], end))
    total = np.logaddexp.reduce(list(done.values()))
    return {path: np.exp(log - total) for path, log in done.items()}


def test_segmentations_spell_the_text(spark):
    rows = documents(6)[:120] + [(10**6 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, ids string")
    found = S.sample_pieces(docs, MODEL, samples=3)
    got, plain = defaultdict(list), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in S.decode_pieces(found, MODEL).collect():
        got[r.doc_id].append((r.sample, r.ids, r.text, r.score))
        assert 0 <= r.score <= 1 and r.n_pieces == len(r.ids) // 4
        if "▁" not in r.text:
            assert plain.decode(np.frombuffer(r.ids, "<i4").tolist()) == r.text
    for i, t in rows:
        assert {x[2].replace("▁", " ") for x in got[i]} == {(t or "").replace("▁", " ")}
        assert len({x[1] for x in got[i]}) == len(got[i]) == (3 if "w" in (t or "") and t.count(" ") > 2 else len(got[i]))
    again = {(r.doc_id, r.sample): r.ids for r in S.sample_pieces(docs.repartition(3), MODEL, samples=3).collect()}
    assert again == {(i, k): ids for i, v in got.items() for k, ids, _, _ in v}


def test_documents_get_ids_and_text(spark, tmp_path):
    rows = documents(7)[:40]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got, plain = S.document_segmentations(spark, str(tmp_path)).collect(), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert {(r.doc_id, r.text) for r in got} == {(i, t or "") for i, t in rows}
    assert all(plain.decode(np.frombuffer(r.ids, "<i4").tolist()) == r.text for r in got)


def test_samples_follow_the_probabilities():
    vocabulary = S.vocabulary_at(MODEL)
    want = all_ways(vocabulary, "▁then")
    lattice = S.Lattice(vocabulary, [b" other", b" then"])
    first, among, scores, n = Counter(), Counter(), Counter(), 20000
    for seed in range(n):
        drawn = S.sample(lattice, np.array([1]), 2, np.random.Generator(np.random.SFC64(seed)))
        paths = [tuple(vocabulary.pieces[i] for i in S.piece_ids(vocabulary, lattice, p[0], p[1])) for p, _, _ in drawn]
        first[paths[0]] += 1
        among.update(paths)
        for path, (_, log, score) in zip(paths, drawn):
            assert log == pytest.approx(np.log(want[path]), abs=1e-4)
            scores[path] += 1 / score
    # Without replacement, the second is drawn from what the first leaves.
    second = {b: sum(p * want[b] / (1 - p) for a, p in want.items() if a != b) for b in want}
    for path, p in want.items():
        assert first[path] / n == pytest.approx(p, abs=0.015)
        assert among[path] / n == pytest.approx(p + second[path], abs=0.015)
        if p > 0.01:
            assert scores[path] / n == pytest.approx(1, abs=0.15)  # scores undo the choice


def test_all_segmentations_of_a_short_word():
    vocabulary = S.vocabulary_at(MODEL)
    lattice = S.Lattice(vocabulary, [b" the"])
    drawn = S.sample(lattice, np.array([0]), 100, np.random.Generator(np.random.SFC64(1)))
    assert len(drawn) == len({p.tobytes() for p, _, _ in drawn}) == len(all_ways(vocabulary, "▁the"))
    assert all(score == 1 for _, _, score in drawn)


def test_texts_drawn_together_are_as_drawn_alone():
    vocabulary, rows = S.vocabulary_at(MODEL), [t.encode() for _, t in documents(8)[:60] if t] + [t.encode() for t in ODD]
    places = {}
    texts = [np.array([places.setdefault(w, len(places)) for w in S.WORD.findall(b" " + t)]) for t in rows]
    lattice = S.Lattice(vocabulary, list(places))
    assert len(lattice.ids) < 8 * len(lattice.characters)  # only lengths that are pieces take room
    randoms = [[np.random.Generator(np.random.SFC64(i)) for i in range(len(texts))] for _ in range(2)]
    together = S.sample_texts(lattice, texts, 2, randoms[0])
    for text, random, found in zip(texts, randoms[1], together):
        alone = S.sample(lattice, text, 2, random)
        assert [(p.tolist(), log, score) for p, log, score in alone] == [(p.tolist(), log, score) for p, log, score in found]


def test_empty_table(spark):
    assert S.sample_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
