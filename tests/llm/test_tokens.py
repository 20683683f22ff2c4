"""Token counts against the tokenizers library."""

import os
import random
import time

import pytest

from cleanload.llm import tokens as T

PATH = os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER)
# Made-up scraps, among them special tokens, marks that combine, and white space of all kinds.
SCRAPS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "é", "É", "é", "́", "\x85", "\x1c", "\x0b", " ",
          "\n", "'s", "'S", "it's", "don't", "١", "¹", "İ", "ß", "Σ", "日本", "😀", "‍", "a", "B", "_",
          "-", " ", " ", " ", "ﬁ", "12", "\0", "가", "the", "ing", ",", ".!", "?"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library(spark, library):
    r = random.Random(3)
    rows = [None, "", " \n", "word " * 50_000, *["".join(r.choices(SCRAPS, k=r.randrange(1, 30))) for _ in range(3000)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows * 2)], "doc_id long, text string, n_tokens int").repartition(5)
    got = {(r.doc_id, r.n_bytes, r.n_tokens) for r in T.token_counts(docs, PATH).collect()}
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(rows * 2)}
    assert got == want


def test_a_word_of_a_million_letters_takes_seconds():
    start = time.perf_counter()
    assert 0 < T.token_counter(PATH).count(b"a" * 1_000_000) < 500_000
    assert time.perf_counter() - start < 60


def test_words_are_counted_again_after_they_were_forgotten(monkeypatch, library):
    monkeypatch.setattr(T, "REMEMBERED_WORDS", 5)
    counter = T.TokenCounter(PATH)
    for text in ["one two three four five six seven", "one two eight, nine", "one two three four five six seven"] * 3:
        assert counter.count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids)


def test_a_tokenizer_with_white_space_in_its_tokens_is_refused():
    with pytest.raises((ValueError, AttributeError)):
        T.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_empty_table(spark):
    assert T.token_counts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
