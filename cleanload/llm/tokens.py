"""Counting the tokens of texts without making them.

Byte-pair encoding starts from the characters of a word and merges neighbours,
always the pair that comes first in the tokenizer's list of merges.  So a word has
as many tokens as characters, less one for each merge, and no token is ever looked up.
Words come back again and again, so each task remembers how many tokens they have.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import texts

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 100  # bytes
SIGNS = b".,;:!?"
PLACE = (1 << 40) - 1
NONE: dict[str, int] = {}


def merges(symbols: list[str], ranks: dict[str, dict[str, int]]) -> int:
    """How many merges byte-pair encoding makes in a word.

    ``ranks[left][right]`` is the rank of a pair.  A heap gives the pair of lowest
    rank, the leftmost of several.  Symbols form a linked list, so a merge takes the
    same time anywhere in the word.  Pairs that a merge broke up stay in the heap
    and are skipped.
    """
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = []  # ranks above places, in one number
    for at in range(end - 1):
        if (rank := ranks.get(symbols[at], NONE).get(symbols[at + 1])) is not None:
            heap.append(rank << 40 | at)
    heapify(heap)
    made = 0
    while heap:
        top = heappop(heap)
        at = top & PLACE
        right = after[at]
        if right == end or ranks.get(left := symbols[at], NONE).get(symbols[right]) != top >> 40:
            continue
        symbols[at] = merged = left + symbols[right]
        symbols[right] = ""  # in no pair
        after[at] = beyond = after[right]
        made += 1
        if beyond < end:
            before[beyond] = at
            if (rank := ranks.get(merged, NONE).get(symbols[beyond])) is not None:
                heappush(heap, rank << 40 | at)
        if at and (rank := ranks.get(symbols[before[at]], NONE).get(merged)) is not None:
            heappush(heap, rank << 40 | before[at])
    return made


class TokenCounter(dict):
    """The tokens of words without white space, by the rules in a byte-level BPE
    file of the tokenizers library; remembers every short word it has counted.

    The file's tokens must not span white space or both letters and signs, or words
    couldn't be counted one by one.  A special token's string in a text counts as
    that token, wherever it stands.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.ranks = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks.setdefault(left, {})[right] = rank
        self.suffix = model.get("end_of_word_suffix") or ""
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        if [piece for piece, _ in self.split(self.normalize("a \n b,!"))] != ["a", "b", ",!"]:
            raise ValueError(f"{path} joins words with white space or signs")
        special = [t.content for t in rules.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pieces = {}

    def piece(self, piece: str) -> int:
        """The tokens of a run of letters, a digit or a run of signs."""
        if (n := self.pieces.get(piece)) is None:
            n = len(piece) - merges([*piece[:-1], piece[-1] + self.suffix], self.ranks)
            if len(piece) <= LONGEST_REMEMBERED:
                self.pieces[piece] = n
        return n

    def __missing__(self, word: bytes) -> int:
        stem = word.rstrip(SIGNS)
        if len(stem) < len(word) and stem[-1:].isalnum():  # signs after a letter are apart
            n = self[stem] + self.piece(word[len(stem):].decode())
        else:
            between = self.special.split(word.decode(errors="replace"))
            n = len(between) - 1 + sum(self.piece(p) for part in between if part for p, _ in self.split(self.normalize(part)))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = n
        return n

    def count(self, text: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.pieces.clear()
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens)`` for every row of ``docs``.

    ``tokenizer`` is a file that every executor can read.  A NULL or blank text has
    no tokens; long texts are counted whole; repeated rows stay.
    """
    def count(batches):
        counter = token_counter(tokenizer)
        for batch in batches:
            found = np.array([(len(t), counter.count(t)) for t in texts(batch)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every document and whether they exceed ``LIMIT``."""
    counts = token_counts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
