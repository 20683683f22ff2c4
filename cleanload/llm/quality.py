"""Quality rules for documents, kept as a ledger of failure bits.

``ledger`` reads each text once, stores what it measured and sets one bit for
every rule that the text fails.  Policies are sets of rules by version; they
and the ablation of a policy work on the bits alone, so trying another policy
never reads a text again.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .words import WordHashes, covered, texts, windows

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted", "n_echoes"]
SHOUTED = re.compile(r"[^\W\d_a-z]{2,}")


class Rule(NamedTuple):
    name: str
    fails: str  # SQL condition over the measures


#: A rule's place is its bit, so rules are only ever added at the end.
RULES = [
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_shouted > n_words"),
    Rule("echoed_words", "100 * n_echoes > 30 * n_words"),
]
BASE = ("too_few_words", "repeated_passages")
POLICIES = {
    "base": BASE,
    "v1": tuple(r.name for r in RULES),
}


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def measure(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.split()
    n = len(words)
    repeated = 0
    hashed = hashes.of(words)
    runs = windows(hashed, REPEAT_WINDOW)
    if len(runs):
        _, inverse, times = np.unique(runs, return_inverse=True, return_counts=True)
        if len(times) < len(runs):
            repeated = int(covered(np.flatnonzero(times[inverse] > 1), REPEAT_WINDOW, n).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b" ".join(words).decode(errors="replace")
    shouted = 0 if joined.islower() else sum(map(str.isupper, joined.split(" ")))
    return (n, len(joined) - max(n - 1, 0), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), shouted,
            int(np.count_nonzero(hashed[1:] == hashed[:-1])))


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(row, measures..., failed)`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep``, all by default, so none of
    their names can clash with a measure.  ``failed`` has bit i set if the text
    fails rule i.  A NULL text is an empty one: all measures are 0 and only
    ``too_few_words`` fails.  Repeated rows stay, each with its own entry.
    """
    keep = keep or docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       *[F.col(text).alias("text")] * (text not in keep))  # no text is sent twice

    def measured(batches):
        hashes = WordHashes()
        for batch in batches:
            inside = {"text": batch.column("row").field(text)} if text in keep else None
            found = [measure(t, hashes) for t in texts(pa.record_batch(inside) if inside else batch)]
            columns = np.array(found, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["row", *MEASURES])

    schema = StructType([rows.schema["row"], *[StructField(m, LongType()) for m in MEASURES]])
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return rows.mapInArrow(measured, schema).withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger entry fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only
    it rejects and that dropping the rule would bring back."""
    applied = mask(policy)
    sums = entries.groupBy(F.col("failed").bitwiseAND(F.lit(applied)).alias("bits")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
             for i, r in enumerate(RULES) if applied >> i & 1]
    return (sums.select("bits", "n", F.explode(F.array(*rules)).alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures, the base verdict and the full one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return ledger(docs, keep=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, unchanged."""
    return ledger(docs).where(passes(policy)).select("row.*")
