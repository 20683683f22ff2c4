"""Quality measures against plain loops, and the ledger's policies."""

from collections import Counter

from pyspark.sql import functions as F

from cleanload.llm import quality as Q

TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 5, "é ü # $$\nsame line\nsame line\n\n\nsame line",
         "x " * 3000, " ".join(f"w{i}" for i in range(300)), "LOUD WORDS " * 15, "tail\r\ntail\r\n",
         " ".join(f"w{i % 23}" for i in range(60)), "*** " * 25]


def plain(text):
    text = text or ""
    words = text.encode().split()
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    hit = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def test_measures_equal_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, n_words long")
    got = Q.ledger(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                "n_repeat_words", "failed", F.col("row.n_words").alias("own")).collect()
    assert len(got) == len(TEXTS) * 2
    for r in got:
        want = plain(TEXTS[r.doc_id % len(TEXTS)])
        assert tuple(r)[1:6] == want and r.own == 7
        assert bool(r.failed & Q.mask("base")) == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_policies_and_ablation_use_the_bits(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    kept = {r.doc_id for r in Q.keep_good(docs).collect()}
    assert kept == {7}
    entries = Q.ledger(docs).cache()
    rows = {r.rule: r for r in Q.ablation(entries, "v1").collect()}
    bits = [r.failed for r in entries.collect()]
    for i, rule in enumerate(Q.RULES):
        n, only = sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits)
        assert (rows[rule.name].n_failed, rows[rule.name].n_only_this) == (n, only) if rule.name in rows else n == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert Q.keep_good(docs).count() == 0 and Q.ledger(docs).count() == 0
