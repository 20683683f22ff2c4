"""Judging URLs by host rules and by pattern rules.

Host rules name a host with all its subdomains and the start of a path; the
longest one that fits decides.  Pattern rules are regular expressions that each
need some literal words to match.  A rule is filed under the word that is
rarest among all URLs, so the words of a URL fetch the few rules that can match
it, and only those expressions run.

All steps are DataFrame functions; nothing leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class HostRule(NamedTuple):
    host: str
    path: str
    verdict: str


class PatternRule(NamedTuple):
    name: str
    words: tuple[str, ...]  # all of them occur, as whole words, in any URL that matches
    pattern: str


HOST_RULES = [
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
]

#: What spam, gambling, adult and tracking addresses have in common.
PATTERN_RULES = [
    PatternRule("casino", ("casino",), r"://[^/?#]*\bcasino\b"),
    PatternRule("cheap_pills", ("cheap", "pills"), r"://[^/?#]*\bcheap-pills\b"),
    PatternRule("pharmacy", ("online", "pharmacy"), r"\bonline-pharmacy\b"),
    PatternRule("pharmacy", ("onlinepharmacy",), r"\bonlinepharmacy\b"),
    PatternRule("free_bets", ("free", "bets"), r"://[^/?#]*\bfree-bets\b"),
    PatternRule("poker", ("poker",), r"://[^/?#]*\bpoker\b"),
    PatternRule("porn", ("porn",), r"://[^/?#]*\bporn\b"),
    PatternRule("xxx", ("xxx",), r"://[^/?#]*\bxxx\b"),
    PatternRule("payday_loans", ("payday", "loans"), r"\bpayday-loans\b"),
    PatternRule("doubleclick", ("doubleclick", "net"), r"://([^/?#]*\.)?doubleclick\.net(/|$)"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = F.regexp_extract(url, shape, 1), F.regexp_extract(url, shape, 2)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def host_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def url_words(url: Column) -> Column:
    """The different words of a URL: runs of letters and digits, in lower case."""
    return F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))


def matching_patterns(urls: DataFrame, rules: list[PatternRule]) -> DataFrame:
    """``(url, pattern)``: each different URL that a rule matches, with the
    first such rule by name."""
    index = urls.sparkSession.createDataFrame(
        [(r.name, r.pattern, w) for r in rules for w in r.words], "name string, pattern string, word string")
    words = urls.select("url", F.explode(url_words(F.col("url"))).alias("word"))
    # The rule list is an argument of the job and as long as a person wrote it.
    counts = words.join(F.broadcast(index.select("word").distinct()), "word").groupBy("word").count()
    filed = (index.join(F.broadcast(counts), "word", "left").groupBy("name", "pattern")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.col("word")))["word"].alias("word")))
    return (words.join(F.broadcast(filed), "word").where(F.expr("lower(url) rlike pattern"))
            .groupBy("url").agg(F.min("name").alias("pattern")))


def judge(pages: DataFrame, url: str = "url", host_rules: list[HostRule] | None = None,
          pattern_rules: list[PatternRule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``(row, host, path, rule, verdict, pattern)`` for every row of ``pages``.

    ``row`` holds the columns named in ``keep``, all by default.  A host rule
    decides where one fits; else a matching pattern rule blocks and anything
    else, NULL and malformed URLs included, is allowed.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep or pages.columns]).alias("row"), F.col(url).alias("url"))
    matched = matching_patterns(rows.select("url").where("url is not null"),
                                PATTERN_RULES if pattern_rules is None else pattern_rules)
    host, path = host_and_path(F.col("url"))
    return (rows.join(matched, "url", "left").withColumns({"host": host, "path": path})
            .withColumn("fit", host_rule(F.col("host"), F.col("path"), HOST_RULES if host_rules is None else host_rules))
            .select("row", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("pattern").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict"), "pattern"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge(pages, keep=["page_id"]).select("row.page_id", "host", "path", "rule", "verdict", "pattern")
