"""Entity resolution over customer keys: linking, clustering, similarity.

* ``link_by_shared_values`` turns "ids sharing a value" into edges without
  emitting all pairs of a value group: every id is linked to the smallest id
  of the group (a star), which has the same connected components.
* ``connected_components`` labels every node with the smallest node of its
  component by drawing each component into a star around that node; the
  lineage is cut every round with a reliable checkpoint.
* ``trigram_similarity_pairs`` finds all pairs of strings whose trigram sets
  have Jaccard similarity of at least a threshold, exactly, by prefix
  filtering: sets are ordered rarest gram first, and two sets that reach the
  threshold must share several grams among their first few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skew import hot_keys, salted_join

SHARED_GRAMS = 3


def link_by_shared_values(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """Edges ``(src, dst)`` linking every node to the smallest node sharing
    one of its non-NULL values."""
    p = pairs.where(F.col(value).isNotNull()).select(node, value).distinct()
    hubs = p.groupBy(value).agg(F.min(node).alias("hub"))
    return (salted_join(p, hubs, value, "inner", hot_keys(pairs, value))
             .where(F.col(node) != F.col("hub"))
             .select(F.col(node).alias("src"), F.col("hub").alias("dst")))


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``(node, component)`` with the component's smallest node as label.

    Alternates two steps until no edge changes.  The first links every larger
    neighbour of a node to the smallest node next to it, the second does the
    same for the smaller neighbours.  Both keep the components and pull them
    towards stars around their smallest node, so a chain of n nodes needs
    rounds in the order of log n, and a component of any length is finished.
    Each step is one pre-aggregated minimum per node and a join back on the
    node, whose skewed partitions adaptive execution splits.
    """
    e = _checkpointed(edges.where(F.col("src") != F.col("dst"))
                      .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                      .distinct())
    seen = _fingerprint(e)
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(least, "u")
        small = (linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        e = _checkpointed(small)
        now = _fingerprint(e)
        if now == seen:
            break
        seen = now
    labels = e.groupBy(F.col("u").alias(node)).agg(F.min("v").alias("component"))
    return (nodes.select(node).distinct().join(labels, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))


def _fingerprint(edges: DataFrame):
    """Row count and an order-free checksum, equal for equal edge sets."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def trigrams(text: Column) -> Column:
    """The set of all substrings of three consecutive characters."""
    n = F.length(text)
    return F.when(n >= 3, F.array_distinct(F.transform(
        F.sequence(F.lit(1), n - 2), lambda i: F.substring(text, i, 3)))).otherwise(
        F.array().cast("array<string>"))


def trigram_codes(text: Column) -> Column:
    """The trigram set as integers: three 21-bit code points packed into one
    long, a one-to-one code that makes set operations work on primitives."""
    n = F.length(text)

    def code(i):
        return (F.shiftleft(F.ascii(F.substring(text, i, 1)).cast("long"), 42)
                + F.shiftleft(F.ascii(F.substring(text, i + 1, 1)).cast("long"), 21)
                + F.ascii(F.substring(text, i + 2, 1)).cast("long"))
    return F.when(n >= 3, F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), code))) \
            .otherwise(F.array().cast("array<bigint>"))


def signatures(base: DataFrame, prefix: Column, size: Column) -> DataFrame:
    """Every combination of ``size`` grams among the first ``prefix`` of a string's
    ``ordered`` grams, as a hash, with the position ``i`` of its last gram."""
    picked = (base.withColumns({"p": prefix.cast("int"), "size": size.cast("int"), "i": F.lit(0), "sig": F.lit(0).cast("long")})
              .where(F.col("size") <= F.col("p")))
    done = None
    for k in range(1, SHARED_GRAMS + 1):
        left = F.col("p") - (F.col("size") - k)   # leaves room for the grams still to pick
        picked = (picked.where(F.col("size") >= k)
                  .withColumn("i", F.explode(F.sequence(F.col("i") + 1, left)))
                  .withColumn("sig", F.xxhash64("sig", F.get("ordered", F.col("i") - 1))))
        full = picked.where(F.col("size") == k).select("s", "n", "bits", "size", "i", "sig")
        done = full if done is None else done.unionByName(full)
    return done


def trigram_similarity_pairs(strings: DataFrame, text: str, threshold: float) -> DataFrame:
    """All pairs ``(a, b)`` of distinct strings (``a < b``) whose trigram
    Jaccard similarity is at least ``threshold``, with the similarity.

    Exact, by prefix filtering: grams are ordered rarest first.  A pair that
    qualifies shares at least ``o`` grams, and its first k shared ones lie among
    the first ``n - o + k`` of each string.  Strings meet on such combinations of
    ``SHARED_GRAMS`` grams, which far fewer of them have in common than a single
    gram (on fewer where ``o`` is smaller).  Candidates then pass a size filter
    (``t |A| <= |B|``), a positional filter and a comparison of 64-bit gram
    sketches, and are verified on their full gram sets.  Comparisons are in
    integers (``inter * den >= union * num``), so 0.8 is not blurred by rounding.
    """
    num, den = _as_fraction(threshold)
    exploded = (strings.select(F.col(text).alias("s")).distinct()
                .select("s", F.explode(trigram_codes(F.col("s"))).alias("g")))
    freq = exploded.groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    # One row per string: its grams ordered rarest first, built once and
    # checkpointed because both sides of the candidate join read it.
    base = _checkpointed(
        exploded.join(F.broadcast(freq), "g", "inner")   # far fewer trigrams than strings
        .groupBy("s").agg(F.array_sort(F.collect_list(F.struct("f", "g"))).alias("ordered"),
                          F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(g), 64) AS int))")).alias("bits"))
        .select("s", F.col("ordered.g").alias("ordered"), "bits", F.size("ordered").alias("n")))
    n = F.col("n")
    # The least overlap of a string with any shorter one, and with any longer one.
    with_shorter = F.floor((n * num + (den - 1)) / den)
    with_longer = F.floor((n * 2 * num + (den + num - 1)) / (den + num))
    x = signatures(base, n - with_shorter + F.least(with_shorter, F.lit(SHARED_GRAMS)),
                   F.least(with_shorter, F.lit(SHARED_GRAMS))).alias("x")
    # The longer string sets the size, so the shorter one offers each size that may be asked for.
    sizes = base.withColumn("k", F.explode(F.sequence(F.least(with_shorter, F.lit(SHARED_GRAMS)).cast("int"), F.lit(SHARED_GRAMS))))
    y = signatures(sizes, F.least(n, n - with_longer + F.col("k")), F.col("k")).alias("y")
    xn, yn = F.col("x.n"), F.col("y.n")
    # The first ``size`` shared grams end at positions (i, j), so at most the grams behind
    # them are shared too; Jaccard >= num/den needs overlap * (den + num) >= num * (|x| + |y|).
    bound = F.col("x.size") + F.least(xn - F.col("x.i"), yn - F.col("y.i"))
    # A gram that only one string has changes at most one bit.
    apart = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits")))
    cand = (x.join(y.hint("merge"), (F.col("x.sig") == F.col("y.sig")) & (F.col("x.size") == F.col("y.size")), "inner")
            .where(((yn < xn) | ((yn == xn) & (F.col("y.s") < F.col("x.s"))))
                   & (yn * den >= xn * num)
                   & (bound * (den + num) >= (xn + yn) * num)
                   & (apart * (den + num) <= (xn + yn) * (den - num))))
    # Written first, so that gram sets are compared for the few pairs left and not within the join.
    pairs = _checkpointed(cand.select(F.least("x.s", "y.s").alias("a"), F.greatest("x.s", "y.s").alias("b"),
                                      (xn + yn).alias("total")).distinct())
    scored = pairs.withColumn("inter", F.size(F.array_intersect(trigram_codes(F.col("a")), trigram_codes(F.col("b")))))
    union = F.col("total") - F.col("inter")
    return (scored.where(F.col("inter") * den >= union * num)
                  .select("a", "b", (F.col("inter") / union).cast("double").alias("similarity")))


def _as_fraction(x: float, max_den: int = 1000) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(x).limit_denominator(max_den)
    return f.numerator, f.denominator


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays taken as sets (0 when both empty)."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(0.0))
