"""Approximate and entity-resolution queries against brute-force answers."""

import pytest
from pyspark.sql import functions as F

from cleanload.operators import entity as E
from cleanload.plans import assessment, entity, reporting
from cleanload.plans.retail import cleansed_customers, legacy_customers, legacy_orders

from conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_two_percent(spark, scale):
    root = tables_dir(scale)
    got = {(r.table_name, r.column_name): r.approx_distinct
           for r in assessment.approx_distinct_profile(spark, root).collect()}
    for table, df in (("legacy_customers", legacy_customers(spark, root)),
                      ("legacy_orders", legacy_orders(spark, root))):
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for col, n in exact.items():
            assert abs(got[(table, col)] - n) <= 0.02 * n, (table, col, got[(table, col)], n)


def test_approx_quantiles_meet_rank_bounds(spark):
    root = tables_dir("sf0.01")
    got = assessment.approx_amount_quantiles(spark, root).collect()
    pdf = spark.read.parquet(f"{root}/reporting_orders.parquet").toPandas()
    pdf = pdf[pdf.order_amount.notna()]
    pdf["amount"] = pdf.order_amount.astype(float)
    for r in got:
        grp = pdf[pdf.order_status.isna()] if r.order_status is None else pdf[pdf.order_status == r.order_status]
        values = grp.amount.sort_values().to_numpy()
        assert r.amount_rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = (values <= v).mean()
            below = (values < v).mean()
            assert at_most >= q - 0.001 and below <= q + 0.001
            exact = values[max(0, int(-(-q * len(values) // 1)) - 1)]
            assert abs(v - exact) <= 0.05 * abs(exact) + 1e-9


def test_top_customers(spark):
    root = tables_dir("sf0.01")
    got = assessment.approx_top_customers(spark, root, k=20).collect()
    counts = (legacy_orders(spark, root).where("customer_id is not null")
              .groupBy("customer_id").count().toPandas().set_index("customer_id")["count"])
    n = counts.sum()
    kth = counts.sort_values(ascending=False).iloc[19]
    assert [r.rank for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.approx_orders - counts[r.customer_id]) <= 0.001 * n
        assert counts[r.customer_id] >= kth - 0.002 * n
    heavy = set(counts[counts > 0.01 * n].index)
    assert heavy <= {r.customer_id for r in got}


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    root = tables_dir(scale)
    rows = cleansed_customers(legacy_customers(spark, root)).select("customer_id", "email", "phone").collect()
    uf = UnionFind()
    by_value = {}
    for r in rows:
        uf.find(r.customer_id)
        for kind, v in (("e", r.email), ("p", r.phone)):
            if v is not None:
                by_value.setdefault((kind, v), []).append(r.customer_id)
    for ids in by_value.values():
        for other in ids[1:]:
            uf.union(ids[0], other)
    comps = {}
    for node in list(uf.p):
        comps.setdefault(uf.find(node), []).append(node)
    want = sorted((n, min(ms), len(ms)) for ms in comps.values() if len(ms) >= 2 for n in ms)
    got = sorted(tuple(r) for r in entity.duplicate_customer_clusters(spark, root).collect())
    assert got == want


def brute_force_pairs(rows, threshold=0.8):
    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}
    best = {}
    items = [(cid, grams(name)) for cid, name in rows]
    items = [(c, g) for c, g in items if g]
    for i in range(len(items)):
        for j in range(i + 1, len(items)):
            (a, ga), (b, gb) = items[i], items[j]
            if a == b:
                continue
            sim = len(ga & gb) / len(ga | gb)
            if sim >= threshold:
                key = (min(a, b), max(a, b))
                best[key] = max(best.get(key, 0), sim)
    return best


def names_of(spark, df):
    return [(r.customer_id, r.name) for r in
            df.select("customer_id", entity.name_key().alias("name")).distinct().collect()]


def test_near_duplicates_match_brute_force(spark):
    root = tables_dir("sf0.001")
    want = brute_force_pairs(names_of(spark, legacy_customers(spark, root)))
    got = {(r.customer_id_a, r.customer_id_b): r.similarity
           for r in entity.near_duplicate_customers(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_similarity_join_on_built_strings(spark):
    # Made-up names: near misses, exact 0.8 boundary cases, short and accented strings.
    words = ["john smith", "jon smith", "john smyth", "johnny smith", "ab", "abc", "abcd",
             "abcde", "abcdef", "zoë müller", "zoe müller", "zoë muller", "aaaa", "aaaaa",
             "smith john", "a b c d e f", "abcdefghij", "abcdefghik", "bcdefghij"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = {(r.a, r.b): r.similarity for r in E.trigram_similarity_pairs(df, "s", 0.8).collect()}
    want = {}
    for i, a in enumerate(sorted(set(words))):
        for b in sorted(set(words))[i + 1:]:
            ga = {a[k:k + 3] for k in range(len(a) - 2)}
            gb = {b[k:k + 3] for k in range(len(b) - 2)}
            if ga and gb and 5 * len(ga & gb) >= 4 * len(ga | gb):
                want[(a, b)] = len(ga & gb) / len(ga | gb)
    assert got.keys() == want.keys()


def test_match_model_quality_and_symmetry(spark):
    root = tables_dir("sf0.01")
    agreement = entity.duplicate_match_agreement(spark, root).first()
    assert agreement.held_out_rows > 0 and agreement.agreement >= 0.9
    scored = entity.duplicate_match_model(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/duplicate_reviews.parquet").count()
    reviews = spark.read.parquet(f"{root}/duplicate_reviews.parquet")
    swapped = reviews.select("review_id", F.col("customer_id_b").alias("customer_id_a"),
                             F.col("customer_id_a").alias("customer_id_b"))
    profiles = entity._profiles(spark, root)
    f1 = entity.pair_features(reviews.select("review_id", "customer_id_a", "customer_id_b"), profiles)
    f2 = entity.pair_features(swapped, profiles)
    assert sorted(map(tuple, f1.collect())) == sorted(map(tuple, f2.collect()))


def test_layout_round_trip_and_pruning(spark):
    root = tables_dir("sf0.01")
    from cleanload.sources.layout import partition_value, write_layout
    from cleanload.sources.tables import new_work_dir
    src = spark.read.parquet(f"{root}/reporting_orders.parquet").withColumn(
        "order_status", F.expr("if(order_id % 50 = 0, '', order_status)"))
    table = write_layout(src, f"{new_work_dir(spark, 'layout-test')}/o", "order_status", "customer_id", 4)
    back = spark.table(table).select(*src.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    assert back.where("order_status = ''").count() and back.where("order_status is null").count()
    shipped = spark.table(table).where(F.col("order_status_partition") == partition_value(F.lit("Shipped")))
    plan = shipped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_status_partition" in plan and "=Shipped" in plan
    assert shipped.select("order_status").distinct().collect() == [("Shipped",)]
    assert len(spark.table(table).inputFiles()) <= 4 * src.select("order_status").distinct().count()
    src = spark.read.parquet(f"{root}/reporting_orders.parquet")
    got = {r.order_status: (r.row_count, r.customers)
           for r in reporting.layout_reporting_orders(spark, root).collect()}
    want = src.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_distinct("customer_id").alias("c")).collect()
    assert got == {r.order_status: (r.n, r.c) for r in want}


def test_a_key_with_most_rows_is_laid_out_by_several_tasks(spark):
    import uuid

    from cleanload.sources.layout import gather_buckets, write_layout
    from cleanload.sources.tables import new_work_dir
    rows = spark.range(2000).selectExpr("id", "if(id % 10 = 0, id, 7) AS k", "if(id % 3 = 0, 'a', 'b') AS s")
    tasks = gather_buckets(rows, "k", 8).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 1200
    table = write_layout(rows, f"{new_work_dir(spark, 'layout-test')}/{uuid.uuid4().hex}", "s", "k", 8)
    counts = spark.table(table).groupBy("k").count()  # each bucket on its own, without a shuffle
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, rows.groupBy("k").count().collect()))


def test_similar_strings_are_found_and_others_hardly_meet(spark):
    import random

    from cleanload.operators import entity as E
    pick = random.Random(3)  # made-up names of few syllables, short ones too
    texts = sorted({"".join(pick.choices(["an", "ber", "lo", "x", "mira", " "], k=pick.randint(1, 7))) for _ in range(400)})
    grams = {t: {t[i:i + 3] for i in range(len(t) - 2)} for t in texts}
    strings = spark.createDataFrame([(t,) for t in texts], "t string")
    for threshold, num, den in ((0.3, 3, 10), (0.8, 4, 5)):
        want = {(a, b) for a in texts for b in texts if a < b and grams[a] and grams[b]
                and len(grams[a] & grams[b]) * den >= len(grams[a] | grams[b]) * num}
        got = [(r.a, r.b) for r in E.trigram_similarity_pairs(strings, "t", threshold).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    # Strings that share a rare gram and no more have no signature in common.
    base = spark.createDataFrame([(f"s{i}", 12, 0, [1, *range(100 * i, 100 * i + 11)]) for i in range(1, 50)],
                                 "s string, n int, bits long, ordered array<long>")
    assert E.signatures(base, F.lit(5), F.lit(3)).groupBy("sig").count().where("count > 1").isEmpty()


def test_near_duplicates_match_brute_force_on_odd_rows(spark):
    root = tables_dir("odd")
    want = brute_force_pairs(names_of(spark, legacy_customers(spark, root).where("customer_id is not null")))
    got = {(r.customer_id_a, r.customer_id_b): r.similarity
           for r in entity.near_duplicate_customers(spark, root).collect()}
    assert set(got) == set(want)
