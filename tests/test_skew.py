"""Salted joins equal plain joins, with a key holding a third of the rows."""

import pytest
from pyspark.sql import functions as F

from cleanload.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up fact rows: key 7 holds a third of them, some keys are NULL,
    # some have no parent, and rows repeat.
    child = (spark.range(0, 3000)
             .select(F.col("id").alias("row"),
                     F.when(F.col("id") % 3 == 0, F.lit(7))
                      .when(F.col("id") % 97 == 0, F.lit(None))
                      .otherwise(F.col("id") % 50).cast("long").alias("k")))
    child = child.unionByName(child.where(F.col("row") < 30))
    parent = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)] + [(7, "seven")],
                                   "k long, name string")
    return child, parent


def rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_hot_keys_finds_the_heavy_key(skewed):
    child, _ = skewed
    assert hot_keys(child, "k", 0.2) == [7]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    child, parent = skewed
    plain = child.join(parent, "k", how)
    salted = salted_join(child, parent, "k", how, hot=[7], salts=8)
    assert sorted(salted.columns) == sorted(plain.columns)
    assert rows(salted) == rows(plain.select(*salted.columns))


def test_components_with_a_value_shared_by_a_third_of_ids(spark):
    from cleanload.operators.entity import connected_components, link_by_shared_values
    # Made-up contact rows: every third id shares one junk email, ids also
    # chain through phones in pairs, and some ids have no contact at all.
    rows = []
    for i in range(1, 601):
        rows.append((i, "junk@x.zz" if i % 3 == 0 else f"u{i}@x.zz", f"p{(i + 1) // 2}" if i % 5 else None))
    df = spark.createDataFrame(rows, "id long, email string, phone string")
    edges = link_by_shared_values(df, "id", "email").unionByName(link_by_shared_values(df, "id", "phone"))
    got = {r.id: r.component for r in connected_components(df.select("id"), edges, "id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = {}
    for i, email, phone in rows:
        find(i)
        for v in (("e", email), ("p", phone)):
            if v[1] is not None:
                groups.setdefault(v, []).append(i)
    for ids in groups.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {i: min(j for j in parent if find(j) == find(i)) for i in parent}
    assert got == want


def test_components_of_a_long_shuffled_chain(spark):
    import random

    from cleanload.operators.entity import connected_components
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 5000]], "id long")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in ids}, 5000: 5000}


def test_null_keys_are_spread_and_match_nothing(spark):
    child = spark.range(600).selectExpr("id", "if(id % 3 = 0, null, id % 7) AS k")
    parent = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(child, parent, "k", how, hot=())
        want = child.join(parent, "k", how).select(*got.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_copies_come_back_whatever_their_number(spark, monkeypatch):
    from cleanload.operators import constraints as K
    monkeypatch.setattr(K, "COPIES_AT_ONCE", 10)
    rows = spark.createDataFrame([("a", 1), ("b", 10), ("c", 37), ("d", 0)], "k string, n long")
    got = sorted((r.k, r.copy) for r in K.expand_copies(rows, "n").collect())
    assert got == [(k, i) for k, n in (("a", 1), ("b", 10), ("c", 37)) for i in range(n)]


def test_keys_of_whole_tables_are_not_broadcast(spark):
    from cleanload.operators.load import key_flag
    from cleanload.operators.profile import anti_join, semi_join
    rows, keys = (spark.range(n).withColumnRenamed("id", "k") for n in (100, 10))
    for df in (anti_join(rows, keys, "k"), semi_join(rows, keys, "k", [1]), key_flag(rows, keys, "k", "known"),
               salted_join(rows, keys, "k", "left", hot=())):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
