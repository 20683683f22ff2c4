"""Merge proposals against the stewards' labels, and what they promise to move."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cleanload.plans import merges as P
from cleanload.plans import migration as M
from cleanload.sources.store import TableStore

from conftest import tables_dir


def test_proposals_agree_with_stewards_and_list_their_orders(spark):
    root, work = tables_dir("sf0.01"), tempfile.mkdtemp(prefix="merges-")
    groups = P.customer_merge_proposals(spark, root, work).collect()
    group = {k: g.surviving_customer_id for g in groups for k in [g.surviving_customer_id, *g.merged_customer_ids]}
    assert len(group) == sum(1 + len(g.merged_customer_ids) for g in groups) > 50  # no key twice
    held = [r for r in spark.read.parquet(f"{root}/duplicate_reviews.parquet").collect()
            if r.review_id % 2 and r.same_person is not None]
    agree = sum((r.customer_id_a == r.customer_id_b or group.get(r.customer_id_a, -1) == group.get(r.customer_id_b, -2))
                == r.same_person for r in held)
    assert len(held) >= 40 and agree >= 0.9 * len(held)

    orders = {}
    for r in spark.read.parquet(f"{root}/legacy_orders.parquet").select("customer_id", "order_id").distinct().collect():
        orders.setdefault(r.customer_id, set()).add(r.order_id)
    moves = {(r.from_customer_id, r.to_customer_id, r.order_id)
             for r in TableStore(spark, work, schemas={P.MOVES: P.MOVES_SCHEMA}).read(P.MOVES).collect()}
    want = set()
    for g in groups:
        assert g.merged_customer_ids == sorted(g.merged_customer_ids)
        keys = [g.surviving_customer_id, *g.merged_customer_ids]
        assert g.surviving_customer_id == min(keys, key=lambda k: (-len(orders.get(k, ())), k))
        assert g.orders_to_move == len(set().union(*(orders.get(k, set()) for k in g.merged_customer_ids)))
        want |= {(k, g.surviving_customer_id, o) for k in g.merged_customer_ids for o in orders.get(k, ())}
    assert moves == want


def test_the_key_with_most_orders_survives(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "customer_id_a long, customer_id_b long")
    orders = spark.createDataFrame([(10, 3), (11, 3), (12, 1), (13, None)], "order_id long, customer_id long")
    got = {r.customer_id: r.surviving_customer_id for r in P.merge_groups(pairs, orders).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 7: 7, 8: 7}
    assert P.merge_groups(pairs.where(F.lit(False)), orders).count() == 0


def plain_merges(reviews, customers, orders):
    """``{key: (survivor, its orders)}`` and the keys of groups held back, one review at a time."""
    pairs = {}
    for r in reviews:
        pair = frozenset((r.customer_id_a, r.customer_id_b))
        if r.same_person is not None and len(pair) == 2 and pair <= customers:
            pairs.setdefault(pair, {}).setdefault(r.reviewed_at, set()).add(r.same_person)
    decided = {p: times[max(times)] for p, times in pairs.items()}
    groups = {}
    for pair in (p for p, d in decided.items() if d == {True}):
        group = set().union(*(groups.get(k, {k}) for k in pair))
        groups.update(dict.fromkeys(group, group))
    count, moves, held = Counter(orders), {}, set()
    for group in groups.values():
        if any(p <= group and d == {False} for p, d in decided.items()):
            held |= group
            continue
        best = min(group, key=lambda k: (-count[k], k))
        moves.update({k: (best, count[k]) for k in group if k != best})
    return moves, held


def test_decided_merges_move_orders_once(spark):
    root, work = tables_dir("sf0.01"), tempfile.mkdtemp(prefix="merges-")
    store = P.open_merge_store(spark, work, root)
    M.run_loads(store, M.Source.at(spark, root))
    before = {r.order_id: r for r in store.read(M.ORDERS).collect()}
    customers = {r.customer_id for r in store.read(M.CUSTOMERS).collect()}
    reviews = spark.read.parquet(f"{root}/duplicate_reviews.parquet").collect()
    want, _ = plain_merges(reviews, customers, [r.customer_id for r in before.values()])
    got = {r.customer_id: (r.surviving_customer_id, r.orders_moved) for r in P.apply_customer_merges(spark, root, work).collect()}
    assert got == want and sum(n for _, n in want.values()) > 20
    after = {r.order_id: r for r in store.read(M.ORDERS).collect()}
    assert after.keys() == before.keys() and {r.customer_id for r in store.read(M.CUSTOMERS).collect()} == customers
    for k, old in before.items():
        to = want.get(old.customer_id, (old.customer_id,))[0]
        assert after[k].asDict() == {**old.asDict(), "customer_id": to}
    again = P.apply_customer_merges(spark, root, work).collect()
    assert {r.customer_id: r.surviving_customer_id for r in again} == {k: s for k, (s, _) in want.items()}
    assert not any(r.orders_moved for r in again)


def test_the_latest_review_decides_and_torn_groups_wait(spark):
    """Made-up reviews: a pair taken back, one undecided, a group that holds two persons."""
    day = dt.datetime(2024, 1, 1)
    reviews = spark.createDataFrame([
        (1, 2, True, day), (2, 1, False, day + dt.timedelta(1)),                    # taken back
        (3, 4, True, day), (4, 3, False, day),                                      # undecided
        (5, 6, True, day), (6, 7, True, day), (7, 5, False, day),                   # torn
        (8, 9, True, day), (9, 10, True, day), (9, 9, True, day), (8, 99, True, day), (8, 1, None, day),
    ], "customer_id_a long, customer_id_b long, same_person boolean, reviewed_at timestamp")
    store, now = P.open_merge_store(spark, tempfile.mkdtemp(prefix="merges-"), None), M.L.utc_now()
    store.commit(M.CUSTOMERS, spark.createDataFrame([(i, "A", "B", *[None] * 5, now) for i in range(1, 11)], M.REPORTING_CUSTOMERS), "a")
    orders = [8, 9, 9, 10, 1, 5, 6, 7]
    store.commit(M.ORDERS, spark.createDataFrame([(i, c, None, None, None, now) for i, c in enumerate(orders)], M.REPORTING_ORDERS), "a")
    revision, merged = P.merge_customers(store, reviews)
    assert {tuple(r) for r in merged.collect()} == {(8, 9), (10, 9)}
    assert {r.customer_id for r in store.read_added(P.HELD_BACK, revision).collect()} == {5, 6, 7}
    assert {(r.order_id, r.customer_id) for r in store.read(M.ORDERS).collect()} == {
        (i, 9 if c in (8, 10) else c) for i, c in enumerate(orders)}
    assert plain_merges(reviews.collect(), set(range(1, 11)), orders) == ({8: (9, 1), 10: (9, 1)}, {5, 6, 7})


def test_namesakes_with_nothing_else_in_common_are_no_candidates(spark):
    """Made-up customers: 60 namesakes, of whom two also share town, state and day."""
    root = tempfile.mkdtemp(prefix="namesakes-")
    rows = [(i, "Anna", "Berglund", None, None, f"Town{i}", None, None) for i in range(60)]
    rows += [(i, "Anna", "Berglund", None, None, "Lund", "NY", "2020-01-02") for i in (60, 61)]
    spark.createDataFrame(rows, P.entity.legacy_customers(spark, tables_dir("sf0.001")).schema).write.parquet(
        f"{root}/legacy_customers.parquet")
    weights = dict(zip(P.entity.FEATURES, (1.6, -0.4, 1.4, 1.1, 1.9, 1.2, 1.5, 1.4, 0.4)))
    pairs = P.candidate_pairs(spark, root, P.entity.MatchModel(-3.5, weights))
    assert [tuple(r) for r in pairs.collect()] == [(60, 61)]
    eager = P.candidate_pairs(spark, root, P.entity.MatchModel(0.0, weights))
    assert eager.count() == 62 * 61 // 2  # a model that may accept any namesakes sees them all
