"""Merging the keys of one person: proposals for stewards, and carrying out what
they decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import entity as E
from ..operators.skew import hot_keys, salted_join
from ..sources.store import TableStore
from ..sources.tables import checkpoint_root, new_work_dir, read_table
from . import entity
from . import migration as M
from . import repairs
from .retail import legacy_orders

MOVES = "proposed_order_moves"
MERGED = "merged_orders"
HELD_BACK = "merges_held_back"
MOVES_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("order_id", "from_customer_id", "to_customer_id")])
HELD_BACK_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("customer_id", "surviving_customer_id")])


def pairs_sharing(keys: DataFrame, values: str, wanted: Column) -> DataFrame:
    """Every two keys that share one of their ``values`` and are ``wanted`` by their structs ``x`` and ``y``."""
    x, y = (keys.select(F.explode(values).alias(f"{k}_value"), F.col("key").alias(k)) for k in "xy")
    return (x.hint("merge").join(y, (F.col("x_value") == F.col("y_value"))
                                 & (F.col("x.customer_id") < F.col("y.customer_id")) & wanted)
            .select(F.col("x.customer_id").alias("customer_id_a"), F.col("y.customer_id").alias("customer_id_b")))


def candidate_pairs(spark: SparkSession, root: str, model: entity.MatchModel) -> DataFrame:
    """Keys that share an email or phone or have similar names, and that ``model`` may accept.

    Most namesakes have nothing else in common.  Their number grows with the square of the
    customers, so the joins drop them before they become rows."""
    keys, wanted = entity.key_traits(spark, root).checkpoint(), model.may_accept()
    similar = entity.pairs_by_name(keys.select(F.explode("names").alias("name"), "key"), entity.SIMILAR_NAME_THRESHOLD, wanted)
    return (pairs_sharing(keys, "emails", wanted).unionByName(pairs_sharing(keys, "phones", wanted))
            .unionByName(similar.drop("similarity")).distinct())


def merge_groups(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """``(customer_id, surviving_customer_id)`` for every key in a group of linked
    keys.  The key with the most orders survives, the smallest of several."""
    links = pairs.select(F.col("customer_id_a").alias("src"), F.col("customer_id_b").alias("dst"))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("customer_id")).distinct()
    members = E.connected_components(nodes, links, "customer_id").checkpoint()
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    ranked = members.join(counts, "customer_id", "left").withColumn(
        "rank", F.struct(F.coalesce("n", F.lit(0)).alias("n"), (-F.col("customer_id")).alias("id")))
    best = ranked.groupBy("component").agg(F.max("rank").alias("best"))
    return members.join(best, "component").select("customer_id", (-F.col("best.id")).alias("surviving_customer_id"))


def customer_merge_proposals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """One row for each group of keys that the match model takes for one person.

    The orders that would move are written with their old and new customer to the
    table ``proposed_order_moves`` under ``work_dir`` (a fresh folder by default).
    Nothing is merged.
    """
    checkpoint_root(spark)
    model = entity.learn_matches(entity.review_features(spark, root))
    pairs = candidate_pairs(spark, root, model).checkpoint()
    accepted = entity.score_pairs(spark, root, pairs, model).where(F.col("match_score") >= 0.5).checkpoint()
    keys = accepted.select(F.explode(F.array("customer_id_a", "customer_id_b")).alias("customer_id")).distinct()
    hot = hot_keys(legacy_orders(spark, root), "customer_id")
    # Only orders of these keys can count or move.
    orders = salted_join(legacy_orders(spark, root).select("order_id", "customer_id"), keys, "customer_id", "left_semi",
                         hot).distinct().checkpoint()
    groups = merge_groups(accepted, orders).checkpoint()
    merged = groups.where(F.col("customer_id") != F.col("surviving_customer_id"))

    store = TableStore(spark, work_dir or new_work_dir(spark, "merge_proposals"), schemas={MOVES: MOVES_SCHEMA})
    run = M._new_run_id()
    store.commit(MOVES, salted_join(orders, merged, "customer_id", "inner", hot).select(
        "order_id", F.col("customer_id").alias("from_customer_id"), F.col("surviving_customer_id").alias("to_customer_id")), run)
    moving = (store.read_batch(MOVES, run).select("order_id", "to_customer_id").distinct()
              .groupBy(F.col("to_customer_id").alias("surviving_customer_id")).agg(F.count("*").alias("orders_to_move")))
    return (merged.groupBy("surviving_customer_id").agg(F.sort_array(F.collect_list("customer_id")).alias("merged_customer_ids"))
            .join(moving, "surviving_customer_id", "left")
            .select("surviving_customer_id", "merged_customer_ids", F.coalesce("orders_to_move", F.lit(0)).alias("orders_to_move")))


def decided_pairs(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id_a, customer_id_b, same_person)`` for pairs of stored customers.

    The latest review of a pair decides, whichever key it names first.  Pairs whose
    latest reviews disagree are left out.
    """
    a, b = F.least("customer_id_a", "customer_id_b"), F.greatest("customer_id_a", "customer_id_b")
    given = reviews.where(F.col("same_person").isNotNull() & (a != b)).select(
        a.alias("customer_id_a"), b.alias("customer_id_b"), "same_person", "reviewed_at")
    last = given.groupBy("customer_id_a", "customer_id_b").agg(
        F.max(F.struct("reviewed_at", "same_person")).alias("yes"),
        F.max(F.struct("reviewed_at", (~F.col("same_person")).alias("different"))).alias("no"))
    pairs = last.where(F.col("yes.same_person") != F.col("no.different")).select(
        "customer_id_a", "customer_id_b", "yes.same_person")
    for key in ("customer_id_a", "customer_id_b"):
        pairs = pairs.join(customers.select(F.col("customer_id").alias(key)), key, "left_semi")
    return pairs


def merge_customers(store: TableStore, reviews: DataFrame) -> tuple[str, DataFrame]:
    """Give the surviving key of each group of one person all orders of the group.

    Returns the revision and the keys that gave up their orders.  A group that also
    holds a pair decided to be two persons is left alone and listed.  Customers stay.
    """
    checkpoint_root(store.spark)
    orders = store.read(M.ORDERS)
    pairs = decided_pairs(reviews, store.read(M.CUSTOMERS)).checkpoint()
    groups = merge_groups(pairs.where("same_person"), orders).checkpoint()
    a, b = (groups.select(F.col("customer_id").alias(f"customer_id_{x}"), F.col("surviving_customer_id").alias(x)) for x in "ab")
    torn = (pairs.where("not same_person").join(a, "customer_id_a").join(b, "customer_id_b").where("a = b")
            .select(F.col("a").alias("surviving_customer_id")).distinct())
    merged = (groups.join(torn, "surviving_customer_id", "left_anti")
              .where("customer_id != surviving_customer_id").select("customer_id", "surviving_customer_id"))

    revision = M._new_run_id()
    scratch = f"{store.work_dir}/_scratch/{revision}"
    salted_join(orders, merged, "customer_id", "inner", hot_keys(orders, "customer_id")).write.parquet(scratch)
    moved = store.spark.read.parquet(scratch)
    store.revise(revision, {M.ORDERS: ("order_id", moved.withColumn("customer_id", F.col("surviving_customer_id")))}, {
        MERGED: moved.select("order_id", F.col("customer_id").alias("from_customer_id"),
                             F.col("surviving_customer_id").alias("to_customer_id")),
        HELD_BACK: groups.join(torn, "surviving_customer_id", "left_semi")})
    store.discard(scratch)
    return revision, merged


def open_merge_store(spark: SparkSession, work_dir: str, base_root: str | None) -> TableStore:
    """The target with the lists of moved orders and of groups held back."""
    store = repairs.open_repair_store(spark, work_dir, base_root)
    store.register(MERGED, MOVES_SCHEMA)
    store.register(HELD_BACK, HELD_BACK_SCHEMA)
    return store


def apply_customer_merges(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load the legacy tables, then move the orders of every key that stewards found to be
    another key's person; returns those keys with the number of orders moved now."""
    store = open_merge_store(spark, work_dir or new_work_dir(spark, "customer_merges"), root)
    M.run_loads(store, M.Source.at(spark, root))
    revision, merged = merge_customers(store, read_table(spark, root, "duplicate_reviews"))
    moved = (store.read_added(MERGED, revision).groupBy(F.col("from_customer_id").alias("customer_id"))
             .agg(F.count("*").alias("orders_moved")))
    return merged.join(moved, "customer_id", "left").select(
        "customer_id", "surviving_customer_id", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"))
