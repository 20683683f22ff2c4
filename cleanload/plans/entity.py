"""Finding one person under several customer keys.

Three complementary jobs: clusters of keys linked through a shared cleansed
email or phone; pairs of keys with near-identical names; and a match model
learned from steward decisions that scores reviewed pairs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleanse import cleanse_customer_columns
from ..operators import entity as E
from ..operators.profile import normalize_text
from ..sources.tables import checkpoint_root, read_table
from .retail import cleansed_customers, legacy_customers

SIMILAR_NAME_THRESHOLD = 0.8


def duplicate_customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Keys of likely one person, linked transitively through a shared
    cleansed email or phone; clusters of two or more keys."""
    checkpoint_root(spark)
    clean = cleansed_customers(legacy_customers(spark, root)).select("customer_id", "email", "phone")
    edges = (E.link_by_shared_values(clean, "customer_id", "email")
             .unionByName(E.link_by_shared_values(clean, "customer_id", "phone")))
    nodes = clean.select("customer_id").distinct()
    comp = E.connected_components(nodes, edges, "customer_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component", "inner")
                .where(F.col("cluster_size") >= 2)
                .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))


def name_key(first: str = "first_name", last: str = "last_name"):
    """Lower-cased trimmed first name, one space, lower-cased trimmed last
    name; a NULL part counts as empty."""
    return F.concat(F.coalesce(normalize_text(first), F.lit("")), F.lit(" "),
                    F.coalesce(normalize_text(last), F.lit("")))


def near_duplicate_customers(spark: SparkSession, root: str,
                             threshold: float = SIMILAR_NAME_THRESHOLD) -> DataFrame:
    """Pairs of keys whose names have trigram Jaccard similarity of at least
    ``threshold`` (the best over their rows), exact.

    Names are compared as distinct strings; keys sharing one string are
    paired directly with similarity 1, and similar strings through the
    prefix-filtered similarity join.
    """
    checkpoint_root(spark)
    names = (legacy_customers(spark, root).where(F.col("customer_id").isNotNull())
             .select(name_key().alias("name"), F.struct("customer_id").alias("key")).distinct())
    return pairs_by_name(names, threshold)


def pairs_by_name(names: DataFrame, threshold: float, wanted: Column | None = None) -> DataFrame:
    """Pairs of keys with similar names, and how similar they are at best.

    ``names`` has a ``name`` and a struct ``key`` with the ``customer_id``.  ``wanted``
    may rule out pairs by the structs ``x`` and ``y`` of their keys while they are joined.
    """
    names = names.where(F.length("name") >= 3).hint("merge")   # shorter names have no trigram
    wanted = F.lit(True) if wanted is None else wanted
    x, y = (names.select(F.col("name").alias(name), F.col("key").alias(key)) for name, key in zip("ab", "xy"))
    similar = E.trigram_similarity_pairs(names, "name", threshold)
    via_similar = similar.join(x, "a").join(y, "b").where(wanted).select("x", "y", "similarity")
    same = (x.join(y, (F.col("a") == F.col("b")) & (F.col("x.customer_id") < F.col("y.customer_id")) & wanted)
            .select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = via_similar.unionByName(same).select(
        F.col("x.customer_id").alias("ia"), F.col("y.customer_id").alias("ib"), "similarity").where(F.col("ia") != F.col("ib"))
    return (pairs.select(F.least("ia", "ib").alias("customer_id_a"),
                         F.greatest("ia", "ib").alias("customer_id_b"), "similarity")
                 .groupBy("customer_id_a", "customer_id_b")
                 .agg(F.max("similarity").alias("similarity")))


FEATURES = ["same_first", "same_last", "same_email", "same_phone", "same_city", "same_state",
            "same_created", "name_similarity", "email_similarity"]
TRAITS = {"same_first": "first", "same_last": "last", "same_email": "email", "same_phone": "phone",
          "same_city": "city", "same_state": "state", "same_created": "created_date"}


def _traits() -> list[Column]:
    """The values of a cleansed row that features compare for equality."""
    return [F.lower("first_name").alias("first"), F.lower("last_name").alias("last"), "email", "phone",
            F.lower("city").alias("city"), "state", "created_date"]


def _profiles(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Per legacy row of a key: the comparison values used as features,
    for the keys in ``keys`` (all keys when omitted)."""
    raw = legacy_customers(spark, root).where(F.col("customer_id").isNotNull())
    if keys is not None:
        raw = raw.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    clean = cleansed_customers(raw)
    return clean.select(
        "customer_id", *_traits(),
        E.trigrams(F.lower(F.concat_ws(" ", "first_name", "last_name"))).alias("name_grams"),
        E.trigrams(F.coalesce(F.col("email"), F.lit(""))).alias("email_grams")).distinct()


def pair_features(pairs: DataFrame, profiles: DataFrame, by: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Symmetric features of a key pair: the best agreement over the rows of
    the two keys (swapping a and b gives the same features).  ``by`` names the
    columns that tell pairs apart."""
    a = profiles.select(*[F.col(c).alias(f"a_{c}") for c in profiles.columns])
    b = profiles.select(*[F.col(c).alias(f"b_{c}") for c in profiles.columns])

    def same(c):
        return F.coalesce((F.col(f"a_{c}") == F.col(f"b_{c}")).cast("double"), F.lit(0.0))
    joined = (pairs.join(a, pairs.customer_id_a == a.a_customer_id, "left")
                   .join(b, pairs.customer_id_b == b.b_customer_id, "left"))
    feats = joined.select(
        *by,
        same("first").alias("same_first"), same("last").alias("same_last"),
        same("email").alias("same_email"), same("phone").alias("same_phone"),
        same("city").alias("same_city"), same("state").alias("same_state"),
        same("created_date").alias("same_created"),
        F.coalesce(E.jaccard(F.col("a_name_grams"), F.col("b_name_grams")), F.lit(0.0)).alias("name_similarity"),
        F.coalesce(E.jaccard(F.col("a_email_grams"), F.col("b_email_grams")), F.lit(0.0)).alias("email_similarity"))
    return feats.groupBy(*by).agg(*[F.max(c).alias(c) for c in FEATURES])


def review_features(spark: SparkSession, root: str) -> DataFrame:
    """The steward reviews with the features of their pairs.  One row per review;
    written once so that training iterations and scoring all read the same
    features instead of recomputing them."""
    checkpoint_root(spark)
    reviews = read_table(spark, root, "duplicate_reviews")
    reviewed = (reviews.select(F.col("customer_id_a").alias("customer_id"))
                .unionByName(reviews.select(F.col("customer_id_b").alias("customer_id"))))
    feats = pair_features(reviews.select("review_id", "customer_id_a", "customer_id_b"),
                          _profiles(spark, root, reviewed))
    return E._checkpointed(reviews.join(feats, "review_id", "left").na.fill(0.0, FEATURES))


class MatchModel(NamedTuple):
    """What each feature adds to the log odds that two keys are one person."""
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The score of a pair from its features, as a native expression that runs inside
        whole-stage codegen with no Python or model object shipped to tasks."""
        margin = F.lit(self.intercept)
        for name, weight in self.weights.items():
            margin = margin + F.lit(weight) * F.col(name)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def may_accept(self) -> Column:
        """Whether the keys ``x`` and ``y``, as ``key_traits`` gives them, could score 0.5.

        Equal traits count as they are and similarities as well as they could turn out.
        Keys with several profiles may always match."""
        best = F.lit(self.intercept + sum(max(w, 0.0) for f, w in self.weights.items() if f not in TRAITS))
        for feature, trait in TRAITS.items():
            best = best + F.when(F.col(f"x.{trait}") == F.col(f"y.{trait}"), self.weights[feature]).otherwise(0.0)
        return F.col("x.several") | F.col("y.several") | (best >= -1e-6)


def key_traits(spark: SparkSession, root: str) -> DataFrame:
    """For each legacy key its ``names``, ``emails`` and ``phones``, and as ``key`` its traits
    and whether it has ``several`` profiles.  Each row is cleansed once."""
    raw = legacy_customers(spark, root).where(F.col("customer_id").isNotNull())
    clean = raw.select(name_key().alias("name"), *[e.alias(c) for c, e in cleanse_customer_columns().items()])
    profiles = clean.select("customer_id", "name", F.struct(*_traits()).alias("traits")).distinct()
    one = profiles.groupBy("customer_id").agg(
        F.collect_set("name").alias("names"), F.collect_set("traits.email").alias("emails"),
        F.collect_set("traits.phone").alias("phones"), F.min("traits").alias("t"),
        (F.min("traits") != F.max("traits")).alias("several"))
    return one.select("names", "emails", "phones", F.struct("customer_id", "several", "t.*").alias("key"))


def learn_matches(data: DataFrame) -> MatchModel:
    """Train MLlib's logistic regression on labelled even review ids."""
    train = (data.where(F.col("same_person").isNotNull() & (F.col("review_id") % 2 == 0))
                 .withColumn("label", F.col("same_person").cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train)
    lr = model.stages[-1]
    return MatchModel(float(lr.intercept), dict(zip(FEATURES, lr.coefficients.toArray().tolist())))


def score_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its ``match_score``."""
    data = review_features(spark, root)
    return data.select("review_id", "customer_id_a", "customer_id_b", "same_person",
                       learn_matches(data).score().alias("match_score"))


def score_pairs(spark: SparkSession, root: str, pairs: DataFrame, model: MatchModel) -> DataFrame:
    """Any pairs of keys with the ``match_score`` that the model gives them."""
    keys = pairs.select(F.explode(F.array("customer_id_a", "customer_id_b")).alias("customer_id"))
    feats = pair_features(pairs, _profiles(spark, root, keys), ("customer_id_a", "customer_id_b"))
    return feats.select("customer_id_a", "customer_id_b", model.score().alias("match_score"))


def duplicate_match_model(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewed pair scored by a model learned from steward labels."""
    return (score_reviews(spark, root)
            .select("review_id", "customer_id_a", "customer_id_b", "match_score",
                    (F.col("match_score") >= 0.5).alias("predicted_same")))


def duplicate_match_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Held-out agreement of the match model: share of labelled odd review
    ids whose prediction equals the steward's label."""
    s = score_reviews(spark, root)
    held = s.where(F.col("same_person").isNotNull() & (F.col("review_id") % 2 == 1))
    return held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(((F.col("match_score") >= 0.5) == F.col("same_person")).cast("double"))
         .alias("agreement"))
