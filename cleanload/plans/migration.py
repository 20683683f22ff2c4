"""Loading the legacy extracts into the reporting tables.

Four loads share one plan shape -- new rows by anti join, cleansing in one
projection, checks, one commit -- and differ in what a bad row does:

* ``load_customers`` (script rules): names default to ``Unknown``; a repeated
  new key or an over-wide value fails the whole load, writing nothing.
* ``load_customers(strict_names=True)`` (procedure rules): bare proper-case
  names, so a NULL name also fails the load; counts are cumulative.
* ``load_orders``: only orders whose customer is already in the target; a
  repeated new key fails the load.
* ``load_customers_quarantine`` / ``load_orders_quarantine`` (documented
  rules): bad rows are set aside with a reason and everything else loads.

Every load writes its batch to a hidden staging folder first and commits it
by one rename (see ``TableStore``), so a failed or stopped load leaves the
target unchanged, and a rerun picks up exactly the rows still missing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..operators import constraints as K
from ..operators import load as L
from ..operators import profile as P
from ..operators.skew import hot_keys
from ..sources.schemas import (CUSTOMER_COLUMNS, LEGACY_CUSTOMERS, LEGACY_ORDERS, ORDER_COLUMNS,
                               REPORTING_CUSTOMERS, REPORTING_ORDERS)
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from . import validation as V

CUSTOMERS = "reporting_customers"
ORDERS = "reporting_orders"
CUSTOMER_QUARANTINE = "quarantine_customers"
ORDER_QUARANTINE = "quarantine_orders"
AUDIT = "load_audit"

REASON_NULL_KEY = "null key"
REASON_LOADED = "already loaded"
REASON_DUPLICATE = "duplicate key"
REASON_TOO_WIDE = "too wide"
REASON_ORPHAN = "orphan"
REASON_REPEATED = "repeated row"
REASON_SAME_TIME = "several contents at one time"
APPENDED = "appended"

# Errors of the all-or-nothing loads, each naming the rule a new row broke.
ERROR_REQUIRED = "required: a new row has a NULL first_name or last_name"
ERROR_DUPLICATE_CUSTOMER = "duplicate key: two or more new rows share a customer_id"
ERROR_DUPLICATE_ORDER = "duplicate key: two or more new rows share an order_id"
ERROR_TOO_WIDE = "too wide: a new row has a value longer than its column width"

CUSTOMER_QUARANTINE_SCHEMA = T.StructType(
    list(LEGACY_CUSTOMERS.fields) + [T.StructField("reason", T.StringType()),
                                     T.StructField("row_hash", T.StringType()),
                                     T.StructField("run_id", T.StringType())])
ORDER_QUARANTINE_SCHEMA = T.StructType(
    list(LEGACY_ORDERS.fields) + [T.StructField("reason", T.StringType()),
                                  T.StructField("row_hash", T.StringType()),
                                  T.StructField("run_id", T.StringType())])
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("migrated_count", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

STORE_SCHEMAS = {
    CUSTOMERS: REPORTING_CUSTOMERS,
    ORDERS: REPORTING_ORDERS,
    CUSTOMER_QUARANTINE: CUSTOMER_QUARANTINE_SCHEMA,
    ORDER_QUARANTINE: ORDER_QUARANTINE_SCHEMA,
    AUDIT: AUDIT_SCHEMA,
}


def open_store(spark: SparkSession, work_dir: str, base_root: str | None) -> TableStore:
    """The reporting, quarantine and audit tables under ``work_dir``, layered
    on the reporting snapshots found in ``base_root``."""
    return TableStore(spark, work_dir, base_root, STORE_SCHEMAS)


@dataclass
class Source:
    """The raw extracts a migration reads, under their declared schemas."""

    customers: DataFrame
    orders: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Source":
        return cls(read_table(spark, root, "legacy_customers"),
                   read_table(spark, root, "legacy_orders"))


def _stamp(load_time: dt.datetime):
    """The one load time of a run as a ``timestamp_ntz`` literal."""
    return F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")


def _new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _stop(stop_at: str | None, point: str) -> None:
    if stop_at == point:
        raise L.LoadInterrupted(point)


def _row_hash(cols) -> F.Column:
    """Content fingerprint of a raw row (NULL fields are part of the content)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def _any(flags) -> F.Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


# ------------------------------------------------------- all-or-nothing loads

def load_customers(store: TableStore, source: Source, *, strict_names: bool = False,
                   load_time: dt.datetime | None = None, run_id: str | None = None) -> L.LoadResult:
    """All-or-nothing customer load.

    One job reads the source once: it keeps the new rows, cleanses and stamps
    them, counts over-wide values and NULL names on the way (observed), and
    writes the batch to staging.  A second, small
    job checks key uniqueness on the staged keys.  Only then is the batch
    committed; on any failure the staged files are dropped.
    """
    run_id = run_id or _new_run_id()
    load_time = load_time or L.utc_now()
    started = dt.datetime.now(dt.timezone.utc)
    target = store.read(CUSTOMERS)
    chk_obs = Observation(f"chk_{run_id}")
    new = L.new_rows(source.customers, target, "customer_id")
    cleansed = (_cleanse_customers(new, strict_names)
                .withColumn("load_date", _stamp(load_time)))
    checked = cleansed.observe(
        chk_obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_any(C.too_wide(c, w) for c, w in C.CUSTOMER_WIDTHS.items())).alias("too_wide"),
        F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("null_names"))
    staging = store.stage(CUSTOMERS, checked, run_id)
    source_count = source.customers.count()
    chk = chk_obs.get
    duplicates = (store.staged(CUSTOMERS, staging).groupBy("customer_id").count()
                  .where(F.col("count") > 1).limit(1).count())
    error = None
    if chk["null_names"]:
        error = ERROR_REQUIRED
    elif duplicates:
        error = ERROR_DUPLICATE_CUSTOMER
    elif chk["too_wide"]:
        error = ERROR_TOO_WIDE
    if error:
        store.discard(staging)
        migrated_now = 0
    else:
        store.publish(CUSTOMERS, run_id, staging)
        migrated_now = chk["rows"]
    after = store.read(CUSTOMERS)
    result = L.LoadResult(table=CUSTOMERS, status=1 if error else 0, error=error,
                          source_count=source_count, run_id=run_id, started_at=started)
    if strict_names:
        counts = V.cumulative_counts(source.customers, after, "customer_id", CUSTOMERS).first()
        result.target_count = counts["target_count"]
        result.migrated_count = counts["migrated_count"]
    else:
        result.target_count = after.count()
        result.migrated_count = migrated_now
    result.rejected_count = result.source_count - result.migrated_count
    result.finished_at = dt.datetime.now(dt.timezone.utc)
    return result


def _cleanse_customers(df: DataFrame, strict_names: bool) -> DataFrame:
    """Cleansed customer columns of ``df``, names strict or defaulted."""
    return C.apply_mapping(df, C.cleanse_customer_columns(strict_names))


def load_orders(store: TableStore, source: Source, *, load_time: dt.datetime | None = None,
                run_id: str | None = None) -> L.LoadResult:
    """All-or-nothing order load of new orders whose customer is already in
    the target; orphans are skipped, a repeated new order id fails the load.
    Counts are cumulative."""
    run_id = run_id or _new_run_id()
    load_time = load_time or L.utc_now()
    started = dt.datetime.now(dt.timezone.utc)
    target = store.read(ORDERS)
    customers = store.read(CUSTOMERS)
    new = L.with_parent(L.new_rows(source.orders, target, "order_id"), customers, "customer_id",
                        hot_keys(source.orders, "customer_id"))
    cleansed = C.apply_mapping(new, C.cleanse_order_columns()).withColumn("load_date",
                                                                          _stamp(load_time))
    staging = store.stage(ORDERS, cleansed, run_id)
    duplicates = (store.staged(ORDERS, staging).groupBy("order_id").count()
                  .where(F.col("count") > 1).limit(1).count())
    error = ERROR_DUPLICATE_ORDER if duplicates else None
    if error:
        store.discard(staging)
    else:
        store.publish(ORDERS, run_id, staging)
    counts = V.cumulative_counts(source.orders, store.read(ORDERS), "order_id", ORDERS).first()
    return L.LoadResult(table=ORDERS, status=1 if error else 0, error=error,
                        source_count=counts["source_count"], target_count=counts["target_count"],
                        migrated_count=counts["migrated_count"],
                        rejected_count=counts["rejected_count"], run_id=run_id,
                        started_at=started, finished_at=dt.datetime.now(dt.timezone.utc))


# ------------------------------------------------------------ quarantine loads

def judge(rows: DataFrame, cols, mapping: dict, refused) -> DataFrame:
    """Distinct rows (see ``constraints.versions_per_key``) with their cleansed columns prefixed
    ``clean_`` and ``reason``, the first of the ``refused`` conditions that holds; NULL
    for a row to append."""
    reason = F.lit(None).cast("string")
    for name, condition in reversed(refused):
        reason = F.when(condition, F.lit(name)).otherwise(reason)
    return (rows.select("*", *[mapping[c].alias(f"clean_{c}") for c in cols[1:]])
            .withColumn("reason", reason).drop("versions"))


def judge_customers(rows: DataFrame, *before) -> DataFrame:
    """Customer rows under the documented rules; ``before`` are conditions that come first."""
    wide = _any(C.too_wide(f"clean_{c}", w) for c, w in C.CUSTOMER_WIDTHS.items())
    return judge(rows, CUSTOMER_COLUMNS, C.cleanse_customer_columns(),
                 [*before, (REASON_DUPLICATE, F.col("versions") > 1), (REASON_TOO_WIDE, wide)])


def judge_orders(rows: DataFrame, customers: DataFrame, hot, *before) -> DataFrame:
    """Order rows under the documented rules: ``orphan`` first, then ``duplicate key``.
    ``hot`` are the customers with a large share of the orders."""
    rows = L.key_flag(rows, customers, "customer_id", "_has_parent", hot)
    return judge(rows, ORDER_COLUMNS, C.cleanse_order_columns(),
                 [*before, (REASON_ORPHAN, ~F.col("_has_parent")), (REASON_DUPLICATE, F.col("versions") > 1)]).drop("_has_parent")


def classify_customers(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct new raw customer row with its outcome under the documented
    rules, before anything is written: the raw columns, ``copies`` (identical rows),
    ``reason`` (NULL for a row to append) and the cleansed columns."""
    return judge_customers(K.versions_per_key(L.new_rows(source, target, "customer_id"), CUSTOMER_COLUMNS, "customer_id"))


def classify_orders(source: DataFrame, target: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct new raw order row with its outcome."""
    new = K.versions_per_key(L.new_rows(source, target, "order_id"), ORDER_COLUMNS, "order_id")
    return judge_orders(new, customers, hot_keys(source, "customer_id"))


def _quarantine_load(store: TableStore, classified: DataFrame, table: str, quarantine: str,
                     key: str, raw_cols, clean_cols, load_time, run_id, stop_at, started,
                     counts: tuple[int, int]) -> L.LoadResult:
    spark = store.spark
    # Lineage cut: the classified candidates are written once (their outcome
    # counts observed on the way), then both the target batch and the
    # quarantine rows are read back from that table.  Rows to append need only their
    # cleansed columns there, the others only their raw ones.
    scratch = f"{store.work_dir}/_scratch/{run_id}/{table}"
    stats_obs = Observation(f"stats_{table}_{run_id}")
    classified.observe(
        stats_obs,
        F.count_if(F.col("reason").isNull()).alias("appended"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reason") == REASON_ORPHAN).alias("orphans"),
        F.count_if(F.col("reason") == REASON_DUPLICATE).alias("duplicates"),
    ).select(key, "reason",
             *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in raw_cols if c != key],
             *[F.when(F.col("reason").isNull(), F.col(f"clean_{c}")).alias(f"clean_{c}") for c in clean_cols if c != key],
             ).write.mode("errorifexists").parquet(scratch)
    stats = stats_obs.get
    _stop(stop_at, f"{table}:classified")
    cand = spark.read.parquet(scratch)
    appended = (cand.where(F.col("reason").isNull())
                .select(*[F.col(f"clean_{c}").alias(c) if c != key else F.col(c)
                          for c in clean_cols])
                .withColumn("load_date", _stamp(load_time)))
    staging = store.stage(table, appended, run_id)
    _stop(stop_at, f"{table}:staged")
    store.publish(table, run_id, staging)
    _stop(stop_at, f"{table}:committed")
    recorded = store.read(quarantine).select("row_hash", "reason")
    q = (cand.where(F.col("reason").isNotNull())
         .select(*raw_cols, "reason", _row_hash(raw_cols).alias("row_hash"),
                 F.lit(run_id).alias("run_id"))
         .join(recorded, ["row_hash", "reason"], "left_anti"))
    store.commit(quarantine, q, run_id)
    store.discard(scratch)
    _stop(stop_at, f"{table}:quarantined")
    source_count, target_before = counts
    return L.LoadResult(table=table, run_id=run_id, started_at=started,
                        source_count=source_count,
                        target_count=target_before + stats["appended"],
                        migrated_count=stats["appended"],
                        rejected_count=source_count - stats["appended"],
                        finished_at=dt.datetime.now(dt.timezone.utc),
                        extra={"quarantined_count": stats["quarantined"],
                               "orphan_count": stats["orphans"],
                               "duplicate_key_count": stats["duplicates"]})


def _counts(source: DataFrame, target: DataFrame) -> tuple[int, int]:
    """Source and target row counts before the load, in one small job
    (Parquet answers a count without reading any column)."""
    row = P.row_count(source, "s").crossJoin(P.row_count(target, "t")).first()
    return row["s"], row["t"]


def load_customers_quarantine(store: TableStore, source: Source, *,
                              load_time: dt.datetime | None = None, run_id: str | None = None,
                              stop_at: str | None = None) -> L.LoadResult:
    """Customer load by the documented rules: conflicting keys and over-wide
    values are quarantined with a reason, everything else is appended in one
    commit.  Never fails on data."""
    run_id = run_id or _new_run_id()
    started = dt.datetime.now(dt.timezone.utc)
    target = store.read(CUSTOMERS)
    counts = _counts(source.customers, target)
    classified = classify_customers(source.customers, target)
    return _quarantine_load(store, classified, CUSTOMERS, CUSTOMER_QUARANTINE,
                            "customer_id", CUSTOMER_COLUMNS, CUSTOMER_COLUMNS,
                            load_time or L.utc_now(), run_id, stop_at, started, counts)


def load_orders_quarantine(store: TableStore, source: Source, *,
                           load_time: dt.datetime | None = None, run_id: str | None = None,
                           stop_at: str | None = None) -> L.LoadResult:
    """Order load by the documented rules: orphans and conflicting keys are
    quarantined with a reason, everything else is appended in one commit."""
    run_id = run_id or _new_run_id()
    started = dt.datetime.now(dt.timezone.utc)
    target = store.read(ORDERS)
    counts = _counts(source.orders, target)
    classified = classify_orders(source.orders, target, store.read(CUSTOMERS))
    return _quarantine_load(store, classified, ORDERS, ORDER_QUARANTINE,
                            "order_id", ORDER_COLUMNS, ORDER_COLUMNS,
                            load_time or L.utc_now(), run_id, stop_at, started, counts)


def record_audit(store: TableStore, result: L.LoadResult) -> None:
    """Append one audit row for a load run; earlier rows are never touched."""
    spark = store.spark
    row = (result.run_id, result.table, int(result.status), int(result.source_count),
           int(result.migrated_count), int(result.rejected_count), result.started_at,
           result.finished_at)
    store.commit(AUDIT, spark.createDataFrame([row], AUDIT_SCHEMA), result.run_id)


def audited(store: TableStore, table: str, run):
    """Run a load, writing its audit row whether it commits or fails."""
    started = dt.datetime.now(dt.timezone.utc)
    try:
        result = run()
    except L.LoadInterrupted:
        raise
    except Exception as exc:
        result = L.LoadResult(table=table, status=1, error=str(exc)[:1000], run_id=_new_run_id(),
                              started_at=started, finished_at=dt.datetime.now(dt.timezone.utc))
        record_audit(store, result)
        raise
    record_audit(store, result)
    return result


# -------------------------------------------------------- row-level accounting

def _known(source: DataFrame, target: DataFrame, cols, key: str) -> tuple[DataFrame, list]:
    """Distinct rows flagged by whether the target has their key, and the reasons
    that come before all others."""
    flagged = L.key_flag(source, target, key, "_loaded")
    return (K.versions_per_key(flagged, [*cols, "_loaded"], key),
            [(REASON_NULL_KEY, F.col(key).isNull()), (REASON_LOADED, F.col("_loaded"))])


def judged_customers(source: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct raw customer row, loaded ones and NULL keys too, with its outcome."""
    rows, before = _known(source, target, CUSTOMER_COLUMNS, "customer_id")
    return judge_customers(rows, *before)


def judged_orders(source: DataFrame, target: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct raw order row, loaded ones and NULL keys too, with its outcome."""
    rows, before = _known(source, target, ORDER_COLUMNS, "order_id")
    return judge_orders(rows, customers, hot_keys(source, "customer_id"), *before)


def row_outcomes(judged: DataFrame, cols) -> DataFrame:
    """Every source row (repeats kept) with its outcome: its reason, or for a row to
    append ``appended`` on one copy and ``repeated row`` on the others."""
    fresh = F.when(F.col("copy") == 0, APPENDED).otherwise(REASON_REPEATED)
    return K.expand_copies(judged, "copies").select(*cols, F.coalesce("reason", fresh).alias("outcome"))


def outcome_counts(judged: DataFrame, table: str) -> DataFrame:
    """Source rows by outcome, counted without repeating any row."""
    sums = judged.groupBy("reason").agg(F.count("*").alias("n"), F.sum("copies").alias("copies"))
    fresh = F.array(F.struct(F.lit(APPENDED).alias("outcome"), F.col("n").alias("row_count")),
                    F.struct(F.lit(REASON_REPEATED).alias("outcome"), (F.col("copies") - F.col("n")).alias("row_count")))
    refused = F.array(F.struct(F.col("reason").alias("outcome"), F.col("copies").alias("row_count")))
    return (sums.select(F.explode(F.when(F.col("reason").isNull(), fresh).otherwise(refused)).alias("o")).select("o.*")
            .where(F.col("row_count") > 0).select(F.lit(table).alias("table_name"), "outcome", "row_count"))


# ------------------------------------------------------------- query entries

def _store_for(spark: SparkSession, root: str, label: str, work_dir: str | None = None) -> TableStore:
    """The target under ``work_dir``, which keeps what earlier runs loaded, or a fresh one."""
    return open_store(spark, work_dir or new_work_dir(spark, label), root)


def _result_frame(spark: SparkSession, result: L.LoadResult, columns: list[tuple[str, str]]) -> DataFrame:
    d = result.as_dict()
    schema = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in columns])
    return spark.createDataFrame([tuple(d[n] for n, _ in columns)], schema)


_ALL_OR_NOTHING = [("status", "int"), ("error", "string"), ("source_count", "bigint"),
                   ("target_count", "bigint"), ("migrated_count", "bigint"),
                   ("rejected_count", "bigint")]


def migrate_customers(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load new legacy customers as one all-or-nothing append; this run's counts."""
    store = _store_for(spark, root, "migrate_customers", work_dir)
    result = load_customers(store, Source.at(spark, root))
    return _result_frame(spark, result, _ALL_OR_NOTHING)


def migrate_customers_strict(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Procedure form of the customer load: bare proper-case names, cumulative counts."""
    store = _store_for(spark, root, "migrate_customers_strict", work_dir)
    result = load_customers(store, Source.at(spark, root), strict_names=True)
    return _result_frame(spark, result, _ALL_OR_NOTHING)


def migrate_orders(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load new orders whose customer is in the target, all or nothing."""
    store = _store_for(spark, root, "migrate_orders", work_dir)
    result = load_orders(store, Source.at(spark, root))
    return _result_frame(spark, result, _ALL_OR_NOTHING)


def migrate_customers_quarantine(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Customer load that quarantines bad rows and loads the rest."""
    store = _store_for(spark, root, "migrate_customers_quarantine", work_dir)
    result = load_customers_quarantine(store, Source.at(spark, root))
    return _result_frame(spark, result, [
        ("source_count", "bigint"), ("target_count", "bigint"), ("migrated_count", "bigint"),
        ("quarantined_count", "bigint"), ("rejected_count", "bigint")])


def migrate_orders_quarantine(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Order load that quarantines orphans and conflicting keys, loads the rest."""
    store = _store_for(spark, root, "migrate_orders_quarantine", work_dir)
    result = load_orders_quarantine(store, Source.at(spark, root))
    return _result_frame(spark, result, [
        ("source_count", "bigint"), ("target_count", "bigint"), ("migrated_count", "bigint"),
        ("orphan_count", "bigint"), ("duplicate_key_count", "bigint"),
        ("rejected_count", "bigint")])


def rejected_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw customer row the quarantine load would not append, with why."""
    judged = judged_customers(read_table(spark, root, "legacy_customers"), read_table(spark, root, CUSTOMERS))
    return (row_outcomes(judged, CUSTOMER_COLUMNS).where(F.col("outcome") != APPENDED)
            .withColumnRenamed("outcome", "reason"))


def rejected_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order row the quarantine load would not append, with why."""
    judged = judged_orders(*[read_table(spark, root, t) for t in ("legacy_orders", ORDERS, CUSTOMERS)])
    return (row_outcomes(judged, ORDER_COLUMNS).where(F.col("outcome") != APPENDED)
            .withColumnRenamed("outcome", "reason"))


def source_row_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How many raw rows each outcome takes, per table; counts sum to the
    table's row count."""
    cust, orders, rc, ro = (read_table(spark, root, t) for t in ("legacy_customers", "legacy_orders", CUSTOMERS, ORDERS))
    return (outcome_counts(judged_customers(cust, rc), "legacy_customers")
            .unionByName(outcome_counts(judged_orders(orders, ro, rc), "legacy_orders")))


def run_loads(store: TableStore, source: Source, *, stop_at: str | None = None,
              load_time: dt.datetime | None = None) -> tuple[L.LoadResult, L.LoadResult]:
    """Customer then order quarantine load, each audited."""
    cust = audited(store, CUSTOMERS, lambda: load_customers_quarantine(
        store, source, stop_at=stop_at, load_time=load_time))
    orders = audited(store, ORDERS, lambda: load_orders_quarantine(
        store, source, stop_at=stop_at, load_time=load_time))
    return cust, orders


def load_audit_log(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run both quarantine loads and return the audit rows they appended."""
    store = _store_for(spark, root, "load_audit_log", work_dir)
    run_loads(store, Source.at(spark, root))
    return store.read(AUDIT)


def run_migration_job(store: TableStore, source: Source, spark: SparkSession,
                      stop_at: str | None = None) -> dict:
    """The whole run in the documented order: assess, load customers, load
    orders, validate from the stored target, publish the views on PASS."""
    from .assessment import quality_scorecard
    from .reporting import publish_views

    quality_scorecard(source.customers, source.orders).collect()
    cust, orders = run_loads(store, source, stop_at=stop_at)
    tables = V.Tables(spark, legacy_customers_df=source.customers, legacy_orders_df=source.orders,
                      reporting_customers_df=store.read(CUSTOMERS),
                      reporting_orders_df=store.read(ORDERS))
    status = V.verdict(tables).first()["validation_status"]
    published = status == "PASS"
    if published:
        publish_views(spark, store.sources_sql(CUSTOMERS), store.sources_sql(ORDERS)).collect()
    return {"customers_migrated": cust.migrated_count, "orders_migrated": orders.migrated_count,
            "customers_rejected": cust.rejected_count, "orders_rejected": orders.rejected_count,
            "validation_status": status, "views_published": published}


def run_migration(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Assess, load customers, load orders, validate, publish views on PASS."""
    store = _store_for(spark, root, "run_migration", work_dir)
    out = run_migration_job(store, Source.at(spark, root), spark)
    schema = ("customers_migrated bigint, orders_migrated bigint, customers_rejected bigint, "
              "orders_rejected bigint, validation_status string, views_published boolean")
    return spark.createDataFrame([tuple(out.values())], schema)


STOP_POINTS = tuple(f"{t}:{p}" for t in (CUSTOMERS, ORDERS)
                    for p in ("classified", "staged", "committed", "quarantined"))


def resumed_state(store: TableStore) -> DataFrame:
    """Row count, distinct keys and quarantined rows per reporting table."""
    def one(table, key, quarantine):
        return (store.read(table).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.count_distinct(key).alias("distinct_keys"))
                .crossJoin(P.row_count(store.read(quarantine), "quarantined_rows"))
                .select(F.lit(table).alias("table_name"), "row_count", "distinct_keys",
                        "quarantined_rows"))
    return one(CUSTOMERS, "customer_id", CUSTOMER_QUARANTINE).unionByName(
        one(ORDERS, "order_id", ORDER_QUARANTINE))


def resume_interrupted_migration(spark: SparkSession, root: str,
                                 stop_at: str = f"{ORDERS}:staged") -> DataFrame:
    """Stop the loads at ``stop_at`` (by default after the order batch is
    written but before it is committed), rerun both to completion, and
    report the final state of the reporting tables."""
    store = _store_for(spark, root, "resume_interrupted_migration")
    source = Source.at(spark, root)
    try:
        run_loads(store, source, stop_at=stop_at)
    except L.LoadInterrupted:
        pass
    run_loads(store, source)
    return resumed_state(store)


def quarantine_review(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run both quarantine loads and list what they set aside, for steward
    follow-up: table, key, reason, the raw values as one text, the run that
    recorded it, and whether the key is in the target after the loads."""
    store = _store_for(spark, root, "quarantine_review", work_dir)
    run_loads(store, Source.at(spark, root))

    def review(quarantine, table, key, cols):
        rows = store.read(quarantine)
        present = L.key_flag(rows, store.read(table), key, "key_in_target")
        return present.select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "reason",
            F.to_json(F.struct(*cols)).alias("raw_values"), "run_id", "key_in_target")
    return review(CUSTOMER_QUARANTINE, CUSTOMERS, "customer_id", CUSTOMER_COLUMNS).unionByName(
        review(ORDER_QUARANTINE, ORDERS, "order_id", ORDER_COLUMNS))
