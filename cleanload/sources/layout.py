"""Physical layout of a typed table for its readers.

Rows are written partitioned by a low-cardinality filter column (a filtered
read lists and opens only that partition's folder) and bucketed and sorted by
a join key (a later join or aggregation on that key reads bucket ``i`` of
both sides in one task, with no shuffle).  Folder names can't tell an empty text
from NULL, so partitions are named by ``partition_value`` and the column itself
is stored with the rows.
"""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import hot_keys
from .store import HadoopFS, TableStore
from .tables import table_path

# A task sorts the rows of a bucket; in memory they take about eight times their bytes in files.
TARGET_BUCKET_BYTES = 32 * 1024 * 1024


def bucket_count(spark, input_paths: list[str], target_bytes: int = TARGET_BUCKET_BYTES) -> int:
    """Buckets so that each holds about ``target_bytes`` of input."""
    fs = HadoopFS(spark)
    total = 0
    for p in input_paths:
        path, filesystem = fs._path(p)
        total += int(filesystem.getContentSummary(path).getLength())
    return max(1, math.ceil(total / target_bytes))


def partition_value(value: Column) -> Column:
    """The partition that rows with ``value`` lie in; filter on it to read no other."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit("null"))


def gather_buckets(df: DataFrame, bucket_by: str, buckets: int) -> DataFrame:
    """``df`` with one task for each bucket.  Keys with more rows than a usual bucket are
    dealt over further tasks, so that no task has to sort all rows of such a key."""
    hot = hot_keys(df, bucket_by, 1 / buckets) if buckets > 1 else []
    if not hot:
        return df.repartition(buckets, bucket_by)
    more = math.ceil(buckets / 4)
    task = (F.when(F.col(bucket_by).isin(hot), buckets + F.pmod(F.xxhash64(*df.columns), F.lit(more)))
            .otherwise(F.pmod(F.hash(bucket_by), F.lit(buckets))))
    return df.withColumn("_task", task.cast("int")).repartitionById(buckets + more, "_task").drop("_task")


def write_layout(df: DataFrame, path: str, partition_by: str, bucket_by: str,
                 buckets: int, table: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` partitioned by ``partition_by`` and bucketed
    and sorted by ``bucket_by``, registered as catalog table ``table``
    (bucketing is catalog metadata).  Returns the table name.

    The table has one more column, ``<partition_by>_partition``.  Rows are
    gathered by bucket first, so there is one file for each partition and bucket,
    and a few more where one key outgrows a bucket.
    With ``mode`` ``append`` they take their place beside those already there."""
    table = table or f"layout_{uuid.uuid4().hex[:12]}"
    folder = f"{partition_by}_partition"
    (gather_buckets(df, bucket_by, buckets)
       .withColumn(folder, partition_value(F.col(partition_by))).write.mode(mode)
       .partitionBy(folder)
       .bucketBy(buckets, bucket_by)
       .sortBy(bucket_by)
       .option("path", path)
       .saveAsTable(table))
    return table


class LaidOutStore(TableStore):
    """A store that keeps one of its tables, ``name``, in a layout.

    The table starts as a laid-out copy of the base snapshot.  Each batch is then
    written straight into the partitions and buckets it belongs to; rows already
    there are not touched.  Loads use the store like any other.
    """

    def __init__(self, spark: SparkSession, work_dir: str, base_root: str, schemas: dict, name: str, key: str,
                 partition_by: str, bucket_by: str, buckets: int | None = None):
        super().__init__(spark, work_dir, base_root, schemas)
        self.laid_out, self.key, self.spec = name, key, (partition_by, bucket_by)
        self.table = f"layout_{hashlib.sha256(self.work_dir.encode()).hexdigest()[:16]}"
        found = [c for c in self.fs.children(self.work_dir) if c.startswith("layout-")]
        # The folder's name keeps the number of buckets for sessions with another catalog.
        self.buckets = int(found[0].split("-")[1]) if found else buckets or bucket_count(spark, [table_path(base_root, name)])
        self.path = f"{self.work_dir}/layout-{self.buckets}"
        if not found:
            base = spark.read.schema(self.schemas[name]).parquet(table_path(base_root, name))
            write_layout(base, self.path, partition_by, bucket_by, self.buckets, self.table)
        elif not spark.catalog.tableExists(self.table):
            folder = f"{partition_by}_partition"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schemas[name].fields)
            spark.sql(f"CREATE TABLE {self.table} ({columns}, {folder} string) USING parquet PARTITIONED BY ({folder}) "
                      f"CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
            spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    def read(self, name: str) -> DataFrame:
        if name != self.laid_out:
            return super().read(name)
        return self.spark.table(self.table).select(*self.schemas[name].names)

    def with_value(self, value: str | None) -> DataFrame:
        """The rows with one value of the partition column, from its partition alone."""
        rows = self.spark.table(self.table).where(F.col(f"{self.spec[0]}_partition") == partition_value(F.lit(value).cast("string")))
        return rows.select(*self.schemas[self.laid_out].names)

    def publish(self, name: str, batch_id: str, staging: str) -> bool:
        """Put a staged batch in its place.  Should a stop come between, the next
        attempt adds only the rows whose key is not there yet."""
        if name != self.laid_out:
            return super().publish(name, batch_id, staging)
        done, begun = f"{self.table_dir(name)}/batch={batch_id}", f"{self.table_dir(name)}/_begun-{batch_id}"
        fresh = not self.fs.exists(done)
        if fresh:
            rows = self.staged(name, staging)
            if self.fs.exists(begun):
                self.spark.catalog.refreshTable(self.table)
                rows = rows.join(self.read(name).select(self.key), self.key, "left_anti")
            self.fs.mkdirs(begun)
            write_layout(rows.select(*self.schemas[name].names), self.path, *self.spec, self.buckets, self.table, mode="append")
            self.fs.mkdirs(done)
        self.discard(staging)
        return fresh

    def revise(self, *_) -> bool:
        """Not for laid-out tables, whose files belong to the catalog."""
        raise NotImplementedError("corrections need a plain store")
