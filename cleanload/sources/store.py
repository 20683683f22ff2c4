"""Typed tables with all-or-nothing commits.

A target table is an optional read-only *base* snapshot (the table as an
earlier load left it) plus the batches appended since, each in its own folder
``<work>/<table>/batch=<id>``.  An append is written by Spark into a hidden
staging folder (``_staging-<id>-<attempt>``, skipped by every Parquet reader)
and only then renamed into place: the rename is the commit, so readers see all of a
batch or none of it, and a stopped job leaves nothing half-written.  Commits
are keyed by batch id, so repeating a commit after a crash is a no-op.

Loads only append.  Repairs and corrections are *revisions*: they write the files
that hold changed rows anew and list the old ones, for several tables at once.

On object stores without atomic directory rename a transactional table format
should take the place of this class; the loads only need ``read`` and
``commit``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import table_path

EMPTY_BATCH = "0-empty"
FILE = "_file"
REVISIONS = "revisions"
REPLACED = "replaced_files"
REPLACED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file", T.StringType()),
])


class HadoopFS:
    """The few file-system calls a commit needs, through Hadoop's FileSystem
    API so they work on any cluster file system Spark can write to."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        return bool(fs.rename(s, d))

    def delete(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)

    def children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [str(s.getPath().getName()) for s in fs.listStatus(p)]


class TableStore:
    """Typed tables kept under ``work_dir``, optionally layered on base
    snapshots found as ``<base_root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, work_dir: str, base_root: str | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.base_root = base_root
        self.schemas = dict(schemas or {})
        self.fs = HadoopFS(spark)

    def register(self, name: str, schema: T.StructType) -> None:
        self.schemas[name] = schema

    def table_dir(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _ensure(self, name: str) -> str:
        """Create the table folder (readers pass the declared schema, so an
        empty folder reads as an empty table)."""
        d = self.table_dir(name)
        if not self.fs.exists(d):
            self.fs.mkdirs(d)
        return d

    def _ensure_schema_file(self, name: str) -> str:
        """Give the table an empty initial batch, so SQL that infers the
        schema from the files can read it before its first append."""
        d = self._ensure(name)
        if not self.fs.exists(f"{d}/batch={EMPTY_BATCH}"):
            empty = self.spark.createDataFrame([], self.schemas[name])
            staging = self._staging_path(name, EMPTY_BATCH)
            empty.coalesce(1).write.mode("errorifexists").parquet(staging)
            self.fs.rename(staging, f"{d}/batch={EMPTY_BATCH}")
        return d

    def _staging_path(self, name: str, batch_id: str) -> str:
        """A hidden folder unique to this attempt at writing ``batch_id``."""
        return f"{self.table_dir(name)}/_staging-{batch_id}-{uuid.uuid4().hex[:12]}"

    def read(self, name: str) -> DataFrame:
        """Base snapshot plus every committed batch, under the declared schema.

        Files are listed when the DataFrame is made; re-read (or use a view
        over SQL text) to see batches committed later.
        """
        return self.read_files(name).drop(FILE)

    def read_files(self, name: str) -> DataFrame:
        """Like ``read``, with the file that holds each row."""
        roots, replaced = self._folders(name)
        path, out = F.col("_metadata.file_path"), None
        for root in roots:
            rows = self.spark.read.schema(self.schemas[name]).option("recursiveFileLookup", "true").parquet(root)
            rows = rows.where(~path.isin(replaced)) if replaced else rows  # skips whole files
            rows = rows.select("*", path.alias(FILE))
            out = out.unionByName(rows) if out else rows
        return out

    def _folders(self, name: str) -> tuple[list[str], list[str]]:
        """The folders that hold a table, and files in them that revisions replaced."""
        folders, replaced = [self._ensure(name)], []
        if self.base_root is not None and self.fs.exists(table_path(self.base_root, name)):
            folders.insert(0, table_path(self.base_root, name))
        for revision in self.revisions():
            files = self.spark.read.schema(REPLACED_SCHEMA).parquet(f"{revision}/{REPLACED}")
            replaced += [r.file for r in files.where(F.col("table_name") == name).collect()]
            if self.fs.exists(f"{revision}/{name}"):
                folders.append(f"{revision}/{name}")
        return folders, replaced

    # ------------------------------------------------------------------ revisions

    def revisions(self) -> list[str]:
        """The folders of committed revisions, oldest first."""
        d = f"{self.work_dir}/{REVISIONS}"
        return [f"{d}/{c}" for c in sorted(self.fs.children(d)) if not c.startswith("_")]

    def revise(self, revision: str, changed: dict[str, tuple[str, DataFrame]], added: dict[str, DataFrame]) -> bool:
        """Replace stored rows of several tables and append rows to others, in one commit.

        ``changed`` gives for each table its unique key and the new rows of keys that
        it has.  Only files that hold such a key are written anew; readers then skip
        the old ones.  Everything becomes visible by one rename, so after a stop
        either all tables are revised or none.  One writer at a time.
        """
        final, staging = f"{self.work_dir}/{REVISIONS}/{revision}", f"{self.work_dir}/{REVISIONS}/_staging-{uuid.uuid4().hex[:12]}"
        if self.fs.exists(final):
            return False
        for name, rows in added.items():
            rows.select(*self.schemas[name].names).write.parquet(f"{staging}/{name}")
        replaced = []
        for name, (key, rows) in changed.items():
            cols = self.schemas[name].names
            rows.select(*cols).write.parquet(f"{staging}/_changed/{name}")
            new = self.staged(name, f"{staging}/_changed/{name}").select(key, F.struct(*cols).alias("_new"))
            stored = self.read_files(name)
            files = [r[0] for r in stored.join(new, key, "left_semi").select(FILE).distinct().collect()]
            if files:
                (stored.where(F.col(FILE).isin(files)).join(new, key, "left")
                 .select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in cols])
                 .write.parquet(f"{staging}/{name}"))
                replaced += [(name, f) for f in files]
        self.spark.createDataFrame(replaced, REPLACED_SCHEMA).coalesce(1).write.parquet(f"{staging}/{REPLACED}")
        self.discard(f"{staging}/_changed")
        if not self.fs.rename(staging, final):
            raise OSError(f"could not commit revision {revision}")
        return True

    def read_added(self, name: str, revision: str) -> DataFrame:
        """The rows that a revision appended to a table."""
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.work_dir}/{REVISIONS}/{revision}/{name}")

    def sources_sql(self, name: str) -> str:
        """SQL text that reads the table, for views that must see later
        appends: it is re-resolved (and the files re-listed) on every read.  After a
        revision of the table, publish its views again."""
        cols = ", ".join(f"`{f.name}`" for f in self.schemas[name].fields)
        self._ensure_schema_file(name)
        folders, replaced = self._folders(name)
        files = ", ".join("'" + f.replace("'", "\\'") + "'" for f in replaced)
        where = f" WHERE _metadata.file_path NOT IN ({files})" if replaced else ""
        return " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{f}`{where}" for f in folders)

    def is_committed(self, name: str, batch_id: str) -> bool:
        return self.fs.exists(f"{self.table_dir(name)}/batch={batch_id}")

    def committed_batches(self, name: str) -> list[str]:
        return sorted(c[len("batch="):] for c in self.fs.children(self.table_dir(name))
                      if c.startswith("batch=") and c != f"batch={EMPTY_BATCH}")

    def stage(self, name: str, df: DataFrame, batch_id: str) -> str:
        """Write ``df`` (projected to the table schema) into a new hidden
        staging folder; nothing is visible to readers yet.  Returns the
        folder, which ``publish`` or ``discard`` takes."""
        self._ensure(name)
        staging = self._staging_path(name, batch_id)
        cols = [f.name for f in self.schemas[name].fields]
        df.select(*cols).write.mode("errorifexists").parquet(staging)
        return staging

    def publish(self, name: str, batch_id: str, staging: str) -> bool:
        """Make a staged batch visible by renaming it into place.  A batch
        that is already committed is left as it is (idempotent retry); the
        staged copy of this attempt is then dropped."""
        final = f"{self.table_dir(name)}/batch={batch_id}"
        if self.fs.exists(final):
            self.discard(staging)
            return False
        if not self.fs.rename(staging, final):
            raise OSError(f"could not commit batch {batch_id} of {name}")
        return True

    def discard(self, staging: str) -> None:
        """Remove a folder this attempt wrote and needs no more."""
        if self.fs.exists(staging):
            self.fs.delete(staging)

    def commit(self, name: str, df: DataFrame, batch_id: str) -> bool:
        """Stage and publish in one call; a committed batch is never rewritten."""
        if self.is_committed(name, batch_id):
            return False
        return self.publish(name, batch_id, self.stage(name, df, batch_id))

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """Read one committed batch of a table."""
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.table_dir(name)}/batch={batch_id}")

    def staged(self, name: str, staging: str) -> DataFrame:
        """Read back a staged, not yet published batch."""
        return self.spark.read.schema(self.schemas[name]).parquet(staging)
