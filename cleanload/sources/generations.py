"""Stores whose tables can all be replaced at once.

Every rebuild writes a *generation*: a full set of tables, each in its own
partition folder ``<root>/<table>/generation=<id>``, which nobody reads while it
is filled.  One row in the ``switches`` table then makes it current.  That row is
committed by a single rename, so readers go from all old tables to all new ones,
and a rebuild that stops halfway changes nothing.

Readers find the current generation in the query itself (``current_sql``), so
views need no new definition after a switch.  Files of earlier generations stay for
readers that still use them; they can be removed by the folder's owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from .store import TableStore

SWITCHES = "switches"
SWITCHES_SCHEMA = T.StructType([
    T.StructField("generation", T.StringType()),
    T.StructField("switched_at", T.TimestampType()),
])


def current_generation(spark: SparkSession, root: str) -> str | None:
    """The generation that readers of the store under ``root`` see, if any."""
    switches = TableStore(spark, root, schemas={SWITCHES: SWITCHES_SCHEMA}).read(SWITCHES)
    last = switches.orderBy("switched_at", "generation", ascending=False).first()
    return last.generation if last else None


def current_sql(root: str, name: str, schema: T.StructType) -> str:
    """SQL text that reads table ``name`` of whatever generation is current then.
    Only that generation's folder is read."""
    cols = ", ".join(f"`{f.name}`" for f in schema.fields)
    return (f"SELECT {cols} FROM parquet.`{root}/{name}` WHERE generation = "
            f"(SELECT max_by(generation, struct(switched_at, generation)) FROM parquet.`{root}/{SWITCHES}`)")


class Generation(TableStore):
    """The tables of one generation: a new, empty one by default.

    Loads use it like any other store, also to append to the current generation.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 generation: str | None = None):
        super().__init__(spark, root, schemas=schemas)
        now = dt.datetime.now(dt.timezone.utc)
        self.generation = generation or f"g{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def table_dir(self, name: str) -> str:
        return f"{self.work_dir}/{name}/generation={self.generation}"

    def create(self, name: str) -> None:
        """Create the table, typed and empty."""
        self._ensure_schema_file(name)

    def revise(self, *_) -> bool:
        """Not for generations, whose views don't look for replaced files."""
        raise NotImplementedError("replace the generation instead")

    def make_current(self) -> None:
        """Let readers see this generation instead of the one before."""
        row = self.spark.createDataFrame([(self.generation, dt.datetime.now(dt.timezone.utc))], SWITCHES_SCHEMA)
        TableStore(self.spark, self.work_dir, schemas={SWITCHES: SWITCHES_SCHEMA}).commit(SWITCHES, row, self.generation)
