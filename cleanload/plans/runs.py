"""The history of audited load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: What ``load_run_history`` returns, in DuckDB SQL.
LOAD_RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT *, coalesce(status = 0, false) AS done,
         count(*) FILTER (status = 0) OVER (PARTITION BY table_name ORDER BY started_at, run_id) AS wins
  FROM load_runs)
SELECT run_id, table_name, status, source_count, migrated_count, rejected_count, started_at,
       CAST(floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds,
       count(*) FILTER (NOT done) OVER (PARTITION BY table_name, wins ORDER BY started_at, run_id) AS failures_in_row
FROM runs"""


def load_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every load run with its duration and how many runs in a row have failed.

    Only a few tables are ever loaded, so runs are counted day by day, and each
    day passes on the failures it ends with; no task sees all runs of a table.
    """
    day = F.floor(F.unix_seconds("started_at") / 86400)
    runs = read_table(spark, root, "load_runs").withColumns(
        {"day": day, "done": F.coalesce(F.col("status") == 0, F.lit(False)), "at": F.struct("started_at", "run_id")})
    today = Window.partitionBy("table_name", "day")
    runs = runs.withColumn("wins", F.count_if("done").over(today.orderBy("at")))
    since = Window.partitionBy("table_name", "day", "wins").orderBy("at")
    runs = runs.withColumn("failures", F.count_if(~F.col("done")).over(since))
    days = runs.groupBy("table_name", "day").agg(F.max_by("failures", "at").alias("open"), F.max("wins").alias("wins"))
    by_day = Window.partitionBy("table_name").orderBy("day")
    days = days.withColumn("streak", F.count_if(F.col("wins") > 0).over(by_day))
    days = days.withColumn("open", F.sum("open").over(Window.partitionBy("table_name", "streak").orderBy("day")))
    before = days.select("table_name", "day", F.lag("open", 1, 0).over(by_day).alias("before"))
    seconds = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000).cast("bigint")
    return runs.join(before, ["table_name", "day"]).select(
        "run_id", "table_name", "status", "source_count", "migrated_count", "rejected_count", "started_at",
        seconds.alias("duration_seconds"),
        (F.col("failures") + F.when(F.col("wins") == 0, F.col("before")).otherwise(0)).alias("failures_in_row"))
