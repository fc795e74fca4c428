"""Merge deliveries into the partitioned measurements table.

The measurements table holds one row per reading key (seqn, data file,
variable): the latest delivery. A new delivery is merged by key, keeping the
later ``loaded_at``, and only the data-file partitions it touches are
rewritten. Merging is idempotent: merging the same delivery twice gives the
same table, which is what lets a restarted stream replay a batch safely.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biomonitor.operators import readings
from biomonitor.session import finished_or_new

# Rows that one task merges, about.
SLICE_ROWS = 500_000

MEASUREMENT_COLUMNS = ["seqn", "data_file_name", "variable_name", "start_year", "value",
                       "nondetect", "weight", "loaded_at"]

RESULT_COLUMNS = ["start_year", "value", "nondetect", "weight"]

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("seqn", T.LongType()), T.StructField("variable_name", T.StringType()),
    T.StructField("start_year", T.IntegerType()), T.StructField("value", T.DoubleType()),
    T.StructField("nondetect", T.BooleanType()), T.StructField("weight", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("data_file_name", T.StringType()),
])


def write_measurements(df: DataFrame, path: str, mode: str = "errorifexists",
                       gathered: bool = False) -> None:
    """Write measurements partitioned by data file.

    The rebalance hint lets adaptive execution gather each data file's rows
    into few tasks (few files per folder) while splitting a very large file
    over several tasks, instead of one task per file. Rows that are
    ``gathered`` by data file already are not shuffled again.
    """
    rows = df.select(*MEASUREMENT_COLUMNS)
    ((rows if gathered else rows.hint("rebalance", "data_file_name"))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("data_file_name").parquet(path))


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(MEASUREMENT_SCHEMA).option("basePath", path).parquet(path)
            .select(*MEASUREMENT_COLUMNS))


def file_tasks(file_rows: dict[str, int]) -> list[tuple[str, int, int]]:
    """Deal data files to tasks of about ``SLICE_ROWS`` rows, from the rows of each.

    Returns (data file, its first task, its number of tasks). Small files share
    a task, large ones get several of their own.
    """
    dealt, tasks, held = [], 0, SLICE_ROWS
    for name, rows in file_rows.items():
        if held + rows > SLICE_ROWS:
            own = max(1, math.ceil(rows / SLICE_ROWS))
            dealt.append((name, tasks, own))
            tasks, held = tasks + own, rows if own == 1 else SLICE_ROWS
        else:
            dealt.append((name, tasks - 1, 1))
            held += rows
    return dealt


def by_data_file(df: DataFrame, file_rows: dict[str, int]) -> DataFrame:
    """Shuffle measurements by data file into tasks of about equal size, given in
    column ``task``; large files are cut by participant."""
    dealt = file_tasks(file_rows)
    places = df.sparkSession.createDataFrame(dealt, "file string, first int, tasks int")
    placed = df.join(F.broadcast(places), F.col("data_file_name").eqNullSafe(F.col("file"))).withColumn(
        "task", F.col("first") + F.pmod(F.hash("seqn"), "tasks"))
    return placed.drop("file", "first", "tasks").repartitionById(dealt[-1][1] + dealt[-1][2], "task")


def latest_by_key(df: DataFrame, file_rows: dict[str, int]) -> DataFrame:
    """One row per reading key: the one with the latest ``loaded_at``.

    Rows are shuffled once, by data file, and sorted by it, so the result can be
    written by data file as it is. Sorting holds less than half of what a hash
    table of all keys does. ``file_rows`` has the rows of each data file. A key
    that no delivery time is known for keeps its row, but no result.
    """
    newest_first = Window.partitionBy("data_file_name", "seqn", "variable_name", "task").orderBy(F.desc("loaded_at"))
    latest = by_data_file(df, file_rows).withColumn("nth", F.row_number().over(newest_first)).where("nth = 1")
    delivered = F.col("loaded_at").isNotNull()
    return latest.withColumns({c: F.when(delivered, F.col(c)) for c in RESULT_COLUMNS}).select(*MEASUREMENT_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def merge_delivery(spark: SparkSession, table_path: str, delivery: DataFrame,
                   lab_weights: DataFrame, staging_path: str) -> list[str]:
    """Upsert raw ``delivery`` readings into the measurements table.

    Returns the data files whose partitions were rewritten. Only those
    partitions are read (partition pruning) and overwritten (dynamic
    partition overwrite); the merged rows are staged first because a job may
    not overwrite the folder it reads. After a stop, a merge called again with
    the same staging path publishes what was fully staged, since the table may
    be half replaced by then, and otherwise stages anew beside it.
    """
    staging_path, staged = finished_or_new(spark, staging_path)
    if staged:
        rows = read_measurements(spark, staging_path)
        write_measurements(rows, table_path, mode="overwrite", gathered=True)
        return sorted(r[0] for r in rows.select("data_file_name").distinct().collect())
    # The touched data-file names are metadata: at most one per survey file.
    file_rows = dict(delivery.groupBy("data_file_name").count().collect())
    touched = sorted(file_rows)
    if not touched:
        return []
    incoming = readings.measurement_rows(delivery, lab_weights, readings.part_count(delivery, sum(file_rows.values())))
    if table_exists(spark, table_path):
        current = read_measurements(spark, table_path).where(
            F.col("data_file_name").isin(touched))
        for name, rows in current.groupBy("data_file_name").count().collect():
            file_rows[name] += rows
        write_measurements(latest_by_key(current.unionByName(incoming), file_rows), staging_path, gathered=True)
    else:
        write_measurements(by_data_file(incoming, file_rows), staging_path, gathered=True)
    write_measurements(read_measurements(spark, staging_path), table_path, mode="overwrite", gathered=True)
    return touched
