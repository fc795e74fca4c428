"""Keep weighted statistics current while laboratory deliveries arrive.

Deliveries land as Parquet files in a folder that Structured Streaming reads
as a file stream. Each micro-batch is merged into a measurements table
(latest delivery per reading key wins, so late rows and corrections may
arrive in any order), and the median and detection frequency are recomputed
for the data files the batch touched only, replacing those files' partitions
of a statistics table.

Restart safety: the stream's checkpoint records which files each batch read
and which batches committed. A batch interrupted before its commit is
replayed on restart; because the merge keeps the latest row per key and the
statistics of a touched file are recomputed from the whole merged partition,
a replay rewrites identical rows, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biomonitor.operators import landing, stats
from biomonitor.sources.tables import SCHEMAS

STAT_SCHEMA = T.StructType([
    T.StructField("variable_name", T.StringType()), T.StructField("median", T.DoubleType()),
    T.StructField("detection_frequency", T.DoubleType()),
    T.StructField("data_file_name", T.StringType()),
])


def file_statistics(measurements: DataFrame) -> DataFrame:
    """Median and detection frequency per (data file, variable)."""
    code = F.when(F.col("nondetect"), F.lit(1)).when(~F.col("nondetect"), F.lit(0))
    r = measurements.withColumn("comment_code", code)
    return stats.summary_statistics(r, ["data_file_name", "variable_name"],
                                    quantiles={"median": 0.5}, flags=False)


def _batch_writer(lab_weights: DataFrame, folder: str):
    table = f"{folder}/measurements"
    stat_path = f"{folder}/statistics"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{folder}/staging/batch-{batch_id}"
        touched = landing.merge_delivery(spark, table, batch, lab_weights, staging)
        if not touched:
            return
        current = landing.read_measurements(spark, table).where(
            F.col("data_file_name").isin(touched))
        # Every (file, variable) of a touched file gets a row, null when it
        # has no usable reading, so stale statistics are always replaced.
        groups = current.select("data_file_name", "variable_name").distinct()
        fresh = groups.join(file_statistics(current), ["data_file_name", "variable_name"],
                            "left").select(
            "variable_name", "median", "detection_frequency", "data_file_name")
        fresh_path = f"{folder}/staging/statistics-{batch_id}"
        fresh.hint("rebalance", "data_file_name").write.mode("overwrite").partitionBy("data_file_name").parquet(fresh_path)
        (spark.read.schema(STAT_SCHEMA).option("basePath", fresh_path).parquet(fresh_path)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("data_file_name").parquet(stat_path))

    return process


def run_stream_statistics(spark: SparkSession, source_dir: str, lab_weights: DataFrame,
                          folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every delivery file now in ``source_dir`` (continuing from the
    checkpoint in ``folder`` if there is one) and return the statistics.

    All new files make one batch unless ``files_per_batch`` limits it. A batch
    rewrites the data files it touches, so one batch per file would rewrite
    the table as often as a large delivery has files.
    """
    stream = spark.readStream.schema(SCHEMAS["lab_readings"])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    stream = stream.parquet(source_dir)
    query = (stream.writeStream.foreachBatch(_batch_writer(lab_weights, folder))
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_statistics(spark, folder)


def read_statistics(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/statistics"
    return (spark.read.schema(STAT_SCHEMA).option("basePath", path).parquet(path)
            .where(F.col("median").isNotNull())
            .select("data_file_name", "variable_name", "median", "detection_frequency"))
