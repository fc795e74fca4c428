"""Merging deliveries: few shuffles, few batches, the latest row of every key."""

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from biomonitor.operators import landing, readings
from biomonitor.plans import population, quality
from biomonitor.sources.tables import SCHEMAS
from biomonitor.streaming.readings_stream import run_stream_statistics

DAY = datetime.datetime(2020, 1, 1)


def delivery(spark, day, value, people=range(40)):
    """Made-up readings of two data files, delivered on one day."""
    rows = [(p, f, "2015-2016", "URX1", value + p, 0, DAY + datetime.timedelta(days=day), "x")
            for p in people for f in ("A_I", "B_I")]
    return spark.createDataFrame(rows, SCHEMAS["lab_readings"])


def weights(spark):
    return spark.createDataFrame([(p, f, "WT", 1.0) for p in range(40) for f in ("A_I", "B_I")],
                                 SCHEMAS["lab_weights"])


def test_readings_and_weights_are_shuffled_once(spark):
    # Hinted as large tables are joined, since small ones would be broadcast.
    rows = readings.latest_readings(delivery(spark, 0, 1.0)).join(
        readings.survey_weights(weights(spark)).hint("merge"), readings.SHUFFLE_KEY, "left")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_large_tables_are_cleaned_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(readings, "PART_ROWS", 5)
    table = delivery(spark, 0, 1.0)
    assert readings.latest_readings(table).rdd.getNumPartitions() == 17
    rows = readings.weighted_readings(table, weights(spark))
    assert rows.rdd.getNumPartitions() == 17
    assert rows.where("weight = 1").count() == 80


def test_tasks_stay_small_where_spark_has_more_partitions(spark, monkeypatch):
    # Adaptive execution would merge Spark's own partitions into a few large ones.
    monkeypatch.setattr(readings, "PART_ROWS", 1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = readings.weighted_readings(delivery(spark, 0, 1.0), weights(spark))
        assert rows.rdd.getNumPartitions() == 81
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_first_and_current_results_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = population.first_and_current(delivery(spark, 0, 1.0), weights(spark))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_merge_in_slices_keeps_the_latest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "SLICE_ROWS", 10)
    table = str(tmp_path / "table")
    landing.merge_delivery(spark, table, delivery(spark, 5, 100.0), weights(spark), str(tmp_path / "s1"))
    landing.merge_delivery(spark, table, delivery(spark, 9, 500.0, range(10)), weights(spark), str(tmp_path / "s2"))
    # A late delivery of an older state changes nothing.
    landing.merge_delivery(spark, table, delivery(spark, 1, 900.0), weights(spark), str(tmp_path / "s3"))
    found = {(r.seqn, r.data_file_name): r.value for r in landing.read_measurements(spark, table).collect()}
    assert landing.read_measurements(spark, table).count() == 80
    assert found == {(p, f): (500.0 if p < 10 else 100.0) + p for p in range(40) for f in ("A_I", "B_I")}


def test_merge_tasks_stay_small_with_few_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(landing, "SLICE_ROWS", 10)
    rows = readings.measurement_rows(delivery(spark, 0, 1.0), weights(spark))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        merged = landing.latest_by_key(rows, {"A_I": 40, "B_I": 40})
        tasks = merged.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("rows"), F.count_distinct("data_file_name").alias("files")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(t.rows for t in tasks) == 80
    assert len(tasks) == 8 and all(t.files == 1 for t in tasks)


def test_small_data_files_share_a_task(monkeypatch):
    monkeypatch.setattr(landing, "SLICE_ROWS", 10)
    assert landing.file_tasks({"A": 4, "B": 6, "C": 25, "D": 1, "E": 0}) == [
        ("A", 0, 1), ("B", 0, 1), ("C", 1, 3), ("D", 4, 1), ("E", 4, 1)]


def test_merge_keeps_rows_without_participant_or_delivery_time(spark):
    rows = [(None, "A_I", "URX1", 2015, 1.0, True, 2.0, DAY),
            (None, "A_I", "URX1", 2015, None, None, 3.0, DAY + datetime.timedelta(days=1)),
            (1, "A_I", "URX1", 2015, 5.0, False, 2.0, None), (2, "A_I", None, 2015, 7.0, False, 2.0, DAY)]
    table = spark.createDataFrame(rows, "seqn long, data_file_name string, variable_name string, start_year int, "
                                        "value double, nondetect boolean, weight double, loaded_at timestamp")
    found = {(r.seqn, r.variable_name, r.start_year, r.value, r.weight)
             for r in landing.latest_by_key(table, {"A_I": 4}).collect()}
    assert found == {(None, "URX1", 2015, None, 3.0), (1, "URX1", None, None, None), (2, None, 2015, 7.0, 2.0)}


def test_deliveries_are_counted_once(spark, tmp_path, monkeypatch):
    counted, count = [], DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda df: counted.append(df) or count(df))
    folder = str(tmp_path / "landed")
    table = quality.land_measurements(spark, delivery(spark, 0, 1.0), weights(spark), folder)
    assert len(counted) == 1
    # The merge counts the rows of each data file, which also gives their total.
    landing.merge_delivery(spark, table, delivery(spark, 1, 5.0, range(10)), weights(spark), str(tmp_path / "staged"))
    assert len(counted) == 1
    found = {(r.seqn, r.data_file_name): r.value for r in landing.read_measurements(spark, table).collect()}
    assert found == {(p, f): (5.0 if p < 10 else 1.0) + p for p in range(40) for f in ("A_I", "B_I")}


def test_files_of_one_delivery_make_one_batch(spark, tmp_path):
    delivery(spark, 0, 1.0).repartition(4).write.parquet(str(tmp_path / "source" / "first"))
    rows = run_stream_statistics(spark, str(tmp_path / "source" / "*"), weights(spark), str(tmp_path / "state"))
    assert {(r.data_file_name, r.median) for r in rows.collect()} == {("A_I", 20.0), ("B_I", 20.0)}
    assert [n for n in os.listdir(tmp_path / "state" / "checkpoint" / "commits") if n.isdigit()] == ["0"]
