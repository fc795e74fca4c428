"""Landing and auditing of laboratory deliveries.

These jobs check what arrived before statistics are trusted: copies and
superseded corrections, late deliveries, invalid codes, readings without a
codebook entry or participant, and how many readings carry a usable weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.operators import readings
from biomonitor.operators.landing import read_measurements, write_measurements
from biomonitor.session import run_folder
from biomonitor.sources.tables import Tables

LATE_AFTER_DAYS = 365

QUARANTINE_COLUMNS = ["seqn", "data_file_name", "variable_name", "value", "comment_code",
                      "loaded_at", "source_path", "reason"]



def quarantined_rows(lab_readings: DataFrame) -> DataFrame:
    """Distinct readings whose code is neither 0, 1 nor null, or whose value
    is NaN, with the reason."""
    bad_code = F.col("comment_code").isNotNull() & ~F.col("comment_code").isin(0, 1)
    nan_value = F.coalesce(F.isnan("value"), F.lit(False))
    reason = (F.when(bad_code & nan_value, "both").when(bad_code, "bad code")
              .when(nan_value, "nan value"))
    d = lab_readings.select("seqn", "data_file_name", "variable_name", "cycle_label",
                            "value", "comment_code", "loaded_at", "source_path").distinct()
    return d.where(bad_code | nan_value).withColumn("reason", reason).select(
        *QUARANTINE_COLUMNS)


def invalid_flags_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with an invalid code or NaN value, written to a quarantine
    table and read back."""
    path = f"{run_folder(spark, 'invalid_flags_quarantine')}/quarantine"
    quarantined_rows(Tables(spark, data_dir).lab_readings).write.parquet(path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def landing_counts(lab_readings: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows delivered, exact copies, superseded corrections and rows kept."""
    audit = copies_audit(lab_readings, parts)
    return audit.agg(*[F.sum(c).alias(c) for c in ["rows", "copies", "superseded", "kept"]])


def land_measurements(spark: SparkSession, lab_readings: DataFrame, lab_weights: DataFrame,
                      folder: str) -> str:
    """Write the clean measurements table partitioned by data file, the
    quarantine of rows with invalid codes, and the copy/superseded counts; returns the
    measurements path."""
    path = f"{folder}/measurements"
    parts = readings.part_count(lab_readings)
    write_measurements(readings.measurement_rows(lab_readings, lab_weights, parts), path)
    quarantined_rows(lab_readings).where("reason <> 'nan value'").write.parquet(f"{folder}/quarantine")
    landing_counts(lab_readings, parts).write.parquet(f"{folder}/counts")
    return path


def lab_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deliveries as the clean measurements table and read it back."""
    t = Tables(spark, data_dir)
    path = land_measurements(spark, t.lab_readings, t.lab_weights,
                             run_folder(spark, "lab_readings_ingest"))
    return read_measurements(spark, path)


def weight_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data file, readings with zero, missing and usable weights."""
    t = Tables(spark, data_dir)
    parts = readings.part_count(t.lab_readings)
    latest = readings.latest_readings(t.lab_readings, parts=parts)
    r = latest.join(readings.survey_weights(t.lab_weights, parts), ["seqn", "data_file_name"], "left")
    w = F.col("weight")
    return r.groupBy("data_file_name").agg(
        F.count("*").alias("readings"),
        F.count(F.when(w == 0, 1)).alias("zero_weight"),
        F.count(F.when(w.isNull(), 1)).alias("null_weight"),
        (F.count(F.when((w > 0) & ~F.isnan(w), 1)) / F.count("*")).alias("usable_share"))


def censoring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted share of below-limit results per file and variable."""
    latest = readings.latest_readings(Tables(spark, data_dir).lab_readings)
    flagged = latest.where(F.col("comment_code").isin(0, 1))
    return flagged.groupBy("data_file_name", "variable_name").agg(
        F.count("*").alias("flagged"),
        F.count(F.when(F.col("comment_code") == 1, 1)).alias("nondetects"),
        (F.count(F.when(F.col("comment_code") == 1, 1)) / F.count("*")).alias("share"))


def copies_audit(lab_readings: DataFrame, parts: int | None = None) -> DataFrame:
    """Per data file: rows, exact copies, superseded corrections and kept
    reading keys (rows = copies + superseded + kept).

    Rows equal in reading key and ``loaded_at`` are copies, so each distinct
    row is one delivery of its key: the latest delivery is kept and every
    earlier one is superseded. Counting deliveries per key therefore needs no
    window, and one shuffle, of the key and delivery time only. ``parts`` is the
    table's ``part_count``, where the caller has it.
    """
    parts = readings.part_count(lab_readings) if parts is None else parts
    per_delivery = readings.by_participant(
        lab_readings.select(*readings.READING_KEY, "loaded_at"), parts).groupBy(
        *readings.READING_KEY, "loaded_at").agg(F.count("*").alias("n"))
    per_key = per_delivery.groupBy(*readings.READING_KEY).agg(
        F.sum("n").alias("rows"), F.count("*").alias("deliveries"))
    per_file = per_key.groupBy("data_file_name").agg(
        F.sum("rows").alias("rows"), F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("kept"))
    return per_file.select(
        "data_file_name", F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("deliveries")).cast("long").alias("copies"),
        (F.col("deliveries") - F.col("kept")).cast("long").alias("superseded"),
        F.col("kept").cast("long").alias("kept"))


def reading_copies_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and superseded corrections per data file."""
    return copies_audit(Tables(spark, data_dir).lab_readings)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings landing more than a year after their file's first delivery.

    The release date is a per-file minimum (combined map-side, one row per
    file), so rows are filtered to late ones before any copies are removed:
    only late rows are shuffled for the distinct step.
    """
    lr = Tables(spark, data_dir).lab_readings
    release = lr.groupBy("data_file_name").agg(F.min("loaded_at").alias("release"))
    late = (lr.join(release, "data_file_name")
            .where(F.col("loaded_at") > F.col("release")
                   + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
            .select(*lr.columns).distinct())
    return late.groupBy("data_file_name").agg(
        F.count("*").alias("late_rows"), F.min("loaded_at").alias("first_late"),
        F.max("loaded_at").alias("last_late"))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading variables no codebook row describes for their data file."""
    t = Tables(spark, data_dir)
    described = (t.lab_codebook.where(F.col("variable_name").isNotNull()
                                      & F.col("data_file_name").isNotNull())
                 .select("data_file_name", "variable_name").distinct())
    d = t.lab_readings.distinct()
    orphans = d.join(described, ["data_file_name", "variable_name"], "left_anti")
    return orphans.groupBy("data_file_name", "variable_name").agg(
        F.count("*").alias("readings"))


def participants_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per cycle, and those with no laboratory result."""
    t = Tables(spark, data_dir)
    seen = (t.lab_readings.select("seqn").unionByName(t.metal_panel.select("seqn"))
            .distinct().withColumn("seen", F.lit(1)))
    p = t.participants.select("seqn", "cycle_label").join(seen, "seqn", "left")
    return p.groupBy("cycle_label").agg(
        F.count("seqn").alias("participants"),
        F.count(F.when(F.col("seen").isNull(), 1)).alias("without_results"))


def cycle_mismatches(lab_readings: DataFrame, participants: DataFrame) -> DataFrame:
    """Readings of an unknown participant or of another cycle than the
    participant's, one row per distinct reading row.

    Participants are unique by ``seqn``, so the lookup never multiplies rows
    and can run before copies are removed: the join is the only shuffle of
    all readings, and only problem rows are shuffled again to drop copies.
    """
    people = participants.select("seqn", F.col("cycle_label").alias("p_cycle"),
                                 F.lit(1).alias("known"))
    problem = (F.when(F.col("known").isNull(), "no participant")
               .when(F.col("cycle_label") != F.col("p_cycle"), "other cycle"))
    flagged = (lab_readings.join(people, "seqn", "left").withColumn("problem", problem)
               .where(F.col("problem").isNotNull())
               .select(*lab_readings.columns, "problem").distinct())
    return flagged.select("seqn", "data_file_name", "variable_name", "cycle_label", "loaded_at",
                          "problem")


def cycle_mismatch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose participant is unknown or took part in another cycle."""
    t = Tables(spark, data_dir)
    return cycle_mismatches(t.lab_readings, t.participants)


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading with the participant's gender, age and cycle."""
    t = Tables(spark, data_dir)
    latest = readings.latest_readings(t.lab_readings)
    people = t.participants.select("seqn", "gender", "age_years",
                                   F.col("cycle_label").alias("participant_cycle"))
    return latest.join(people, "seqn", "left").select(
        "seqn", "data_file_name", "variable_name", "value", "comment_code", "gender",
        "age_years", "participant_cycle")
