"""Clean laboratory readings into one weighted long table.

Readings land in long form, one row per participant x data file x variable x
delivery, with exact copies and later corrections. Cleaning keeps the latest
delivery per ``(seqn, data_file_name, variable_name)`` and reads NaN as null.
The urine metals file arrives wide and is reshaped to the same long form.

Scale notes. Readings and weights are each shuffled once, by participant and
data file. The de-duplication, a hash aggregate on the reading key with
``max``/``max_by`` over fixed-width columns, and the weight lookup both work on
that partitioning. Deliveries hold few copies of a reading, so combining them
before the shuffle would save less than a second shuffle costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biomonitor.functions import cycles
from biomonitor.operators import stats
from biomonitor.operators.relational import nan_to_null

READING_KEY = ["seqn", "data_file_name", "variable_name"]
# Columns that readings and weights are shuffled by.
SHUFFLE_KEY = ["seqn", "data_file_name"]
# Readings that one task cleans at most, about; it holds some 350 bytes for each.
PART_ROWS = 1_000_000

# Result and below-limit flag columns of the wide urine metals file.
METAL_RESULTS = [
    ("URXQCD", "URDQCDLC"),
    ("URXQPB", "URDQPBLC"),
    ("URXQHG", "URDQHGLC"),
    ("URXQAS", "URDQASLC"),
    ("URXQTL", "URDQTLLC"),
]
# Sample weight column of the metals file.
METAL_WEIGHT = "WTSA2YR"

# Valid below-limit codes: 0 detected, 1 below the detection limit.
DETECTED, BELOW_LIMIT = 0, 1


def part_count(lab_readings: DataFrame, rows: int | None = None) -> int:
    """Into how many partitions to shuffle a large table of readings, so that
    tasks stay small however many there are; 0 where Spark's own number will do.

    Adaptive execution merges Spark's own partitions until there is about one per
    core or they hold 64 MB, which is some three million readings and may spill.
    Readings are counted unless the caller knows their number of ``rows``."""
    spark = lab_readings.sparkSession
    parts = 1 + (lab_readings.count() if rows is None else rows) // PART_ROWS
    own = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return parts if parts > own else 0


def by_participant(rows: DataFrame, parts: int = 0) -> DataFrame:
    """Shuffle readings or weights by participant and data file."""
    return rows.repartition(*([parts] if parts else []), *SHUFFLE_KEY)


def latest_readings(lab_readings: DataFrame, with_cycle: bool = False, parts: int | None = None) -> DataFrame:
    """One row per reading key: the latest delivery, NaN value read as null.

    Rows equal in key and ``loaded_at`` are copies, so whichever of them
    ``max_by`` picks is the same row. With ``with_cycle`` the latest delivery's
    cycle label is added, so a correction may also change the cycle; it is
    carried as a start year, which keeps the aggregation on fixed-width columns.
    ``parts`` is the table's ``part_count``, where the caller has it.
    """
    parts = part_count(lab_readings) if parts is None else parts
    r = lab_readings.select(*READING_KEY, nan_to_null("value").alias("value"), "comment_code", "loaded_at",
                            *([cycles.start_year("cycle_label").alias("year")] if with_cycle else []))
    cycle = [cycles.label4(F.max_by("year", "loaded_at")).alias("cycle_label")] if with_cycle else []
    return by_participant(r, parts).groupBy(*READING_KEY).agg(
        *cycle,
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("value", "loaded_at").alias("value"),
        F.max_by("comment_code", "loaded_at").alias("comment_code"))


def survey_weights(lab_weights: DataFrame, parts: int = 0) -> DataFrame:
    """Sample weights with exact copies counted once, in as many ``parts`` as the
    readings that they are joined to."""
    return by_participant(lab_weights.select("seqn", "data_file_name", "weight_variable", "weight"), parts).distinct()


def metal_readings(metal_panel: DataFrame) -> DataFrame:
    """The wide metals file as long readings; null results give no row."""
    pairs = [F.struct(F.lit(v).alias("variable_name"), F.col(v).alias("value"),
                      F.col(flag).alias("comment_code")) for v, flag in METAL_RESULTS]
    long = metal_panel.select("seqn", "data_file_name", F.col(METAL_WEIGHT).alias("weight"),
                              F.inline(F.array(*pairs)))
    return long.where(F.col("value").isNotNull()).select(
        "seqn", "data_file_name", "variable_name", "value", "comment_code", "weight")


def file_cycle_label(file_name: Column | str) -> Column:
    """``YYYY-YYYY`` cycle of a data file from its name suffix."""
    return cycles.label4(cycles.year_from_file_suffix(file_name))


def codebook_cycles(lab_codebook: DataFrame) -> DataFrame:
    """The cycle of each urine data file by the codebook, as ``YYYY-YYYY``."""
    return (lab_codebook.where("media = 'Urine'").groupBy("data_file_name")
            .agg(cycles.label4(F.max(cycles.start_year("cycle_label"))).alias("listed_cycle")))


def weighted_readings(lab_readings: DataFrame, lab_weights: DataFrame,
                      metal_panel: DataFrame | None = None,
                      with_cycle: bool = False,
                      only: DataFrame | None = None,
                      lab_codebook: DataFrame | None = None,
                      with_reader: bool = False) -> DataFrame:
    """Cleaned readings with their sample weight.

    Columns: seqn, data_file_name, variable_name, [cycle_label], value,
    comment_code, weight, weight_variable. Lab readings take the weight row of
    their ``(seqn, data_file_name)`` (null when there is none); metals rows
    carry their own ``WTSA2YR``.

    ``only``, a small table of (data_file_name, variable_name), restricts the
    readings before de-duplication, so a job that needs a few variables
    shuffles only their rows.

    With ``with_cycle``, metals rows take their file's cycle from
    ``lab_codebook``, or from the file name where none lists it.

    ``with_reader`` adds ``reader``, true for one row of every lab reading: a
    usable one, if there is any. Counting such rows counts participants. It is
    false for metals rows.
    """
    parts = part_count(lab_readings)
    if only is not None:
        wanted = only.select("data_file_name", "variable_name").distinct()
        lab_readings = lab_readings.join(wanted, ["data_file_name", "variable_name"],
                                         "left_semi")
    latest = latest_readings(lab_readings, with_cycle, parts)
    record_weights = survey_weights(lab_weights, parts)
    if with_reader:
        usable = (F.col("weight") > 0) & ~F.isnan("weight")
        best_first = Window.partitionBy(*SHUFFLE_KEY).orderBy(usable.desc_nulls_last())
        record_weights = record_weights.withColumn("reader", F.row_number().over(best_first) == 1)
    lab = latest.join(record_weights, ["seqn", "data_file_name"], "left")
    cols = READING_KEY + (["cycle_label"] if with_cycle else []) + [
        "value", "comment_code", "weight", "weight_variable"] + (["reader"] if with_reader else [])
    lab = lab.select(*cols)
    weights = lab_weights.select("weight")
    if metal_panel is not None:
        weights = weights.union(metal_panel.select(METAL_WEIGHT))
    power = stats.largest_power(weights, "weight")
    if metal_panel is None:
        return lab.withMetadata("weight", {"power": power})
    metal = metal_readings(metal_panel).withColumns(
        {"value": nan_to_null("value"), "weight_variable": F.lit(METAL_WEIGHT), "reader": F.lit(False)})
    if only is not None:
        metal = metal.join(wanted, ["data_file_name", "variable_name"], "left_semi")
    if with_cycle:
        metal = metal.withColumn("cycle_label", file_cycle_label("data_file_name"))
        if lab_codebook is not None:
            metal = metal.join(codebook_cycles(lab_codebook), "data_file_name", "left").withColumn(
                "cycle_label", F.coalesce("listed_cycle", "cycle_label"))
    return lab.unionByName(metal.select(*cols)).withMetadata("weight", {"power": power})


def measurement_rows(lab_readings: DataFrame, lab_weights: DataFrame, parts: int | None = None) -> DataFrame:
    """The clean measurements table: one row per reading key with start year,
    value, a boolean non-detect flag (null for codes other than 0 and 1),
    weight and delivery time. ``parts`` is the table's ``part_count``, where the
    caller has it."""
    parts = part_count(lab_readings) if parts is None else parts
    latest = latest_readings(lab_readings, True, parts)
    joined = latest.join(survey_weights(lab_weights, parts), ["seqn", "data_file_name"], "left")
    code = F.col("comment_code")
    return joined.select(
        "seqn", "data_file_name", "variable_name",
        cycles.start_year("cycle_label").alias("start_year"),
        "value",
        F.when(code == BELOW_LIMIT, F.lit(True)).when(code == DETECTED, F.lit(False))
        .alias("nondetect"),
        "weight", "loaded_at")
