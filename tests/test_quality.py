"""Landing audits: copies and superseded corrections."""

import datetime as dt

from pyspark.sql import functions as F

from biomonitor.operators import readings as cleaning
from biomonitor.plans import quality
from biomonitor.session import run_folder
from biomonitor.sources.tables import SCHEMAS


def test_copies_audit_counts(spark):
    t1, t2, t3 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))
    rows = [
        # key 1: delivered at t1 twice (a copy), corrected at t2 and again at t3
        (1, "F_A", "2017-2018", "V1", 1.0, 0, t1, "a"), (1, "F_A", "2017-2018", "V1", 1.0, 0, t1, "a"),
        (1, "F_A", "2017-2018", "V1", 2.0, 0, t2, "b"), (1, "F_A", "2017-2018", "V1", 3.0, 1, t3, "c"),
        # key 2: one delivery, three identical rows
        (2, "F_A", "2017-2018", "V1", None, None, t1, "a"),
        (2, "F_A", "2017-2018", "V1", None, None, t1, "a"),
        (2, "F_A", "2017-2018", "V1", None, None, t1, "a"),
        # another file: one clean row
        (1, "F_B", "2017-2018", "V2", 5.0, 1, t2, "b"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["lab_readings"])
    got = {r.data_file_name: (r.rows, r.copies, r.superseded, r.kept)
           for r in quality.copies_audit(df).collect()}
    assert got == {"F_A": (7, 3, 2, 2), "F_B": (1, 0, 0, 1)}


def test_cycle_mismatches(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    readings = spark.createDataFrame([
        (1, "F_J", "2017-2018", "V1", 1.0, 0, t1, "a"),   # matches its participant
        (2, "F_J", "2017-2018", "V1", 1.0, 0, t1, "a"),   # participant of another cycle
        (2, "F_J", "2017-2018", "V1", 1.0, 0, t1, "a"),   # a copy: counted once
        (2, "F_J", "2017-2018", "V1", 9.0, 0, t1, "b"),   # another distinct row, same output
        (3, "F_J", "2017-2018", "V2", None, None, t2, "a"),  # unknown participant
    ], SCHEMAS["lab_readings"])
    people = spark.createDataFrame(
        [(1, "2017-2018", 1, 30, 1.0), (2, "2015-2016", 2, 40, 1.0)], SCHEMAS["participants"])
    got = sorted((r.seqn, r.problem) for r in quality.cycle_mismatches(readings, people).collect())
    assert got == [(2, "other cycle"), (2, "other cycle"), (3, "no participant")]


def test_metals_take_the_listed_cycle_and_keep_flags_of_nan(spark):
    metal = spark.createDataFrame(
        [(1, "UM_D", 2.0, float("nan"), 0, 1, 1.5), (2, "UTX_D", 3.0, None, 0, None, 1.5)],
        "seqn long, data_file_name string, URXQCD double, URXQPB double, URDQCDLC int, "
        "URDQPBLC int, WTSA2YR double")
    for v in ("HG", "AS", "TL"):
        metal = metal.withColumns({f"URXQ{v}": F.lit(None).cast("double"), f"URDQ{v}LC": F.lit(None).cast("int")})
    book = spark.createDataFrame([("Urine", "UM_D", "09-10"), ("Blood", "UTX_D", "2011-2012")],
                                 "media string, data_file_name string, cycle_label string")
    assert sum(r.value != r.value for r in cleaning.metal_readings(metal).collect()) == 1
    rows = cleaning.weighted_readings(
        spark.createDataFrame([], SCHEMAS["lab_readings"]), spark.createDataFrame([], SCHEMAS["lab_weights"]),
        metal, with_cycle=True, lab_codebook=book).collect()
    assert sorted((r.seqn, r.variable_name, r.cycle_label, r.value, r.comment_code) for r in rows) == [
        (1, "URXQCD", "2009-2010", 2.0, 0), (1, "URXQPB", "2009-2010", None, 1),
        (2, "URXQCD", "2005-2006", 3.0, 0)]


def test_landing_quarantines_invalid_codes_only(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(i, "F_J", "2017-2018", "V1", value, code, t, "a")
            for i, (value, code) in enumerate([(1.0, 0), (float("nan"), 0), (1.0, 7), (float("nan"), 7)])]
    folder = run_folder(spark, "landing-test")
    quality.land_measurements(spark, spark.createDataFrame(rows, SCHEMAS["lab_readings"]),
                              spark.createDataFrame([], SCHEMAS["lab_weights"]), folder)
    assert sorted(r.seqn for r in spark.read.parquet(f"{folder}/quarantine").collect()) == [2, 3]
