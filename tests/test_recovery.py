"""Weights of any magnitude, corrections that move a reading to another cycle,
plain numbers, and restarts after a stop, on rows worked out by hand."""

from datetime import datetime

import pytest
from biomonitor.operators import landing, readings, stats
from biomonitor.session import finished_or_new
from biomonitor.sources.tables import SCHEMAS

EARLY, LATE = datetime(2010, 1, 1), datetime(2011, 1, 1)


def lab(spark, *rows):
    """Rows of (participant, cycle, value, delivery time) of one variable."""
    return spark.createDataFrame(
        [(seqn, "ABC_E", cycle, "URXA", value, 0, at, "f") for seqn, cycle, value, at in rows],
        "seqn long, data_file_name string, cycle_label string, variable_name string, value double, "
        "comment_code int, loaded_at timestamp, source_path string").select(*SCHEMAS["lab_readings"].names)


def weights(spark, *rows):
    return spark.createDataFrame([(seqn, "ABC_E", "WTSA2YR", weight) for seqn, weight in rows],
                                 "seqn long, data_file_name string, weight_variable string, weight double")


@pytest.mark.parametrize("factor", [1e-14, 1e-12, 1.0, 1e6, 1e9])
def test_statistics_do_not_depend_on_the_unit_of_weights(spark, factor):
    rows = [("g", float(i), int(i < 30), factor * (1000.25 + 37 * (i % 7))) for i in range(101)]
    table = spark.createDataFrame(rows, "g string, value double, comment_code int, weight double")
    found = stats.summary_statistics(table, ["g"]).first()
    total = sum(r[3] for r in rows)
    running = [sum(r[3] for r in rows[:i + 1]) for i in range(101)]
    assert found["median"] == next(i for i, w in enumerate(running) if w >= 0.5 * total)
    assert found["p95"] == next(i for i, w in enumerate(running) if w >= 0.95 * total)
    assert found["detection_frequency"] == round(sum(r[3] for r in rows[30:]) / total, 5)
    assert not found["median_below_lod"]


def test_a_correction_may_change_the_cycle(spark):
    table = lab(spark, (1, "2007-2008", 3.0, EARLY), (1, "2009-2010", 4.0, LATE))
    rows = readings.weighted_readings(table, weights(spark, (1, 2.0)), with_cycle=True).collect()
    assert [(r.cycle_label, r.value, r.weight) for r in rows] == [("2009-2010", 4.0, 2.0)]
    assert [r.start_year for r in readings.measurement_rows(table, weights(spark, (1, 2.0))).collect()] == [2009]


def merged(spark, path):
    return sorted((r.seqn, r.value) for r in landing.read_measurements(spark, path).collect())


def test_a_merge_can_be_repeated_after_a_stop(spark, tmp_path):
    w = weights(spark, (1, 2.0), (2, 2.0))
    first, second = lab(spark, (1, "2007-2008", 3.0, EARLY)), lab(spark, (2, "2007-2008", 5.0, LATE))
    table = str(tmp_path / "table")
    landing.merge_delivery(spark, table, first, w, str(tmp_path / "one"))
    # Stopped while staging: the folder exists without its success marker.
    (tmp_path / "two").mkdir()
    (tmp_path / "two" / "part-0").write_text("unfinished")
    landing.merge_delivery(spark, table, second, w, str(tmp_path / "two"))
    assert merged(spark, table) == [(1, 3.0), (2, 5.0)]
    # Stopped while the table was replaced: its partition is gone, the staged rows are whole.
    lost = str(tmp_path / "lost")
    landing.merge_delivery(spark, lost, second, w, str(tmp_path / "two"))
    assert merged(spark, lost) == [(1, 3.0), (2, 5.0)]


def test_unfinished_output_is_left_alone(spark, tmp_path):
    base = str(tmp_path / "saved")
    assert finished_or_new(spark, base) == (base, False)
    (tmp_path / "saved").mkdir()
    assert finished_or_new(spark, base) == (f"{base}-2", False)
    spark.range(1).write.parquet(f"{base}-2")
    assert finished_or_new(spark, base) == (f"{base}-2", True)
