"""Statistics of every variable in every cycle."""

import datetime
from types import SimpleNamespace

from biomonitor.plans import statistics
from biomonitor.sources.tables import SCHEMAS


def test_participants_are_counted_with_the_statistics(spark):
    """Made-up readings: copies, two weights for one person, one weight of zero,
    and a metals variable that both tables have results for."""
    day = datetime.datetime(2020, 1, 1)
    lab = [(p, f, "2015-2016", v, float(p), 0, day, "x") for p, f, v in (
        (1, "A_I", "URX1"), (1, "A_I", "URX1"), (2, "A_I", "URX1"), (3, "A_I", "URX1"), (4, "A_I", "URX1"),
        (1, "M_I", "URXQCD"), (2, "M_I", "URXQCD"))]
    weights = [(1, "A_I", "WT", 1.0), (1, "A_I", "WT", 2.0), (2, "A_I", "WT", 1.0), (2, "A_I", "WT", 1.0),
               (3, "A_I", "WT", 0.0), (1, "M_I", "WT", 1.0), (2, "M_I", "WT", 1.0)]
    panel = [(p, "M_I", 1.0, 5.0, 0, *[None] * 8) for p in (2, 3)]
    tables = SimpleNamespace(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in (
        ("lab_readings", lab), ("lab_weights", weights), ("metal_panel", panel), ("lab_codebook", []))})
    found = {row.variable_name: row.readers for row in statistics.cycle_trends(tables).collect()}
    assert found == {"URX1": 2, "URXQCD": 3}
