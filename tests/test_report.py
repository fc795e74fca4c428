"""Report assembly, ordering and export round trips."""

import os
import tempfile


from biomonitor.operators import report
from biomonitor.plans import report as report_plans


def _report_rows(spark, rows):
    cols = report_plans.REPORT_SCHEMA
    return spark.createDataFrame(rows, cols)


def _row(casrn, name, media="Urine", median="1.5"):
    return (casrn, name, "none", "yes", None, 1e-9, name, casrn, 1, "2015-2016", media, 0.5,
            median, "belowLOD", "ng/mL")


def test_casrn_order_nulls_last(spark):
    df = _report_rows(spark, [_row("75-21-8", "a"), _row(None, "b"), _row("100-42-5", "c")])
    got = [r.casrn for r in df.orderBy(*report.report_order(df)).collect()]
    assert got == ["100-42-5", "75-21-8", None]


def test_partitioned_write_keeps_order(spark):
    rows = [_row(f"{i:04d}-00-0", f"n{i}", "Urine" if i % 3 else "Blood") for i in range(60)]
    rows.append(_row(None, "nocas", "Blood"))
    df = _report_rows(spark, rows).repartition(7)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "t")
    report_plans.write_report(df, path)
    for media in ("Urine", "Blood"):
        part = spark.read.parquet(f"{path}/media={media}")
        files = sorted(os.listdir(f"{path}/media={media}"))
        seen = []
        for f in files:
            if f.endswith(".parquet"):
                seen += [r.casrn for r in spark.read.parquet(f"{path}/media={media}/{f}").collect()]
        assert seen == sorted(seen, key=lambda c: (c is None, c or ""))
        assert part.count() == len(seen)
    back = report_plans.read_report(spark, path)
    assert back.columns == report.REPORT_COLUMNS
    assert back.count() == 61


def test_blood_rows_take_the_chemical_as_analyte(spark):
    req = spark.createDataFrame(
        [("75-21-8", "DTX1", "Ethylene oxide", "Ethylene oxide", "ETHOX_J", "LBXEOA", "LBDEOALC",
          "WTSA2YR", "2017-2018", "pmol/g"),
         ("75-21-8", "DTX1", "Ethylene oxide", "Ethylene oxide", "ETHOX_J2", "LBXEOB", "LBDEOBLC",
          "WTSA2YR", "2017-2018", "pmol/g")],
        "casrn string, dtxsid string, name string, chemical_name string, data_file_name string, "
        "variable_name string, flag_variable string, weight_variable string, cycle_label string, "
        "units string")
    stats_ = spark.createDataFrame(
        [("ETHOX_J", "LBXEOA", "WTSA2YR", 1.0, False, 2.0, False, 0.9)],
        "data_file_name string, variable_name string, weight_variable string, median double, "
        "median_below_lod boolean, p95 double, p95_below_lod boolean, detection_frequency double")
    rows = report.blood_rows(req, stats_).collect()
    assert len(rows) == 2
    assert all(r.analyte_casrn == r.casrn and r.analyte_is_listed == 1 for r in rows)
    assert sorted(r.median is None for r in rows) == [False, True]
    assert {r.most_recent_cycle for r in rows} == {"2017-2018"}


def test_cycle_changes(spark):
    rows = [
        # moved median (+50%), steady frequency; the oldest cycle is ignored
        ("A", "2011-2012", 9.0, False, 0.5), ("A", "2013-2014", 2.0, False, 0.5),
        ("A", "2015-2016", 3.0, False, 0.55),
        # steady median, frequency drops 0.3; an unknown label does not count
        ("B", "2013-2014", 4.0, False, 0.9), ("B", "2015-2016", 4.4, False, 0.6),
        ("B", "unknown", 100.0, False, 0.0),
        # censored latest median: movement unknown; a null frequency
        ("C", "2013-2014", 1.0, False, 0.8), ("C", "2015-2016", 0.2, True, None),
        # from a zero median
        ("D", "2013-2014", 0.0, None, None), ("D", "2015-2016", 0.5, None, None),
        # one cycle only: no row
        ("E", "2015-2016", 1.0, False, 1.0),
    ]
    per_cycle = spark.createDataFrame(
        rows, "variable_name string, cycle_label string, median double, "
              "median_below_lod boolean, detection_frequency double")
    got = {r.variable_name: r for r in report.cycle_changes(per_cycle, 0.25, 0.1).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a.previous_cycle, a.latest_cycle) == ("2013-2014", "2015-2016")
    assert a.median_change == 0.5 and a.median_moved is True
    assert a.frequency_change == 0.05 and a.frequency_moved is False
    assert b.median_moved is False and b.frequency_change == -0.3 and b.frequency_moved is True
    assert b.latest_cycle == "2015-2016"
    assert c.median_moved is None and c.frequency_change is None and c.frequency_moved is None
    assert d.median_change is None and d.median_moved is True
