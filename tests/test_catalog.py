"""Cycle years, latest-cycle picks and column naming rules."""

from biomonitor.functions import cycles, naming
from biomonitor.operators import catalog


def test_start_years(spark):
    df = spark.createDataFrame([(x,) for x in ["99-00", "01-02", "15-16", "2017-2018", "unknown",
                                               None]], "l string")
    got = [r.y for r in df.select(cycles.start_year("l").alias("y")).collect()]
    assert got == [1999, 2001, 2015, 2017, None, None]
    lab = [r.s for r in df.select(cycles.label4(cycles.start_year("l")).alias("s")).collect()]
    assert lab[:4] == ["1999-2000", "2001-2002", "2015-2016", "2017-2018"] and lab[4] is None


def test_latest_keeps_ties_and_ranks_unknown_last(spark):
    df = spark.createDataFrame(
        [("Urine", "a", "99-00"), ("Urine", "a", "15-16"), ("Urine", "a", "15-16b"),
         ("Urine", "a", "15-16"), ("Blood", "b", "unknown"), ("Blood", "b", "2003-2004"),
         ("Urine", "c", "17-18"), ("Urine", "c", "05-06"), ("Urine", "d", "unknown")],
        "media string, chemical_name string, cycle_label string")
    got = sorted((r.chemical_name, r.cycle_label) for r in
                 catalog.latest_per_group(df, ["media", "chemical_name"]).collect())
    assert got == [("a", "15-16"), ("a", "15-16"), ("b", "2003-2004"), ("c", "05-06"),
                   ("d", "unknown")]


def test_flag_and_weight_names(spark):
    df = spark.createDataFrame(
        [("Urine", "EPH_I", "URXBPH"), ("Urine", "HCAA_H", "URXPHIP"), ("Urine", "X_H", "URXTRP2"),
         ("Blood", "ETHOX_J", "LBXEOA"), ("Blood", "ALD_H", "LBXBZA")],
        "media string, f string, v string")
    flags = [r.x for r in df.select(naming.flag_variable("media", "f", "v").alias("x")).collect()]
    assert flags == ["URDBPHLC", "URDPHPLC", "URDTP2LC", "LBDEOALC", "LBD7ALC"]
    files = spark.createDataFrame([("ALD_H",), ("ETHOX_J",), ("VOCWB_J",)], "f string")
    got = [r.w for r in files.select(naming.blood_weight_variable("f").alias("w")).collect()]
    assert got == ["WTALD2YR", "WTSA2YR", "WTSVOC2Y"]


def test_transport_names(spark):
    df = spark.createDataFrame([("l26PP_B.XPT",), ("ABC_H.xpt",), ("XPT_C",), ("AXPT.XPTX",)],
                               "f string")
    got = [r.d for r in df.select(naming.data_file_from_transport_name("f").alias("d")).collect()]
    assert got == ["L26PP_B", "ABC_H", "XPT_C", "AXPT.XPTX"]


def test_weight_map_conflicts(spark):
    wm = spark.createDataFrame([("A.XPT", "W1"), ("a.xpt", "W1"), ("B.XPT", "W1"), ("B.XPT", "W2")],
                               "file string, wt_variable string")
    accepted, rejected = catalog.weight_map_split(wm)
    assert [tuple(r) for r in accepted.collect()] == [("A", "W1")]
    assert sorted(tuple(r) for r in rejected.collect()) == [("B", "W1"), ("B", "W2")]


def test_codebook_corrections(spark):
    cols = ", ".join(f"{c} string" for c in catalog.CODEBOOK_COLUMNS)
    cb = spark.createDataFrame(
        [("Urine", "DTX1", "Enterolactone", "1-11-1", "URXENL", "PHYTO_B", "01-02", "ng/mL"),
         ("Blood", "DTX1", "Enterolactone", "1-11-1", "LBXENL", "B_F", "2009-2010", "ng/mL"),
         ("Urine", "DTX2", "Other", "2-22-2", "URXOTH", "l26PP_B", "01-02", "ug/L"),
         ("Urine", "DTX2", "Other", "2-22-2", None, "l26PP_B", "01-02", "ug/L"),
         ("Blood", "DTX3", "Other", "2-22-2", "LBXOTH", "l26PP_B", "2009-2010", "ug/L"),
         # a copy of the appended row already present collapses with it
         ("Blood", "DTXSID0020600", "Ethylene oxide", "75-21-8", "LBXEOA", "ETHOX_J",
          "2017-2018", "pmol/g_Hb")],
        cols)
    additions, casrn, files = catalog.correction_tables(spark)
    def order(r):
        return tuple(str(x) for x in r)

    got = [tuple(r) for r in catalog.correct_codebook(cb, additions, casrn, files).collect()]
    want = [
        ("Urine", "DTX1", "Enterolactone", "78473-71-9", "URXENL", "PHYTO_B", "01-02", "ng/mL"),
        ("Blood", "DTX1", "Enterolactone", "1-11-1", "LBXENL", "B_F", "2009-2010", "ng/mL"),
        ("Urine", "DTX2", "Other", "2-22-2", "URXOTH", "L26PP_B", "01-02", "ug/L"),
        ("Urine", "DTX2", "Other", "2-22-2", None, "L26PP_B", "01-02", "ug/L"),
        ("Blood", "DTX3", "Other", "2-22-2", "LBXOTH", "l26PP_B", "2009-2010", "ug/L"),
        ("Blood", "DTXSID0020600", "Ethylene oxide", "75-21-8", "LBXEOA", "ETHOX_J",
         "2017-2018", "pmol/g_Hb")]
    assert sorted(got, key=order) == sorted(want, key=order)
