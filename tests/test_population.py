"""Corrections, regression and the curated report against plain calculations."""

import datetime as dt

import numpy as np

import oracle
from biomonitor.operators.links import valid_casrn
from biomonitor.plans import population, sql
from biomonitor.sources.tables import SCHEMAS


def test_regression_equals_least_squares(spark, small_dir):
    rows = oracle.duck(small_dir).sql(sql.expand(
        "WITH {{readings}} SELECT variable_name, ln(value), sqrt(weight), CAST(left(p.cycle_label, 4) AS INT), "
        "age_years, gender FROM rw JOIN participants p ON p.seqn = rw.seqn "
        "WHERE ok AND value > 0 AND gender IN (1, 2) AND age_years IS NOT NULL")).fetchall()
    groups = {}
    for name, *row in rows:
        groups.setdefault(name, []).append([float(x) for x in row])
    found = {r.variable_name: r for r in population.exposure_determinants(spark, small_dir).collect()}
    assert found.keys() == groups.keys()
    for name, group in groups.items():
        level, root, *predictors = np.array(group).T
        assert found[name].readings == len(group)
        varies = [i for i, x in enumerate(predictors) if np.ptp(x) > 0]
        design = np.column_stack([np.ones(len(group)), *[predictors[i] - predictors[i].mean() for i in varies]])
        ratios = list(found[name])[2:]
        if np.linalg.matrix_rank(design) < design.shape[1]:
            assert ratios == [None] * 3
            continue
        slopes = np.linalg.lstsq(design * root[:, None], level * root, rcond=None)[0][1:]
        want = {i: np.exp(s * (1, 10, 1)[i]) for i, s in zip(varies, slopes)}
        for i, ratio in enumerate(ratios):
            assert (ratio is None) == (i not in want)
            assert ratio is None or np.isclose(ratio, want[i], rtol=1e-6)


def test_revision_impact_by_hand(spark, tmp_path):
    early, late = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    readings = [(1, "A_H", "2013-2014", "URXA", 1.0, 1, early, "s"), (1, "A_H", "2013-2014", "URXA", 9.0, 0, late, "s"),
                (2, "A_H", "2013-2014", "URXA", 5.0, 0, early, "s"), (2, "A_H", "2013-2014", "URXA", 5.0, 0, early, "s"),
                (3, "A_H", "2013-2014", "URXB", 5.0, 0, early, "s")]
    weights = [(1, "A_H", "W", 3.0), (2, "A_H", "W", 1.0), (3, "A_H", "W", 1.0)]
    for name, rows in (("lab_readings", readings), ("lab_weights", weights)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in population.revision_impact(spark, str(tmp_path)).collect()] == [
        ("A_H", "URXA", 1, 1.0, 9.0, 5.0, 9.0, 0.25, 1.0)]


def test_results_that_never_changed_are_summed_once(spark, tmp_path, monkeypatch):
    early, late = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    readings = [(1, "A_H", "2013-2014", "URXA", 1.0, 1, early, "s"), (1, "A_H", "2013-2014", "URXA", 9.0, 0, late, "s"),
                (2, "A_H", "2013-2014", "URXA", 5.0, 0, early, "s"), (3, "A_H", "2013-2014", "URXA", None, 0, early, "s"),
                (4, "A_H", "2013-2014", "URXA", float("nan"), 1, early, "s"), (4, "A_H", "2013-2014", "URXA", None, 1, late, "s"),
                (None, "A_H", "2013-2014", "URXA", 5.0, None, early, "s")]
    weights = [(1, "A_H", "W", 3.0), (2, "A_H", "W", 1.0), (3, "A_H", "W", 1.0), (4, "A_H", "W", 5.0)]
    for name, rows in (("lab_readings", readings), ("lab_weights", weights)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    saved, save = [], population.stats.saved_value_weights
    monkeypatch.setattr(population.stats, "saved_value_weights", lambda *a, **b: saved.append(save(*a, **b)) or saved[-1])
    assert [tuple(r) for r in population.revision_impact(spark, str(tmp_path)).collect()] == [
        ("A_H", "URXA", 2, 1.0, 9.0, 5.0, 9.0, 0.2, 0.5)]
    assert sorted((r.version, r.value or 0) for r in saved[0].collect()) == [
        ("both", 0), ("both", 5.0), ("current", 9.0), ("first", 1.0)]


def test_check_digits(spark):
    numbers = [("7732-18-5", True), ("75-21-8", True), ("75-21-9", False), ("0-00-0", False), ("x", False),
               ("7732-18-5\n", False), ("", False)]
    df = spark.createDataFrame(numbers, "casrn string, valid boolean")
    assert all(r.valid == r.found for r in df.withColumn("found", valid_casrn(df.casrn)).collect())
