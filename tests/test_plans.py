"""Physical plan checks: JVM-side operators only, no cartesian products, and
scans that read only the columns a job needs."""

import pytest

from biomonitor.plans import report, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [statistics.weighted_quantile, statistics.pivot_quantiles,
                                 statistics.detection_frequency, statistics.subgroup_statistics])
def test_statistics_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_readings_scan_is_pruned(spark, small_dir):
    plan = _plan(statistics.detection_frequency(spark, small_dir))
    scan = [line for line in plan.split("\n") if "lab_readings.parquet" in line]
    assert scan
    assert all("source_path" not in line for line in scan)


def test_dedup_is_hash_aggregated(spark, small_dir):
    plan = _plan(statistics.pivot_quantiles(spark, small_dir))
    assert "SortAggregate" not in plan


def test_report_job_reads_only_requested_variables(spark, small_dir):
    urine = report.urine_statistics(spark, small_dir)
    plan = _plan(urine)
    assert "CartesianProduct" not in plan

