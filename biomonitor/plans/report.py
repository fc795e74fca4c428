"""Urine and blood statistics per listed chemical, and the exposure report.

Urine requests come from the resolved links' latest urine variables, blood
requests straight from the blood codebook. Both are answered by one
statistics aggregation over readings restricted to the requested variables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from biomonitor.operators import catalog, report
from biomonitor.plans.catalog import (attached_links, read_latest_urine_variables,
                                      write_latest_urine_variables)
from biomonitor.plans.statistics import requested_readings
from biomonitor.session import finished_or_new, materialize, run_folder
from biomonitor.sources import sinks
from biomonitor.sources.tables import Tables

REPORT_SCHEMA = T.StructType([
    T.StructField("casrn", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("tumor_evidence", T.StringType()), T.StructField("edc", T.StringType()),
    T.StructField("genotoxicity", T.StringType()), T.StructField("u95_intake", T.DoubleType()),
    T.StructField("analyte_name", T.StringType()), T.StructField("analyte_casrn", T.StringType()),
    T.StructField("analyte_is_listed", T.IntegerType()),
    T.StructField("most_recent_cycle", T.StringType()), T.StructField("media", T.StringType()),
    T.StructField("detection_frequency", T.DoubleType()), T.StructField("median", T.StringType()),
    T.StructField("percentile_95th", T.StringType()), T.StructField("units", T.StringType()),
])


def media_tables(t: Tables, latest_urine: DataFrame | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """(urine rows, blood rows), statistics from one shared aggregation."""
    if latest_urine is None:
        latest_urine = materialize(catalog.latest_urine_variables(attached_links(t)),
                                   "latest_urine_variables")
    blood = materialize(catalog.blood_requests(t.lab_codebook, t.watchlist), "blood_requests")
    req = (latest_urine.select(*report.REQUEST_KEY)
           .unionByName(blood.select(*report.REQUEST_KEY)).distinct())
    # One row per request: small, and shared by both media.
    rs = materialize(report.request_statistics(requested_readings(t, req), req),
                     "request_statistics")
    return report.urine_rows(latest_urine, rs), report.blood_rows(blood, rs)


def urine_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each linked chemical's latest urine variables."""
    t = Tables(spark, data_dir)
    latest = materialize(catalog.latest_urine_variables(attached_links(t)),
                         "latest_urine_variables")
    req = latest.select(*report.REQUEST_KEY).distinct()
    rs = report.request_statistics(requested_readings(t, req), req)
    return report.urine_rows(latest, rs)


def blood_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of listed chemicals measured directly in blood."""
    t = Tables(spark, data_dir)
    blood = materialize(catalog.blood_requests(t.lab_codebook, t.watchlist), "blood_requests")
    req = blood.select(*report.REQUEST_KEY).distinct()
    rs = report.request_statistics(requested_readings(t, req), req)
    return report.blood_rows(blood, rs)


def combine_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urine and blood statistics stacked with a medium column."""
    urine, blood = media_tables(Tables(spark, data_dir))
    return report.combine_media(urine, blood)


def build_report(t: Tables, latest_urine: DataFrame | None = None) -> DataFrame:
    urine, blood = media_tables(t, latest_urine)
    return report.exposure_report(report.combine_media(urine, blood), t.hazard_profiles)


def write_report(df: DataFrame, path: str) -> None:
    """Write the report partitioned by medium, CAS order kept in each part."""
    sinks.write_sorted_partitioned(df.select(*report.REPORT_COLUMNS), path, "media",
                                   report.report_order(df))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    back = sinks.read_partitioned(spark, path, REPORT_SCHEMA)
    return back.select(*report.REPORT_COLUMNS).orderBy(*report.report_order(back))


def published_report(t: Tables) -> DataFrame:
    """The report over ``t``, written as a table partitioned by medium and read
    back in CAS order."""
    path = f"{run_folder(t.spark, 'exposure_report')}/report"
    write_report(build_report(t), path)
    return read_report(t.spark, path)


def exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure report over the tables as delivered."""
    return published_report(Tables(spark, data_dir))


def curated_report(t: Tables) -> DataFrame:
    """The exposure report with the curators' codebook fixes applied, so that
    chemicals with a missing or wrong codebook entry are not lost."""
    t.lab_codebook = catalog.correct_codebook(t.lab_codebook, *catalog.correction_tables(t.spark))
    return published_report(t)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as header CSV (NA for nulls, doubled quotes), read back and
    checked row for row against the written report table."""
    t = Tables(spark, data_dir)
    folder = run_folder(spark, "report_csv_export")
    write_report(build_report(t), f"{folder}/report")
    table = read_report(spark, f"{folder}/report")
    sinks.write_csv(table, f"{folder}/csv")
    back = sinks.read_csv(spark, f"{folder}/csv", REPORT_SCHEMA)
    missing = table.exceptAll(back).limit(1).count()
    extra = back.exceptAll(table).limit(1).count()
    if missing or extra:
        raise ValueError(f"CSV round trip differs from the report: {folder}/csv")
    return back.orderBy(*report.report_order(back))


def report_rows_without_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows whose chemical has no hazard attributes."""
    t = Tables(spark, data_dir)
    return report.rows_without_hazards(build_report(t), t.hazard_profiles)


def media_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urine, blood, both or neither, per listed CAS number."""
    t = Tables(spark, data_dir)
    return report.media_coverage(t.watchlist,
                                 catalog.latest_urine_variables(attached_links(t)),
                                 catalog.blood_requests(t.lab_codebook, t.watchlist))


def chemical_exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed chemicals ranked by their highest detection frequency."""
    return report.exposure_ranking(combine_media(spark, data_dir))


def resume_statistics(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Urine and blood statistics, restarting from the latest-variables
    checkpoint in ``folder`` when an earlier run completed it, and writing it
    first otherwise."""
    path, finished = finished_or_new(spark, f"{folder.rstrip('/')}/latest_urine_variables")
    if not finished:
        write_latest_urine_variables(spark, data_dir, path)
    latest = read_latest_urine_variables(spark, path)
    urine, blood = media_tables(Tables(spark, data_dir), latest)
    return report.combine_media(urine, blood)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after saving its checkpoint, then restarted: the restart
    reads the saved latest-variables table instead of resolving links again."""
    folder = run_folder(spark, "checkpoint_resume")
    write_latest_urine_variables(spark, data_dir, f"{folder}/latest_urine_variables")
    return resume_statistics(spark, data_dir, folder)
