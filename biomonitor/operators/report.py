"""Assemble the exposure report from requests, readings and hazard data.

Statistics are computed once per requested (data file, variable, weight
column) triple, over readings restricted to those triples, and only then
joined back to the (possibly many) chemicals that share an analyte. Urine and
blood requests go through the same single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biomonitor.functions import cycles, text
from biomonitor.operators import stats
from biomonitor.operators.relational import nan_to_null

REQUEST_KEY = ["data_file_name", "variable_name", "weight_variable"]

STAT_COLUMNS = ["median", "median_below_lod", "p95", "p95_below_lod", "detection_frequency"]

MEDIA_COLUMNS = [
    "casrn", "name", "analyte_name", "analyte_casrn", "analyte_is_listed",
    "most_recent_cycle", "media", "data_file_name", "variable_name", "weight_variable",
    *STAT_COLUMNS, "units"]

REPORT_COLUMNS = [
    "casrn", "name", "tumor_evidence", "edc", "genotoxicity", "u95_intake",
    "analyte_name", "analyte_casrn", "analyte_is_listed", "most_recent_cycle", "media",
    "detection_frequency", "median", "percentile_95th", "units"]


def request_statistics(readings: DataFrame, requests: DataFrame, **kwargs) -> DataFrame:
    """Median, 95th percentile, censoring flags and detection frequency per
    request; a request without usable readings keeps null statistics.

    ``readings`` are weighted readings carrying ``weight_variable``; a reading
    only counts for a request whose weight column is the one it was weighed
    with.
    """
    req = requests.select(*REQUEST_KEY).distinct()
    matched = readings.join(req, REQUEST_KEY, "left_semi")
    summary = stats.summary_statistics(matched, REQUEST_KEY, **kwargs)
    return req.join(summary, REQUEST_KEY, "left")


def urine_rows(latest_urine: DataFrame, request_stats: DataFrame) -> DataFrame:
    """One row per latest urine variable of a linked chemical, with its
    request's statistics."""
    j = latest_urine.join(request_stats, REQUEST_KEY, "left")
    return j.select(
        "casrn", "name", "analyte_name", "analyte_casrn", "analyte_is_listed",
        F.col("cycle").alias("most_recent_cycle"), F.lit("Urine").alias("media"),
        "data_file_name", "variable_name", "weight_variable", *STAT_COLUMNS, "units")


def blood_rows(blood_req: DataFrame, request_stats: DataFrame) -> DataFrame:
    """One row per blood request; the analyte is the listed chemical itself.
    Tied latest files stay on separate rows."""
    j = blood_req.join(request_stats, REQUEST_KEY, "left")
    return j.select(
        "casrn", "name", F.col("name").alias("analyte_name"),
        F.col("casrn").alias("analyte_casrn"), F.lit(1).alias("analyte_is_listed"),
        cycles.label4(cycles.start_year("cycle_label")).alias("most_recent_cycle"),
        F.lit("Blood").alias("media"), "data_file_name", "variable_name",
        "weight_variable", *STAT_COLUMNS, "units")


def combine_media(urine: DataFrame, blood: DataFrame) -> DataFrame:
    """Stack both media with fixed column types; no row of one medium merges
    with a row of the other."""
    return urine.select(*MEDIA_COLUMNS).unionByName(blood.select(*MEDIA_COLUMNS))


def hazard_attributes(hazard_profiles: DataFrame) -> DataFrame:
    """Distinct hazard rows with NaN intake read as null."""
    return hazard_profiles.select(
        "casrn", "mammary_tumor_evidence", "edc", "genotoxicity",
        nan_to_null("u95_intake_mg_kg_d").alias("u95_intake_mg_kg_d")).distinct()


def report_order(df: DataFrame) -> list:
    """CAS number as text ascending with nulls last, then stable tie-breakers."""
    return [F.asc_nulls_last("casrn"), F.asc_nulls_last("name"), F.asc_nulls_last("media"),
            F.asc_nulls_last("analyte_name"), F.asc_nulls_last("analyte_casrn"),
            F.asc_nulls_last("most_recent_cycle"), F.asc_nulls_last("median"),
            F.asc_nulls_last("percentile_95th"), F.asc_nulls_last("detection_frequency")]


def exposure_report(combined: DataFrame, hazard_profiles: DataFrame) -> DataFrame:
    """The 15-column report: statistics as text, hazard attributes attached."""
    hz = hazard_attributes(hazard_profiles).withColumnRenamed("casrn", "hz_casrn")
    j = combined.join(hz, combined["casrn"] == hz["hz_casrn"], "left")
    out = j.select(
        "casrn", "name", F.col("mammary_tumor_evidence").alias("tumor_evidence"),
        "edc", "genotoxicity", F.col("u95_intake_mg_kg_d").alias("u95_intake"),
        "analyte_name", "analyte_casrn", "analyte_is_listed", "most_recent_cycle", "media",
        "detection_frequency",
        text.mask_below_lod("median", "median_below_lod").alias("median"),
        text.mask_below_lod("p95", "p95_below_lod").alias("percentile_95th"),
        "units")
    return out


def rows_without_hazards(report: DataFrame, hazard_profiles: DataFrame) -> DataFrame:
    """Distinct (casrn, name, media) of report rows with no hazard row."""
    hz = hazard_profiles.where(F.col("casrn").isNotNull()).select("casrn").distinct()
    return (report.join(hz, report["casrn"] == hz["casrn"], "left_anti")
            .select("casrn", "name", "media").distinct())


def media_coverage(watchlist: DataFrame, latest_urine: DataFrame,
                   blood_req: DataFrame) -> DataFrame:
    """Whether each listed CAS number is measured in urine, blood, both or
    neither."""
    wl = watchlist.where(F.col("casrn").isNotNull()).select("casrn").distinct()
    u = latest_urine.select("casrn").distinct().withColumn("u", F.lit(True))
    b = blood_req.select("casrn").distinct().withColumn("b", F.lit(True))
    j = wl.join(u, "casrn", "left").join(b, "casrn", "left")
    urine = F.coalesce(F.col("u"), F.lit(False))
    blood = F.coalesce(F.col("b"), F.lit(False))
    coverage = (F.when(urine & blood, "both").when(urine, "urine")
                .when(blood, "blood").otherwise("neither"))
    return j.select("casrn", urine.alias("urine"), blood.alias("blood"),
                    coverage.alias("coverage"))


def exposure_ranking(combined: DataFrame) -> DataFrame:
    """Listed chemicals ranked by their highest detection frequency."""
    per = (combined.where(F.col("detection_frequency").isNotNull())
           .groupBy("casrn").agg(F.max("detection_frequency").alias("max_detection"),
                                 F.count_distinct("analyte_casrn").alias("analytes")))
    # One row per listed chemical (bounded by the watch list), so a global
    # ordering window is small.
    w = Window.orderBy(F.desc("max_detection"))
    return per.select("casrn", "max_detection",
                      F.dense_rank().over(w).cast("int").alias("rank"), "analytes")


def cycle_changes(per_cycle: DataFrame, median_tolerance: float,
                  frequency_tolerance: float) -> DataFrame:
    """Per variable, its last two cycles side by side, with change flags.

    ``per_cycle`` has one row per (variable_name, cycle_label) with
    ``median``, ``median_below_lod`` and ``detection_frequency``. Cycles whose
    label gives no start year are left out; variables with fewer than two
    remaining cycles get no row.

    - ``median_change`` is (latest - previous) / previous, null when the
      previous median is 0; ``median_moved`` is true when its size exceeds
      ``median_tolerance`` (or, from a 0 median, when the latest is not 0),
      and null when either median is below the detection limit, since a
      censored median is a fill value, not a level.
    - ``frequency_change`` is the difference of detection frequencies;
      ``frequency_moved`` is true when its size exceeds
      ``frequency_tolerance``, null when either frequency is null.
    """
    y = cycles.start_year("cycle_label")
    dated = per_cycle.withColumn("start_year", y).where(F.col("start_year").isNotNull())
    # One row per survey cycle of a variable, so each window partition is a
    # handful of rows however large the readings are.
    w = Window.partitionBy("variable_name").orderBy(F.desc("start_year"), F.desc("cycle_label"))
    recent = dated.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= 2)

    def pick(n: int, c: str) -> Column:
        return F.max(F.when(F.col("__n") == n, F.col(c)))

    pair = recent.groupBy("variable_name").agg(
        pick(1, "cycle_label").alias("latest_cycle"),
        pick(2, "cycle_label").alias("previous_cycle"),
        pick(1, "median").alias("latest_median"),
        pick(2, "median").alias("previous_median"),
        pick(1, "median_below_lod").alias("latest_median_below_lod"),
        pick(2, "median_below_lod").alias("previous_median_below_lod"),
        pick(1, "detection_frequency").alias("latest_detection_frequency"),
        pick(2, "detection_frequency").alias("previous_detection_frequency"))
    pair = pair.where(F.col("previous_cycle").isNotNull())

    latest, previous = F.col("latest_median"), F.col("previous_median")
    median_change = F.when(previous != 0, (latest - previous) / F.abs(previous))
    censored = (F.coalesce("latest_median_below_lod", F.lit(False))
                | F.coalesce("previous_median_below_lod", F.lit(False)))
    median_moved = F.when(~censored, F.when(previous != 0,
                                           F.abs(median_change) > median_tolerance)
                          .otherwise(latest != 0))
    frequency_change = F.bround(F.col("latest_detection_frequency")
                                - F.col("previous_detection_frequency"),
                                stats.FREQUENCY_DECIMALS)
    return pair.select(
        "variable_name", "previous_cycle", "latest_cycle",
        "previous_median", "latest_median",
        "previous_median_below_lod", "latest_median_below_lod",
        median_change.alias("median_change"), median_moved.alias("median_moved"),
        "previous_detection_frequency", "latest_detection_frequency",
        frequency_change.alias("frequency_change"),
        (F.abs(frequency_change) > frequency_tolerance).alias("frequency_moved"))
