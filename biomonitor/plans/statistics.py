"""Survey-weighted statistics over the cleaned readings.

All jobs read readings through :func:`weighted_readings` (latest delivery per
reading key, NaN as null, weights attached, metals file reshaped) and compute
the estimators of :mod:`biomonitor.operators.stats`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.functions import text
from biomonitor.operators import catalog, censored, readings, report, stats
from biomonitor.plans.catalog import attached_links
from biomonitor.session import materialize
from biomonitor.sources.tables import Tables

FILE_VARIABLE = ["data_file_name", "variable_name"]

# Probabilities of the distribution grid: deciles plus two upper percentiles.
GRID_PROBS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)

# Age bands of the subgroup breakdown, as (label, lowest age, highest age);
# 80 stands for 80 and older.
AGE_BANDS = [("0-5", 0, 5), ("6-11", 6, 11), ("12-19", 12, 19), ("20-39", 20, 39),
             ("40-59", 40, 59), ("60+", 60, None)]
UNKNOWN = "unknown"

# Movement between a variable's last two cycles worth flagging: the weighted
# median by more than this fraction of its previous level, the detection
# frequency by more than this many points (as a fraction).
MEDIAN_TOLERANCE = 0.25
FREQUENCY_TOLERANCE = 0.10


def all_readings(t: Tables, with_cycle: bool = False,
                 lab_codebook: DataFrame | None = None) -> DataFrame:
    return readings.weighted_readings(t.lab_readings, t.lab_weights, t.metal_panel,
                                      with_cycle=with_cycle, lab_codebook=lab_codebook)


def weighted_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and 95th percentile of every variable in every file."""
    t = Tables(spark, data_dir)
    q = stats.weighted_quantiles(all_readings(t), FILE_VARIABLE, stats.MEDIAN_P95)
    label = F.when(F.col("p") == 0.5, "50%").when(F.col("p") == 0.95, "95%")
    return q.select(*FILE_VARIABLE, label.alias("quantile"), "value")


def quantile_below_lod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each weighted median and 95th percentile is censored."""
    return stats.quantile_flags(all_readings(Tables(spark, data_dir)), FILE_VARIABLE)


def detection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted detection frequency per file and variable."""
    return stats.summary_statistics(all_readings(Tables(spark, data_dir)), FILE_VARIABLE,
                                    quantiles={}, flags=False)


def pivot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile with their censoring flags, one row per
    file and variable."""
    return stats.summary_statistics(all_readings(Tables(spark, data_dir)), FILE_VARIABLE,
                                    frequency=False)


def mask_below_lod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile as report text (``belowLOD`` if censored)."""
    s = pivot_quantiles(spark, data_dir)
    return s.select(*FILE_VARIABLE,
                    text.mask_below_lod("median", "median_below_lod").alias("median_text"),
                    text.mask_below_lod("p95", "p95_below_lod").alias("p95_text"))


def all_requests(t: Tables) -> DataFrame:
    """Distinct (file, variable, weight) of urine and blood requests."""
    urine = catalog.urine_requests(attached_links(t))
    blood = catalog.blood_requests(t.lab_codebook, t.watchlist)
    return materialize(urine.select(*report.REQUEST_KEY)
                       .unionByName(blood.select(*report.REQUEST_KEY)).distinct(),
                       "requests")


def requested_readings(t: Tables, requests: DataFrame) -> DataFrame:
    """Weighted readings of the requested variables only."""
    return readings.weighted_readings(t.lab_readings, t.lab_weights, t.metal_panel,
                                      only=requests)


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All statistics for every urine and blood request in one aggregation."""
    t = Tables(spark, data_dir)
    req = all_requests(t)
    return report.request_statistics(requested_readings(t, req), req)


def quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted deciles, 95th and 99th percentiles of every variable."""
    q = stats.weighted_quantiles(all_readings(Tables(spark, data_dir)), FILE_VARIABLE,
                                 GRID_PROBS)
    return q.select(*FILE_VARIABLE, "p", "value")


def cycle_trend_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th percentile, detection frequency and participant count of
    every variable in every cycle (cycles never pooled)."""
    return cycle_trends(Tables(spark, data_dir))


def cycle_trends(t: Tables) -> DataFrame:
    """The statistics of ``cycle_trend_statistics`` over ``t``. Participants are
    counted in the same pass, except those of the metals file's variables: other
    tables may have results for the same people, so they are told apart by id."""
    options = {"with_cycle": True, "lab_codebook": t.lab_codebook}
    keys = ["variable_name", "cycle_label", "data_file_name"]
    r = readings.weighted_readings(t.lab_readings, t.lab_weights, t.metal_panel, with_reader=True, **options)
    s = stats.summary_statistics(r, keys, flags=False, tally="reader")

    in_panel = materialize(readings.metal_readings(t.metal_panel).select(*FILE_VARIABLE).distinct(), "panel_variables")
    weights = t.lab_weights.join(F.broadcast(in_panel.select("data_file_name").distinct()), "data_file_name", "left_semi")
    usable = (F.col("weight") > 0) & ~F.isnan("weight") & F.col("value").isNotNull()
    people = (readings.weighted_readings(t.lab_readings, weights, t.metal_panel, only=in_panel, **options)
              .where(usable).select(*keys, "seqn").distinct()
              .groupBy(*keys).agg(F.count("*").alias("people")))
    named = F.when(F.concat(*keys).isNotNull(), F.col("reader"))
    return s.join(people, keys, "left").select(
        *keys, "median", "p95", "detection_frequency",
        F.coalesce("people", named, F.lit(0)).alias("readers"))


def cycle_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable, whether its weighted median or detection frequency moved
    by more than a tolerance between its last two cycles. Statistics pool the
    files of a cycle, as a cycle is one survey wave."""
    r = all_readings(Tables(spark, data_dir), with_cycle=True)
    per_cycle = stats.summary_statistics(r, ["variable_name", "cycle_label"],
                                         quantiles={"median": 0.5})
    return report.cycle_changes(per_cycle, MEDIAN_TOLERANCE, FREQUENCY_TOLERANCE)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN))
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def subgroup_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and detection frequency per variable, gender and age
    band."""
    t = Tables(spark, data_dir)
    people = t.participants.select("seqn", "gender", "age_years")
    r = all_readings(t).join(people, "seqn", "left")
    r = r.withColumn("gender", F.coalesce(F.col("gender").cast("string"), F.lit(UNKNOWN)))
    r = r.withColumn("age_band", age_band(F.col("age_years")))
    keys = FILE_VARIABLE + ["gender", "age_band"]
    return stats.summary_statistics(r, keys, quantiles={"median": 0.5}, flags=False)


def detection_frequency_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted detection frequency of each variable per cycle, pooling the
    files of a cycle; rows need a flagged reading of positive weight."""
    r = all_readings(Tables(spark, data_dir), with_cycle=True)
    w = F.col("weight")
    flagged = r.where(w.isNotNull() & ~F.isnan(w) & (w > 0) &
                      F.col("comment_code").isin(0, 1))
    power = stats.weight_power(r)
    wdec = stats.exact_weight(w, power)
    agg = flagged.groupBy("variable_name", "cycle_label").agg(
        F.sum(wdec).cast(stats.SUM_TYPE).alias("flagged"),
        F.sum(F.when(F.col("comment_code") == 1, wdec)).cast(stats.SUM_TYPE).alias("nd"))
    agg = agg.withColumn("nondetect", F.coalesce("nd", F.lit(0).cast(stats.SUM_TYPE)))
    return agg.select("variable_name", "cycle_label",
                      stats.detection_frequency_col().alias("detection_frequency"),
                      stats.weight_sum(F.col("flagged"), power).alias("flagged_weight"))


def metal_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide metals file reshaped to long readings."""
    return readings.metal_readings(Tables(spark, data_dir).metal_panel)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per urine and blood request, the participants and survey weight behind
    its statistics: participants with a usable reading, flagged readings, and
    the usable weight as a double. Requests without usable readings show 0."""
    t = Tables(spark, data_dir)
    req = all_requests(t)
    r = requested_readings(t, req).join(req, report.REQUEST_KEY, "left_semi")
    w = F.col("weight")
    ok = w.isNotNull() & ~F.isnan(w) & (w > 0)
    usable = ok & F.col("value").isNotNull()
    power = stats.weight_power(r)
    per = r.groupBy(*report.REQUEST_KEY).agg(
        F.count_distinct(F.when(usable, F.col("seqn"))).alias("participants"),
        F.count(F.when(ok & F.col("comment_code").isin(0, 1), 1)).alias("flagged_readings"),
        stats.weight_sum(F.sum(F.when(usable, stats.exact_weight(w, power))).cast(stats.SUM_TYPE),
                         power).alias("usable_weight"))
    return req.join(per, report.REQUEST_KEY, "left").select(
        *report.REQUEST_KEY,
        F.coalesce("participants", F.lit(0)).alias("participants"),
        F.coalesce("flagged_readings", F.lit(0)).alias("flagged_readings"),
        F.coalesce("usable_weight", F.lit(0.0)).alias("usable_weight"))


def censored_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high concentrations of every variable of every data file
    from a lognormal distribution, which also serves where most readings are
    below the detection limit."""
    return censored.lognormal_fit(all_readings(Tables(spark, data_dir)), FILE_VARIABLE)
