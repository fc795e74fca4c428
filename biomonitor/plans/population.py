"""What the readings say about people and populations: how sure a statistic
is, how corrections moved it, what concentrations depend on, and which
chemicals occur together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.functions import cycles
from biomonitor.operators import readings, stats
from biomonitor.operators.relational import nan_to_null
from biomonitor.plans.report import combine_media
from biomonitor.plans.statistics import FILE_VARIABLE, all_readings
from biomonitor.session import materialize, ship_package
from biomonitor.sources.tables import Tables

CREATININE = "URXUCRT"
Z95 = 1.96                  # standard errors on each side of a 95% interval
# Predictors are centred near these values, which keeps their sums accurate.
YEAR_CENTRE, AGE_CENTRE = 2009, 40


def counted(weight: str = "weight") -> Column:
    """Whether a reading's survey weight counts."""
    return F.coalesce((F.col(weight) > 0) & ~F.isnan(weight), F.lit(False))


def quantile_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and 95th percentile of every variable with a 95%
    confidence interval, found by moving the probability by its standard error
    at the effective number of readings."""
    r = all_readings(Tables(spark, data_dir))
    power = stats.weight_power(r)
    exact = stats.exact_weight(F.col("weight"), power)
    relative = stats.unit_weight(F.col("weight"), power)
    vw = materialize(r.where(counted() & F.col("value").isNotNull()).groupBy(*FILE_VARIABLE, "value").agg(
        F.sum(exact).cast(stats.SUM_TYPE).alias("uw"), F.sum(relative * relative).alias("squares")), "value_weights")
    totals = materialize(vw.groupBy(*FILE_VARIABLE).agg(
        F.sum("uw").cast(stats.SUM_TYPE).alias("total"), F.count("*").alias("n_values"),
        F.sum("squares").alias("squares")).withColumn(
            "effective_n", F.pow(F.col("total").cast("double"), 2) / F.col("squares")), "group_totals")

    total, targets = F.col("total"), []
    for p in stats.MEDIAN_P95:
        error = Z95 * F.sqrt(F.lit(p * (1 - p)) / F.col("effective_n"))
        targets.append(F.struct(F.lit(f"{p} value").alias("p"), stats.share_of(total, stats.prob_literal(p)).alias("threshold")))
        for bound, at in (("lower", F.lit(p) - error), ("upper", F.lit(p) + error)):
            reach = (F.when(at <= 0, F.lit(0)).when(at >= 1, total)
                     .otherwise((total.cast("double") * at).cast(stats.SUM_TYPE)))
            targets.append(F.struct(F.lit(f"{p} {bound}").alias("p"), reach.alias("threshold")))
    found = stats.values_at(vw, totals, FILE_VARIABLE, totals.select(*FILE_VARIABLE, F.inline(F.array(*targets))))
    label = F.split("p", " ")
    wide = (found.select(*FILE_VARIABLE, label[0].cast("double").alias("p"), label[1].alias("bound"), "value")
            .groupBy(*FILE_VARIABLE, "p").agg(*[F.max(F.when(F.col("bound") == b, F.col("value"))).alias(b)
                                                for b in ("value", "lower", "upper")]))
    return wide.join(totals.select(*FILE_VARIABLE, "effective_n"), FILE_VARIABLE)


def creatinine_adjusted_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and 95th percentile of urine concentrations divided by
    the participant's mean creatinine, which corrects for dilution."""
    r = all_readings(Tables(spark, data_dir))
    creatinine = (r.where((F.col("variable_name") == CREATININE) & (F.col("value") > 0))
                  .groupBy("seqn").agg(F.avg("value").alias("creatinine")))
    urine = r.where(F.col("variable_name").startswith("URX") & (F.col("variable_name") != CREATININE)
                    & counted() & F.col("value").isNotNull())
    exact = stats.exact_weight(F.col("weight"), stats.weight_power(r))
    vw = materialize(
        urine.join(creatinine, "seqn", "left")
        .select(*FILE_VARIABLE, (F.col("value") / F.col("creatinine")).alias("value"), exact.alias("w"))
        .groupBy(*FILE_VARIABLE, "value")
        .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("w"))).cast(stats.SUM_TYPE).alias("uw"),
             F.count("*").alias("n")), "value_weights")
    totals = materialize(vw.groupBy(*FILE_VARIABLE).agg(
        F.sum("uw").cast(stats.SUM_TYPE).alias("total"), F.count("uw").alias("n_values"),
        F.sum(F.when(F.col("uw").isNotNull(), F.col("n")).otherwise(0)).alias("usable"),
        F.sum(F.when(F.col("uw").isNull(), F.col("n")).otherwise(0)).alias("no_creatinine")), "group_totals")
    q = stats.weighted_quantiles(r, FILE_VARIABLE, vw=vw, totals=totals)
    wide = q.groupBy(*FILE_VARIABLE).agg(F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
                                         F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias("p95"))
    return totals.join(wide, FILE_VARIABLE, "left").select(*FILE_VARIABLE, "median", "p95", "usable", "no_creatinine")


def first_and_current(lab_readings: DataFrame, lab_weights: DataFrame, parts: int = 0) -> DataFrame:
    """First and latest result of every reading, with its weight. Readings and
    weights are shuffled once each."""
    result = F.struct(nan_to_null("value").alias("value"), "comment_code")
    return (readings.by_participant(lab_readings.select(*readings.READING_KEY, "value", "comment_code", "loaded_at"), parts)
            .groupBy(*readings.READING_KEY)
            .agg(F.min_by(result, "loaded_at").alias("first"), F.max_by(result, "loaded_at").alias("current"))
            .join(readings.survey_weights(lab_weights, parts), readings.SHUFFLE_KEY, "left"))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every corrected variable from first and from current
    results, to show how far corrections moved them.

    Readings whose result never changed are summed once, and their sums count
    for both versions."""
    t = Tables(spark, data_dir)
    parts = readings.part_count(t.lab_readings)
    revised = materialize(
        readings.by_participant(t.lab_readings.select(*readings.READING_KEY, "loaded_at"), parts)
        .groupBy(*readings.READING_KEY).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).where("first < last")
        .groupBy(*FILE_VARIABLE).agg(F.count("*").alias("corrected")), "revised_variables")
    both = first_and_current(t.lab_readings.join(revised, FILE_VARIABLE, "left_semi"), t.lab_weights, parts)
    by_version = F.when(F.col("first").eqNullSafe(F.col("current")), F.create_map(F.lit("both"), "current")).otherwise(
        F.create_map(F.lit("first"), "first", F.lit("current"), "current"))
    versions = both.select(*FILE_VARIABLE, "weight", F.explode(by_version).alias("version", "result")).select(
        *FILE_VARIABLE, "weight", "version", "result.*")
    keys = [*FILE_VARIABLE, "version"]
    versions = versions.withMetadata("weight", {"power": stats.largest_power(t.lab_weights, "weight")})
    counts_for = F.when(F.col("version") == "both", F.array(F.lit("first"), F.lit("current"))).otherwise(F.array("version"))
    vw = stats.saved_value_weights(versions, keys).withColumn("version", F.explode(counts_for))
    totals = materialize(stats.group_totals(vw, keys, every=True), "group_totals")
    q = stats.weighted_quantiles(versions, keys, vw=vw, totals=totals)
    figures = (q.select(*keys, F.when(F.col("p") == 0.5, "median").otherwise("p95").alias("figure"), "value")
               .unionByName(totals.select(*keys, F.lit("frequency").alias("figure"),
                                          stats.detection_frequency_col().alias("value"))))
    names = [f"{figure}_{version}" for figure in ("median", "p95", "frequency") for version in ("first", "current")]
    wide = figures.groupBy(*FILE_VARIABLE).agg(*[
        F.max(F.when(F.concat_ws("_", "figure", "version") == name, F.col("value"))).alias(name) for name in names])
    return revised.join(wide, FILE_VARIABLE, "left").select(*FILE_VARIABLE, "corrected", *names)


def fitted_ratios(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each variable's least squares from its weighted sums."""
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            sums = np.array(r.sums, float)
            moments = np.zeros((5, 5))
            moments[np.triu_indices(5)] = sums
            moments = np.triu(moments) + np.triu(moments, 1).T
            spread = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
            varies = np.flatnonzero(np.array(r.varies, bool))
            slopes = np.full(3, np.nan)
            if len(varies):
                scale = np.sqrt(np.maximum(np.diag(spread)[varies], 1e-300))
                matrix = spread[np.ix_(varies, varies)] / np.outer(scale, scale)
                if np.linalg.eigvalsh(matrix)[0] > 1e-9:
                    slopes[varies] = np.linalg.solve(matrix, spread[varies, 3] / scale) / scale
            ratios = np.exp(slopes * [1, 10, 1])
            rows.append([r.variable_name, r.readings, *(None if np.isnan(x) else float(x) for x in ratios)])
        yield pd.DataFrame(rows, columns=["variable_name", "readings", "year_ratio", "decade_of_age_ratio",
                                          "gender_ratio"]).astype({"readings": "int64"})


def exposure_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each variable's concentration changes with survey year, age and
    gender, each adjusted for the others: a weighted regression of the
    logarithm. Spark sums the products; only those sums are solved in Python."""
    ship_package(spark)
    t = Tables(spark, data_dir)
    r = all_readings(t)
    people = t.participants.where("gender IN (1, 2) AND age_years IS NOT NULL").select(
        "seqn", (cycles.start_year("cycle_label") - YEAR_CENTRE).cast("double").alias("year"),
        (F.col("age_years") - AGE_CENTRE).cast("double").alias("age"),
        (F.col("gender") == 2).cast("double").alias("female"))
    used = r.where(counted() & (F.col("value") > 0)).join(people, "seqn").select(
        "variable_name", (F.col("weight") * F.lit(2.0 ** -stats.weight_power(r))).alias("w"),
        F.lit(1.0).alias("one"), "year", "age", "female", F.log("value").alias("level"))
    terms = ["one", "year", "age", "female", "level"]
    products = [F.sum(F.col("w") * F.col(a) * F.col(b)) for i, a in enumerate(terms) for b in terms[i:]]
    sums = used.groupBy("variable_name").agg(
        F.count("*").alias("readings"), F.array(*products).alias("sums"),
        F.array(*[F.min(x) < F.max(x) for x in terms[1:4]]).alias("varies"))
    return sums.mapInPandas(fitted_ratios, "variable_name string, readings long, year_ratio double, "
                                           "decade_of_age_ratio double, gender_ratio double")


def coded_readings(t: Tables, wanted: DataFrame) -> DataFrame:
    """Current results of the ``wanted`` variables that were detected or below
    the limit; survey weights play no part."""
    lab = readings.latest_readings(t.lab_readings.join(wanted, FILE_VARIABLE, "left_semi"),
                                   parts=readings.part_count(t.lab_readings))
    columns = [*readings.READING_KEY, "value", "comment_code"]
    metal = (readings.metal_readings(t.metal_panel).withColumn("value", nan_to_null("value"))
             .join(wanted, FILE_VARIABLE, "left_semi"))
    return lab.select(*columns).unionByName(metal.select(*columns)).where("comment_code IN (0, 1)")


def participant_exposure_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant, how many listed chemicals were measured, detected, and
    detected above the population's 95th percentile."""
    targets = materialize(combine_media(spark, data_dir).select("casrn", *FILE_VARIABLE, "p95").distinct(), "targets")
    found = F.col("comment_code") == 0
    per_chemical = (coded_readings(Tables(spark, data_dir), targets).join(targets, FILE_VARIABLE)
                    .groupBy("seqn", "casrn").agg(
                        F.max(found.cast("long")).alias("detected"),
                        F.max(F.coalesce(found & (F.col("value") > F.col("p95")), F.lit(False)).cast("long")).alias("high")))
    return per_chemical.groupBy("seqn").agg(F.count("casrn").alias("measured"), F.sum("detected").alias("detected"),
                                            F.sum("high").alias("high"))


def co_exposure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measured analytes turn up together in the same people.

    Each task counts its participants in one analyte-by-analyte matrix, so
    what is shuffled depends on the codebook's analytes and not on people."""
    ship_package(spark)
    analytes = materialize(combine_media(spark, data_dir).where("analyte_casrn IS NOT NULL")
                           .select("analyte_casrn", *FILE_VARIABLE).distinct(), "analytes")
    names = sorted(row[0] for row in analytes.select("analyte_casrn").distinct().collect())
    place = {name: i for i, name in enumerate(names)}
    people = (coded_readings(Tables(spark, data_dir), analytes).join(analytes, FILE_VARIABLE)
              .groupBy("seqn", "analyte_casrn").agg(F.max((F.col("comment_code") == 0).cast("int")).alias("found"))
              .groupBy("seqn").agg(F.collect_list("analyte_casrn").alias("tested"), F.collect_list(
                  F.when(F.col("found") == 1, F.col("analyte_casrn"))).alias("found")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((3, len(names), len(names)))
        for batch in batches:
            tested, found = (np.zeros((len(batch), len(names))) for _ in range(2))
            for i, (a, b) in enumerate(zip(batch["tested"], batch["found"])):
                tested[i, [place[x] for x in a]] = 1
                found[i, [place[x] for x in b]] = 1
            both += [tested.T @ tested, found.T @ tested, found.T @ found]
        a, b = np.nonzero(np.triu(both[0], 1))
        yield pd.DataFrame({"analyte_a": [names[i] for i in a], "analyte_b": [names[i] for i in b],
                            "participants": both[0][a, b].astype("int64"), "with_a": both[1][a, b].astype("int64"),
                            "with_b": both[1][b, a].astype("int64"), "with_both": both[2][a, b].astype("int64")})

    counts = ["participants", "with_a", "with_b", "with_both"]
    pairs = (people.select("tested", "found").mapInPandas(
        count, "analyte_a string, analyte_b string, " + ", ".join(f"{c} long" for c in counts))
        .groupBy("analyte_a", "analyte_b").agg(*[F.sum(c).alias(c) for c in counts]))
    expected = F.col("with_a").cast("double") * F.col("with_b")
    return pairs.withColumn("lift", F.when(expected > 0, F.col("with_both").cast("double") * F.col("participants") / expected))
