"""Concentrations of chemicals that are mostly below their detection limit.

Where more than half of the readings are censored, a median only says "below
the limit". A lognormal distribution fitted to all readings still tells a
typical and a high concentration: a detected reading counts with the density at
its value, a non-detect with the probability of lying below its limit.

The fit is a maximum of the weighted likelihood per group. Written in 1 / s and
m / s (Olsen 1978) the likelihood has a single maximum, which Newton steps
reach from any start, halved whenever one overshoots. Detected readings enter
only through three sums per group, non-detects through one row per distinct
limit. Each round is an aggregation over those limits for the groups that still
move, so no group has to fit in one task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biomonitor.operators.relational import nan_to_null
from biomonitor.session import materialize, ship_package

# A non-detect is stored as its detection limit divided by this.
FILL_DIVISOR = math.sqrt(2)
P95_DEVIATIONS = 1.645
# Parameters are found when a full step moves them by less than this part.
TOLERANCE = 1e-10
MAX_ROUNDS = 200


def log_normal_below(z: float) -> tuple[float, float]:
    """The logarithm of the normal probability below ``z``, and its slope."""
    if z > -25:
        below = math.erfc(-z / math.sqrt(2)) / 2
        return math.log(below), math.exp(-z * z / 2) / math.sqrt(2 * math.pi) / below
    # Far out, the first terms of the asymptotic series are exact to 15 digits.
    u = 1 / (z * z)
    series = 1 - u * (1 - 3 * u * (1 - 5 * u * (1 - 7 * u * (1 - 9 * u))))
    return -z * z / 2 - math.log(-z * math.sqrt(2 * math.pi)) + math.log(series), -z / series


def _censored_terms(z: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([log_normal_below(x) for x in z], columns=["log", "slope"], dtype=float)


def _newton_step(a: Column, b: Column, sums: dict[str, Column]) -> tuple[Column, Column]:
    """The Newton step of a = 1 / s and b = m / s."""
    w, y, yy = F.col("w"), F.col("wy"), F.col("wyy")
    slope_a = w / a - a * yy + b * y + sums["slope_c"]
    slope_b = a * y - b * w - sums["slope"]
    bend_aa = w / (a * a) + yy + sums["bend_cc"]
    bend_ab = -(y + sums["bend_c"])
    bend_bb = w + sums["bend"]
    scale = bend_aa * bend_bb - bend_ab * bend_ab
    return (slope_a * bend_bb - slope_b * bend_ab) / scale, (slope_b * bend_aa - slope_a * bend_ab) / scale


def lognormal_fit(readings: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with a used reading: ``geometric_mean``,
    ``geometric_sd``, ``p95``, and the readings ``detected`` and ``nondetected``.

    ``readings`` have ``value``, ``comment_code`` and ``weight``. Used are those
    with a positive, finite value and weight and a code of 0 (detected) or 1 (below the
    limit, stored as the limit divided by the root of 2). The three estimates
    are null with fewer than two distinct detected values.
    """
    ship_package(readings.sparkSession)
    below = F.col("comment_code") == 1
    used = (readings.select(*keys, nan_to_null("value").alias("value"), "comment_code",
                            nan_to_null("weight").alias("weight"))
            .where("value > 0 AND weight > 0 AND comment_code IN (0, 1)")
            .where((F.col("value") < float("inf")) & (F.col("weight") < float("inf"))))
    at = F.log(F.when(below, F.col("value") * FILL_DIVISOR).otherwise(F.col("value")))
    values = materialize(used.groupBy(*keys, below.alias("censored"), at.alias("y"))
                         .agg(F.sum("weight").alias("w"), F.count("*").alias("n")), "log-values")

    detected = ~F.col("censored")
    w, y = F.col("w"), F.col("y")
    # All values are measured from the group's mean, which keeps sums accurate.
    centre = values.groupBy(*keys).agg((F.sum(w * y) / F.sum(w)).alias("centre"), F.sum(w).alias("all_w"))
    centred = materialize(values.join(centre, keys).withColumns(
        {"y": y - F.col("centre"), "w": w / F.col("all_w")}), "centred-values")
    groups = centred.groupBy(*keys).agg(
        F.first("centre").alias("centre"), F.sum(w * y * y).alias("variance"),
        *(F.coalesce(F.sum(F.when(detected, part)), F.lit(0.0)).alias(name)
          for name, part in (("w", w), ("wy", w * y), ("wyy", w * y * y))),
        F.count_if(detected).alias("levels"),
        F.coalesce(F.sum(F.when(detected, F.col("n"))), F.lit(0)).alias("detected"),
        F.coalesce(F.sum(F.when(~detected, F.col("n"))), F.lit(0)).alias("nondetected"))
    groups = materialize(groups, "fitted-groups")

    terms = F.pandas_udf(_censored_terms, "log double, slope double")
    limits = centred.where("censored").select(*keys, F.col("y").alias("c"), F.col("w").alias("cw"))
    spread = F.sqrt("variance")
    state = groups.where("levels > 1").select(
        *keys, "w", "wy", "wyy", (1 / spread).alias("a"), F.lit(0.0).alias("b"),
        F.lit(0.0).alias("step_a"), F.lit(0.0).alias("step_b"), F.lit(float("-inf")).alias("best"))
    done = None
    for _ in range(MAX_ROUNDS):
        state = materialize(_advance(state, limits, keys, terms), "fit-round")
        finished = state.where("found").select(*keys, "a", "b")
        done = finished if done is None else done.unionByName(finished)
        state = state.where("NOT found").drop("found")
        if state.isEmpty():
            break
    else:
        raise RuntimeError("the likelihood of some groups has no clear maximum")
    mean = F.col("centre") + F.col("b") / F.col("a")
    return groups.join(done, keys, "left").select(
        *keys, F.exp(mean).alias("geometric_mean"), F.exp(1 / F.col("a")).alias("geometric_sd"),
        F.exp(mean + P95_DEVIATIONS / F.col("a")).alias("p95"), "detected", "nondetected")


def _advance(state: DataFrame, limits: DataFrame, keys: list[str], terms) -> DataFrame:
    """Judge the last step of every group and take the next one.

    A step that lowered the likelihood, or made 1 / s negative, is halved; after
    any other a full Newton step follows, unless it is too small to matter."""
    a, b, c, cw = (F.col(name) for name in ("a", "b", "c", "cw"))
    parts = limits.join(state.select(*keys, "a", "b").where("a > 0"), keys).select(
        *keys, "c", "cw", (a * c - b).alias("z"), terms(a * c - b).alias("t"))
    slope = F.col("t.slope")
    bend = slope * (slope + F.col("z"))
    sums = parts.groupBy(*keys).agg(*(F.sum(cw * part).alias(name) for name, part in (
        ("log", F.col("t.log")), ("slope", slope), ("slope_c", slope * c),
        ("bend", bend), ("bend_c", bend * c), ("bend_cc", bend * c * c))))
    total = {name: F.coalesce(name, F.lit(0.0)) for name in sums.columns if name not in keys}
    likelihood = F.when(a > 0, F.col("w") * F.log(a) - (
        a * a * F.col("wyy") - 2 * a * b * F.col("wy") + b * b * F.col("w")) / 2 + total["log"])
    judged = state.join(sums, keys, "left").withColumn("likelihood", likelihood)
    # Rounding may lower the likelihood a little at its very top.
    worse = F.col("likelihood").isNull() | (F.col("likelihood") < F.col("best") - 1e-13 * (1 + F.abs("best")))
    next_a, next_b = _newton_step(a, b, total)
    half = [-F.col(name) / 2 for name in ("step_a", "step_b")]
    small = (F.abs(next_a) <= TOLERANCE * a) & (F.abs(next_b) <= TOLERANCE * (1 + F.abs(b)))
    moved = judged.select(
        *keys, "w", "wy", "wyy", "a", "b", worse.alias("worse"),
        F.when(worse, half[0]).otherwise(next_a).alias("move_a"),
        F.when(worse, half[1]).otherwise(next_b).alias("move_b"),
        F.when(worse, F.col("best")).otherwise(F.col("likelihood")).alias("best"),
        (~worse & small).alias("found"))
    return moved.select(
        *keys, "w", "wy", "wyy", (a + F.col("move_a")).alias("a"), (b + F.col("move_b")).alias("b"),
        # After half a step back, what is left of the step is the other half.
        F.when(F.col("worse"), -F.col("move_a")).otherwise(F.col("move_a")).alias("step_a"),
        F.when(F.col("worse"), -F.col("move_b")).otherwise(F.col("move_b")).alias("step_b"), "best", "found")
