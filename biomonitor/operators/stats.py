"""Survey-weighted quantiles, censoring flags and detection frequencies.

Definitions, per group (for example a data file and variable), ignoring
readings whose weight is null, NaN, zero or negative:

- A reading is *usable* when its value is non-null. ``Q(p)`` is the smallest
  value whose ascending cumulative usable weight reaches ``p`` x the total
  usable weight: the inverse of the weighted empirical distribution function,
  with no interpolation (Woodruff 1952; type 1 of Hyndman and Fan 1996).
  Non-detects take part at their stored fill value.
- A reading is *flagged* when its below-limit code is 0 (detected) or 1 (below
  the limit). ``Q(p)`` is below the detection limit when the non-detect weight
  is at least ``p`` x the flagged weight; null without flagged readings.
- The detection frequency is detected weight / flagged weight, rounded half
  to even to 5 places; null without flagged readings.
- Only groups with at least one usable reading get statistics.

Weights are summed as whole numbers of a unit that is a power of two, 2^58 times
smaller than the largest weight's. That takes over their binary digits, so sums
are exact and do not depend on row order or partitioning, and weights of any
magnitude count; those over 2^18 times smaller than the largest are rounded to
the unit. Scaling all weights by one factor rounds each of them a little
differently; a sum therefore reaches a threshold when it is short of it by no
more than a trillionth of the total, and ties stay ties.

How it runs at scale. Readings are first summed per (group, value), which
combines repeated values map-side. A window sorting each whole group would put
a hot group (a third of all rows) in one task, so quantiles are found by
bucketed selection instead:

1. groups with at most ``bucket_rows`` distinct values are sorted whole, each
   in its own window partition;
2. larger groups get approximate cut points (``percentile_approx``, a
   mergeable sketch aggregated map-side) and every value a bucket number;
3. bucket weights are summed and accumulated over a small
   (groups x buckets) table, which locates the bucket holding each target;
4. only the rows of target buckets are kept (saved under the checkpoint
   folder) and searched again from step 1, with the weight before the bucket
   carried as an offset, for up to ``levels`` levels.

The answer is exact whatever the cut points are; they only balance the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biomonitor.session import materialize

# Whole-number weight of one reading, and sums of such.
WEIGHT_BITS = 58
WEIGHT_TYPE = T.DecimalType(18, 0)
SUM_TYPE = T.DecimalType(30, 0)
# Sums that differ by less than this part of the total are equal.
TIE_PART = 10 ** 12
PROB_TYPE = T.DecimalType(6, 5)

# Groups with more distinct values than this are split into buckets.
DEFAULT_BUCKET_ROWS = 200_000
# Number of buckets for a large group, and the sketch accuracy for the cuts.
DEFAULT_BUCKETS = 128
DEFAULT_ACCURACY = 10_000
# Times a large group is split again; each level divides it by about
# DEFAULT_BUCKETS, so three levels reach two million-fold.
DEFAULT_LEVELS = 3

MEDIAN_P95 = (0.5, 0.95)

# Places kept in a detection frequency.
FREQUENCY_DECIMALS = 5


def _sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_TYPE)


def weight_power(readings: DataFrame, weight: str = "weight") -> int:
    """The power of two of the largest weight.

    Cleaned readings carry it with their weight column, taken from the weights
    table; for other tables it is looked up in the readings themselves.
    """
    known = readings.schema[weight].metadata.get("power")
    return known if known is not None else largest_power(readings, weight)


def largest_power(table: DataFrame, weight: str) -> int:
    """The power of two of the largest finite weight in a table."""
    w = F.col(weight)
    top = table.where(~F.isnan(w) & (w > 0) & (w < float("inf"))).agg(F.max(w)).first()[0]
    return math.frexp(top)[1] - 1 if top else 0


def unit_weight(weight: Column, power: int) -> Column:
    """A weight in the unit of the sums, as a double. Both factors are powers of
    two, so no digit changes."""
    return weight * F.lit(2.0 ** -power) * F.lit(2.0 ** WEIGHT_BITS)


def exact_weight(weight: Column, power: int) -> Column:
    """A positive weight as a whole number of units, never zero."""
    return F.greatest(unit_weight(weight, power).cast("long"), F.lit(1).cast("long")).cast(WEIGHT_TYPE)


def weight_sum(total: Column, power: int) -> Column:
    """A sum of exact weights in the weights' own unit, as a double of 15 digits;
    more would show what binary fractions add to decimal weights."""
    exact = total.cast("double") * F.lit(2.0 ** -WEIGHT_BITS) * F.lit(2.0 ** power)
    return F.when(exact.isNotNull(), F.format_string("%.14e", exact).try_cast("double"))


def prob_literal(p: float) -> Column:
    """A probability as an exact decimal literal (0.95, not 0.9499999...)."""
    return F.lit(Decimal(repr(float(p)))).cast(PROB_TYPE)


def share_of(total: Column, p: Column) -> Column:
    """The weight that a sum has to reach to make up ``p`` of ``total``."""
    return total * p - F.floor(total / F.lit(TIE_PART)).cast(SUM_TYPE)


def quantile_label(p: float) -> str:
    """``'50%'`` for 0.5, ``'95%'`` for 0.95."""
    return f"{float(p) * 100:g}%"


def value_weights(readings: DataFrame, keys: Sequence[str], value: str = "value",
                  weight: str = "weight", code: str = "comment_code", tally: str | None = None) -> DataFrame:
    """Per (group, value): usable, flagged and non-detect weight (decimals), and
    the number of usable readings for which the column ``tally`` is true.

    Rows with a null value keep their flagged weights under a null value.
    """
    w = F.col(weight)
    ok = w.isNotNull() & ~F.isnan(w) & (w > 0)
    wdec = exact_weight(w, weight_power(readings, weight))
    usable = ok & F.col(value).isNotNull()
    flagged = ok & F.col(code).isin(0, 1)
    below = flagged & (F.col(code) == 1)
    prepared = readings.select(
        *keys, F.col(value).alias("value"),
        F.when(usable, wdec).alias("uw"), F.when(flagged, wdec).alias("fw"),
        F.when(below, wdec).alias("nw"), *([(usable & F.col(tally)).cast("long").alias(tally)] if tally else []))
    return (prepared.where(F.col("uw").isNotNull() | F.col("fw").isNotNull())
            .groupBy(*keys, "value")
            .agg(_sum(F.col("uw")).alias("uw"), _sum(F.col("fw")).alias("fw"),
                 _sum(F.col("nw")).alias("nw"), *([F.sum(tally).alias(tally)] if tally else [])))


def saved_value_weights(readings: DataFrame, keys: Sequence[str], value: str = "value",
                        weight: str = "weight", code: str = "comment_code", tally: str | None = None) -> DataFrame:
    """:func:`value_weights`, written once under the checkpoint folder.

    The quantile plan reads these sums four times (totals, cut points and
    twice through the buckets) with different column needs, which defeats
    exchange reuse; reading a saved table instead keeps the cleaning,
    weighting and summing of readings to a single pass, and a lost executor
    re-reads the table rather than recomputing it.
    """
    return materialize(value_weights(readings, keys, value, weight, code, tally), "value_weights")


def group_totals(vw: DataFrame, keys: Sequence[str], every: bool = False, tally: str | None = None) -> DataFrame:
    """One row per group with a usable reading (with ``every``, also those
    without): total usable weight, flagged and non-detect weight, the number of
    distinct usable values, and the sum of ``tally``."""
    return (vw.groupBy(*keys).agg(
        _sum(F.col("uw")).alias("total"),
        F.coalesce(_sum(F.col("fw")), F.lit(0).cast(SUM_TYPE)).alias("flagged"),
        F.coalesce(_sum(F.col("nw")), F.lit(0).cast(SUM_TYPE)).alias("nondetect"),
        F.count("uw").alias("n_values"), *([F.sum(tally).alias(tally)] if tally else []))
        .where(F.lit(every) | (F.col("n_values") > 0)))


def assign_buckets(vw: DataFrame, totals: DataFrame, keys: Sequence[str],
                   bucket_rows: int, buckets: int, accuracy: int,
                   out: str = "bucket") -> DataFrame:
    """Usable (group, value) rows with a bucket number in column ``out``: 0
    for small groups, ordered sketch-based ranges for groups with more than
    ``bucket_rows`` distinct values (``totals.n_values``)."""
    usable = vw.where(F.col("uw").isNotNull()).select(*keys, "value", "uw")
    large = totals.where(F.col("n_values") > bucket_rows).select(*keys)
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = (usable.join(large, list(keys), "left_semi")
            .groupBy(*keys)
            .agg(F.percentile_approx("value", cut_probs, accuracy).alias("__cuts")))
    # The bucket is the number of cut points below the value, found by a
    # binary search over the sorted cuts: log2(buckets) comparisons per row.
    # Each step is its own column so every step reads the previous result
    # once, and a group without cuts (null) stays in bucket 0.
    b = usable.join(cuts, list(keys), "left").withColumn(out, F.lit(0))
    step = 1
    while step * 2 < buckets:
        step *= 2
    while step >= 1:
        ahead = F.col(out) + F.lit(step)
        b = b.withColumn(out, F.when(F.try_element_at("__cuts", ahead) < F.col("value"), ahead)
                         .otherwise(F.col(out)))
        step //= 2
    return b.select(*keys, "value", "uw", out)


def _sorted_select(rows: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """Sort each group once; per target, the smallest value whose running
    weight plus the target's ``offset`` reaches its ``threshold``."""
    run_w = Window.partitionBy(*keys).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("__run", F.sum("uw").over(run_w).cast(SUM_TYPE))
    reached = (F.col("offset") + F.col("__run")) >= F.col("threshold")
    return (ranked.join(targets, keys).where(reached)
            .groupBy(*keys, "p").agg(F.min("value").alias("value")))


def _select(rows: DataFrame, counts: DataFrame, keys: list[str], targets: DataFrame,
            bucket_rows: int, buckets: int, accuracy: int, levels: int) -> DataFrame:
    """``keys..., p, value`` for every target ``(keys..., p, threshold, offset)``.

    Groups with at most ``bucket_rows`` distinct values are sorted whole.
    Larger groups are cut into ``buckets`` ordered ranges; bucket weights
    locate the range holding each target, and only those ranges are saved
    and searched again, one level down, with the weight before the range
    added to the target's offset. Each level divides a hot group by about
    ``buckets``, so after a few levels every sorted piece is small; the
    search stops as soon as no group is large (a one-row check).
    """
    large = counts.where(F.col("n_values") > bucket_rows).select(*keys)
    if levels <= 0 or large.isEmpty():
        return _sorted_select(rows, keys, targets)
    small = _sorted_select(rows.join(large, keys, "left_anti"), keys, targets)

    level = f"__bucket{levels}"
    big = assign_buckets(rows.join(large, keys, "left_semi"), counts, keys, bucket_rows,
                         buckets, accuracy, out=level)
    # Cumulative weight at the end of each bucket (a groups x buckets table).
    bw = big.groupBy(*keys, level).agg(_sum(F.col("uw")).alias("__bw"))
    cum_w = Window.partitionBy(*keys).orderBy(level).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bw = bw.withColumn("__end", F.sum("__bw").over(cum_w).cast(SUM_TYPE))
    # The first bucket whose end reaches the threshold holds the target.
    hit = (F.col("offset") + F.col("__end")) >= F.col("threshold")
    before = (F.col("offset") + F.col("__end") - F.col("__bw")).cast(SUM_TYPE)
    found = (bw.join(targets, keys).where(hit)
             .groupBy(*keys, "p")
             .agg(F.min(level).alias(level),
                  F.min_by(before, level).alias("offset"),
                  F.max("threshold").alias("threshold")))
    sub_keys = keys + [level]
    # A bucket may hold several targets; its rows are kept once.
    sub_rows = materialize(
        big.join(found.select(*sub_keys).distinct(), sub_keys, "left_semi"),
        "quantile_buckets")
    sub_counts = sub_rows.groupBy(*sub_keys).agg(F.count("*").alias("n_values"))
    deeper = _select(sub_rows, sub_counts, sub_keys, found, bucket_rows, buckets, accuracy,
                     levels - 1)
    return small.unionByName(deeper.drop(level))


def weighted_quantiles(readings: DataFrame, keys: Sequence[str],
                       probs: Sequence[float] = MEDIAN_P95, *,
                       value: str = "value", weight: str = "weight",
                       code: str = "comment_code",
                       bucket_rows: int = DEFAULT_BUCKET_ROWS,
                       buckets: int = DEFAULT_BUCKETS,
                       accuracy: int = DEFAULT_ACCURACY,
                       levels: int = DEFAULT_LEVELS,
                       vw: DataFrame | None = None,
                       totals: DataFrame | None = None) -> DataFrame:
    """Long result: ``keys..., p, value`` with ``Q(p)`` for every group that
    has a usable reading and every ``p`` in ``probs``."""
    keys = list(keys)
    if vw is None:
        vw = saved_value_weights(readings, keys, value, weight, code)
    if totals is None:
        totals = materialize(group_totals(vw, keys), "group_totals")
    rows = vw.where(F.col("uw").isNotNull()).select(*keys, "value", "uw")
    plist = F.array(*[F.struct(F.lit(float(p)).alias("p"), prob_literal(p).alias("pd"))
                      for p in probs])
    targets = (totals.select(*keys, "total", F.explode(plist).alias("pp"))
               .select(*keys, F.col("pp.p").alias("p"),
                       share_of(F.col("total"), F.col("pp.pd")).alias("threshold"),
                       F.lit(0).cast(SUM_TYPE).alias("offset")))
    return _select(rows, totals, keys, targets, bucket_rows, buckets, accuracy, levels)


def values_at(vw: DataFrame, counts: DataFrame, keys: Sequence[str], targets: DataFrame) -> DataFrame:
    """``keys..., p, value``: per row of ``targets`` (``keys``, a label ``p`` and
    a weight ``threshold``) the smallest value whose cumulative weight reaches
    the threshold. ``counts`` has the ``n_values`` of each group."""
    keys = list(keys)
    return _select(vw.where(F.col("uw").isNotNull()).select(*keys, "value", "uw"), counts, keys,
                   targets.withColumn("offset", F.lit(0).cast(SUM_TYPE)),
                   DEFAULT_BUCKET_ROWS, DEFAULT_BUCKETS, DEFAULT_ACCURACY, DEFAULT_LEVELS)


def below_lod(totals: DataFrame, p: float) -> Column:
    """Censoring flag of ``Q(p)`` from group totals; null without flags."""
    return F.when(F.col("flagged") > 0,
                  F.col("nondetect") >= share_of(F.col("flagged"), prob_literal(p)))


def detection_frequency_col() -> Column:
    """Detected / flagged weight, half-even to 5 places; null without flags."""
    detected = (F.col("flagged") - F.col("nondetect")).cast("double")
    return F.when(F.col("flagged") > 0,
                  F.bround(detected / F.col("flagged").cast("double"), FREQUENCY_DECIMALS))


def summary_statistics(readings: DataFrame, keys: Sequence[str],
                       quantiles: dict[str, float] | None = None, *,
                       flags: bool = True, frequency: bool = True, tally: str | None = None,
                       value: str = "value", weight: str = "weight",
                       code: str = "comment_code",
                       bucket_rows: int = DEFAULT_BUCKET_ROWS,
                       buckets: int = DEFAULT_BUCKETS,
                       accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group with a usable reading, from one pass of sums.

    ``quantiles`` maps output names to probabilities, e.g.
    ``{"median": 0.5, "p95": 0.95}``; with ``flags`` each also gets a
    ``<name>_below_lod`` column. With ``frequency`` a
    ``detection_frequency`` column is added, with ``tally``, the name of a
    boolean column, how many usable readings it is true for.
    """
    keys = list(keys)
    quantiles = {"median": 0.5, "p95": 0.95} if quantiles is None else quantiles
    vw = (saved_value_weights if quantiles else value_weights)(readings, keys, value, weight, code, tally)
    # With quantiles the totals are read by several steps (the large-group
    # check, the thresholds, the output); saving them (one row per group)
    # keeps the per-value sums to a single aggregation.
    totals = group_totals(vw, keys, tally=tally)
    totals = materialize(totals, "group_totals") if quantiles else totals
    cols = [*keys]
    out = totals
    if quantiles:
        q = weighted_quantiles(readings, keys, list(quantiles.values()), vw=vw,
                               totals=totals, bucket_rows=bucket_rows, buckets=buckets,
                               accuracy=accuracy)
        wide = q.groupBy(*keys).agg(*[
            F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name)
            for name, p in quantiles.items()])
        out = out.join(wide, keys, "left")
    for name, p in quantiles.items():
        cols.append(name)
        if flags:
            cols.append(below_lod(totals, p).alias(f"{name}_below_lod"))
    if frequency:
        cols.append(detection_frequency_col().alias("detection_frequency"))
    return out.select(*cols, *([tally] if tally else []))


def quantile_flags(readings: DataFrame, keys: Sequence[str],
                   probs: Sequence[float] = MEDIAN_P95, *, value: str = "value",
                   weight: str = "weight", code: str = "comment_code") -> DataFrame:
    """Long result ``keys..., quantile, below_lod`` for groups with a usable
    reading."""
    keys = list(keys)
    totals = group_totals(value_weights(readings, keys, value, weight, code), keys)
    rows = F.array(*[F.struct(F.lit(quantile_label(p)).alias("quantile"),
                              below_lod(totals, p).alias("below_lod")) for p in probs])
    return totals.select(*keys, F.inline(rows))
