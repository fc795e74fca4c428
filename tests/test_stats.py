"""Weighted quantiles, censoring flags and detection frequencies."""

import glob
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biomonitor.operators import stats
from biomonitor.session import checkpoint_root, local_path

SCHEMA = "g string, value double, comment_code int, weight double"

# (value, code, weight) rows and the expected
# (median, p95, median below, p95 below, frequency).
CASES = {
    "no interpolation": ([(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1)], (2, 4, False, False, 1.0)),
    "fractional weights": ([(1, 0, 0.9), (2, 0, 0.9), (3, 0, 1.1)], (2, 3, False, False, 1.0)),
    "mostly censored": ([(0.5, 1, 6.5), (2, 0, 2.5), (9, 0, 1)], (0.5, 9, True, False, 0.35)),
    "exactly half censored": ([(0.5, 1, 1), (3, 0, 1)], (0.5, 3, True, False, 0.5)),
    "all censored": ([(0.5, 1, 1), (0.5, 1, 2)], (0.5, 0.5, True, True, 0.0)),
    "unusable rows": ([(None, None, 5), (1, 0, 0), (2, 0, None), (7, 0, 1)],
                      (7, 7, False, False, 1.0)),
    "rounding tie": ([(0.5, 1, 63), (4, 0, 1)], (0.5, 0.5, True, True, 0.01562)),
    "no flags": ([(5, None, 1)], (5, 5, None, None, None)),
}


def _frame(spark, cases):
    rows = [(g, None if v is None else float(v), c, None if w is None else float(w))
            for g, rs in cases.items() for v, c, w in rs]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket_rows,buckets", [(200_000, 128), (0, 3), (1, 2)])
def test_small_exact_cases(spark, bucket_rows, buckets):
    cases = {k: v[0] for k, v in CASES.items()}
    cases["nothing usable"] = [(None, None, 1)]
    out = stats.summary_statistics(_frame(spark, cases), ["g"], bucket_rows=bucket_rows,
                                   buckets=buckets)
    got = {r.g: (r.median, r.p95, r.median_below_lod, r.p95_below_lod, r.detection_frequency)
           for r in out.collect()}
    assert "nothing usable" not in got
    assert got == {k: tuple(None if x is None else x for x in v[1]) for k, v in CASES.items()}


def brute_quantile(rows, p):
    usable = sorted((v, w) for v, c, w in rows if v is not None and w is not None and w > 0)
    total = sum(round(w * 1e8) for _, w in usable)
    cum = 0
    for v, w in usable:
        cum += round(w * 1e8)
        if cum * 100000 >= round(p * 100000) * total:
            return v
    return None


def test_bucketed_path_equals_brute_force(spark):
    rng = random.Random(7)
    groups = {}
    for g in range(6):
        n = rng.choice([1, 5, 40, 300])
        groups[f"g{g}"] = [(round(rng.lognormvariate(0, 1), 3) if rng.random() > 0.05 else None,
                            rng.choice([0, 1, None]), rng.choice([0.0, 1.5, 2.25, 10.0, 123.456]))
                           for _ in range(n)]
    df = _frame(spark, groups).repartition(5)
    probs = [0.1, 0.5, 0.9, 0.95, 0.99]
    for bucket_rows, buckets in [(0, 7), (10, 16), (1_000_000, 128)]:
        q = stats.weighted_quantiles(df, ["g"], probs, bucket_rows=bucket_rows, buckets=buckets)
        got = {(r.g, r.p): r.value for r in q.collect()}
        for g, rows in groups.items():
            for p in probs:
                want = brute_quantile(rows, p)
                assert got.get((g, p)) == want, (g, p, bucket_rows)


rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 30).map(float)),
              st.sampled_from([0, 1, None, 2]),
              st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.0, 3.25, 7.0]))),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, factor=st.sampled_from([2.0, 3.0, 10.0]))
def test_properties(spark, rows, factor):
    base = spark.createDataFrame([("a", *r) for r in rows], SCHEMA)
    first = stats.summary_statistics(base, ["g"]).collect()
    if not first:
        assert all(v is None or w is None or w <= 0 for v, _, w in rows)
        return
    r = first[0]
    # Q(0.5) <= Q(0.95), and a censored 95th percentile implies a censored median.
    assert r.median <= r.p95
    if r.p95_below_lod:
        assert r.median_below_lod
    # Unchanged by repartitioning, by scaling all weights, and by splitting a
    # row's weight in two.
    scaled = spark.createDataFrame(
        [("a", v, c, None if w is None else w * factor) for v, c, w in rows], SCHEMA)
    split = spark.createDataFrame(
        [("a", v, c, None if w is None else w / 2) for v, c, w in rows for _ in range(2)],
        SCHEMA)
    for other in (base.repartition(3), scaled, split):
        assert stats.summary_statistics(other, ["g"]).collect() == first


@pytest.mark.parametrize("weights", [(1, 1, 2), (1, 2, 3), (2, 1, 3)])
def test_ties_survive_any_scaling(spark, weights):
    # The first two readings, both below the limit, weigh exactly half.
    rows = [(f"{factor}", float(v), code, w * factor)
            for factor in (1.0, 1 / 3, 1 / 7, 1 / 11, 0.1, 1234.5678, 1e-9, 1e12)
            for v, code, w in zip((1, 2, 3), (1, 1, 0), weights)]
    for part in (rows[:18], rows[18:21], rows[21:]):
        out = stats.summary_statistics(spark.createDataFrame(part, SCHEMA), ["g"]).collect()
        assert {(r.median, r.median_below_lod, r.p95, r.p95_below_lod, r.detection_frequency) for r in out} == {
            (2.0, True, 3.0, False, 0.5)}


def test_quantile_labels():
    assert stats.quantile_label(0.5) == "50%"
    assert stats.quantile_label(0.95) == "95%"


def test_hot_group_is_split_into_bounded_buckets(spark):
    # One group holds almost every row; it must be sorted bucket by bucket.
    rng = random.Random(11)
    rows = [("hot", float(i % 5000) + rng.random(), rng.choice([0, 1]), 1.0 + (i % 7))
            for i in range(20000)]
    rows += [("cold", float(i), 0, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    vw = stats.value_weights(df, ["g"])
    totals = stats.group_totals(vw, ["g"])
    buckets = stats.assign_buckets(vw, totals, ["g"], bucket_rows=1000, buckets=32,
                                   accuracy=10000)
    sizes = {(r.g, r.bucket): r["count"] for r in buckets.groupBy("g", "bucket").count().collect()}
    hot = [n for (g, _), n in sizes.items() if g == "hot"]
    assert len(hot) >= 30 and max(hot) < 2 * 20000 / 32
    assert [b for (g, b) in sizes if g == "cold"] == [0]
    probs = [0.05, 0.5, 0.95]
    q = stats.weighted_quantiles(df, ["g"], probs, bucket_rows=1000, buckets=32)
    got = {(r.g, r.p): r.value for r in q.collect()}
    for g in ("hot", "cold"):
        mine = [(v, c, w) for gg, v, c, w in rows if gg == g]
        for p in probs:
            assert got[(g, p)] == brute_quantile(mine, p)


def test_repeated_splits_stay_exact(spark):
    # A hot group far above the bucket size is split level by level; the
    # last level sorts whatever is left, so any number of levels is exact.
    rng = random.Random(5)
    rows = [("hot", round(rng.lognormvariate(0, 1), 4), rng.choice([0, 1, None]),
             rng.choice([0.5, 1.0, 2.25, 7.0])) for _ in range(6000)]
    rows += [("warm", float(i % 300), 0, 1.0) for i in range(900)]
    rows += [("cold", 3.0, 1, 2.0), ("cold", None, 0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    probs = [0.01, 0.5, 0.95, 0.99]
    for levels in (1, 2, 4):
        q = stats.weighted_quantiles(df, ["g"], probs, bucket_rows=40, buckets=6,
                                     levels=levels)
        got = {(r.g, r.p): r.value for r in q.collect()}
        for g in ("hot", "warm", "cold"):
            mine = [(v, c, w) for gg, v, c, w in rows if gg == g]
            for p in probs:
                assert got[(g, p)] == brute_quantile(mine, p), (g, p, levels)


def test_sorted_pieces_are_bounded(spark):
    # Each level keeps only the bucket holding a target and splits it again;
    # the pieces finally sorted must hold at most bucket_rows values.
    root = os.path.join(local_path(checkpoint_root(spark)), "biomonitor")
    before = set(glob.glob(os.path.join(root, "quantile_buckets-*")))
    rows = [("hot", float(i), 0, 1.0) for i in range(6000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    q = stats.weighted_quantiles(df, ["g"], [0.5], bucket_rows=40, buckets=6, levels=5)
    assert [r.value for r in q.collect()] == [2999.0]
    saved = sorted(set(glob.glob(os.path.join(root, "quantile_buckets-*"))) - before)
    deepest = max((spark.read.parquet(os.path.join(p, "data")) for p in saved),
                  key=lambda d: len(d.columns))
    pieces = deepest.groupBy(*[c for c in deepest.columns if c not in ("value", "uw")]).count()
    assert 0 < max(r["count"] for r in pieces.collect()) <= 40
