"""The lognormal fit of partly censored readings, made up for the test."""

import math
import random

import pytest

from biomonitor.operators.censored import FILL_DIVISOR, log_normal_below, lognormal_fit

SCHEMA = "g string, value double, comment_code int, weight double"
PLANTED = {"all detected": (0.3, 0.8, 0.0), "half censored": (-2.0, 1.5, 0.14), "mostly censored": (1.0, 0.5, 4.5)}


def log_likelihood(rows, m, s):
    total = 0.0
    for value, code, weight in rows:
        if code:
            total += weight * log_normal_below((math.log(value * FILL_DIVISOR) - m) / s)[0]
        else:
            total -= weight * (math.log(s) + ((math.log(value) - m) / s) ** 2 / 2)
    return total


@pytest.fixture(scope="module")
def fitted(spark):
    chance = random.Random(4)
    groups = {}
    for name, (m, s, limit) in PLANTED.items():
        draws = [chance.lognormvariate(m, s) for _ in range(3000)]
        groups[name] = [(limit / FILL_DIVISOR if x < limit else x, int(x < limit), chance.choice([1.0, 2.5, 4.0]))
                        for x in draws]
    groups["one level"] = [(2.0, 0, 1.0), (2.0, 0, 3.0), (0.5, 1, 2.0)]
    groups["two levels"] = [(1.0, 0, 1.0), (4.0, 0, 3.0), (9.0, 0, 0.0), (9.0, 2, 1.0), (None, 1, 1.0),
                            (float("nan"), 0, 1.0), (0.0, 0, 1.0), (5.0, 0, None), (5.0, 0, float("nan"))]
    groups["rare detects"] = [(0.5, 1, 10.0)] * 50 + [(1.0, 0, 1.0), (1.5, 0, 1.0), (3.0, 0, 2.0)]
    groups["unused"] = [(1.0, None, 1.0)]
    df = spark.createDataFrame([(g, *row) for g, rows in groups.items() for row in rows], SCHEMA).repartition(4)
    return groups, {row.g: row for row in lognormal_fit(df, ["g"]).collect()}


def test_no_other_parameters_are_likelier(fitted):
    groups, found = fitted
    for name in [*PLANTED, "rare detects"]:
        m, s = math.log(found[name].geometric_mean), math.log(found[name].geometric_sd)
        top = log_likelihood(groups[name], m, s)
        for step in (1e-3, 0.1):
            assert all(log_likelihood(groups[name], m + i * step, s * (1 + j * step)) < top
                       for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j), name


def test_planted_distributions_are_recovered(fitted):
    for name, (m, s, _) in PLANTED.items():
        row = fitted[1][name]
        assert math.log(row.geometric_mean) == pytest.approx(m, abs=0.12)
        assert math.log(row.geometric_sd) == pytest.approx(s, abs=0.12)
        assert row.detected + row.nondetected == 3000


def test_small_groups(fitted):
    found = fitted[1]
    assert set(found) == set(fitted[0]) - {"unused"}
    one, two = found["one level"], found["two levels"]
    assert (one.geometric_mean, one.geometric_sd, one.p95, one.detected, one.nondetected) == (None, None, None, 2, 1)
    # Without non-detects: weighted mean and population deviation of the logarithms.
    m, s = 0.75 * math.log(4), math.sqrt(3) / 4 * math.log(4)
    assert (two.detected, two.nondetected) == (2, 0)
    assert (two.geometric_mean, two.geometric_sd) == pytest.approx((math.exp(m), math.exp(s)))
    assert two.p95 == pytest.approx(math.exp(m + 1.645 * s))


def test_normal_probability_has_no_break_far_out():
    near, far = log_normal_below(-25 + 1e-9), log_normal_below(-25 - 1e-9)
    assert near == pytest.approx(far, rel=1e-8)
