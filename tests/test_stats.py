"""Statistical tests against hand-computed values and brute force."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.functions import stats


@pytest.fixture(scope="module")
def two_samples(spark):
    a = [0.1, 0.2, 0.2, 0.3, 0.4]
    b = [0.2, 0.4, 0.5, 0.6, 0.7, 0.9]
    return spark.createDataFrame([("a", x) for x in a] + [("b", x) for x in b], "g string, v double")


def test_welch_golden(two_samples):
    r = stats.welch_test(two_samples, "v", "g", "a", "b").first()
    assert r["t"] == pytest.approx(-2.780148, abs=1e-6)
    assert r["df"] == pytest.approx(7.351210, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.025987, abs=1e-6)


def test_mann_whitney_golden(two_samples):
    r = stats.mann_whitney_u(two_samples, "v", "g", "a", "b").first()
    assert r["u"] == 3.5 and r["tie_term"] == 30
    assert r["z"] == pytest.approx(2.031534, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.042201, abs=1e-6)


def test_mann_whitney_u_sum_law(two_samples):
    ab = stats.mann_whitney_u(two_samples, "v", "g", "a", "b").first()
    ba = stats.mann_whitney_u(two_samples, "v", "g", "b", "a").first()
    assert ab["u"] + ba["u"] == ab["n_a"] * ab["n_b"]


def test_mann_whitney_matches_brute_force_across_ranges(spark):
    rng = random.Random(7)
    xa = [rng.choice([0.0, 0.5, 0.25, rng.random()]) for _ in range(700)]
    xb = [rng.choice([0.0, 0.5, rng.random()]) for _ in range(600)]
    df = spark.createDataFrame([("a", x) for x in xa] + [("b", x) for x in xb], "g string, v double").repartition(5)
    r = stats.mann_whitney_u(df, "v", "g", "a", "b").first()
    sb = sorted(xb)
    u = sum(bisect.bisect_left(sb, x) + (bisect.bisect_right(sb, x) - bisect.bisect_left(sb, x)) / 2 for x in xa)
    tie = sum(c ** 3 - c for c in Counter(xa + xb).values())
    assert r["u"] == u and r["tie_term"] == tie


def test_tests_are_null_on_degenerate_samples(spark):
    one = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    assert stats.welch_test(one, "v", "g", "a", "b").first()["p_value"] is None
    tied = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0)], "g string, v double")
    w = stats.welch_test(tied, "v", "g", "a", "b").first()
    assert w["t"] is None and w["p_value"] is None
    m = stats.mann_whitney_u(tied, "v", "g", "a", "b").first()
    assert m["z"] is None and m["p_value"] is None


def test_ks_golden_and_rate(spark):
    p = spark.createDataFrame([(x,) for x in [0.01, 0.05, 0.3, 0.6, 0.9]], "p_value double")
    r = stats.ks_uniform(p, "p_value").first()
    assert r["n"] == 5 and r["d"] == pytest.approx(0.35)
    assert 0 <= r["p_value"] <= 1
    from feedpulse.operators.experiments import false_positive_rate
    fp = false_positive_rate(p).first()
    assert (fp["tests"], fp["positives"], fp["false_positive_pct"]) == (5, 2, 40.0)


def test_kolmogorov_tail_forms_agree(spark):
    lams = [0.2, 0.5, 0.8, 1.0, 1.17, 1.19, 1.5, 2.5]
    df = spark.createDataFrame([(x,) for x in lams], "lam double")
    got = [r[0] for r in df.select(stats.kolmogorov_p(F.col("lam"))).collect()]
    for lam, p in zip(lams, got):
        series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 400))
        assert p == pytest.approx(min(1.0, max(0.0, series)), abs=1e-9)


def test_ks_by_group_equals_each_group_alone(spark):
    # Made-up values: group "u" spread evenly, group "s" bunched near zero, with repeats.
    rows = [("u", (i + 0.5) / 40) for i in range(40)] + [("s", (i % 7) / 70) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, p double")
    grouped = {r["g"]: r for r in stats.ks_uniform(df, "p", by=["g"]).collect()}
    for g in ("u", "s"):
        alone = stats.ks_uniform(df.where(F.col("g") == g), "p").first()
        assert (grouped[g]["n"], grouped[g]["d"], grouped[g]["rejected"]) == (alone["n"], alone["d"], alone["rejected"])
        assert grouped[g]["p_value"] == pytest.approx(alone["p_value"], rel=1e-12)
    assert grouped["s"]["rejected"] and not grouped["u"]["rejected"]
