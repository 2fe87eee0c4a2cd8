"""The statistical jobs of the A/B, A/A and retention studies, recomputed independently.

Their inputs are jobs already checked against SQL (user CTRs, smoothed CTRs,
buckets, linearized likes, cohort cells) or seeded draws; the statistics are
recomputed here in plain Python and NumPy: Welch with its p-value from a
numerical integral of the t density, Mann-Whitney from midranks with the
normal tail, percentiles by NumPy and the Kolmogorov-Smirnov D from the
sorted sample.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from feedpulse import plans
from feedpulse.plans import experiments, retention

CONTROL, TREATMENT = experiments.CONTROL, experiments.TREATMENT


def t_two_sided(t: float, df: float) -> float:
    """2 P(T > |t|) as 1 - 2 * (integral of the t density over [0, |t|]), by Simpson's rule."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0.0, abs(t), 40001)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2)
    h = x[1] - x[0]
    return 1 - 2 * h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())


def welch(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return t, df, t_two_sided(t, df)


def mann_whitney(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    both = np.concatenate([a, b])
    ranks = pd.Series(both).rank(method="average").to_numpy()
    u = ranks[:len(a)].sum() - len(a) * (len(a) + 1) / 2
    _, counts = np.unique(both, return_counts=True)
    n = len(both)
    sigma = math.sqrt(len(a) * len(b) / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1))))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / sigma
    return u, z, math.erfc(z / math.sqrt(2))


def split(df: pd.DataFrame, value: str, group: str = "exp_group", a=CONTROL, b=TREATMENT):
    v = df[df[value].notna()]
    return v.loc[v[group] == a, value].to_numpy(), v.loc[v[group] == b, value].to_numpy()


def check_welch(row, a, b, statistic="statistic"):
    t, df, p = welch(a, b)
    assert (row["n_a"], row["n_b"]) == (len(a), len(b))
    assert row[statistic] == pytest.approx(t, rel=1e-9)
    if "df" in row.asDict():
        assert row["df"] == pytest.approx(df, rel=1e-9)
    assert row["p_value"] == pytest.approx(p, abs=1e-9)


def check_mann_whitney(row, a, b, statistic="statistic"):
    u, z, p = mann_whitney(a, b)
    assert row[statistic] == pytest.approx(u)
    if "z" in row.asDict():
        assert abs(row["z"]) == pytest.approx(z, rel=1e-9)
    assert row["p_value"] == pytest.approx(p, abs=1e-9)


@pytest.fixture(scope="module")
def users(spark, sf001):
    return experiments.user_ctr(spark, sf001).toPandas()


def test_ctr_tests(spark, sf001, users):
    a, b = split(users, "ctr")
    check_welch(experiments.ctr_welch_test(spark, sf001).first(), a, b)
    check_mann_whitney(experiments.ctr_mann_whitney_test(spark, sf001).first(), a, b)


def test_smoothed_and_combined_study(spark, sf001):
    sm = experiments.smoothed_ctr(spark, sf001).toPandas()
    rows = {r["method"]: r for r in experiments.smoothed_ctr_tests(spark, sf001).collect()}
    a, b = split(sm, "smoothed_ctr")
    check_welch(rows["welch"], a, b)
    check_mann_whitney(rows["mann_whitney"], a, b)
    study = {r["method"]: r for r in experiments.ab_ctr_study(spark, sf001).collect()}
    with_ctr = sm[sm["ctr"].notna()]
    a, b = split(with_ctr, "ctr")
    check_welch(study["welch_ctr"], a, b)
    check_mann_whitney(study["mann_whitney_ctr"], a, b)
    a, b = split(with_ctr, "smoothed_ctr")
    check_welch(study["welch_smoothed"], a, b)
    check_mann_whitney(study["mann_whitney_smoothed"], a, b)


def test_bucket_tests(spark, sf001):
    buckets = experiments.bucket_ctr(spark, sf001).toPandas()
    rows = {r["method"]: r for r in experiments.bucket_ctr_tests(spark, sf001).collect()}
    a, b = split(buckets, "bucket_ctr")
    check_mann_whitney(rows["mann_whitney"], a, b)
    check_welch(rows["welch"], a, b)


def test_linearization_study(spark, sf001):
    lin = experiments.linearized_likes(spark, sf001).toPandas()
    for r in experiments.linearization_study(spark, sf001).collect():
        pair = lin[(lin["control"] == r["control"]) & (lin["treatment"] == r["treatment"])]
        a, b = split(pair, "linearized_likes", a=r["control"], b=r["treatment"])
        assert r["p_linearized"] == pytest.approx(welch(a, b)[2], abs=1e-9)
        ctr = pair.assign(ctr=pair["likes"] / pair["views"].where(pair["views"] > 0))
        a, b = split(ctr, "ctr", a=r["control"], b=r["treatment"])
        assert r["p_ctr"] == pytest.approx(welch(a, b)[2], abs=1e-9)
        assert r["linearized_smaller"] == (r["p_linearized"] < r["p_ctr"])


def test_bootstrap_difference(spark, sf001):
    reps = experiments.poisson_bootstrap_ctr(spark, sf001).toPandas()
    wide = reps.pivot(index="replicate", columns="exp_group", values="ctr")
    diff = (wide[TREATMENT] - wide[CONTROL]).dropna().to_numpy()
    r = experiments.bootstrap_ctr_difference(spark, sf001).first()
    assert r["replicates"] == len(diff) == experiments.REPLICATES
    assert r["mean_diff"] == pytest.approx(diff.mean(), rel=1e-9)
    assert r["ci_low"] == pytest.approx(np.percentile(diff, 2.5), rel=1e-9)
    assert r["ci_high"] == pytest.approx(np.percentile(diff, 97.5), rel=1e-9)
    assert r["share_positive"] == pytest.approx((diff > 0).mean())


def test_aa_summaries(spark, sf001):
    p = np.sort(experiments.aa_resample_tests(spark, sf001).toPandas()["p_value"].dropna().to_numpy())
    n = len(p)
    fpr = experiments.aa_false_positive_rate(spark, sf001).first()
    assert (fpr["tests"], fpr["positives"]) == (n, int((p <= 0.05).sum()))
    assert fpr["false_positive_pct"] == pytest.approx(100 * (p <= 0.05).mean())
    i = np.arange(1, n + 1)
    d = max((i / n - p).max(), (p - (i - 1) / n).max())
    lam = (math.sqrt(n) + 0.12 + 0.11 / math.sqrt(n)) * d
    ks_p = min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))))
    ks = experiments.aa_pvalue_uniformity(spark, sf001).first()
    assert ks["n"] == n and ks["d"] == pytest.approx(d, rel=1e-9)
    assert ks["p_value"] == pytest.approx(ks_p, rel=1e-6, abs=1e-12)
    assert ks["rejected"] == (ks_p < 0.05)
    cal = experiments.aa_calibration_study(spark, sf001).first()
    assert (cal["iterations"], cal["ks_d"]) == (n, pytest.approx(d, rel=1e-9))
    assert cal["false_positive_pct"] == pytest.approx(fpr["false_positive_pct"])


def test_retention_source_study(spark, sf001):
    cells = retention.cohort_retention(spark, sf001).toPandas()
    for r in retention.retention_source_study(spark, sf001).collect():
        a, b = split(cells, r["metric"], group="source", a="ads", b="organic")
        assert (r["n_ads"], r["n_organic"]) == (len(a), len(b))
        check_mann_whitney(r, a, b, statistic="u_ads")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_effect_segments_equal_a_plain_computation(spark, request, tables):
    tables = request.getfixturevalue(tables)
    feed = plans.feed(spark, tables).toPandas()
    feed = feed[(feed["time"] >= "2026-01-19") & (feed["time"] < "2026-01-26") & feed["exp_group"].isin([CONTROL, TREATMENT])]
    expected = {}
    for dimension in experiments.ATTRIBUTES:
        ctrs = {}
        for (group, _), rows in feed.groupby(["exp_group", "user_id"]):
            views = (rows["action"] == "view").sum()
            if not views:
                continue
            known = rows[rows[dimension].notna()]
            latest = known[known["time"] == known["time"].max()][dimension]
            value = "unknown" if latest.empty else latest.min()
            value = str(int(value)) if isinstance(value, float | np.floating | np.integer) else value
            ctrs.setdefault(value, {CONTROL: [], TREATMENT: []})[group].append((rows["action"] == "like").sum() / views)
        for value, groups in ctrs.items():
            expected[dimension, value] = groups[CONTROL], groups[TREATMENT]
    found = {(r["dimension"], r["dimension_value"]): r for r in experiments.ab_effect_segments(spark, tables).collect()}
    assert found.keys() == expected.keys()
    tested = sum(r["p_value"] is not None for r in found.values())
    for key, (a, b) in expected.items():
        r = found[key]
        assert (r["n_control"], r["n_treatment"]) == (len(a), len(b))
        assert r["ctr_control"] == (pytest.approx(np.mean(a)) if a else None) and r["ctr_treatment"] == (pytest.approx(np.mean(b)) if b else None)
        assert r["effect"] == (pytest.approx(np.mean(b) - np.mean(a), abs=1e-12) if a and b else None)
        if len(a) < 2 or len(b) < 2 or np.var(a) + np.var(b) == 0:
            assert r["p_value"] is None and r["p_adjusted"] is None
        else:
            assert r["p_value"] == pytest.approx(welch(a, b)[2], abs=1e-6)
            assert r["p_adjusted"] == pytest.approx(min(1, r["p_value"] * tested))
    for side in ("n_control", "n_treatment"):
        assert len({sum(r[side] for key, r in found.items() if key[0] == d) for d in experiments.ATTRIBUTES}) == 1
