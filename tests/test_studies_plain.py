"""Survival, sequential decisions, the scorecard, seasonal drops and audience sketches against plain computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.functions import stats
from feedpulse.operators import anomaly
from feedpulse.operators import experiments as ex
from feedpulse.plans import alerts, experiments, retention

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def frame(events, start="1900-01-01", end="2100-01-01"):
    """Events with their date, from ``start`` up to and without ``end``."""
    rows = events.toPandas()
    rows = rows[(rows["time"] >= start) & (rows["time"] < end)]
    return rows.assign(date=rows["time"].dt.normalize())


def test_survival_equals_a_plain_computation(spark, tables):
    feed, cut = frame(plans.feed(spark, tables), end="2026-02-15"), pd.Timestamp("2026-02-07")
    days = feed.groupby(["source", "user_id"])["date"].agg(["min", "max"]).reset_index()
    days = days[(days["min"] >= "2026-01-16") & (days["min"] <= cut)]
    curves = {}
    for source, users in days.groupby("source"):
        left, ages, share = users["max"] <= cut, (users["max"].clip(upper=cut) - users["min"]).dt.days, 1.0
        for age in range(ages.max() + 1):
            risk, gone = int((ages >= age).sum()), int((left & (ages == age)).sum())
            share *= 1 - gone / risk
            curves[source, age] = risk, gone, share
    more = spread = 0.0
    for age in range(100):
        if ("ads", age) in curves and ("organic", age) in curves:
            (a, left_a, _), (o, left_o, _) = curves["ads", age], curves["organic", age]
            n, d = a + o, left_a + left_o
            more += left_a - d * a / n
            spread += d * a * o * (n - d) / (n * n * (n - 1)) if n > 1 else 0
    found = retention.source_survival_study(spark, tables).collect()
    assert {(r["source"], r["age_days"]): (r["at_risk"], r["left_users"], pytest.approx(r["survival"])) for r in found} == curves
    assert len(found) == len(curves)
    for r in found:
        assert r["chi_square"] == pytest.approx(more ** 2 / spread)
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(r["chi_square"] / 2)))


def test_daily_decisions_equal_a_plain_computation(spark, tables):
    feed, last, decision = frame(plans.feed(spark, tables), "2026-01-19", "2026-01-26"), 1.0, "continue"
    found = {r["date"]: r for r in experiments.ab_daily_decision(spark, tables).collect()}
    assert len(found) == 7
    for day in pd.date_range("2026-01-19", "2026-01-25"):
        groups = []
        for group in (1, 2):
            rows = feed[(feed["date"] <= day) & (feed["exp_group"] == group)]
            counts = pd.crosstab(rows["user_id"], rows["action"]).reindex(columns=["like", "view"], fill_value=0)
            groups.append((counts["like"] / counts["view"])[counts["view"] > 0])
        v, effect = sum(g.var() / len(g) for g in groups), groups[1].mean() - groups[0].mean()
        ratio = math.sqrt(v / (v + 0.0004)) * math.exp(effect ** 2 * 0.0004 / (2 * v * (v + 0.0004)))
        last = min(last, 1 / ratio)
        if decision == "continue" and last <= 0.05:
            decision = "treatment" if effect > 0 else "control"
        r = found[day.date()]
        assert (r["n_control"], r["n_treatment"], r["decision"]) == (len(groups[0]), len(groups[1]), decision)
        assert [r["effect"], r["std_error"], r["valid_p_value"]] == pytest.approx([effect, math.sqrt(v), last])


def test_repeated_looks_at_equal_groups_rarely_decide(spark):
    """Users made up for the test, in 300 pairs of groups treated alike, each looked at on seven days."""
    rng, looks = np.random.default_rng(5), []
    for test in range(300):
        views = rng.poisson(3, size=(400, 7)).cumsum(axis=1) + 1
        ctr = rng.binomial(views, 0.2) / views
        a, b = ctr[:200], ctr[200:]
        variance, effect = (a.var(axis=0, ddof=1) + b.var(axis=0, ddof=1)) / 200, b.mean(axis=0) - a.mean(axis=0)
        looks += [(test, float(e), float(v)) for e, v in zip(effect, variance, strict=True)]
    table = spark.createDataFrame(looks, "test int, effect double, variance double")
    lowest = table.groupBy("test").agg(F.min(stats.mixture_p(F.col("effect"), F.col("variance"), 0.02)).alias("valid"),
                                       F.max(F.abs("effect") / F.sqrt("variance")).alias("ordinary"))
    alarms = lowest.agg(F.count_if(F.col("valid") <= 0.05), F.count_if(F.col("ordinary") >= 1.96)).first()
    assert alarms[0] <= 15 < alarms[1]  # 5% of 300; ordinary tests exceed it


def test_decisions_without_users_go_on(spark, sf001):
    found = ex.daily_decisions(plans.feed(spark, sf001).limit(0), "2026-01-19", "2026-01-20", 1, 2).collect()
    assert sorted(map(tuple, found)) == [(dt.date(2026, 1, d), 0, 0, None, None, 1.0, "continue") for d in (19, 20)]


def test_scorecard_equals_a_plain_computation(spark, tables):
    feed, sent = (frame(e, "2026-01-19", "2026-01-26") for e in (plans.feed(spark, tables), plans.messages(spark, tables)))
    keys = ["exp_group", "user_id"]
    users = pd.DataFrame({
        "views": feed[feed["action"] == "view"].groupby(keys).size(), "likes": feed[feed["action"] == "like"].groupby(keys).size(),
        "messages": sent[sent["receiver_id"].notna()].groupby(keys).size(),
        "active_days": pd.concat([feed, sent]).groupby(keys)["date"].nunique()}).fillna(0)
    found = {(r["control"], r["treatment"], r["metric"]): r for r in experiments.experiment_scorecard(spark, tables).collect()}
    assert len(found) == 10
    for (control, treatment, metric), r in found.items():
        values, errors = [], []
        for group in (control, treatment):
            own = users.xs(group)
            x, y = (own["likes"], own["views"]) if metric == "ctr" else (own[metric], pd.Series(1.0, own.index))
            values.append(x.sum() / y.sum())
            errors.append((x - values[-1] * y).var() / (len(own) * y.mean() ** 2))
        error = math.sqrt(sum(errors))
        assert [r["value_control"], r["value_treatment"], r["std_error"]] == pytest.approx([*values, error])
        assert [r["effect"], r["ci_low"], r["ci_high"]] == pytest.approx([values[1] - values[0] + k * error for k in (0, -1.96, 1.96)], abs=1e-9)
        assert r["p_value"] == pytest.approx(math.erfc(abs(values[1] - values[0]) / error / math.sqrt(2)), abs=1e-9)


def test_scorecard_of_single_users_has_no_error(spark):
    rows = [(1, 1, 0, 2, 0, 1), (2, 2, 4, 1, 0, 1)]
    users = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long, messages long, active_days long")
    found = {r["metric"]: r for r in ex.scorecard(users, [(1, 2)]).collect()}
    assert found["ctr"]["value_control"] is None and found["ctr"]["value_treatment"] == 0.25 and found["ctr"]["effect"] is None
    assert found["likes"]["effect"] == -1 and found["likes"]["std_error"] is None and found["likes"]["p_value"] is None


def plain_drops(values: list[float | None]) -> list[tuple]:
    shares, levels, out, total = [], [], [], 0.0
    for k, value in enumerate(values):
        known = [v for v in values[k - 672:k] if v is not None] if k >= 672 else []
        levels.append(np.mean(known) if known and np.mean(known) != 0 else None)
        shares.append(None if value is None or levels[-1] is None else value / levels[-1])
        peers = [shares[j] for w in range(1, k // 672 + 2) for j in range(k - 672 * w - 4, k - 672 * w + 5) if 0 <= j and shares[j] is not None]
        expected = score = None
        if len(peers) >= 18:
            low, middle, high = np.percentile(peers, [25, 50, 75])
            expected = None if levels[-1] is None else middle * levels[-1]
            if high > low and shares[-1] is not None:
                score = min(3.0, max(-3.0, (shares[-1] - middle) / ((high - low) / 1.349)))
                total = max(0.0, total - score - 0.5)
        out.append((expected, score, total, total > 10))
    return out


def test_seasonal_drops_equal_a_plain_computation(spark, sf001):
    found = alerts.seasonal_drop_alerts(spark, sf001).toPandas().sort_values(["metric", "ts"])
    assert found.groupby("metric").size().tolist() == [4032] * 6
    for metric in ("ctr", "users", "sent_messages"):
        rows = found[found["metric"] == metric]
        expected = plain_drops([None if np.isnan(v) else v for v in rows["value"]])
        for name, wanted in zip(("expected", "score", "drop_sum"), zip(*[e[:3] for e in expected], strict=True), strict=True):
            np.testing.assert_allclose(rows[name].astype(float), np.array(wanted, dtype=float), atol=1e-6)
        assert (rows["is_alert"] == [e[3] for e in expected]).mean() > 0.999  # sums at the very threshold may round apart


def test_a_slow_drop_raises_an_alert_that_the_bands_miss(spark):
    """Made up: five weeks with a daily cycle and noise; in the last one the value sinks by a fifth within two days."""
    rng, slots = np.random.default_rng(6), np.arange(5 * 672)
    values = 1000 * (1.5 + np.sin(slots * 2 * np.pi / 96)) * rng.normal(1, 0.03, len(slots))
    values *= 1 - 0.2 * np.clip((slots - 4 * 672) / 192, 0, 1)
    rows = [("users", T0 + dt.timedelta(minutes=15 * int(k)), float(v)) for k, v in enumerate(values)]
    series = spark.createDataFrame(rows, "metric string, ts timestamp, value double")
    drop = T0 + dt.timedelta(weeks=4)
    found = anomaly.seasonal_drops(series)
    assert found.where(found["is_alert"] & (found["ts"] >= drop)).count() > 96
    assert found.where(found["is_alert"] & (found["ts"] < drop)).count() == 0
    weeks = [r["ts"] >= drop.replace(tzinfo=None) for r in anomaly.judged_series(series).where("is_alert").collect()]
    assert sum(weeks) <= 1.5 * (len(weeks) - sum(weeks)) / 4  # the bands alert about as often as in the weeks before
