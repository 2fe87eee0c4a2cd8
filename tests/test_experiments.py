"""Laws of the resampling and bucketing jobs, which have no fixed answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import experiments as ex
from feedpulse.plans import experiments


@pytest.fixture(scope="module")
def users(spark, sf001):
    return experiments.user_ctr(spark, sf001).cache()


def test_bucket_laws(spark, sf001, users):
    buckets = experiments.bucket_ctr(spark, sf001)
    per_group = {r["exp_group"]: r for r in buckets.groupBy("exp_group").agg(
        F.sum("users").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")).collect()}
    for r in ex.group_summary(users).collect():
        g = per_group[r["exp_group"]]
        assert (g["users"], g["likes"], g["views"]) == (r["users"], r["likes"], r["views"])
    assert buckets.where((F.col("bucket") < 0) | (F.col("bucket") >= 50)).count() == 0


def test_bootstrap_is_reproducible_and_centred(users):
    a = ex.poisson_bootstrap(users, replicates=300, seed=5)
    b = ex.poisson_bootstrap(users.repartition(3), replicates=300, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    g = {r["exp_group"]: r["global_ctr"] for r in ex.global_ctr(users).collect()}
    for r in a.groupBy("exp_group").agg(F.avg("ctr").alias("m")).collect():
        assert r["m"] == pytest.approx(g[r["exp_group"]], rel=0.05)


def test_bootstrap_spreads_as_independent_users_do(spark):
    users = made_up_users(spark, 5_000, 0.25, seed=9)
    found = ex.poisson_bootstrap(users, replicates=4000, seed=2).groupBy("exp_group").agg(
        F.count("*").alias("n"), F.avg("ctr").alias("mean"), F.stddev("ctr").alias("spread"))
    pdf = users.toPandas()
    for r in found.collect():
        own = pdf[pdf["exp_group"] == r["exp_group"]]
        ctr = own["likes"].sum() / own["views"].sum()
        error = (own["likes"] - ctr * own["views"]).std() / own["views"].mean() / len(own) ** 0.5
        assert r["n"] == 4000 and r["mean"] == pytest.approx(ctr, abs=0.1 * error)
        assert r["spread"] == pytest.approx(error, rel=0.05)


def test_bootstrap_without_views_has_no_ctr(spark):
    rows = [(1, 1, 0, 0), (1, 2, 3, 0), (None, 3, 1, 1)]
    found = ex.poisson_bootstrap(spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long"), replicates=3)
    assert sorted(map(tuple, found.collect())) == [(1, 1, None), (1, 2, None), (1, 3, None)]


def test_aa_resample_draws(spark, sf001):
    users = experiments._aa_users(spark, sf001)
    out = ex.aa_resample_tests(users, 2, 3, iterations=200, size=500, seed=11)
    rows = out.collect()
    assert len(rows) == 200 and {r["iteration"] for r in rows} == set(range(1, 201))
    n2 = users.where((F.col("exp_group") == 2) & F.col("ctr").isNotNull()).count()
    n3 = users.where((F.col("exp_group") == 3) & F.col("ctr").isNotNull()).count()
    assert {r["sample_size"] for r in rows} == {max(2, min(500, min(n2, n3) // 2))}
    assert all(r["p_value"] is None or 0 <= r["p_value"] <= 1 for r in rows)
    again = ex.aa_resample_tests(users.repartition(2), 2, 3, iterations=200, size=500, seed=11)
    assert sorted(rows) == sorted(again.collect())


def test_histogram_edges(spark):
    # Made-up values: the maximum must land in the last bin.
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (2, 1.0), (2, 1.0)], "g int, v double")
    h = {(r["g"], r["bin"]): r["users"] for r in ex.histogram(df, "v", ["g"], bins=4).collect()}
    assert h == {(1, 0): 1, (1, 2): 1, (2, 3): 2}


def test_bootstrap_histograms_count_every_replicate(spark, sf001):
    reps = experiments.poisson_bootstrap_ctr(spark, sf001).toPandas()
    lo, hi = reps["ctr"].min(), reps["ctr"].max()
    width = (hi - lo) / 50
    expected = (reps.assign(bin=((reps["ctr"] - lo) // width).clip(upper=49).astype(int))
                    .groupby(["exp_group", "bin"]).size().to_dict())
    got = {(r["exp_group"], r["bin"]): r["replicates"]
           for r in experiments.bootstrap_ctr_histogram(spark, sf001).collect()}
    assert got == expected and sum(got.values()) == 2 * experiments.REPLICATES
    wide = reps.pivot(index="replicate", columns="exp_group", values="ctr")
    diff = (wide[experiments.TREATMENT] - wide[experiments.CONTROL]).dropna()
    hist = experiments.bootstrap_difference_histogram(spark, sf001).collect()
    assert sum(r["replicates"] for r in hist) == len(diff) == experiments.REPLICATES
    assert min(r["bin_low"] for r in hist) == pytest.approx(diff.min())
    assert max(r["bin_high"] for r in hist) == pytest.approx(diff.max())


def test_daily_trend_matches_brute_force(spark, sf001):
    import numpy as np
    import pandas as pd

    feed = pd.read_parquet(f"{sf001}/feed_actions.parquet", columns=["user_id", "action", "time", "exp_group"])
    t = pd.to_datetime(feed["time"], utc=True)
    feed = feed.assign(date=t.dt.date)
    feed = feed[(feed["date"] >= experiments.AB_START) & (feed["date"] <= experiments.AB_END)
                & feed["exp_group"].isin([experiments.CONTROL, experiments.TREATMENT])]
    per_user = (feed.assign(likes=feed["action"] == "like", views=feed["action"] == "view")
                    .groupby(["date", "exp_group", "user_id"])[["likes", "views"]].sum().reset_index())
    per_user["ctr"] = per_user["likes"] / per_user["views"].where(per_user["views"] > 0)
    got = {r["date"]: r for r in experiments.experiment_daily_trend(spark, sf001).collect()}
    assert set(got) == set(per_user["date"])
    for day, rows in per_user.groupby("date"):
        a = rows[rows["exp_group"] == experiments.TREATMENT]
        b = rows[rows["exp_group"] == experiments.CONTROL]
        xa, xb = a["ctr"].dropna().to_numpy(), b["ctr"].dropna().to_numpy()
        va, vb = xa.var(ddof=1) / len(xa), xb.var(ddof=1) / len(xb)
        r = got[day]
        assert (r["treatment_users"], r["control_users"]) == (len(xa), len(xb))
        assert r["t"] == pytest.approx((xa.mean() - xb.mean()) / np.sqrt(va + vb), rel=1e-9)
        assert r["df"] == pytest.approx((va + vb) ** 2 / (va ** 2 / (len(xa) - 1) + vb ** 2 / (len(xb) - 1)), rel=1e-9)
        assert r["control_ctr"] == pytest.approx(b["likes"].sum() / b["views"].sum(), rel=1e-12)
        assert r["treatment_ctr"] == pytest.approx(a["likes"].sum() / a["views"].sum(), rel=1e-12)
        assert 0 <= r["p_value"] <= 1


def made_up_users(spark, users: int, ctr_b: float, seed: int):
    """Two groups of made-up users with views ~ 1 + Poisson(20) and likes ~ Binomial(views, CTR)."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(seed)
    group = np.repeat([1, 2], users)
    views = 1 + rng.poisson(20, size=2 * users)
    likes = rng.binomial(views, np.where(group == 1, 0.2, ctr_b))
    pdf = pd.DataFrame({"exp_group": group.astype("int32"), "user_id": np.arange(2 * users, dtype="int64"),
                        "likes": likes.astype("int64"), "views": views.astype("int64")})
    pdf["ctr"] = pdf["likes"] / pdf["views"]
    return spark.createDataFrame(pdf).repartition(8)


def test_aa_calibration_on_identical_groups(spark):
    same = made_up_users(spark, 20_000, 0.2, seed=3)
    p = ex.aa_resample_tests(same, 1, 2, iterations=3000, size=500, seed=7)
    fp = ex.false_positive_rate(p).first()
    # About 5% expected; 3,000 tests give a standard error near 0.4 points.
    assert fp["tests"] == 3000 and 3.0 <= fp["false_positive_pct"] <= 7.0


def test_aa_detects_a_planted_effect(spark):
    shifted = made_up_users(spark, 20_000, 0.23, seed=4)
    p = ex.aa_resample_tests(shifted, 1, 2, iterations=300, size=500, seed=7)
    assert ex.false_positive_rate(p).first()["false_positive_pct"] >= 80.0


def test_exact_linearized_likes_sum_to_zero_in_control(users):
    lin = ex.linearized_likes(users, [(1, 2)], digits=None)
    total = lin.where(F.col("exp_group") == 1).agg(F.sum("linearized_likes")).first()[0]
    likes = users.where(F.col("exp_group") == 1).agg(F.sum("likes")).first()[0]
    assert abs(total) <= 1e-9 * likes


def test_day_zero_retention_is_one(spark, sf001):
    from feedpulse.plans import retention

    cells = retention.cohort_retention(spark, sf001)
    day0 = cells.where(F.col("date") == F.col("start_date"))
    assert day0.count() > 0
    assert day0.where((F.col("retention_rate") != 1.0) | (F.col("active_users") != F.col("cohort_size"))).count() == 0
    assert cells.where(F.col("date") < F.col("start_date")).count() == 0
