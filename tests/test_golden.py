"""Small hand-made tables with known answers for the cube, retention, ratios and alert bands.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.columns import round_half_even
from feedpulse.operators import anomaly, etl, experiments, retention

DAY = dt.date(2026, 2, 13)


def ts(day: dt.date, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 10, minute, tzinfo=dt.timezone.utc)


def feed_rows(spark, rows):
    full = [(u, 1, action, t, g, a, "X", "Y", o, "organic", 1, t) for u, action, t, g, a, o in rows]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def message_rows(spark, rows):
    full = [(u, r, t, g, a, "X", "Y", o, "organic", 1, t) for u, r, t, g, a, o in rows]
    return spark.createDataFrame(full, schemas.MESSAGE_ACTIONS)


@pytest.fixture(scope="module")
def cube_inputs(spark):
    p = {1: (0, 20, "iOS"), 2: (1, 30, "Android"), 3: (1, 20, "iOS"), 4: (0, 30, "Android")}
    feed = [(1, "view", ts(DAY, i), *p[1]) for i in range(3)] + [(1, "like", ts(DAY, 3), *p[1])]
    feed += [(2, "view", ts(DAY, i), *p[2]) for i in range(2)]
    feed += [(4, "view", ts(DAY, 1), *p[4]), (4, "like", ts(DAY, 2), *p[4])]
    msgs = [(1, 2, ts(DAY, 5), *p[1]), (1, 2, ts(DAY, 6), *p[1]), (2, 1, ts(DAY, 7), *p[2]),
            (3, 1, ts(DAY, 8), *p[3]), (3, 4, ts(DAY, 9), *p[3])]
    return feed_rows(spark, feed), message_rows(spark, msgs)


def gender_slice(cube):
    rows = cube.where(F.col("dimension") == "gender").orderBy("dimension_value").collect()
    return [(r["dimension_value"], r["views"], r["likes"], r["messages_received"], r["messages_sent"],
             r["users_received"], r["users_sent"]) for r in rows]


def test_cube_complete_mode(cube_inputs):
    cube = etl.daily_cube(*cube_inputs, DAY)
    assert gender_slice(cube) == [("0", 4, 2, 3, 2, 3, 1), ("1", 2, 0, 2, 3, 1, 3)]


def test_cube_reference_mode(cube_inputs):
    cube = etl.daily_cube(*cube_inputs, DAY, mode="reference")
    assert gender_slice(cube) == [("0", 6, 2, 2, 4, 2, 2), ("1", 2, 0, 2, 1, 1, 1)]


def test_cube_dimensions_share_totals(spark, sf001):
    from feedpulse.plans import cube
    df = cube.daily_cube(spark, sf001)
    totals = df.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in schemas.CUBE_COUNTERS]).collect()
    assert len({tuple(r[c] for c in schemas.CUBE_COUNTERS) for r in totals}) == 1


def test_profile_is_latest_row_with_null_first_tie(spark):
    t = ts(DAY, 30)
    feed = feed_rows(spark, [(9, "view", t, 1, 40, "iOS"), (9, "view", t, None, 41, "iOS"),
                             (9, "view", ts(DAY, 1), 0, 20, "Android")])
    msgs = message_rows(spark, [(8, 9, t, 0, 30, "iOS")])
    rows = {r["user_id"]: r for r in etl.user_activity_daily(feed, msgs, DAY).collect()}
    assert (rows[9]["gender"], rows[9]["age"], rows[9]["os"]) == (None, 41, "iOS")
    assert rows[9]["messages_received"] == 1 and rows[9]["views"] == 3


def test_retention_golden(spark):
    d = [dt.date(2026, 2, i) for i in (1, 2, 3, 4)]
    active = {1: (0, 1, 2), 2: (0, 2), 3: (0,), 4: (1, 3)}
    rows = [(u, "view", ts(d[i]), 0, 20, "iOS") for u, days in active.items() for i in days]
    feed = feed_rows(spark, rows)
    cells = retention.cohort_retention(feed, dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc))
    got = {(r["start_date"].day, r["date"].day): r["retention_rate"] for r in cells.collect()}
    assert got == {(1, 1): 1.0, (1, 2): 0.333, (1, 3): 0.667, (2, 2): 1.0, (2, 4): 1.0}
    churn = {r["date"].day: r["max_churn"] for r in retention.max_churn_by_date(cells).collect()}
    assert churn == pytest.approx({1: 0.0, 2: 0.667, 3: 0.333, 4: 0.0})


def test_ratio_metrics_golden(spark):
    users = spark.createDataFrame([(0, 1, 1, 4), (0, 2, 2, 5), (0, 3, 0, 3), (1, 4, 3, 6), (1, 5, 1, 2)],
                                  "exp_group int, user_id long, likes long, views long")
    users = users.withColumn("ctr", F.col("likes") / F.col("views"))
    g = {r["exp_group"]: r["global_ctr"] for r in experiments.global_ctr(users).collect()}
    assert g == {0: 0.25, 1: 0.5}
    smooth = {r["user_id"]: r["smoothed_ctr"] for r in experiments.smoothed_ctr(users).collect()}
    assert smooth == pytest.approx({1: 0.25, 2: 0.325, 3: 0.15625, 4: 0.5, 5: 0.5})
    lin = {r["user_id"]: r["linearized_likes"] for r in experiments.linearized_likes(users, [(0, 1)], None).collect()}
    assert lin == pytest.approx({1: 0, 2: 0.75, 3: -0.75, 4: 1.5, 5: 0.5})
    assert sum(v for k, v in lin.items() if k <= 3) == pytest.approx(0)


def test_rounding_ties_follow_float_round(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(0.125, 2), round(0.575, 2), 2.5]


def test_alert_bands_golden(spark):
    values = [10, 12, 11, 13, 12, 11, 12, 13, 12, 40]
    base = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
    series = spark.createDataFrame([("views", base + dt.timedelta(minutes=15 * i), float(v))
                                    for i, v in enumerate(values)], "metric string, ts timestamp, value double")
    raw = anomaly.rolling_iqr_bands(series)
    smooth = anomaly.smoothed_bands(raw).orderBy("ts").collect()
    q = raw.orderBy("ts").collect()
    assert [r["q25"] for r in q[5:]] == [11, 11, 11, 12, 12]
    assert [r["q75"] for r in q[5:]] == [12, 12, 12, 13, 12]
    assert [smooth[i]["bottom"] for i in range(3, 10)] == pytest.approx([7, 7, 7, 7.25, 8.2, 8.5, 9])
    assert [smooth[i]["top"] for i in range(3, 10)] == pytest.approx([16, 16, 16, 16.25, 15.4, 15.25, 15])
    msg = anomaly.alert_messages(series).collect()
    assert len(msg) == 1 and msg[0]["deviation_pct"] == pytest.approx(233.3)
    calm = series.withColumn("value", F.when(F.col("value") == 40, 15.0).otherwise(F.col("value")))
    assert anomaly.alert_messages(calm).count() == 0


def test_fill_gaps_adds_empty_slots(spark):
    day = dt.date(2026, 2, 10)
    lo = dt.datetime(2026, 2, 10, 10, 0, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 2, 10, 11, 0, tzinfo=dt.timezone.utc)
    feed = feed_rows(spark, [(1, "view", ts(day, 1), 0, 20, "iOS"), (2, "like", ts(day, 47), 0, 20, "iOS")])
    sparse = anomaly.feed_slots(feed, lo, hi).orderBy("ts").collect()
    full = anomaly.feed_slots(feed, lo, hi, fill_gaps=True).orderBy("ts").collect()
    assert len(sparse) == 2 and len(full) == 4
    assert [(r["users"], r["views"], r["likes"]) for r in full] == [(1, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1)]
    assert full[1]["ctr"] is None


def test_campaign_comparison_without_a_campaign_cohort(spark, sf001):
    from feedpulse.operators import retention as rt
    from feedpulse.plans import retention

    cells = retention.cohort_retention(spark, sf001)
    none = rt.campaign_cohort_retention(cells, retention.AS_OF, start_date="2020-01-01")
    pooled = rt.retention_curve(cells.where(F.col("source") == "ads"), retention.AS_OF)
    got = {r["age_days"]: (r["cohort_users"], r["active_users"]) for r in none.collect()}
    assert {r["cohort"] for r in none.collect()} == {"other_ads"}
    assert got == {r["age_days"]: (r["cohort_users"], r["active_users"]) for r in pooled.collect()}


def test_new_users_sum_to_distinct_users(spark, sf001):
    from feedpulse.operators import retention as rt
    from feedpulse.plans import retention

    daily = retention.new_users_daily(spark, sf001)
    totals = {r["source"]: r["n"] for r in daily.groupBy("source").agg(F.sum("new_users").alias("n")).collect()}
    days = rt.activity_days(retention.plans.feed(spark, sf001), retention.AS_OF)
    users = {r["source"]: r["n"] for r in days.groupBy("source").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert totals == users
    assert daily.where(F.col("new_users") > F.col("active_users")).count() == 0
