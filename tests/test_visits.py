"""Visits and profile versions on small made-up rows with ties, pauses and unknown values."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import visits

COLUMNS = "user_id long, time timestamp, gender int, age int, country string, city string, os string, source string"
START, END = dt.date(2026, 1, 5), dt.date(2026, 1, 9)


def at(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute, second, tzinfo=dt.timezone.utc)


def table(spark, rows):
    return spark.createDataFrame([(u, t, *(who or (1, 30, "A", "a", "iOS", "ads"))) for u, t, who in rows], COLUMNS)


def test_a_pause_of_just_30_minutes_continues_a_visit(spark):
    feed = table(spark, [(1, at(5, 23, 40), None), (1, at(5, 23, 40), None), (2, at(6, 8), None), (2, at(6, 8, 30, 1), None)])
    messages = table(spark, [(1, at(6, 0, 10), None), (2, at(6, 8), None), (3, at(6, 9), None)])
    found = {(r.date.day, r.path): tuple(r)[2:] for r in visits.service_visits_daily(feed, messages, START, END).collect()}
    assert found == {(5, "feed_first"): (1, 1, 3, 30.0), (6, "feed_first"): (1, 1, 2, 0.0),
                     (6, "feed"): (1, 1, 1, 0.0), (6, "messenger"): (1, 1, 1, 0.0)}


def test_profiles_keep_known_values_and_take_the_smallest_of_equally_late_ones(spark):
    feed = table(spark, [
        (1, at(5, 8), (0, 0, "A", None, "iOS", "ads")),
        (1, at(6, 8), (0, 30, "A", "b", "iOS", "ads")), (1, at(6, 8), (0, 9, "A", "B", "iOS", "ads")),
        (1, at(8, 8), (None, 0, None, None, "Android", None))])
    found = visits.user_profile_history(feed, table(spark, []), START, END).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [
        (1, dt.date(2026, 1, 5), dt.date(2026, 1, 7), 0, 9, "A", "B", "iOS", "ads"),
        (1, dt.date(2026, 1, 8), None, 0, 9, "A", "B", "Android", "ads")]
