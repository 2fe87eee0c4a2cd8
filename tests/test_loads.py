"""The cube table: idempotent day loads, empty days, a resumable backfill and the text export."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.operators import etl, loads
from feedpulse.session import new_run_dir
from feedpulse.sources import cube_table
from tests.conftest import spark_rows

DAY = dt.date(2026, 2, 13)


def fresh_table(spark, sf001):
    run = new_run_dir(spark, "tests")
    location = f"{run}/cube"
    plans.activity_cube(spark, sf001).select(*cube_table.DATA_COLUMNS, "event_date").write.partitionBy(
        "event_date").parquet(location)
    return run, location, f"cube_{uuid.uuid4().hex[:10]}"


def test_users_are_folded_without_another_shuffle(spark, sf001):
    """Each part is dealt by user and date on its own, so no task sorts a whole part."""
    users = etl.user_activity_daily(plans.feed(spark, sf001), plans.messages(spark, sf001), DAY)
    above, parts = users._jdf.queryExecution().executedPlan().toString().split("Union", 1)
    assert "SortAggregate" in above and "Exchange" not in above and "Exchange" in parts


def test_load_replaces_only_its_day_and_is_idempotent(spark, sf001):
    run, location, table = fresh_table(spark, sf001)
    before = plans.activity_cube(spark, sf001)
    feed, messages = plans.feed(spark, sf001), plans.messages(spark, sf001)
    once = spark_rows(loads.load_daily_cube(spark, feed, messages, DAY, location, table))
    twice = spark_rows(loads.load_daily_cube(spark, feed, messages, DAY, location, table))
    assert once == twice
    after = spark.table(table)
    assert spark_rows(after.where(F.col("event_date") != DAY).select(*before.columns)) == \
        spark_rows(before.where(F.col("event_date") != DAY))
    expected = etl.daily_cube(feed, messages, DAY).select(
        "event_date", "dimension", "dimension_value", *[F.col(c).cast("int") for c in cube_table.DATA_COLUMNS[2:]])
    assert spark_rows(after.where(F.col("event_date") == DAY).select(*before.columns)) == spark_rows(expected)


def test_day_without_events_is_emptied(spark, sf001):
    run, location, table = fresh_table(spark, sf001)
    feed, messages = plans.feed(spark, sf001), plans.messages(spark, sf001)
    out = loads.load_daily_cube(spark, feed, messages, dt.date(2025, 12, 20), location, table)
    assert out.where(F.col("event_date") == dt.date(2025, 12, 20)).count() == 0
    assert out.where(F.col("event_date") == dt.date(2025, 12, 19)).count() > 0


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_load_creates_a_missing_table(spark, sf001, prefix):
    run, table = new_run_dir(spark, "tests"), f"cube_{uuid.uuid4().hex[:10]}"
    location = f"{prefix}{run.removeprefix('file://')}/not/yet"
    feed, messages = plans.feed(spark, sf001), plans.messages(spark, sf001)
    once = spark_rows(loads.load_daily_cube(spark, feed, messages, DAY, location, table, log_dir=f"{run}/log"))
    assert once and once == spark_rows(loads.load_daily_cube(spark, feed, messages, DAY, location, table))
    assert cube_table.read_tsv(spark, f"{run}/log").count() == len(once)


def test_backfill_resumes_to_the_same_table(spark, sf001, monkeypatch):
    feed, messages = plans.feed(spark, sf001), plans.messages(spark, sf001)
    first, last = dt.date(2026, 2, 10), dt.date(2026, 2, 16)
    run_a, loc_a, table_a = fresh_table(spark, sf001)
    straight = spark_rows(loads.backfill_cube(spark, feed, messages, first, last, loc_a, f"{run_a}/state", table_a))
    run_b, loc_b, table_b = fresh_table(spark, sf001)
    state = f"{run_b}/state"
    replace, days = cube_table.replace_day, []

    def fail_on_fourth(spark, table, day, rows):
        if len(days) == 3:
            raise OSError("made up for the test")
        days.append(day)
        replace(spark, table, day, rows)

    monkeypatch.setattr(cube_table, "replace_day", fail_on_fourth)
    with pytest.raises(OSError):
        loads.backfill_cube(spark, feed, messages, first, last, loc_b, state, table_b)
    monkeypatch.undo()
    resumed = spark_rows(loads.backfill_cube(spark, feed, messages, first, last, loc_b, state, table_b))
    assert resumed == straight
    assert spark_rows(loads.backfill_cube(spark, feed, messages, first, last, loc_b, state, table_b)) == straight
    with pytest.raises(ValueError):
        loads.backfill_cube(spark, feed, messages, first, dt.date(2026, 2, 12), loc_b, state, table_b)


def partition_files(location):
    """{date folder: its data files with their times}, which change whenever a partition is written."""
    return {p.name: sorted((f.name, f.stat().st_mtime_ns) for f in p.glob("*.parquet")) for p in Path(location).glob("event_date=*")}


RUN, LAST_RUN = (dt.datetime(2026, 2, day, 23, tzinfo=dt.timezone.utc) for day in (14, 13))


def test_refresh_rewrites_only_touched_dates_and_resumes(spark, sf001, monkeypatch):
    feed, messages = plans.feed(spark, sf001), plans.messages(spark, sf001)
    run, location, table = fresh_table(spark, sf001)
    before = partition_files(location)
    straight = spark_rows(loads.refresh_cube(spark, feed, messages, RUN, LAST_RUN, "2026-01-05", location, table))
    after = partition_files(location)
    written = {name.removeprefix("event_date=") for name in after if after[name] != before.get(name)}
    known = feed.select("time", "received_at").union(messages.select("time", "received_at")).where(F.col("received_at") < RUN).toPandas()
    late = known[known["received_at"] >= LAST_RUN.replace(tzinfo=None)]["time"].dt.date
    touched = {d for d in late if dt.date(2026, 1, 5) <= d < DAY} | {DAY}
    assert written == {d.isoformat() for d in touched} and len(touched) > 1 and set(before) <= set(after)

    # The same run stopped after one date, then repeated, and repeated once more.
    run, location, table = fresh_table(spark, sf001)
    replace, done = cube_table.replace_day, []

    def fail_on_second(spark, table, day, rows):
        if done:
            raise OSError("made up for the test")
        done.append(day)
        replace(spark, table, day, rows)

    monkeypatch.setattr(cube_table, "replace_day", fail_on_second)
    with pytest.raises(OSError):
        loads.refresh_cube(spark, feed, messages, RUN, LAST_RUN, "2026-01-05", location, table)
    monkeypatch.undo()
    for _ in range(2):
        assert spark_rows(loads.refresh_cube(spark, feed, messages, RUN, LAST_RUN, "2026-01-05", location, table)) == straight


def test_refresh_without_news_loads_yesterday_alone(spark, sf001):
    run, location, table = fresh_table(spark, sf001)
    before = spark_rows(plans.activity_cube(spark, sf001))
    feed, messages = (t.limit(0) for t in (plans.feed(spark, sf001), plans.messages(spark, sf001)))
    assert spark_rows(loads.refresh_cube(spark, feed, messages, RUN, LAST_RUN, "2026-01-05", location, table)) == before


def test_tsv_export_round_trip(spark, sf001):
    from feedpulse.plans import cube
    text = cube.cube_tsv_export(spark, sf001)
    assert text.columns == ["event_date", "dimension", "dimension_value", *cube_table.DATA_COLUMNS[2:]]
    typed = cube.daily_cube(spark, sf001)
    as_text = typed.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "event_date"
                             else F.col(c).cast("string") for c in text.columns])
    assert spark_rows(text) == spark_rows(as_text)
