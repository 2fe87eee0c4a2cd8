"""Daily cube loads: one day, the days that late events reach, a restartable range of days, and the text export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, as_instant, dates_between, time_in_days, utc_date
from feedpulse.operators import etl
from feedpulse.session import new_run_dir
from feedpulse.sources import cube_table
from feedpulse.sources.hadoop_fs import FileSystem


def load_daily_cube(spark: SparkSession, feed: DataFrame, messages: DataFrame, day, location: str,
                    table: str = "activity_cube", log_dir: str | None = None) -> DataFrame:
    """Roll ``day`` up (complete mode) and replace that day in the cube table at ``location``.

    The table is created if absent. With ``log_dir`` the day's rows are also
    written there as tab-separated text, as the daily job logs them. Returns
    the whole table after the load.
    """
    cube_table.ensure_cube_table(spark, location, table)
    cube = etl.daily_cube(feed, messages, day).drop("event_date")
    cube_table.replace_day(spark, table, day, cube)
    if log_dir is not None:
        loaded = cube_table.read_cube_table(spark, table).where(F.col("event_date") == F.lit(as_date(day)))
        cube_table.export_tsv(loaded, log_dir)
    return cube_table.read_cube_table(spark, table)


def backfill_cube(spark: SparkSession, feed: DataFrame, messages: DataFrame, first, last, location: str,
                  state_dir: str, table: str = "activity_cube") -> DataFrame:
    """Rebuild the cube for every date in ``[first, last]``, one partition per date.

    All dates are rolled up in one distributed job and staged as Parquet
    under ``state_dir``; each date's partition is then replaced from its
    staged rows and marked done. Started again with the same ``state_dir``
    after a stop, the run reuses the finished staging and skips dates already
    marked; each replacement is idempotent, so the table ends as after one
    uninterrupted run. Dates without events end with no rows.
    A state folder belongs to one range; reusing it for another is an error.
    """
    first, last = as_date(first), as_date(last)
    fs = FileSystem(spark, state_dir)
    span = f"{first.isoformat()}..{last.isoformat()}"
    if fs.exists("range"):
        if fs.read_text("range").strip() != span:
            raise ValueError(f"state {state_dir} belongs to the backfill {fs.read_text('range').strip()}")
    else:
        fs.write_text("range", span)
    cube_table.ensure_cube_table(spark, location, table)
    staged = fs.read_text("staging").strip() if fs.exists("staging.done") else None
    if staged is None:
        staged = f"{state_dir.rstrip('/')}/staging-{fs.fresh_name()}"
        etl.daily_cube(feed, messages, first, end=last).write.partitionBy("event_date").parquet(staged)
        fs.write_text("staging", staged)
        fs.write_text("staging.done", "")
    rows = spark.read.schema("dimension string, dimension_value string, views long, likes long, "
                             "messages_received long, messages_sent long, users_received long, "
                             "users_sent long, event_date date").parquet(staged)
    for day in dates_between(first, last):
        marker = f"done/{day.isoformat()}"
        if fs.exists(marker):
            continue
        cube_table.replace_day(spark, table, day, rows.where(F.col("event_date") == F.lit(day)).drop("event_date"))
        fs.write_text(marker, "")
    return cube_table.read_cube_table(spark, table)


def touched_dates(feed: DataFrame, messages: DataFrame, last_run, first, last) -> list[dt.date]:
    """UTC dates of ``[first, last]`` with an event received at or after ``last_run``, in order.

    At most one date for each day of the range reaches the Spark driver.
    """
    late = (F.col("received_at") >= F.lit(as_instant(last_run))) & time_in_days("time", first, last)
    dates = [events.where(late).select(utc_date("time").alias("date")).distinct() for events in (feed, messages)]
    return sorted(row["date"] for row in dates[0].union(dates[1]).distinct().collect())


def refresh_cube(spark: SparkSession, feed: DataFrame, messages: DataFrame, run, last_run, first, location: str,
                 table: str = "activity_cube") -> DataFrame:
    """The daily run at ``run``: load the day before it, and again every earlier date with news since ``last_run``.

    Events often reach the server hours or days after they happened, so a date's first
    load misses some. Only events received before ``run`` count, and each touched date
    from ``first`` on is rolled up from all of its events, not only the new ones. The
    touched dates are computed in one job, staged, and replaced one partition at a time;
    no other partition is written. The dates and their rows follow from the arguments
    alone, so a run that stopped half-way is simply run again. Returns the whole table.
    """
    first, yesterday = as_date(first), as_date(as_instant(run)) - dt.timedelta(days=1)
    known = F.col("received_at") < F.lit(as_instant(run))
    feed, messages = feed.where(known), messages.where(known)
    dates = sorted({*touched_dates(feed, messages, last_run, first, yesterday), yesterday})
    of_dates = utc_date("time").isin(dates)
    cube_table.ensure_cube_table(spark, location, table)
    staged = f"{new_run_dir(spark, 'cube-refresh')}/cube"
    etl.daily_cube(feed.where(of_dates), messages.where(of_dates), dates[0], end=dates[-1]).write.parquet(staged)
    rows = spark.read.parquet(staged)
    for day in dates:
        cube_table.replace_day(spark, table, day, rows.where(F.col("event_date") == F.lit(day)).drop("event_date"))
    return cube_table.read_cube_table(spark, table)
