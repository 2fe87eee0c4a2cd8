"""Visits across both services, and the attributes each user had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import time_in_days, utc_date

#: A visit ends when its user does nothing for longer than 30 minutes; exactly 30 still belong to it.
PAUSE = "30 minutes 1 microsecond"

ATTRIBUTES = {"gender": "int", "age": "int", "country": "string", "city": "string", "os": "string", "source": "string"}


def service_visits_daily(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per date and path: visits, users, actions and the median minutes from first to last action.

    ``path`` tells which services a visit used and which came first. A visit counts for
    the date it starts on. Messages belong to their senders.
    """
    rows = feed.select("user_id", "time", F.col("time").alias("feed"), F.lit(None).cast("timestamp").alias("messenger")).unionByName(
        messages.select("user_id", "time", F.lit(None).cast("timestamp").alias("feed"), F.col("time").alias("messenger")))
    visits = rows.where(time_in_days("time", start, end)).groupBy("user_id", F.session_window("time", PAUSE)).agg(
        F.count("*").alias("actions"), F.min("time").alias("first"), F.max("time").alias("last"),
        F.min("feed").alias("feed"), F.min("messenger").alias("messenger"))
    path = (F.when(F.col("messenger").isNull(), "feed").when(F.col("feed").isNull(), "messenger")
            .when(F.col("feed") <= F.col("messenger"), "feed_first").otherwise("messenger_first"))
    minutes = (F.unix_micros("last") - F.unix_micros("first")) / 60_000_000
    return visits.groupBy(utc_date("first").alias("date"), path.alias("path")).agg(
        F.count("*").alias("visits"), F.count_distinct("user_id").alias("users"), F.sum("actions").alias("actions"),
        F.median(minutes).alias("median_minutes"))


def user_profile_history(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per user and version of their attributes: the dates from ``valid_from`` to ``valid_to`` (null: still valid).

    A date's value is the latest known one of that date, the smallest if several are as
    late. Dates without one keep the value before, and the first known value also holds
    for the dates before it. Null and age 0 are unknown.
    """
    columns = ["user_id", "time", *ATTRIBUTES]
    rows = feed.select(columns).unionByName(messages.select(columns)).where(time_in_days("time", start, end))

    def latest(name: str, kind: str):
        value = F.col(name).cast(kind)
        known = value.isNotNull() & (value != 0) if name == "age" else value.isNotNull()
        return F.min(F.when(known, F.struct((-F.unix_micros("time")).alias("age"), value.alias("value")))).getField("value").alias(name)

    days = rows.groupBy("user_id", utc_date("time").alias("date")).agg(*(latest(*a) for a in ATTRIBUTES.items()))
    by_date = Window.partitionBy("user_id").orderBy("date")
    past, future = by_date.rowsBetween(Window.unboundedPreceding, 0), by_date.rowsBetween(0, Window.unboundedFollowing)
    held = days.select("user_id", "date", F.struct(*(
        F.coalesce(F.last(a, ignorenulls=True).over(past), F.first(a, ignorenulls=True).over(future)).alias(a) for a in ATTRIBUTES)).alias("held"))
    versions = held.withColumn("before", F.lag("held").over(by_date)).where(~F.col("held").eqNullSafe(F.col("before")))
    return versions.select("user_id", F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(by_date), 1).alias("valid_to"), "held.*")
