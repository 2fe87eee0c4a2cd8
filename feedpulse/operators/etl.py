"""The daily activity cube: per-user counters rolled up by gender, age and OS.

Per user and day the cube counts feed views and likes, messages sent and
received, and distinct receivers and senders. Two modes exist:

* ``complete`` -- every user active that day (viewer, sender or receiver) is
  counted once, under a single profile: the attributes of their latest own
  event of the day.
* ``reference`` -- the historical counts, kept for comparison with
  past loads: received messages are grouped by the *sender's* profile and
  matched to the receiver on user id alone (so feed and sent counters repeat
  once per such group), and only users who both viewed and sent survive.

All per-user tables are aggregations keyed by ``user_id``; their joins reuse
that hash partitioning, so the cube costs one shuffle per input plus a tiny
final one. The heaviest accounts collapse in map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_text, time_in_days, utc_date
from feedpulse.operators.metrics import is_like, is_view
from feedpulse.schemas import CUBE_COUNTERS, PROFILE

DIMENSIONS = ("gender", "age", "os")


def _in_days(df: DataFrame, start, end) -> DataFrame:
    """Rows of the inclusive UTC date range, with their ``event_date``."""
    return df.where(time_in_days("time", start, end)).withColumn("event_date", utc_date("time"))


def user_feed_daily(feed: DataFrame, day, end=None) -> DataFrame:
    """Views and likes per (user, date, profile); a NULL attribute is its own group."""
    return (_in_days(feed, day, end or day)
            .groupBy("user_id", "event_date", *PROFILE)
            .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))


def user_messages_sent(messages: DataFrame, day, end=None) -> DataFrame:
    """Messages sent (non-NULL receiver) and distinct receivers per (sender, date, profile)."""
    return (_in_days(messages, day, end or day)
            .groupBy("user_id", "event_date", *PROFILE)
            .agg(F.count("receiver_id").alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent")))


def user_messages_received(messages: DataFrame, day, end=None) -> DataFrame:
    """Messages received and distinct senders per (receiver, date); a message to oneself counts."""
    return (_in_days(messages, day, end or day).where(F.col("receiver_id").isNotNull())
            .groupBy(F.col("receiver_id").alias("user_id"), "event_date")
            .agg(F.count("*").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def _profile_rows(df: DataFrame, start, end, counters=()) -> DataFrame:
    """Per (user, date, gender, age, os): the latest event time of that profile, plus ``counters``.

    Only fixed-width aggregation buffers, so Spark keeps hash aggregation
    with map-side combining on the raw rows.
    """
    return (_in_days(df, start, end).groupBy("user_id", "event_date", *PROFILE)
            .agg(F.max(F.unix_micros("time")).alias("last_micros"), *counters))


def _sent_per_user(messages: DataFrame, start, end) -> DataFrame:
    return (_in_days(messages, start, end).groupBy("user_id", "event_date")
            .agg(F.count("receiver_id").alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent")))


def _sent_with_profile(messages: DataFrame, start, end) -> DataFrame:
    """Per (user, date): messages sent, distinct receivers and the latest profile, from one scan.

    Rows first meet by profile and receiver, with fixed-width buffers only.
    """
    to_each = _in_days(messages, start, end).groupBy("user_id", "event_date", *PROFILE, "receiver_id").agg(
        F.count("receiver_id").alias("sent"), F.max(F.unix_micros("time")).alias("last_micros"))
    return to_each.groupBy("user_id", "event_date").agg(
        F.sum("sent").alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent"),
        F.min(F.struct((-F.col("last_micros")).alias("neg_time"), *PROFILE)).alias("profile"))


def user_message_daily(messages: DataFrame, day, end=None) -> DataFrame:
    """Sent and received counters side by side per (user, date); a missing side is 0."""
    end = end or day
    sent = _sent_per_user(messages, day, end)
    both = sent.join(user_messages_received(messages, day, end), ["user_id", "event_date"], "full")
    return both.select("user_id", "event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                       ("messages_sent", "users_sent", "messages_received", "users_received")])


def user_activity_daily(feed: DataFrame, messages: DataFrame, day, end=None) -> DataFrame:
    """One row per (user, date) with a feed row, a sent or a received message.

    gender, age and os come from the user's latest own row of the day (feed,
    or message as sender); users who only received messages get NULLs.

    The parts (feed counters, sent and received messages, the first two with
    profiles) are each aggregated with map-side combining and dealt by (user_id,
    event_date), so that stacking them keeps a user's rows together and one
    aggregation folds them without another shuffle. A task so holds its share of
    every part, never a whole part at once.
    """
    end = end or day
    keys = ["user_id", "event_date"]
    parts = ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]

    def stacked(df: DataFrame, present: list[str], profile: Column) -> DataFrame:
        return df.select(*keys, *[F.col(c) if c in present else F.lit(None).cast("long").alias(c) for c in parts],
                         profile.alias("profile")).repartition(*keys)

    feed_profiles = _profile_rows(feed, day, end, [F.count_if(is_view()).alias("views"),
                                                   F.count_if(is_like()).alias("likes")])
    rows = (stacked(feed_profiles, ["views", "likes"], F.struct((-F.col("last_micros")).alias("neg_time"), *PROFILE))
            .unionByName(stacked(_sent_with_profile(messages, day, end), ["messages_sent", "users_sent"], F.col("profile")))
            .unionByName(stacked(user_messages_received(messages, day, end), ["messages_received", "users_received"],
                                 F.lit(None).cast("struct<neg_time:bigint,gender:int,age:int,os:string>"))))
    users = rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in parts],
                                    F.min("profile").alias("profile"))
    return users.select(*keys, F.col("profile.gender").alias("gender"), F.col("profile.age").alias("age"),
                        F.col("profile.os").alias("os"), *CUBE_COUNTERS)


def _roll_up(per_user: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Sum the six counters per value of each dimension, stacked as (dimension, dimension_value).

    One grouping-sets aggregation; ``grouping_id`` tells the sets apart, so a
    real NULL attribute ('unknown') is never confused with a rolled-up one.
    """
    dims = list(dimensions)
    sets = [["event_date", d] for d in dims]
    agg = per_user.groupingSets(sets, "event_date", *dims).agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(c).cast("long").alias(c) for c in CUBE_COUNTERS])
    n = len(dims)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, as_text(d)).otherwise(value)
    return agg.select("event_date", dimension.alias("dimension"), value.alias("dimension_value"),
                      *CUBE_COUNTERS)




def dimension_slice(per_user: DataFrame, dimension: str) -> DataFrame:
    """One dimension of the cube: counters summed per value of ``dimension``."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}")
    agg = per_user.groupBy("event_date", as_text(dimension).alias("dimension_value")).agg(
        *[F.sum(c).cast("long").alias(c) for c in CUBE_COUNTERS])
    return agg.select("event_date", F.lit(dimension).alias("dimension"), "dimension_value", *CUBE_COUNTERS)


def daily_cube(feed: DataFrame, messages: DataFrame, day, mode: str = "complete", end=None) -> DataFrame:
    """The cube of ``day`` (or of every date up to ``end``): counters per gender, age and OS value."""
    if mode == "complete":
        return _roll_up(user_activity_daily(feed, messages, day, end))
    if mode == "reference":
        return _roll_up(reference_user_rows(feed, messages, day, end))
    raise ValueError("mode must be 'complete' or 'reference'")


def reference_user_rows(feed: DataFrame, messages: DataFrame, day, end=None) -> DataFrame:
    """Per-user rows as they were built historically (see the module notes).

    Sent rows per (sender, profile) meet received rows per (receiver, sender's
    profile) on user id alone; unmatched senders keep zeros. Only rows equal to
    a feed row on (user, gender, age, os) survive, NULLs never matching.
    """
    end = end or day
    sent = user_messages_sent(messages, day, end)
    received = (_in_days(messages, day, end).where(F.col("receiver_id").isNotNull())
                .groupBy(F.col("receiver_id").alias("user_id"), "event_date", *[F.col(c).alias(f"r_{c}") for c in PROFILE])
                .agg(F.count("*").alias("messages_received"),
                     F.count_distinct("user_id").alias("users_received"))
                .drop(*[f"r_{c}" for c in PROFILE]))
    matched = sent.join(received, ["user_id", "event_date"], "left")
    rows = user_feed_daily(feed, day, end).join(matched, ["user_id", "event_date", *PROFILE], "inner")
    counters = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CUBE_COUNTERS]
    return rows.select("user_id", "event_date", *PROFILE, *counters)
