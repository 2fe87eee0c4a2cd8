"""Daily product metrics and the morning reports.

Feed counters: DAU (distinct users), views and likes (rows whose action is
exactly 'view' or 'like'; repeated delivery rows count each time, as the app
stores them) and CTR = likes / views. Dates are UTC dates of the event time.
Each daily table is one aggregation over a date-filtered scan: the filter
reaches Parquet, and distinct users are counted per (date, user) first, so the
busiest account collapses to one row per map task before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import (as_date, ratio, round_half_even, time_in_days, utc_date)

VIEW, LIKE = "view", "like"


def is_view():
    return F.col("action") == F.lit(VIEW)


def is_like():
    return F.col("action") == F.lit(LIKE)


def feed_kpi_day(feed: DataFrame, day) -> DataFrame:
    """One row for ``day``: day, dau, views, likes, ctr (2 places); zeros on an empty day."""
    day = as_date(day)
    rows = feed.where(time_in_days("time", day, day))
    return rows.agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
    ).select(F.lit(day).alias("day"), "dau", "views", "likes",
             round_half_even(ratio("likes", "views"), 2).alias("ctr"))


def kpi_of_day(daily: DataFrame, day) -> DataFrame:
    """The row of ``feed_kpi_day`` from the daily series; zeros if ``day`` is not in it."""
    row = daily.where(F.col("date") == F.lit(as_date(day))).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("dau", "views", "likes")])
    return row.select(F.lit(as_date(day)).alias("day"), "*", round_half_even(ratio("likes", "views"), 2).alias("ctr"))


def feed_kpi_daily(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per date from ``as_of - days`` to ``as_of - 1``: date, dau, views, likes, ctr (4 places)."""
    end = as_date(as_of) - dt.timedelta(days=1)
    start = end - dt.timedelta(days=days - 1)
    per_user = (feed.where(time_in_days("time", start, end))
                    .groupBy(utc_date("time").alias("date"), "user_id")
                    .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))
    daily = per_user.groupBy("date").agg(
        F.count("*").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    return daily.select("date", "dau", "views", "likes",
                        round_half_even(ratio("likes", "views"), 4).alias("ctr"))


def report_range(as_of, lookback_days: int = 30) -> tuple[dt.date, dt.date]:
    """From the first of ``as_of``'s month minus ``lookback_days`` to the day before ``as_of``."""
    as_of = as_date(as_of)
    return as_of.replace(day=1) - dt.timedelta(days=lookback_days), as_of - dt.timedelta(days=1)


def _source_flags(per_user_cols=()):
    return [F.max(F.col("source") == F.lit("organic")).alias("is_organic"),
            F.max(F.col("source") == F.lit("ads")).alias("is_ads"), *per_user_cols]


def dau_by_source(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per (service, date): distinct organic and ads users of the feed and of the messenger (senders).

    Both services go through one aggregation over the union of the two scans.
    """
    def rows(df, service):
        return (df.where(time_in_days("time", start, end))
                  .select(F.lit(service).alias("service"), utc_date("time").alias("date"),
                          "user_id", "source"))
    per_user = (rows(feed, "feed").unionByName(rows(messages, "messenger"))
                .groupBy("service", "date", "user_id").agg(*_source_flags()))
    return per_user.groupBy("service", "date").agg(
        F.count_if("is_organic").alias("organic_users"), F.count_if("is_ads").alias("ads_users"))


def app_feed_daily(feed: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Per date in the report range: dau, posts, views, likes, ctr (4 places), organic and ads users."""
    return feed_daily_table(feed, *report_range(as_of, lookback_days))


def feed_daily_table(feed: DataFrame, start, end) -> DataFrame:
    """The app report's feed table for an inclusive date range.

    Users and posts are counted in one pass: grouping sets over (date, user)
    and (date, post) share the scan and the shuffle, then a second, tiny
    aggregation folds them per date.
    """
    rows = feed.where(time_in_days("time", start, end)).select(
        utc_date("time").alias("date"), "user_id", "post_id", "action", "source")
    parts = rows.groupingSets([["date", "user_id"], ["date", "post_id"]], "date", "user_id", "post_id").agg(
        F.grouping_id().alias("gid"),
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
        *_source_flags())
    user_part = F.col("gid") == 1   # post_id rolled up
    post_part = (F.col("gid") == 2) & F.col("post_id").isNotNull()
    daily = parts.groupBy("date").agg(
        F.count_if(user_part).alias("dau"),
        F.count_if(post_part).alias("posts"),
        F.sum(F.when(user_part, F.col("views"))).alias("views"),
        F.sum(F.when(user_part, F.col("likes"))).alias("likes"),
        F.count_if(user_part & F.col("is_organic")).alias("organic_users"),
        F.count_if(user_part & F.col("is_ads")).alias("ads_users"))
    return daily.select("date", "dau", "posts", "views", "likes",
                        round_half_even(ratio("likes", "views"), 4).alias("ctr"),
                        "organic_users", "ads_users")


def app_messenger_daily(messages: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Per date in the report range: senders, messages_sent (non-NULL receiver), organic and ads senders."""
    return messenger_daily_table(messages, *report_range(as_of, lookback_days))


def messenger_daily_table(messages: DataFrame, start, end) -> DataFrame:
    per_user = (messages.where(time_in_days("time", start, end))
                .groupBy(utc_date("time").alias("date"), "user_id")
                .agg(*_source_flags([F.count("receiver_id").alias("sent")])))
    return per_user.groupBy("date").agg(
        F.count("*").alias("senders"), F.sum("sent").alias("messages_sent"),
        F.count_if("is_organic").alias("organic_users"), F.count_if("is_ads").alias("ads_users"))


def last_n_days(daily: DataFrame, n: int = 7, date_col: str = "date") -> DataFrame:
    """The ``n`` latest dates of a daily table (all rows if it has fewer); a top-n, not a sample."""
    return daily.orderBy(F.col(date_col).desc()).limit(n)


def metric_series(daily: DataFrame, metrics: Sequence[str], date_col: str = "date") -> DataFrame:
    """Long (date, metric, value) table, each series labelled by its own column name."""
    return daily.select(date_col, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        [date_col], list(metrics), "metric", "value").select(
        F.col(date_col).alias("date"), "metric", "value")


def day_over_day_change(series: DataFrame) -> DataFrame:
    """For a long (metric, date, value) table: previous_value (the date exactly one day
    earlier) and change_pct = round(value * 100 / previous - 100, 2), NULL without a base."""
    w = Window.partitionBy("metric").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_val = F.lag("value").over(w)
    with_prev = series.select(
        "metric", "date", "value",
        F.when(prev_date == F.date_sub(F.col("date"), 1), prev_val).alias("previous_value"))
    change = F.try_divide(F.col("value") * 100.0, F.col("previous_value")) - 100.0
    return with_prev.withColumn("change_pct", round_half_even(change, 2))


def report_change_series(feed_daily: DataFrame, messenger_daily: DataFrame) -> DataFrame:
    """The five series the app report compares day over day."""
    feed_long = metric_series(feed_daily, ["views", "likes", "posts", "ctr"])
    msg_long = metric_series(messenger_daily, ["messages_sent"])
    return feed_long.unionByName(msg_long).select("metric", "date", "value")


def thousands(c) -> F.Column:
    """An integer with comma thousands separators (12,345)."""
    return F.format_number(F.col(c).cast("long"), 0) if isinstance(c, str) else F.format_number(c.cast("long"), 0)


def feed_report(kpi_day: DataFrame) -> DataFrame:
    """The feed KPI row as a dated five-line message."""
    ctr_text = F.when(F.col("ctr").isNull(), "n/a").otherwise(F.format_string("%.2f", F.col("ctr")))
    message = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.date_format("day", "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), thousands("dau")),
        F.concat(F.lit("Views: "), thousands("views")),
        F.concat(F.lit("Likes: "), thousands("likes")),
        F.concat(F.lit("CTR: "), ctr_text))
    return kpi_day.select(F.col("day").alias("report_date"), "dau", "views", "likes", "ctr",
                          message.alias("message"))


def app_report(feed_daily: DataFrame, messenger_daily: DataFrame, as_of) -> DataFrame:
    """One message row: latest feed and messenger users and five day-over-day changes.

    Reads the daily tables of the app report. Every metric has a value on the latest
    and the previous date, so the row exists even on a day without events.
    """
    latest = as_date(as_of) - dt.timedelta(days=1)
    previous = latest - dt.timedelta(days=1)
    users, changes = {"dau": "feed_users", "senders": "messenger_users"}, ["views", "likes", "posts", "ctr", "messages_sent"]
    # A day without events counts as zero views, likes, posts and messages; its CTR stays unknown.
    days = feed_daily.sparkSession.createDataFrame(
        [(m, d) for m in (*users, *changes) for d in (previous, latest)], "metric string, date date")
    counted = F.when(F.col("metric") != "ctr", F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    found = (metric_series(feed_daily, ["dau", "views", "likes", "posts", "ctr"])
             .unionByName(metric_series(messenger_daily, ["senders", "messages_sent"]))
             .where(F.col("date").isin(previous, latest)))
    series = day_over_day_change(days.join(found, ["metric", "date"], "left").withColumn("value", counted))
    row = series.where(F.col("date") == F.lit(latest)).groupBy("date").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(name) for m, name in users.items()],
        *[F.max(F.when(F.col("metric") == m, F.col("change_pct"))).alias(m) for m in changes])

    def pct(c):
        return F.when(F.col(c).isNull(), "n/a").otherwise(F.format_string("%.2f%%", F.col(c)))

    message = F.concat_ws(
        "\n",
        F.concat(F.lit("App report for "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("Feed users: "), thousands("feed_users")),
        F.concat(F.lit("Messenger users: "), thousands("messenger_users")),
        F.concat(F.lit("Views: "), pct("views")),
        F.concat(F.lit("Likes: "), pct("likes")),
        F.concat(F.lit("Posts: "), pct("posts")),
        F.concat(F.lit("CTR: "), pct("ctr")),
        F.concat(F.lit("Messages: "), pct("messages_sent")))
    return row.select(
        F.col("date").alias("report_date"),
        F.col("feed_users").cast("long").alias("feed_users"),
        F.col("messenger_users").cast("long").alias("messenger_users"),
        F.col("views").alias("views_change"), F.col("likes").alias("likes_change"),
        F.col("posts").alias("posts_change"), F.col("ctr").alias("ctr_change"),
        F.col("messages_sent").alias("messages_change"), message.alias("message"))
