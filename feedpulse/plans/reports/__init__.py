"""Daily report jobs: feed KPIs, the app report tables and their messages.

Report parameters are those of the morning run on 2026-02-14 (``as_of``),
which reports on 2026-02-13.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.operators import metrics

AS_OF = dt.date(2026, 2, 14)
DAY = dt.date(2026, 2, 13)


def feed_kpi_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's DAU, views, likes and CTR in one row."""
    return metrics.feed_kpi_day(plans.feed(spark, tables_dir), DAY)


def feed_kpi_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU, views, likes and CTR for each of the seven days before the report date."""
    return metrics.feed_kpi_daily(plans.feed(spark, tables_dir), AS_OF)


def dau_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily organic and ads users of the feed and of the messenger over the report range."""
    start, end = metrics.report_range(AS_OF)
    return metrics.dau_by_source(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), start, end)


def app_feed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app report's daily feed table."""
    return metrics.app_feed_daily(plans.feed(spark, tables_dir), AS_OF)


def app_messenger_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app report's daily messenger table."""
    return metrics.app_messenger_daily(plans.messages(spark, tables_dir), AS_OF)


def feed_kpi_last_7_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven latest dates of the daily feed table, for the weekly charts."""
    return metrics.last_n_days(app_feed_daily(spark, tables_dir), 7)


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of views, likes, posts, CTR and messages sent."""
    series = metrics.report_change_series(app_feed_daily(spark, tables_dir),
                                          app_messenger_daily(spark, tables_dir))
    return metrics.day_over_day_change(series).where(F.col("value").isNotNull())


def _chart_series(feed_daily: DataFrame, messenger_daily: DataFrame) -> DataFrame:
    return (metrics.metric_series(metrics.last_n_days(feed_daily, 7), ["dau", "views", "likes", "ctr", "posts"])
            .unionByName(metrics.metric_series(metrics.last_n_days(messenger_daily, 7), ["senders", "messages_sent"])))


def report_metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (date, metric, value) table behind the report charts."""
    return _chart_series(app_feed_daily(spark, tables_dir), app_messenger_daily(spark, tables_dir))


def feed_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The morning feed message row; the run also saves the seven-day series of its charts, ``feed_kpi_daily``."""
    series = plans.RunTables(spark, "feed_kpi_report").save("feed_kpi_daily", feed_kpi_daily(spark, tables_dir))
    return metrics.feed_report(metrics.kpi_of_day(series, DAY))


def feed_report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day DAU, views, likes and CTR series drawn under the feed report."""
    return metrics.metric_series(feed_kpi_daily(spark, tables_dir), ["dau", "views", "likes", "ctr"])


def app_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The morning app message row; the run also saves its daily tables and chart series, ``report_metric_series``."""
    run = plans.RunTables(spark, "app_activity_report")
    feed_daily = run.save("app_feed_daily", app_feed_daily(spark, tables_dir))
    messenger_daily = run.save("app_messenger_daily", app_messenger_daily(spark, tables_dir))
    run.save("report_metric_series", _chart_series(feed_daily, messenger_daily))
    return metrics.app_report(feed_daily, messenger_daily, AS_OF)
