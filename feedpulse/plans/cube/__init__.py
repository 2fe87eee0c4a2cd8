"""Daily ETL jobs over 2026-02-13: per-user tables, one slice and the cube in both modes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse import plans
from feedpulse.operators import etl

DAY = dt.date(2026, 2, 13)


def user_feed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and profile, views and likes of the day."""
    return etl.user_feed_daily(plans.feed(spark, tables_dir), DAY)


def user_messages_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and profile, messages sent and distinct receivers of the day."""
    return etl.user_messages_sent(plans.messages(spark, tables_dir), DAY)


def user_messages_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver, messages received and distinct senders of the day."""
    return etl.user_messages_received(plans.messages(spark, tables_dir), DAY)


def user_message_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, sent and received counters side by side."""
    return etl.user_message_daily(plans.messages(spark, tables_dir), DAY)


def user_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, all six counters and a single profile."""
    return etl.user_activity_daily(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), DAY)


def cube_dimension_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age slice of the day's cube."""
    return etl.dimension_slice(user_activity_daily(spark, tables_dir), "age")


def daily_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's cube, every active user counted once."""
    return etl.daily_cube(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), DAY)


def daily_cube_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's cube as it was counted historically."""
    return etl.daily_cube(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), DAY,
                          mode="reference")


def cube_tsv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's cube written as tab-separated text with a header, read back as text.

    The files go to a fresh folder of this run under the session's checkpoint root.
    """
    from feedpulse.session import new_run_dir
    from feedpulse.sources import cube_table

    folder = f"{new_run_dir(spark, 'cube_tsv_export')}/tsv"
    cube_table.export_tsv(daily_cube(spark, tables_dir), folder)
    return cube_table.read_tsv(spark, folder)
