"""Scan jobs: the event tables of the A/B week 2026-01-19..25 under their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse import plans
from feedpulse.sources import events

START, END = dt.date(2026, 1, 19), dt.date(2026, 1, 25)


def feed_actions_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row of the range, all twelve columns unchanged."""
    return events.scan_feed_actions(spark, plans.table_path(tables_dir, "feed_actions"), START, END)


def message_actions_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every messenger row of the range, all eleven columns unchanged."""
    return events.scan_message_actions(spark, plans.table_path(tables_dir, "message_actions"), START, END)
