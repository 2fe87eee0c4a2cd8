"""Dashboard jobs over the whole span 2026-01-05..2026-02-15 and the intraday view at 2026-02-10 14:30."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse import plans
from feedpulse.operators import visits

START, END = dt.date(2026, 1, 5), dt.date(2026, 2, 15)
AS_OF = dt.datetime(2026, 2, 10, 14, 30, tzinfo=dt.timezone.utc)
DROP_DAY = dt.date(2026, 2, 3)


def service_visits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and order of services, visits that use the feed, the messenger or both."""
    return visits.service_visits_daily(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), START, END)


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, each version of their attributes and the dates it held."""
    return visits.user_profile_history(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), START, END)
