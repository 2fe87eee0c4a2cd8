"""Alert jobs: the 15-minute check run at 2026-02-10 14:30 UTC, and whole-history backtests.

The check's window runs from 2026-02-09 00:00 to the start of the open slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse import plans
from feedpulse.operators import anomaly

AS_OF = dt.datetime(2026, 2, 10, 14, 30, tzinfo=dt.timezone.utc)
HISTORY = (dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc))
A, N = 4.0, 5
DAY_AGO_THRESHOLD = 0.3


def feed_metrics_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed users, views, likes and CTR per slot since the start of yesterday."""
    return anomaly.feed_metrics_15m(plans.feed(spark, tables_dir), AS_OF)


def messenger_metrics_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messenger senders and messages per slot since the start of yesterday."""
    return anomaly.messenger_metrics_15m(plans.messages(spark, tables_dir), AS_OF)


def _series(spark, tables_dir) -> DataFrame:
    return anomaly.metric_long(feed_metrics_15m(spark, tables_dir), messenger_metrics_15m(spark, tables_dir))


def _history(spark, tables_dir, fill_gaps: bool = False) -> DataFrame:
    lo, hi = HISTORY
    return anomaly.metric_long(anomaly.feed_slots(plans.feed(spark, tables_dir), lo, hi, fill_gaps=fill_gaps),
                               anomaly.messenger_slots(plans.messages(spark, tables_dir), lo, hi, fill_gaps=fill_gaps))


def rolling_iqr_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interquartile bands of the five previous slots, per metric."""
    return anomaly.rolling_iqr_bands(_series(spark, tables_dir), A, N).select(
        "metric", "ts", "value", "q25", "q75", "top", "bottom")


def smoothed_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands smoothed with a centred five-slot mean, as drawn on the alert charts."""
    return anomaly.smoothed_bands(anomaly.rolling_iqr_bands(_series(spark, tables_dir), A, N))


def latest_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric, whether the latest closed slot lies outside its band."""
    return anomaly.latest_anomalies(_series(spark, tables_dir), A, N)


def metric_alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert messages of the check; the run also saves its chart series, ``smoothed_bands``."""
    run = plans.RunTables(spark, "metric_alert_run")
    series = run.save("series", _series(spark, tables_dir))
    run.save("smoothed_bands", anomaly.smoothed_bands(anomaly.rolling_iqr_bands(series, A, N)))
    return anomaly.alert_messages(series, A, N)


def anomaly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past slot of the six metrics, judged as when it was the latest."""
    return anomaly.judged_series(_history(spark, tables_dir), A, N).select(
        "metric", "ts", "value", "top", "bottom", "is_alert")


def day_ago_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot against the same slot a day earlier."""
    return anomaly.day_ago_deviation(_history(spark, tables_dir), DAY_AGO_THRESHOLD)


def seasonal_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarter hour of the six metrics against the same time in earlier weeks, for drops too slow for the bands."""
    series = plans.RunTables(spark, "seasonal_drop_alerts").save("series", _history(spark, tables_dir, fill_gaps=True))
    return anomaly.seasonal_drops(series)
