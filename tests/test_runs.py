"""What a job leaves beside its result, reports on days without events, and how often jobs read their tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedpulse import plans
from feedpulse.operators import metrics
from feedpulse.plans import alerts, experiments, reports, retention
from feedpulse.session import checkpoint_root
from tests.conftest import spark_rows

SAVED = [
    (reports, "feed_kpi_report", ["feed_kpi_daily"]),
    (reports, "app_activity_report", ["report_metric_series"]),
    (alerts, "metric_alert_run", ["smoothed_bands"]),
    (retention, "retention_source_study", ["cohort_retention", "max_churn_by_date", "retention_matrix"]),
    (experiments, "ab_ctr_study", ["bucket_ctr_tests", "bootstrap_ctr_difference"]),
]


@pytest.mark.parametrize("package,job,tables", SAVED, ids=[job for _, job, _ in SAVED])
def test_saved_tables_equal_their_own_jobs(spark, sf001, package, job, tables):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/{job}"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    getattr(package, job)(spark, sf001)
    (run,) = set(os.listdir(folder)) - before
    for name in tables:
        assert spark_rows(spark.read.parquet(f"{folder}/{run}/{name}")) == spark_rows(getattr(package, name)(spark, sf001))


def test_app_report_of_a_day_without_events(spark, sf001):
    feed_daily, messenger_daily = reports.app_feed_daily(spark, sf001), reports.app_messenger_daily(spark, sf001)
    until = dt.date(2026, 2, 12)
    row = metrics.app_report(feed_daily.where(feed_daily.date <= until), messenger_daily.where(messenger_daily.date <= until),
                             dt.date(2026, 2, 14)).first()
    assert (row.feed_users, row.messenger_users, row.views_change, row.messages_change, row.ctr_change) == (0, 0, -100.0, -100.0, None)
    assert "Feed users: 0\nMessenger users: 0" in row.message and "CTR: n/a" in row.message


@pytest.mark.parametrize("job,scans", [(retention.second_day_churn, 1), (experiments.smoothed_ctr, 1), (experiments.linearized_likes, 1),
                                       (experiments.linearization_study, 1), (alerts.day_ago_deviation, 2)],
                         ids=["second_day_churn", "smoothed_ctr", "linearized_likes", "linearization_study", "day_ago_deviation"])
def test_each_table_is_scanned_once(spark, sf001, job, scans):
    found = job(spark, sf001)
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == scans


def test_each_run_has_its_own_folder(spark):
    assert plans.RunTables(spark, "job").folder != plans.RunTables(spark, "job").folder
