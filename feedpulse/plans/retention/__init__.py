"""Retention jobs as of 2026-02-15 00:00 UTC: cohorts started from 2026-01-16, by traffic source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.functions import stats
from feedpulse.operators import experiments as ex
from feedpulse.operators import retention as rt

AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
COHORT_DAYS = 30
MAX_AGE = 7

#: Users without activity after this date have left for good.
LEFT_BY = dt.date(2026, 2, 7)


def first_seen_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first day within each source, kept when in the last thirty days."""
    return rt.first_seen_cohorts(plans.feed(spark, tables_dir), AS_OF, COHORT_DAYS)


def activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active days per user and source."""
    return rt.activity_days(plans.feed(spark, tables_dir), AS_OF)


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per start date and source."""
    return rt.cohort_sizes(plans.feed(spark, tables_dir), AS_OF, COHORT_DAYS)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention triangle by source."""
    return rt.cohort_retention(plans.feed(spark, tables_dir), AS_OF, COHORT_DAYS)


def max_churn_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst churn among cohorts on each date, per source."""
    return rt.max_churn_by_date(cohort_retention(spark, tables_dir))


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort by days-since-start table for heat maps."""
    return rt.retention_matrix(cohort_retention(spark, tables_dir), MAX_AGE)


def campaign_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest ads cohort against the other ads cohorts, by age."""
    return rt.campaign_cohort_retention(cohort_retention(spark, tables_dir), AS_OF)


def campaign_return_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On how many of the 14 days after their start users of the campaign, and of other ads, came back."""
    return rt.campaign_return_frequency(plans.feed(spark, tables_dir), AS_OF, COHORT_DAYS)


def retention_source_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney of ads against organic cells, on retention and on churn.

    The run also saves the triangle, the worst churn and the cohort matrix it rests on,
    as ``cohort_retention``, ``max_churn_by_date`` and ``retention_matrix``.
    The cells of one cohort are not independent samples, though the test reads them so.
    """
    run = plans.RunTables(spark, "retention_source_study")
    triangle = run.save("cohort_retention", cohort_retention(spark, tables_dir))
    run.save("max_churn_by_date", rt.max_churn_by_date(triangle))
    run.save("retention_matrix", rt.retention_matrix(triangle, MAX_AGE))
    cells = rt.retention_long(triangle)
    test = stats.mann_whitney_u(cells, "value", "source", "ads", "organic", by=["metric"])
    return test.select("metric", F.col("n_a").alias("n_ads"), F.col("n_b").alias("n_organic"),
                       F.col("u").alias("u_ads"), "z", "p_value")


def second_day_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new users of each source not seen on the day after their start, pooled over cohorts."""
    return rt.second_day_churn(cohort_retention(spark, tables_dir), AS_OF)


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of each source by days since start, pooled over the cohorts of the last thirty days."""
    return rt.retention_curve(cohort_retention(spark, tables_dir), AS_OF)


def retention_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention rates of all cohort days per source in 50 bins shared by both sources.

    Shows the shape of the two samples the source study compares (skewed,
    hence a rank test rather than a t-test).
    """
    cells = cohort_retention(spark, tables_dir)
    return ex.histogram(cells, "retention_rate", ["source"], bins=50).withColumnRenamed("users", "cells")


def new_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source, active users and users first seen that day, over the whole history."""
    return rt.new_users_daily(plans.feed(spark, tables_dir), AS_OF)


def source_survival_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users from ads and from organic channels stay, with a log-rank test of the difference on every row."""
    curves = plans.RunTables(spark, "source_survival_study").save(
        "survival_curves", rt.survival_curves(plans.feed(spark, tables_dir), AS_OF, LEFT_BY, COHORT_DAYS))
    return curves.crossJoin(F.broadcast(rt.log_rank(curves)))  # the test is one row
