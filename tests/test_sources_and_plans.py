"""Declared schemas, filter pushdown and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.plans import alerts, cube, experiments, reports, retention
from feedpulse.sources import events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_mismatch_fails(spark, tmp_path):
    # A made-up table whose user_id is text instead of a number.
    bad = spark.createDataFrame([("u1", "view")], "user_id string, action string")
    path = str(tmp_path / "feed_actions.parquet")
    bad.write.parquet(path)
    with pytest.raises(events.SchemaMismatch):
        events.read_feed_actions(spark, path)


def test_scan_keeps_repeats_and_nulls(spark, sf001):
    from feedpulse.plans import scans
    df = scans.feed_actions_scan(spark, sf001)
    assert df.columns == [f.name for f in plans.feed(spark, sf001).schema.fields]
    assert df.count() > df.distinct().count()


def test_date_filter_reaches_parquet(spark, sf001):
    text = plan_text(reports.feed_kpi_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in text


def test_column_pruning(spark, sf001):
    text = plan_text(cube.user_feed_daily(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,gender:int,age:int,os:string>" in text


@pytest.mark.parametrize("job", [cube.daily_cube, cube.daily_cube_reference, retention.cohort_retention,
                                 experiments.poisson_bootstrap_ctr, reports.app_feed_daily,
                                 alerts.anomaly_backtest])
def test_no_python_on_event_rows(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [cube.daily_cube, retention.cohort_retention, reports.app_feed_daily,
                                 experiments.user_ctr])
def test_no_single_partition_step_on_user_rows(spark, sf001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf001))


def test_cube_folds_users_without_joins(spark, sf001):
    text = plan_text(cube.daily_cube(spark, sf001))
    assert "SortMergeJoin" not in text and "BroadcastNestedLoopJoin" not in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tests.conftest import spark_rows
    base = spark_rows(cube.daily_cube(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert spark_rows(cube.daily_cube(spark, sf001)) == base
        boot = experiments.poisson_bootstrap_ctr(spark, sf001).where(F.col("replicate") <= 50)
        again = spark_rows(boot)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert spark_rows(experiments.poisson_bootstrap_ctr(spark, sf001).where(F.col("replicate") <= 50)) == again
