"""Experiment jobs: the A/B week 2026-01-19..25 and the A/A week 2026-01-12..18.

Groups 1 (control) and 2 (treatment) are compared on CTR; the linearization
study also pairs control 0 with treatment 3; the A/A checks resample groups
2 and 3, which were treated alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import plans
from feedpulse.functions import stats
from feedpulse.operators import experiments as ex

AB_START, AB_END = dt.date(2026, 1, 19), dt.date(2026, 1, 25)
AA_START, AA_END = dt.date(2026, 1, 12), dt.date(2026, 1, 18)
CONTROL, TREATMENT = 1, 2
AA_GROUPS = (2, 3)
PAIRS = ((0, 3), (1, 2))
ATTRIBUTES = ("gender", "age", "os", "source", "country", "city")
ALPHA = 5.0
REPLICATES = 2000
BUCKETS = 50
AA_ITERATIONS = 10_000
AA_SIZE = 500
SEED = 20260119


def _ab_users(spark, tables_dir, groups=(CONTROL, TREATMENT)) -> DataFrame:
    return ex.user_ctr(plans.feed(spark, tables_dir), AB_START, AB_END, groups)


def _shared(df: DataFrame) -> DataFrame:
    """A table that feeds several tests, written once to the checkpoint folder."""
    from feedpulse.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def user_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and user, likes, views and CTR in the A/B week."""
    return _ab_users(spark, tables_dir)


def experiment_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: users, likes, views, mean user CTR and global CTR."""
    return ex.group_summary(_ab_users(spark, tables_dir))


def ctr_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of user CTR, group 1 against group 2."""
    w = stats.welch_test(_ab_users(spark, tables_dir), "ctr", "exp_group", CONTROL, TREATMENT)
    return w.select("n_a", "n_b", F.col("t").alias("statistic"), "df", "p_value")


def ctr_mann_whitney_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test of user CTR, group 1 against group 2."""
    m = stats.mann_whitney_u(_ab_users(spark, tables_dir), "ctr", "exp_group", CONTROL, TREATMENT)
    return m.select("n_a", "n_b", F.col("u").alias("statistic"), "z", "p_value")


def smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, CTR smoothed towards the own group's global CTR."""
    return ex.smoothed_ctr(_ab_users(spark, tables_dir), ALPHA)


def smoothed_ctr_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch and Mann-Whitney tests of smoothed CTR over all user rows."""
    return ex.two_tests(_shared(smoothed_ctr(spark, tables_dir)), "smoothed_ctr", CONTROL, TREATMENT)


def poisson_bootstrap_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2,000 Poisson-bootstrap replicates of each group's global CTR."""
    return ex.poisson_bootstrap(_ab_users(spark, tables_dir), REPLICATES, SEED)


def bootstrap_ctr_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap distribution of CTR(2) - CTR(1) with a 95% percentile interval."""
    return ex.bootstrap_difference(poisson_bootstrap_ctr(spark, tables_dir), CONTROL, TREATMENT)


def bootstrap_ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bootstrap replicates of each group's CTR in 50 bins shared by both groups."""
    reps = ex.histogram(poisson_bootstrap_ctr(spark, tables_dir), "ctr", ["exp_group"], bins=50)
    return reps.withColumnRenamed("users", "replicates")


def bootstrap_difference_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bootstrap distribution of CTR(2) - CTR(1) in 50 bins; mass away from zero is the effect."""
    diffs = ex.bootstrap_differences(poisson_bootstrap_ctr(spark, tables_dir), CONTROL, TREATMENT)
    return ex.histogram(diffs, "diff", [], bins=50).withColumnRenamed("users", "replicates")


def experiment_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the A/B week: both groups' CTR and Welch's test of user CTR, treatment against control."""
    daily = ex.daily_user_ctr(plans.feed(spark, tables_dir), AB_START, AB_END, (CONTROL, TREATMENT))
    return ex.daily_ctr_trend(daily, CONTROL, TREATMENT)


def bucket_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and hash bucket of users, the ratio-of-sums CTR."""
    return ex.bucket_ctr(_ab_users(spark, tables_dir), BUCKETS)


def _bucket_tests(buckets: DataFrame) -> DataFrame:
    return ex.two_tests(_shared(buckets), "bucket_ctr", CONTROL, TREATMENT, order=("mann_whitney", "welch"))


def bucket_ctr_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney and Welch tests of bucket CTRs."""
    return _bucket_tests(bucket_ctr(spark, tables_dir))


def linearized_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearized likes for the pairs 0/3 and 1/2, rounded to two places."""
    return ex.linearized_likes(_ab_users(spark, tables_dir, groups=(0, 1, 2, 3)), PAIRS, digits=2)


def linearization_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether linearized likes test more sensitively than CTR, per pair."""
    return ex.linearization_sensitivity(_ab_users(spark, tables_dir, groups=(0, 1, 2, 3)), PAIRS, digits=2)


def ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of user CTR per group with 50 shared bins."""
    return ex.histogram(_ab_users(spark, tables_dir), "ctr", ["exp_group"], bins=50)


def ab_ctr_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and smoothed Welch and Mann-Whitney tests of CTR in one table.

    The run also saves the users, the bucket tests and the bootstrap interval, as
    ``user_ctr``, ``bucket_ctr_tests`` and ``bootstrap_ctr_difference``.
    """
    run = plans.RunTables(spark, "ab_ctr_study")
    everyone = run.save("user_ctr", _ab_users(spark, tables_dir))
    run.save("bucket_ctr_tests", _bucket_tests(ex.bucket_ctr(everyone, BUCKETS)))
    run.save("bootstrap_ctr_difference", ex.bootstrap_difference(
        ex.poisson_bootstrap(everyone, REPLICATES, SEED), CONTROL, TREATMENT))
    users = ex.smoothed_ctr(everyone, ALPHA).where(F.col("ctr").isNotNull())
    # Both metrics in one long table: each test then runs once, keyed by metric.
    long = _shared(users.select("exp_group", F.explode(F.array(
        F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
        F.struct(F.lit("smoothed").alias("metric"), F.col("smoothed_ctr").alias("value")))).alias("m"))
        .select("exp_group", "m.metric", "m.value"))
    rows = (ex.welch_rows(long, "value", CONTROL, TREATMENT, by=["metric"])
            .unionByName(ex.mann_whitney_rows(long, "value", CONTROL, TREATMENT, by=["metric"])))
    return rows.select(F.concat_ws("_", "method", "metric").alias("method"), "n_a", "n_b", "statistic", "p_value")


def split_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether users are spread evenly over the experiment groups, each in one group only."""
    return ex.split_health(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir))


def ab_prior_week_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The A/B effect on CTR, tested directly and after removing what the week before explains."""
    users = ex.user_ctr_with_prior(plans.feed(spark, tables_dir), AB_START, AB_END, AA_START, AA_END, (CONTROL, TREATMENT))
    return ex.prior_adjusted_tests(_shared(users), CONTROL, TREATMENT)


def ab_effect_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which users the new feed ranking won and which it lost: its effect on CTR for each attribute value."""
    users = ex.user_ctr_with_attributes(plans.feed(spark, tables_dir), AB_START, AB_END, (CONTROL, TREATMENT), ATTRIBUTES)
    return ex.effect_by_segment(users, CONTROL, TREATMENT, ATTRIBUTES)


def ab_daily_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The A/B test looked at every day, stopped as soon as the evidence allows."""
    return ex.daily_decisions(plans.feed(spark, tables_dir), AB_START, AB_END, CONTROL, TREATMENT)


def experiment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both experiments judged on CTR, views, likes, messages and active days at once."""
    users = ex.user_totals(plans.feed(spark, tables_dir), plans.messages(spark, tables_dir), AB_START, AB_END)
    return ex.scorecard(users, ((1, 2), (0, 3)))


def _aa_users(spark, tables_dir) -> DataFrame:
    return ex.user_ctr(plans.feed(spark, tables_dir), AA_START, AA_END, AA_GROUPS)


def aa_resample_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 seeded A/A draws from groups 2 and 3, each with a Welch test of CTR."""
    return ex.aa_resample_tests(_aa_users(spark, tables_dir), *AA_GROUPS, iterations=AA_ITERATIONS,
                                size=AA_SIZE, seed=SEED)


def _aa_pvalues(spark, tables_dir) -> DataFrame:
    """The A/A p-values, checkpointed: they feed several summaries."""
    return _shared(aa_resample_tests(spark, tables_dir))


def aa_pvalue_uniformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test that the A/A p-values are uniform on [0, 1]."""
    ks = stats.ks_uniform(_aa_pvalues(spark, tables_dir), "p_value")
    return ks.select("n", "d", "p_value", "rejected")


def aa_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of A/A p-values at or below 0.05."""
    return ex.false_positive_rate(aa_resample_tests(spark, tables_dir))


def aa_calibration_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A false-positive rate and p-value uniformity from one set of draws, saved as ``aa_resample_tests``."""
    draws = plans.RunTables(spark, "aa_calibration_study").save("aa_resample_tests", aa_resample_tests(spark, tables_dir))
    pv = draws.where(F.col("p_value").isNotNull())
    fpr = ex.false_positive_rate(pv)
    ks = stats.ks_uniform(pv, "p_value")
    size = pv.agg(F.max("sample_size").cast("double").alias("v"))
    parts = (fpr.select(F.lit("tests").alias("k"), F.col("tests").cast("double").alias("v"))
             .unionByName(fpr.select(F.lit("false_positive_pct").alias("k"), F.col("false_positive_pct").alias("v")))
             .unionByName(size.select(F.lit("sample_size").alias("k"), "v"))
             .unionByName(ks.select(F.lit("ks_d").alias("k"), F.col("d").alias("v")))
             .unionByName(ks.select(F.lit("ks_p").alias("k"), F.col("p_value").alias("v"))))
    row = parts.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k)
                      for k in ["tests", "sample_size", "false_positive_pct", "ks_d", "ks_p"]])
    row = (row.withColumn("tests", F.col("tests").cast("long"))
              .withColumn("sample_size", F.col("sample_size").cast("long")))
    return row.select(F.col("tests").alias("iterations"), "sample_size", "false_positive_pct", "ks_d", "ks_p",
                      (F.col("ks_p") >= 0.05).alias("uniform"))


def aa_pvalue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A p-values in 20 bins over [0, 1]; flat bars mean a well-calibrated split."""
    pv = _aa_pvalues(spark, tables_dir).select(F.lit("aa").alias("test"), "p_value")
    return ex.histogram(pv, "p_value", ["test"], bins=20, edges=(0.0, 1.0)).drop("test").withColumnRenamed("users", "tests")
