"""A/B and A/A analysis of feed CTR.

Everything starts from one per-user table (``user_ctr``), aggregated from the
event scan once and never collected. Tests reduce it to a few sums per
comparison; resampling (Poisson bootstrap, A/A draws) expands it inside the
executors and aggregates before the shuffle, so only replicate- or
iteration-level rows travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import stats
from feedpulse.functions.columns import as_text, dates_between, portable_hash, ratio, round_half_even, time_in_days, utc_date
from feedpulse.functions.ranks import dense_index, ranges_for
from feedpulse.session import checkpoint_root
from feedpulse.operators.metrics import is_like, is_view

TEST_COLUMNS = ["method", "n_a", "n_b", "statistic", "df", "z", "p_value"]


def user_ctr(feed: DataFrame, start, end, groups: Sequence[int]) -> DataFrame:
    """Per (exp_group, user): likes, views and unrounded CTR over an inclusive date range.

    A user whose rows carry two groups has a row in each.
    """
    agg = (feed.where(time_in_days("time", start, end) & F.col("exp_group").isin(list(groups)))
           .groupBy("exp_group", "user_id")
           .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    return agg.select("exp_group", "user_id", "likes", "views", ratio("likes", "views").alias("ctr"))


def daily_user_ctr(feed: DataFrame, start, end, groups: Sequence[int]) -> DataFrame:
    """Per (date, exp_group, user): likes, views and unrounded CTR on each day of an inclusive range."""
    agg = (feed.where(time_in_days("time", start, end) & F.col("exp_group").isin(list(groups)))
           .groupBy(utc_date("time").alias("date"), "exp_group", "user_id")
           .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    return agg.select("date", "exp_group", "user_id", "likes", "views", ratio("likes", "views").alias("ctr"))


def daily_ctr_trend(daily_users: DataFrame, control: int, treatment: int) -> DataFrame:
    """Per date: users with a CTR and global CTR of both groups, and Welch's test of user CTR.

    Shows on which day of an experiment an effect appears and whether it
    holds. The test and the global CTRs come from one aggregation per date.
    """
    g = F.col("exp_group")

    def global_of(group, name):
        on = g == F.lit(group)
        return ratio(F.sum(F.when(on, F.col("likes"))), F.sum(F.when(on, F.col("views")))).alias(name)

    w = stats.welch_test(daily_users, "ctr", "exp_group", treatment, control, by=["date"],
                         extra=[global_of(control, "control_ctr"), global_of(treatment, "treatment_ctr")])
    return w.select("date", F.col("n_b").alias("control_users"), F.col("n_a").alias("treatment_users"),
                    "control_ctr", "treatment_ctr", (F.col("treatment_ctr") - F.col("control_ctr")).alias("ctr_diff"),
                    "t", "df", "p_value")


def latest_known(time: str, value: str) -> Column:
    """Aggregate: the non-null ``value`` with the latest ``time``, the smallest one on a tie; NULL if all are null."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(time)).alias("back"), F.col(value).alias("value"))))["value"]


def user_ctr_with_attributes(feed: DataFrame, start, end, groups: Sequence[int], attributes: Sequence[str]) -> DataFrame:
    """(exp_group, user_id, ctr, and each attribute as text) of users with a CTR over an inclusive date range.

    An attribute is the user's latest known one in that time and group, ``unknown`` if
    there is none. Rows are first summed up by user and attributes, so the events of a
    busy account meet in their own tasks and only its few profiles are shuffled.
    """
    during = feed.where(time_in_days("time", start, end) & F.col("exp_group").isin(list(groups)))
    profiles = during.groupBy("exp_group", "user_id", *attributes).agg(
        F.max(F.unix_micros("time")).alias("last"), F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    users = profiles.groupBy("exp_group", "user_id").agg(
        ratio(F.sum("likes"), F.sum("views")).alias("ctr"), *[latest_known("last", a).alias(a) for a in attributes])
    return users.where("ctr is not null").select("exp_group", "user_id", "ctr", *[as_text(a).alias(a) for a in attributes])


def effect_by_segment(users: DataFrame, control: int, treatment: int, attributes: Sequence[str]) -> DataFrame:
    """Per value of each attribute: users and mean CTR of both groups, the difference and Welch's test of it.

    Many segments are tested at once, so some seem to differ by chance alone;
    ``p_adjusted`` multiplies each p-value by their number (Bonferroni), at most 1.
    """
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("dimension_value")) for a in attributes]))
    tests = stats.welch_test(users.select("exp_group", "ctr", each.alias("segment")).select("exp_group", "ctr", "segment.*"),
                             "ctr", "exp_group", control, treatment, by=["dimension", "dimension_value"])
    tested = F.count("p_value").over(Window.partitionBy())  # one row for each attribute value
    return tests.select("dimension", "dimension_value", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
                        F.col("mean_a").alias("ctr_control"), F.col("mean_b").alias("ctr_treatment"),
                        (F.col("mean_b") - F.col("mean_a")).alias("effect"), "p_value",
                        F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.col("p_value") * tested)).alias("p_adjusted"))


def daily_decisions(feed: DataFrame, start, end, control: int, treatment: int, tau: float = 0.02, level: float = 0.05) -> DataFrame:
    """Per date: the effect on CTR so far, an always-valid p-value, and whether to stop.

    Looking at an ordinary test every day raises false alarms far above its level. Here the
    evidence of each look is a likelihood ratio mixed over effects of about ``tau``, and the
    p-value is the smallest inverse ratio so far, which falls to ``level`` by chance in at most
    that share of tests, however often one looks. Each user's counts up to every date come from one pass over the events.
    """
    dates = dates_between(start, end)
    during = feed.where(time_in_days("time", start, end) & F.col("exp_group").isin(control, treatment)).withColumn("on", utc_date("time"))
    users = during.groupBy("exp_group", "user_id").agg(*[
        ratio(F.count_if(is_like() & (F.col("on") <= F.lit(d))), F.count_if(is_view() & (F.col("on") <= F.lit(d)))).alias(d.isoformat()) for d in dates])
    looks = users.unpivot(["exp_group"], [F.col(f"`{d.isoformat()}`") for d in dates], "date", "ctr").withColumn("date", F.to_date("date"))
    every = feed.sparkSession.createDataFrame([(d,) for d in dates], "date date")
    tests = every.join(stats.welch_test(looks, "ctr", "exp_group", control, treatment, by=["date"]), "date", "left")
    v = F.when((F.col("n_a") >= 2) & (F.col("n_b") >= 2), F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b"))
    found = tests.select("date", *(F.coalesce(n, F.lit(0)).alias(name) for n, name in (("n_a", "n_control"), ("n_b", "n_treatment"))),
                         (F.col("mean_b") - F.col("mean_a")).alias("effect"), v.alias("v"))
    so_far = Window.partitionBy().orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each date
    valid = F.min(stats.mixture_p(F.col("effect"), F.col("v"), tau)).over(so_far)
    winner = F.when(F.col("valid_p_value") <= level, F.when(F.col("effect") > 0, "treatment").otherwise("control"))
    return found.withColumn("valid_p_value", valid).select(
        "date", "n_control", "n_treatment", "effect", F.sqrt("v").alias("std_error"), "valid_p_value",
        F.coalesce(F.first(winner, ignorenulls=True).over(so_far), F.lit("continue")).alias("decision"))


METRICS = {"ctr": ("likes", "views"), "views": ("views", "one"), "likes": ("likes", "one"), "messages": ("messages", "one"), "active_days": ("active_days", "one")}


def user_totals(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per (exp_group, user): views, likes, messages sent and days with a row in either table."""
    parts = [(feed, F.count_if(is_view()), F.count_if(is_like()), F.lit(0)), (messages, F.lit(0), F.lit(0), F.count("receiver_id"))]
    days = reduce(DataFrame.unionByName, [
        events.where(time_in_days("time", start, end)).groupBy("exp_group", "user_id", utc_date("time").alias("date")).agg(
            *(count.cast("long").alias(name) for count, name in zip(counts, ("views", "likes", "messages"), strict=True))) for events, *counts in parts])
    return days.groupBy("exp_group", "user_id").agg(*(F.sum(c).alias(c) for c in ("views", "likes", "messages")), F.count_distinct("date").alias("active_days"))


def scorecard(users: DataFrame, pairs: Sequence[tuple[int, int]], metrics: dict[str, tuple[str, str]] = METRICS) -> DataFrame:
    """Per pair of groups and metric: both values, the effect, its standard error, p-value and 95% interval.

    A metric is sum(x) / sum(y) over a group's users; with y = 1 for each user it is a mean.
    Users, not events, are independent, so the error of a ratio follows from the variances and
    the covariance of x and y over users (the delta method), all sums of one aggregation.
    """
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                               for m, (x, y) in metrics.items()]))
    sums = users.withColumn("one", F.lit(1)).select("exp_group", each.alias("m")).groupBy("exp_group", "m.metric").agg(
        F.count("*").alias("n"), ratio(F.sum("m.x"), F.sum("m.y")).alias("value"), F.avg("m.y").alias("mean_y"),
        F.var_samp("m.x").alias("var_x"), F.var_samp("m.y").alias("var_y"), F.covar_samp("m.x", "m.y").alias("covar"))
    value = F.col("value")
    spread = F.greatest(F.lit(0.0), F.col("var_x") - 2 * value * F.col("covar") + value * value * F.col("var_y"))
    # Without a spread of its own, as for one user, ``greatest`` would turn NULL into 0.
    error = F.when((F.col("n") >= 2) & value.isNotNull(), spread / (F.col("n") * F.col("mean_y") ** 2))
    groups = sums.select("exp_group", "metric", "value", error.alias("v"))
    wanted = users.sparkSession.createDataFrame([(c, t, m) for c, t in pairs for m in metrics], "control int, treatment int, metric string")
    for side in ("control", "treatment"):
        wanted = wanted.join(groups.toDF(side, "metric", f"value_{side}", f"v_{side}"), [side, "metric"], "left")
    effect, std_error = F.col("value_treatment") - F.col("value_control"), F.sqrt(F.col("v_control") + F.col("v_treatment"))
    judged = wanted.withColumn("effect", effect).withColumn("std_error", std_error)
    p = F.when(F.col("std_error") > 0, stats.erfc(F.abs(F.col("effect")) / F.col("std_error") / 2 ** 0.5))
    return judged.select("control", "treatment", "metric", "value_control", "value_treatment", "effect", "std_error", p.alias("p_value"),
                         (F.col("effect") - 1.96 * F.col("std_error")).alias("ci_low"), (F.col("effect") + 1.96 * F.col("std_error")).alias("ci_high"))


def split_health(*events: DataFrame) -> DataFrame:
    """Per experiment group: users who are in it alone, users seen in others too, and a chi-square test for equal sizes.

    ``events`` are tables with ``user_id`` and ``exp_group``. A small p-value, or mixed
    users, mean that the split is broken and its tests can't be trusted.
    """
    rows = reduce(DataFrame.unionByName, [e.select("user_id", "exp_group") for e in events])
    users = rows.where("user_id is not null").groupBy("user_id").agg(F.collect_set("exp_group").alias("groups"))
    sizes = users.select(F.size("groups").alias("n"), F.explode("groups").alias("exp_group")).groupBy("exp_group").agg(
        F.count_if(F.col("n") == 1).alias("users"), F.count_if(F.col("n") > 1).alias("mixed_users"))
    every = Window.partitionBy()  # one row for each group
    tested = (sizes.withColumn("expected_users", F.avg("users").over(every))
                   .withColumn("off", F.try_divide((F.col("users") - F.col("expected_users")) ** 2, F.col("expected_users")))
                   .withColumn("freedom", F.count("*").over(every) - 1)
                   .withColumn("chi_square", F.when(F.col("freedom") > 0, F.sum("off").over(every))))
    return tested.select("exp_group", "users", "mixed_users", "expected_users", "chi_square",
                         stats.chi_square_p(F.col("chi_square"), F.col("freedom")).alias("p_value"))


def user_ctr_with_prior(feed: DataFrame, start, end, prior_start, prior_end, groups: Sequence[int]) -> DataFrame:
    """(exp_group, ctr, prior_ctr) of users with a CTR in the test, from one scan; prior_ctr counts the user's rows of any group."""
    now, before = time_in_days("time", start, end), time_in_days("time", prior_start, prior_end)
    counts = feed.where(now | before).groupBy("user_id", "exp_group").agg(*[
        F.count_if(during & action).alias(name) for during, action, name in (
            (now, is_like(), "likes"), (now, is_view(), "views"), (before, is_like(), "prior_likes"), (before, is_view(), "prior_views"))])
    own = Window.partitionBy("user_id")
    prior = ratio(F.sum("prior_likes").over(own), F.sum("prior_views").over(own))
    return (counts.select("exp_group", ratio("likes", "views").alias("ctr"), prior.alias("prior_ctr"))
                  .where(F.col("exp_group").isin(list(groups)) & F.col("ctr").isNotNull()))


def prior_adjusted_tests(users: DataFrame, control: int, treatment: int) -> DataFrame:
    """Welch's test of CTR as it is, and less what each user's earlier CTR explains of it (CUPED).

    The earlier CTR cannot depend on the treatment, so taking out its part narrows the
    error and leaves the effect in place. Users without an earlier CTR stay as they are.
    """
    fit = users.agg(F.coalesce(F.regr_slope("ctr", "prior_ctr"), F.lit(0.0)).alias("theta"),
                    F.regr_avgx("ctr", "prior_ctr").alias("mean"))
    explained = F.coalesce(F.col("theta") * (F.col("prior_ctr") - F.col("mean")), F.lit(0.0))
    values = users.crossJoin(F.broadcast(fit)).select("exp_group", F.explode(F.array(  # ``fit`` is one row
        F.struct(F.lit("direct").alias("method"), F.col("ctr").alias("value")),
        F.struct(F.lit("adjusted").alias("method"), (F.col("ctr") - explained).alias("value")))).alias("m"))
    w = stats.welch_test(values.select("exp_group", "m.*"), "value", "exp_group", control, treatment, by=["method"])
    return w.select("method", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
                    (F.col("mean_b") - F.col("mean_a")).alias("effect"),
                    F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")).alias("std_error"), "p_value")


def global_ctr(users: DataFrame, group: str = "exp_group") -> DataFrame:
    """Per group: sum(likes) / sum(views), which differs from the mean of user CTRs."""
    return users.groupBy(group).agg(ratio(F.sum("likes"), F.sum("views")).alias("global_ctr"))


def group_summary(users: DataFrame) -> DataFrame:
    """Per group: users, likes, views, mean user CTR and global CTR."""
    return users.groupBy("exp_group").agg(
        F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"), F.avg("ctr").alias("mean_ctr"),
        ratio(F.sum("likes"), F.sum("views")).alias("global_ctr"))


def welch_rows(df: DataFrame, value: str, a, b, group: str = "exp_group", by=(), method="welch") -> DataFrame:
    w = stats.welch_test(df, value, group, a, b, by)
    return w.select(*by, F.lit(method).alias("method"), "n_a", "n_b", F.col("t").alias("statistic"),
                    "df", F.lit(None).cast("double").alias("z"), "p_value")


def mann_whitney_rows(df: DataFrame, value: str, a, b, group: str = "exp_group", by=(),
                      method="mann_whitney") -> DataFrame:
    m = stats.mann_whitney_u(df, value, group, a, b, by)
    return m.select(*by, F.lit(method).alias("method"), "n_a", "n_b", F.col("u").alias("statistic"),
                    F.lit(None).cast("double").alias("df"), "z", "p_value")


def smoothed_ctr(users: DataFrame, alpha: float = 5.0) -> DataFrame:
    """``(likes + alpha * g) / (views + alpha)`` with ``g`` the user's own group's global CTR.

    The per-group CTRs form a table with one row per group, joined by group. Users without
    a group are left out, on both sides alike, so that Spark computes ``users`` once.
    """
    g = F.broadcast(global_ctr(users))
    joined = users.join(g, "exp_group")
    smooth = (F.col("likes") + alpha * F.col("global_ctr")) / (F.col("views") + alpha)
    return joined.select("exp_group", "user_id", "likes", "views", "ctr", smooth.alias("smoothed_ctr"))


def two_tests(df: DataFrame, value: str, a, b, order=("welch", "mann_whitney")) -> DataFrame:
    """Welch and Mann-Whitney rows for one value column."""
    parts = {"welch": welch_rows(df, value, a, b), "mann_whitney": mann_whitney_rows(df, value, a, b)}
    out = parts[order[0]]
    for name in order[1:]:
        out = out.unionByName(parts[name])
    return out.select(*TEST_COLUMNS)


def _resampled_sums(replicates: int, seed: int):
    """Per task and group, every replicate's weighted sums over the task's (exp_group, likes, views, users)."""
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, likes, views, users in batch.itertuples(index=False):
                # The seed names the row, so a draw doesn't depend on the task that makes it.
                draws = np.random.default_rng([seed, group & 0xFFFFFFFF, likes, views]).poisson(users, size=replicates)
                total = sums.setdefault(group, np.zeros((2, replicates), dtype=np.int64))
                total[0] += draws * likes
                total[1] += draws * views
        for group, (likes, views) in sums.items():
            yield pd.DataFrame({"exp_group": group, "replicate": np.arange(1, replicates + 1), "likes": likes, "views": views})

    return run


def poisson_bootstrap(users: DataFrame, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Per (exp_group, replicate): CTR of the resampled group, sum(w * likes) / sum(w * views).

    Each user has an independent Poisson(1) weight w in every replicate. Users with equal
    likes and views only matter through the sum of their weights, and the sum of c such
    weights is Poisson(c), so each distinct pair of counts is drawn once for all its users.
    Draws depend on the seed, the group and the counts, never on partitioning. A task hands
    on one row for each group and replicate, however many users it has.
    """
    equal = users.where("exp_group is not null").groupBy("exp_group", "likes", "views").agg(F.count("*").alias("users"))
    sums = equal.select("exp_group", "likes", "views", "users").mapInPandas(
        _resampled_sums(replicates, seed), "exp_group int, replicate int, likes long, views long")
    return sums.groupBy("exp_group", "replicate").agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))


def bootstrap_differences(replicates: DataFrame, a, b) -> DataFrame:
    """Per replicate where both groups have a CTR: ``diff = ctr_b - ctr_a``."""
    per_rep = replicates.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("ctr_b"))
    return per_rep.where(F.col("ctr_a").isNotNull() & F.col("ctr_b").isNotNull()).select(
        "replicate", (F.col("ctr_b") - F.col("ctr_a")).alias("diff"))


def bootstrap_difference(replicates: DataFrame, a, b, level: float = 0.95) -> DataFrame:
    """Summary of ``ctr_b - ctr_a`` over replicates: count, mean, percentile interval, share > 0."""
    diffs = bootstrap_differences(replicates, a, b)
    tail = (1.0 - level) / 2.0
    return diffs.agg(
        F.count("*").alias("replicates"), F.avg("diff").alias("mean_diff"),
        F.percentile("diff", tail).alias("ci_low"), F.percentile("diff", 1.0 - tail).alias("ci_high"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))


def bucket_of(user_id, buckets: int):
    """A user's bucket: the portable MD5-based hash of the id, modulo ``buckets``."""
    return F.pmod(portable_hash(F.col(user_id).cast("long")), F.lit(buckets)).cast("int")


def bucket_ctr(users: DataFrame, buckets: int = 50) -> DataFrame:
    """Per (exp_group, bucket): users, likes, views and the bucket's ratio-of-sums CTR."""
    agg = users.groupBy("exp_group", bucket_of("user_id", buckets).alias("bucket")).agg(
        F.count("*").alias("users"), F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"))
    return agg.select("exp_group", "bucket", "users", "likes", "views", ratio("likes", "views").alias("bucket_ctr"))


def _linearized(users: DataFrame, pairs: Sequence[tuple[int, int]], digits: int | None) -> DataFrame:
    """``users`` once for each (control, treatment) they belong to, with the control's CTR and linearized likes."""
    rnd = (lambda c: round_half_even(c, digits)) if digits is not None else (lambda c: c)
    every = F.array(*[F.struct(F.lit(c).alias("control"), F.lit(t).alias("treatment")) for c, t in pairs])
    own = F.filter(every, lambda p: (p.control == F.col("exp_group")) | (p.treatment == F.col("exp_group")))
    # One row per group; both sides of the join read ``users`` alike, so Spark computes it once.
    controls = users.groupBy("exp_group").agg(rnd(ratio(F.sum("likes"), F.sum("views"))).alias("control_ctr"))
    joined = users.where("exp_group is not null").withColumn("pair", F.explode(own)).select("*", "pair.*").join(
        F.broadcast(controls.withColumnRenamed("exp_group", "control")), "control", "left")
    return joined.withColumn("linearized_likes", rnd(F.col("likes") - F.col("control_ctr") * F.col("views")))


def linearized_likes(users: DataFrame, pairs: Sequence[tuple[int, int]], digits: int | None = 2) -> DataFrame:
    """Per pair of (control, treatment) groups: likes linearized against the control's CTR, ``likes - control_ctr * views``.

    With ``digits`` the control CTR, user CTR and result are rounded half to
    even; ``digits=None`` keeps them exact, so the control mean is exactly 0.
    """
    ctr = ratio("likes", "views")
    return _linearized(users, pairs, digits).select(
        "control", "treatment", "exp_group", "user_id", "likes", "views",
        (ctr if digits is None else round_half_even(ctr, digits)).alias("ctr"), "control_ctr", "linearized_likes")


def aa_sample_size(group_sizes: dict, size: int = 500) -> int:
    """``size`` or, if smaller, half the smaller group (rounded down, at least 2)."""
    smaller = min(group_sizes.values()) if group_sizes else 0
    return max(2, min(size, smaller // 2))


def _draw_indices(seed: int, size: int, counts: dict):
    """Per iteration and group, ``size`` distinct user positions, exactly without replacement.

    The generator is seeded by (seed, iteration, group), so a draw never
    depends on which task makes it.
    """
    groups = sorted(counts)

    def draw(batches):
        for batch in batches:
            its = batch["iteration"].to_numpy()
            out_it, out_g, out_idx = [], [], []
            for it in its:
                for g in groups:
                    rng = np.random.default_rng([seed, int(it), int(g)])
                    idx = rng.choice(counts[g], size=size, replace=False)
                    out_it.append(np.full(size, it, dtype=np.int32))
                    out_g.append(np.full(size, g, dtype=np.int32))
                    out_idx.append(idx.astype(np.int64))
            if out_it:
                yield pd.DataFrame({"iteration": np.concatenate(out_it), "exp_group": np.concatenate(out_g),
                                    "idx": np.concatenate(out_idx)})
    return draw


def aa_resample_tests(users: DataFrame, a: int, b: int, iterations: int = 10000, size: int = 500,
                      seed: int = 0) -> DataFrame:
    """A/A simulation: per iteration, Welch test of CTR between ``size`` users drawn from each group.

    Users (NULL CTR left out) are numbered 0..n-1 per group by a distributed
    prefix count; each iteration draws distinct positions (iterations spread
    over tasks), which are joined back to the users. The work is
    iterations x size rows, whatever the group sizes.
    """
    spark = users.sparkSession
    # The pool is written once to the checkpoint folder: counting, numbering and
    # the draws then read it instead of aggregating the events again.
    checkpoint_root(spark)
    pool = (users.where(F.col("exp_group").isin(a, b) & F.col("ctr").isNotNull())
                 .select("exp_group", "user_id", "ctr").checkpoint())
    counts = {int(r["exp_group"]): int(r["n"]) for r in pool.groupBy("exp_group").agg(F.count("*").alias("n")).collect()}
    for g in (a, b):
        counts.setdefault(g, 0)
    n = aa_sample_size(counts, size)
    if min(counts.values()) < n:
        raise ValueError(f"sample size {n} exceeds a group of {min(counts.values())} users")
    numbered = dense_index(pool, "user_id", ["exp_group"], name="idx", ranges=ranges_for(sum(counts.values())))
    parts = max(1, min(iterations // 100, spark.sparkContext.defaultParallelism * 4))
    draws = spark.range(1, iterations + 1, numPartitions=parts).select(F.col("id").cast("int").alias("iteration"))
    drawn = draws.mapInPandas(_draw_indices(seed, n, counts), "iteration int, exp_group int, idx long")
    # The draws outnumber their input rows by 2 * size, so the optimizer's estimate
    # is far too small: never broadcast them.
    sample = drawn.hint("shuffle_merge").join(numbered, ["exp_group", "idx"], "inner")
    tests = stats.welch_test(sample, "ctr", "exp_group", a, b, by=["iteration"])
    return tests.select("iteration", F.lit(n).cast("long").alias("sample_size"), "t", "df", "p_value")


def false_positive_rate(pvalues: DataFrame, value: str = "p_value", alpha: float = 0.05) -> DataFrame:
    """tests, positives (p <= alpha) and their percentage, NULL without tests."""
    p = F.col(value)
    return pvalues.agg(F.count(p).alias("tests"), F.count_if(p <= alpha).alias("positives")).select(
        "tests", "positives", F.try_divide(F.col("positives") * 100.0, F.col("tests")).alias("false_positive_pct"))


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int = 50, edges=None) -> DataFrame:
    """Counts per equal-width bin, with edges shared by all groups; the maximum lands in the last bin.

    Without fixed ``edges`` the two edges are the data's minimum and maximum:
    a one-row aggregate joined into the same plan, so the input is computed
    once and its shuffle reused rather than recomputed by a separate job.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull())
    if edges is not None:
        bounds = df.sparkSession.range(1).select(F.lit(float(edges[0])).alias("_lo"), F.lit(float(edges[1])).alias("_hi"))
    else:
        bounds = vals.agg(F.min(v).cast("double").alias("_lo"), F.max(v).cast("double").alias("_hi"))
    # Exactly one row: safe to broadcast at any input size.
    bounds = F.broadcast(bounds.select("_lo", ((F.col("_hi") - F.col("_lo")) / bins).alias("_w")))
    binned = vals.crossJoin(bounds).select(*by, "_lo", "_w", F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(bins - 1))).alias("bin"))
    counted = binned.groupBy(*by, "bin", "_lo", "_w").agg(F.count("*").alias("users"))
    low = F.col("_lo") + F.col("bin") * F.col("_w")
    return counted.select(*by, "bin", low.alias("bin_low"), (low + F.col("_w")).alias("bin_high"), "users")


def linearization_sensitivity(users: DataFrame, pairs: Sequence[tuple[int, int]], digits: int | None = 2) -> DataFrame:
    """Per pair: Welch p-values on linearized likes and on CTR, and whether the first is smaller."""
    values = _linearized(users, pairs, digits).select(
        "control", "treatment", (F.col("exp_group") == F.col("treatment")).alias("treated"), F.explode(F.array(
            F.struct(F.lit("lin").alias("metric"), F.col("linearized_likes").alias("value")),
            F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")))).alias("m"))
    tests = stats.welch_test(values.select("control", "treatment", "treated", "m.*"), "value", "treated", False, True,
                             by=["control", "treatment", "metric"])
    out = tests.groupBy("control", "treatment").agg(
        F.max(F.when(F.col("metric") == "lin", F.col("p_value"))).alias("p_linearized"),
        F.max(F.when(F.col("metric") == "ctr", F.col("p_value"))).alias("p_ctr"))
    return out.withColumn("linearized_smaller", F.col("p_linearized") < F.col("p_ctr"))
