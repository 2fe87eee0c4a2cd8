"""Cohort retention and churn by traffic source.

A user's cohort within a source is the first UTC date of their feed rows with
that source, over all history before ``as_of``; users who started in the last
``days`` days are kept. The distinct (source, user, date) activity rows are
built once; the cohort start is a window minimum over each user's own rows, so
cohorts and activity never need a join, and every cohort's size is simply its
day-0 cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, as_instant, ratio, round_half_even, utc_date
from feedpulse.functions.stats import chi_square_p

SOURCES = ("ads", "organic")


def activity_days(feed: DataFrame, as_of, sources=SOURCES) -> DataFrame:
    """Distinct (source, user_id, date) with a feed row before ``as_of``."""
    return (feed.where((F.col("time") < F.lit(as_instant(as_of))) & F.col("source").isin(list(sources)))
                .select("source", "user_id", utc_date("time").alias("date"))
                .distinct())


def _with_start(activity: DataFrame) -> DataFrame:
    w = Window.partitionBy("source", "user_id")
    return activity.withColumn("start_date", F.min("date").over(w))


def cohort_cutoff(as_of, days: int = 30) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def cohort_activity(feed: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Activity rows of users whose start date is on or after ``as_of``'s date minus ``days``."""
    return _with_start(activity_days(feed, as_of)).where(F.col("start_date") >= F.lit(cohort_cutoff(as_of, days)))


def first_seen_cohorts(feed: DataFrame, as_of, days: int = 30) -> DataFrame:
    """(source, user_id, start_date) of the kept users."""
    first = activity_days(feed, as_of).groupBy("source", "user_id").agg(F.min("date").alias("start_date"))
    return first.where(F.col("start_date") >= F.lit(cohort_cutoff(as_of, days)))


def new_users_daily(feed: DataFrame, as_of, sources=SOURCES) -> DataFrame:
    """Per (date, source) before ``as_of``: active users, users first seen that day and their share.

    The whole history is read, so a user's first day is exact; the spike of a
    campaign shows as a day whose new users are a large share of its audience.
    Each distinct (source, user, date) row is tagged with the user's first day
    (a window over at most one row per day of a user), and both counts come
    from one aggregate over those rows: the events are scanned once.
    """
    days = _with_start(activity_days(feed, as_of, sources))
    out = days.groupBy("date", "source").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("date") == F.col("start_date")).alias("new_users"))
    return out.select("date", "source", F.col("active_users").cast("long").alias("active_users"),
                      F.col("new_users").cast("long").alias("new_users"),
                      ratio("new_users", "active_users").alias("new_share"))


def cohort_sizes(feed: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Users per (source, start_date)."""
    return first_seen_cohorts(feed, as_of, days).groupBy("source", "start_date").agg(F.count("*").alias("users"))


def cohort_retention(feed: DataFrame, as_of, days: int = 30, digits: int = 3) -> DataFrame:
    """Per (source, start_date, date) with activity: active users, cohort size, retention and churn.

    retention_rate = active / size rounded half to even; churn_rate = 1 - retention_rate.
    """
    cells = cohort_activity(feed, as_of, days).groupBy("source", "start_date", "date").agg(
        F.count("*").alias("active_users"))
    # A cohort's size is its day-0 cell; the cell table has one row per
    # (source, cohort, date), so this window is small.
    cohort = Window.partitionBy("source", "start_date")
    joined = cells.withColumn("cohort_size", F.max(F.when(F.col("date") == F.col("start_date"),
                                                          F.col("active_users"))).over(cohort))
    rate = round_half_even(ratio("active_users", "cohort_size"), digits)
    return joined.select("source", "start_date", "date", "active_users", "cohort_size",
                         rate.alias("retention_rate"), (1.0 - rate).alias("churn_rate"))


def max_churn_by_date(retention: DataFrame) -> DataFrame:
    """Highest churn among all cohorts, per source and calendar date."""
    return retention.groupBy("source", "date").agg(F.max("churn_rate").alias("max_churn"))


def retention_long(retention: DataFrame) -> DataFrame:
    """Cells as (metric, source, value) for the retention and churn tests."""
    return retention.select("source", "retention_rate", "churn_rate").unpivot(
        ["source"], ["retention_rate", "churn_rate"], "metric", "value")


def retention_matrix(retention: DataFrame, max_age: int = 7) -> DataFrame:
    """Cohort x days-since-start table: day_0 .. day_{max_age} retention rates, NULL where absent."""
    aged = retention.withColumn("age", F.datediff("date", "start_date")).where(F.col("age") <= max_age)
    wide = (aged.groupBy("source", "start_date", "cohort_size")
                .pivot("age", list(range(max_age + 1))).agg(F.first("retention_rate")))
    return wide.select("source", "start_date", "cohort_size",
                       *[F.col(str(k)).cast("double").alias(f"day_{k}") for k in range(max_age + 1)])


def pooled_by_age(cohorts: DataFrame, cells: DataFrame, keys, as_of) -> DataFrame:
    """Retention by days since start, pooled over the cohorts of each ``keys`` group.

    ``cohorts`` holds one row per cohort (``keys``, start_date, cohort_size),
    ``cells`` the active users per (``keys``, start_date, date). A cohort
    counts at age k while start_date + k is before ``as_of``'s date, so young
    cohorts do not dilute the late ages. Both inputs have one row per cohort
    or cohort day, so the age spine stays small at any event volume.
    """
    keys = list(keys)
    end = as_date(as_of)
    spine = (cohorts.where(F.col("start_date") < F.lit(end))
                    .select(*keys, "start_date", "cohort_size",
                            F.explode(F.sequence(F.lit(0), F.datediff(F.lit(end), F.col("start_date")) - 1))
                             .alias("age_days")))
    sizes = spine.groupBy(*keys, "age_days").agg(F.count("*").alias("cohorts"),
                                                 F.sum("cohort_size").alias("cohort_users"))
    active = (cells.select(*keys, F.datediff("date", "start_date").alias("age_days"), "active_users")
                   .groupBy(*keys, "age_days").agg(F.sum("active_users").alias("active_users")))
    on = [*keys, "age_days"]
    # Null-safe keys: a group key may be NULL (no campaign cohort found).
    found = active.select(*[F.col(k).alias(f"_{k}") for k in on], "active_users")
    out = sizes.join(found, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in on], "left")
    return out.select(*keys, F.col("age_days").cast("int").alias("age_days"),
                      F.col("cohorts").cast("long").alias("cohorts"),
                      F.col("cohort_users").cast("long").alias("cohort_users"),
                      F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
                      ratio(F.coalesce(F.col("active_users"), F.lit(0)), "cohort_users").alias("retention_rate"))


def campaign_cohort_retention(retention: DataFrame, as_of, source: str = "ads",
                              start_date=None) -> DataFrame:
    """Retention by age of the campaign cohort against the other cohorts of ``source`` pooled.

    The campaign cohort is ``start_date`` or, by default, the largest cohort
    (earliest on a tie). The cohort table has one row per start date, so its
    windows are tiny.
    """
    cells = retention.where(F.col("source") == source)
    cohorts = cells.select("start_date", "cohort_size").distinct()
    order = Window.orderBy(F.col("cohort_size").desc(), F.col("start_date").asc())
    if start_date is None:
        chosen = F.row_number().over(order) == 1
    else:
        chosen = F.col("start_date") == F.lit(as_date(start_date))
    labelled = cohorts.select("start_date", "cohort_size", chosen.alias("is_campaign")).select(
        "*", F.max(F.when(F.col("is_campaign"), F.col("start_date"))).over(Window.partitionBy()).alias("campaign_start"),
        F.when(F.col("is_campaign"), F.lit("campaign")).otherwise(F.lit("other_ads")).alias("cohort"))
    keys = ["cohort", "campaign_start"]
    labelled_cells = cells.join(labelled.select("start_date", *keys), "start_date", "inner")
    return pooled_by_age(labelled, labelled_cells, keys, as_of).drop("cohorts")


def campaign_return_frequency(feed: DataFrame, as_of, days: int = 30, follow_up: int = 14, source: str = "ads") -> DataFrame:
    """How many users of the campaign cohort, and of the other cohorts of ``source``, came back on how many days.

    Cohorts are those of ``campaign_cohort_retention``. Each user is followed for
    ``follow_up`` days after their start; cohorts whose follow-up is not over are left out.
    Users are reduced to a table of start dates and active days before cohorts are told apart.
    """
    own = (feed.where((F.col("time") < F.lit(as_instant(as_of))) & (F.col("source") == source))
               .groupBy("user_id", utc_date("time").alias("date")).agg(F.count("*").alias("rows")))
    age = F.datediff("date", F.min("date").over(Window.partitionBy("user_id")))
    followed = F.col("age").between(1, follow_up)
    users = own.withColumn("age", age).groupBy("user_id").agg(
        F.min("date").alias("start_date"), F.count_if(followed).cast("int").alias("active_days"),
        F.sum(F.when(followed, F.col("rows")).otherwise(0)).alias("actions"))
    cells = (users.where(F.col("start_date") >= F.lit(cohort_cutoff(as_of, days)))
                  .groupBy("start_date", "active_days").agg(F.count("*").alias("users"), F.sum("actions").alias("actions")))
    sized = cells.withColumn("size", F.sum("users").over(Window.partitionBy("start_date")))
    largest = F.min(F.struct(-F.col("size"), "start_date")).over(Window.partitionBy())["start_date"]
    cohort = F.when(F.col("start_date") == largest, "campaign").otherwise("other_ads")
    pooled = (sized.withColumn("cohort", cohort)
                   .where(F.date_add("start_date", follow_up) < F.lit(as_date(as_of)))
                   .groupBy("cohort", "active_days").agg(F.sum("users").alias("users"), F.sum("actions").alias("actions")))
    share = F.col("users") / F.sum("users").over(Window.partitionBy("cohort"))
    return pooled.select("cohort", "active_days", "users", share.alias("user_share"), "actions")


def retention_curve(retention: DataFrame, as_of) -> DataFrame:
    """Per source and days since start: retention pooled over all cohorts old enough to have that age.

    The curve the cohort heat maps summarise: how many of a source's new users
    are still active k days later, weighted by cohort size.
    """
    cohorts = retention.select("source", "start_date", "cohort_size").distinct()
    return pooled_by_age(cohorts, retention, ["source"], as_of)


def second_day_churn(retention: DataFrame, as_of) -> DataFrame:
    """Per source, pooled over cohorts whose next day is before ``as_of``: the share of new users
    not seen again on the day after their start."""
    age = F.datediff("date", "start_date")
    pooled = (retention.where(F.date_add("start_date", 1) < F.lit(as_date(as_of))).groupBy("source").agg(
        F.sum(F.when(age == 0, F.col("cohort_size"))).alias("cohort_users"),
        F.coalesce(F.sum(F.when(age == 1, F.col("active_users"))), F.lit(0)).alias("returned_users")))
    return pooled.select("source", F.col("cohort_users").cast("long").alias("cohort_users"),
                         F.col("returned_users").cast("long").alias("returned_users"),
                         (1.0 - ratio("returned_users", "cohort_users")).alias("second_day_churn"))


def survival_curves(feed: DataFrame, as_of, cut, days: int = 30) -> DataFrame:
    """Per (source, age_days) from 0: users at risk, those who left at that age, and the share still there after it (Kaplan-Meier).

    Users are those of ``first_seen_cohorts`` who started by ``cut``. Whoever has no activity
    after ``cut`` has left, on the day of their last one. All others are still active: they
    count as at risk up to ``cut`` and then drop out of the counts without having left, so
    young cohorts don't make their source look better or worse. One pass over the events;
    what follows has one row for each source and day.
    """
    end = F.lit(as_date(cut))
    users = activity_days(feed, as_of).groupBy("source", "user_id").agg(F.min("date").alias("start"), F.max("date").alias("last"))
    users = users.where((F.col("start") >= F.lit(cohort_cutoff(as_of, days))) & (F.col("start") <= end))
    ended = users.groupBy("source", F.datediff(F.least("last", end), "start").alias("age_days")).agg(
        F.count("*").alias("users"), F.count_if(F.col("last") <= end).alias("left_users"))
    ages = ended.groupBy("source").agg(F.explode(F.sequence(F.lit(0), F.max("age_days"))).alias("age_days"))
    by_age = Window.partitionBy("source").orderBy("age_days")
    return (ages.join(ended, ["source", "age_days"], "left").fillna(0, ["users", "left_users"])
                .withColumn("at_risk", F.sum("users").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
                .withColumn("survival", F.product(1 - F.col("left_users") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0)))
                .select("source", "age_days", "at_risk", "left_users", "survival"))


def log_rank(curves: DataFrame, a: str = "ads", b: str = "organic") -> DataFrame:
    """One row: chi_square and p_value of the hypothesis that users of both sources leave alike at every age."""
    def of(source: str, column: str):
        return F.max(F.when(F.col("source") == source, F.col(column)))

    ages = curves.groupBy("age_days").agg(of(a, "at_risk").alias("a"), of(b, "at_risk").alias("b"), of(a, "left_users").alias("left_a"),
                                          of(b, "left_users").alias("left_b")).where("a is not null and b is not null")
    n, left = F.col("a") + F.col("b"), F.col("left_a") + F.col("left_b")
    share = F.col("a") / n
    sums = ages.agg(F.sum(F.col("left_a") - left * share).alias("more"),
                    F.sum(F.try_divide(left * share * (1 - share) * (n - left), (n - 1).cast("double"))).alias("variance"))
    return sums.select(F.try_divide(F.col("more") ** 2, F.col("variance")).alias("chi_square")).select(
        "chi_square", chi_square_p(F.col("chi_square"), F.lit(1)).alias("p_value"))
