"""15-minute metrics and anomaly alerts.

Slots are UTC quarter hours; an event exactly on a boundary opens the slot
that starts there. Six metrics are watched: feed users, views, likes and CTR,
messenger senders (``users_mes``) and messages sent. Each is compared with
an interquartile band of the five slots before it, widened by ``a`` IQRs and
smoothed over neighbouring slots. Positions count slots present, not clock
time, so an empty slot simply has no row.

The series is bounded by time (96 slots a day per metric), not by data size,
so windows partitioned by metric stay small however large the event tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import (as_instant, floor_to_slot, hhmm, ratio, round_half_even,
                                         slot_start, time_between, utc_date)
from feedpulse.operators.metrics import is_like, is_view

FEED_METRICS = ("users", "views", "likes", "ctr")
MESSENGER_METRICS = ("users_mes", "sent_messages")
ALERT_METRICS = FEED_METRICS + MESSENGER_METRICS


def alert_window(as_of) -> tuple[dt.datetime, dt.datetime]:
    """From the start of the day before ``as_of`` to the start of the slot holding ``as_of``."""
    as_of = as_instant(as_of).astimezone(dt.timezone.utc)
    start = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=1)
    return start, floor_to_slot(as_of)


def _slot_columns(ts="ts"):
    return [F.col(ts), utc_date(ts).alias("date"), hhmm(ts).alias("hm")]


def slot_spine(spark, lo, hi, minutes: int = 15) -> DataFrame:
    """Every slot start in [lo, hi): at most 96 rows a day, whatever the event volume."""
    step = minutes * 60_000_000
    first = floor_to_slot(lo, minutes)
    start = int(first.timestamp()) * 1_000_000
    count = max(0, -(-int((as_instant(hi) - first).total_seconds() * 1_000_000) // step))
    return spark.range(count).select(F.timestamp_micros(F.lit(start) + F.col("id") * step).alias("ts"))


def _fill(slots: DataFrame, lo, hi, minutes: int, counters) -> DataFrame:
    spine = slot_spine(slots.sparkSession, lo, hi, minutes)
    return spine.join(slots, "ts", "left").select(
        "ts", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters])


def feed_slots(feed: DataFrame, lo, hi, minutes: int = 15, fill_gaps: bool = False) -> DataFrame:
    """Per slot with rows in [lo, hi): ts, users (distinct), views, likes, ctr (4 places).

    Empty slots have no row, so a total outage raises no new alert; with
    ``fill_gaps`` every slot of the window is present, empty ones with zeros
    (and a NULL CTR).
    """
    per_user = (feed.where(time_between("time", lo, hi))
                    .groupBy(slot_start("time", minutes).alias("ts"), "user_id")
                    .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))
    agg = per_user.groupBy("ts").agg(F.count("*").alias("users"), F.sum("views").alias("views"),
                                     F.sum("likes").alias("likes"))
    if fill_gaps:
        agg = _fill(agg, lo, hi, minutes, ["users", "views", "likes"])
    return agg.select("ts", "users", "views", "likes", round_half_even(ratio("likes", "views"), 4).alias("ctr"))


def messenger_slots(messages: DataFrame, lo, hi, minutes: int = 15, fill_gaps: bool = False) -> DataFrame:
    """Per slot with rows in [lo, hi): ts, users_mes (distinct senders), sent_messages (non-NULL receiver).

    ``fill_gaps`` adds the empty slots of the window with zeros.
    """
    per_user = (messages.where(time_between("time", lo, hi))
                        .groupBy(slot_start("time", minutes).alias("ts"), "user_id")
                        .agg(F.count("receiver_id").alias("sent")))
    agg = per_user.groupBy("ts").agg(F.count("*").alias("users_mes"), F.sum("sent").alias("sent_messages"))
    return _fill(agg, lo, hi, minutes, list(MESSENGER_METRICS)) if fill_gaps else agg


def feed_metrics_15m(feed: DataFrame, as_of, fill_gaps: bool = False) -> DataFrame:
    """Feed slots since the start of yesterday, the open slot excluded: ts, date, hm, users, views, likes, ctr."""
    lo, hi = alert_window(as_of)
    return feed_slots(feed, lo, hi, fill_gaps=fill_gaps).select(*_slot_columns(), *FEED_METRICS)


def messenger_metrics_15m(messages: DataFrame, as_of, fill_gaps: bool = False) -> DataFrame:
    """Messenger slots over the same window: ts, date, hm, users_mes, sent_messages."""
    lo, hi = alert_window(as_of)
    return messenger_slots(messages, lo, hi, fill_gaps=fill_gaps).select(*_slot_columns(), *MESSENGER_METRICS)


def metric_long(feed_slots_df: DataFrame, messenger_slots_df: DataFrame) -> DataFrame:
    """The six metrics as one long (metric, ts, value) series."""
    f = feed_slots_df.select("ts", *[F.col(m).cast("double").alias(m) for m in FEED_METRICS]).unpivot(
        ["ts"], list(FEED_METRICS), "metric", "value")
    m = messenger_slots_df.select("ts", *[F.col(c).cast("double").alias(c) for c in MESSENGER_METRICS]).unpivot(
        ["ts"], list(MESSENGER_METRICS), "metric", "value")
    return f.unionByName(m).select("metric", "ts", "value")


def rolling_iqr_bands(series: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """Per (metric, ts): interpolated quartiles of the ``n`` previous values, top and bottom bands.

    NULL unless all ``n`` previous rows exist and are non-NULL.
    """
    prev = Window.partitionBy("metric").orderBy("ts").rowsBetween(-n, -1)
    full = F.count("value").over(prev) == n
    q25 = F.when(full, F.percentile("value", 0.25).over(prev))
    q75 = F.when(full, F.percentile("value", 0.75).over(prev))
    out = series.select("metric", "ts", "value", q25.alias("q25"), q75.alias("q75"))
    iqr = F.col("q75") - F.col("q25")
    return out.withColumn("top", F.col("q75") + a * iqr).withColumn("bottom", F.col("q25") - a * iqr)


def smoothed_bands(bands: DataFrame, before: int = 2, after: int = 2) -> DataFrame:
    """Mean of the non-NULL raw bands over rows ``-before .. +after`` of the same metric."""
    w = Window.partitionBy("metric").orderBy("ts").rowsBetween(-before, after)
    return bands.select("metric", "ts", "value", F.avg("top").over(w).alias("top"),
                        F.avg("bottom").over(w).alias("bottom"))


def flag(df: DataFrame) -> DataFrame:
    """is_alert: value strictly outside [bottom, top]; false without a band or a value."""
    out = (F.col("value") > F.col("top")) | (F.col("value") < F.col("bottom"))
    return df.withColumn("is_alert", F.coalesce(out, F.lit(False)))


def judged_series(series: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """Every slot judged as the alert would judge it when it was the latest.

    The band of a row is the mean of the raw bands of that row and the two
    before it (no look-ahead), which is the centred mean at the last row.
    """
    return flag(smoothed_bands(rolling_iqr_bands(series, a, n), before=2, after=0))


def latest_anomalies(series: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """Per metric, its last slot: value, smoothed band and is_alert."""
    judged = judged_series(series, a, n)
    last = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    return (judged.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1)
                  .select("metric", "ts", "value", "top", "bottom", "is_alert"))


def alert_messages(series: DataFrame, a: float = 4.0, n: int = 5) -> DataFrame:
    """One row per metric whose latest slot alerts, with its deviation from the previous slot."""
    judged = judged_series(series, a, n)
    by_time = Window.partitionBy("metric").orderBy("ts")
    with_prev = judged.withColumn("_prev", F.lag("value").over(by_time))
    last = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    latest = (with_prev.withColumn("_rn", F.row_number().over(last))
                       .where((F.col("_rn") == 1) & F.col("is_alert")))
    deviation = round_half_even(100.0 * F.abs(1.0 - F.try_divide(F.col("value"), F.col("_prev"))), 1)
    dev_text = F.when(F.col("deviation_pct").isNull(), "n/a").otherwise(F.format_string("%.1f%%", F.col("deviation_pct")))
    message = F.concat(F.lit("Metric "), F.col("metric"), F.lit(": current value "),
                       F.format_string("%.2f", F.col("value")), F.lit(", deviation from the previous slot "),
                       dev_text)
    return (latest.withColumn("deviation_pct", deviation)
                  .select("metric", "ts", "value", "top", "bottom", "deviation_pct", message.alias("message")))


def day_ago_deviation(series: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each slot against the same slot exactly 24 hours earlier; alert when |deviation| > threshold."""
    day = 24 * 60 * 60
    earlier = Window.partitionBy("metric").orderBy(F.unix_seconds("ts")).rangeBetween(-day, -day)
    joined = series.select("*", F.count("*").over(earlier).alias("found"), F.first("value").over(earlier).alias("day_ago_value")).where("found > 0")
    dev = F.try_divide(F.col("value"), F.col("day_ago_value")) - 1.0
    return joined.select("metric", "ts", "value", "day_ago_value", dev.alias("deviation")).withColumn(
        "is_alert", F.coalesce(F.abs(F.col("deviation")) > threshold, F.lit(False)))


def seasonal_drops(series: DataFrame, week: int = 672, near: int = 4, fewest: int = 18, allowance: float = 0.5, alarm: float = 10.0) -> DataFrame:
    """Slow drops: each slot against the same time of earlier weeks, with what is missing added up.

    ``series`` has every slot of its span, without gaps. A value's share of the mean of the
    week before it takes growth out. Its peers are the slots up to ``near`` places from the
    same time one, two or more weeks earlier; their median and spread tell what share is
    usual. Shortfalls beyond ``allowance`` spreads add up to ``drop_sum`` and surpluses take
    off again (a cumulative sum), so a small drop that lasts raises an alarm although no
    single slot stands out, and although bands of the last slots would follow it down.
    """
    by_time = Window.partitionBy("metric").orderBy("ts")
    before = by_time.rowsBetween(-week, -1)
    level = F.when(F.count("*").over(before) == week, F.nullif(F.avg("value").over(before), F.lit(0.0)))
    slots = (series.withColumn("level", level).withColumn("share", F.col("value") / F.col("level"))
                   .withColumn("at", F.row_number().over(by_time)).withColumn("last", F.count("*").over(Window.partitionBy("metric"))))
    # Each slot is a peer of the same time in every later week of the series.
    later = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil((F.col("last") - F.col("at") + near) / week).cast("int"))))
    peers = (slots.where("share is not null").select("metric", "share", "at", later.alias("weeks"))
                  .select("metric", "share", (F.col("at") + F.col("weeks") * week).alias("middle"))
                  .select("metric", "share", F.explode(F.sequence(F.col("middle") - near, F.col("middle") + near)).alias("at")))
    usual = peers.groupBy("metric", "at").agg(F.count("*").alias("peers"), F.percentile("share", [0.25, 0.5, 0.75]).alias("q")).where(F.col("peers") >= fewest)
    known = slots.join(usual.select("metric", "at", F.col("q")[1].alias("m"), ((F.col("q")[2] - F.col("q")[0]) / 1.349).alias("s")), ["metric", "at"], "left")
    score = F.when(F.col("s") > 0, (F.col("share") - F.col("m")) / F.col("s"))
    scored = known.withColumn("score", F.when(score.isNotNull(), F.greatest(F.lit(-3.0), F.least(F.lit(3.0), score))))
    # max(0, previous + step) is the running sum of the steps less its lowest point so far.
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    total = scored.withColumn("total", F.sum(F.coalesce(-F.col("score") - allowance, F.lit(0.0))).over(so_far))
    drop = F.col("total") - F.least(F.lit(0.0), F.min("total").over(so_far))
    return total.select("metric", "ts", "value", (F.col("m") * F.col("level")).alias("expected"), "score", drop.alias("drop_sum")).withColumn(
        "is_alert", F.col("drop_sum") > alarm)
