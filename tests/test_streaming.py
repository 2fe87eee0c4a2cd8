"""Streamed slots and verdicts equal the batch ones, also across restarts. The event rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import anomaly
from feedpulse.session import new_run_dir
from feedpulse.streaming import alerts, slots
from tests.conftest import spark_rows

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
DAY = (T0, T0 + dt.timedelta(days=1))


@pytest.fixture(scope="module", autouse=True)
def rocksdb(spark):
    slots.use_rocksdb_state(spark)


def events(spark, schema, rows):
    """Rows of (user, what they did or wrote to, minute)."""
    names = ("user_id", "action" if schema is schemas.FEED_ACTIONS else "receiver_id")
    made = [dict(zip(names, row, strict=False)) | {"time": T0 + dt.timedelta(minutes=row[2])} for row in rows]
    return spark.createDataFrame(made, schema)


def stream_slots(spark, run, service, schema, rows, lateness="1 hour"):
    rows.coalesce(1).write.mode("append").parquet(f"{run}/{service}-in")
    closed = slots.closed_slots(slots.read_event_stream(spark, f"{run}/{service}-in", schema), service, lateness)
    slots.append_to_folder(closed, f"{run}/{service}", f"{run}/{service}-ckpt").awaitTermination()
    return spark.read.schema(slots.SLOTS[service]).parquet(f"{run}/{service}")


def test_each_slot_is_emitted_once_when_it_closes(spark):
    run, schema = new_run_dir(spark, "stream-test"), schemas.FEED_ACTIONS
    first = events(spark, schema, [(1, "view", 0), (1, "like", 1), (2, "view", 15), (3, "view", 14.9), (4, "view", 100)])
    # A repeat, a row on a slot boundary, one that is late but in time, and one too late for its slot.
    second = events(spark, schema, [(4, "view", 100), (2, "view", 45), (5, "like", 46), (9, "view", 2)])
    last = events(spark, schema, [(None, None, 600)])
    found = stream_slots(spark, run, "feed", schema, first)
    assert [r["ts"] for r in found.orderBy("ts").select(F.unix_timestamp("ts").alias("ts")).collect()] == [
        int((T0 + dt.timedelta(minutes=m)).timestamp()) for m in (0, 15)]  # 100 minutes less an hour: two slots have closed
    stream_slots(spark, run, "feed", schema, second)
    found = stream_slots(spark, run, "feed", schema, last)
    in_time = first.unionByName(second.where("user_id != 9"))
    assert spark_rows(found) == spark_rows(anomaly.feed_slots(in_time, *DAY))


@pytest.mark.parametrize("service,schema,did", [("feed", schemas.FEED_ACTIONS, "view"), ("messenger", schemas.MESSAGE_ACTIONS, 7)])
def test_state_grows_with_slots_and_not_with_users(spark, service, schema, did):
    run, users = new_run_dir(spark, "state-test"), 20 * slots.USER_BUCKETS
    rows = events(spark, schema, [(u, did, 0) for u in range(users)])
    for part in (rows, rows, events(spark, schema, [(None, None, 600)])):  # the same users come again after a restart
        part.coalesce(1).write.mode("append").parquet(f"{run}/in")
        closed = slots.closed_slots(slots.read_event_stream(spark, f"{run}/in", schema), service, "1 hour")
        query = slots.append_to_folder(closed, f"{run}/out", f"{run}/ckpt")
        query.awaitTermination()
        assert max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) <= slots.USER_BUCKETS + 1
    found = spark.read.schema(slots.SLOTS[service]).parquet(f"{run}/out").collect()
    assert [(r[1], r[2]) for r in found] == [(users, 2 * users)]


def test_verdicts_equal_the_batch_ones_across_restarts(spark):
    run = new_run_dir(spark, "alert-test")
    # Users vary by slot, slot 20 has a spike, slots 30 to 32 only likes and so no CTR; the messenger runs ahead.
    feed = [(u, "like" if s in (30, 31, 32) or u % 4 == s % 3 else "view", 15 * s + u % 15) for s in range(48) for u in range(1, 60 if s == 20 else 5 + s % 4)]
    sent = [(u, u + 1 if u % 5 else None, 15 * s) for s in range(60) for u in range(1, 4 + s * s % 7)]
    services = {"feed": (schemas.FEED_ACTIONS, feed), "messenger": (schemas.MESSAGE_ACTIONS, sent)}
    for low, high in ((0, 50), (50, 400), (400, 2000), (2000, 3000)):
        for service, (schema, rows) in services.items():
            part = [r for r in rows if low <= r[2] < high] or [(None, None, high)]
            stream_slots(spark, run, service, schema, events(spark, schema, part), lateness="0 minutes")
        streams = [slots.read_event_stream(spark, f"{run}/{service}", schema) for service, schema in slots.SLOTS.items()]
        slots.append_to_folder(alerts.judged_slots(*streams), f"{run}/verdicts", f"{run}/verdicts-ckpt").awaitTermination()
    found = spark_rows(spark.read.schema(alerts.VERDICTS).parquet(f"{run}/verdicts"))
    series = anomaly.metric_long(anomaly.feed_slots(events(spark, schemas.FEED_ACTIONS, feed), *DAY),
                                 anomaly.messenger_slots(events(spark, schemas.MESSAGE_ACTIONS, sent), *DAY))
    expected = spark_rows(anomaly.judged_series(series).select("metric", "ts", "value", "top", "bottom", "is_alert"))
    assert found == expected and any(r[-1] for r in found) and len(found) == 4 * 48 + 2 * 60


def test_unknown_service_is_refused(spark):
    with pytest.raises(ValueError):
        slots.closed_slots(events(spark, schemas.FEED_ACTIONS, [(1, "view", 0)]), "mail")
