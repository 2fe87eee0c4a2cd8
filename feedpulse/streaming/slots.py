"""15-minute slot metrics from a stream of events, each slot emitted once when it closes.

Two aggregations follow each other: counters and the set of users per slot and user bucket,
then counters per slot. Both run under the same event-time watermark in append mode, so a
slot appears when no event may reach it any more, with exact distinct users, and its state
is dropped. A state row holds the users of one bucket, 8 bytes each, since a row for each
user would cost far more time to store and drop than to count. The RocksDB state store
keeps them off the heap.

Slots are appended to a Parquet folder by Spark's own file sink, whose log makes every
micro-batch count exactly once, also after a restart. ``lateness`` is how long a slot
waits for late events: later ones are dropped, and the batch operators recover them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import as_instant, ratio, round_half_even
from feedpulse.operators.metrics import is_like, is_view

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Sets into which the users of a slot are dealt; running streams keep their number in the state.
USER_BUCKETS = 64

#: Columns of the slot tables.
SLOTS = {"feed": "ts timestamp, users long, views long, likes long, ctr double",
         "messenger": "ts timestamp, users_mes long, sent_messages long"}


def read_event_stream(spark: SparkSession, folder: str, schema: T.StructType | str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already names another provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def closed_slots(events: DataFrame, service: str = "feed", lateness: str = "5 days",
                 min_time: dt.datetime | None = None, minutes: int = 15) -> DataFrame:
    """The metrics of every slot that has closed, from a streaming event table.

    Rows older than ``min_time`` (device clock resets) are ignored. A row without a user
    only tells the time: where no events follow, it closes the slots before it.
    """
    if service not in SLOTS:
        raise ValueError(f"service must be one of {tuple(SLOTS)}")
    rows = events if min_time is None else events.where(F.col("time") >= F.lit(as_instant(min_time)))
    counters = ([F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")] if service == "feed"
                else [F.count("receiver_id").alias("sent_messages")])
    bucket = F.pmod(F.hash("user_id"), F.lit(USER_BUCKETS)).alias("bucket")
    per_bucket = (rows.withWatermark("time", lateness).groupBy(F.window("time", f"{minutes} minutes").alias("slot"), bucket)
                  .agg(F.collect_set("user_id").alias("user_ids"), *counters))
    users = "users" if service == "feed" else "users_mes"
    names = ["views", "likes"] if service == "feed" else ["sent_messages"]
    slots = per_bucket.groupBy("slot").agg(F.sum(F.size("user_ids").cast("long")).alias(users), *[F.sum(n).alias(n) for n in names])
    out = slots.where(F.col(users) > 0).select(F.col("slot.start").alias("ts"), users, *names)
    return out.withColumn("ctr", round_half_even(ratio("likes", "views"), 4)) if service == "feed" else out


def append_to_folder(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Append the rows of a stream to a Parquet folder, each exactly once; returns the running query."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)
