"""Declared schemas of the input event tables and of the daily activity cube.

User attributes (gender, age, os, ...) are copied onto every event row, as the
app logs them; there is no separate user table.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

# The stored cube keeps 32-bit counters, as the table was first created.
ACTIVITY_CUBE = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("views", T.IntegerType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("messages_received", T.IntegerType()),
    T.StructField("messages_sent", T.IntegerType()),
    T.StructField("users_received", T.IntegerType()),
    T.StructField("users_sent", T.IntegerType()),
])

CUBE_COUNTERS = ["views", "likes", "messages_received", "messages_sent",
                 "users_received", "users_sent"]

PROFILE = ["gender", "age", "os"]
