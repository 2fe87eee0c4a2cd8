"""Read the event tables under declared schemas.

Every job starts here: the declared schema is checked against the files'
own schema (names and types), so a producer that changes a column type fails
the job up front instead of yielding NULLs or wrong casts later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse import schemas
from feedpulse.functions.columns import time_in_days


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    found_cols = dict(_describe(found))
    problems = []
    for name, kind in _describe(declared):
        if name not in found_cols:
            problems.append(f"missing column {name} {kind}")
        elif found_cols[name] != kind:
            problems.append(f"column {name} is {found_cols[name]}, declared {kind}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, table: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema, failing on a mismatch.

    Only the footer schema is inspected, so the check costs no data scan.
    """
    check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def read_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.FEED_ACTIONS, "feed_actions")


def read_message_actions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.MESSAGE_ACTIONS, "message_actions")


def read_activity_cube(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.ACTIVITY_CUBE, "activity_cube")


def in_days(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose UTC date of ``time`` lies in ``[start, end]``; pushed into the scan."""
    return events.where(time_in_days("time", start, end))


def scan_feed_actions(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Feed events of an inclusive UTC date range, all columns unchanged."""
    return in_days(read_feed_actions(spark, path), start, end)


def scan_message_actions(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Messenger events of an inclusive UTC date range, all columns unchanged."""
    return in_days(read_message_actions(spark, path), start, end)
