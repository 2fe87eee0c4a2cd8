"""The named jobs of the library.

Each job is a function of ``(spark, tables_dir)``: it reads ``feed_actions``,
``message_actions`` and, where needed, ``activity_cube`` from Parquet under
``tables_dir`` with their declared schemas, applies the operators with the
job's parameters and returns a lazy DataFrame. Where a job's result can be
stated in plain SQL, the SQL sits beside it as ``<job>.sql`` (DuckDB dialect,
over views named after the tables) and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import new_run_dir
from feedpulse.sources import events


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.read_feed_actions(spark, table_path(tables_dir, "feed_actions"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.read_message_actions(spark, table_path(tables_dir, "message_actions"))


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.read_activity_cube(spark, table_path(tables_dir, "activity_cube"))


class RunTables:
    """The tables that one run of a job leaves beside its result, as Parquet in a folder of its own.

    The folder is ``<spark.checkpoint.dir>/<job>/<run>``; charts and later steps read it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self.folder = spark, new_run_dir(spark, job)

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read back, so that what builds on it computes it no more."""
        table.write.parquet(path := f"{self.folder}/{name}")
        return self._spark.read.parquet(path)


def reference_sql(package: str, name: str) -> str:
    """The SQL stored beside a job, ``<name>.sql`` in the job's plan package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
