"""The ``activity_cube`` table: a Parquet table partitioned by ``event_date``.

Loading a day replaces exactly that day's partition with a static
``INSERT OVERWRITE ... PARTITION``, so a rerun, or a run after a failed one,
leaves the same table as a single successful load, and a day whose cube is
empty ends with no rows. Other dates are never touched, including the repeats
that older loads left behind.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date
from feedpulse.schemas import ACTIVITY_CUBE, CUBE_COUNTERS
from feedpulse.sources.hadoop_fs import FileSystem

DATA_COLUMNS = ["dimension", "dimension_value", *CUBE_COUNTERS]


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_cube_table(spark: SparkSession, location: str, table: str = "activity_cube") -> str:
    """Register the table at ``location`` in the session catalog, creating it if absent.

    Partitions already on storage are picked up, so the table may have been
    written by an earlier session or another engine.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table):
        raise ValueError(f"not a plain table name: {table!r}")
    folder = FileSystem(spark, location)
    folder.create()
    if spark.catalog.tableExists(table):
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").first()
        if found is None or FileSystem(spark, found["data_type"]).address() != folder.address():
            raise ValueError(f"table {table} already points at {found and found['data_type']}")
    else:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACTIVITY_CUBE.fields
                         if f.name != "event_date")
        spark.sql(f"CREATE TABLE {table} ({cols}, event_date date) USING parquet "
                  f"PARTITIONED BY (event_date) LOCATION '{_quoted(location)}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def as_stored(cube: DataFrame) -> DataFrame:
    """Cube rows in the table's column order and 32-bit counter types."""
    return cube.select(*[F.col(c).cast("string") if c in ("dimension", "dimension_value")
                         else F.col(c).cast("int") for c in DATA_COLUMNS])


def replace_day(spark: SparkSession, table: str, day, rows: DataFrame) -> None:
    """Replace the partition of ``day`` with ``rows`` (cube columns, without event_date)."""
    view = f"_cube_day_{uuid.uuid4().hex}"
    as_stored(rows).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_date = DATE '{as_date(day).isoformat()}') "
                  f"SELECT {', '.join(DATA_COLUMNS)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_cube_table(spark: SparkSession, table: str) -> DataFrame:
    """The whole table in the declared column order."""
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).select(*[f.name for f in ACTIVITY_CUBE.fields])


def export_tsv(cube: DataFrame, path: str) -> None:
    """Write cube rows as tab-separated text files with one header line.

    Dates print as yyyy-MM-dd and integers in plain decimal; fields are quoted
    only when they hold a tab, quote or line break. The folder at ``path``
    must not exist yet.
    """
    ordered = cube.select(*[f.name for f in ACTIVITY_CUBE.fields])
    (ordered.write.mode("errorifexists")
            .option("sep", "\t").option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("quoteAll", False).option("escapeQuotes", True).option("emptyValue", "")
            .csv(path))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back using the header, every column as text."""
    return (spark.read.option("sep", "\t").option("header", True).option("inferSchema", False)
                 .option("multiLine", True).csv(path))
