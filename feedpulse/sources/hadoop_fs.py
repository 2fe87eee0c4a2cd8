"""Small markers and notes on any Hadoop-supported file system (local, HDFS, S3, ...)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Files under one base folder, through the JVM's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, base: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._base = jvm.org.apache.hadoop.fs.Path(base)
        self._fs = self._base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._base, name)

    def create(self) -> None:
        """Make the base folder where it is missing."""
        self._fs.mkdirs(self._base)

    def address(self) -> str:
        """The base folder's full address, with scheme and host."""
        return str(self._fs.makeQualified(self._base).toString()).rstrip("/")

    def exists(self, name: str) -> bool:
        return bool(self._fs.exists(self._path(name)))

    def write_text(self, name: str, text: str) -> None:
        out = self._fs.create(self._path(name), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    @staticmethod
    def fresh_name() -> str:
        return uuid.uuid4().hex
