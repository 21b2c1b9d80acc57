"""CSV export of segment rows.

Written by the executors in parallel into a new version folder: a header line
with the original column names in every part, comma separated, null as an
empty field, fields with a comma, quote or line break quoted with '"' and
inner quotes doubled, timestamps in UTC. A new export replaces the previous
one whole (it becomes the current version); nothing is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .versions import VersionedFolder

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_OPTIONS).csv(path)


_READ_OPTIONS = {k: v for k, v in _OPTIONS.items() if k != "emptyValue"}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with its types; empty fields (and the empty string) read as null."""
    return spark.read.options(**_READ_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


class CsvExport:
    """The current CSV copy of a result, replaced whole on every export."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def write(self, df: DataFrame) -> str:
        def write(path: str):
            write_csv(df, path)
            return None

        return self.versions.commit(write)

    def current_path(self) -> str | None:
        current = self.versions.current()
        return None if current is None else current[1]

    def read(self, schema: str) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else read_csv(self.spark, path, schema)
