"""Time helpers that keep UTC semantics whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession, functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT"}


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_date(col: Column, spark: SparkSession) -> Column:
    """The UTC calendar date of a timestamp."""
    zone = session_time_zone(spark)
    if zone in _UTC_NAMES:
        return F.to_date(col)
    return F.to_date(F.to_utc_timestamp(col, zone))


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC day starts, as an aware datetime (a pushable literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
