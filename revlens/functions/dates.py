"""Date expressions: week labels, UTC calendar dates and lenient parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or ``'yyyy-MM-dd'`` string."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def week_label(d: Column) -> Column:
    """Monday-to-Sunday week of ``d`` as ``'yyyy-MM-dd/yyyy-MM-dd'``."""
    monday = F.date_sub(F.next_day(d, "Mon"), 7)
    return F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.to_date(ts)
    return F.to_date(F.to_utc_timestamp(ts, tz))


def utc_text(ts: Column, spark: SparkSession, fmt: str) -> Column:
    """Format a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    if tz not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        ts = F.to_utc_timestamp(ts, tz)
    return F.date_format(ts, fmt)


def parse_first(text: Column, formats: list[str]) -> Column:
    """The first format of ``formats`` that parses ``text`` exactly, else null."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])
