"""Dates held as text.

A date is valid only when its text is exactly ``yyyy-MM-dd HH:mm:ss`` and names
a real calendar time. Date-only, padded, impossible (``2019-02-30``) and other
text, and null, give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def valid_day(text: Column) -> Column:
    """Calendar day of a valid ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), F.try_to_date(text, TIMESTAMP_FORMAT))


def valid_time(text: Column) -> Column:
    """Calendar time, without a zone, of a valid ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def day_parts(day: Column) -> tuple[Column, Column, Column]:
    """(day, month, year) of a date as SMALLINT."""
    return (
        F.dayofmonth(day).cast("smallint"),
        F.month(day).cast("smallint"),
        F.year(day).cast("smallint"),
    )
