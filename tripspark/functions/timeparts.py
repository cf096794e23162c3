"""Time keys every report groups by.

Trip times carry no zone (``timestamp_ntz``).  All keys are computed on the
date and clock fields as stored, so no daylight-saving shift can apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def hour_of_day(ts) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts))


def day_of_week(ts) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(ts)) + 1


def week_start(ts) -> Column:
    """Monday 00:00 of the week holding ``ts``; Sunday belongs to the week before."""
    return F.trunc(F.to_date(_col(ts)), "week").cast("timestamp_ntz")


def micros(ts) -> Column:
    """Microseconds between 1970-01-01 00:00 and ``ts``, by date and clock."""
    seconds = F.unix_date(F.to_date(_col(ts))) * F.lit(86_400).cast("long") + F.hour(_col(ts)) * 3600 + F.minute(_col(ts)) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), _col(ts)) * 1_000_000).cast("long")


def iso_text(c) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss``; a date becomes its midnight."""
    return F.date_format(_col(c).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss")
