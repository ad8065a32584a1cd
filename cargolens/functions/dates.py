"""Feed date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the feed writes its order and shipping times: month/day/year hour:minute, no zero padding.
FEED_TIME_FORMAT = "M/d/yyyy H:mm"


def parse_feed_time(text: Column, fmt: str = FEED_TIME_FORMAT) -> Column:
    """Parse a feed time; null, empty, malformed or impossible text gives null, never an error."""
    return F.try_to_timestamp(text, F.lit(fmt))


def month_start_text(d: Column) -> Column:
    """The text ``yyyy-MM-01`` of a date's month."""
    return F.date_format(d, "yyyy-MM-01")


def month_name(d: Column) -> Column:
    """Short English month name, ``Jan`` .. ``Dec``."""
    return F.date_format(d, "MMM")


def weekday_name(d: Column) -> Column:
    """Full English day name, ``Monday`` .. ``Sunday``."""
    return F.date_format(d, "EEEE")


def weekday_number(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return ((F.dayofweek(d) + 5) % 7) + 1
