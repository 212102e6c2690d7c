"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_utc_instant(text: Column) -> Column:
    """ISO-8601 text with a zone (e.g. ``...Z``) as an instant; NULL when unreadable."""
    return F.try_to_timestamp(text)
