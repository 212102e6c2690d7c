"""Text helpers: display names and key-derived ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(last: Column, first: Column, middle: Column) -> Column:
    """Last, first and middle name joined by single spaces; NULL if any part is NULL."""
    return F.concat(last, F.lit(" "), first, F.lit(" "), middle)


def uuid_from_key(*parts: Column) -> Column:
    """A lower-case UUID-shaped id derived only from the business key (repeatable across runs)."""
    h = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
