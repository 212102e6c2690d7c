"""Money arithmetic on decimals, rounded half away from zero like the ledger does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(amount: Column, pct: Column) -> Column:
    """``amount * pct / 100`` computed exactly on decimals and rounded half away from zero to cents
    (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(amount * pct / F.lit(100), 2)
