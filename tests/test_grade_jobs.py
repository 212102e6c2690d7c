"""The grade backfill keeps its window half-open and skips stored events."""

from __future__ import annotations

from datetime import datetime, timezone

from rewardflow.plans import grades
from rewardflow.schemas import GRADE_EVENTS


def test_backfill_skips_stored_and_keeps_window_half_open(spark, odd):
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    start, mid, end = (datetime(2026, 6, d, tzinfo=timezone.utc) for d in (1, 10, 20))
    a = grades.backfill_rewards(events, start, mid)
    b = grades.backfill_rewards(events, mid, end)
    whole = grades.backfill_rewards(events, start, end)
    assert a.count() + b.count() == whole.count()
    assert grades.backfill_rewards(events, start, end, stored=a).count() == b.count()
