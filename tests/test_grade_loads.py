"""Stored grade loads: the paged feed, each event once, and rewards and errors together."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from rewardflow.plans import grade_loads, grades
from rewardflow.schemas import GRADE_EVENTS
from rewardflow.sources.paged_feed import FeedError, read_feed, slice_events

START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def made_up_feed(minutes: list[int]) -> list[dict]:
    """Feed objects of made-up marks, one at each of the given minutes after the start."""
    at = [(START + timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S.%fZ") for m in minutes]
    return [
        {"uuid": f"e{i:04}", "dateAction": t, "dataTypeChanged": "student_mark_formatted_score", "entityType": "student_mark", "actionType": "created",
         "studentIin": "s" if i % 5 else None, "newValue": {"mark": "10"}, "oldValue": None, "entityId": i}
        for i, t in enumerate(at)
    ]


def serve(events: list[dict], fail: tuple[datetime, datetime] | None = None):
    """A feed over the events; calls that touch the range ``fail`` never succeed."""

    def fetch(start: datetime, end: datetime, limit: int) -> list[dict]:
        if fail and start < fail[1] and end > fail[0]:
            raise ConnectionError("made-up failure")
        edges = [t.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for t in (start, end)]
        return sorted((e for e in events if edges[0] <= e["dateAction"] < edges[1]), key=lambda e: e["dateAction"])[:limit]

    return fetch


@pytest.mark.parametrize("page_size", [4, 5, 7, 1000])
def test_pages_lose_and_repeat_nothing(page_size):
    events = made_up_feed([0, 0, 0, 1, 2, 2, 2, 3, 4, 5, 5, 6, 59])
    got = slice_events(serve(events), START, START + timedelta(minutes=59), page_size, 1, 0)
    assert [e["uuid"] for e in got] == [e["uuid"] for e in events[:-1]]


def test_an_instant_too_full_for_a_page_fails():
    with pytest.raises(FeedError):
        list(slice_events(serve(made_up_feed([0, 1, 1, 1])), START, START + timedelta(hours=1), 3, 1, 0))


def test_slices_and_retries(spark):
    events = made_up_feed([i * 7 for i in range(60)])
    inner = serve(events)
    calls = []

    def shaky(start, end, limit):
        calls.append(1)
        if len(calls) % 5:
            raise ConnectionError("made-up failure")
        return inner(start, end, limit)

    read = read_feed(spark, shaky, START, START + timedelta(hours=6), slices=3, page_size=6, wait_seconds=0)
    rows = read.collect()
    assert read.schema == GRADE_EVENTS
    assert Counter(r["event_uuid"] for r in rows) == Counter(e["uuid"] for e in events if e["dateAction"] < "2026-06-01T06")


def test_a_failed_night_stores_nothing_and_the_next_one_catches_up(spark, tmp_path):
    events = made_up_feed([i * 60 for i in range(96)]) + made_up_feed([0, 60])  # the last two are repeats
    tables = grade_loads.reward_tables(spark, str(tmp_path))
    nights = [START + timedelta(days=d) for d in range(1, 6)]
    options = {"slices": 2, "attempts": 2, "wait_seconds": 0}
    assert grade_loads.load_night(tables, serve(events), nights[0], **options)
    with pytest.raises(PySparkException, match="gave up on"):
        grade_loads.load_night(tables, serve(events, fail=(nights[0], nights[0] + timedelta(hours=1))), nights[1], **options)
    assert len(tables.versions()) == 1
    for night in nights[2:]:
        assert grade_loads.load_night(tables, serve(events), night, **options)
        assert not grade_loads.load_night(tables, serve(events), night, **options)
    rows = grade_loads.stored_rows(tables).collect()
    want = Counter((e["uuid"], None if e["studentIin"] else "missing_student") for e in events[:96]) + Counter({("e0000", "missing_student"): 1, ("e0001", "duplicate"): 1})
    assert Counter((r["event_id"], r["reason"]) for r in rows) == want
    # Events of the second day were due in the failed night.
    assert {r["batch"] for r in rows if "e0024" <= r["event_id"] < "e0048"} == {nights[2].date().isoformat()}


def test_rows_without_a_record_stay_invisible(spark, odd, tmp_path, monkeypatch):
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    tables = grade_loads.reward_tables(spark, str(tmp_path))
    with monkeypatch.context() as stop:
        stop.setattr(type(tables), "record", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            grade_loads.store_events(tables, "first", events)
    assert grade_loads.stored_rows(tables).count() == 0
    assert grade_loads.store_events(tables, "first", events)
    assert grade_loads.stored_rows(tables).count() == grades.eligible(events).count()


def test_loads_after_the_cursor_store_each_reward_and_error_once(spark, odd, tmp_path):
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    ordered = sorted(r.event_uuid.lower() for r in events.select("event_uuid").distinct().collect())
    tables = grade_loads.reward_tables(spark, str(tmp_path))
    assert grade_loads.load_after_cursor(tables, "a", events.where(f"lower(event_uuid) <= '{ordered[len(ordered) // 2]}'"))
    for batch in ("b", "c", "d"):
        assert grade_loads.load_after_cursor(tables, batch, events)
    stored = grade_loads.stored_rows(tables)
    want = Counter(r.event_id for r in grades.reward_rows(events).collect())
    assert Counter(r.event_id for r in stored.where("stored_in = 'rewards'").collect()) == want
    errors = Counter(map(tuple, stored.where("stored_in = 'errors'").select("event_id", "reason").collect()))
    assert errors == Counter(map(tuple, grades.error_reasons(events).collect()))
    assert {r.batch for r in stored.select("batch").distinct().collect()} == {"a", "b"}
