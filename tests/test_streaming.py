"""Streams split over several files and a restart give the batch result (or an exact rule)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_checks import norm
from rewardflow.plans import grades
from rewardflow.schemas import GRADE_EVENTS
from rewardflow.sources.tables import read_table_stream
from rewardflow.streaming import grades as sg


def split_table(src: str, order_col: str, parts: int, out_dir: str) -> list[str]:
    """Write the table as ``parts`` files in ``order_col`` order, with increasing modification times."""
    table = pq.read_table(src).sort_by(order_col)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def staged(tmp_path, src, order_col, parts):
    """Files for a stream, first half in the source folder, the rest held back for after a restart."""
    hold = tmp_path / "hold"
    hold.mkdir()
    files = split_table(src, order_col, parts, str(hold))
    source = tmp_path / "source"
    source.mkdir()
    return files, source


def release(files, source):
    for f in files:
        dst = source / os.path.basename(f)
        os.link(f, dst)


def stream_of(spark, source, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(source))


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dedup_rule(requests):
    """Keep a request unless an earlier kept one with the same reference and direction is within 7 days."""
    last = {}
    kept = []
    for r in sorted(requests, key=lambda r: (r.received_at, r.request_id)):
        if r.reference is None:
            kept.append(r.request_id)
            continue
        k = (r.reference, r.is_reverse)
        if k in last and r.received_at - last[k] <= timedelta(days=7):
            continue
        last[k] = r.received_at
        kept.append(r.request_id)
    return sorted(kept)


def test_grade_stream_equals_batch_across_restart(spark, odd, tmp_path):
    files, source = staged(tmp_path, f"{odd}/grade_events.parquet", "event_uuid", 4)
    root = str(tmp_path / "state")
    release(files[:1], source)
    sg.run_reward_stream(spark, stream_of(spark, source, GRADE_EVENTS), root)
    release(files[1:], source)
    rewards, errors = sg.run_reward_stream(spark, stream_of(spark, source, GRADE_EVENTS), root)
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    assert rows(rewards) == rows(grades.reward_rows(events), rewards.columns)
    assert rows(errors.selectExpr("event_id AS event_uuid", "error_message AS reason")) == rows(grades.error_reasons(events))


def test_late_stream_only_drops_late_events(spark, odd, tmp_path):
    files, source = staged(tmp_path, f"{odd}/grade_events.parquet", "event_uuid", 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    release(files[:2], source)
    sg.run_late_tolerant_stream(spark, stream_of(spark, source, GRADE_EVENTS), out, ck)
    release(files[2:], source)
    got = sg.run_late_tolerant_stream(spark, stream_of(spark, source, GRADE_EVENTS), out, ck)
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    want = {r.event_id: r for r in grades.reward_rows(events).collect()}
    got_rows = got.collect()
    ids = [r.event_id for r in got_rows]
    assert len(ids) == len(set(ids))
    for r in got_rows:
        assert norm(tuple(r)) == norm(tuple(want[r.event_id]))
    # A missing row must be older than 48 hours before some event earlier in the feed.
    ordered = sorted(events.collect(), key=lambda e: e.event_uuid)
    newest = None
    allowed = set()
    for e in ordered:
        t = dt.datetime.fromisoformat(e.date_action.replace("Z", "+00:00"))
        if newest is not None and t < newest - timedelta(hours=48):
            allowed.add(e.event_uuid)
        newest = t if newest is None or t > newest else newest
    assert set(want) - set(ids) <= allowed


def write_small_files(folder, rows, parts):
    """``parts`` files of equal age, the last ones written first, with rows in the order of their names."""
    folder.mkdir()
    for i in reversed(range(parts)):
        lo, hi = i * rows.num_rows // parts, (i + 1) * rows.num_rows // parts
        pq.write_table(rows.slice(lo, hi - lo), folder / f"part-{i:04d}.parquet")
        os.utime(folder / f"part-{i:04d}.parquet", (1_000_000, 1_000_000))


def test_small_files_share_a_micro_batch_and_keep_their_order(spark, tmp_path):
    write_small_files(tmp_path / "cashback_requests.parquet", pa.table({"request_id": list(range(60))}), 12)

    def batches(name, **size):
        seen = []
        stream = read_table_stream(spark, str(tmp_path), "cashback_requests", **size).select("request_id")
        q = stream.writeStream.foreachBatch(lambda df, _: seen.append(sorted(r.request_id for r in df.collect())))
        q.option("checkpointLocation", str(tmp_path / name)).trigger(availableNow=True).start().awaitTermination()
        return seen

    assert batches("together") == [list(range(60))]
    assert batches("apart", batch_bytes=1) == [list(range(i, i + 5)) for i in range(0, 60, 5)]


def grade_feed(n):
    """Made-up events, ten days apart."""
    days = [(dt.date(2026, 1, 1) + timedelta(days=10 * i)).isoformat() for i in range(n)]
    same = {"data_type_changed": "final_score", "entity_type": "final_score", "action_type": "created", "student_iin": "s"}
    return pa.table({"event_uuid": [f"{i:04}" for i in range(n)], "date_action": [f"{d}T00:00:00Z" for d in days], **{k: [v] * n for k, v in same.items()}})


def test_no_event_of_many_small_files_counts_as_late(spark, tmp_path):
    write_small_files(tmp_path / "grade_events.parquet", grade_feed(12), 12)
    assert sorted(r.event_id for r in sg.grade_late_event_stream(spark, str(tmp_path)).collect()) == [f"{i:04}" for i in range(12)]


def test_rewards_of_many_small_files_are_priced_together(spark, tmp_path, monkeypatch):
    write_small_files(tmp_path / "grade_events.parquet", grade_feed(12), 12)
    batches, price = [], sg.GradeBatchPricer.__call__
    monkeypatch.setattr(sg.GradeBatchPricer, "__call__", lambda self, batch, n: (batches.append(n), price(self, batch, n))[1])
    assert sg.grade_reward_stream(spark, str(tmp_path)).count() == 12
    assert batches == [0]
