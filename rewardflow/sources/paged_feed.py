"""The grade feed read by time: one task per time slice, page by page, with failed calls tried again."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rewardflow.schemas import GRADE_EVENTS
from rewardflow.sources.feed import FEED_FIELDS

PAGE_SIZE = 10_000
ATTEMPTS = 5
WAIT_SECONDS = 10.0
# start and end of a half-open range of action times, and the most events to return: its first events, in time order
Fetch = Callable[[datetime, datetime, int], list[dict]]


class FeedError(RuntimeError):
    """The feed could not be read in full."""


def action_time(event: dict) -> datetime:
    return datetime.fromisoformat(event["dateAction"].replace("Z", "+00:00")).astimezone(timezone.utc)


def call(fetch: Fetch, start: datetime, end: datetime, page_size: int, attempts: int, wait_seconds: float) -> list[dict]:
    for attempt in range(1, attempts + 1):
        try:
            return fetch(start, end, page_size)
        except Exception as error:
            if attempt == attempts:
                raise FeedError(f"gave up on {start} to {end} after {attempts} attempts: {error}") from error
            time.sleep(wait_seconds)
    raise ValueError("at least one attempt is needed")


def slice_events(fetch: Fetch, start: datetime, end: datetime, page_size: int, attempts: int, wait_seconds: float) -> Iterator[dict]:
    """Every event of one slice once.

    A full page may stop between events of one instant. Those of its last instant are therefore left to the
    next page, which starts there.
    """
    while True:
        page = call(fetch, start, end, page_size, attempts, wait_seconds)
        if len(page) < page_size:
            yield from page
            return
        last = action_time(page[-1])
        whole = [e for e in page if action_time(e) < last]
        if not whole:
            raise FeedError(f"{page_size} events or more at {last}: the feed cannot return them all")
        yield from whole
        start = last


def read_feed(
    spark: SparkSession, fetch: Fetch, start: datetime, end: datetime, slices: int = 8,
    page_size: int = PAGE_SIZE, attempts: int = ATTEMPTS, wait_seconds: float = WAIT_SECONDS,
) -> DataFrame:
    """The feed's events with action time from ``start`` until before ``end``, as typed rows.

    ``fetch`` is sent to the executors, which read ``slices`` equal ranges side by side. A call that fails
    ``attempts`` times fails the whole read, so a result always holds the whole range.
    """
    edges = [start + (end - start) * i / slices for i in range(slices + 1)]

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition((a, b)) for a, b in zip(edges, edges[1:])]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            for event in slice_events(fetch, *partition.value, page_size, attempts, wait_seconds):
                yield tuple(event.get(name) for name, _, _ in FEED_FIELDS)

    class Feed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "grade_feed"

        def schema(self):
            return GRADE_EVENTS

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(Feed)
    return spark.read.format("grade_feed").load()
