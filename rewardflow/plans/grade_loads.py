"""Loads that store grade rewards and errors: each event once, and both tables together."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.operators.relational import union_all
from rewardflow.plans.grades import DEFAULT_CHANGE_DATE, after_cursor, every_copy, priced_events, reward_columns, stored_cursor
from rewardflow.schemas import GRADE_REWARD
from rewardflow.session import scratch_path
from rewardflow.sources.commits import CommittedTables
from rewardflow.sources.paged_feed import Fetch, read_feed
from rewardflow.sources.tables import Tables

REWARDS, ERRORS = "grade_rewards", "grade_reward_errors"
LOOK_BACK = timedelta(days=2)
GRADE_ERROR = T.StructType(GRADE_REWARD.fields + [T.StructField("error_message", T.StringType())])


def reward_tables(spark: SparkSession, root: str) -> CommittedTables:
    return CommittedTables(spark, root, {REWARDS: GRADE_REWARD, ERRORS: GRADE_ERROR})


def stored_ids(tables: CommittedTables, since: datetime | None = None) -> DataFrame:
    """Ids of the events that gave stored rewards or errors, of those with action time from ``since`` on."""
    rows = union_all(*(tables.read(t).select("event_id", "action_ts") for t in (REWARDS, ERRORS)))
    # An error may come from an event whose action time cannot be read.
    return (rows if since is None else rows.where(F.col("action_ts").isNull() | (F.col("action_ts") >= F.lit(since)))).select("event_id")


def store_events(tables: CommittedTables, batch: str, events: DataFrame, change_date: datetime = DEFAULT_CHANGE_DATE, since: datetime | None = None) -> bool:
    """Prices events that are not stored yet and stores their rewards and errors; False for a repeated batch.

    Delivering an event again in a later batch is no error. Copies within one batch are: all but the first
    become ``duplicate`` errors. ``since`` says that no event is older, which limits the stored rows to read.
    """
    if tables.has(batch):
        return False
    known = stored_ids(tables, since).distinct()
    priced = priced_events(events.join(known, F.col("event_uuid") == F.col("event_id"), "left_anti"))
    rows = reward_columns(every_copy(priced), change_date, with_error=True)
    return tables.append(batch, rows, F.when(F.col("error_message").isNull(), REWARDS).otherwise(ERRORS))


def load_night(tables: CommittedTables, fetch: Fetch, midnight: datetime, look_back: timedelta = LOOK_BACK, **feed_options) -> bool:
    """Reads the days before ``midnight`` from the feed and stores what earlier nights did not.

    A night whose feed cannot be read in full raises and stores nothing; the next one catches up, as long as it
    looks back far enough. A night that was stored already is not read again.
    """
    batch = midnight.date().isoformat()
    if tables.has(batch):
        return False
    start = midnight - look_back
    events = read_feed(tables.spark, fetch, start, midnight, **feed_options)
    return store_events(tables, batch, events, since=start)


def load_after_cursor(tables: CommittedTables, batch: str, events: DataFrame, change_date: datetime = DEFAULT_CHANGE_DATE) -> bool:
    """Stores the events after the largest event id in the stored rewards (none stored: every event).

    Both tables move on together, so the cursor does once the whole batch is stored.
    """
    cursor = stored_cursor(tables.read(REWARDS)).first()["cursor"]
    return store_events(tables, batch, after_cursor(events, F.lit(cursor).cast("string")), change_date)


def stored_rows(tables: CommittedTables) -> DataFrame:
    """One row per stored reward or error, with the batch that stored it."""
    rewards = tables.read(REWARDS, with_batch=True).select("batch", F.lit("rewards").alias("stored_in"), "event_id", F.lit(None).cast("string").alias("reason"), "amount", "is_return")
    nothing = F.lit(None).cast("int")
    errors = tables.read(ERRORS, with_batch=True).select("batch", F.lit("errors").alias("stored_in"), "event_id", F.col("error_message").alias("reason"), nothing.alias("amount"), nothing.alias("is_return"))
    return rewards.union(errors)


def _all_stored(spark: SparkSession, tables_dir: str) -> CommittedTables:
    tables = reward_tables(spark, scratch_path(spark, "grade-rewards"))
    store_events(tables, "all", Tables(spark, tables_dir).grade_events)
    return tables


def grade_reward_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the whole feed's rewards and errors; returns the stored rewards."""
    return _all_stored(spark, tables_dir).read(REWARDS)


def grade_reward_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the whole feed's rewards and errors; returns event and reason of the stored errors."""
    return _all_stored(spark, tables_dir).read(ERRORS).select(F.col("event_id").alias("event_uuid"), F.col("error_message").alias("reason"))
