"""Grade rewards: price a feed of school grade changes into payable reward rows and quarantined errors.

The feed carries before and after images as string maps. Marks are read with column expressions
(no per-event Python), every eligible event ends up either as one reward row or as an error row
with a reason, and the same pricing serves the batch backfills and the streaming jobs.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.functions.timefmt import parse_utc_instant
from rewardflow.operators.relational import checked_broadcast, repeat_rows
from rewardflow.schemas import GRADE_REWARD
from rewardflow.session import scratch_path
from rewardflow.sources.tables import Tables

# Change kinds, entity types and actions that can earn or claw back a reward.
KINDS = ("student_mark_formatted_score", "student_mark_sor", "student_mark_soch", "attestation_quarter", "final_score")
ENTITY_TYPES = ("attestation", "student_mark", "final_score")
ACTIONS = ("created", "updated", "deleted")
# Values that mean "no grade" rather than a mark.
NO_GRADE_WORDS = ("unattestated", "exemption", "notstudy", "not_certified")
# Reward per change kind.
TARIFFS = {
    "student_mark_formatted_score": 100,
    "student_mark_sor": 200,
    "student_mark_soch": 200,
    "attestation_quarter": 300,
    "final_score": 300,
}
TOP_MARK = 10  # formatted score that earns the reward
TOP_GRADE = 5  # quarter or final grade that earns the reward
SHARE_OF_MAX_PCT = 85  # summative work earns from this share of the maximum
REWARD_STATUS = 3
DEFAULT_CHANGE_DATE = datetime(2026, 6, 20, tzinfo=timezone.utc)
INTEGER_TEXT = r"^ *-?[0-9]+ *\z"
POSITIVE_INTEGER_TEXT = r"^ *[0-9]*[1-9][0-9]* *\z"


def eligible(events: DataFrame) -> DataFrame:
    """Events of the reward-bearing kinds, entity types and actions (exact matches; repeats kept)."""
    return events.where(
        F.col("data_type_changed").isin(*KINDS) & F.col("entity_type").isin(*ENTITY_TYPES) & F.col("action_type").isin(*ACTIONS)
    )


def _value(image: str, key: Column) -> Column:
    return F.try_element_at(F.col(image), key)


def _mark(raw: Column, default: int) -> tuple[Column, Column]:
    """(mark, unreadable): a word or missing value gives the default; integer text its value."""
    is_word = raw.isin(*NO_GRADE_WORDS)
    as_int = F.trim(raw).try_cast("int")
    readable = raw.isNull() | is_word | (raw.rlike(INTEGER_TEXT) & as_int.isNotNull())
    mark = F.when(raw.isNull() | is_word, F.lit(default)).otherwise(as_int)
    return mark, ~readable


def extract_marks(events: DataFrame) -> DataFrame:
    """Adds new_mark, old_mark, mark_max and error ('bad_mark', 'bad_max' or NULL) to eligible events."""
    key = F.when(F.col("data_type_changed") == "final_score", F.lit("year_score")).otherwise(F.lit("mark"))
    new_mark, new_bad = _mark(_value("new_value", key), 0)
    old_mark, old_bad = _mark(_value("old_value", key), 1)
    max_text = (
        F.when(F.col("entity_type") == "student_mark", _value("new_value", F.lit("markMax")))
        .when(F.col("entity_type") == "final_score", _value("new_value", F.lit("recommended_year_score")))
    )
    mark_max = F.when(max_text.rlike(INTEGER_TEXT), F.trim(max_text).try_cast("int"))
    summative = F.col("data_type_changed").isin("student_mark_sor", "student_mark_soch")
    bad_max = (
        summative
        & F.col("action_type").isin("created", "updated")
        & max_text.isNotNull()
        & ~(max_text.rlike(POSITIVE_INTEGER_TEXT) & mark_max.isNotNull())
    )
    error = F.when(new_bad | old_bad, F.lit("bad_mark")).when(bad_max, F.lit("bad_max"))
    return (
        events.withColumn("error", error)
        .withColumn("new_mark", F.when(F.col("error").isNull(), new_mark).cast("int"))
        .withColumn("old_mark", F.when(F.col("error").isNull(), old_mark).cast("int"))
        .withColumn("mark_max", mark_max.cast("int"))
    )


def _tariff() -> Column:
    kind = F.col("data_type_changed")
    out = None
    for k, v in TARIFFS.items():
        out = F.when(kind == k, F.lit(v)) if out is None else out.when(kind == k, F.lit(v))
    return out


def _qualifies() -> Column:
    kind = F.col("data_type_changed")
    m = F.col("new_mark")
    return (
        F.when(kind == "student_mark_formatted_score", m == TOP_MARK)
        .when(
            kind.isin("student_mark_sor", "student_mark_soch"),
            F.col("mark_max").isNotNull() & (m.cast("long") * 100 >= F.lit(SHARE_OF_MAX_PCT) * F.col("mark_max").cast("long")),
        )
        .otherwise(m == TOP_GRADE)
    )


def collapse_copies(events: DataFrame) -> DataFrame:
    """One row per event id with ``_copies``, the number of (identical) copies delivered.

    A partial aggregate: copies of a very frequent event collapse map-side, so no single task
    has to sort or hold them.
    """
    rest = [c for c in events.columns if c != "event_uuid"]
    grouped = events.groupBy("event_uuid").agg(F.count(F.lit(1)).alias("_copies"), F.first(F.struct(*rest)).alias("_e"))
    return grouped.select("event_uuid", *[F.col(f"_e.{c}").alias(c) for c in rest], "_copies")


def priced_events(events: DataFrame, collapse: bool = True) -> DataFrame:
    """Eligible events with marks, a ``reason`` when they cannot be booked, and the reward columns.

    With ``collapse`` there is one row per event id and ``_copies`` counts its copies (see
    ``expand_errors``); streams that keep their own de-duplication state leave it off.
    """
    marked = extract_marks(collapse_copies(eligible(events)) if collapse else eligible(events).withColumn("_copies", F.lit(1)))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("student_iin").isNull(), F.lit("missing_student"))
    q = F.coalesce(_qualifies(), F.lit(False))
    tariff = _tariff()
    action = F.col("action_type")
    amount = F.when(action == "deleted", tariff).when(q, tariff).when(action == "updated", tariff).otherwise(F.lit(0))
    is_return = F.when(action == "deleted", F.lit(1)).when(q, F.lit(0)).when(action == "updated", F.lit(1)).otherwise(F.lit(0))
    return marked.withColumn("reason", reason).withColumn("amount", amount.cast("int")).withColumn("is_return", is_return.cast("int"))


def every_copy(priced: DataFrame) -> DataFrame:
    """One row per delivered copy. Those of an event with a reason all have it; of another event the first
    copy has none and each further one the reason 'duplicate'."""
    copies = repeat_rows(priced, F.col("_copies"), "_copy")
    repeated = F.when(F.col("_copy") > 0, F.lit("duplicate"))
    return copies.withColumn("reason", F.coalesce("reason", repeated)).drop("_copy")


def expand_errors(priced: DataFrame) -> DataFrame:
    """The copies that cannot be booked, with the reason."""
    return every_copy(priced).where(F.col("reason").isNotNull())


def reward_columns(df: DataFrame, change_date: datetime, with_error: bool = False) -> DataFrame:
    """The reward table's columns; ``with_error`` adds the quarantine reason as ``error_message``."""
    cols = {
        "change_date": F.lit(change_date).cast("timestamp"),
        "event_id": F.col("event_uuid"),
        "action_ts": parse_utc_instant(F.col("date_action")),
        "event_date": F.col("event_date").try_cast("date"),
        "subject_id": F.col("subject_id"),
        "subject_title": F.col("subject_title"),
        "old_mark": F.col("old_mark"),
        "new_mark": F.col("new_mark"),
        "kind": F.col("data_type_changed"),
        "entity_type": F.col("entity_type"),
        "action": F.col("action_type"),
        "entity_id": F.col("entity_id"),
        "student_id": F.col("student_iin"),
        "created_at": parse_utc_instant(F.col("created_at")),
        "updated_at": parse_utc_instant(F.col("updated_at")),
        "amount": F.col("amount"),
        "is_return": F.col("is_return"),
        "status": F.lit(REWARD_STATUS),
        "is_transaction": F.lit(1),
        "mark_max": F.col("mark_max"),
    }
    out = [cols[f.name].cast(f.dataType).alias(f.name) for f in GRADE_REWARD.fields]
    if with_error:
        out.append(F.col("reason").alias("error_message"))
    return df.select(*out)


def reward_rows(events: DataFrame, change_date: datetime = DEFAULT_CHANGE_DATE) -> DataFrame:
    """One payable row per distinct eligible, readable event with a student."""
    return reward_columns(priced_events(events).where(F.col("reason").isNull()), change_date)


def reward_errors(events: DataFrame, change_date: datetime = DEFAULT_CHANGE_DATE) -> DataFrame:
    """Eligible events that cannot be booked: the reward columns plus ``error_message``."""
    return reward_columns(expand_errors(priced_events(events)), change_date, with_error=True)


def error_reasons(events: DataFrame) -> DataFrame:
    return expand_errors(priced_events(events)).select("event_uuid", "reason")


def after_cursor(events: DataFrame, cursor: Column) -> DataFrame:
    """Events whose lower-cased id sorts after the cursor; a NULL cursor keeps every event."""
    return events.where(cursor.isNull() | (F.lower(F.col("event_uuid")) > cursor))


def stored_cursor(rewards: DataFrame) -> DataFrame:
    """One row holding the largest stored event id, lower-cased (NULL when nothing is stored)."""
    return rewards.agg(F.max(F.lower(F.col("event_id"))).alias("cursor"))


def in_time_window(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Events whose action time lies in [start, end)."""
    ts = parse_utc_instant(F.col("date_action"))
    return events.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def backfill_rewards(
    events: DataFrame, start: datetime, end: datetime, stored: DataFrame | None = None, change_date: datetime = DEFAULT_CHANGE_DATE
) -> DataFrame:
    """Reward rows of events with action time in [start, end), skipping event ids already stored.

    The window is half-open, so consecutive backfills never repeat or lose an event at a
    boundary; late events count by their own action time. Spark reads the window in parallel
    scan splits; a failed split fails the run, and a committed write holds the whole window.
    """
    rows = reward_rows(in_time_window(events, start, end), change_date)
    if stored is not None:
        rows = rows.join(stored.select(F.col("event_id").alias("_stored")), F.col("event_id") == F.col("_stored"), "left_anti")
    return rows


def top_students(events: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` students with the most eligible events (ties: smaller id first)."""
    return (
        eligible(events)
        .where(F.col("student_iin").isNotNull())
        .groupBy("student_iin")
        .count()
        .orderBy(F.col("count").desc(), F.col("student_iin").asc())
        .limit(n)
        .select("student_iin")
    )


def student_rewards(events: DataFrame, students: DataFrame, start: datetime, change_date: datetime = DEFAULT_CHANGE_DATE) -> DataFrame:
    """Reward rows of the chosen students with action time at or after ``start``."""
    chosen = events.join(checked_broadcast(students.select("student_iin")), "student_iin", "left_semi").select(*events.columns)
    return reward_rows(chosen, change_date).where(F.col("action_ts") >= F.lit(start))


# Jobs over a folder of input tables.

CURSOR = "019eaed4-2800-7000-8000-000000000000"
BACKFILL_NOW = datetime(2026, 6, 20, 9, 30, tzinfo=timezone.utc)
DISPUTE_START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).grade_events


def eligible_grade_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade-change events that can earn or claw back a reward."""
    return eligible(_events(spark, tables_dir))


def grade_mark_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New mark, old mark and maximum of each eligible event, with an error for unreadable marks."""
    return extract_marks(eligible(_events(spark, tables_dir))).select("event_uuid", "new_mark", "old_mark", "mark_max", "error")


def grade_reward_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payable reward row of every eligible, readable event with a student."""
    return reward_rows(_events(spark, tables_dir))


def grade_reward_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible events that cannot be booked, with the reason (accepted plus rejected equals eligible)."""
    return error_reasons(_events(spark, tables_dir))


def grade_ingest_after_cursor(spark: SparkSession, tables_dir: str, cursor: str | None = CURSOR) -> DataFrame:
    """Rewards of events after the stored cursor."""
    c = F.lit(cursor).cast("string")
    return reward_rows(after_cursor(_events(spark, tables_dir), F.lower(c)))


def backfill_window_start(now: datetime, days: int = 2) -> datetime:
    """UTC midnight ``days`` days before ``now``."""
    day = now.astimezone(timezone.utc).date() - timedelta(days=days)
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def grade_backfill_lookback(spark: SparkSession, tables_dir: str, now: datetime = BACKFILL_NOW) -> DataFrame:
    """Rewards of events with action time from UTC midnight two days back up to now."""
    return backfill_rewards(_events(spark, tables_dir), backfill_window_start(now), now)


def grade_student_rewards(
    spark: SparkSession, tables_dir: str, start: datetime = DISPUTE_START, debug_path: str | None = None
) -> DataFrame:
    """Rewards of the three busiest students since the start date, for dispute checks.

    The rows are written to a separate debug table (``debug_path``, or a fresh folder under the
    checkpoint root), never to the reward table, and read back from there.
    """

    events = _events(spark, tables_dir)
    path = debug_path or scratch_path(spark, "grade-dispute-debug")
    student_rewards(events, top_students(events), start).write.mode("overwrite").parquet(path)
    return spark.read.schema(GRADE_REWARD).parquet(path)
