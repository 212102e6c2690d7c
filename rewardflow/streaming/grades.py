"""Streaming grade rewards: price the feed continuously, exactly once, or tolerating late events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.functions.timefmt import parse_utc_instant
from rewardflow.operators.relational import BATCH_KEYS_ROW_LIMIT, checked_broadcast
from rewardflow.plans import grades
from rewardflow.schemas import GRADE_REWARD
from rewardflow.session import checkpointed, scratch_path
from rewardflow.sources.tables import read_table_stream
from rewardflow.streaming.batches import read_all, read_before, write_batch

GRADE_ERROR = T.StructType(list(GRADE_REWARD.fields) + [T.StructField("error_message", T.StringType())])
LATENESS = timedelta(hours=48)


class GradeBatchPricer:
    """``foreachBatch`` handler: append rewards and quarantine errors, each event id booked once.

    An event already rewarded by an earlier micro-batch is quarantined as a duplicate, exactly as
    a repeat within one batch is, so the appended totals do not depend on how the feed was split.
    """

    def __init__(self, spark: SparkSession, root: str, change_date: datetime = grades.DEFAULT_CHANGE_DATE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.change_date = change_date

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        priced = checkpointed(grades.priced_events(batch))
        # Earlier rewards of this batch's events only: the stored ids are streamed past the
        # batch's ids (a size-checked broadcast), so the growing history is scanned, not shuffled.
        batch_ids = checked_broadcast(priced.select(F.col("event_uuid").alias("_batch_id")), BATCH_KEYS_ROW_LIMIT)
        before = read_before(self.spark, f"{self.root}/rewards", batch_id, GRADE_REWARD).select(F.col("event_id").alias("_seen"))
        seen = before.join(batch_ids, F.col("_seen") == F.col("_batch_id"), "left_semi").distinct()
        priced = priced.join(seen, F.col("event_uuid") == F.col("_seen"), "left")
        priced = checkpointed(priced.withColumn(
            "reason", F.when(F.col("reason").isNull() & F.col("_seen").isNotNull(), F.lit("duplicate")).otherwise(F.col("reason"))
        ))
        ok = priced.where(F.col("reason").isNull())
        write_batch(grades.reward_columns(ok, self.change_date), f"{self.root}/rewards", batch_id)
        write_batch(grades.reward_columns(grades.expand_errors(priced), self.change_date, with_error=True), f"{self.root}/errors", batch_id)


def run_reward_stream(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Price a grade-event stream until its available input is consumed; returns (rewards, errors)."""
    q = stream.writeStream.foreachBatch(GradeBatchPricer(spark, root)).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    return read_all(spark, f"{root}/rewards", GRADE_REWARD), read_all(spark, f"{root}/errors", GRADE_ERROR)


def grade_reward_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward rows appended by streaming the grade feed."""
    root = scratch_path(spark, "grade-stream")
    rewards, _ = run_reward_stream(spark, read_table_stream(spark, tables_dir, "grade_events"), root)
    return rewards


def late_tolerant_rewards(stream: DataFrame, lateness: timedelta = LATENESS, change_date: datetime = grades.DEFAULT_CHANGE_DATE) -> DataFrame:
    """Reward rows of a feed whose events may arrive up to ``lateness`` late, each event id once.

    Event time is the action time. Repeats are dropped with state kept while the watermark
    allows them, and events later than the watermark are dropped.
    """
    priced = grades.priced_events(stream, collapse=False).where(F.col("reason").isNull())
    timed = priced.withColumn("_event_time", parse_utc_instant(F.col("date_action")))
    deduped = timed.withWatermark("_event_time", f"{int(lateness.total_seconds())} seconds").dropDuplicatesWithinWatermark(["event_uuid"])
    return grades.reward_columns(deduped, change_date)


def run_late_tolerant_stream(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    q = (
        late_tolerant_rewards(stream).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(GRADE_REWARD).parquet(out_path)


def grade_late_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward rows of the grade feed streamed with a 48-hour lateness allowance."""
    root = scratch_path(spark, "grade-late-stream")
    return run_late_tolerant_stream(spark, read_table_stream(spark, tables_dir, "grade_events"), f"{root}/out", f"{root}/checkpoint")
