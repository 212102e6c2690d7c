"""Daily payouts of grade rewards: claw-backs are set off against rewards, and what a student owes is carried over."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.functions.timefmt import utc_date
from rewardflow.plans.grades import reward_rows
from rewardflow.schemas import GRADE_PAYOUT
from rewardflow.session import scratch_path
from rewardflow.sources.commits import CommittedTables
from rewardflow.sources.tables import read_table

PAYOUTS = "grade_payouts"


def settled_days(rewards: DataFrame) -> DataFrame:
    """One row per student and UTC day with rewards or claw-backs: what is paid, and the debt before and after.

    A debt is how far the running balance of claw-backs less rewards lies above its lowest point so far (at most 0),
    so window sums give it without going through the days one by one.
    """
    earned, back = (F.sum(F.when(F.col("is_return") == r, F.col("amount")).otherwise(0)).cast("long") for r in (0, 1))
    days = rewards.where("amount > 0").groupBy("student_id", utc_date(F.col("action_ts")).alias("pay_day")).agg(earned.alias("earned"), back.alias("clawed_back"))
    in_order = Window.partitionBy("student_id").orderBy("pay_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    balance = days.withColumn("balance", F.sum(F.col("clawed_back") - F.col("earned")).over(so_far))
    owed = balance.withColumn("debt_after", F.col("balance") - F.least(F.lit(0), F.min("balance").over(so_far)))
    before = owed.withColumn("debt_before", F.lag("debt_after", 1, 0).over(in_order))
    paid = F.greatest(F.lit(0), F.col("earned") - F.col("clawed_back") - F.col("debt_before"))
    return before.withColumn("paid", paid).select(*GRADE_PAYOUT.names)


def payout_table(spark: SparkSession, root: str) -> CommittedTables:
    return CommittedTables(spark, root, {PAYOUTS: GRADE_PAYOUT})


def pay_until(table: CommittedTables, rewards: DataFrame, last_day: date) -> bool:
    """Stores the payouts of all days up to ``last_day`` that no earlier run paid; False if there is no such day.

    ``rewards`` holds all rewards so far, as debts come from earlier days. A day must be complete when it is paid:
    rewards that arrive for it later are not paid by the next run.
    """
    paid = max((v["batch"] for v in table.versions()), default="")
    if last_day.isoformat() <= paid:
        return False
    due = settled_days(rewards).where(F.col("pay_day") <= F.lit(last_day))
    return table.append(last_day.isoformat(), due.where(F.col("pay_day") > F.lit(paid).cast("date")) if paid else due, F.lit(PAYOUTS))


def grade_payout_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays the rewards of the whole feed into a new payout table; returns the stored payouts."""
    rewards = reward_rows(read_table(spark, tables_dir, "grade_events"))
    table = payout_table(spark, scratch_path(spark, "grade-payouts"))
    last_day = settled_days(rewards).agg(F.max("pay_day")).first()[0]
    if last_day is not None:
        pay_until(table, rewards, last_day)
    return table.read(PAYOUTS)
