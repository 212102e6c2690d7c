"""Checks that stored rewards and payments add up: each report lists only what does not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.relational import union_all
from rewardflow.plans.cashback.pricing import is_live
from rewardflow.plans.cashback.rules import DEFAULT_RULES, CashbackRules
from rewardflow.plans.grades import reward_rows
from rewardflow.sources.tables import read_table

PAYOUT_KIND, PAYOUT_DONE = "REFERRAL", "11"
PAID = 1
EARNED = (1, 3, 4)  # reward states in which a payout is due or made


def unbalanced_purchases(ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Purchases posted or reversed more than once, reversed without a posting, or reversed for more than was paid."""
    live = ledger.where(is_live(rules) & F.col("is_return").isin(0, 1))
    posted, returned = F.col("is_return") == 0, F.col("is_return") == 1
    money = "decimal(31,4)"
    sums = live.groupBy("txn_id").agg(
        F.min("client_code").alias("client_code"),
        F.count_if(posted).alias("posts"),
        F.count_if(returned).alias("reversals"),
        F.sum(F.when(posted, F.col("cashback")).otherwise(0)).cast(money).alias("paid"),
        (-F.sum(F.when(returned, F.col("cashback")).otherwise(0))).cast(money).alias("taken_back"),
    )
    flags = {
        "posted_twice": F.col("posts") > 1,
        "reversed_twice": F.col("reversals") > 1,
        "no_posting": (F.col("reversals") > 0) & (F.col("posts") == 0),
        "over_reversed": (F.col("reversals") > 0) & (F.col("taken_back") > F.col("paid")),
    }
    return sums.withColumns(flags).where(" or ".join(flags))


def unbalanced_marks(rewards: DataFrame) -> DataFrame:
    """School marks whose payments and claw-backs differ from what the mark's last reward row says is due."""
    last = F.max(F.struct("action_ts", "event_id", "student_id", "amount", "is_return")).alias("last")
    paid, back = (F.sum(F.when(F.col("is_return") == r, F.col("amount")).otherwise(0)) for r in (0, 1))
    marks = rewards.groupBy("entity_type", "entity_id").agg(paid.alias("paid"), back.alias("clawed_back"), last)
    due = F.when(F.col("last.is_return") == 0, F.col("last.amount")).otherwise(0).cast("long")
    marks = marks.withColumn("due", due).withColumn("difference", F.expr("paid - clawed_back - due")).where("difference <> 0")
    return marks.select("entity_type", "entity_id", "last.student_id", "paid", "clawed_back", "due", "difference", F.col("last.event_id").alias("last_event_id"))


def unmatched_payouts(payments: DataFrame, rewards: DataFrame) -> DataFrame:
    """Referral rewards of both programmes marked paid without a payout, paid out repeatedly, or not earned."""
    columns = ["txn_id", "status", F.col("amount").cast("decimal(22,3)").alias("amount"), "payouts"]
    both = union_all(payments.select(F.lit("REFERRAL").alias("source"), *columns), rewards.select(F.lit("PARTNER").alias("source"), *columns))
    done = F.filter(F.coalesce("payouts", F.array()), lambda p: (p["kind"] == PAYOUT_KIND) & (p["status"] == PAYOUT_DONE))
    units = F.aggregate("done", F.lit(0).cast("decimal(32,3)"), lambda total, p: (total + F.coalesce(p["units"], F.lit(0))).cast("decimal(32,3)"))
    counted = both.withColumn("done", done).withColumns({"payout_count": F.size("done").cast("long"), "units": units})
    findings = F.array(
        F.when((F.col("status") == PAID) & (F.col("payout_count") == 0), "not paid out"),
        F.when(F.col("payout_count") >= 2, "paid repeatedly"),
        F.when((F.col("payout_count") >= 1) & ~F.coalesce(F.col("status").isin(*EARNED), F.lit(False)), "not earned"),
    )
    found = counted.withColumn("finding", F.explode(F.array_compact(findings)))
    return found.select("source", "txn_id", "finding", "status", "amount", "payout_count", "units")


def cashback_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose ledger rows break the booking rules."""
    return unbalanced_purchases(read_table(spark, tables_dir, "cashback_ledger"))


def grade_reward_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School marks that were paid or clawed back more than they earn in the end."""
    return unbalanced_marks(reward_rows(read_table(spark, tables_dir, "grade_events")))


def referral_payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral rewards that disagree with their payouts."""
    return unmatched_payouts(read_table(spark, tables_dir, "referral_payments"), read_table(spark, tables_dir, "referral_rewards"))
