"""Outcome of every request in a booking run (status and amount) and the replies to bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.timefmt import utc_date
from rewardflow.operators.relational import BATCH_KEYS_ROW_LIMIT, checked_broadcast, first_per_key
from rewardflow.plans.cashback.bookings import reply_json
from rewardflow.plans.cashback.requests import ROUTE_POST, ROUTE_QUOTE, ROUTE_REVERSE
from rewardflow.plans.cashback.rules import DEFAULT_RULES, CashbackRules


def _first_row_per_request(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["request_id"], [F.col("seq"), F.col("txn_ts"), F.col("cashback")])


def retry_matches(classified: DataFrame, retries: DataFrame, ledger: DataFrame, booked: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """For each retry: the cashback and percent of what it repeats.

    That is the matching ledger row with the smallest timestamp, or else the first row booked by
    the earliest earlier request of the same reference and direction.
    """
    r = checked_broadcast(retries.join(classified.select("request_id", "route", "received_at"), "request_id"), BATCH_KEYS_ROW_LIMIT)
    led = ledger.select(
        F.col("txn_id").alias("_txn"), F.col("is_return").alias("_ret"), F.col("txn_ts").alias("_ts"),
        F.col("cashback").alias("_cb"), F.col("percent").alias("_pct"),
    )
    window_ok = (F.col("route") == ROUTE_REVERSE) | (F.to_date("_ts") >= F.date_sub(utc_date(F.col("received_at")), rules.retry_days))
    from_ledger = first_per_key(
        led.join(r, (F.col("reference") == F.col("_txn")) & (F.col("_ret") == F.col("is_reverse")) & window_ok),
        ["request_id"],
        [F.col("_ts"), F.col("_cb"), F.col("_pct")],
    ).select("request_id", F.col("_cb").alias("l_cashback"), F.col("_pct").alias("l_percent"))
    first_rows = _first_row_per_request(booked).select(
        F.col("request_id").alias("_b_id"), F.col("cashback").alias("_b_cb"), F.col("percent").alias("_b_pct")
    )
    earlier = classified.where(F.col("route").isin(ROUTE_POST, ROUTE_REVERSE)).select(
        F.col("request_id").alias("_e_id"), F.col("reference").alias("_e_ref"), F.col("route").alias("_e_route")
    )
    from_batch = first_per_key(
        r.join(earlier, (F.col("_e_ref") == F.col("reference")) & (F.col("_e_route") == F.col("route")) & (F.col("_e_id") < F.col("request_id")))
        .join(first_rows, F.col("_e_id") == F.col("_b_id")),
        ["request_id"],
        [F.col("_e_id")],
    ).select("request_id", F.col("_b_cb").alias("b_cashback"), F.col("_b_pct").alias("b_percent"))
    return (
        r.select("request_id")
        .join(from_ledger, "request_id", "left")
        .join(from_batch, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("l_cashback").isNotNull(), F.col("l_cashback")).otherwise(F.col("b_cashback")).alias("retry_cashback"),
            F.when(F.col("l_cashback").isNotNull(), F.col("l_percent")).otherwise(F.col("b_percent")).alias("retry_percent"),
        )
    )


def request_outcomes(
    classified: DataFrame, rejects: DataFrame, retries: DataFrame, quotes: DataFrame, booked: DataFrame, matches: DataFrame
) -> DataFrame:
    """Status and cashback amount of every request of the batch."""
    rej = rejects.select(F.col("request_id").alias("_rej")).distinct()
    ret = retries.select(F.col("request_id").alias("_ret"))
    q = quotes.groupBy(F.col("request_id").alias("_q_id")).agg(F.min("cashback_amount").alias("_q_amount"))
    b = booked.groupBy(F.col("request_id").alias("_b_id")).agg(F.sum("cashback").alias("_b_amount"))
    df = (
        classified.select("request_id", "route")
        .join(rej, F.col("request_id") == F.col("_rej"), "left")
        .join(ret, F.col("request_id") == F.col("_ret"), "left")
        .join(q, F.col("request_id") == F.col("_q_id"), "left")
        .join(b, F.col("request_id") == F.col("_b_id"), "left")
        .join(matches.select(F.col("request_id").alias("_m_id"), "retry_cashback"), F.col("request_id") == F.col("_m_id"), "left")
    )
    route = F.col("route")
    status = (
        F.when(route.isin("denied", "ignored"), route)
        .when(F.col("_rej").isNotNull(), F.lit("rejected"))
        .when(F.col("_ret").isNotNull(), F.lit("retry"))
        .when(route == ROUTE_QUOTE, F.lit("quoted"))
        .when(F.col("_b_id").isNotNull() & (route == ROUTE_POST), F.lit("posted"))
        .when(F.col("_b_id").isNotNull() & (route == ROUTE_REVERSE), F.lit("reversed"))
        .otherwise(F.lit("not found"))
    )
    df = df.withColumn("status", status)
    s = F.col("status")
    amount = (
        F.when(s.isin("posted", "reversed"), F.col("_b_amount"))
        .when(s == "quoted", F.col("_q_amount"))
        .when(s == "denied", F.lit(0))
        .when(s == "retry", F.col("retry_cashback"))
    )
    return df.select("request_id", "status", amount.cast("decimal(31,4)").alias("cashback_amount"))


def booking_replies(
    outcomes: DataFrame, classified: DataFrame, profile: DataFrame, fold_output: DataFrame, matches: DataFrame,
    rules: CashbackRules = DEFAULT_RULES,
) -> DataFrame:
    """Replies to posted, reversed and retried requests, with balances right after each request."""
    done = outcomes.where(F.col("status").isin("posted", "reversed", "retry"))
    rows = fold_output.where(F.col("out_kind") == "row")
    first_pct = _first_row_per_request(rows).select(F.col("request_id").alias("_p_id"), F.col("percent").alias("_first_pct"))
    # Balances: a post's own row carries them; reversals and retries have a probe.
    post_bal = rows.where(F.col("seq") == 0).select("request_id", "bal_today", "bal_lifetime", "bal_used")
    probe_bal = fold_output.where(F.col("out_kind") == "balance").select("request_id", "bal_today", "bal_lifetime", "bal_used")
    bal = post_bal.unionByName(probe_bal).withColumnRenamed("request_id", "_bal_id")
    caps = first_per_key(profile, ["request_id"], [F.col("client_code"), F.col("tier")]).select(
        F.col("request_id").alias("_c_id"), F.col("capx_daily_cap"), F.col("capx_lifetime_cap")
    )
    df = (
        done.join(classified.select(F.col("request_id").alias("_r_id"), "reference", "partner"), F.col("request_id") == F.col("_r_id"))
        .join(first_pct, F.col("request_id") == F.col("_p_id"), "left")
        .join(matches.select(F.col("request_id").alias("_m_id"), "retry_percent"), F.col("request_id") == F.col("_m_id"), "left")
        .join(bal, F.col("request_id") == F.col("_bal_id"), "left")
        .join(caps, F.col("request_id") == F.col("_c_id"), "left")
    )
    capx = F.col("partner") == rules.capped_partner
    reversed_ = F.col("status") == "reversed"
    daily = F.when(~reversed_ & capx, F.col("capx_daily_cap") - F.col("bal_today"))
    avl = F.when(~reversed_ & capx, F.col("capx_lifetime_cap") - F.col("bal_lifetime")).otherwise(F.col("bal_used"))
    percent = F.when(F.col("status") == "retry", F.col("retry_percent")).otherwise(F.col("_first_pct"))
    out = df.select(
        "request_id",
        F.col("reference").alias("refer"),
        F.col("cashback_amount").cast("decimal(31,4)").alias("amount"),
        percent.cast("decimal(10,2)").alias("percent"),
        F.col("status").alias("comment"),
        daily.cast("decimal(32,4)").alias("daily_avl"),
        avl.cast("decimal(32,4)").alias("avl"),
    )
    return out.withColumn(
        "reply_json", reply_json(F.col("amount"), F.col("percent"), F.col("comment"), F.col("daily_avl"), F.col("avl"), F.col("refer"))
    )
