"""Booking checks and simple bookings: retries, quarantined requests, reversal rows and quote replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.json import string_object
from rewardflow.functions.timefmt import utc_date
from rewardflow.operators.relational import BATCH_KEYS_ROW_LIMIT, checked_broadcast
from rewardflow.plans.cashback.posting import MAX_REFUND_RATIO
from rewardflow.plans.cashback.requests import ROUTE_DENIED, ROUTE_POST, ROUTE_QUOTE, ROUTE_REVERSE
from rewardflow.plans.cashback.rules import DEFAULT_RULES, CashbackRules

LEDGER_COLUMNS = [
    "txn_id", "txn_ts", "reference", "client_code", "amount", "cashback", "percent", "channel", "is_return",
    "product", "user_channel", "row_status",
]
REPLY_KEYS = ["cashbackAmount", "cashbackPercent", "comment", "dailyAvlCashback", "avlCashback"]


def detect_retries(
    classified: DataFrame, ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES, prior: DataFrame | None = None
) -> DataFrame:
    """Post and reversal requests already booked: in the ledger, or by an earlier request of the batch.

    A post matches a ledger posting of its reference dated within the retry window before the
    request's UTC date; a reversal matches any ledger reversal of its reference.
    ``prior`` (request_id, reference, route) lists requests of earlier batches of a stream; they
    count as earlier requests but are not reported.
    """
    reqs = classified.where(F.col("route").isin(ROUTE_POST, ROUTE_REVERSE)).select(
        "request_id", "reference", "is_reverse", "route", utc_date(F.col("received_at")).alias("_day")
    )
    # The batch's references prune the ledger in one pass. What is left is reduced to a row per reference, so a
    # reference with many requests and many ledger rows never pairs them.
    references = checked_broadcast(reqs.select(F.col("reference").alias("txn_id")).distinct(), BATCH_KEYS_ROW_LIMIT)
    booked = ledger.join(references, "txn_id", "left_semi").groupBy(F.col("txn_id").alias("_l_txn")).agg(
        F.max(F.when(F.col("is_return") == 0, F.to_date("txn_ts"))).alias("_last_post"),
        F.max(F.col("is_return") == 1).alias("_reversed"),
    )
    recent = F.col("_last_post") >= F.date_sub(F.col("_day"), rules.retry_days)
    in_ledger = F.coalesce(F.when(F.col("route") == ROUTE_POST, recent).otherwise(F.col("_reversed")), F.lit(False))
    # The first request per (reference, direction) as a partial aggregate joined back, so a
    # reference repeated very often collapses map-side instead of being sorted in one task.
    firsts = reqs.groupBy(F.col("reference").alias("_f_ref"), F.col("route").alias("_f_route")).agg(F.min("request_id").alias("_first"))
    reqs = reqs.join(firsts, (F.col("reference") == F.col("_f_ref")) & (F.col("route") == F.col("_f_route"))).drop("_f_ref", "_f_route")
    first = F.col("_first")
    if prior is not None:
        seen = prior.where(F.col("route").isin(ROUTE_POST, ROUTE_REVERSE)).select(
            F.col("reference").alias("_p_ref"), F.col("route").alias("_p_route")
        ).distinct()
        reqs = reqs.join(seen, (F.col("reference") == F.col("_p_ref")) & (F.col("route") == F.col("_p_route")), "left").withColumn(
            "_in_prior", F.col("_p_ref").isNotNull()
        ).drop("_p_ref", "_p_route")
        earlier = (first < F.col("request_id")) | F.col("_in_prior")
    else:
        earlier = first < F.col("request_id")
    tagged = reqs.withColumn("_earlier", earlier).join(booked, F.col("reference") == F.col("_l_txn"), "left").withColumn("_in_ledger", in_ledger)
    return tagged.where(F.col("_in_ledger") | F.col("_earlier")).select(
        "request_id",
        "reference",
        "is_reverse",
        F.when(F.col("_in_ledger"), F.lit("ledger")).otherwise(F.lit("batch")).alias("source"),
    )


def in_app_originals(ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Ledger postings made in the app: the rows a reversal can refund."""
    return ledger.where((F.col("is_return") == 0) & (F.col("user_channel") == rules.in_app_channel))


def reject_requests(classified: DataFrame, latest: DataFrame, ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """(request, reason) pairs for requests that cannot be priced safely.

    bad_params: unreadable parameters on a quote, post or reversal. tied_snapshot: a post whose
    person has several newest snapshots. zero_original: a reversal whose in-app original has a zero
    amount (the refund ratio would divide by zero). refund_too_large: a reversal that refunds so many
    times an in-app original's amount that the ledger's percentage cannot hold it.
    """
    priceable = classified.where(F.col("route").isin(ROUTE_QUOTE, ROUTE_POST, ROUTE_REVERSE))
    bad = priceable.where(F.col("bad_params")).select("request_id", F.lit("bad_params").alias("reason"))
    tied_people = latest.groupBy("person_id").count().where(F.col("count") >= 2).select(F.col("person_id").alias("_tied"))
    tied = (
        priceable.where(F.col("route") == ROUTE_POST)
        .join(tied_people, F.col("person_id") == F.col("_tied"), "left_semi")
        .select("request_id", F.lit("tied_snapshot").alias("reason"))
    )
    originals = in_app_originals(ledger, rules).where(F.col("amount") >= 0).select(F.col("txn_id").alias("_o_txn"), F.col("amount").alias("_o_amount"))
    refunds = priceable.where(F.col("route") == ROUTE_REVERSE).select("request_id", "reference", F.col("amount").alias("_refund"))
    reason = F.when(F.col("_o_amount") == 0, F.lit("zero_original")).when(~fits_percent(F.col("_refund"), F.col("_o_amount")), F.lit("refund_too_large"))
    unpriceable = (
        originals.join(checked_broadcast(refunds, BATCH_KEYS_ROW_LIMIT), F.col("reference") == F.col("_o_txn"))
        .select("request_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )
    return bad.unionByName(tied).unionByName(unpriceable)


def refund_ratio(refund: Column, original: Column) -> Column:
    """Refund over original amount, rounded half away from zero to 2 places."""
    return F.round(refund / original, 2)


def fits_percent(refund: Column, original: Column) -> Column:
    """Whether the refund, in percent of the original amount (above zero), fits the ledger's column."""
    return F.abs(refund_ratio(refund, original)) < MAX_REFUND_RATIO


def reversal_amounts(refund: Column, o_amount: Column, o_cashback: Column) -> tuple[Column, Column]:
    """(cashback, percent) of a reversal row: pro rata for a partial refund, else the full negative.

    The percentage is NULL where ``fits_percent`` is false.
    """
    q = refund_ratio(refund, o_amount)
    cashback = F.when(o_amount > refund, -F.round(q * o_cashback, 4)).otherwise(-o_cashback)
    return cashback.cast("decimal(21,4)"), (q * 100).try_cast("decimal(9,2)")


def reversal_rows(reversals: DataFrame, ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Negative ledger rows for new reversal requests, one per stored in-app original with a positive amount.

    Refunds too large for the percentage column give no row; ``reject_requests`` reports them.
    """
    o = in_app_originals(ledger, rules).where(F.col("amount") > 0).select(*[F.col(c).alias(f"o_{c}") for c in LEDGER_COLUMNS])
    refunds = checked_broadcast(reversals.select("request_id", "reference", F.col("amount").alias("refund")), BATCH_KEYS_ROW_LIMIT)
    j = o.join(refunds, F.col("reference") == F.col("o_txn_id")).where(fits_percent(F.col("refund"), F.col("o_amount")))
    cashback, percent = reversal_amounts(F.col("refund"), F.col("o_amount"), F.col("o_cashback"))
    return j.select(
        "request_id",
        F.col("o_txn_id").alias("txn_id"),
        F.col("o_txn_ts").alias("txn_ts"),
        F.col("o_reference").alias("reference"),
        F.col("o_client_code").alias("client_code"),
        F.col("refund").cast("decimal(19,2)").alias("amount"),
        cashback.alias("cashback"),
        percent.alias("percent"),
        F.col("o_channel").alias("channel"),
        F.lit(1).cast("smallint").alias("is_return"),
        F.col("o_product").alias("product"),
        F.lit(rules.in_app_channel).alias("user_channel"),
        F.lit(None).cast("string").alias("row_status"),
    )


def reply_json(amount: Column, percent: Column, comment: Column, daily_avl: Column, avl: Column, refer: Column | None = None) -> Column:
    pairs = list(zip(REPLY_KEYS, [amount, percent, comment, daily_avl, avl]))
    if refer is not None:
        pairs.append(("refer", refer))
    return string_object(pairs)


def quote_replies(classified: DataFrame, quotes: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """One reply per denied request and per quote row, with the JSON object the caller receives."""
    denied = classified.where(F.col("route") == ROUTE_DENIED).select(
        "request_id",
        F.lit(0).cast("decimal(21,4)").alias("amount"),
        F.lit(0).cast("decimal(10,2)").alias("percent"),
        F.lit("denied").alias("comment"),
        F.lit(None).cast("decimal(32,4)").alias("daily_avl"),
        F.lit(None).cast("decimal(32,4)").alias("avl"),
    )
    capx = F.col("partner") == rules.capped_partner
    spent = F.col("headroom") <= 0

    def zero_when_spent(c: Column) -> Column:
        return F.when(spent & c.isNotNull(), F.lit(0)).otherwise(c)

    quoted = quotes.select(
        "request_id",
        F.col("cashback_amount").cast("decimal(21,4)").alias("amount"),
        F.col("cashback_percent").cast("decimal(10,2)").alias("percent"),
        F.col("outcome").alias("comment"),
        zero_when_spent(F.when(capx, F.col("daily_left")).otherwise(F.col("used"))).cast("decimal(32,4)").alias("daily_avl"),
        zero_when_spent(F.when(capx, F.col("capx_lifetime_cap") - F.col("lifetime_capped"))).cast("decimal(32,4)").alias("avl"),
    )
    out = denied.unionByName(quoted)
    return out.withColumn(
        "reply_json", reply_json(F.col("amount"), F.col("percent"), F.col("comment"), F.col("daily_avl"), F.col("avl"))
    )
