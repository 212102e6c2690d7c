"""Ordered replay of a batch of posts and reversals against the ledger.

Each post's price depends on the cashback its client already used, including awards booked earlier
in the same batch, so the batch is a per-client recurrence: a running-sum window cannot express the
caps. The replay therefore:

1. builds one event stream per client: ledger totals pre-aggregated per (client, month) and per
   (client, day) (partial aggregation keeps a hot client cheap), then the batch's posts, the
   reversal parts routed to each original's client, and balance probes for replies;
2. hash-partitions the events by client and sorts them within partitions;
3. folds each client's events in order with ``mapInPandas``. Arrow batches stream through the fold
   and the state is a few running totals per client, so a client with a huge batch is processed in
   bounded memory rather than collected into one row or one pandas frame.

Requests of unknown clients (no client code) never accumulate totals, so they are keyed by their
reference and priced alone instead of forming one giant NULL group.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.functions.timefmt import utc_date
from rewardflow.operators.relational import BATCH_KEYS_ROW_LIMIT, checked_broadcast, first_per_key
from rewardflow.plans.cashback import posting
from rewardflow.plans.cashback.bookings import in_app_originals
from rewardflow.plans.cashback.pricing import is_live
from rewardflow.plans.cashback.requests import ROUTE_POST, ROUTE_REVERSE
from rewardflow.plans.cashback.rules import PROGRAMME_CAPPED, PROGRAMME_ECO_A, PROGRAMME_ECO_B, CashbackRules, Dictionaries
from rewardflow.schemas import CASHBACK_LEDGER

M31 = T.DecimalType(31, 4)
FOLD_EVENT = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("g_client", T.StringType()), ("g_ref", T.StringType()), ("phase", T.IntegerType()),
            ("ord_ts", T.TimestampType()), ("ord_id", T.LongType()), ("ord_sub", T.IntegerType()),
            ("kind", T.StringType()), ("month", T.DateType()), ("day", T.DateType()),
            ("s_std", M31), ("s_eco_a", M31), ("s_eco_b", M31), ("s_capx", M31),
            ("request_id", T.LongType()), ("as_of", T.DateType()), ("amount", T.DecimalType(19, 2)),
            ("programme", T.StringType()), ("partner", T.StringType()), ("product", T.StringType()),
            ("reference", T.StringType()), ("txn_ts", T.TimestampNTZType()), ("client_code", T.StringType()),
            ("rate_base", T.DecimalType(10, 2)), ("rate_partner", T.DecimalType(10, 2)), ("rate_display", T.DecimalType(9, 2)),
            ("reduced_pct", T.DecimalType(9, 2)), ("reduced_band", T.DecimalType(19, 2)), ("txn_cap", T.DecimalType(19, 2)),
            ("month_cap", T.DecimalType(19, 2)), ("daily_cap", T.DecimalType(19, 2)), ("lifetime_cap", T.DecimalType(19, 2)),
            ("keep_for_reversal", T.BooleanType()), ("channel", T.StringType()),
            ("ch_std", T.BooleanType()), ("ch_eco_a", T.BooleanType()), ("ch_eco_b", T.BooleanType()), ("ch_capx", T.BooleanType()),
            ("o_request_id", T.LongType()), ("o_txn_id", T.StringType()), ("o_txn_ts", T.TimestampNTZType()), ("o_amount", T.DecimalType(19, 2)),
            ("o_cashback", T.DecimalType(21, 4)), ("bonus", T.DecimalType(21, 4)), ("mask", T.IntegerType()),
            ("g_part", T.IntegerType()),
        ]
    ]
)
FOLD_OUTPUT = T.StructType(
    [T.StructField("out_kind", T.StringType()), T.StructField("request_id", T.LongType()), T.StructField("seq", T.IntegerType())]
    + list(CASHBACK_LEDGER.fields)
    + [T.StructField("bal_today", M31), T.StructField("bal_lifetime", M31), T.StructField("bal_used", M31)]
)
LEDGER_NAMES = [f.name for f in CASHBACK_LEDGER.fields]


def _shape(df: DataFrame, own: Iterable[Column] = (), **cols: Column) -> DataFrame:
    return df.select(*own, *[(cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in FOLD_EVENT.fields])


def _channel_flags(df: DataFrame, channel: Column, dicts: Dictionaries, rules: CashbackRules) -> DataFrame:
    ex = dicts.excluded_channels()
    return (
        df.withColumn("channel", channel)
        .join(ex, F.col("channel") == F.col("_excluded_channel"), "left")
        .withColumn("ch_std", F.col("_excluded_channel").isNull())
        .withColumn("ch_eco_a", F.col("channel").isin(*rules.eco_a_channels))
        .withColumn("ch_eco_b", F.col("channel").isin(*rules.eco_b_channels))
        .withColumn("ch_capx", F.col("channel") == rules.capped_partner)
        .drop("_excluded_channel")
    )


def _group_keys(client: Column, reference: Column) -> dict[str, Column]:
    return {"g_client": client, "g_ref": F.when(client.isNull(), reference)}


# Totals buckets as bits: an event reads and writes a set of them.
STD, ECO_A, ECO_B, CAPX = 1, 2, 4, 8
BUCKETS = (STD, ECO_A, ECO_B, CAPX)


def _programme_bucket() -> Column:
    prog = F.col("programme")
    return F.when(prog == PROGRAMME_ECO_A, F.lit(ECO_A)).when(prog == PROGRAMME_ECO_B, F.lit(ECO_B)).when(
        prog == PROGRAMME_CAPPED, F.lit(CAPX)
    ).otherwise(F.lit(STD))


def _write_buckets() -> Column:
    bits = [(F.col("ch_std"), STD), (F.col("ch_eco_a"), ECO_A), (F.col("ch_eco_b"), ECO_B), (F.col("ch_capx"), CAPX)]
    out = F.lit(0)
    for flag, bit in bits:
        out = out.bitwiseOR(F.when(F.coalesce(flag, F.lit(False)), F.lit(bit)).otherwise(F.lit(0)))
    return out


def _read_buckets(rules: CashbackRules) -> Column:
    capx_partner = F.when(F.col("partner") == rules.capped_partner, F.lit(CAPX)).otherwise(F.lit(0))
    return _programme_bucket().bitwiseOR(capx_partner)


def fold_events(
    classified: DataFrame, profile: DataFrame, booking_ids: DataFrame, retry_ids: DataFrame, ledger: DataFrame,
    dicts: Dictionaries, rules: CashbackRules,
) -> DataFrame:
    """The batch's events (posts, reversal parts, probes), keyed by client (or by reference for unknown clients)."""
    book = classified.join(booking_ids, "request_id", "left_semi")
    # Posts: one profile row each (ties were quarantined).
    posts = profile.join(book.where(F.col("route") == ROUTE_POST).select("request_id"), "request_id", "left_semi")
    post_channel = F.when(F.col("programme").isin(PROGRAMME_ECO_A, PROGRAMME_ECO_B), F.col("programme")).otherwise(F.col("partner"))
    posts = _channel_flags(posts, post_channel, dicts, rules)
    revs = book.where(F.col("route") == ROUTE_REVERSE).select(
        F.col("request_id").alias("r_id"), F.col("reference").alias("r_ref"), F.col("amount").alias("r_amount"),
        F.col("received_at").alias("r_at"),
    )
    later_rev = posts.join(
        revs,
        (F.col("reference") == F.col("r_ref"))
        & ((F.col("received_at") < F.col("r_at")) | ((F.col("received_at") == F.col("r_at")) & (F.col("request_id") < F.col("r_id"))))
        & (F.col("amount") > 0),
    )
    kept_posts = later_rev.select(F.col("request_id").alias("_kept")).distinct()
    posts = posts.join(kept_posts, F.col("request_id") == F.col("_kept"), "left").withColumn("keep_for_reversal", F.col("_kept").isNotNull())
    order = {"phase": F.lit(1), "ord_ts": F.col("received_at"), "ord_id": F.col("request_id")}
    post_events = _shape(
        posts,
        **_group_keys(F.col("client_code"), F.col("reference")),
        **order,
        ord_sub=F.lit(0),
        kind=F.lit("post"),
        as_of=utc_date(F.col("received_at")),
        **{c: F.col(c) for c in [
            "request_id", "amount", "programme", "partner", "product", "reference", "txn_ts", "client_code", "rate_base",
            "rate_partner", "rate_display", "reduced_pct", "reduced_band", "txn_cap", "month_cap", "keep_for_reversal",
            "channel", "ch_std", "ch_eco_a", "ch_eco_b", "ch_capx"]},
        daily_cap=F.col("capx_daily_cap"),
        lifetime_cap=F.col("capx_lifetime_cap"),
        bonus=F.col("bonus") if "bonus" in posts.columns else F.lit(0),
        mask=_read_buckets(rules).bitwiseOR(_write_buckets()),
    )
    # Reversal parts against stored originals, each routed to the original's client.
    originals = in_app_originals(ledger, rules).where(F.col("amount") > 0)
    ledger_parts = originals.join(checked_broadcast(revs, BATCH_KEYS_ROW_LIMIT), F.col("r_ref") == F.col("txn_id"))
    ledger_parts = _channel_flags(ledger_parts, F.col("channel"), dicts, rules)
    rev_order = {"phase": F.lit(1), "ord_ts": F.col("r_at"), "ord_id": F.col("r_id"), "ord_sub": F.lit(1)}
    ledger_part_events = _shape(
        ledger_parts,
        **_group_keys(F.col("client_code"), F.col("r_ref")),
        **rev_order,
        kind=F.lit("rev"),
        request_id=F.col("r_id"),
        amount=F.col("r_amount"),
        reference=F.col("reference"),
        client_code=F.col("client_code"),
        product=F.col("product"),
        channel=F.col("channel"),
        ch_std=F.col("ch_std"), ch_eco_a=F.col("ch_eco_a"), ch_eco_b=F.col("ch_eco_b"), ch_capx=F.col("ch_capx"),
        o_txn_id=F.col("txn_id"),
        o_txn_ts=F.col("txn_ts"),
        o_amount=F.col("amount"),
        o_cashback=F.col("cashback"),
        mask=F.when(_write_buckets() == 0, F.lit(STD)).otherwise(_write_buckets()),
    )
    # Reversal parts against posts booked earlier in the batch.
    batch_part_events = _shape(
        later_rev,
        **_group_keys(F.col("client_code"), F.col("reference")),
        **rev_order,
        kind=F.lit("rev"),
        request_id=F.col("r_id"),
        amount=F.col("r_amount"),
        reference=F.col("reference"),
        client_code=F.col("client_code"),
        product=F.col("product"),
        channel=F.col("channel"),
        ch_std=F.col("ch_std"), ch_eco_a=F.col("ch_eco_a"), ch_eco_b=F.col("ch_eco_b"), ch_capx=F.col("ch_capx"),
        o_request_id=F.col("request_id"),
        o_txn_id=F.col("reference"),
        o_txn_ts=F.col("txn_ts"),
        o_amount=F.col("amount"),
        # Same buckets as the post it reverses, so both land in the same fold group.
        mask=_read_buckets(rules).bitwiseOR(_write_buckets()),
    )
    # Balance probes for replies to reversals and retries, in the requester's own client.
    probe_ids = book.where(F.col("route") == ROUTE_REVERSE).select("request_id").unionByName(retry_ids.select("request_id"))
    probe_profile = first_per_key(
        profile.join(probe_ids, "request_id", "left_semi"), ["request_id"], [F.col("client_code"), F.col("tier")]
    )
    probe_events = _shape(
        probe_profile,
        **_group_keys(F.col("client_code"), F.col("reference")),
        **order,
        ord_sub=F.lit(2),
        kind=F.lit("probe"),
        request_id=F.col("request_id"),
        as_of=utc_date(F.col("received_at")),
        programme=F.col("programme"),
        partner=F.col("partner"),
        reference=F.col("reference"),
        client_code=F.col("client_code"),
        mask=_read_buckets(rules),
    )
    return post_events.unionByName(ledger_part_events).unionByName(batch_part_events).unionByName(probe_events)


def ledger_totals(ledger: DataFrame, dicts: Dictionaries, rules: CashbackRules, clients: DataFrame | None = None) -> DataFrame:
    """Live cashback per client and month (per bucket) and per client and day on the capped partner.

    Partial aggregates, so totals of a base ledger and of rows booked later can be stored
    separately and added up. ``clients`` (one column ``client_code``) restricts the ledger to the
    clients a batch touches before aggregating; it is joined as a size-checked broadcast.
    """
    rows = ledger.where(F.col("client_code").isNotNull() & is_live(rules)).select("client_code", "txn_ts", "cashback", "channel")
    if clients is not None:
        keys = checked_broadcast(clients.select(F.col("client_code").alias("_batch_client")).distinct(), BATCH_KEYS_ROW_LIMIT)
        rows = rows.join(keys, F.col("client_code") == F.col("_batch_client"), "left_semi")
    live = _channel_flags(rows, F.col("channel"), dicts, rules)
    zero = F.lit(0).cast("decimal(21,4)")

    def total(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("cashback")).otherwise(zero))

    sums = {"s_std": "ch_std", "s_eco_a": "ch_eco_a", "s_eco_b": "ch_eco_b", "s_capx": "ch_capx"}
    daily = live.groupBy("client_code", F.to_date("txn_ts").alias("_day")).agg(*[total(flag).alias(name) for name, flag in sums.items()])
    month, no_date = F.trunc("_day", "month"), F.lit(None).cast("date")
    parts = [("seed_month", month, no_date, name, mask) for name, mask in zip(sums, BUCKETS)] + [("seed_day", no_date, F.col("_day"), "s_capx", CAPX)]
    # Each day's sums become one row per bucket, so the ledger is read once for all of them.
    rows = F.array(*[
        F.struct(F.lit(kind).alias("kind"), m.alias("month"), d.alias("day"), F.lit(name).alias("bucket"), F.col(name).cast(M31).alias("value"), F.lit(mask).alias("mask"))
        for kind, m, d, name, mask in parts
    ])
    each = daily.select("client_code", F.explode(rows).alias("r")).select("client_code", "r.*").where("value <> 0")
    added = each.groupBy("client_code", "kind", "month", "day", "bucket", "mask").agg(F.sum("value").alias("value"))
    by_bucket = {name: F.when(F.col("bucket") == name, F.col("value")).otherwise(0) for name in sums}
    copied = {name: F.col(name) for name in ("kind", "month", "day", "mask")}
    return _shape(added, g_client=F.col("client_code"), phase=F.lit(0), **copied, **by_bucket)


def seed_events_from_totals(totals: DataFrame, events: DataFrame, batch: str | None = None) -> DataFrame:
    """What the clients in ``events`` used before, as far as their prices depend on it.

    That is the months and the capped partner's days that the events ask about, and the capped partner's lifetime total,
    added up to one row. With ``batch``, a column of ``events``, every batch gets its own rows.
    """
    own = [F.col(batch)] if batch else []
    asked = events.where(F.col("g_client").isNotNull() & F.col("as_of").isNotNull()).groupBy(F.col("g_client").alias("_c"), *own).agg(
        F.collect_set("as_of").alias("_days"), F.collect_set(F.trunc("as_of", "month")).alias("_months")
    )
    lifetime = (F.col("kind") == "seed_month") & (F.col("mask") == CAPX)
    needed = lifetime | F.when(F.col("kind") == "seed_day", F.array_contains("_days", F.col("day"))).otherwise(F.array_contains("_months", F.col("month")))
    sums = {c: F.sum(c) for c in ("s_std", "s_eco_a", "s_eco_b", "s_capx")}
    seeds = (
        totals.join(asked, F.col("g_client") == F.col("_c")).where(needed)
        .groupBy("g_client", *own, "kind", "day", "mask", F.when(~lifetime, F.col("month")).alias("_month"))
        .agg(F.max("month").alias("month"), *[total.alias(c) for c, total in sums.items()])
    )
    same = {c: F.col(c) for c in ("g_client", "kind", "month", "day", "mask", *sums)}
    return _shape(seeds, own, phase=F.lit(0), **same)


class _ClientState:
    def __init__(self, known: bool):
        self.known = known
        self.months: dict[tuple[int, int], list] = {}
        self.lifetime = posting.ZERO
        self.days: dict[date, object] = {}
        self.pending: dict[int, tuple] = {}

    def month(self, d) -> list:
        return self.months.setdefault((d.year, d.month), [posting.ZERO, posting.ZERO, posting.ZERO])

    def book(self, txn_ts, cashback, ch_std, ch_eco_a, ch_eco_b, ch_capx) -> None:
        if not self.known or cashback is None:
            return
        d = txn_ts.date() if hasattr(txn_ts, "date") else txn_ts
        m = self.month(d)
        if ch_std:
            m[0] += cashback
        if ch_eco_a:
            m[1] += cashback
        if ch_eco_b:
            m[2] += cashback
        if ch_capx:
            self.lifetime += cashback
            self.days[d] = self.days.get(d, posting.ZERO) + cashback

    def balances(self, as_of, programme) -> tuple:
        if not self.known:
            return posting.ZERO, posting.ZERO, posting.ZERO
        m = self.month(as_of)
        used = {PROGRAMME_ECO_A: m[1], PROGRAMME_ECO_B: m[2], PROGRAMME_CAPPED: self.lifetime}.get(programme, m[0])
        return self.days.get(as_of, posting.ZERO), self.lifetime, used


NO_REQUEST = -(1 << 63)  # stands for "no request id" inside the fold


def _q4(x):
    return None if x is None else posting.round_to(x, posting.BASIS)


def make_fold(rules: CashbackRules):
    capped = rules.capped_partner
    stop_total = rules.daily_stop_total
    in_app = rules.in_app_channel

    def fold(batches):
        key = object()
        state = None
        for pdf in batches:
            out = []
            for e in pdf.itertuples(index=False):
                k = (e.g_client, e.g_ref, e.g_part)
                if k != key:
                    key = k
                    state = _ClientState(known=e.g_client is not None)
                kind = e.kind
                if kind == "seed_month":
                    m = state.month(e.month)
                    m[0] += e.s_std
                    m[1] += e.s_eco_a
                    m[2] += e.s_eco_b
                    state.lifetime += e.s_capx
                elif kind == "seed_day":
                    state.days[e.day] = state.days.get(e.day, posting.ZERO) + e.s_capx
                elif kind == "post":
                    today, _, used = state.balances(e.as_of, e.programme)
                    capx = e.partner == capped
                    daily_left = None
                    if capx:
                        daily_left = posting.ZERO if e.daily_cap is None else e.daily_cap - today
                    k_switch = 0 if (capx and today == stop_total) else 1
                    eco = e.programme in (PROGRAMME_ECO_A, PROGRAMME_ECO_B)
                    paid, pct = posting.price_post(
                        used, e.month_cap, e.reduced_band, e.txn_cap, e.rate_base, e.rate_partner, e.rate_display,
                        e.reduced_pct, k_switch, daily_left, e.amount, eco, capx,
                    )
                    if paid is not None and e.bonus is not None:
                        paid = paid + e.bonus
                    cashback = _q4(paid)
                    state.book(e.txn_ts, cashback, e.ch_std, e.ch_eco_a, e.ch_eco_b, e.ch_capx)
                    if e.keep_for_reversal:
                        state.pending[e.request_id] = (e.amount, cashback)
                    bt, bl, bu = state.balances(e.as_of, e.programme)
                    out.append(("row", e.request_id, 0, e.reference, e.txn_ts, e.reference, e.client_code, e.amount, cashback,
                                posting.round_to(pct, posting.CENT), e.channel, 0, e.product, in_app, None, bt, bl, bu))
                elif kind == "rev":
                    if e.o_request_id != NO_REQUEST:
                        o_amount, o_cashback = state.pending.pop(e.o_request_id)
                    else:
                        o_amount, o_cashback = e.o_amount, e.o_cashback
                    cb, pct = posting.reverse_amounts(e.amount, o_amount, o_cashback)
                    if abs(pct) >= posting.HUNDRED * posting.MAX_REFUND_RATIO:  # of a post in the same batch; cannot be stored
                        continue
                    cb = _q4(cb)
                    state.book(e.o_txn_ts, cb, e.ch_std, e.ch_eco_a, e.ch_eco_b, e.ch_capx)
                    out.append(("row", e.request_id, 1, e.o_txn_id, e.o_txn_ts, e.reference, e.client_code, e.amount, cb,
                                posting.round_to(pct, posting.CENT), e.channel, 1, e.product, in_app, None, None, None, None))
                elif kind == "probe":
                    bt, bl, bu = state.balances(e.as_of, e.programme)
                    out.append(("balance", e.request_id, 2) + (None,) * 12 + (bt, bl, bu))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in FOLD_OUTPUT.fields])

    return fold


def _closure(masks: Column, bit: int) -> Column:
    """The bucket set connected to ``bit`` through the client's event bucket sets."""
    comp = F.lit(bit)
    for _ in BUCKETS:
        comp = F.aggregate(F.filter(masks, lambda m: m.bitwiseAND(comp) != 0), comp, lambda acc, m: acc.bitwiseOR(m))
    return comp


def split_by_bucket_groups(events: DataFrame) -> DataFrame:
    """Adds ``g_part``: the connected group of totals buckets an event belongs to within its client.

    Two events of a client interact only through a bucket one writes and the other reads, so the
    connected components of the buckets its events touch are independent recurrences and can be
    folded in separate tasks. A client has at most 16 distinct bucket sets, so the per-client set
    collected here is bounded whatever the client's volume.
    """
    sets = events.where(F.col("g_client").isNotNull() & (F.col("phase") == 1)).groupBy(F.col("g_client").alias("_k")).agg(
        F.collect_set("mask").alias("_masks")
    )
    comps = sets.select(
        "_k",
        *[_closure(F.col("_masks"), b).alias(f"_c{b}") for b in BUCKETS],
        F.aggregate(F.col("_masks"), F.lit(0), lambda acc, m: acc.bitwiseOR(m)).alias("_touched"),
    )
    joined = events.join(comps, F.col("g_client") == F.col("_k"), "left")
    part = F.lit(0)
    for b in reversed(BUCKETS):
        part = F.when(F.col("mask").bitwiseAND(F.lit(b)) != 0, F.col(f"_c{b}")).otherwise(part)
    keep = F.col("g_client").isNull() | (F.col("phase") == 1) | (F.col("mask").bitwiseAND(F.col("_touched")) != 0)
    return (
        joined.where(keep)
        .withColumn("g_part", F.when(F.col("g_client").isNull(), F.lit(0)).otherwise(part))
        .drop("_k", "_touched", *[f"_c{b}" for b in BUCKETS])
    )


def run_fold(events: DataFrame, rules: CashbackRules) -> DataFrame:
    """Split each client into independent bucket groups, order each group's events, and fold them in sequence."""
    ordered = split_by_bucket_groups(events).repartition("g_client", "g_ref", "g_part").sortWithinPartitions(
        "g_client", "g_ref", "g_part", "phase", "ord_ts", "ord_id", "ord_sub", "o_txn_ts", "o_amount", "o_cashback"
    )
    # Whole numbers only: a column with NULLs would reach pandas as floats, which alter large ids.
    ids = {c: F.coalesce(c, F.lit(NO_REQUEST)) for c in ("request_id", "o_request_id")}
    return ordered.withColumns(ids).mapInPandas(make_fold(rules), FOLD_OUTPUT)


def booked_rows(fold_output: DataFrame) -> DataFrame:
    """The appended ledger rows (with the request that booked each)."""
    return fold_output.where(F.col("out_kind") == "row")


def appended_ledger_rows(fold_output: DataFrame) -> DataFrame:
    return booked_rows(fold_output).select(*LEDGER_NAMES)
