"""The ordered replay against a brute-force re-computation, and the booking job's guarantees."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import norm
from rewardflow.plans.cashback import jobs, posting, pricing
from rewardflow.plans.cashback.rules import DEFAULT_RULES as RULES

LEDGER = ["txn_id", "txn_ts", "reference", "client_code", "amount", "cashback", "percent", "channel", "is_return", "product",
          "user_channel", "row_status"]


def brute_force_replay(spark, folder):
    """Book requests one at a time, recomputing every total from all ledger rows before each one."""
    c = jobs.CashbackInputs(spark, folder)
    booking = set(r.request_id for r in c.booking_ids().collect())
    reqs = sorted((r for r in c.classified().collect() if r.request_id in booking), key=lambda r: (r.received_at, r.request_id))
    prof = {r.request_id: r for r in c.profile().collect()}
    excluded = {r._excluded_channel for r in c.dicts.excluded_channels().collect()}
    capx_row = c.dicts.special_limits("capx").where(F.col("capx_code") == RULES.capped_partner).collect()
    ledger = [r.asDict() for r in c.ledger.collect()]
    appended = []

    def totals(client, as_of):
        std = eco_a = eco_b = life = today = Decimal(0)
        if client is None:
            return std, eco_a, eco_b, life, today
        for row in ledger + appended:
            if row["client_code"] != client or row["row_status"] == "D" or row["cashback"] is None:
                continue
            d = row["txn_ts"].date()
            cb = row["cashback"]
            if (d.year, d.month) == (as_of.year, as_of.month):
                if row["channel"] not in excluded:
                    std += cb
                if row["channel"] in RULES.eco_a_channels:
                    eco_a += cb
                if row["channel"] in RULES.eco_b_channels:
                    eco_b += cb
            if row["channel"] == RULES.capped_partner:
                life += cb
                if d == as_of:
                    today += cb
        return std, eco_a, eco_b, life, today

    for r in reqs:
        as_of = r.received_at.astimezone(dt.timezone.utc).date() if r.received_at.tzinfo else r.received_at.date()
        if r.route == "post":
            p = prof[r.request_id]
            std, eco_a, eco_b, life, today = totals(p.client_code, as_of)
            used = {"ECO_A": eco_a, "ECO_B": eco_b, "CAPPED": life}.get(p.programme, std)
            capx = p.partner == RULES.capped_partner
            daily = None
            if capx:
                daily = Decimal(0) if p.capx_daily_cap is None else p.capx_daily_cap - today
            k = 0 if capx and today == RULES.daily_stop_total else 1
            eco = p.programme in ("ECO_A", "ECO_B")
            paid, pct = posting.price_post(used, p.month_cap, p.reduced_band, p.txn_cap, p.rate_base, p.rate_partner, p.rate_display,
                                           p.reduced_pct, k, daily, p.amount, eco, capx)
            channel = p.programme if eco else p.partner
            appended.append(dict(txn_id=r.reference, txn_ts=r.txn_ts, reference=r.reference, client_code=p.client_code, amount=r.amount,
                                 cashback=posting.round_to(paid, posting.BASIS), percent=posting.round_to(pct, posting.CENT),
                                 channel=channel, is_return=0, product=r.product, user_channel="SUPER_APP", row_status=None))
        else:
            originals = [o for o in ledger + appended if o["txn_id"] == r.reference and o["is_return"] == 0
                         and o["user_channel"] == "SUPER_APP" and o["amount"] > 0]
            for o in originals:
                cb, pct = posting.reverse_amounts(r.amount, o["amount"], o["cashback"])
                appended.append(dict(txn_id=o["txn_id"], txn_ts=o["txn_ts"], reference=o["reference"], client_code=o["client_code"],
                                     amount=r.amount, cashback=posting.round_to(cb, posting.BASIS),
                                     percent=posting.round_to(pct, posting.CENT), channel=o["channel"], is_return=1,
                                     product=o["product"], user_channel="SUPER_APP", row_status=None))
    assert capx_row is not None
    return Counter(tuple(norm(a[k]) for k in LEDGER) for a in appended)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replay_matches_brute_force(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = Counter(tuple(norm(r[k]) for k in LEDGER) for r in jobs.post_replay(spark, path).collect())
    want = brute_force_replay(spark, path)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_python_posting_rules_match_column_rules(spark, sf01):
    c = jobs.CashbackInputs(spark, sf01)
    rows = pricing.priced(c.allowance(dt.date(2026, 6, 20)), RULES, posting=True).collect()
    assert rows
    for r in rows:
        capx = r.partner == RULES.capped_partner
        eco = r.programme in ("ECO_A", "ECO_B")
        paid, pct = posting.price_post(r.used, r.month_cap, r.reduced_band, r.txn_cap, r.rate_base, r.rate_partner, r.rate_display,
                                       r.reduced_pct, r.stop_switch, r.daily_left, r.amount, eco, capx)
        assert (posting.round_to(paid, posting.BASIS), posting.round_to(pct, posting.CENT)) == (r.cashback_amount, r.cashback_percent), r


def test_worked_sequence_one_client(spark, tmp_path):
    """Ten standard posts of one client in one month (caps 1000 / 5000, reduced band 2000 at 1%)."""
    amounts = [20000, 20000, 20000, 20000, 18000, 10000, 10000, 150000, 150000, 10000]
    want = [1000, 1000, 1000, 1000, 900, 500, 100, 1000, 500, 0]
    used = Decimal(0)
    got = []
    for a in amounts:
        paid, _ = posting.price_post(used, Decimal(5000), Decimal(2000), Decimal(1000), Decimal(2), Decimal(3), Decimal(0), Decimal(1), 1,
                                     None, Decimal(a), False, False)
        got.append(paid)
        used += paid
    assert got == [Decimal(w) for w in want]


def test_booking_job_is_complete_and_restartable(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    first = jobs.run_booking(spark, odd, out)
    n_requests = spark.read.parquet(f"{odd}/cashback_requests.parquet").count()
    assert first.count() == n_requests == first.select("request_id").distinct().count()
    old = spark.read.parquet(f"{odd}/cashback_ledger.parquet").count()
    booked = jobs.post_replay(spark, odd).count()
    assert jobs.ledger_after(spark, odd, out).count() == old + booked
    assert spark.read.parquet(f"{out}/replies").count() == n_requests
    again = jobs.run_booking(spark, odd, out)
    assert again.count() == n_requests
    assert jobs.ledger_after(spark, odd, out).count() == old + booked


def test_replies_cover_bookings(spark, sf01):
    run = jobs.BookingRun(jobs.CashbackInputs(spark, sf01))
    outcomes = run.outcomes()
    replies = run.replies()
    n = outcomes.where(F.col("status").isin("posted", "reversed", "retry")).count()
    assert replies.count() == n == replies.select("request_id").distinct().count()


def test_bonus_is_added_after_the_caps(spark, odd):
    base = jobs.CashbackInputs(spark, odd)
    def amounts(inputs):
        out = {}
        for r in inputs.quotes(dt.date(2026, 6, 20)).collect():
            out.setdefault(r.request_id, []).append(r.cashback_amount)
        return {k: sorted(v) for k, v in out.items()}

    quotes = amounts(base)
    chosen = sorted(quotes)[:5]
    bonus = spark.createDataFrame([(i, Decimal("1.5000")) for i in chosen], "request_id long, bonus decimal(21,4)")
    got = amounts(jobs.CashbackInputs(spark, odd, bonus=bonus))
    assert all(got[i] == [q + Decimal("1.5") for q in quotes[i]] for i in chosen)
    assert all(got[i] == quotes[i] for i in quotes if i not in chosen)


def test_client_statement_adds_up_the_ledger(spark, odd):
    c = jobs.CashbackInputs(spark, odd)
    ledger = c.ledger.unionByName(jobs.post_replay(spark, odd))
    st = jobs.client_statement(ledger)
    live = ledger.where(F.col("client_code").isNotNull() & ~F.col("row_status").eqNullSafe("D"))
    total = live.agg(F.sum("cashback").alias("s"), F.count(F.lit(1)).alias("n")).first()
    got = st.agg(F.sum("cashback").alias("s"), F.sum("rows").alias("n")).first()
    assert (got.s, got.n) == (total.s, total.n)
    assert st.groupBy("client_code", "month", "channel").count().where("count > 1").count() == 0


def test_request_ids_stay_exact_beyond_float_precision(spark, sf01):
    shift = (1 << 53) + 1
    plain = jobs.CashbackInputs(spark, sf01)
    moved = jobs.CashbackInputs(spark, sf01, requests=plain.requests.withColumn("request_id", F.col("request_id") + shift))
    ids, large = ({(r["out_kind"], r["request_id"] - by) for r in c.freeze().replayed().select("out_kind", "request_id").collect()} for c, by in ((plain, 0), (moved, shift)))
    assert ids and ids == large
