"""Requests that must not stop a batch or change with how it is cut: made-up rows on the real rule tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rewardflow.plans.cashback import bookings, jobs, replay
from rewardflow.plans.cashback.requests import screen_requests


def changed(df, **values):
    out = df.select(*[F.lit(values[f.name]).cast(f.dataType).alias(f.name) if f.name in values else F.col(f.name) for f in df.schema.fields])
    return df.sparkSession.createDataFrame(out.collect(), df.schema)


@pytest.fixture(scope="module")
def rows(spark, sf01):
    """One bookable post request, and one live in-app ledger row of an older date."""
    c = jobs.CashbackInputs(spark, sf01)
    posts = c.booking_ids().join(c.classified().where("route = 'post' AND amount > 100"), "request_id")
    post = c.requests.join(posts.select("request_id").orderBy("request_id").limit(1), "request_id").select(c.requests.columns)
    original = bookings.in_app_originals(c.ledger).where("row_status IS NULL AND client_code IS NOT NULL").orderBy("txn_id", "amount").limit(1)
    old = changed(original, txn_id="made-up", reference="made-up", txn_ts="2026-03-01 10:00:00")
    return spark.createDataFrame(post.collect(), post.schema), spark.createDataFrame(old.collect(), old.schema)


def reasons(inputs):
    return [r["reason"] for r in inputs.rejects().collect()]


def booked(inputs):
    return sorted((r["is_return"], r["amount"]) for r in replay.appended_ledger_rows(inputs.freeze().replayed()).collect())


def test_repeated_json_keys_are_valid_and_the_last_value_counts(spark, sf01, rows):
    c = jobs.CashbackInputs(spark, sf01)
    code = c.dicts.denied("MCC").first()[0]
    first, last = (changed(rows[0], params=p) for p in (f'{{"MCC":"{code}","MCC":"none"}}', f'{{"MCC":"none","MCC":"{code}"}}'))
    got = [tuple(screen_requests(r, c.dicts).select("bad_params", "denied_mcc").first()) for r in (first, last)]
    assert got == [(False, False), (False, True)]


def test_refund_beyond_the_percentage_column_is_quarantined(spark, sf01, rows):
    post, old = rows
    ledger = changed(old, amount="0.01")
    refund = changed(post, reference="made-up", is_reverse=1, amount="5000")
    c = jobs.CashbackInputs(spark, sf01, requests=refund, ledger=ledger)
    assert reasons(c) == ["refund_too_large"]
    assert bookings.reversal_rows(c.new_reversals(), c.ledger).collect() == []
    assert booked(c) == []
    allowed = jobs.CashbackInputs(spark, sf01, requests=changed(refund, amount="999.99"), ledger=ledger)
    assert reasons(allowed) == [] and booked(allowed) == [(1, Decimal("999.99"))]


def test_large_refund_of_a_post_in_the_same_batch_leaves_the_post(spark, sf01, rows):
    post, old = rows
    both = changed(post, reference="made-up-2", amount="0.01").union(changed(post, request_id=1 << 40, reference="made-up-2", is_reverse=1, amount="5000"))
    assert booked(jobs.CashbackInputs(spark, sf01, requests=both, ledger=old)) == [(0, Decimal("0.01"))]


def test_zero_post_of_an_earlier_batch_does_not_block_a_reversal(spark, sf01, rows):
    post, old = rows
    original = changed(old, amount="300", cashback="15")
    zero = changed(post, reference="made-up", amount="0")
    reversal = changed(post, request_id=1 << 40, reference="made-up", is_reverse=1, amount="100")
    whole = booked(jobs.CashbackInputs(spark, sf01, requests=zero.union(reversal), ledger=original))
    earlier = replay.appended_ledger_rows(jobs.CashbackInputs(spark, sf01, requests=zero, ledger=original).freeze().replayed())
    earlier = changed(earlier)
    later = jobs.CashbackInputs(spark, sf01, requests=reversal, ledger=original.unionByName(earlier), stored_ledger=original)
    parts = sorted([(r["is_return"], r["amount"]) for r in earlier.collect()] + booked(later))
    assert parts == whole == [(0, Decimal("0.00")), (1, Decimal("100.00"))]
