"""Booking properties on small made-up batches: full reversals net to zero, retries add nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rewardflow.plans.cashback import jobs
from rewardflow.schemas import CASHBACK_LEDGER, CASHBACK_REQUESTS, LOYALTY_INDICATORS

UTC = dt.timezone.utc


def _req(rid, minute, ref, person, amount, partner="MKT", product="GROCERY", card="CLASSIC", rev=0, params='{"MCC": "5411"}'):
    at = dt.datetime(2026, 6, 10, 12, minute, tzinfo=UTC)
    return (rid, at, ref, person, at.replace(tzinfo=None), Decimal(amount), partner, product, card, "card-x", rev, params)


@pytest.fixture()
def tables(spark, odd, tmp_path):
    """A folder of tables: the real rule dictionary, one snapshot per person, an old ledger row."""
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{odd}/lookup_dict.parquet").write.parquet(f"{folder}/lookup_dict.parquet")
    # Made-up people and ledger rows for the test.
    snaps = [("P1", dt.date(2026, 5, 31), "C1", "BASE", Decimal("1.00"), Decimal("1.00")),
             ("P2", dt.date(2026, 5, 31), None, "GOLD", Decimal("1.00"), Decimal("0.50"))]
    spark.createDataFrame(snaps, LOYALTY_INDICATORS).write.parquet(f"{folder}/loyalty_indicators.parquet")
    old = [("R-OLD", dt.datetime(2026, 6, 2, 9, 0), "R-OLD", "C1", Decimal("1000.00"), Decimal("40.0000"), Decimal("4.00"), "MKT", 0,
            "GROCERY", "SUPER_APP", None)]
    spark.createDataFrame(old, CASHBACK_LEDGER).write.parquet(f"{folder}/cashback_ledger.parquet")
    return folder


def _write_requests(spark, folder, rows):
    spark.createDataFrame(rows, CASHBACK_REQUESTS).write.mode("overwrite").parquet(f"{folder}/cashback_requests.parquet")


def test_full_reversal_nets_to_zero_and_retries_add_nothing(spark, tables):
    _write_requests(spark, tables, [
        _req(1, 0, "R1", "P1", "10000.00"),
        _req(2, 1, "R1", "P1", "10000.00"),            # retry of the post
        _req(3, 2, "R1", "P1", "10000.00", rev=1),     # full refund
        _req(4, 3, "R1", "P1", "10000.00", rev=1),     # retry of the refund
        _req(5, 4, "R2", "P1", "5000.00"),             # priced after the reversal freed the month
    ])
    rows = jobs.post_replay(spark, tables).collect()
    r1 = [r for r in rows if r.txn_id == "R1"]
    assert len(r1) == 2 and sum(r.cashback for r in r1) == 0
    assert [r.is_return for r in sorted(r1, key=lambda r: r.is_return)] == [0, 1]
    out = {r.request_id: r.status for r in jobs.post_job_outcomes(spark, tables).collect()}
    assert out == {1: "posted", 2: "retry", 3: "reversed", 4: "retry", 5: "posted"}


def test_partial_reversal_of_an_old_original(spark, tables):
    _write_requests(spark, tables, [_req(1, 0, "R-OLD", "P1", "250.00", rev=1)])
    (row,) = jobs.post_replay(spark, tables).collect()
    assert (row.cashback, row.percent, row.client_code, row.txn_ts) == (Decimal("-10.0000"), Decimal("25.00"), "C1", dt.datetime(2026, 6, 2, 9, 0))


def test_unknown_client_is_priced_alone_and_reversal_finds_its_post(spark, tables):
    _write_requests(spark, tables, [
        _req(1, 0, "U1", "P2", "1000.00", partner="CAPX", product="RIDES"),
        _req(2, 1, "U2", "P2", "1000.00", partner="CAPX", product="RIDES"),
        _req(3, 2, "U1", "P2", "1000.00", partner="CAPX", product="RIDES", rev=1),
    ])
    rows = jobs.post_replay(spark, tables).collect()
    posts = sorted((r for r in rows if r.is_return == 0), key=lambda r: r.txn_id)
    # No client code, so nothing accumulates: both posts earn the same capped award.
    assert [p.cashback for p in posts] == [Decimal("100.0000"), Decimal("100.0000")]
    (rev,) = [r for r in rows if r.is_return == 1]
    assert rev.cashback == Decimal("-100.0000") and rev.client_code is None


def test_daily_stop_on_the_capped_partner(spark, tables):
    # Ten capped rides of 10000 each: 1000 a day is reached after the first, then the switch stops awards.
    _write_requests(spark, tables, [_req(i, i, f"C{i}", "P1", "10000.00", partner="CAPX", product="RIDES") for i in range(1, 4)])
    got = sorted((r.txn_id, r.cashback) for r in jobs.post_replay(spark, tables).collect())
    assert got == [("C1", Decimal("1000.0000")), ("C2", Decimal("0.0000")), ("C3", Decimal("0.0000"))]
