"""Referral legs, upsert and history against their SQL statements, plus the merge's worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rewardflow.plans import referrals
from rewardflow.schemas import REFERRAL_REWARDS

CASES = {
    "client_version_on_date": referrals.client_version_on_date,
    "referral_reward_legs": referrals.referral_reward_legs,
    "paid_referral_history": referrals.paid_referral_history,
    "pending_activation_rewards": referrals.pending_activation_rewards,
    "pending_invite_rewards": referrals.pending_invite_rewards,
    "partner_referral_history": referrals.partner_referral_history,
    "referral_history": referrals.referral_history,
}


def test_history_is_registered_as_view(spark, sf01):
    referrals.referral_history(spark, sf01)
    assert spark.sql("SELECT count(*) AS n FROM referral_history").first().n > 0


NOW = dt.datetime(2026, 6, 20)
OLD = dt.datetime(2026, 1, 1)


def _target(spark, rows):
    full = [(OLD, rid, f"t-{rid}", "C0", "Old Name X", "agent_reward", Decimal("2000.00"), cid, st, None) for rid, cid, st in rows]
    return spark.createDataFrame(full, REFERRAL_REWARDS)


def _legs(spark, rows):
    return spark.createDataFrame(
        [(NOW, rid, "C1", "New Name Y", ev, Decimal("2000.00"), cid, st) for rid, cid, st, ev in rows],
        "change_date timestamp, referral_id long, client_code string, counterpart_name string, event_type string, "
        "amount decimal(19,2), customer_id long, status smallint",
    )


def test_merge_cases(spark):
    target = _target(spark, [(1, 10, 2), (2, 20, 1), (3, 30, 3), (4, 40, 4), (5, 50, 1), (6, 60, None), (7, 70, 0)])
    legs = _legs(spark, [(1, 10, 3, "agent_reward"), (2, 20, 3, "agent_reward"), (3, 30, 3, "first_reward"), (4, 40, 3, "agent_reward"),
                         (5, 50, 0, "agent_reward"), (6, 60, 2, "agent_reward"), (8, 80, 2, "first_reward"), (8, 80, 3, "agent_reward")])
    out = {(r.referral_id, r.customer_id): r for r in referrals.sync_rewards(target, legs).collect()}
    assert out[(1, 10)].action == "updated" and out[(1, 10)].status == 3 and out[(1, 10)].txn_id == "t-1"
    assert out[(2, 20)].action == "unchanged" and out[(2, 20)].status == 1
    assert out[(3, 30)].action == "unchanged" and out[(4, 40)].action == "unchanged"
    assert out[(5, 50)].action == "updated" and out[(5, 50)].status == 0
    assert out[(6, 60)].action == "updated" and out[(6, 60)].status == 2
    assert out[(7, 70)].action == "unchanged"
    new = out[(8, 80)]
    assert new.action == "inserted" and new.event_type == "agent_reward" and new.status == 3 and new.payouts is None
    assert len(new.txn_id) == 36 and new.txn_id == new.txn_id.lower()


def test_second_sync_changes_nothing(spark, sf01, tmp_path):
    first = referrals.referral_reward_sync(spark, sf01, output_path=str(tmp_path / "v1"))
    assert first.where("action = 'inserted'").count() > 0
    legs = referrals.referral_reward_legs(spark, sf01)
    second = referrals.sync_rewards(first.drop("action"), legs)
    assert second.where("action <> 'unchanged'").count() == 0
    assert second.count() == first.count()


def test_sync_keeps_every_target_row(spark, odd, tmp_path):
    out = referrals.referral_reward_sync(spark, odd, output_path=str(tmp_path / "v1"))
    target = spark.read.parquet(f"{odd}/referral_rewards.parquet")
    assert out.where("action <> 'inserted'").count() == target.count()


def test_changes_are_the_inserted_and_updated_rows(spark, odd, tmp_path):
    full = referrals.referral_reward_sync(spark, odd, output_path=str(tmp_path / "v1"))
    changes = referrals.referral_reward_changes(spark, odd)
    assert changes.count() == full.where("action <> 'unchanged'").count()
