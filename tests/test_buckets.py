"""Upserts into a bucketed table: equal to a merge of the whole table, rewriting only what changes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from rewardflow.plans import referrals


def _files(table) -> dict[int, list[tuple[str, int]]]:
    return {b: sorted((f.name, f.stat().st_mtime_ns) for f in Path(path).iterdir()) for b, path in table.folders().items()}


def _rows(df) -> list[str]:
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*sorted(df.columns)))).collect())


def test_few_changes_rewrite_few_buckets(spark, sf01, tmp_path):
    rewards = spark.read.parquet(f"{sf01}/referral_rewards.parquet")
    legs = referrals.referral_reward_legs(spark, sf01)
    table = referrals.reward_table(spark, str(tmp_path / "t"))
    assert table.create(rewards) and not table.create(rewards)
    before = _files(table)
    ten = spark.createDataFrame(legs.orderBy("referral_id", "customer_id").limit(10).collect(), legs.schema)
    expected = referrals.sync_rewards(rewards, ten)
    changed = {r[0] for r in expected.where("action <> 'unchanged'").select(table.bucket()).collect()}
    assert changed and table.upsert("one", ten, referrals.sync_rewards)
    after = _files(table)
    assert {b for b in after if after[b] != before.get(b)} == changed
    assert _rows(table.read()) == _rows(expected.drop("action"))
    assert _rows(table.read(version=1)) == _rows(rewards)
    assert not table.upsert("one", legs, referrals.sync_rewards)  # a batch is stored once
    assert table.upsert("same rows again", ten, referrals.sync_rewards) and _files(table) == after


def test_month_by_month_equals_one_sync(spark, odd, tmp_path):
    stored = referrals.referral_reward_upsert(spark, odd, root=str(tmp_path / "t"))
    at_once = referrals.referral_reward_sync(spark, odd, output_path=str(tmp_path / "v1"))
    assert _rows(stored) == _rows(at_once.drop("action"))


def test_empty_table_and_source(spark, sf01, tmp_path):
    table = referrals.reward_table(spark, str(tmp_path / "t"), buckets=4)
    none = spark.createDataFrame([], table.schema)
    assert table.create(none) and table.read().count() == 0
    legs = referrals.referral_reward_legs(spark, sf01)
    assert table.upsert("nothing", legs.where("false"), referrals.sync_rewards) and table.read().count() == 0
    assert table.upsert("all", legs, referrals.sync_rewards)
    assert table.read().count() == legs.select("referral_id", "customer_id").distinct().count()
