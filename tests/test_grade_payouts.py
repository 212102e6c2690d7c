"""Daily grade payouts, against settling the days one by one."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from random import Random

from rewardflow.plans.grade_payouts import PAYOUTS, grade_payout_run, pay_until, payout_table
from rewardflow.plans.grades import reward_rows
from rewardflow.sources.tables import read_table


def one_by_one(rewards: list[tuple]) -> set[tuple]:
    days: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    for student, at, amount, is_return in rewards:
        if amount > 0:
            days[student, at.date()][is_return] += amount
    out, debts = set(), defaultdict(int)
    for (student, day), (earned, back) in sorted(days.items()):
        before = debts[student]
        net = earned - back - before
        debts[student] = max(0, -net)
        out.add((student, day, earned, back, before, max(0, net), debts[student]))
    return out


def test_runs_pay_each_day_once(spark, tmp_path):
    rng = Random(5)
    start = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
    rows = [(rng.choice("abc"), start + timedelta(days=rng.randrange(20)), rng.choice([0, 100, 200, 500]), rng.randrange(2)) for _ in range(120)]
    rewards = spark.createDataFrame(rows, "student_id string, action_ts timestamp, amount int, is_return int")
    table = payout_table(spark, str(tmp_path))
    assert [pay_until(table, rewards, date(2026, 3, d)) for d in (8, 8, 5, 31)] == [True, False, False, True]
    assert sorted(map(tuple, table.read(PAYOUTS).collect())) == sorted(one_by_one(rows))


def test_payouts_of_the_feed(spark, odd):
    rewards = reward_rows(read_table(spark, odd, "grade_events")).selectExpr("student_id", "CAST(action_ts AS timestamp_ntz)", "amount", "is_return")
    assert sorted(map(tuple, grade_payout_run(spark, odd).collect())) == sorted(one_by_one([tuple(r) for r in rewards.collect()]))
