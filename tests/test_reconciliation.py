"""Worked cases of the reconciliation reports, and their totals over the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from rewardflow.plans import grades
from rewardflow.plans.reconciliation import cashback_ledger_reconciliation, grade_reward_reconciliation, unbalanced_marks, unbalanced_purchases, unmatched_payouts
from rewardflow.sources.tables import read_table


def test_purchases(spark):
    # Made-up ledger rows: (purchase, client, cashback, is_return, status).
    rows = [
        ("ok", "a", 5, 0, None), ("ok", "a", -5, 1, None), ("twice", "b", 5, 0, None), ("twice", None, 5, 0, "A"), ("deleted", "c", 5, 0, None),
        ("deleted", "c", 5, 0, "D"), ("lost", "d", -1, 1, None), ("over", "e", 2, 0, None), ("over", "e", -1, 1, None), ("over", "e", -2, 1, None),
        ("other", "f", -9, 2, None), ("free", None, 0, 1, None),
    ]
    ledger = spark.createDataFrame([(t, c, Decimal(m), r, s) for t, c, m, r, s in rows], "txn_id string, client_code string, cashback decimal(21,4), is_return smallint, row_status string")
    out = {r[0]: tuple(r)[1:] for r in unbalanced_purchases(ledger).collect()}
    assert out == {
        "twice": ("b", 2, 0, 10, 0, True, False, False, False),
        "lost": ("d", 0, 1, 0, 1, False, False, True, True),
        "over": ("e", 1, 2, 2, 3, False, True, False, True),
        "free": (None, 0, 1, 0, 0, False, False, True, False),
    }


def test_marks(spark):
    # Made-up rewards: (mark, hour, amount, is_return).
    rows = [(1, 1, 100, 0), (1, 2, 100, 1), (2, 1, 100, 0), (2, 2, 100, 0), (3, 1, 200, 1), (4, 1, 100, 0), (5, 1, 0, 0)]
    made = spark.createDataFrame([("m", e, f"x{h}", f"2026-06-01 0{h}:00:00", "s", a, r) for e, h, a, r in rows], "entity_type string, entity_id long, event_id string, action_ts string, student_id string, amount int, is_return int")
    out = {r["entity_id"]: (r["paid"], r["clawed_back"], r["due"], r["difference"], r["last_event_id"]) for r in unbalanced_marks(made).collect()}
    assert out == {2: (200, 0, 100, 100, "x2"), 3: (0, 200, 0, -200, "x1")}


def test_payouts(spark):
    done, trimmed, unknown = ("REFERRAL", "11", Decimal(3)), ("REFERRAL", "11 ", Decimal(3)), ("REFERRAL", "11", None)
    rows = [("a", 1, None), ("b", 1, [done]), ("c", 1, [done, unknown]), ("d", None, [done, None]), ("e", 0, [done, done]), ("f", 1, [trimmed]), ("g", 3, [done]), ("h", 0, [])]
    schema = "txn_id string, status smallint, payouts array<struct<kind string, status string, units decimal(22,3)>>, amount decimal(19,2)"
    made = spark.createDataFrame([(*r, Decimal(1)) for r in rows], schema)
    out = Counter((r["source"], r["txn_id"], r["finding"], r["payout_count"], r["units"]) for r in unmatched_payouts(made, made.where("txn_id = 'a'")).collect())
    want = [("a", "not paid out", 0, 0), ("c", "paid repeatedly", 2, 3), ("d", "not earned", 1, 3), ("e", "paid repeatedly", 2, 6), ("e", "not earned", 2, 6), ("f", "not paid out", 0, 0)]
    assert out == Counter([("REFERRAL", *w) for w in want] + [("PARTNER", *want[0])])


def test_reports_over_tables(spark, odd):
    live = [r for r in read_table(spark, odd, "cashback_ledger").select("txn_id", "is_return", "row_status").collect() if r["row_status"] != "D"]
    posts = Counter(r["txn_id"] for r in live if r["is_return"] == 0)
    twice = {r["txn_id"] for r in cashback_ledger_reconciliation(spark, odd).where("posted_twice").collect()}
    assert twice == {t for t, n in posts.items() if n > 1}
    marks = defaultdict(list)
    for r in grades.reward_rows(read_table(spark, odd, "grade_events")).collect():
        marks[r["entity_type"], r["entity_id"]].append((r["action_ts"], r["event_id"], r["amount"], r["is_return"]))
    want = {}
    for mark, rows in marks.items():
        last = max(rows)
        difference = sum(a if not back else -a for _, _, a, back in rows) - (last[2] if not last[3] else 0)
        if difference:
            want[mark] = difference
    got = grade_reward_reconciliation(spark, odd).collect()
    assert {(r["entity_type"], r["entity_id"]): r["difference"] for r in got} == want
