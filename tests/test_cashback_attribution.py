"""Ledger rows credited to customers, against a search through all client versions of each row."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from rewardflow.plans.cashback.attribution import attribute, cashback_customer_attribution
from rewardflow.sources.tables import read_table


def credited(code: str | None, day: date, versions: list[tuple]) -> tuple[int | None, str]:
    if code is None:
        return None, "no code"
    same = [v for v in versions if v[1] == code]
    holders = {c for c, _, start, end, kind in same if kind == "1" and start and end and start <= day <= end}
    if len(holders) == 1:
        return holders.pop(), "held"
    return None, "shared" if holders else "not held" if same else "unknown code"


def test_worked_cases(spark):
    # Made-up customers: (customer, [(client code, valid from, valid to, client type)]).
    jan, feb, mar = date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)
    customers = [
        (1, [("a", jan, feb, "1"), ("a", jan, mar, "1"), ("b", jan, mar, "2"), ("c", None, mar, "1")]),
        (2, [("a", mar, mar, "1"), ("d", jan, jan, None), (None, jan, mar, "1")]),
        (3, []), (4, None),
    ]
    versions = "array<struct<client_code: string, valid_from: date, valid_to: date, client_type: string>>"
    held = spark.createDataFrame(customers, f"customer_id long, client_versions {versions}")
    asked = [("a", jan), ("a", feb), ("a", mar), ("a", date(2026, 3, 2)), ("b", feb), ("c", feb), ("d", jan), ("A", feb), (None, feb), ("a", jan)]
    rows = [(str(i), datetime(d.year, d.month, d.day, 23, 59), c, 0, None) for i, (c, d) in enumerate(asked)]
    ledger = spark.createDataFrame(rows, "txn_id string, txn_ts timestamp_ntz, client_code string, is_return smallint, cashback decimal(21,4)")
    out = {int(r["txn_id"]): (r["customer_id"], r["finding"]) for r in attribute(ledger, held).collect()}
    assert [out[i] for i in range(len(asked))] == [
        (1, "held"), (1, "held"), (None, "shared"), (None, "not held"), (None, "not held"), (None, "not held"), (None, "not held"),
        (None, "unknown code"), (None, "no code"), (1, "held"),
    ]


def test_equals_a_search_through_all_versions(spark, odd):
    versions = [(c["customer_id"], v["client_code"], v["valid_from"], v["valid_to"], v["client_type"]) for c in read_table(spark, odd, "bank_customers").collect() for v in c["client_versions"] or []]
    copied = ("txn_id", "txn_ts", "client_code", "is_return", "cashback")
    expected = Counter()
    for r in read_table(spark, odd, "cashback_ledger").collect():
        expected[(*(r[c] for c in copied), *credited(r["client_code"], r["txn_ts"].date(), versions))] += 1
    assert Counter(map(tuple, cashback_customer_attribution(spark, odd).collect())) == expected
