"""Worked pricing cases: amount, usage and today's capped total in, quote and post amounts out."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rewardflow.plans.cashback import pricing

# (B, L, X, T, M, R, r) per programme, bonus 0.
PROGRAMMES = {
    "STANDARD": ("MKT", 2, 3, 0, 1000, 5000, 2000, 1),
    "TRAVEL": ("TRV", 2, 1, 2, 1000, 5000, 2000, 1),
    "ECO_A": ("MKT", 0, 10, 0, 300, 1000, 2000, 1),
    "CAPPED": ("CAPX", 0, 10, 0, 1000, 3000, 0, 0),
}
DAILY_CAP = Decimal(1000)

# (case, programme, amount, used, today, quote, post)
CASES = [
    ("full rate", "STANDARD", "10000", 0, 0, "500", "500"),
    ("transaction cap", "STANDARD", "50000", 0, 0, "1000", "1000"),
    ("crossing the month cap is not split", "STANDARD", "10000", 4900, 0, "500", "500"),
    ("reduced rate", "STANDARD", "10000", 5000, 0, "100", "100"),
    ("headroom", "STANDARD", "10000", 6950, 0, "50", "50"),
    ("limit reached", "STANDARD", "10000", 7000, 0, "0", "0"),
    ("half rounds up", "STANDARD", "10.10", 0, 0, "0.51", "0.51"),
    ("travel pays 3%", "TRAVEL", "10000", 0, 0, "300", "300"),
    ("eco transaction cap", "ECO_A", "5000", 0, 0, "300", "300"),
    ("eco remainder exceeds the transaction cap", "ECO_A", "20000", 100, 0, "900", "900"),
    ("eco quote goes negative, post pays 0", "ECO_A", "1000", 1100, 0, "-100", "0"),
    ("daily remainder", "CAPPED", "5000", 700, 700, "300", "300"),
    ("daily stop", "CAPPED", "5000", 1000, 1000, "0", "0"),
    ("passes the lifetime cap", "CAPPED", "20000", 2900, 0, "1000", "1000"),
    ("overshoot misses the stop", "CAPPED", "5000", 1200, 1200, "-200", "-200"),
]


def _rows(spark):
    rows = []
    for name, prog, amount, used, today, _, _ in CASES:
        partner, b, l, x, t, m, r, rp = PROGRAMMES[prog]
        capx = partner == "CAPX"
        rows.append((name, prog, partner, Decimal(amount), Decimal(used), Decimal(b), Decimal(l), Decimal(x), Decimal(t), Decimal(m),
                     Decimal(r), Decimal(rp), 0 if capx and today == 1000 else 1, DAILY_CAP - today if capx else None,
                     Decimal(m) + Decimal(r) - Decimal(used)))
    return spark.createDataFrame(rows, "case string, programme string, partner string, amount decimal(19,2), used decimal(31,4), "
                                 "rate_base decimal(10,2), rate_partner decimal(10,2), rate_display decimal(9,2), txn_cap decimal(19,2), "
                                 "month_cap decimal(19,2), reduced_band decimal(19,2), reduced_pct decimal(9,2), stop_switch int, "
                                 "daily_left decimal(32,4), headroom decimal(33,4)")


@pytest.mark.parametrize("posting", [False, True])
def test_worked_cases(spark, posting):
    got = {r.case: r.cashback_amount for r in pricing.priced(_rows(spark), posting=posting).collect()}
    want = {c[0]: Decimal(c[6] if posting else c[5]) for c in CASES}
    assert got == want


def test_travel_reports_the_partner_rate_too(spark):
    got = {r.case: (r.cashback_percent, r.outcome) for r in pricing.priced(_rows(spark)).collect()}
    assert got["travel pays 3%"] == (Decimal("5.00"), "quoted")
    assert got["daily stop"][1] == "daily limit"
    assert got["limit reached"] == (Decimal("0.00"), "limit reached")
