"""Randomised equivalence checks: the two implementations of the posting rules, and geohash cells."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rewardflow.functions.geohash import GEOHASH_ALPHABET, geohash
from rewardflow.plans.cashback import posting, pricing

money = st.one_of(st.none(), st.decimals(min_value=0, max_value=20000, places=2, allow_nan=False, allow_infinity=False))
used = st.decimals(min_value=-500, max_value=20000, places=4, allow_nan=False, allow_infinity=False)
pct = st.one_of(st.none(), st.decimals(min_value=0, max_value=15, places=2, allow_nan=False, allow_infinity=False))
programmes = st.sampled_from(["STANDARD", "TRAVEL", "ECO_A", "ECO_B", "CAPPED"])
partners = st.sampled_from(["MKT", "CAPX", "TRV"])

ROW = st.tuples(used, money, money, money, pct, pct, pct, pct, st.sampled_from([0, 1]), money, money, programmes, partners)
SCHEMA = (
    "used decimal(31,4), month_cap decimal(19,2), reduced_band decimal(19,2), txn_cap decimal(19,2), rate_base decimal(10,2), "
    "rate_partner decimal(10,2), rate_display decimal(9,2), reduced_pct decimal(9,2), stop_switch int, daily_cap decimal(19,2), "
    "amount decimal(19,2), programme string, partner string"
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(ROW, min_size=20, max_size=60))
def test_posting_rules_agree_on_random_inputs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.withColumn(
        "daily_left",
        F.when(F.col("partner") == "CAPX", F.coalesce(F.col("daily_cap"), F.lit(0))).cast("decimal(32,4)"),
    ).withColumn("headroom", (F.col("month_cap") + F.col("reduced_band") - F.col("used")).cast("decimal(33,4)"))
    got = pricing.priced(df, posting=True).collect()
    for r in got:
        daily = None
        if r.partner == "CAPX":
            daily = Decimal(0) if r.daily_cap is None else r.daily_cap
        paid, pct_out = posting.price_post(
            r.used, r.month_cap, r.reduced_band, r.txn_cap, r.rate_base, r.rate_partner, r.rate_display, r.reduced_pct,
            r.stop_switch, daily, r.amount, r.programme in ("ECO_A", "ECO_B"), r.partner == "CAPX",
        )
        want = (posting.round_to(paid, posting.BASIS), posting.round_to(pct_out, posting.CENT))
        assert want == (r.cashback_amount, r.cashback_percent), r


def cell_in_python(lat: float, lng: float, precision: int = 4) -> str:
    """Plain-Python precision-4 cell: scale, clamp the top edge, interleave longitude first, base-32."""
    bits = 5 * precision
    i = min(math.floor((lng + 180.0) / 360.0 * 1024), 1023)
    j = min(math.floor((lat + 90.0) / 180.0 * 1024), 1023)
    code = 0
    for k in range(9, -1, -1):
        code = (code << 1) | ((i >> k) & 1)
        code = (code << 1) | ((j >> k) & 1)
    return "".join(GEOHASH_ALPHABET[(code >> (bits - 5 * (c + 1))) & 31] for c in range(precision))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False)), min_size=20, max_size=80))
def test_geohash_matches_plain_python(spark, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    for r in df.select("lat", "lng", geohash(F.col("lat"), F.col("lng")).alias("cell")).collect():
        assert r.cell == cell_in_python(r.lat, r.lng), r


@given(
    st.decimals(min_value=0, max_value=100000, places=2, allow_nan=False, allow_infinity=False),
    st.decimals(min_value=Decimal("0.01"), max_value=100000, places=2, allow_nan=False, allow_infinity=False),
    st.decimals(min_value=0, max_value=5000, places=4, allow_nan=False, allow_infinity=False),
)
def test_full_refunds_reverse_everything(refund, original, cashback):
    cb, pct = posting.reverse_amounts(refund, original, cashback)
    if refund >= original:
        assert cb == -cashback
    else:
        assert abs(cb) <= cashback + Decimal("0.01") * cashback
