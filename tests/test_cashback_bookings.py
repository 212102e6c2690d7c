"""Retries, rejects, reversal rows and quote replies against their SQL statements, and worked reversals."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_for
from rewardflow.plans import sql_text
from rewardflow.plans.cashback import bookings, jobs

CASES = {
    "cashback_retry_detection": jobs.retry_detection,
    "cashback_request_rejects": jobs.request_rejects,
    "cashback_reversal_rows": jobs.reversal_rows,
    "cashback_quote_replies": jobs.quote_replies,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(CASES[name](spark, path), duck_for(path), sql_text.statement(name))


@pytest.mark.parametrize(
    "refund, cashback, percent",
    [("300.00", "-15.0000", "100.00"), ("100.00", "-4.9500", "33.00"), ("450.00", "-15.0000", "150.00"), ("0.00", "0.0000", "0.00")],
)
def test_worked_reversals(spark, refund, cashback, percent):
    df = spark.createDataFrame([(Decimal(refund),)], "refund decimal(19,2)")
    cb, pct = bookings.reversal_amounts(F.col("refund"), F.lit(Decimal("300.00")), F.lit(Decimal("15.0000")))
    row = df.select(cb.alias("cb"), pct.alias("pct")).first()
    assert (row.cb, row.pct) == (Decimal(cashback), Decimal(percent))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sql_table_function_gives_the_quote_replies(spark, folder, request):
    from rewardflow.plans.cashback import sql_function

    path = request.getfixturevalue(folder)
    assert_same_rows(sql_function.quote_replies_via_sql(spark, path), duck_for(path), sql_text.statement("cashback_quote_replies"))
