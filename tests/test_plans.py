"""Plan shape: no Python in the column-rule jobs, filters and column pruning reach the scans."""

from __future__ import annotations

import re

import pytest

from rewardflow.plans import geo, grades, referrals
from rewardflow.plans.cashback import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "quote": jobs.quote_report,
    "quote_replies": jobs.quote_replies,
    "retries": jobs.retry_detection,
    "reversal_rows": jobs.reversal_rows,
    "legs": referrals.referral_reward_legs,
    "history": referrals.referral_history,
    "grade_rows": grades.grade_reward_rows,
    "grade_errors": grades.grade_reward_errors,
    "weather": geo.weather_cells,
    "cells": geo.place_geohash_cells,
}


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_plan(spark, sf01, name):
    text = plan_text(JVM_ONLY[name](spark, sf01))
    assert not any(node in text for node in PYTHON_NODES), name


def test_usage_totals_reads_only_needed_ledger_columns(spark, sf01):
    text = plan_text(jobs.usage_report(spark, sf01))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    ledger = [set(f.split(":")[0] for f in re.split(r",(?![^(]*\))", s)) for s in schemas if "cashback" in s]
    assert ledger == [{"txn_ts", "client_code", "cashback", "channel", "row_status"}]
    assert "IsNotNull(client_code)" in text


def test_partner_type_filter_is_pushed_to_the_scan(spark, sf01):
    text = plan_text(referrals.referral_reward_legs(spark, sf01))
    assert "EqualTo(partner_type,agent_remote)" in text


def test_weather_per_cell_combines_map_side(spark, sf01):
    text = plan_text(geo.weather_cells(spark, sf01))
    assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + text.count("SortAggregate") >= 2
