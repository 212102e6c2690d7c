"""Booking day by day: equal to booking at once, restartable, and on the given ledger's files as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rewardflow.plans.cashback import replay
from rewardflow.plans.cashback.jobs import CashbackInputs
from rewardflow.sources.tables import read_table


def test_only_totals_that_prices_depend_on_are_folded(spark):
    def rows(*values):
        names = ("g_client", "kind", "month", "day", "mask", "s_std", "s_eco_a", "s_eco_b", "s_capx", "as_of")
        given = spark.createDataFrame(values, "g_client string, kind string, month string, day string, mask int, s_std int, s_eco_a int, s_eco_b int, s_capx int, as_of string")
        missing = [f for f in replay.FOLD_EVENT if f.name not in names]
        return given.select("*", *[F.lit(None).alias(f.name) for f in missing]).select(*[F.col(f.name).cast(f.dataType) for f in replay.FOLD_EVENT])

    months = [f"{year}-{month:02}-01" for year in (2024, 2025) for month in range(1, 13)]
    totals = rows(
        *[("a", "seed_month", m, None, replay.STD, 5, 0, 0, 0, None) for m in months],
        *[("a", "seed_month", m, None, replay.CAPX, 0, 0, 0, 2, None) for m in months],
        ("a", "seed_day", None, "2025-03-07", replay.CAPX, 0, 0, 0, 1, None), ("a", "seed_day", None, "2025-03-08", replay.CAPX, 0, 0, 0, 1, None),
        ("b", "seed_month", months[0], None, replay.STD, 5, 0, 0, 0, None),
    )
    events = rows(("a", "post", None, None, replay.STD, None, None, None, None, "2025-03-07"))
    got = replay.seed_events_from_totals(totals, events).selectExpr("kind", "string(coalesce(day, month)) at", "mask", "int(s_std)", "int(s_capx)").collect()
    assert sorted(r[0:1] + r[2:] for r in got) == [("seed_day", replay.CAPX, 0, 1), ("seed_month", replay.STD, 5, 0), ("seed_month", replay.CAPX, 0, 48)]
    assert {r["at"] for r in got if r["mask"] == replay.STD or r["kind"] == "seed_day"} == {"2025-03-01", "2025-03-07"}
