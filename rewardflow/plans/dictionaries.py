"""The shared rule dictionary, split into typed views.

One small lookup table holds every rule dictionary (tier limits, partner rates, special limits,
eco card programmes, deny lists, excluded channels, referral types and the geocoder's cities),
one row per entry. It is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.operators.relational import checked_broadcast


class Dictionaries:
    """Typed views of the shared rule dictionary; each view is small and broadcast."""

    def __init__(self, lookup_dict: DataFrame):
        self.raw = checked_broadcast(lookup_dict)

    def _kind(self, name: str) -> DataFrame:
        return self.raw.where(F.col("dict_name") == name)

    def partner_codes(self) -> DataFrame:
        return self._kind("PARTNER_RATE").select(F.col("code").alias("_partner_code")).distinct()

    def partner_rates(self) -> DataFrame:
        return self._kind("PARTNER_RATE").select(
            F.col("code").alias("_pr_partner"), F.col("sub_code").alias("_pr_product"),
            F.col("pct_1").alias("partner_pct"), F.col("pct_2").alias("in_app_pct"),
        )

    def denied(self, kind: str) -> DataFrame:
        return self._kind("DENY").where(F.col("sub_code") == kind).select(F.col("code").alias(f"_deny_{kind.lower()}")).distinct()

    def tier_limits(self) -> DataFrame:
        return self._kind("TIER_LIMIT").select(
            F.col("code").alias("_tier"), F.col("amount_1").alias("tier_txn_cap"), F.col("amount_2").alias("tier_month_cap"),
            F.col("amount_3").alias("tier_reduced_band"), F.col("pct_1").alias("tier_reduced_pct"),
        )

    def special_limits(self, prefix: str) -> DataFrame:
        return self._kind("SPECIAL_LIMIT").select(
            F.col("code").alias(f"{prefix}_code"), F.col("amount_1").alias(f"{prefix}_txn_cap"), F.col("amount_2").alias(f"{prefix}_period_cap"),
        )

    def eco_cards(self, name: str, prefix: str) -> DataFrame:
        return self._kind(name).select(
            F.col("code").alias(f"{prefix}_card"), F.col("pct_1").alias(f"{prefix}_pct"),
            F.col("amount_1").alias(f"{prefix}_txn_cap"), F.col("amount_2").alias(f"{prefix}_month_cap"),
        )

    def excluded_channels(self) -> DataFrame:
        return self._kind("EXCLUDED_CHANNEL").select(F.col("code").alias("_excluded_channel")).distinct()

    def referral_types(self) -> DataFrame:
        return self._kind("REFERRAL_TYPE").select(F.col("code").alias("type_code"), F.col("amount_1").alias("type_amount"))

    def cities(self) -> DataFrame:
        return self._kind("CITY").select(F.col("code").alias("city"), "sub_code", "lat", "lng", "rank")
