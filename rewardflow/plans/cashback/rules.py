"""Cashback rule constants; the rule dictionaries themselves live in ``rewardflow.plans.dictionaries``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from rewardflow.plans.dictionaries import Dictionaries

__all__ = ["CashbackRules", "DEFAULT_RULES", "DEFAULT_AS_OF", "Dictionaries"]


@dataclass(frozen=True)
class CashbackRules:
    """Programme codes and thresholds that the pricing rules refer to by value."""

    capped_partner: str = "CAPX"  # partner with a daily and a lifetime cap
    travel_product: str = "TRIPS"  # product paid at the in-app rate only, partner rate shown
    override_product: str = "MOTOR"  # product whose rate may be overridden by CB_PERCENT
    no_special_limit_products: tuple[str, ...] = ("TRIPS", "AUTO")  # never take a product special limit
    daily_stop_total: Decimal = Decimal("1000")  # capped partner pays nothing once today's total is exactly this
    retry_days: int = 7  # a post repeated within this many days is a retry
    in_app_channel: str = "SUPER_APP"  # user channel of in-app purchases (reversible originals)
    deleted_status: str = "D"  # row_status of rows hidden from totals
    eco_a_channels: tuple[str, ...] = ("ECO_A", "ECO_A_PARTNER")  # ledger channels of the eco A month total
    eco_b_channels: tuple[str, ...] = ("ECO_B",)  # ledger channels of the eco B month total


DEFAULT_RULES = CashbackRules()

# Reporting date of the batch reports (usage totals, allowances and quotes).
DEFAULT_AS_OF = date(2026, 6, 20)

PROGRAMME_ECO_A = "ECO_A"
PROGRAMME_ECO_B = "ECO_B"
PROGRAMME_CAPPED = "CAPPED"
PROGRAMME_TRAVEL = "TRAVEL"
PROGRAMME_STANDARD = "STANDARD"
