"""Pricing: rule profile per request, per-client usage totals, allowance and the capped quote.

Everything here is column expressions and joins against broadcast dictionaries, so a quote over
millions of requests is a handful of scan, aggregate and join stages with no Python in the plan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.money import percent_of
from rewardflow.operators.relational import BATCH_KEYS_ROW_LIMIT, checked_broadcast, newest_rows
from rewardflow.plans.cashback.rules import (
    DEFAULT_RULES,
    PROGRAMME_CAPPED,
    PROGRAMME_ECO_A,
    PROGRAMME_ECO_B,
    PROGRAMME_STANDARD,
    PROGRAMME_TRAVEL,
    CashbackRules,
    Dictionaries,
)

USAGE_COLUMNS = ["month_standard", "month_eco_a", "month_eco_b", "lifetime_capped", "today_capped"]


def latest_loyalty_indicator(indicators: DataFrame) -> DataFrame:
    """Each person's rows on their newest non-NULL report date (ties and repeats kept)."""
    return newest_rows(indicators, "person_id", "report_date")


def is_live(rules: CashbackRules = DEFAULT_RULES) -> Column:
    return ~F.col("row_status").eqNullSafe(F.lit(rules.deleted_status))


def _with_excluded_flag(ledger: DataFrame, dicts: Dictionaries) -> DataFrame:
    ex = dicts.excluded_channels()
    return ledger.join(ex, F.col("channel") == F.col("_excluded_channel"), "left").withColumn(
        "_excluded", F.col("_excluded_channel").isNotNull()
    ).drop("_excluded_channel")


def usage_totals(
    ledger: DataFrame, dicts: Dictionaries, as_of: date, rules: CashbackRules = DEFAULT_RULES, clients: DataFrame | None = None
) -> DataFrame:
    """Per non-NULL client: live cashback this month per bucket, lifetime and today on the capped partner.

    One conditional aggregate over the ledger. The partial (map-side) aggregation collapses a hot
    client to one row per task before the shuffle, so a client holding a large share of the ledger
    does not overload one reducer. ``clients`` (a ``client_code`` column) limits the aggregate to
    the clients a request batch needs; it is joined as a size-checked broadcast, so the ledger is
    filtered while it is scanned.
    """
    as_of_c = F.lit(as_of).cast("date")
    month_start = F.trunc(as_of_c, "month")
    next_month = F.add_months(month_start, 1)
    day = F.to_date(F.col("txn_ts"))
    in_month = (day >= month_start) & (day < next_month)
    live = is_live(rules)
    cb = F.col("cashback")
    zero = F.lit(0).cast("decimal(21,4)")

    def total(cond: Column) -> Column:
        return F.sum(F.when(live & cond, cb).otherwise(zero))

    rows = ledger.where(F.col("client_code").isNotNull()).select("client_code", "txn_ts", "cashback", "channel", "row_status")
    if clients is not None:
        keys = checked_broadcast(clients.select(F.col("client_code").alias("_batch_client")).distinct(), BATCH_KEYS_ROW_LIMIT)
        rows = rows.join(keys, F.col("client_code") == F.col("_batch_client"), "left_semi")
    df = _with_excluded_flag(rows, dicts)
    return df.groupBy("client_code").agg(
        total(in_month & ~F.col("_excluded")).alias("month_standard"),
        total(in_month & F.col("channel").isin(*rules.eco_a_channels)).alias("month_eco_a"),
        total(in_month & F.col("channel").isin(*rules.eco_b_channels)).alias("month_eco_b"),
        total(F.col("channel") == F.lit(rules.capped_partner)).alias("lifetime_capped"),
        total((F.col("channel") == F.lit(rules.capped_partner)) & (day == as_of_c)).alias("today_capped"),
    )


def programme_column(rules: CashbackRules = DEFAULT_RULES) -> Column:
    return (
        F.when(F.col("eco_a_card").isNotNull(), F.lit(PROGRAMME_ECO_A))
        .when(F.col("eco_b_card").isNotNull(), F.lit(PROGRAMME_ECO_B))
        .when(F.col("partner") == F.lit(rules.capped_partner), F.lit(PROGRAMME_CAPPED))
        .when(F.col("product") == F.lit(rules.travel_product), F.lit(PROGRAMME_TRAVEL))
        .otherwise(F.lit(PROGRAMME_STANDARD))
    )


def rule_profile(classified: DataFrame, latest: DataFrame, dicts: Dictionaries, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """One row per priceable request and newest snapshot of its person, with programme, rates and limits.

    Priceable: a person id and readable parameters. A person with no snapshot gives one row with
    NULL snapshot fields; tied snapshots give one row each. The snapshot join is a shuffle join on
    person (AQE splits a hot person's partition); all dictionaries are broadcast.
    """
    snap = latest.select(
        F.col("person_id").alias("_snap_person"), "client_code", "tier", "guaranteed_pct", "transaction_pct"
    )
    base = classified.where(F.col("person_id").isNotNull() & ~F.col("bad_params"))
    df = (
        base.withColumn("_override", F.col("cb_override"))
        .join(snap, F.col("person_id") == F.col("_snap_person"), "left")
        .join(dicts.eco_cards("ECO_A_CARD", "eco_a"), F.col("card_product") == F.col("eco_a_card"), "left")
        .join(dicts.eco_cards("ECO_B_CARD", "eco_b"), F.col("card_product") == F.col("eco_b_card"), "left")
        .join(dicts.partner_rates(), (F.col("partner") == F.col("_pr_partner")) & (F.col("product") == F.col("_pr_product")), "left")
        .join(dicts.tier_limits(), F.col("tier") == F.col("_tier"), "left")
        .join(
            dicts.special_limits("sp"),
            (F.col("product") == F.col("sp_code")) & ~F.col("product").isin(*rules.no_special_limit_products),
            "left",
        )
        .withColumn("_capx_key", F.lit(rules.capped_partner))
        .join(dicts.special_limits("capx"), F.col("_capx_key") == F.col("capx_code"), "left")
    )
    programme = programme_column(rules)
    p_pct = F.coalesce(F.col("_override"), F.col("partner_pct"), F.lit(0))
    a_pct = F.coalesce(F.col("in_app_pct"), F.lit(0))
    is_eco_a = F.col("eco_a_card").isNotNull()
    is_eco_b = ~is_eco_a & F.col("eco_b_card").isNotNull()
    capx_partner = F.col("partner") == F.lit(rules.capped_partner)
    df = df.withColumn("programme", programme)
    prog = F.col("programme")
    return df.select(
        "request_id",
        "client_code",
        "tier",
        "programme",
        F.when(prog.isin(PROGRAMME_ECO_A, PROGRAMME_ECO_B, PROGRAMME_CAPPED), F.lit(0))
        .otherwise(F.col("guaranteed_pct") + F.col("transaction_pct"))
        .cast("decimal(10,2)")
        .alias("rate_base"),
        F.when(is_eco_a, F.col("eco_a_pct"))
        .when(is_eco_b, F.col("eco_b_pct"))
        .when(prog == PROGRAMME_TRAVEL, a_pct)
        .otherwise(p_pct + a_pct)
        .cast("decimal(10,2)")
        .alias("rate_partner"),
        F.when(prog == PROGRAMME_TRAVEL, F.coalesce(F.col("partner_pct"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(9,2)").alias("rate_display"),
        F.when(capx_partner, F.lit(0)).otherwise(F.col("tier_reduced_pct")).cast("decimal(9,2)").alias("reduced_pct"),
        F.when(capx_partner, F.lit(0)).otherwise(F.col("tier_reduced_band")).cast("decimal(19,2)").alias("reduced_band"),
        F.when(is_eco_a, F.col("eco_a_txn_cap"))
        .when(is_eco_b, F.col("eco_b_txn_cap"))
        .otherwise(F.coalesce(F.col("sp_txn_cap"), F.col("tier_txn_cap")))
        .cast("decimal(19,2)")
        .alias("txn_cap"),
        F.when(is_eco_a, F.col("eco_a_month_cap"))
        .when(is_eco_b, F.col("eco_b_month_cap"))
        .when(prog == PROGRAMME_CAPPED, F.col("capx_period_cap"))
        .otherwise(F.col("tier_month_cap"))
        .cast("decimal(19,2)")
        .alias("month_cap"),
        # Carried for pricing, not part of the profile report.
        "person_id",
        "partner",
        "product",
        "amount",
        "route",
        "reference",
        "received_at",
        "txn_ts",
        "is_reverse",
        F.col("capx_txn_cap").alias("capx_daily_cap"),
        F.col("capx_period_cap").alias("capx_lifetime_cap"),
    )


def with_bonus(profile: DataFrame, bonus: DataFrame | None) -> DataFrame:
    """Adds ``bonus``: an outside amount per request (columns request_id, bonus), paid on top of the
    capped cashback; 0 when no bonus table is given or a request has none."""
    zero = F.lit(0).cast("decimal(21,4)")
    if bonus is None:
        return profile.withColumn("bonus", zero)
    b = bonus.groupBy(F.col("request_id").alias("_bonus_id")).agg(F.sum("bonus").cast("decimal(21,4)").alias("_bonus"))
    return (
        profile.join(b, F.col("request_id") == F.col("_bonus_id"), "left")
        .withColumn("bonus", F.coalesce(F.col("_bonus"), zero))
        .drop("_bonus_id", "_bonus")
    )


PROFILE_COLUMNS = [
    "request_id", "client_code", "tier", "programme", "rate_base", "rate_partner", "rate_display",
    "reduced_pct", "reduced_band", "txn_cap", "month_cap",
]


def allowance(profile: DataFrame, usage: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Adds used, daily_left, stop_switch and headroom to each profile row (NULL client: totals 0)."""
    u = usage.select(F.col("client_code").alias("_u_client"), *USAGE_COLUMNS)
    df = profile.join(u, F.col("client_code") == F.col("_u_client"), "left").drop("_u_client")
    for c in USAGE_COLUMNS:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("decimal(31,4)")))
    prog = F.col("programme")
    capx = F.col("partner") == F.lit(rules.capped_partner)
    used = (
        F.when(prog == PROGRAMME_ECO_A, F.col("month_eco_a"))
        .when(prog == PROGRAMME_ECO_B, F.col("month_eco_b"))
        .when(prog == PROGRAMME_CAPPED, F.col("lifetime_capped"))
        .otherwise(F.col("month_standard"))
    )
    return (
        df.withColumn("used", used.cast("decimal(31,4)"))
        .withColumn(
            "daily_left",
            F.when(capx, F.coalesce(F.col("capx_daily_cap") - F.col("today_capped"), F.lit(0))).cast("decimal(32,4)"),
        )
        .withColumn(
            "stop_switch",
            F.when(capx & (F.col("today_capped") == F.lit(rules.daily_stop_total)), F.lit(0)).otherwise(F.lit(1)).cast("int"),
        )
        .withColumn("headroom", (F.col("month_cap") + F.col("reduced_band") - F.col("used")).cast("decimal(33,4)"))
    )


ALLOWANCE_COLUMNS = ["request_id", "client_code", "tier", "used", "daily_left", "stop_switch", "headroom"]


def priced(df: DataFrame, rules: CashbackRules = DEFAULT_RULES, posting: bool = False) -> DataFrame:
    """Applies the raw-amount rule and the ordered caps to allowance rows.

    Adds ``cashback_amount``, ``cashback_percent`` and ``outcome``. ``posting`` switches to the
    booking variant: the eco arm needs a positive raw amount, the daily remainder is 0 once the
    headroom is gone, and eco programmes report 0% once the month cap is used.
    """
    U, M, R, T = F.col("used"), F.col("month_cap"), F.col("reduced_band"), F.col("txn_cap")
    B, L, X, r = F.col("rate_base"), F.col("rate_partner"), F.col("rate_display"), F.col("reduced_pct")
    k, H, amount = F.col("stop_switch"), F.col("headroom"), F.col("amount")
    eco = F.col("programme").isin(PROGRAMME_ECO_A, PROGRAMME_ECO_B)
    capx = F.col("partner") == F.lit(rules.capped_partner)
    p = (
        F.when(U < M, k * percent_of(amount, B + L))
        .when(eco, F.lit(0))
        .when(U < M + R, k * percent_of(amount, r))
        .when(U >= M + R, F.lit(0))
    )
    df = df.withColumn("_p", p.cast("decimal(21,4)"))
    p = F.col("_p")
    D = F.col("daily_left")
    if posting:
        D = F.when(H <= 0, F.lit(0)).otherwise(D)
    arm1 = eco & (p > 0) if posting else eco
    arm2 = capx & (k == 0)
    arm3 = capx & (D <= p) & (H >= 0)
    arm4 = (p <= T) & (p <= H) & (H > 0)
    arm5 = (p > T) & (T <= H)
    arm6 = (T > H) & ((p >= T) | ((p > 0) & (p <= T)))
    amount_paid = (
        F.when(arm1, F.when(p + U <= M, F.least(p, T)).otherwise(M - U))
        .when(arm2, F.lit(0))
        .when(arm3, D)
        .when(arm4, p)
        .when(arm5, T)
        .when(arm6, H)
        .otherwise(F.lit(0))
    )
    percent = F.when(U < M, B + L + X).when(U < M + R, r).otherwise(F.lit(0))
    if posting:
        percent = F.when(eco & (U >= M), F.lit(0)).otherwise(percent)
    outcome = (
        F.when(arm2, F.lit("daily limit"))
        .when(arm3 | arm4 | arm5 | arm6, F.lit("quoted"))
        .when(H <= 0, F.lit("limit reached"))
        .otherwise(F.lit("error"))
    )
    if "bonus" in df.columns:
        amount_paid = amount_paid + F.coalesce(F.col("bonus"), F.lit(0))
    return (
        df.withColumn("cashback_amount", amount_paid.cast("decimal(21,4)"))
        .withColumn("cashback_percent", percent.cast("decimal(10,2)"))
        .withColumn("outcome", outcome)
        .drop("_p")
    )


QUOTE_COLUMNS = ["request_id", "client_code", "programme", "cashback_amount", "cashback_percent", "outcome"]
