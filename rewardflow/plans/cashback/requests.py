"""Request screening and routing: who is denied, and whether a request is a quote, post or reversal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.json import accept_repeated_keys, field, field_as_text, json_type, parsed
from rewardflow.plans.cashback.rules import DEFAULT_RULES, CashbackRules, Dictionaries

ROUTE_DENIED = "denied"
ROUTE_IGNORED = "ignored"
ROUTE_QUOTE = "quote"
ROUTE_POST = "post"
ROUTE_REVERSE = "reverse"

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
DIGITS_ONLY = r"^[0-9]+\z"


def cb_percent_override(params_variant, product, rules: CashbackRules = DEFAULT_RULES):
    """The whole-number ``CB_PERCENT`` of the override product, as a decimal rate; else NULL.

    Returns ``(override, bad)``: ``bad`` is true when the product takes overrides and the
    parameter is present, non-null and not a whole number.
    """
    v = field(params_variant, "CB_PERCENT")
    kind = json_type(v)
    present = v.isNotNull() & ~F.is_variant_null(v)
    number = F.when(kind.rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "decimal(38,10)"))
    text = F.when(kind == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    whole_number = number.isNotNull() & (number == F.floor(number))
    whole_text = text.rlike(DIGITS_ONLY)
    is_override_product = product == F.lit(rules.override_product)
    bad = is_override_product & present & ~(F.coalesce(whole_number, F.lit(False)) | F.coalesce(whole_text, F.lit(False)))
    value = F.when(whole_number, number.try_cast("decimal(10,2)")).when(whole_text, text.try_cast("decimal(10,2)"))
    return F.when(is_override_product & present, value), F.coalesce(bad, F.lit(False))


def screen_requests(requests: DataFrame, dicts: Dictionaries, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Adds never-NULL flags: unknown_partner, denied_product, denied_mcc, bad_params, denied.

    Also adds ``cb_override``, the whole-number CB_PERCENT of the override product (else NULL).
    Matching is exact; MCC is read from the JSON parameters (a missing, null or unreadable value
    never matches; of a repeated key the last value counts). The parameters are parsed once per row, and the dictionaries are broadcast,
    so this is a map-only stage over the requests.
    """
    accept_repeated_keys(requests.sparkSession)
    with_json = requests.withColumn("_pj", parsed(F.col("params")))
    v = F.col("_pj")
    override, bad_override = cb_percent_override(v, F.col("product"), rules)
    df = (
        with_json.withColumn("_mcc", field_as_text(v, "MCC"))
        .withColumn("_params_invalid", F.col("params").isNotNull() & v.isNull())
        .withColumn("_bad_override", bad_override)
        .withColumn("cb_override", override)
        .drop("_pj")
        .join(dicts.partner_codes(), F.col("partner") == F.col("_partner_code"), "left")
        .join(dicts.denied("PRODUCT"), F.col("card_product") == F.col("_deny_product"), "left")
        .join(dicts.denied("MCC"), F.col("_mcc") == F.col("_deny_mcc"), "left")
    )
    return (
        df.withColumn("unknown_partner", F.col("_partner_code").isNull())
        .withColumn("denied_product", F.col("_deny_product").isNotNull())
        .withColumn("denied_mcc", F.col("_deny_mcc").isNotNull())
        .withColumn("bad_params", F.col("_params_invalid") | F.col("_bad_override"))
        .withColumn("denied", F.col("unknown_partner") | F.col("denied_product") | F.col("denied_mcc"))
        .drop("_mcc", "_params_invalid", "_bad_override", "_partner_code", "_deny_product", "_deny_mcc")
    )


def route_column():
    ref = F.col("reference")
    flag = F.col("is_reverse")
    return (
        F.when(F.col("denied"), F.lit(ROUTE_DENIED))
        .when(F.col("person_id").isNull(), F.lit(ROUTE_IGNORED))
        .when(ref.isNull() & (flag == 0), F.lit(ROUTE_QUOTE))
        .when(ref.isNotNull() & (flag == 0), F.lit(ROUTE_POST))
        .when(ref.isNotNull() & (flag == 1), F.lit(ROUTE_REVERSE))
        .otherwise(F.lit(ROUTE_IGNORED))
    )


def route_requests(screened: DataFrame) -> DataFrame:
    """Adds ``route``: denied (final), ignored, quote, post or reverse."""
    return screened.withColumn("route", route_column())


def classified_requests(requests: DataFrame, dicts: Dictionaries, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Requests with screening flags and their route."""
    return route_requests(screen_requests(requests, dicts, rules))
