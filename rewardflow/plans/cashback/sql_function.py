"""The quote rules as a SQL table function, for SQL users pricing requests row by row.

``register_quote_function`` registers, in the session, views of the newest snapshots, the usage
totals at the reporting date and the rule dictionaries, and a temporary table function that
takes one request's columns and returns its reply rows (a denial, or one quote per newest
snapshot). Called laterally over a request table it gives the same replies as the batch job:

    SELECT r.request_id, q.* FROM cashback_requests r,
      LATERAL cashback_quote(r.reference, r.person_id, r.txn_ts, r.amount, r.partner, r.product,
                             r.card_product, r.card_id, r.is_reverse, r.params) q

The function reads the views as they stand when the query runs and writes nothing.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.functions.json import _END_MARK, accept_repeated_keys
from rewardflow.plans.cashback.jobs import CashbackInputs
from rewardflow.plans.cashback.rules import DEFAULT_AS_OF

_TEMPLATE = Path(__file__).resolve().parent / "functions" / "quote_function.sql"


def register_quote_function(inputs: CashbackInputs, as_of: date = DEFAULT_AS_OF, name: str = "cashback_quote") -> str:
    """Register the views and the table function; returns the function name."""
    spark, d, rules = inputs.spark, inputs.dicts, inputs.rules
    accept_repeated_keys(spark)
    views = f"{name}_src"
    raw = d.raw
    registered = {
        "partner_codes": d.partner_codes().withColumnRenamed("_partner_code", "code"),
        "deny_product": d.denied("PRODUCT").withColumnRenamed("_deny_product", "code"),
        "deny_mcc": d.denied("MCC").withColumnRenamed("_deny_mcc", "code"),
        "latest": inputs.latest(),
        "usage": inputs.usage(as_of),
        "eco_a": raw.where(F.col("dict_name") == "ECO_A_CARD"),
        "eco_b": raw.where(F.col("dict_name") == "ECO_B_CARD"),
        "partner_rates": raw.where(F.col("dict_name") == "PARTNER_RATE"),
        "tiers": raw.where(F.col("dict_name") == "TIER_LIMIT"),
        "special": raw.where(F.col("dict_name") == "SPECIAL_LIMIT"),
    }
    for suffix, df in registered.items():
        df.createOrReplaceTempView(f"{views}_{suffix}")
    sql = _TEMPLATE.read_text().format(
        fn=name,
        views=views,
        end_mark=_END_MARK,
        capped=rules.capped_partner,
        travel=rules.travel_product,
        override_product=rules.override_product,
        no_special=", ".join(f"'{p}'" for p in rules.no_special_limit_products),
        daily_stop=str(rules.daily_stop_total),
    )
    spark.sql(sql)
    return name


def quote_replies_via_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote replies of every request, computed by calling the registered table function laterally."""
    inputs = CashbackInputs(spark, tables_dir)
    fn = register_quote_function(inputs)
    inputs.requests.createOrReplaceTempView(f"{fn}_requests")
    return spark.sql(
        f"""SELECT r.request_id, q.amount, q.percent, q.comment, q.daily_avl, q.avl, q.reply_json
            FROM {fn}_requests r,
            LATERAL {fn}(r.reference, r.person_id, r.txn_ts, r.amount, r.partner, r.product, r.card_product,
                         r.card_id, r.is_reverse, r.params) q"""
    )
