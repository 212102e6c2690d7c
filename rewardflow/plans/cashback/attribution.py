"""Which bank customer each ledger row belongs to: the one who held its client code on the day of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.plans.referrals import USABLE_CLIENT_TYPE
from rewardflow.sources.tables import read_table


def holders_by_day(code_days: DataFrame, customers: DataFrame) -> DataFrame:
    """The holder of each ``client_code`` on each ``day`` asked for, as ``customer_id`` and ``finding``.

    A customer holds a code through a usable client version valid on that day, both ends inclusive. A code that no
    customer ever had gets no row. Only the smallest and largest holder are kept: they differ if there are several.
    """
    versions = customers.select("customer_id", F.explode("client_versions").alias("v")).select(
        "customer_id", "v.client_code", "v.valid_from", "v.valid_to", F.col("v.client_type").eqNullSafe(USABLE_CLIENT_TYPE).alias("usable")
    )
    holder = F.when(F.col("usable") & F.col("day").between(F.col("valid_from"), F.col("valid_to")), F.col("customer_id"))
    held = code_days.join(versions.distinct(), "client_code").groupBy("client_code", "day").agg(F.min(holder).alias("low"), F.max(holder).alias("high"))
    finding = F.when(F.col("low").isNull(), "not held").when(F.col("low") == F.col("high"), "held").otherwise("shared")
    return held.select("client_code", "day", F.when(F.col("low") == F.col("high"), F.col("low")).alias("customer_id"), finding.alias("finding"))


def attribute(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Every ledger row with its customer and a finding: held, shared, not held, unknown code or no code.

    Versions meet the distinct codes and days only, so a client's many purchases never multiply them. Rows are then
    joined on code and day, which spreads a busy client over its days.
    """
    rows = ledger.select("txn_id", "txn_ts", "client_code", "is_return", "cashback", F.to_date("txn_ts").alias("day"))
    held = holders_by_day(rows.select("client_code", "day").where("client_code IS NOT NULL").distinct(), customers)
    finding = F.when(F.col("client_code").isNull(), "no code").otherwise(F.coalesce("finding", F.lit("unknown code")))
    return rows.join(held, ["client_code", "day"], "left").select("txn_id", "txn_ts", "client_code", "is_return", "cashback", "customer_id", finding.alias("finding"))


def cashback_customer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row credited to the customer who held its client code on the day of purchase."""
    return attribute(read_table(spark, tables_dir, "cashback_ledger"), read_table(spark, tables_dir, "bank_customers"))
