"""Referral rewards: two reward legs per paying partner referral, a repeatable upsert into the reward
table, and one history of paid, pending and partner rewards.

Legs are built from one join of each invite to both people and exploded into two rows, rather than
two copies of the same joins. The upsert is a full outer join on the reward key that labels every
row inserted, updated or unchanged and is written as a new table version.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.functions.text import full_name, uuid_from_key
from rewardflow.operators.relational import explode_matching, first_per_key, union_distinct
from rewardflow.plans.dictionaries import Dictionaries
from rewardflow.schemas import HISTORY, REFERRAL_REWARDS
from rewardflow.session import scratch_path
from rewardflow.sources.buckets import BucketedTable
from rewardflow.sources.tables import Tables

PAYING_PARTNER_TYPE = "agent_remote"  # the only partner type that pays
LEG_AMOUNT = 2000  # reward per leg
USABLE_CLIENT_TYPE = "1"  # core-banking client kind that can receive a reward
INVITER_EVENT = "agent_reward"
INVITEE_EVENT = "first_reward"
PAYOUT_KIND = "REFERRAL"  # payout kind and status that count in the history
PAYOUT_DONE = "11"
FRIEND_INVITE = "friend_invite"
FRIEND_ACTIVATION = "friend_activation"
DEFAULT_AS_OF = date(2026, 6, 20)
DEFAULT_CHANGE_DATE = datetime(2026, 6, 20, tzinfo=timezone.utc)


def client_versions_on(customers: DataFrame, as_of: date) -> DataFrame:
    """Each customer's usable client versions valid on ``as_of`` (both ends inclusive)."""
    d = F.lit(as_of).cast("date")
    return (
        customers.select("customer_id", "person_id", F.explode("client_versions").alias("v"))
        .where((F.col("v.client_type") == USABLE_CLIENT_TYPE) & (F.col("v.valid_from") <= d) & (d <= F.col("v.valid_to")))
        .select("customer_id", "person_id", "v.client_id", "v.dept_id", "v.client_code")
    )


def delivery_status(delivery: Column) -> Column:
    """2 while delivery is unknown, 3 once delivered, 0 when delivery failed."""
    return F.when(delivery.isNull(), F.lit(2)).when(delivery, F.lit(3)).otherwise(F.lit(0)).cast("smallint")


def reward_legs(invites: DataFrame, customers: DataFrame, as_of: date, change_date: datetime) -> DataFrame:
    """One inviter leg and one invitee leg per paying invite and matching pair of customers.

    Each leg repeats per valid client version of its beneficiary and is dropped without one.
    """
    people = customers.select("customer_id", "person_id", "last_name", "first_name", "middle_name")
    inviter = people.select(*[F.col(c).alias(f"i_{c}") for c in people.columns])
    invitee = people.select(*[F.col(c).alias(f"e_{c}") for c in people.columns])
    pairs = (
        invites.where(F.col("partner_type") == PAYING_PARTNER_TYPE)
        .join(inviter, F.col("inviter_person_id") == F.col("i_person_id"))
        .join(invitee, F.col("invitee_person_id") == F.col("e_person_id"))
    )
    i_name = full_name(F.col("i_last_name"), F.col("i_first_name"), F.col("i_middle_name"))
    e_name = full_name(F.col("e_last_name"), F.col("e_first_name"), F.col("e_middle_name"))
    legs = pairs.select(
        F.col("id").alias("referral_id"),
        delivery_status(F.col("delivery")).alias("status"),
        F.explode(
            F.array(
                F.struct(F.col("i_customer_id").alias("customer_id"), e_name.alias("counterpart_name"), F.lit(INVITER_EVENT).alias("event_type")),
                F.struct(F.col("e_customer_id").alias("customer_id"), i_name.alias("counterpart_name"), F.lit(INVITEE_EVENT).alias("event_type")),
            )
        ).alias("leg"),
    )
    versions = client_versions_on(customers, as_of).select(F.col("customer_id").alias("_v_customer"), "client_code")
    return legs.join(versions, F.col("leg.customer_id") == F.col("_v_customer")).select(
        F.lit(change_date).cast("timestamp").alias("change_date"),
        "referral_id",
        "client_code",
        F.col("leg.counterpart_name").alias("counterpart_name"),
        F.col("leg.event_type").alias("event_type"),
        F.lit(LEG_AMOUNT).cast("decimal(19,2)").alias("amount"),
        F.col("leg.customer_id").alias("customer_id"),
        "status",
    )


def sync_rewards(target: DataFrame, legs: DataFrame) -> DataFrame:
    """The new reward table: every target row, updated only on a real status change, plus new keys.

    A target status of 1, 3 or 4 reads as 3 before the null-safe comparison; an update replaces
    status, change date, client code and name and keeps the transaction id. Nothing is deleted.
    """
    source = first_per_key(
        legs,
        ["referral_id", "customer_id"],
        [F.col("event_type") != INVITER_EVENT, F.col("client_code"), F.col("counterpart_name")],
    )
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns])
    t = target.withColumn("_t", F.lit(True))
    j = t.join(s, (F.col("referral_id") == F.col("s_referral_id")) & (F.col("customer_id") == F.col("s_customer_id")), "full_outer")
    seen = F.col("_t").isNotNull()
    matched = seen & F.col("s_referral_id").isNotNull()
    read_status = F.when(F.col("status").isin(1, 3, 4), F.lit(3)).otherwise(F.col("status"))
    changed = matched & ~read_status.eqNullSafe(F.col("s_status"))
    action = F.when(~seen, F.lit("inserted")).when(changed, F.lit("updated")).otherwise(F.lit("unchanged"))
    j = j.withColumn("action", action)
    ins = F.col("action") == "inserted"
    upd = F.col("action") == "updated"

    def pick(col: str, on_update: bool) -> Column:
        return F.when(ins | (upd if on_update else F.lit(False)), F.col(f"s_{col}")).otherwise(F.col(col))

    return j.select(
        pick("change_date", True).alias("change_date"),
        pick("referral_id", False).alias("referral_id"),
        F.when(ins, uuid_from_key(F.col("s_referral_id"), F.col("s_customer_id"))).otherwise(F.col("txn_id")).alias("txn_id"),
        pick("client_code", True).alias("client_code"),
        pick("counterpart_name", True).alias("counterpart_name"),
        pick("event_type", False).alias("event_type"),
        pick("amount", False).alias("amount"),
        pick("customer_id", False).alias("customer_id"),
        pick("status", True).cast("smallint").alias("status"),
        F.when(ins, F.lit(None).cast(REFERRAL_REWARDS["payouts"].dataType)).otherwise(F.col("payouts")).alias("payouts"),
        "action",
    )


def _payout_kept(p: Column) -> Column:
    return (p["kind"] == PAYOUT_KIND) & (p["status"] == PAYOUT_DONE)


def _history(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in HISTORY.fields])


def paid_history(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Paid friends-programme rewards, one row per kept payout and matching member row."""
    p = explode_matching(payments.where(F.col("status") == 1), "payouts", _payout_kept, "payout")
    p = p.withColumn("_owner", F.trim(F.col("owner_id")).try_cast("bigint")).withColumn(
        "_counterpart", F.trim(F.col("counterpart_id")).try_cast("bigint")
    )
    ok = members.where(F.col("is_error") == F.lit(False))
    m1 = ok.select(F.col("inviter_id").alias("m1_inviter"), F.col("invitee_id").alias("m1_invitee"), F.col("txn_id").alias("m1_txn"))
    m2 = ok.select(F.col("invitee_id").alias("m2_invitee"), F.col("txn_id").alias("m2_txn"), F.col("inviter_name").alias("m2_name"))
    j = p.join(
        m1,
        (F.col("referral_type") == FRIEND_INVITE) & (F.col("m1_inviter") == F.col("_owner")) & (F.col("m1_invitee") == F.col("_counterpart")),
        "left",
    ).join(m2, (F.col("referral_type") == FRIEND_ACTIVATION) & (F.col("m2_invitee") == F.col("_owner")), "left")
    return _history(
        j,
        owner_id=F.col("_owner"),
        counterpart_id=F.col("_counterpart"),
        referral_type=F.col("referral_type"),
        created_at=F.coalesce(F.col("payout.txn_date"), F.col("invitation_date")),
        amount=F.col("amount"),
        status=F.col("status"),
        txn_id=F.coalesce(F.col("m1_txn"), F.col("m2_txn"), F.col("txn_id")),
        units=F.col("payout.units"),
        card_ref=F.col("payout.card_ref"),
        name=F.when(F.col("referral_type") == FRIEND_ACTIVATION, F.col("m2_name")).otherwise(F.col("name")),
        source=F.lit("REFERRAL"),
    )


def _pending(members: DataFrame, types: DataFrame, flag: str, type_code: str, owner: str, counterpart: str, name: str) -> DataFrame:
    rows = (
        members.where((F.col("is_error") == F.lit(False)) & (F.col(flag) == F.lit(False)))
        .withColumn("_type_key", F.lit(type_code))
        .join(F.broadcast(types), F.col("_type_key") == F.col("type_code"), "left")
    )
    return _history(
        rows,
        owner_id=F.col(owner),
        counterpart_id=F.col(counterpart),
        referral_type=F.col("type_code"),
        created_at=F.col("created_at"),
        amount=F.col("type_amount"),
        status=F.lit(3),
        txn_id=F.col("txn_id"),
        units=F.lit(None),
        card_ref=F.lit(None),
        name=F.col(name),
        source=F.lit("REFERRAL"),
    )


def pending_activation(members: DataFrame, types: DataFrame) -> DataFrame:
    """Activation rewards still owed to invitees."""
    return _pending(members, types, "activation_paid", FRIEND_ACTIVATION, "invitee_id", "inviter_id", "inviter_name")


def pending_invite(members: DataFrame, types: DataFrame) -> DataFrame:
    """Invitation rewards still owed to inviters."""
    return _pending(members, types, "invite_paid", FRIEND_INVITE, "inviter_id", "invitee_id", "invitee_name")


def partner_history(rewards: DataFrame) -> DataFrame:
    """Partner-programme rewards in the history shape, one row per kept payout (or one with none)."""
    r = explode_matching(rewards, "payouts", _payout_kept, "payout")
    return _history(
        r,
        owner_id=F.col("customer_id"),
        counterpart_id=F.col("customer_id"),
        referral_type=F.col("status").cast("string"),
        created_at=F.col("change_date"),
        amount=F.col("amount"),
        status=F.col("status"),
        txn_id=F.col("txn_id"),
        units=F.col("payout.units"),
        card_ref=F.col("payout.card_ref"),
        name=F.col("counterpart_name"),
        source=F.lit("PARTNER"),
    )


def history(payments: DataFrame, members: DataFrame, rewards: DataFrame, types: DataFrame) -> DataFrame:
    """All four branches, each distinct row once."""
    return union_distinct(
        paid_history(payments, members), pending_activation(members, types), pending_invite(members, types), partner_history(rewards)
    )


# Jobs over a folder of input tables.

def client_version_on_date(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Usable client versions valid on the date, per customer."""
    return client_versions_on(Tables(spark, tables_dir).bank_customers, as_of)


def referral_reward_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inviter and invitee reward legs of every paying partner referral."""
    t = Tables(spark, tables_dir)
    return reward_legs(t.referral_invites, t.bank_customers, DEFAULT_AS_OF, DEFAULT_CHANGE_DATE)


def referral_reward_sync(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Upsert the legs into the reward table, written as a new version and read back."""
    t = Tables(spark, tables_dir)
    legs = reward_legs(t.referral_invites, t.bank_customers, DEFAULT_AS_OF, DEFAULT_CHANGE_DATE)
    synced = sync_rewards(t.referral_rewards, legs)
    path = output_path or scratch_path(spark, "referral-rewards-version")
    synced.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def referral_reward_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the rows a sync inserts or updates: the change feed for systems downstream of the reward table."""
    t = Tables(spark, tables_dir)
    legs = reward_legs(t.referral_invites, t.bank_customers, DEFAULT_AS_OF, DEFAULT_CHANGE_DATE)
    return sync_rewards(t.referral_rewards, legs).where(F.col("action") != "unchanged")


def reward_table(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """The stored reward table, in buckets of its key."""
    return BucketedTable(spark, root, REFERRAL_REWARDS, ["referral_id", "customer_id"], buckets)


def referral_reward_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored reward table after each month's invites were synced, one batch per month.

    A month rewrites only the buckets in which it inserts or updates a reward. Months stored before are skipped.
    """
    t = Tables(spark, tables_dir)
    table = reward_table(spark, root or scratch_path(spark, "referral-reward-table"))
    table.create(t.referral_rewards)
    month = F.date_format("created_at", "yyyy-MM")
    invites = t.referral_invites.where(F.col("partner_type") == PAYING_PARTNER_TYPE)
    for (batch,) in invites.select(month).distinct().orderBy(F.asc_nulls_first(month)).collect():
        legs = reward_legs(invites.where(month.eqNullSafe(F.lit(batch))), t.bank_customers, DEFAULT_AS_OF, DEFAULT_CHANGE_DATE)
        table.upsert(f"invites of {batch}", legs, sync_rewards)
    return table.read()


def paid_referral_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows for paid friends-programme rewards, with payout details and the counterpart's name."""
    t = Tables(spark, tables_dir)
    return paid_history(t.referral_payments, t.referral_members)


def pending_activation_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows for activation rewards still owed to invitees of the friends programme."""
    t = Tables(spark, tables_dir)
    return pending_activation(t.referral_members, Dictionaries(t.lookup_dict).referral_types())


def pending_invite_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows for invitation rewards still owed to inviters of the friends programme."""
    t = Tables(spark, tables_dir)
    return pending_invite(t.referral_members, Dictionaries(t.lookup_dict).referral_types())


def partner_referral_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner-programme rewards in the shared history shape, one row per kept payout."""
    return partner_history(Tables(spark, tables_dir).referral_rewards)


def referral_history(spark: SparkSession, tables_dir: str, view_name: str = "referral_history") -> DataFrame:
    """The combined history, also registered as a temporary view for SQL users."""
    t = Tables(spark, tables_dir)
    df = history(t.referral_payments, t.referral_members, t.referral_rewards, Dictionaries(t.lookup_dict).referral_types())
    df.createOrReplaceTempView(view_name)
    return df
