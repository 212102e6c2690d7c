"""Declared schemas of the input tables; every read uses these instead of inference."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
PCT = T.DecimalType(9, 2)
LEDGER_CASHBACK = T.DecimalType(21, 4)
UNITS = T.DecimalType(22, 3)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([_f(n, t) for n, t in fields])


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
SH = T.ShortType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
DT = T.DateType()

PAYOUT = struct(("kind", S), ("status", S), ("txn_date", TS), ("units", UNITS), ("card_ref", S))
CLIENT_VERSION = struct(
    ("client_id", L), ("dept_id", I), ("client_code", S), ("valid_from", DT), ("valid_to", DT), ("client_type", S)
)
STRING_MAP = T.MapType(S, S, True)

LOOKUP_DICT = struct(
    ("dict_name", S), ("code", S), ("sub_code", S), ("pct_1", PCT), ("pct_2", PCT),
    ("amount_1", MONEY), ("amount_2", MONEY), ("amount_3", MONEY), ("lat", D), ("lng", D), ("rank", I),
)
CASHBACK_REQUESTS = struct(
    ("request_id", L), ("received_at", TS), ("reference", S), ("person_id", S), ("txn_ts", NTZ),
    ("amount", MONEY), ("partner", S), ("product", S), ("card_product", S), ("card_id", S),
    ("is_reverse", SH), ("params", S),
)
CASHBACK_LEDGER = struct(
    ("txn_id", S), ("txn_ts", NTZ), ("reference", S), ("client_code", S), ("amount", MONEY),
    ("cashback", LEDGER_CASHBACK), ("percent", PCT), ("channel", S), ("is_return", SH), ("product", S),
    ("user_channel", S), ("row_status", S),
)
LOYALTY_INDICATORS = struct(
    ("person_id", S), ("report_date", DT), ("client_code", S), ("tier", S),
    ("guaranteed_pct", PCT), ("transaction_pct", PCT),
)
REFERRAL_INVITES = struct(
    ("id", L), ("inviter_person_id", S), ("invitee_person_id", S), ("partner_type", S),
    ("delivery", B), ("expired", B), ("created_at", TS),
)
BANK_CUSTOMERS = struct(
    ("customer_id", L), ("person_id", S), ("last_name", S), ("first_name", S), ("middle_name", S),
    ("client_versions", T.ArrayType(CLIENT_VERSION, True)),
)
REFERRAL_REWARDS = struct(
    ("change_date", TS), ("referral_id", L), ("txn_id", S), ("client_code", S), ("counterpart_name", S),
    ("event_type", S), ("amount", MONEY), ("customer_id", L), ("status", SH),
    ("payouts", T.ArrayType(PAYOUT, True)),
)
REFERRAL_MEMBERS = struct(
    ("inviter_id", L), ("invitee_id", L), ("txn_id", S), ("created_at", TS), ("inviter_name", S),
    ("invitee_name", S), ("is_error", B), ("activation_paid", B), ("invite_paid", B),
)
REFERRAL_PAYMENTS = struct(
    ("owner_id", S), ("counterpart_id", S), ("referral_type", S), ("invitation_date", TS),
    ("amount", UNITS), ("status", SH), ("txn_id", S), ("name", S), ("payouts", T.ArrayType(PAYOUT, True)),
)
GRADE_EVENTS = struct(
    ("event_uuid", S), ("date_action", S), ("event_date", S), ("subject_id", L), ("subject_title", S),
    ("data_type_changed", S), ("entity_type", S), ("action_type", S), ("entity_id", L), ("student_iin", S),
    ("created_at", S), ("updated_at", S), ("old_value", STRING_MAP), ("new_value", STRING_MAP),
)
PLACES = struct(
    ("id", L), ("franchise_id", I), ("franchise_name", S), ("restaurant_franchise_id", I), ("country", S),
    ("city", S), ("lat", D), ("lng", D),
)
WEATHER_READINGS = struct(("wthr_date", S), ("lng", D), ("lat", D), ("avg_tmpr_f", D), ("avg_tmpr_c", D))

TABLES: dict[str, T.StructType] = {
    "lookup_dict": LOOKUP_DICT,
    "cashback_requests": CASHBACK_REQUESTS,
    "cashback_ledger": CASHBACK_LEDGER,
    "loyalty_indicators": LOYALTY_INDICATORS,
    "referral_invites": REFERRAL_INVITES,
    "bank_customers": BANK_CUSTOMERS,
    "referral_rewards": REFERRAL_REWARDS,
    "referral_members": REFERRAL_MEMBERS,
    "referral_payments": REFERRAL_PAYMENTS,
    "grade_events": GRADE_EVENTS,
    "places": PLACES,
    "weather_readings": WEATHER_READINGS,
}

HISTORY = struct(
    ("owner_id", L), ("counterpart_id", L), ("referral_type", S), ("created_at", TS), ("amount", UNITS),
    ("status", SH), ("txn_id", S), ("units", UNITS), ("card_ref", S), ("name", S), ("source", S),
)
GRADE_REWARD = struct(
    ("change_date", TS), ("event_id", S), ("action_ts", TS), ("event_date", DT), ("subject_id", L),
    ("subject_title", S), ("old_mark", I), ("new_mark", I), ("kind", S), ("entity_type", S), ("action", S),
    ("entity_id", L), ("student_id", S), ("created_at", TS), ("updated_at", TS), ("amount", I),
    ("is_return", I), ("status", I), ("is_transaction", I), ("mark_max", I),
)
GRADE_PAYOUT = struct(
    ("student_id", S), ("pay_day", DT), ("earned", L), ("clawed_back", L), ("debt_before", L), ("paid", L), ("debt_after", L),
)
