"""The grade feed's JSON pages: a page is a bare array of events or an object with a ``data`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of one event as the feed delivers it, and the table column each becomes.
FEED_FIELDS = [
    ("uuid", "event_uuid", T.StringType()),
    ("dateAction", "date_action", T.StringType()),
    ("eventDate", "event_date", T.StringType()),
    ("subjectId", "subject_id", T.LongType()),
    ("subjectTitle", "subject_title", T.StringType()),
    ("dataTypeChanged", "data_type_changed", T.StringType()),
    ("entityType", "entity_type", T.StringType()),
    ("actionType", "action_type", T.StringType()),
    ("entityId", "entity_id", T.LongType()),
    ("studentIin", "student_iin", T.StringType()),
    ("createdAt", "created_at", T.StringType()),
    ("updatedAt", "updated_at", T.StringType()),
    ("oldValue", "old_value", T.MapType(T.StringType(), T.StringType(), True)),
    ("newValue", "new_value", T.MapType(T.StringType(), T.StringType(), True)),
]
FEED_EVENT = T.StructType([T.StructField(src, t) for src, _, t in FEED_FIELDS])
ARRAY_PAGE = T.ArrayType(FEED_EVENT)
ENVELOPE_PAGE = T.StructType([T.StructField("data", ARRAY_PAGE)])
_STRICT = {"mode": "FAILFAST"}


def page_events(page: Column) -> Column:
    """The events of one page, with the schema chosen by the page's first character.

    Parsing an object with an array schema would turn it into one bogus event, so arrays and
    envelopes are parsed with their own declared schemas; a malformed page fails the job instead of
    being dropped.
    """
    first = F.substring(F.ltrim(page), 1, 1)
    return F.when(first == "[", F.from_json(page, ARRAY_PAGE, _STRICT)).otherwise(F.from_json(page, ENVELOPE_PAGE, _STRICT)["data"])


def unpack_pages(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """One typed event row per object of every page."""
    events = pages.select(F.explode(page_events(F.col(page_col))).alias("e"))
    return events.select(*[F.col(f"e.{src}").alias(dst) for src, dst, _ in FEED_FIELDS])


def event_objects(events: DataFrame, *keep: str) -> DataFrame:
    """Event rows back into feed objects (JSON text, NULL fields written as null), with the columns in ``keep``."""
    obj = F.struct(*[F.col(dst).alias(src) for src, dst, _ in FEED_FIELDS])
    return events.select("event_uuid", *keep, F.to_json(obj, {"ignoreNullFields": "false"}).alias("obj"))
