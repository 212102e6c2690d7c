"""JSON readers and the JSON reply objects."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# Marker appended after the text before parsing, so trailing garbage after a JSON value is caught.
_END_MARK = "~end-of-text~"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets the session's JSON parser read objects that repeat a key, which is valid JSON. The last value wins.

    Spark reads the setting whenever it analyses a plan again, so it has to stay on while the plan is in use.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(text: Column) -> Column:
    """Variant of a JSON text; NULL when the text is NULL or not exactly one valid JSON value.

    Call ``accept_repeated_keys`` on the session first, or objects with a repeated key count as invalid.

    The text is parsed as the first element of a two-element array whose second element is a
    marker, so text with anything after its value (which a lenient parser would ignore) fails.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARK + '"]')))
    exact = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(exact, F.try_variant_get(wrapped, "$[0]", "variant"))


def field(variant: Column, key: str) -> Column:
    """A top-level field as a variant; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(variant, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``DECIMAL(2,1)``, ``DOUBLE``, ``NULL`` ...)."""
    return F.schema_of_variant(value)


def field_as_text(variant: Column, key: str) -> Column:
    """A top-level field read as text: strings unquoted, other values as JSON; NULL for null/absent."""
    v = F.try_variant_get(variant, f"$.{key}", "variant")
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def string_object(pairs: list[tuple[str, Column]]) -> Column:
    """A JSON object whose values are the columns as JSON strings, or JSON null for NULL."""
    args = []
    for key, value in pairs:
        args += [F.lit(key), value.cast("string")]
    return F.to_json(F.create_map(*args))
