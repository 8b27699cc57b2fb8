"""Parse, validate and serialize the wire format: JSON Lines with eight fixed keys."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from marketweave.functions.columns import lookup
from marketweave.model import DOUBLE, TEXT, build_schema

# String keys between "timestamp" and "price", required keys, and the output timestamp format.
TEXT_KEYS = (
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
)
REQUIRED_KEYS = ("user_id", "product_id", "seller_id", "action_type")
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
WRITE_OPTIONS = {"timestampFormat": TIME_FORMAT, "timeZone": "UTC", "lineSep": "\n"}

VALID = "ok"

_STRING_FIELDS_SCHEMA = build_schema(timestamp=TEXT, **dict.fromkeys(TEXT_KEYS, TEXT))
WIRE_SCHEMA = build_schema(_STRING_FIELDS_SCHEMA, price=DOUBLE)
# A variant preserves the JSON type, so a quoted number is not accepted as a price.
_RAW_SCHEMA = build_schema(_STRING_FIELDS_SCHEMA, price=VariantType())
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON type by the value's first character; any other character starts a number.
_JSON_TYPE_BY_PREFIX = {
    '"': "text",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?{_UTC_OFFSET_PATTERN}\z"
)
# ISO-8601 also allows omitted separators, seconds and minutes, a comma as the decimal separator,
# and ordinal or week dates.
_ISO_DATE_PATTERN = r"\d{4}-?(?:\d\d-?\d\d|\d{3}|W\d\d-?[1-7])"
_ISO_TIMESTAMP_PATTERN = rf"^{_ISO_DATE_PATTERN}T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_UTC_OFFSET_PATTERN}\z"
# Generated at import time and never persisted, so no input line can contain it.
_END_SENTINEL = uuid4().hex


def decode_line(line: Column, schema: DataType = _RAW_SCHEMA) -> Column:
    """Parse a line into unvalidated fields, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped
    in an array with a sentinel, which must parse as the second and last element.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"timestamp":"{_END_SENTINEL}"}}]'))
    values = F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return F.transform(F.array(values), _extract_single_object)[0]


def _extract_single_object(values: Column) -> Column:
    has_sentinel = F.get(values, 1)["timestamp"].cast("string") == _END_SENTINEL
    return F.when((F.size(values) == 2) & has_sentinel, F.get(values, 0))


def parse_json_entries(line: Column) -> Column:
    """Parse a line into a map of top-level entries, including unknown keys; null if malformed."""
    return decode_line(line, MapType(TEXT, VariantType()))


def json_type(value: Column) -> Column:
    """Classify a ``parse_json_entries`` value as text, number, boolean, null, object or array."""
    return lookup(
        F.substring(F.coalesce(F.to_json(value), F.lit("null")), 1, 1),
        _JSON_TYPE_BY_PREFIX,
        "number",
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; return null for anything else."""
    date_part = _normalize_iso_date(
        F.translate(F.substring_index(text, "T", 1), "-", "")
    )
    time_part = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "T$1:$2:$3.$40$5")
    normalized = F.concat(date_part, F.regexp_replace(time_part, ":(?=[:.])", ":00"))
    fast_path = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
    return fast_path.when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized).try_cast(
        "timestamp"
    )


def _normalize_iso_date(basic_date: Column) -> Column:
    """Convert ``20250329``, ``2025088`` or ``2025W136`` to ``2025-03-29``; null past year end."""
    year, day_of_year, week, weekday = (
        F.substring(basic_date, *span).try_cast("int")
        for span in [(1, 4), (5, 3), (6, 2), (8, 1)]
    )
    prev_year_end = F.make_date(year - 1, F.lit(12), F.lit(31))
    # An ISO week belongs to the year that contains its Thursday.
    ordinal = prev_year_end + day_of_year
    thursday = F.next_day(prev_year_end, "Thursday") + 7 * (week - 1)
    ordinal_date = F.when(F.year(ordinal) == year, ordinal)
    week_date = F.when(F.year(thursday) == year, thursday + (weekday - 4))
    return (
        F.when(basic_date.contains("W"), week_date.cast("string"))
        .when(F.length(basic_date) == 7, ordinal_date.cast("string"))
        .otherwise(F.regexp_replace(basic_date, r"(\d\d)(\d\d)\z", "-$1-$2"))
    )


def _parse_number(value: Column) -> Column:
    # Serialized JSON strings keep their quotes, so only JSON numbers cast successfully.
    return F.to_json(value).try_cast("double")


def event_columns(fields: Column) -> list[Column]:
    """Return the eight typed event columns of a decoded line, each null if missing or invalid."""
    return [
        parse_timestamp(fields["timestamp"]).alias("event_time"),
        *(fields[key].alias(key) for key in TEXT_KEYS),
        _parse_number(fields["price"]).alias("price"),
    ]


def verdict(line: Column, fields: Column) -> Column:
    """Validate a line and its decoded ``fields``; return the first rejection reason, or ``ok``."""
    price = fields["price"]
    # Not every JSON value converts to a variant, so check the raw line for a price.
    has_price = F.get_json_object(line, "$.price").isNotNull()
    has_missing_field = F.greatest(*(fields[key].isNull() for key in REQUIRED_KEYS))
    return (
        F.when(fields.isNull(), "broken_json")
        .when(parse_timestamp(fields["timestamp"]).isNull(), "bad_time")
        .when(has_missing_field, "missing_field")
        .when(_parse_number(price).isNull() & has_price, "bad_price")
        .otherwise(VALID)
    )


def wire_columns() -> list[Column]:
    """Return the event columns with wire-format names, for writing with ``WRITE_OPTIONS``."""
    return [
        F.col("event_time").alias("timestamp"),
        *map(F.col, TEXT_KEYS),
        F.col("price"),
    ]


def encode_event() -> Column:
    """Serialize an event as one JSON line: whole UTC seconds, nulls omitted, Unicode unescaped."""
    return F.to_json(F.struct(*wire_columns()), WRITE_OPTIONS)
