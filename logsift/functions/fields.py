"""Typed fields of log lines, time helpers and strict Base64 decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonvals as J

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time with seconds, optional fraction, and Z or an hh:mm offset.
ISO_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Standard Base64: groups of four, '=' padding only at the end.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Log levels a line may carry.
KNOWN_LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def parse_iso_ts(text: Column) -> Column:
    """Timestamp of an ISO-8601 string with an explicit zone, else null."""
    return F.regexp_extract(text, ISO_TS_PATTERN, 0).try_cast("timestamp")


def date_parts(d: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day strings of a date."""
    return (F.lpad(F.year(d).cast("string"), 4, "0"),
            F.lpad(F.month(d).cast("string"), 2, "0"),
            F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def decode_base64_line(b64: Column) -> Column:
    """The UTF-8 line inside a strict Base64 value, one trailing newline removed.

    Null when the value is null, not standard Base64 or not valid UTF-8.
    """
    decoded = F.try_to_binary(b64, F.lit("base64")).cast("string")
    valid = b64.rlike(BASE64_PATTERN) & F.is_valid_utf8(decoded)
    text = F.when(valid, decoded)
    return F.regexp_replace(text, "\n\\z", "")


def log_fields(raw: Column) -> dict[str, Column]:
    """Typed fields of a landed line; all null unless the line is one JSON object."""
    return log_fields_of(J.json_object(raw))


def log_fields_of(v: Column) -> dict[str, Column]:
    """Typed fields from the parsed line (see ``jsonvals.json_object``)."""
    err = J.field(v, "error")
    err_kind = J.variant_type(err)
    is_obj = err_kind.startswith("OBJECT")
    return {
        "ts": parse_iso_ts(J.string_field(v, "ts")),
        "service": J.string_field(v, "service"),
        "level": J.string_field(v, "lvl"),
        "event": J.string_field(v, "event"),
        "request_id": J.string_field(v, "request_id"),
        "user_id": J.string_field(v, "user_id"),
        "error_type": F.when(is_obj, J.string_field(err, "type")),
        "error_message": F.when(is_obj, J.string_field(err, "message")).otherwise(J.as_string(err)),
    }


def with_log_fields(logs: DataFrame, *names: str) -> DataFrame:
    """Add the named fields of ``raw``, parsing each line once.

    Spark copies the expression of a column into every filter on it, and a field
    mentions the parsed line many times.  It does not move filters below the rows
    that a generator makes, so the fields pass through one.
    """
    fields = log_fields_of(F.col("_line"))
    found = logs.withColumn("_line", J.json_object(F.col("raw"))).select(
        *logs.columns, F.struct(*[fields[name].alias(name) for name in names]).alias("_fields"))
    return found.select(*logs.columns, F.inline(F.array("_fields")))
