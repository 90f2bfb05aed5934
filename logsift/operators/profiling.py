"""Typed fields of landed lines and profiles of their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonvals as J
from logsift.functions.fields import KNOWN_LEVELS, log_fields, utc_date

FIELD_ORDER = ("ts", "service", "level", "event", "request_id", "user_id", "error_type", "error_message")


def parse_log_fields(logs: DataFrame) -> DataFrame:
    """Timestamp, service, level, event, request, user and error of each line.

    Fields are filled only when the line, trimmed, is exactly one JSON object
    and the field has the expected JSON type; message is the raw line.
    """
    fields = log_fields(F.col("raw"))
    return logs.select("object_key", "line_no", *[fields[k].alias(k) for k in FIELD_ORDER],
                       F.col("raw").alias("message"))


def json_key_profile(logs: DataFrame) -> DataFrame:
    """Lines carrying each top-level key, by the JSON type of its value."""
    v = J.json_object(F.col("raw"))
    entries = F.try_variant_get(v, "$", "map<string,variant>")
    return (logs.select(F.explode(entries).alias("json_key", "value"))
            .select("json_key", J.json_kind(F.col("value")).alias("value_type"))
            .groupBy("json_key", "value_type")
            .agg(F.count(F.lit(1)).alias("lines")))


def log_level_profile(logs: DataFrame) -> DataFrame:
    """Lines per raw level value, flagging values outside the four known levels."""
    level = log_fields(F.col("raw"))["level"]
    return (logs.select(level.alias("level"))
            .groupBy("level").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("known", F.coalesce(F.col("level").isin(*KNOWN_LEVELS), F.lit(False))))


def lines_per_service_level(logs: DataFrame) -> DataFrame:
    fields = log_fields(F.col("raw"))
    return (logs.select(utc_date(fields["ts"]).alias("event_date"), fields["service"].alias("service"),
                        fields["level"].alias("level"))
            .groupBy("event_date", "service", "level")
            .agg(F.count(F.lit(1)).alias("lines")))
