"""Facts about errors: whom they hit, which ones come together, and where in a request they began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.fields import log_fields
from logsift.operators.landing import dedup_log_records
from logsift.session import materialize

WINDOW_SECONDS = 300


def _errors(logs: DataFrame, *names: str) -> DataFrame:
    fields = log_fields(F.col("raw"))
    rows = logs.select(fields["level"].alias("level"), *[fields[name].alias(name) for name in names])
    return rows.where(F.col("level") == "ERROR").drop("level")


def error_impact(logs: DataFrame) -> DataFrame:
    """Records, users and requests hit by each kind of error, redelivered records counted once."""
    errors = _errors(dedup_log_records(logs), "ts", "service", "event", "error_type", "user_id", "request_id")
    return errors.groupBy("service", "event", "error_type").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("request_id").alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def related_error_events(logs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pairs of error events that occur in the same time windows, and how much more often than by chance.

    Lines are first reduced to one row per event and window, so the pairs formed
    in a window depend on the kinds of events in it, not on their lines.
    """
    errors = _errors(logs, "ts", "service", "event").dropna()
    window = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000)).cast("long")
    seen = materialize(errors.select(window.alias("window"), F.struct("service", "event").alias("e")).distinct())
    windows = seen.groupBy("e").agg(F.count(F.lit(1)).alias("n"))
    total = seen.agg(F.countDistinct("window").alias("total"))
    both = (seen.withColumnRenamed("e", "a").join(seen.withColumnRenamed("e", "b"), "window").where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("windows_both")))
    of_a = windows.select(F.col("e").alias("a"), F.col("n").alias("windows_a"))
    of_b = windows.select(F.col("e").alias("b"), F.col("n").alias("windows_b"))
    lift = F.col("windows_both") * total.scalar() / (F.col("windows_a") * F.col("windows_b"))
    return both.join(of_a, "a").join(of_b, "b").select(
        F.col("a.service").alias("service_a"), F.col("a.event").alias("event_a"), F.col("b.service").alias("service_b"),
        F.col("b.event").alias("event_b"), "windows_a", "windows_b", "windows_both", lift.alias("lift"))


def trace_requests(logs: DataFrame) -> DataFrame:
    """Each request across services: its steps in order of time, its duration and its first error.

    Redelivered records count once.  Steps without a time come last.
    """
    names = ("ts", "service", "event", "level")
    fields = log_fields(F.col("raw"))
    records = dedup_log_records(logs).select(*[fields[n].alias(n) for n in ("request_id", *names)]).where("request_id <> ''")
    # Nulls sort first in a struct, so each field has a flag in front of it.
    step = F.struct(*[c for n in names for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))])
    traced = records.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.sort_array(F.collect_list(step)).alias("sorted"))
    errors = F.filter("steps", lambda s: s["level"] == "ERROR")
    services = F.array_distinct(F.filter(F.transform("steps", lambda s: s["service"]), lambda s: s.isNotNull()))
    return traced.withColumn("steps", F.transform("sorted", lambda s: F.struct(*[s[n].alias(n) for n in names]))).select(
        "request_id", "lines", "start_ts", "end_ts", services.alias("services"), F.size(errors).cast("long").alias("errors"),
        F.get(errors, F.lit(0))["service"].alias("error_service"), F.get(errors, F.lit(0))["event"].alias("error_event"), "steps")
