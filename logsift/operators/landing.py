"""Checks of the landed log store: what landed where, when, and how often.

Every report is one scan of ``log_records`` with a hash aggregate on a small
key (date, object or record id).  Partial aggregation runs before the shuffle,
so a hot producer or a hot day costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import jsonvals as J
from logsift.functions.fields import seconds_between, utc_date, utf8_bytes, with_log_fields
from logsift.session import materialize


def landed_day_inventory(logs: DataFrame) -> DataFrame:
    """Lines, objects, records, blank lines and bytes per UTC arrival date."""
    return (logs
            .select(utc_date(F.col("arrival_ts")).alias("landing_date"), "object_key", "record_id",
                    J.is_blank(F.col("raw")).cast("int").alias("blank"),
                    utf8_bytes(F.col("raw")).alias("nbytes"))
            .groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("object_key").alias("objects"),
                 F.countDistinct("record_id").alias("records"),
                 F.sum("blank").cast("long").alias("blank_lines"),
                 F.sum("nbytes").cast("long").alias("bytes")))


LANDED_DAY_INVENTORY_SQL = """
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS landing_date,
       count(*) AS lines,
       count(DISTINCT object_key) AS objects,
       count(DISTINCT record_id) AS records,
       count(*) FILTER (WHERE regexp_matches(raw, '^\\s*$')) AS blank_lines,
       CAST(sum(strlen(raw)) AS BIGINT) AS bytes
FROM log_records
GROUP BY 1
"""


def landed_object_inventory(logs: DataFrame) -> DataFrame:
    """Lines, bytes and arrival span of every landed object (buffer check)."""
    agg = (logs
           .groupBy("object_key")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.countDistinct("line_no").alias("distinct_lines"),
                F.sum(utf8_bytes(F.col("raw")) + F.lit(1)).cast("long").alias("bytes"),
                F.min("arrival_ts").alias("first_arrival"),
                F.max("arrival_ts").alias("last_arrival")))
    landing = F.try_to_date(F.substring(F.col("object_key"), 1, 10), "yyyy/MM/dd")
    return agg.select(
        "object_key",
        F.when(F.col("object_key").rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}/"), landing).alias("landing_date"),
        "lines", "distinct_lines", "bytes", "first_arrival", "last_arrival",
        seconds_between(F.col("last_arrival"), F.col("first_arrival")).alias("span_seconds"))


LANDED_OBJECT_INVENTORY_SQL = """
SELECT object_key,
       CAST(strptime(substr(object_key, 1, 10), '%Y/%m/%d') AS DATE) AS landing_date,
       count(*) AS lines,
       count(DISTINCT line_no) AS distinct_lines,
       CAST(sum(strlen(raw) + 1) AS BIGINT) AS bytes,
       min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival,
       (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6 AS span_seconds
FROM log_records
GROUP BY object_key
"""


def redelivered_records(logs: DataFrame) -> DataFrame:
    """Records found at two or more (object_key, line_no) places."""
    # Most records landed once.  Comparing hashes of places finds the others without moving any text.
    place = F.xxhash64("object_key", "line_no")
    spread = logs.groupBy(F.col("record_id").alias("_id")).agg(F.min(place).alias("_a"), F.max(place).alias("_b")).where("_a < _b")
    places = (logs.join(spread, F.col("record_id").eqNullSafe(F.col("_id")), "left_semi")
              .groupBy("record_id", "object_key", "line_no")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min("arrival_ts").alias("first_arrival"),
                   F.max("arrival_ts").alias("last_arrival"),
                   F.min("raw").alias("min_raw"),
                   F.max("raw").alias("max_raw")))
    return (places
            .groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("places"),
                 F.sum("rows").cast("long").alias("rows"),
                 F.min("first_arrival").alias("first_arrival"),
                 F.max("last_arrival").alias("last_arrival"),
                 (F.min("min_raw") == F.max("max_raw")).alias("same_raw"))
            .where(F.col("places") >= 2))


REDELIVERED_RECORDS_SQL = """
SELECT record_id,
       count(DISTINCT (object_key, line_no)) AS places,
       count(*) AS rows,
       min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival,
       min(raw) = max(raw) AS same_raw
FROM log_records
GROUP BY record_id
HAVING count(DISTINCT (object_key, line_no)) >= 2
"""


def dedup_log_records(logs: DataFrame) -> DataFrame:
    """The earliest landed copy of every delivery record.

    ``min`` over a struct orders by its fields in turn, so the winner is picked
    by one partially aggregated hash aggregate instead of a window sort.
    """
    best = F.min(F.struct("arrival_ts", "object_key", "line_no", "raw", "producer")).alias("best")
    return (logs.groupBy("record_id").agg(best)
            .select("record_id", "best.producer", "best.arrival_ts", "best.object_key",
                    "best.line_no", "best.raw"))


DEDUP_LOG_RECORDS_SQL = """
SELECT record_id, producer, arrival_ts, object_key, line_no, raw
FROM (SELECT *, row_number() OVER (PARTITION BY record_id
                                   ORDER BY arrival_ts, object_key, line_no, raw, producer) AS rn
      FROM log_records)
WHERE rn = 1
"""


def late_line_dates(logs: DataFrame) -> DataFrame:
    """Lines whose own timestamp falls on another UTC date than their landing date."""
    return (with_log_fields(logs.select("arrival_ts", "raw"), "ts")
            .where(F.col("ts").isNotNull())
            .select(utc_date(F.col("arrival_ts")).alias("landing_date"),
                    utc_date(F.col("ts")).alias("event_date"),
                    seconds_between(F.col("arrival_ts"), F.col("ts")).alias("lag"))
            .where(F.col("landing_date") != F.col("event_date"))
            .groupBy("landing_date", "event_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("lag").alias("max_lag_seconds")))


def split_bad_lines(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (clean, quarantined).

    A line is quarantined when, trimmed, it starts with '{' but is not exactly
    one JSON object.  Clean rows pass on unchanged with all their columns.
    """
    flagged = flag_bad_lines(logs)
    clean = flagged.where(~F.col("_bad")).drop("_bad")
    quarantined = flagged.where(F.col("_bad")).drop("_bad")
    return clean, quarantined


def flag_bad_lines(logs: DataFrame) -> DataFrame:
    """Add ``_bad``: the line, trimmed, starts with '{' but is not exactly one JSON object."""
    trimmed = J.strip_outer_space(F.col("raw"))
    return logs.withColumn("_bad", trimmed.startswith("{") & J.json_object(F.col("raw")).isNull())


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    return quarantined.select("record_id", "object_key", "line_no",
                              F.char_length("raw").cast("int").alias("chars"))


def producer_volume(logs: DataFrame) -> DataFrame:
    """Lines, bytes, records, active days and share of all lines per sending host.

    Shows which producers dominate the stream (hot keys for every per-producer
    aggregation) and whether their lines are plain text or JSON.
    """
    per = materialize(
        logs.select("producer", "record_id", utf8_bytes(F.col("raw")).alias("nbytes"),
                    utc_date(F.col("arrival_ts")).alias("d"),
                    J.strip_outer_space(F.col("raw")).startswith("{").cast("long").alias("jsonish"))
        .groupBy("producer")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("nbytes").cast("long").alias("bytes"),
             F.countDistinct("record_id").alias("records"), F.countDistinct("d").alias("active_days"),
             F.sum("jsonish").cast("long").alias("json_lines")))
    # One row holding the grand total, joined on a constant key.
    total = per.agg(F.sum("lines").alias("_all")).withColumn("_k", F.lit(0))
    return (per.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
            .select("producer", "lines", "bytes", "records", "active_days", "json_lines",
                    (F.col("lines") / F.col("_all")).alias("share")))


PRODUCER_VOLUME_SQL = """
SELECT producer, count(*) AS lines, CAST(sum(strlen(raw)) AS BIGINT) AS bytes,
       count(DISTINCT record_id) AS records,
       count(DISTINCT CAST(timezone('UTC', arrival_ts) AS DATE)) AS active_days,
       count(*) FILTER (WHERE starts_with(trim(raw, E' \\t\\n\\r'), '{')) AS json_lines,
       count(*) / sum(count(*)) OVER () AS share
FROM log_records
GROUP BY producer
"""
