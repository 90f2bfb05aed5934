"""Records the delivery stream could not land: decode, summarise, re-admit.

"Landed later" is a left-semi/anti join against the distinct record ids of
``log_records``.  The id list is aggregated first (map-side distinct), so the
join shuffles one row per landed record, not per landed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.fields import decode_base64_line, utc_date


def landed_ids(logs: DataFrame, errors: DataFrame) -> DataFrame:
    """Distinct ids of failed records that also occur in the landed lines.

    The landed side is semi-joined to the failed ids before it is made
    distinct, so only the few landed rows that matter are shuffled (and the
    runtime bloom filter of the semi-join can prune the landed scan).
    """
    failed_ids = errors.select("record_id").distinct()
    return logs.select("record_id").join(failed_ids, "record_id", "left_semi").distinct()


def decode_failed_records(errors: DataFrame, logs: DataFrame) -> DataFrame:
    """Every failed record with its decoded line and whether it landed later."""
    ids = landed_ids(logs, errors).select(F.col("record_id").alias("_landed_id"), F.lit(True).alias("_landed"))
    decoded = errors.select("record_id", "error_type", "error_code", "arrival_ts",
                            decode_base64_line(F.col("raw_data")).alias("raw"))
    return (decoded.join(ids, decoded["record_id"] == ids["_landed_id"], "left")
            .select("record_id", "error_type", "error_code", "arrival_ts", "raw",
                    F.col("raw").isNotNull().alias("decoded"),
                    F.coalesce(F.col("_landed"), F.lit(False)).alias("landed_later")))


def failed_record_summary(errors: DataFrame, logs: DataFrame) -> DataFrame:
    ids = landed_ids(logs, errors).select(F.col("record_id").alias("_landed_id"))
    keyed = errors.select("error_type", "error_code", utc_date(F.col("arrival_ts")).alias("arrival_date"),
                          "record_id", "attempts")
    flagged = (keyed.join(ids, keyed["record_id"] == ids["_landed_id"], "left")
               .withColumn("_landed_rec", F.when(F.col("_landed_id").isNotNull(), F.col("record_id"))))
    return (flagged.groupBy("error_type", "error_code", "arrival_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("record_id").alias("records"),
                 F.countDistinct("_landed_rec").alias("landed_later"),
                 F.max("attempts").cast("int").alias("max_attempts")))


FAILED_RECORD_SUMMARY_SQL = """
SELECT e.error_type, e.error_code, CAST(timezone('UTC', e.arrival_ts) AS DATE) AS arrival_date,
       count(*) AS rows,
       count(DISTINCT e.record_id) AS records,
       count(DISTINCT CASE WHEN e.record_id IN (SELECT record_id FROM log_records) THEN e.record_id END) AS landed_later,
       max(e.attempts) AS max_attempts
FROM error_records e
GROUP BY 1, 2, 3
"""


def recover_failed_lines(errors: DataFrame, logs: DataFrame) -> DataFrame:
    """Decoded lines of failed records that never landed, one per record id."""
    ids = landed_ids(logs, errors)
    candidates = (errors.select("record_id", "arrival_ts", "object_key",
                                decode_base64_line(F.col("raw_data")).alias("raw"))
                  .where(F.col("raw").isNotNull())
                  .join(ids, "record_id", "left_anti"))
    best = (candidates.groupBy("record_id")
            .agg(F.min(F.struct("arrival_ts", "object_key", "raw")).alias("b")))
    return best.select("record_id", F.col("b.arrival_ts").alias("arrival_ts"),
                       utc_date(F.col("b.arrival_ts")).alias("landing_date"), F.col("b.raw").alias("raw"))
