"""Landing a log stream, and routing records that could not be delivered.

Each line goes unchanged to a folder named for its arrival date (``yyyy/MM/dd/``); failed
records go to such folders below one for their error type.  The sink closes files by size,
and the trigger interval bounds how long a file stays open.  Stops, restarts and batches that
run twice neither lose nor repeat a line (see ``folder_sink``).

Every task writes its own files, so the partitions of the stream decide how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.fields import date_parts, utc_date
from logsift.session import path_exists
from logsift.streaming import folder_sink

DEFAULT_MAX_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_TRIGGER = "300 seconds"
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _date_folder() -> Column:
    """``yyyy/MM/dd`` of the arrival date; a row without one goes to 0000/00/00."""
    year, month, day = date_parts(utc_date(F.col("arrival_ts")))
    return F.coalesce(F.concat(year, F.lit("/"), month, F.lit("/"), day), F.lit("0000/00/00"))


def landed_lines(records: DataFrame) -> DataFrame:
    """``folder, line`` of records with ``raw`` and ``arrival_ts``."""
    return records.select(_date_folder().alias("folder"), F.col("raw").alias("line"))


def _start(lines: DataFrame, root: str, checkpoint: str, suffix: str, trigger: str | None, available_now: bool,
           max_file_bytes: int):
    folder_sink.register(lines.sparkSession)
    writer = (lines.writeStream.format(folder_sink.FORMAT).option("path", root.rstrip("/")).option("suffix", suffix)
              .option("maxFileBytes", max_file_bytes).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def land_stream(records: DataFrame, landed_root: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                available_now: bool = False, max_file_bytes: int = DEFAULT_MAX_FILE_BYTES):
    """Start landing a streaming DataFrame with ``raw`` and ``arrival_ts``; returns the query."""
    return _start(landed_lines(records), landed_root, checkpoint, ".txt.gz", trigger, available_now, max_file_bytes)


def land_records(records: DataFrame, landed_root: str, batch: int = 0,
                 max_file_bytes: int = DEFAULT_MAX_FILE_BYTES) -> None:
    """Land a table of records as the stream does; a ``batch`` that has landed already is left alone."""
    folder_sink.register(records.sparkSession)
    (landed_lines(records).write.format(folder_sink.FORMAT).mode("append").option("path", landed_root.rstrip("/"))
     .option("batch", batch).option("maxFileBytes", max_file_bytes).save())


def read_landed(spark, landed_root: str) -> DataFrame:
    """Every landed line with the year, month and day of the folder it landed under."""
    if not path_exists(spark, landed_root):
        return spark.createDataFrame([], "year string, month string, day string, raw string")
    df = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(landed_root)
          .select(F.col("value").alias("raw"), F.col("_metadata.file_path").alias("_path")))
    parts = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/batch-[0-9]+/[^/]+$"
    return df.select(F.regexp_extract("_path", parts, 1).alias("year"),
                     F.regexp_extract("_path", parts, 2).alias("month"),
                     F.regexp_extract("_path", parts, 3).alias("day"), "raw")


ERROR_COLUMNS = ("record_id", "error_type", "object_key", "arrival_ts", "attempt_end_ts", "attempts", "error_code",
                 "error_message", "raw_data")


def routed_lines(records: DataFrame) -> DataFrame:
    """``folder, line`` of failed records: one JSON object each; a null type goes to unknown/."""
    record = F.to_json(F.struct(*ERROR_COLUMNS), {"ignoreNullFields": "false", "timestampFormat": TIMESTAMPS})
    return records.select(F.concat_ws("/", F.coalesce("error_type", F.lit("unknown")), _date_folder()).alias("folder"),
                          record.alias("line"))


def route_stream(records: DataFrame, errors_root: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False, max_file_bytes: int = DEFAULT_MAX_FILE_BYTES):
    """Write failed records as JSON lines under ``<errors_root>/<error_type>/yyyy/MM/dd/``; returns the query."""
    return _start(routed_lines(records), errors_root, checkpoint, ".json", trigger, available_now, max_file_bytes)


def read_routed(spark, errors_root: str, schema) -> DataFrame:
    """Every routed record with the error type, year, month and day of its folder."""
    if not path_exists(spark, errors_root):
        empty = T.StructType([T.StructField(n, T.StringType()) for n in ("folder_type", "year", "month", "day")]
                             + [schema[c] for c in ERROR_COLUMNS])
        return spark.createDataFrame([], empty)
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true")
          .option("timestampFormat", TIMESTAMPS).json(errors_root)
          .withColumn("_path", F.col("_metadata.file_path")))
    parts = r"/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/batch-[0-9]+/[^/]+$"
    return df.select(F.regexp_extract("_path", parts, 1).alias("folder_type"),
                     F.regexp_extract("_path", parts, 2).alias("year"),
                     F.regexp_extract("_path", parts, 3).alias("month"),
                     F.regexp_extract("_path", parts, 4).alias("day"), *ERROR_COLUMNS)
