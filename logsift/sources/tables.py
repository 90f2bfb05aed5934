"""Readers for the raw Parquet tables of the log service.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table.  Readers
return scans so Catalyst can prune columns and push filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.session import prepare_session

# Raw tables of the log service.
LOG_RECORDS = "log_records"        # landed log lines
ERROR_RECORDS = "error_records"    # records that failed to land
SUMMARY_LINES = "summary_lines"    # lines of earlier job outputs
MODEL_CALLS = "model_calls"        # recorded language-model calls


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, in at least as many partitions as there are cores.

    Masking and parsing cost far more than reading, and a file with one row group is
    read by one task.  Only scans with fewer tasks than cores are dealt out again;
    a large table is left as it is.
    """
    logs = read_table(spark, tables_dir, LOG_RECORDS)
    cores = spark.sparkContext.defaultParallelism
    return logs.repartition(cores, "object_key", "line_no") if logs.rdd.getNumPartitions() < cores else logs


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ERROR_RECORDS)


def summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUMMARY_LINES)


def model_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_CALLS)
