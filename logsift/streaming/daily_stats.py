"""Daily template statistics kept current as lines land.

Each micro-batch is added to a table with one row for each template, service and day of
the lines' own time, bucketed by day.  A line may arrive any time
later: only the day it belongs to is written again, and no line is stored twice.
Seven-day counts and rarity are worked out from the days when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.config import MiningConfig
from logsift.operators import parameters
from logsift.session import adaptive_execution
from logsift.streaming import bucket_table

DAYS_SCHEMA = T.StructType([
    T.StructField("template_text", T.StringType()), T.StructField("service", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("cnt_24h", T.LongType()), T.StructField("day_first", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType())])


def add_batch(batch: DataFrame, batch_id: int, root: str, config: MiningConfig = MiningConfig()) -> None:
    """Add the lines of one micro-batch as version ``batch_id``; a batch that was added already is left alone."""
    spark = batch.sparkSession
    if bucket_table.is_complete(spark, root, batch_id):
        return
    changes = f"{bucket_table.version_path(root, batch_id)}/changes"
    with adaptive_execution(spark):
        # Stored as they come: most are only added up once, together with the days already in the table.
        parameters.days_of_lines(parameters.signature_rows(batch, config)).withColumn(
            "bucket", bucket_table.bucket_of("date")).write.mode("overwrite").parquet(changes)
        new = spark.read.parquet(changes)
        days = bucket_table.read_table(spark, root, DAYS_SCHEMA, batch_id, new).unionByName(new.drop("bucket"))
        bucket_table.write_version(parameters.add_up_days(days).withColumn("bucket", bucket_table.bucket_of("date")), root, batch_id)


def start_daily_stats(lines: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                      trigger: str = "300 seconds", config: MiningConfig = MiningConfig()):
    """Keep the statistics under ``root`` current for a stream with ``raw``; returns the query."""
    writer = (lines.select("raw").writeStream.foreachBatch(lambda df, bid: add_batch(df, bid, root, config))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily and seven-day counts, rarity, first and last seen, as ``parameters.template_stats`` gives them."""
    return parameters.stats_of_days(bucket_table.read_table(spark, root, DAYS_SCHEMA))
