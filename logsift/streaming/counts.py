"""Signature counts kept current as new lines land.

Each micro-batch is reduced to one row for each signature and added to a table that
rewrites only the buckets of these signatures (see ``bucket_table``).  The table itself
is the running state: no signature is held in memory between batches.  A batch that
runs again finds its version complete, or builds it anew on the version before, so
each landed row is counted once across micro-batches, stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.config import MiningConfig
from logsift.functions.masking import mask_column, signature_of
from logsift.session import adaptive_execution
from logsift.streaming import bucket_table

COUNTS_SCHEMA = T.StructType([T.StructField("template", T.StringType()), T.StructField("count", T.LongType()),
                              T.StructField("last_arrival", T.TimestampType())])


def running_signature_counts(lines: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """(template, count, last_arrival) of lines with raw and arrival_ts."""
    masked = mask_column(F.col("raw"), config.mask_rules)
    sig = signature_of(masked, config.extra_delimiters)
    return (lines.select(sig.alias("template"), "arrival_ts")
            .groupBy("template")
            .agg(F.count(F.lit(1)).alias("count"), F.max("arrival_ts").alias("last_arrival")))


def _write_batch(changed: DataFrame, batch_id: int, table_root: str, count: Column, last_arrival: Column) -> None:
    """Write version ``batch_id``: the buckets of the changed rows, old and new rows of a signature made one."""
    spark = changed.sparkSession
    if bucket_table.is_complete(spark, table_root, batch_id):
        return
    changes = f"{bucket_table.version_path(table_root, batch_id)}/changes"
    with adaptive_execution(spark):
        changed.withColumn("bucket", bucket_table.bucket_of("template")).write.mode("overwrite").parquet(changes)
        new = spark.read.parquet(changes)
        before = bucket_table.read_table(spark, table_root, COUNTS_SCHEMA, batch_id, new)
        rows = before.withColumn("new", F.lit(False)).unionByName(new.drop("bucket").withColumn("new", F.lit(True)))
        merged = rows.groupBy("template").agg(count.alias("count"), last_arrival.alias("last_arrival"))
        bucket_table.write_version(merged.withColumn("bucket", bucket_table.bucket_of("template")), table_root, batch_id)


def add_batch(batch: DataFrame, batch_id: int, table_root: str, config: MiningConfig = MiningConfig()) -> None:
    """Add the lines of one micro-batch to the counts."""
    _write_batch(running_signature_counts(batch, config), batch_id, table_root, F.sum("count"), F.max("last_arrival"))


def upsert_batch(changed: DataFrame, batch_id: int, table_root: str) -> None:
    """Replace the totals of the given signatures, as after a recount."""
    _write_batch(changed, batch_id, table_root, F.max_by("count", "new"), F.max_by("last_arrival", "new"))


def start_incremental_counts(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = False,
                             trigger: str = "300 seconds", config: MiningConfig = MiningConfig()):
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: add_batch(df, bid, table_root, config))
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=trigger)
    return query.start()


def read_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return bucket_table.read_table(spark, table_root, COUNTS_SCHEMA)
