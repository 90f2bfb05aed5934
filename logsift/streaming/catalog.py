"""A template catalog carried across runs.

Instead of re-mining everything each run, only newly landed lines are mined;
their templates are then merged into the blocks of the catalog that they fall in,
where the saved templates lead.  A saved template that absorbs new lines may become
more general, which changes its id (the MD5 of its text).  Each update emits the
mapping from old to new ids, and every template keeps a list of the ids it had, so
tables keyed by them can be rewritten.

The catalog is a bucketed table: blocks without new lines keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.config import MiningConfig
from logsift.operators import mining
from logsift.operators.merging import BLOCK, merge_templates
from logsift.session import adaptive_execution, ensure_checkpoint_dir
from logsift.streaming import bucket_table

CATALOG_SCHEMA = T.StructType([
    T.StructField("template_id", T.StringType()), T.StructField("template", T.StringType()),
    T.StructField("token_count", T.IntegerType()), T.StructField("lead", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("previous_ids", T.ArrayType(T.StringType()))])

ID_MAP_SCHEMA = "old_id string, new_id string, old_template string, new_template string, changed boolean"


def new_templates(lines: DataFrame, catalog: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """``token_count, lead, template, count`` of new lines, each in the block where the catalog would have it.

    A leading token stays in the block where the catalog has it, also when the
    fan-out cap places it elsewhere among the new lines.
    """
    mined = mining.mine_signatures(lines, config).where(F.col("template").isNotNull())
    first = F.split("template", " ", 2)[0].alias("first")
    known = catalog.groupBy("token_count", first).agg(F.min("lead").alias("saved_lead"))
    return mined.select("token_count", first, F.coalesce("lead", F.lit("")).alias("lead"), "template", "count").join(
        known, ["token_count", "first"], "left").groupBy(
        "token_count", F.coalesce("saved_lead", "lead").alias("lead"), "template").agg(F.sum("count").alias("count"))


def follow_ids(history: DataFrame, id_map: DataFrame) -> DataFrame:
    """``earlier_id, template_id``: every id a template ever had, led on to its current one by the newest id map."""
    steps = id_map.select("old_id", "new_id")
    known = history.select("earlier_id", F.col("template_id").alias("old_id")).unionByName(
        steps.select(F.col("old_id").alias("earlier_id"), "old_id"))
    return known.join(steps, "old_id").where("earlier_id <> new_id").select(
        "earlier_id", F.col("new_id").alias("template_id")).distinct()


def id_history(catalog: DataFrame) -> DataFrame:
    """``earlier_id, template_id`` of a catalog."""
    return catalog.select(F.explode("previous_ids").alias("earlier_id"), "template_id")


def update_catalog(catalog: DataFrame, fresh: DataFrame, config: MiningConfig = MiningConfig()) -> tuple[DataFrame, DataFrame]:
    """Merge new templates into a catalog: the updated catalog, and the id map of the blocks they touch.

    Counts of the updated catalog are the saved counts plus the new lines.
    """
    blocks = fresh.select(*BLOCK).distinct()
    touched = catalog.join(blocks, BLOCK, "left_semi")
    both = touched.select(*BLOCK, "template", "count", F.lit(True).alias("saved")).unionByName(
        fresh.withColumn("saved", F.lit(False))).groupBy(*BLOCK, "template").agg(
        F.sum("count").alias("lines"), F.max("saved").alias("saved"))
    merged = merge_templates(both, config)
    id_map = touched.join(merged, [*BLOCK, "template"]).select(
        F.col("template_id").alias("old_id"), F.md5("merged").alias("new_id"), F.col("template").alias("old_template"),
        F.col("merged").alias("new_template")).withColumn("changed", F.col("old_id") != F.col("new_id"))
    earlier = follow_ids(id_history(touched), id_map).groupBy("template_id").agg(
        F.sort_array(F.collect_set("earlier_id")).alias("previous_ids"))
    counted = both.join(merged, [*BLOCK, "template"]).groupBy(*BLOCK, F.col("merged").alias("template")).agg(
        F.sum("lines").alias("count")).withColumn("template_id", F.md5("template"))
    updated = counted.join(earlier, "template_id", "left").withColumn(
        "previous_ids", F.coalesce("previous_ids", F.array().cast("array<string>")))
    return updated.select(*CATALOG_SCHEMA.fieldNames()).unionByName(catalog.join(blocks, BLOCK, "left_anti")), id_map


def read_catalog(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest complete catalog version under ``root`` (empty when there is none)."""
    return bucket_table.read_table(spark, root, CATALOG_SCHEMA, before)


def read_id_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every id map written so far, with the version that wrote it."""
    paths = [f"{bucket_table.version_path(root, v)}/id_map" for v in bucket_table.versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], f"{ID_MAP_SCHEMA}, version long")
    return spark.read.schema(ID_MAP_SCHEMA).parquet(*paths).withColumn(
        "version", F.regexp_extract(F.col("_metadata.file_path"), r"/v=([0-9]+)/", 1).cast("long"))


def update_batch(batch: DataFrame, batch_id: int, root: str, config: MiningConfig = MiningConfig()) -> None:
    """Fold one micro-batch of lines into the catalog as version ``batch_id``.

    The previous version is the newest one older than ``batch_id``, so a batch
    replayed after a crash rebuilds the same version from the same inputs.
    """
    spark = batch.sparkSession
    if bucket_table.is_complete(spark, root, batch_id):
        return
    ensure_checkpoint_dir(spark)
    bucket = bucket_table.bucket_of(*BLOCK)
    with adaptive_execution(spark):
        fresh = new_templates(batch.select("raw"), read_catalog(spark, root, batch_id), config).checkpoint()
        saved = bucket_table.read_table(spark, root, CATALOG_SCHEMA, batch_id, fresh.withColumn("bucket", bucket))
        updated, id_map = update_catalog(saved, fresh, config)
        id_map.write.mode("overwrite").parquet(f"{bucket_table.version_path(root, batch_id)}/id_map")
        bucket_table.write_version(updated.withColumn("bucket", bucket), root, batch_id)


def start_catalog_updates(lines: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                          trigger: str = "300 seconds", config: MiningConfig = MiningConfig()):
    """Keep a versioned template catalog under ``root`` current as lines land (streaming)."""
    writer = (lines.select("raw").writeStream
              .foreachBatch(lambda df, bid: update_batch(df, bid, root, config))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
