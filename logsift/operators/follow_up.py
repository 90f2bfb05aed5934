"""What to do with known templates: report on them, and ask the model about those that are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import materialize

MAX_REPLY_TOKENS = 50_000


def issue_report(latest: DataFrame, findings: DataFrame, labels: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per template with its count, latest valid finding and label, and number of planned actions.

    ``findings`` and ``labels`` carry the ``run_ts`` of their call.  A template
    without a finding or label keeps nulls there.
    """
    order = F.struct("run_ts", "call_id", "position")
    found = findings.where("level_valid").groupBy("template").agg(
        F.max_by(F.struct("level", "possibleRootCause", "impact"), order).alias("f"))
    labelled = labels.where("label_valid").groupBy("template").agg(F.max_by("classification", order).alias("classification"))
    planned = actions.groupBy("template").agg(F.count(F.lit(1)).alias("actions"))
    return (latest.join(found, "template", "left").join(labelled, "template", "left").join(planned, "template", "left")
            .select("template", "count", "f.level", "f.possibleRootCause", "f.impact", "classification",
                    F.coalesce("actions", F.lit(0)).alias("actions")))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``idx``, gap-free from 0 in the given order.

    Rows are range-partitioned and numbered within their range; only the sizes of
    the ranges are added up in one place.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.withColumn("_at", within).join(offsets, "_range").withColumn(
        "idx", F.col("_offset") + F.col("_at")).drop("_range", "_at", "_offset")


def next_analysis_requests(latest: DataFrame, findings: DataFrame, size: int = 5,
                           max_tokens: int = MAX_REPLY_TOKENS) -> DataFrame:
    """Requests for the templates without a finding, or counted again since their last one.

    The templates with most lines come first.
    """
    asked = findings.groupBy("template").agg(F.max("run_ts").alias("asked_ts"))
    due = latest.join(asked, "template", "left").where("asked_ts IS NULL OR last_run_ts > asked_ts").select(
        "template", "count")
    numbered = _numbered(due, F.col("count").desc_nulls_last(), F.col("template").asc())
    items = F.array_sort(F.collect_list(F.struct("idx", "template", "count")))
    return numbered.groupBy((F.floor(F.col("idx") / size) + 1).cast("long").alias("request_no")).agg(
        items.alias("items")).select("request_no", F.col("items.template").alias("templates"),
                                     F.col("items.count").alias("counts"), F.lit(max_tokens).alias("max_tokens"))
