"""Outputs of earlier runs found under the output root.

Runs are named by a path component ``<yyyy-MM-ddTHH-mm-ss>-<kind>``: a folder,
or for template summaries also a single ``...-template-summary.json`` file.
Every run re-counted all data, so summaries of different runs overlap and a
template's count is taken from the latest run that lists it, never summed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import jsonvals as J
from logsift.session import materialize

RUN_KINDS = ("template-summary", "logs", "log-analysis")
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}"
RUN_PATTERN = (rf"(?:^|/)({_STAMP})-(template-summary|logs|log-analysis)/"
               rf"|(?:^|/)({_STAMP})-(template-summary)\.json$")

FINDING_STRING_FIELDS = ("patternName", "level", "template", "possibleRootCause", "impact", "relationships")


def _stamp_to_ts(stamp):
    iso = F.concat(F.regexp_replace(stamp, r"T([0-9]{2})-([0-9]{2})-([0-9]{2})$", "T$1:$2:$3"), F.lit("Z"))
    return iso.try_cast("timestamp")


def with_run(lines: DataFrame) -> DataFrame:
    """Add ``run_ts`` and ``kind`` from the path; rows outside any run get nulls."""
    folder_stamp = F.regexp_extract("path", RUN_PATTERN, 1)
    file_stamp = F.regexp_extract("path", RUN_PATTERN, 3)
    folder_kind = F.regexp_extract("path", RUN_PATTERN, 2)
    stamp = F.when(folder_stamp != "", folder_stamp).when(file_stamp != "", file_stamp)
    kind = F.when(folder_stamp != "", folder_kind).when(file_stamp != "", F.lit("template-summary"))
    return lines.withColumn("run_ts", _stamp_to_ts(stamp)).withColumn("kind", kind)


def summary_run_inventory(lines: DataFrame) -> DataFrame:
    return (with_run(lines).where(F.col("kind").isNotNull())
            .groupBy("run_ts", "kind")
            .agg(F.countDistinct("path").alias("files"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(J.is_blank(F.col("raw")).cast("long")).alias("blank_lines")))


def parse_template_summaries(lines: DataFrame) -> DataFrame:
    v = F.col("_v")
    return (with_run(lines).where(F.col("kind") == "template-summary")
            .withColumn("_v", J.json_object(F.col("raw")))
            .select("line_id", "run_ts", J.string_field(v, "template").alias("template"),
                    J.long_field(v, "count").alias("count")))


def latest_template_counts(parsed: DataFrame) -> DataFrame:
    """Distinct templates, each with its count from the latest run listing it."""
    return (parsed.where(F.col("template").isNotNull())
            .groupBy("template")
            .agg(F.max(F.struct("run_ts", "count")).alias("latest"),
                 F.countDistinct("run_ts").alias("runs"),
                 F.min("run_ts").alias("first_run_ts"),
                 F.max("run_ts").alias("last_run_ts"))
            .select("template", F.col("latest.count").alias("count"), "runs", "first_run_ts", "last_run_ts"))


def dense_index(df: DataFrame, order_col: str, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``idx``, a gap-free 0-based index, without a single-partition sort.

    Rows are spread over hash buckets of ``order_col`` (about
    ``rows_per_bucket`` each; the row count is the one number that reaches
    the driver), numbered within each bucket, and shifted by the sizes of the
    buckets before them; only the per-bucket counts are ranked globally.
    """
    df = materialize(df, "to-index")
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(order_col), F.lit(buckets)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", (F.coalesce(F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1
    return (b.withColumn("_rn", within)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn("idx", (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))


def batch_templates(templates: DataFrame, batch_size: int = 5) -> DataFrame:
    """Cut (template, count) rows into batches of ``batch_size``; the last may be short."""
    indexed = dense_index(templates.where(F.col("template").isNotNull()), "template")
    return indexed.select("template", "count",
                          F.floor(F.col("idx") / batch_size).cast("long").alias("batch_id"),
                          (F.col("idx") % batch_size + 1).cast("int").alias("position"))


def findings_history(lines: DataFrame) -> DataFrame:
    """Findings of all earlier analysis runs as one typed table, duplicates kept."""
    v = F.col("_v")
    f = {k: J.string_field(v, k) for k in FINDING_STRING_FIELDS}
    return (with_run(lines).where(F.col("kind") == "log-analysis")
            .withColumn("_v", J.json_object(F.col("raw"))).where(F.col("_v").isNotNull())
            .select("line_id", "run_ts", f["patternName"].alias("patternName"), f["level"].alias("level"),
                    J.long_field(v, "count").alias("count"), f["template"].alias("template"),
                    f["possibleRootCause"].alias("possibleRootCause"), f["impact"].alias("impact"),
                    f["relationships"].alias("relationships")))


def template_count_trend(parsed: DataFrame) -> DataFrame:
    """Count of every template in each earlier run, with the change since its previous run.

    Runs re-count all data, so a template's count should only grow; a drop
    means lines were lost or templates were re-mined differently.  The window
    runs over one row per run of one template.
    """
    per_run = (parsed.where(F.col("template").isNotNull())
               .groupBy("template", "run_ts").agg(F.max("count").alias("count")))
    w = Window.partitionBy("template").orderBy("run_ts")
    prev = F.lag("count").over(w)
    return per_run.select("template", "run_ts", "count", (F.col("count") - prev).alias("change"),
                          F.coalesce(F.col("count") < prev, F.lit(False)).alias("dropped"))


SUMMARY_RUN_INVENTORY_SQL = r"""
WITH runs AS (
  SELECT path, raw,
         regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2})-(template-summary|logs|log-analysis)/', 2) AS folder_stamp,
         regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2})-(template-summary|logs|log-analysis)/', 3) AS folder_kind,
         regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2})-template-summary\.json$', 2) AS file_stamp
  FROM summary_lines
), named AS (
  SELECT path, raw,
         CASE WHEN folder_stamp <> '' THEN folder_stamp WHEN file_stamp <> '' THEN file_stamp END AS stamp,
         CASE WHEN folder_stamp <> '' THEN folder_kind WHEN file_stamp <> '' THEN 'template-summary' END AS kind
  FROM runs
)
SELECT timezone('UTC', strptime(stamp, '%Y-%m-%dT%H-%M-%S')) AS run_ts, kind,
       count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(raw, '^\s*$')) AS blank_lines
FROM named
WHERE kind IS NOT NULL
GROUP BY 1, 2
"""
