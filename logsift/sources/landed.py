"""Readers of the landed text store and of earlier job outputs.

The landed store holds gzip text objects under ``yyyy/MM/dd/`` (any depth);
records that failed to land sit under ``errors/`` and are not log lines, so
they are left out unless asked for.  Earlier job outputs are JSON-lines files
under ``<root>/yyyy/MM/dd/<stamp>-<kind>/`` (or a single
``<stamp>-template-summary.json`` file).

Both readers return one row per line with the file it came from, the same
shape as the ``log_records`` / ``summary_lines`` tables (``path``, ``raw``),
so every operator works on files and tables alike.  Listing and reading are
Spark's own (recursive file lookup); gzip is decompressed by file suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import path_depth


def read_logs(spark: SparkSession, root: str, include_errors: bool = False) -> DataFrame:
    """One row per landed line: ``path`` and ``raw`` (blank lines kept)."""
    df = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
          .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("raw")))
    if not include_errors:
        # Only folders below the root count: the root itself may lie under one of that name.
        below = F.slice(F.split(F.regexp_replace("path", "^[^/]*:(//[^/]*)?/", ""), "/"), 1 + path_depth(spark, root), 1_000)
        df = df.where(~F.array_contains(below, "errors"))
    return df


def read_template_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every template-summary output under ``root``: ``path`` and ``raw``.

    Summaries are folders (``...-template-summary/part-*.json``) or, from some
    runs, single ``...-template-summary.json`` files; both are found by path.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
          .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("raw")))
    return df.where(F.col("path").rlike(r"-template-summary(/|\.json$)"))


def read_job_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every earlier job output under ``root`` (summaries, tagged lines, findings)."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("raw")))
