"""Enrichment jobs: templates and statistics sent to a language model in batches.

Each job builds a prompt table with Spark, calls the model through
``operators.enrich.call_model`` and parses the replies with the same parsers
as recorded calls.  Every job takes the ``client_factory`` of the model to ask.  Findings are written as JSON lines under the run stamp and
returned as read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.operators import enrich, replies, summaries
from logsift.plans import jobs
from logsift.session import new_work_dir
from logsift.sources import tables

FINDINGS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("patternName", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("reported_count", T.LongType()),
    T.StructField("template", T.StringType()), T.StructField("possibleRootCause", T.StringType()),
    T.StructField("impact", T.StringType()), T.StructField("relationships", T.StringType()),
    T.StructField("level_valid", T.BooleanType()), T.StructField("template_known", T.BooleanType())])


def _template_batches(spark: SparkSession, tables_dir: str, batch_size: int = 5) -> DataFrame:
    latest = summaries.latest_template_counts(
        summaries.parse_template_summaries(tables.summary_lines(spark, tables_dir)))
    return enrich.batch_items(latest.select("template", "count"), "template", batch_size)


def analyze_templates(batches: DataFrame, latest: DataFrame, client_factory,
                      concurrency: int = 8, reply_store: str | None = None,
                      **call_args) -> tuple[DataFrame, DataFrame]:
    """(findings, calls) for template batches (template, count, batch_id, position).

    Each finding's ``count`` is the template's true count from ``latest``;
    the model's own figure stays in ``reported_count``.  With ``reply_store``,
    prompts answered by an earlier run are not sent again.
    """
    lines = batches.withColumn("line", F.to_json(F.struct("template", "count")))
    prompts = enrich.build_prompts(lines, "analysis", "line")
    if reply_store:
        calls = enrich.call_model_once(prompts, client_factory, reply_store, concurrency, **call_args).checkpoint()
    else:
        calls = enrich.call_model(prompts, client_factory, concurrency, **call_args).checkpoint()
    findings = replies.parse_analysis_replies(calls)
    counted = replies.findings_with_counts(findings, latest)
    full = findings.join(counted.select("call_id", "position", "true_count"), ["call_id", "position"])
    return (full.select("call_id", "position", "patternName", "level", F.col("true_count").alias("count"),
                        F.col("count").alias("reported_count"), "template", "possibleRootCause", "impact",
                        "relationships", "level_valid", "template_known"), calls)


def analyze_templates_job(spark: SparkSession, tables_dir: str, client_factory, reply_store: str | None = None) -> DataFrame:
    """Findings for every distinct template of earlier summaries, written under a run stamp."""
    latest = summaries.latest_template_counts(
        summaries.parse_template_summaries(tables.summary_lines(spark, tables_dir)))
    batches = _template_batches(spark, tables_dir)
    work = new_work_dir(spark, "analysis")
    findings, _ = analyze_templates(batches, latest, client_factory, reply_store=reply_store)
    out = jobs.run_folder(f"{work}/output", datetime.now(timezone.utc), "log-analysis")
    jobs.write_json_lines(findings, out)
    return spark.read.schema(FINDINGS_SCHEMA).json(out)


def identify_patterns_job(spark: SparkSession, tables_dir: str, client_factory) -> DataFrame:
    """Named patterns with examples and questions per batch of templates."""
    batches = _template_batches(spark, tables_dir)
    lines = batches.withColumn("line", F.to_json(F.struct("template", "count")))
    prompts = enrich.build_prompts(lines, "patterns", "line")
    calls = enrich.call_model(prompts, client_factory).checkpoint()
    return replies.parse_pattern_replies(calls)


def plan_actions_job(spark: SparkSession, tables_dir: str, client_factory) -> DataFrame:
    """Remediation actions for the findings of recorded analysis calls, one plan per call."""
    recorded = tables.model_calls(spark, tables_dir)
    latest = summaries.latest_template_counts(
        summaries.parse_template_summaries(tables.summary_lines(spark, tables_dir)))
    findings = replies.parse_analysis_replies(recorded)
    counted = replies.findings_with_counts(findings, latest).select("call_id", "position", "true_count")
    items = (findings.join(counted, ["call_id", "position"])
             .withColumn("line", F.to_json(F.struct("patternName", "level", "template",
                                                    F.col("true_count").alias("count"), "possibleRootCause",
                                                    "impact")))
             .withColumnRenamed("call_id", "batch_id"))
    prompts = enrich.build_prompts(items, "actions", "line")
    calls = enrich.call_model(prompts, client_factory).checkpoint()
    return replies.parse_action_replies(calls)


TRIAGE_DATE = date(2025, 6, 15)


def daily_triage_job(spark: SparkSession, tables_dir: str, client_factory, day: date = TRIAGE_DATE) -> DataFrame:
    """Label one date's template statistics and store the labels under interesting/date=<d>/."""
    stats = jobs.stats_for_date(spark, tables_dir, day)
    keyed = stats.withColumn("_key", F.concat_ws("\u0001", "template_id", F.col("cnt_24h").cast("string"),
                                                 F.col("cnt_7d").cast("string"), F.col("rarity").cast("string")))
    batched = enrich.batch_items(keyed, "_key", 5).withColumn(
        "line", F.to_json(F.struct("template_id", "template_text", "cnt_24h", "cnt_7d", "rarity")))
    prompts = enrich.build_prompts(batched, "triage", "line", template_col="template_text")
    calls = enrich.call_model(prompts, client_factory,
                              run_ts=datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)).checkpoint()
    labels = replies.triage_classifications(calls).select("call_id", "run_ts", "position", "template",
                                                          "classification")
    root = new_work_dir(spark, "triage")
    jobs.write_classifications(labels, root)
    back = spark.read.schema(jobs.CLASSIFICATION_SCHEMA).json(f"{root}/interesting")
    return back.select("date", "call_id", "position", "template", "classification")
