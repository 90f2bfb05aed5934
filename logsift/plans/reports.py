"""Ready-made reports over the raw tables in ``tables_dir``.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.config import MiningConfig
from logsift.operators import (failed, follow_up, incidents, landing, profiling, replies, saved_templates, signatures,
                               summaries)
from logsift.sources import tables

# --- landed store -------------------------------------------------------------


def landed_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, objects, records, bytes and blank lines per UTC arrival date."""
    return landing.landed_day_inventory(tables.log_records(spark, tables_dir))


def landed_object_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bytes and arrival span per landed object."""
    return landing.landed_object_inventory(tables.log_records(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery records that landed at more than one place."""
    return landing.redelivered_records(tables.log_records(spark, tables_dir))


def dedup_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest landed copy of every delivery record."""
    return landing.dedup_log_records(tables.log_records(spark, tables_dir))


def late_line_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose own timestamp falls on another UTC date than where they landed."""
    return landing.late_line_dates(tables.log_records(spark, tables_dir))


def producer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bytes and share of the stream per sending host."""
    return landing.producer_volume(tables.log_records(spark, tables_dir))


# --- payload fields -----------------------------------------------------------


def parse_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.parse_log_fields(tables.log_records(spark, tables_dir))


def json_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.json_key_profile(tables.log_records(spark, tables_dir))


def log_level_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.log_level_profile(tables.log_records(spark, tables_dir))


def lines_per_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.lines_per_service_level(tables.log_records(spark, tables_dir))


def error_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users and requests each kind of error hit."""
    return incidents.error_impact(tables.log_records(spark, tables_dir))


def related_error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error events that occur together more often than chance."""
    return incidents.related_error_events(tables.log_records(spark, tables_dir))


# --- failed deliveries --------------------------------------------------------


def decode_failed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed.decode_failed_records(tables.error_records(spark, tables_dir),
                                        tables.log_records(spark, tables_dir))


def failed_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed.failed_record_summary(tables.error_records(spark, tables_dir),
                                        tables.log_records(spark, tables_dir))


# --- masking and signatures ---------------------------------------------------


def mask_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.mask_log_lines(tables.log_records(spark, tables_dir))


def tokenize_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.tokenize_log_lines(tables.log_records(spark, tables_dir))


def mask_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.mask_rule_hits(tables.log_records(spark, tables_dir))


def masked_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.masked_template_counts(tables.log_records(spark, tables_dir))


def top_masked_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.top_masked_templates(tables.log_records(spark, tables_dir), 20)


def masked_template_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.masked_template_catalog(tables.log_records(spark, tables_dir))


def masked_templates_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.masked_templates_per_service(tables.log_records(spark, tables_dir))


def error_templates_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.error_templates_by_service(tables.log_records(spark, tables_dir))


def new_templates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.new_templates_by_day(tables.log_records(spark, tables_dir))


def block_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signatures.block_summary(tables.log_records(spark, tables_dir), MiningConfig())


# --- earlier runs -------------------------------------------------------------


def summary_run_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.summary_run_inventory(tables.summary_lines(spark, tables_dir))


def parse_template_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.parse_template_summaries(tables.summary_lines(spark, tables_dir))


def latest_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.latest_template_counts(parse_template_summaries(spark, tables_dir))


def batch_summary_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.batch_templates(latest_template_counts(spark, tables_dir).select("template", "count"))


def template_count_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each template's count per earlier run and its change since the previous run."""
    return summaries.template_count_trend(parse_template_summaries(spark, tables_dir))


def findings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.findings_history(tables.summary_lines(spark, tables_dir))


# --- model calls --------------------------------------------------------------


def model_call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.model_call_outcomes(tables.model_calls(spark, tables_dir))


def failed_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.failed_batch_report(tables.model_calls(spark, tables_dir))


def parse_analysis_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.parse_analysis_replies(tables.model_calls(spark, tables_dir))


def triage_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.triage_classifications(tables.model_calls(spark, tables_dir))


def parse_pattern_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.parse_pattern_replies(tables.model_calls(spark, tables_dir))


def parse_action_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.parse_action_replies(tables.model_calls(spark, tables_dir))


def findings_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.findings_with_counts(parse_analysis_replies(spark, tables_dir),
                                        latest_template_counts(spark, tables_dir))


def _findings_with_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = tables.model_calls(spark, tables_dir).select("call_id", "run_ts")
    return parse_analysis_replies(spark, tables_dir).join(runs, "call_id")


def issue_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is known of each template, for the people on call."""
    return follow_up.issue_report(latest_template_counts(spark, tables_dir), _findings_with_run(spark, tables_dir),
                                  triage_classifications(spark, tables_dir), parse_action_replies(spark, tables_dir))


def next_analysis_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model requests for templates that are new or were counted again since their last finding."""
    return follow_up.next_analysis_requests(latest_template_counts(spark, tables_dir),
                                            _findings_with_run(spark, tables_dir))


def trace_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request across services, to find where a failure began."""
    return incidents.trace_requests(tables.log_records(spark, tables_dir))


def check_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finding of the model beside the landed lines behind its template."""
    return saved_templates.check_findings(parse_analysis_replies(spark, tables_dir), tables.log_records(spark, tables_dir))
