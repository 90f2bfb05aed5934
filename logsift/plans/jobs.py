"""End-to-end jobs that write their results, and queries that run them.

The writers take an output root and a run time and lay files out as the log
service expects: ``<root>/yyyy/MM/dd/<yyyy-MM-ddTHH-mm-ss>-<kind>/``.  The
``(spark, tables_dir)`` functions run a job on the raw tables, write under a
fresh folder in the shared checkpoint root, and return what was written, read
back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.config import MiningConfig
from logsift.functions.fields import utc_date
from logsift.operators import mining, parameters, replies, saved_templates, signatures, summaries
from logsift.session import new_work_dir
from logsift.sources import tables

TAGGED_SCHEMA = T.StructType([T.StructField("raw", T.StringType()), T.StructField("template", T.StringType())])
SUMMARY_SCHEMA = T.StructType([T.StructField("template", T.StringType()), T.StructField("count", T.LongType())])


def run_folder(output_root: str, run_ts: datetime, kind: str) -> str:
    """``<root>/yyyy/MM/dd/<yyyy-MM-ddTHH-mm-ss>-<kind>`` for a UTC run time."""
    ts = run_ts.astimezone(timezone.utc) if run_ts.tzinfo else run_ts
    return f"{output_root.rstrip('/')}/{ts:%Y/%m/%d}/{ts:%Y-%m-%dT%H-%M-%S}-{kind}"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Append JSON lines, writing null fields explicitly."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def run_mining_job(lines: DataFrame, output_root: str, run_ts: datetime | None = None,
                   config: MiningConfig = MiningConfig(), mode: str = "final") -> dict[str, str] | None:
    """Mine templates of ``lines`` (a ``raw`` column) and write tagged lines and counts.

    Writes ``-logs`` (raw, template) and ``-template-summary`` (template, count,
    most frequent first) under the run stamp; writes nothing when there are no
    lines.  Returns the two folders and the number of lines tagged.

    ``mode="final"`` tags every line with its cluster's final template.
    ``mode="online"`` tags each line with its template as of its arrival, one
    miner per shard of objects; ``lines`` then also needs ``object_key`` and
    ``line_no``, and the summary counts the as-of-arrival templates.
    """
    if lines.isEmpty():
        return None
    run_ts = run_ts or _now()
    if mode == "online":
        tagged, summary = mining.tag_lines_online(lines.select("object_key", "line_no", "raw"), config), None
    else:
        tagged, summary = mining.mine_and_tag(lines.select("raw"), config)
    # The tagged-lines write counts its rows on the way, without another scan.
    observation = Observation("tagged_lines")
    tagged = tagged.observe(observation, F.count(F.lit(1)).alias("lines"))
    logs_dir = run_folder(output_root, run_ts, "logs")
    summary_dir = run_folder(output_root, run_ts, "template-summary")
    write_json_lines(tagged.select("raw", "template"), logs_dir)
    if summary is None:  # counted from what was written, so that lines pass through the miners once
        summary = lines.sparkSession.read.schema(TAGGED_SCHEMA).json(logs_dir).groupBy("template").agg(
            F.count(F.lit(1)).alias("count"))
    write_json_lines(summary.orderBy(F.col("count").desc(), F.col("template")), summary_dir)
    return {"logs": logs_dir, "template-summary": summary_dir, "lines": observation.get["lines"]}


def preview(df: DataFrame, title: str, n: int = 20) -> None:
    """Print the first rows of a job's input or output; Spark stops reading once it has them."""
    print(f"{title}:")
    df.show(n, truncate=120)


def mine_templates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine all landed lines and return the written template summary, ranked."""
    out = new_work_dir(spark, "mining")
    dirs = run_mining_job(tables.log_records(spark, tables_dir), out)
    if dirs is None:
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    else:
        summary = spark.read.schema(SUMMARY_SCHEMA).json(dirs["template-summary"])
    return signatures.rank_by_count(summary, "count")


def tag_lines_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates as of each line's arrival, one miner per shard of landed objects."""
    logs = tables.log_records(spark, tables_dir)
    return mining.tag_lines_online(logs).drop("shard")


def mine_templates_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template counts mined with token-set Jaccard similarity."""
    config = MiningConfig(similarity="jaccard")
    _, summary = mining.mine_and_tag(tables.log_records(spark, tables_dir).select("raw"), config)
    return signatures.rank_by_count(summary, "count")


def match_saved_templates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with the template of earlier runs that explains it, if any."""
    parsed = summaries.parse_template_summaries(tables.summary_lines(spark, tables_dir))
    return saved_templates.match_saved_templates(tables.log_records(spark, tables_dir),
                                                 summaries.latest_template_counts(parsed))


# --- parameters, processed rows and statistics --------------------------------------


def extract_mask_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parameters.extract_mask_parameters(tables.log_records(spark, tables_dir))


def extract_template_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original text behind the masks and wildcards of each line's mined template."""
    logs = tables.log_records(spark, tables_dir).select("object_key", "line_no", "raw")
    tagged, _ = mining.mine_and_tag(logs)
    values = parameters.template_parameters(F.col("template"), F.col("raw"))
    return tagged.select("object_key", "line_no", "template", values.alias("parameters"))


def top_parameter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parameters.top_parameter_values(tables.log_records(spark, tables_dir), 5)


PROCESSED_SCHEMA = T.StructType([
    T.StructField("template_id", T.StringType()), T.StructField("template_text", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("service", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("parameters", T.ArrayType(T.StringType())),
    T.StructField("year", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType())])

STATS_SCHEMA = T.StructType([
    T.StructField("template_id", T.StringType()), T.StructField("template_text", T.StringType()),
    T.StructField("service", T.StringType()), T.StructField("cnt_24h", T.LongType()),
    T.StructField("cnt_7d", T.LongType()), T.StructField("rarity", T.DoubleType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("date", T.StringType())])


def _write_read_processed(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    parameters.write_processed_rows(rows, path)
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path)


def masked_processed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows with the masked signature as template, stored by year/month/day."""
    rows = parameters.processed_rows(tables.log_records(spark, tables_dir))
    return _write_read_processed(spark, rows, "processed-masked")


def mined_processed_rows(spark: SparkSession, logs: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    tagged, _ = mining.mine_and_tag(logs, config)
    return parameters.processed_rows(tagged, config, template_col="template")


def processed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows with the mined template id and text, stored by year/month/day."""
    rows = mined_processed_rows(spark, tables.log_records(spark, tables_dir))
    return _write_read_processed(spark, rows, "processed-mined")


def _write_read_stats(spark: SparkSession, stats: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    parameters.write_template_stats(stats, path)
    back = spark.read.schema(STATS_SCHEMA).parquet(path)
    return back.select("template_id", "template_text", "service", F.to_date("date").alias("date"),
                       "cnt_24h", "cnt_7d", "rarity", "first_seen", "last_seen")


def masked_template_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and seven-day statistics per signature and service, stored by date."""
    rows = parameters.signature_rows(tables.log_records(spark, tables_dir))
    return _write_read_stats(spark, parameters.template_stats(rows), "stats-masked")


def template_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and seven-day statistics per mined template and service, stored by date."""
    tagged, _ = mining.mine_and_tag(tables.log_records(spark, tables_dir).select("raw"))
    return _write_read_stats(spark, parameters.template_stats(parameters.mined_rows(tagged)), "stats-mined")


STATS_DATE = date(2025, 6, 15)


def stats_for_date(spark: SparkSession, tables_dir: str, day: date = STATS_DATE) -> DataFrame:
    """One date's signature statistics, the input to triage; only the seven days they cover are masked."""
    rows = parameters.signature_rows(tables.log_records(spark, tables_dir))
    week = rows.where(utc_date(F.col("ts")).between(F.lit(day - timedelta(days=6)), F.lit(day)))
    return parameters.stats_for_date(parameters.template_stats(week), day)


# --- failed deliveries, quarantine and triage labels ---------------------------------


def run_quarantine(logs: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean lines (all columns, unchanged) and quarantined lines to separate tables."""
    from logsift.operators import landing

    for rows, path in zip(landing.split_bad_lines(logs), (clean_path, quarantine_path)):
        rows.write.mode("overwrite").parquet(path)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that start like JSON but are not one valid JSON object, kept apart from clean lines."""
    from logsift.operators import landing

    work = new_work_dir(spark, "quarantine")
    run_quarantine(tables.log_records(spark, tables_dir), f"{work}/clean", f"{work}/quarantine")
    return landing.quarantine_report(spark.read.parquet(f"{work}/quarantine"))


def recover_failed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines of failed records that never landed, re-admitted to a landed store."""
    from logsift.operators import failed
    from logsift.streaming import landing

    recovered = failed.recover_failed_lines(tables.error_records(spark, tables_dir),
                                            tables.log_records(spark, tables_dir))
    work = new_work_dir(spark, "recovered")
    recovered.write.mode("overwrite").parquet(f"{work}/table")
    back = spark.read.parquet(f"{work}/table")
    landing.land_records(back, f"{work}/landed")
    return back


def write_classifications(labels: DataFrame, root: str) -> None:
    """JSON lines under ``interesting/date=<yyyy-MM-dd>/``; a rewrite replaces only its dates."""
    (labels.withColumn("date", F.date_format(utc_date(F.col("run_ts")), "yyyy-MM-dd"))
     .drop("run_ts")
     .hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").partitionBy("date").json(f"{root.rstrip('/')}/interesting"))


CLASSIFICATION_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("template", T.StringType()), T.StructField("classification", T.StringType()),
    T.StructField("date", T.StringType())])


def write_classifications_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = replies.triage_classifications(tables.model_calls(spark, tables_dir)).select(
        "call_id", "run_ts", "position", "template", "classification")
    root = new_work_dir(spark, "classifications")
    write_classifications(labels, root)
    back = spark.read.schema(CLASSIFICATION_SCHEMA).json(f"{root}/interesting")
    return back.select("date", "call_id", "position", "template", "classification")
