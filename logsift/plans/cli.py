"""Command-line entry points for the two batch jobs of the log service.

    python -m logsift.plans.cli mine <landed_root> <output_root> [--run-ts ...] [--online]
    python -m logsift.plans.cli analyze <output_root> [<findings_root>] --client module:factory

``mine`` reads every landed line under ``landed_root`` (gzip text, any depth,
``errors/`` left out), mines templates and writes ``-logs`` and
``-template-summary`` under ``<output_root>/yyyy/MM/dd/<stamp>-...``.

``analyze`` reads every template summary under ``output_root``, takes each
template's count from the latest run that lists it, asks the model about
batches of five templates and writes the findings as ``-log-analysis`` under
``findings_root`` (default: ``output_root``).  Replies are kept by prompt hash
under ``<findings_root>/model-replies`` so a rerun does not ask again.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from datetime import datetime, timezone

from pyspark.sql import functions as F

from logsift.config import MiningConfig
from logsift.operators import enrich, summaries
from logsift.plans import enrichment, jobs
from logsift.session import build_session
from logsift.sources.landed import read_logs, read_template_summaries


def _run_ts(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc).replace(microsecond=0)
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def _client_factory(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def run_mine(spark, landed_root: str, output_root: str, run_ts: datetime, config: MiningConfig = MiningConfig(),
             online: bool = False):
    lines = read_logs(spark, landed_root)
    if online:
        # Each object is read whole and in order (gzip is not split), so an id
        # taken right after the scan orders the lines of an object.
        lines = lines.select(F.col("path").alias("object_key"), F.monotonically_increasing_id().alias("line_no"),
                             "raw")
        return jobs.run_mining_job(lines, output_root, run_ts, config, mode="online")
    return jobs.run_mining_job(lines.select("raw"), output_root, run_ts, config)


def run_analyze(spark, output_root: str, findings_root: str, run_ts: datetime, client_factory):
    lines = read_template_summaries(spark, output_root).withColumn("line_id", F.lit(None).cast("long"))
    latest = summaries.latest_template_counts(summaries.parse_template_summaries(lines))
    batches = enrich.batch_items(latest.select("template", "count"), "template", 5)
    findings, _ = enrichment.analyze_templates(batches, latest, client_factory,
                                               reply_store=f"{findings_root.rstrip('/')}/model-replies")
    out = jobs.run_folder(findings_root, run_ts, "log-analysis")
    jobs.write_json_lines(findings, out)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logsift")
    sub = parser.add_subparsers(dest="command", required=True)
    mine = sub.add_parser("mine", help="mine templates of all landed lines")
    mine.add_argument("landed_root")
    mine.add_argument("output_root")
    mine.add_argument("--run-ts", help="UTC run time, ISO 8601 (default: now)")
    mine.add_argument("--online", action="store_true",
                      help="tag each line with its template as of its arrival, one miner per shard")
    analyze = sub.add_parser("analyze", help="analyse the templates of earlier summaries with a model")
    analyze.add_argument("output_root")
    analyze.add_argument("findings_root", nargs="?")
    analyze.add_argument("--run-ts", help="UTC run time, ISO 8601 (default: now)")
    analyze.add_argument("--client", required=True, help="module:factory returning a model client")
    try:
        args = parser.parse_args(argv)
    except SystemExit:
        return 1
    spark = build_session(app_name=f"logsift-{args.command}")
    if args.command == "mine":
        jobs.preview(read_logs(spark, args.landed_root).select("raw"), "first lines")
        dirs = run_mine(spark, args.landed_root, args.output_root, _run_ts(args.run_ts), online=args.online)
        if dirs:
            counts = spark.read.schema(jobs.SUMMARY_SCHEMA).json(dirs["template-summary"])
            jobs.preview(counts.orderBy(F.desc("count"), "template"), "most frequent templates")
        print("no lines; nothing written" if dirs is None else f"{dirs['lines']} lines -> {dirs['logs']}, "
              f"{dirs['template-summary']}")
    else:
        out = run_analyze(spark, args.output_root, args.findings_root or args.output_root, _run_ts(args.run_ts),
                          _client_factory(args.client))
        jobs.preview(spark.read.schema(enrichment.FINDINGS_SCHEMA).json(out).select(
            "level", "count", "template", "possibleRootCause"), "first findings")
        print(f"findings -> {out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
